"""Remove passages that occurred earlier in the corpus, using super-k-mer partitioning.

Identical word windows must be shuffled to the same task. Shuffling each window separately would
multiply the data size by the window length. However, a window's minimiser (its lowest-hash n-gram)
rarely changes between adjacent windows. So a *run* of windows sharing a minimiser, a super-k-mer,
is shuffled as a single string to that minimiser's bucket, where duplicates are found by sorting.

Three measures limit bucket size. Runs are deduplicated map-side before the shuffle. Windows with a
known hot minimiser are partitioned by their full-window hash instead. A bucket that still overflows
repartitions its windows by full-window hash into a second set of buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.arrays import (
    EncodedWords,
    split_batches,
    find_run_starts,
    mix64,
    sliding_reduce,
    unpack_binary,
    window_hashes,
)
from keyloom.llm.corpus import WORD_PATTERN, prepare_documents, get_shuffle_partitions
from keyloom.llm.joins import join_texts
from keyloom.scratch import materialize, release, stores_result

MINIMISER_WORDS = 5
# Target number of windows per bucket.
BUCKET_WINDOWS = 400_000
# Target number of windows per task. Each task processes its buckets sequentially.
WINDOWS_PER_TASK = 1_600_000
# Maximum number of hot minimisers sent to tasks. Any others are handled as bucket overflow.
MAX_CROWDED = 1 << 20

RUN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
        "words": pa.large_binary(),
    }
)
POSITION_COLUMNS = ("doc_id", "start", "windows")
# Each packed row holds runs for one bucket. Null ``words`` marks runs that are confirmed duplicates.
PACKED_RUNS_SCHEMA = (
    "bucket int, doc_id array<long>, start array<int>, windows array<int>, words binary"
)


@dataclass(frozen=True)
class BucketPlan:
    """Settings for partitioning windows into buckets. Only ``window`` affects the result."""

    window: int
    buckets: int
    bucket_windows: int
    crowded: np.ndarray | None
    """Hot minimisers whose windows are partitioned by full-window hash; None means all minimisers."""


def remove_repeated_passages(documents: DataFrame, *, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts at an earlier position.

    Positions are ordered by document id, then by offset in the document. Windows are taken from the
    original input and compared exactly. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``:
    the remaining words, each with its trailing whitespace.

    Null text is treated as empty. Texts shorter than the window keep all their words. Among identical
    texts, the one with the smallest id is kept. See ``corpus`` for other input edge cases.
    """
    documents = prepare_documents(documents)
    return (
        join_texts(documents, _cuts(documents, window), "doc_id", "left")
        .withColumn(
            "words", F.regexp_extract_all("text", F.lit(rf"{WORD_PATTERN}\s*"), 0)
        )
        .selectExpr(
            "doc_id",
            "bigint(size(words)) AS n_words",
            """if(cuts IS NULL, words, flatten(zip_with(
                array_prepend(cuts.stop, 0), array_append(cuts.start, size(words)),
                (low, high) -> if(low < high, slice(words, low + 1, high - low), array())))) AS kept""",
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "n_words - size(kept) AS n_removed",
            "array_join(kept, '') AS text",
        )
    )


def find_repeated_windows(documents: DataFrame, window: int) -> DataFrame:
    """Return runs of windows that occurred earlier, as ``doc_id``, word offset ``start`` and number of ``windows``."""
    if window < 1:
        raise ValueError("window must be positive")
    routing = plan_buckets(documents, window)
    # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
    packed_runs = documents.sortWithinPartitions("doc_id").mapInArrow(
        partial(_partition_texts, routing=routing), PACKED_RUNS_SCHEMA
    )
    first_pass = materialize(_search_buckets(packed_runs, routing))
    second_pass = _search_buckets(
        first_pass.filter("words IS NOT NULL"), replace(routing, crowded=None)
    )
    return (
        first_pass.filter("words IS NULL")
        .union(second_pass)
        .select(F.inline(F.arrays_zip(*POSITION_COLUMNS)))
    )


def plan_buckets(documents: DataFrame, window: int) -> BucketPlan:
    """Count windows to choose the number of buckets and detect hot minimisers that would cause skew."""
    window_counts = materialize(
        documents.mapInArrow(
            partial(_count_minimiser_windows, window=window),
            "minimiser long, windows long",
        )
        .groupBy("minimiser")
        .agg(F.sum("windows").alias("windows"))
    )
    total_windows = window_counts.agg(F.sum("windows")).first()[0] or 0
    buckets = max(
        total_windows // BUCKET_WINDOWS, 4 * get_shuffle_partitions(documents)
    )
    hot_keys = (
        window_counts.filter(
            F.col("minimiser").isNotNull()
            & (F.col("windows") > total_windows / buckets / 2)
        )
        .orderBy(F.desc("windows"))
        .take(MAX_CROWDED)
    )
    release(window_counts)
    hot_minimisers = np.array([row.minimiser for row in hot_keys], np.int64).view(
        np.uint64
    )
    return BucketPlan(window, buckets, BUCKET_WINDOWS, hot_minimisers)


@stores_result
def _cuts(documents: DataFrame, window: int) -> DataFrame:
    """Return the word ranges to remove per document, ascending in ``start`` and ``stop``. Ranges may overlap."""
    removal_ranges = F.expr(
        f"sort_array(collect_list(struct(start, start + windows + {window - 1} AS stop))) AS cuts"
    )
    return (
        find_repeated_windows(documents, window).groupBy("doc_id").agg(removal_ranges)
    )


def _search_buckets(packed_runs: DataFrame, routing: BucketPlan) -> DataFrame:
    """Search all buckets, assigned round-robin so that task load is balanced and does not grow with the corpus."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_bucket(batches, routing)

    num_tasks = max(
        ceil(routing.buckets * routing.bucket_windows / WINDOWS_PER_TASK),
        get_shuffle_partitions(packed_runs),
    )
    return (
        packed_runs.repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(search, PACKED_RUNS_SCHEMA)
    )


def _compute_minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    ngram_size = min(MINIMISER_WORDS, window)
    return sliding_reduce(
        window_hashes(hashes, ngram_size), window - ngram_size + 1, np.minimum
    )


def _count_minimiser_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Count windows per minimiser in each batch, aggregating infrequent minimisers under a null key."""
    for batch in split_batches(batches, "text"):
        words = EncodedWords(batch["text"])
        minimisers = _compute_minimisers(words.hashes(), window)[
            words.window_starts(window)
        ]
        values, counts = np.unique(minimisers.view(np.int64), return_counts=True)
        is_frequent = counts > 2 * window
        yield pa.record_batch(
            {
                "minimiser": pa.array(
                    [*values[is_frequent].tolist(), None], pa.int64()
                ),
                "windows": np.append(counts[is_frequent], counts[~is_frequent].sum()),
            }
        )


def _partition_texts(
    batches: Iterable[pa.RecordBatch], routing: BucketPlan
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        yield from _route_runs(
            batch["doc_id"], np.zeros(batch.num_rows, np.int32), batch["text"], routing
        )


def _repartition_runs(runs: pa.Table, routing: BucketPlan) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(runs.to_batches(), "words"):
        texts = batch["words"].cast(pa.large_string())
        yield from _route_runs(
            batch["doc_id"],
            batch["start"].to_numpy(),
            texts,
            replace(routing, crowded=None),
        )


def _route_runs(
    doc_ids: pa.Array, offsets: np.ndarray, texts: pa.Array, routing: BucketPlan
) -> Iterator[pa.RecordBatch]:
    """Split texts, which start at ``offsets`` in their documents, into runs and assign the runs to buckets."""
    words = EncodedWords(texts)
    window = routing.window
    hashes = words.hashes()
    starts = words.window_starts(window)
    partition_keys = _compute_minimisers(hashes, window)[starts]
    is_hot = (
        np.full(len(partition_keys), True)
        if routing.crowded is None
        else np.isin(partition_keys, routing.crowded)
    )
    if is_hot.any():
        partition_keys[is_hot] = window_hashes(hashes, window)[starts[is_hot]]

    run_starts = find_run_starts(partition_keys, words.text_at(starts))
    word_starts = starts[run_starts]
    window_counts = np.diff(run_starts, append=len(starts))
    text_indices = words.text_at(word_starts)
    run_texts = _join_word_ranges(
        words, word_starts, word_starts + window_counts + window - 1
    )
    doc_offsets = offsets[text_indices] + word_starts - words.bounds[text_indices]
    runs = pa.table(
        [doc_ids.take(text_indices), doc_offsets, window_counts, run_texts],
        schema=RUN_SCHEMA,
    )
    unique_runs, duplicate_runs = _split_duplicate_runs(
        runs.append_column("route", pa.array(partition_keys[run_starts]))
    )
    yield from _pack_runs_by_bucket(
        unique_runs, unique_runs["route"].to_numpy(), routing.buckets
    )
    yield from _pack_resolved_repeats(duplicate_runs, routing)


def _join_word_ranges(
    words: EncodedWords, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Concatenate the words in each range into a single byte string."""
    spaced_words = pc.binary_join_element_wise(
        pa.array(words.vocabulary, pa.string()), "", " "
    ).take(words.codes)
    data, bounds = unpack_binary(spaced_words, np.uint8)
    text = data.tobytes()
    return [
        text[start:end]
        for start, end in zip(
            bounds[starts].tolist(), bounds[ends].tolist(), strict=True
        )
    ]


def _split_duplicate_runs(runs: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split runs by text into first occurrences, in corpus order, and duplicates, whose windows are all repeats."""
    runs = runs.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    codes = runs["words"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_first = np.zeros(len(codes), bool)
    is_first[np.unique(codes, return_index=True)[1]] = True
    return runs.filter(is_first), runs.filter(~is_first)


def _pack_runs_by_bucket(
    runs: pa.Table, partition_keys: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack runs into one row per target bucket, compressing their words together if present."""
    if not runs.num_rows:
        return
    bucket_ids = (mix64(partition_keys) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket_ids, kind="stable")
    runs, bucket_ids = runs.take(order), bucket_ids[order]
    bounds = np.append(find_run_starts(bucket_ids), len(bucket_ids))
    payloads = [None] * (len(bounds) - 1)
    if "words" in runs.column_names:
        run_texts = runs["words"].to_numpy()
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = [
            compressor.compress(b"\n".join(run_texts[start:end]))
            for start, end in pairwise(bounds)
        ]
    positions = {
        name: pa.ListArray.from_arrays(bounds, runs[name].combine_chunks())
        for name in POSITION_COLUMNS
    }
    yield pa.record_batch(
        {
            "bucket": bucket_ids[bounds[:-1]],
            **positions,
            "words": pa.array(payloads, pa.binary()),
        }
    )


def _pack_resolved_repeats(
    repeats: pa.Table, routing: BucketPlan
) -> Iterator[pa.RecordBatch]:
    """Pack confirmed duplicates into one row with null ``words``.

    Any bucket can pass the row through, so it is keyed by document id to avoid skewing the original's bucket.
    """
    if repeats.num_rows:
        partition_keys = np.full(repeats.num_rows, repeats["doc_id"][0].as_py()).view(
            np.uint64
        )
        yield from _pack_runs_by_bucket(
            repeats.select(POSITION_COLUMNS), partition_keys, routing.buckets
        )


def _search_bucket(
    batches: Iterable[pa.RecordBatch], routing: BucketPlan
) -> Iterator[pa.RecordBatch]:
    """Find repeats in one bucket. Flush duplicate runs as the buffer fills; if too many runs remain, repartition them all."""
    buffer = RUN_SCHEMA.empty_table()
    overflowed = False
    decompressor = zstandard.ZstdDecompressor()
    for batch in split_batches(batches, "words"):
        yield batch.filter(batch["words"].is_null())
        batch = batch.filter(batch["words"].is_valid())
        texts = map(decompressor.decompress, batch["words"].to_pylist())
        run_texts = [run_text for text in texts for run_text in text.split(b"\n")]
        buffer = pa.concat_tables(
            [
                buffer,
                pa.table(
                    [*(batch[name].flatten() for name in POSITION_COLUMNS), run_texts],
                    schema=RUN_SCHEMA,
                ),
            ]
        )
        if buffer["windows"].to_numpy().sum() > 3 * routing.bucket_windows:
            buffer, duplicate_runs = _split_duplicate_runs(buffer)
            yield from _pack_resolved_repeats(duplicate_runs, routing)
            if (
                routing.crowded is not None
                and buffer["windows"].to_numpy().sum() > 2 * routing.bucket_windows
            ):
                yield from _repartition_runs(buffer, routing)
                buffer = RUN_SCHEMA.empty_table()
                overflowed = True
    buffer, duplicate_runs = _split_duplicate_runs(buffer)
    yield from _pack_resolved_repeats(duplicate_runs, routing)
    yield from (
        _repartition_runs(buffer, routing)
        if overflowed
        else _pack_resolved_repeats(
            _find_repeats_in_runs(buffer, routing.window), routing
        )
    )


def _find_repeats_in_runs(runs: pa.Table, window: int) -> pa.Table:
    """Return the ranges of windows that duplicate an earlier window. ``runs`` must be in corpus order."""
    words = EncodedWords(runs["words"].combine_chunks().cast(pa.large_string()))
    duplicate_starts = _find_duplicate_starts(
        words.codes, words.window_starts(window), window
    )
    run_starts = find_run_starts(
        duplicate_starts - np.arange(len(duplicate_starts)),
        words.text_at(duplicate_starts),
    )
    text_indices = words.text_at(duplicate_starts[run_starts])
    doc_offsets = (
        runs["start"].to_numpy()[text_indices]
        + duplicate_starts[run_starts]
        - words.bounds[text_indices]
    )
    return pa.table(
        [
            runs["doc_id"].take(text_indices),
            doc_offsets,
            np.diff(run_starts, append=len(duplicate_starts)),
        ],
        schema=RUN_SCHEMA.remove(3),
    )


def _find_duplicate_starts(
    codes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return, in ascending order, the ``starts`` whose window of codes duplicates one at an earlier start.

    Windows are sorted by hash and compared word by word with the earliest window of the same hash.
    Mismatches are regrouped and compared again, so hash collisions cannot affect the result.
    """
    hashes = window_hashes(mix64(codes.astype(np.uint64)), window)
    is_duplicate = np.zeros(len(codes), bool)
    while len(starts):
        starts = starts[np.argsort(hashes[starts])]
        group_offsets = find_run_starts(hashes[starts])
        first_starts = np.repeat(
            np.minimum.reduceat(starts, group_offsets),
            np.diff(group_offsets, append=len(starts)),
        )
        starts, first_starts = (
            starts[starts != first_starts],
            first_starts[starts != first_starts],
        )
        is_match = np.ones(len(starts), bool)
        for offset in range(window):
            is_match &= codes[starts + offset] == codes[first_starts + offset]
        is_duplicate[starts[is_match]] = True
        starts = starts[~is_match]
    return np.flatnonzero(is_duplicate)
