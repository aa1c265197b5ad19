"""Pack documents into training sequences in Hilbert curve order.

Each document's token counts are feature-hashed into a vector and projected to a low-dimensional point.
Documents are concatenated in the Hilbert order of their points, so documents in the same sequence
tend to share a language and vocabulary. The resulting token stream is split into fixed-length sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.arrays import (
    MAX_BATCH_BYTES,
    pack_binary,
    split_batches,
    concat_ranges,
    mix64,
    unpack_binary,
)
from keyloom.llm.corpus import prepare_documents, get_shuffle_partitions
from keyloom.llm.scan import prefix_scan
from keyloom.llm.tokens import Encoder, get_default_tokenizer_path
from keyloom.scratch import materialize, stores_result

NUM_FEATURES = 1024
HILBERT_DIMENSIONS = 8
# Bits per dimension, giving a 56-bit key.
HILBERT_BITS = 7
SEGMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    documents: DataFrame,
    *,
    tokenizer: str | None = None,
    sequence_length: int = 4096,
    end_id: int = 2,
    portion_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and split them into segments that fill fixed-length sequences.

    Each segment holds ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``, and is
    placed at ``offset`` in ``sequence_id``. ``ids`` stores the token ids as little-endian uint32 values.
    Only the last sequence may be incomplete. Each task tokenises ``portion_bytes`` of text per batch;
    smaller values use less memory but run more slowly.

    A null or empty text produces only ``end_id``. A long text spans multiple sequences. Documents with the
    same Hilbert key are ordered by id. See ``corpus`` for how other edge cases are handled.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    encoder = Encoder(
        documents.sparkSession, tokenizer or get_default_tokenizer_path(), end_id
    )
    encoded = materialize(
        prepare_documents(documents).mapInArrow(
            partial(_encode_documents, encoder=encoder, size=portion_bytes),
            "doc_id long, tokens long, curve_key long, ids binary",
        )
    )
    return (
        encoded.select("doc_id", "ids")
        .join(_compute_token_offsets(encoded).hint("merge"), "doc_id")
        .mapInArrow(
            partial(
                _split_into_segments,
                dtype=encoder.dtype,
                sequence_length=sequence_length,
            ),
            SEGMENT_SCHEMA,
        )
    )


def assemble_sequences(
    segments: DataFrame, *, sequence_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Aggregate segments into one row per ``sequence_id``, with padded ``ids`` and each segment's document and offset.

    Segments are deduplicated. Those missing token ids, a sequence id or an offset are dropped, so no sequence is empty.
    Extra columns are ignored, and an empty input returns an empty result.
    """
    padding = F.lit(pad_id.to_bytes(4, "little"))
    return (
        segments.select("sequence_id", "offset", "doc_id", "length", "ids")
        .filter("length(ids) > 0 AND sequence_id IS NOT NULL AND `offset` IS NOT NULL")
        .repartition("sequence_id")
        .distinct()
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.expr("sort_array(collect_list(struct(`offset`, doc_id))) AS pieces"),
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`) AS ids"),
        )
        .withColumn(
            "ids",
            F.call_function("rpad", F.col("ids"), F.lit(4 * sequence_length), padding),
        )
    )


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    bit_masks = [1 << bit for bit in reversed(range(bits))]
    for mask in bit_masks[:-1]:
        for axis in axes:
            is_bit_set = axis & mask != 0
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & (mask - 1))
            axis ^= swap_bits
            axes[0] ^= np.where(is_bit_set, mask - 1, swap_bits)
    # The interleaved bits are the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), np.int64)
    for mask in bit_masks:
        for axis in axes:
            keys = keys << 1 | (keys & 1) ^ (axis & mask != 0)
    return keys


@stores_result
def _compute_token_offsets(encoded: DataFrame) -> DataFrame:
    """Compute each document's global token offset in Hilbert order. ``doc_id`` breaks ties and splits skewed keys."""
    sort_keys = ["curve_key", "doc_id"]
    range_partitioned = encoded.drop("ids").repartitionByRange(
        get_shuffle_partitions(encoded), *sort_keys
    )
    with_partition_id = materialize(
        range_partitioned.withColumn("part", F.spark_partition_id())
    )
    return prefix_scan(with_partition_id, sort_keys, sums=["tokens"]).select(
        "doc_id", "tokens_before"
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, size: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    token_to_feature = (
        mix64(np.arange(encoder.id_limit, dtype=np.uint64)) % np.uint64(NUM_FEATURES)
    ).astype(np.int32)
    # Each projection vector has equally many +1 and -1 entries, so text length alone does not shift the result.
    random_keys = mix64(
        np.arange(NUM_FEATURES * HILBERT_DIMENSIONS, dtype=np.uint64) << np.uint64(32)
    ).reshape(NUM_FEATURES, -1)
    projection = np.argsort(random_keys, axis=0) % 2 * 2.0 - 1
    for batch in split_batches(batches, "text", size):
        ids, offsets = encoder.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        row_offsets = np.repeat(
            np.arange(len(doc_lengths), dtype=np.int32) * NUM_FEATURES, doc_lengths
        )
        counts = np.bincount(
            row_offsets + token_to_feature[ids],
            minlength=len(doc_lengths) * NUM_FEATURES,
        ).reshape(-1, NUM_FEATURES)
        keys = compute_hilbert_keys(_project_to_grid(counts, projection), HILBERT_BITS)
        columns = {
            "doc_id": batch["doc_id"],
            "tokens": doc_lengths,
            "curve_key": keys,
            "ids": pack_binary(ids, offsets),
        }
        yield pa.record_batch(columns)


def _project_to_grid(counts: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Project square-root-scaled counts onto the grid.

    Rounding to integers keeps the sums exact, so a document's cell does not depend on the rest of the batch.
    """
    vectors = np.rint(8 * np.sqrt(counts))
    squared_deviations = (
        np.einsum("ij,ij->i", vectors, vectors)
        - vectors.sum(axis=1) ** 2 / NUM_FEATURES
    )
    points = (
        np.einsum("ij,kj->ik", vectors, projection.T.copy())
        / np.sqrt(np.maximum(squared_deviations, 1))[:, None]
    )
    # Coordinates are roughly standard normal, so a logistic approximation of the CDF spreads them evenly over the grid.
    return ((1 << HILBERT_BITS) - 1) / (1 + np.exp(-1.7 * points))


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, sequence_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        ids, offsets = unpack_binary(batch["ids"], dtype)
        doc_lengths = np.diff(offsets)
        doc_starts = batch["tokens_before"].to_numpy()
        first_sequence = doc_starts // sequence_length
        last_sequence = (doc_starts + doc_lengths - 1) // sequence_length
        sequence_ids = concat_ranges(first_sequence, last_sequence - first_sequence + 1)
        doc_indices = np.repeat(
            np.arange(len(doc_lengths)), last_sequence - first_sequence + 1
        )
        global_starts = np.maximum(
            sequence_ids * sequence_length, doc_starts[doc_indices]
        )
        starts_in_doc = global_starts - doc_starts[doc_indices]
        segment_offsets = np.append(offsets[doc_indices] + starts_in_doc, offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts_in_doc,
                "length": np.diff(segment_offsets),
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": global_starts % sequence_length,
                "ids": pack_binary(ids.astype("<u4"), segment_offsets),
            }
        )
