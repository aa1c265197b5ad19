"""Tests for exact substring deduplication."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keyloom.llm import queries, substrings
from tests.helpers import assert_same_as_sql
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, prose, words


def brute_force(texts, window):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        tokens, removed_positions = words(texts[doc_id]), set()
        for start in range(len(tokens) - window + 1):
            if (ngram := tuple(tokens[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        result[doc_id] = (
            len(tokens),
            len(removed_positions),
            [word for i, word in enumerate(tokens) if i not in removed_positions],
        )
    return result


def collect_cleaned_documents(docs_df, window):
    rows = collect_by_id(
        substrings.remove_repeated_passages(docs_df, window=window),
        "n_words",
        "n_removed",
        "text",
    )
    return {
        doc_id: (n_words, n_removed, words(text))
        for doc_id, (n_words, n_removed, text) in rows.items()
    }


@pytest.mark.parametrize("window", [1, 2, 7, 20])
def test_matches_brute_force_on_overlapping_and_periodic_repeats(documents, window):
    rng = random.Random(window)
    passages = [
        prose(seed, length)
        for seed, length in enumerate([window - 1, window, window + 1, 60])
    ]
    texts = [*EDGE_CASE_TEXTS, "ab cd " * 50, "x " * 100, "x " * 100, prose(1, 3000, 2)]
    texts += [
        "\n".join(rng.choice([*passages, prose(rng.random(), 9)]) for _ in range(5))
        for _ in range(80)
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    assert collect_cleaned_documents(documents(texts), window) == brute_force(
        texts, window
    )


def test_matches_brute_force_on_frequent_passage_and_long_text(documents, monkeypatch):
    monkeypatch.setattr(substrings, "BUCKET_WINDOWS", 300)
    texts = {
        doc_id: f"{prose(doc_id, 15)} {prose(-1.5, 40) * (doc_id % 3 == 0)} end{doc_id}"
        for doc_id in range(900)
    }
    texts[1000] = f"{prose(0.5, 100_000)} {prose(0.5, 50_000)}"
    assert collect_cleaned_documents(documents(texts), 20) == brute_force(texts, 20)


def test_bucket_overflow_does_not_drop_windows(documents, monkeypatch):
    monkeypatch.setattr(substrings, "BUCKET_WINDOWS", 1)
    monkeypatch.setattr(substrings, "MAX_CROWDED", 0)
    texts = {
        doc_id: f"{prose(doc_id, 15)} {prose(doc_id % 7, 30)} {prose(doc_id % 50, 25)}"
        for doc_id in range(200)
    }
    assert collect_cleaned_documents(documents(texts), 20) == brute_force(texts, 20)


def test_skewed_minimizer_is_distributed_across_buckets(documents):
    # Every window contains the shared passage, but all windows are distinct.
    texts = [f"first{doc_id} {prose(7, 18)} last{doc_id}" for doc_id in range(3000)]
    bucket_plan = substrings.plan_buckets(documents(texts), 20)
    batch = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    packed_runs = pa.Table.from_batches(
        substrings._partition_texts([batch], bucket_plan)
    )
    assert (
        max(map(len, packed_runs["doc_id"].to_pylist()))
        < 2 * len(texts) / bucket_plan.buckets
    )


def test_task_count_scales_with_buckets_in_single_shuffle(frame):
    packed_runs_df = frame(
        [(bucket, [bucket], [0], [1], None) for bucket in range(80)],
        substrings.PACKED_RUNS_SCHEMA,
    )
    bucket_plan = substrings.BucketPlan(
        window=20,
        buckets=80,
        bucket_windows=substrings.WINDOWS_PER_TASK // 4,
        crowded=None,
    )
    result_df = substrings._search_buckets(packed_runs_df, bucket_plan)
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    rows_per_task = Counter(
        row.task
        for row in result_df.selectExpr(
            "spark_partition_id() task", "explode(doc_id)"
        ).collect()
    )
    assert rows_per_task == dict.fromkeys(range(20), 4)


def test_bucket_search_emits_duplicates_incrementally():
    texts = [prose(i % 3, 30) for i in range(9)]
    batches = [
        pa.record_batch({"doc_id": [i], "text": [text]}) for i, text in enumerate(texts)
    ]
    bucket_plan = substrings.BucketPlan(
        window=20, buckets=1, bucket_windows=17, crowded=np.array([], np.uint64)
    )
    result = pa.Table.from_batches(
        substrings._search_bucket(
            substrings._partition_texts(batches[::-1], bucket_plan), bucket_plan
        )
    )
    assert result["words"].null_count == result.num_rows > 1
    duplicate_runs = zip(
        *(
            result[name].combine_chunks().flatten().to_pylist()
            for name in substrings.POSITION_COLUMNS
        ),
        strict=True,
    )
    windows = sorted(
        (doc_id, start + offset)
        for doc_id, start, count in duplicate_runs
        for offset in range(count)
    )
    assert windows == [(i, start) for i in range(3, 9) for start in range(11)]


def test_hash_collisions_do_not_affect_result(monkeypatch):
    monkeypatch.setattr(
        substrings,
        "window_hashes",
        lambda hashes, width: np.zeros(len(hashes), np.uint64),
    )
    word_ids = np.array([1, 2, 3, 1, 2, 4, 2, 3, 2, 4])
    assert substrings._find_duplicate_starts(word_ids, np.arange(9), 2).tolist() == [
        3,
        6,
        8,
    ]


def test_preserves_whitespace_of_retained_words(documents):
    result_df = substrings.remove_repeated_passages(
        documents(["a b c", "x\n\na b c y\tz\n"]), window=3
    )
    assert collect_by_id(result_df, "text") == {0: "a b c", 1: "x\n\ny\tz\n"}


def test_query_matches_reference_sql_and_brute_force(
    spark, tables_folder, duck, stored_texts
):
    result_df = queries.repeated_passages(spark, tables_folder)
    assert_same_as_sql(result_df, duck, queries.REPEATED_PASSAGES_SQL)
    assert collect_by_id(result_df, "kept_sha256") == {
        doc_id: hashlib.sha256(" ".join(retained_words).encode()).hexdigest()
        for doc_id, (_, _, retained_words) in brute_force(stored_texts, 20).items()
    }
