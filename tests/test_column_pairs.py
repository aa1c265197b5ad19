"""Tests for scoring column pairs with bounded task sizes."""

import random
from collections import Counter
from itertools import combinations

from keyloom.operators import grouping
from keyloom.operators.columns import score_column_sets
from keyloom.scratch import materialize
from tests.helpers import to_multiset, rows


def test_rows_are_not_shuffled_once_per_column_pair(spark, shuffled_bytes):
    df = materialize(
        spark.range(100_000).selectExpr(
            *(f"pmod(xxhash64(id, '{c}'), 2000) AS {c}" for c in "abcde")
        )
    )
    baseline_bytes = shuffled_bytes(lambda: materialize(df.repartition("a")))
    assert (
        shuffled_bytes(lambda: materialize(score_column_sets(df, df.columns, 2)))
        / baseline_bytes
        < 5
    )


def test_scores_are_exact_with_skew_nulls_and_signed_zeros(frame, monkeypatch):
    monkeypatch.setattr(grouping, "TASK_ROWS", 100)
    rng = random.Random(0)
    domains = [
        [None, 0.0, -0.0, *map(float, range(1, 30))],
        [None, *range(9)],
        [None, "x", "x", "y"],
        [1, 2],
    ]
    records = [tuple(map(rng.choice, domains)) for _ in range(400)]
    expected = []
    for column_indices in (
        subset for size in range(1, 5) for subset in combinations(range(4), size)
    ):
        group_counts = Counter(tuple(row[i] for i in column_indices) for row in records)
        sizes = [size for values, size in group_counts.items() if None not in values]
        exception_count = sum(size for size in sizes if size > 1)
        expected.append(
            (
                ["abcd"[i] for i in column_indices],
                sum(sizes),
                len(sizes),
                max(sizes),
                exception_count,
                not exception_count,
            )
        )
    assert rows(
        score_column_sets(
            frame(records, "a double, b int, c string, d int"), list("abcd")
        )
    ) == to_multiset(expected)
