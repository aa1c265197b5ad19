"""Tests for converting relational tables to triples and discovering their keys."""

from collections import Counter
from datetime import UTC, datetime

import pytest

from keyloom import read_key_report, table_to_triples
from keyloom.operators.columns import discover_in_tables, score_column_sets
from keyloom.plans.key_reports import run_table_report
from tests import brute_force
from tests.helpers import to_multiset, rows


def test_converts_cells_to_triples(frame):
    schema = "id int, `a.b` string, n int, tags array<string>"
    df = frame([(1, "", 7, ["x", None, "y"]), (2, None, None, None)], schema)
    assert rows(table_to_triples(df, "id", prefix="t/")) == to_multiset(
        [
            ("t/1", "a.b", ""),
            ("t/1", "n", "7"),
            ("t/1", "tags", "x"),
            ("t/1", "tags", "y"),
        ]
    )
    assert table_to_triples(df, "id", ["tags"]).count() == 2


def test_serialized_objects_are_equal_iff_values_are_equal(spark, frame):
    numbers = [0.0, -0.0, float("nan"), float("nan"), 0.1 + 0.2, 0.3, 1e7]
    serialized = [
        row.object
        for row in table_to_triples(
            frame(enumerate(numbers), "id int, x double"), "id"
        ).collect()
    ]
    assert serialized[0] == serialized[1] and serialized[2] == serialized[3]
    assert [float(text) for text in serialized[4:]] == numbers[4:]

    # Both timestamps are 02:30 local time in Berlin because of the DST transition.
    timestamps = [datetime(2023, 10, 29, hour, 30, tzinfo=UTC) for hour in (0, 1)]
    df = frame(enumerate(timestamps), "id int, at timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert [
            datetime.fromisoformat(row.object)
            for row in table_to_triples(df, "id").collect()
        ] == timestamps
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_nulls_never_collide_and_all_null_column_is_key(spark, frame, tmp_path):
    df = frame(
        [(1, "x", None, None), (2, "x", None, None), (3, "y", 5, None)],
        "id int, a string, b int, c int",
    )
    run_table_report(df, "id", None, 2, str(tmp_path))
    assert rows(
        read_key_report(spark, str(tmp_path)), "kind", "properties"
    ) == to_multiset([("non_key", ["a"]), ("almost_key", ["b"]), ("almost_key", ["c"])])


def test_tables_with_same_schema_are_searched_independently(frame):
    schema = "id int, a string"
    tables = {
        "one": frame([(1, "x"), (2, "x")], schema),
        "two": frame([(3, "x")], schema),
        "none": frame([], schema),
    }
    assert rows(
        discover_in_tables(tables).report(), "table_name", "kind"
    ) == to_multiset(
        [("one", "non_key"), ("two", "almost_key"), ("none", "almost_key")]
    )


@pytest.mark.parametrize(
    ("subject", "columns"), [("id", ["a", "absent"]), ("absent", ["a"]), ("id", [])]
)
def test_rejects_invalid_column_selection(frame, tmp_path, subject, columns):
    with pytest.raises(ValueError, match="column"):
        run_table_report(
            frame([(1, "x")], "id int, a string"), subject, columns, 2, str(tmp_path)
        )


@pytest.mark.parametrize("max_size", [None, 2])
def test_column_sets_are_scored_over_complete_rows(frame, max_size):
    records = [
        (n % 4, n % 7 or None, n if n % 5 else None, None) for n in range(60)
    ] + [(1, 1, 1, None)]
    expected = []
    for columns in brute_force.subsets("abcd", max_size):
        projected = [
            tuple(row["abcd".index(column)] for column in columns) for row in records
        ]
        sizes = Counter(values for values in projected if None not in values).values()
        exception_count = sum(size for size in sizes if size > 1)
        expected.append(
            (
                columns,
                sum(sizes),
                len(sizes),
                max(sizes, default=0),
                exception_count,
                exception_count == 0,
            )
        )
    scores_df = score_column_sets(
        frame(records, "a int, b int, c int, d int"), ["d", "b", "a", "c"], max_size
    )
    assert rows(scores_df) == to_multiset(expected)
