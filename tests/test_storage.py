"""Tests for stored tables and scratch tables."""

from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from keyloom import filesystem, scratch
from keyloom.scratch import (
    broadcast_if_small,
    materialize,
    release,
    get_scratch_dir,
    temporary_tables,
)
from keyloom.sources import store
from keyloom.sources.store import BatchOutput, StoredTable
from tests.helpers import to_multiset, rows

COUNTS_SCHEMA = "name string, amount int"


def test_batch_append_is_idempotent_across_failures_and_replays(spark, frame, tmp_path):
    output = BatchOutput(spark, str(tmp_path), COUNTS_SCHEMA, ["name"])
    assert output.read().isEmpty()
    for batch_id, batch in enumerate([[("a", 1), ("b", 1)], [], [("a", 2)]]):
        with pytest.raises(SparkRuntimeException):
            output.append(
                spark.range(9).selectExpr(
                    "'c' AS name", "int(raise_error('lost')) AS amount"
                ),
                batch_id,
            )
        output.append(frame(batch, COUNTS_SCHEMA), batch_id)
        output.append(frame([("replayed", 0)], COUNTS_SCHEMA), batch_id)
    assert rows(output.read(), "name", "amount") == to_multiset(
        [("a", 1), ("b", 1), ("a", 2)]
    )
    assert rows(output.read(before=2), "name", "amount") == to_multiset(
        [("a", 1), ("b", 1)]
    )


def test_failed_write_leaves_table_unchanged(spark, frame, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame([("a", 1)], COUNTS_SCHEMA))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).selectExpr(
                "'b' AS name", "if(id = 8, raise_error('lost'), 2) AS amount"
            )
        )
    assert rows(table.read()) == to_multiset([("a", 1)])
    assert rows(table.replace(frame([("c", 3)], COUNTS_SCHEMA))) == to_multiset(
        [("c", 3)]
    )


def test_scratch_tables_remain_in_shared_dir_until_released(spark):
    retained_df = materialize(spark.range(3))
    released_df = materialize(spark.range(3))
    with temporary_tables(spark):
        files = [
            df.inputFiles()[0]
            for df in (retained_df, released_df, materialize(retained_df.select("id")))
        ]
        assert materialize(retained_df) is retained_df
    release(released_df, retained_df.select("id"))
    assert all(urlparse(get_scratch_dir(spark)).path in path for path in files)
    assert [filesystem.exists(spark, path) for path in files] == [True, False, False]


def test_broadcasts_only_small_tables(spark, tmp_path, monkeypatch, capsys):
    df = store.overwrite_table(spark.range(1000), f"{tmp_path}/odd name %20")
    for threshold, expected_join in (
        (scratch.BROADCAST_BYTES, "BroadcastHashJoin"),
        (100, "SortMergeJoin"),
    ):
        monkeypatch.setattr(scratch, "BROADCAST_BYTES", threshold)
        spark.range(10**9).join(broadcast_if_small(df), "id").explain()
        assert expected_join in capsys.readouterr().out


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_scratch_dir(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
