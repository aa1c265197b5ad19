"""Intermediate tables in the cluster's shared checkpoint directory.

Iterative operators write each step here as Parquet. This truncates the lineage, survives executor
loss, and gives the planner accurate size statistics when it chooses the next join strategy.
"""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce, wraps
from itertools import accumulate
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from keyloom import filesystem

# The threshold is low because compressed Parquet can expand 100x in memory.
BROADCAST_BYTES = 1 << 20
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_paths_in_block: ContextVar[list[str] | None] = ContextVar(
    "paths_in_block", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder of its
    own, which goes when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="keyloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/keyloom/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to a scratch table, unless it already is one, and return that table.

    The result is bound to ``spark``, which defaults to the session of ``frame``.
    """
    if frame in _table_paths:
        return frame
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark, "scratch")
    if (paths := _paths_in_block.get()) is not None:
        paths.append(path)
    with _discarding_shuffles(frame.sparkSession):
        frame.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _table_paths[table] = path
    return table


def union_materialized(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables with the same schema. Scratch tables are read in one scan to keep iterative plans from growing."""
    if not all(table in _table_paths for table in tables):
        return reduce(DataFrame.unionByName, tables)
    return (
        tables[0]
        .sparkSession.read.schema(tables[0].schema)
        .parquet(*(_table_paths[table] for table in tables))
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a join hint to a file-backed table: broadcast if its files are small, sort-merge otherwise."""
    return (
        table.hint("broadcast" if is_broadcastable(table) else "merge")
        if table.inputFiles()
        else table
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's total file size is within the broadcast threshold."""
    file_sizes = (
        filesystem.get_file_size(table.sparkSession, uri) for uri in table.inputFiles()
    )
    return all(total <= BROADCAST_BYTES for total in accumulate(file_sizes))


def has_at_most_rows(table: DataFrame, limit: int) -> bool:
    """Return whether ``table`` reads only Parquet files totalling at most ``limit`` rows. Runs no Spark job."""
    files = table.inputFiles()
    for uri in files:
        if (
            not uri.endswith(".parquet")
            or (
                limit := limit
                - filesystem.get_parquet_row_count(table.sparkSession, uri)
            )
            < 0
        ):
            return False
    return bool(files)


def materialize_lookup_table(frame: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join whose other side may have skewed keys.

    A small table is broadcast. A large one gets a new shuffle, which adaptive query execution needs
    to split skewed partitions: it cannot split them if this side comes directly from an aggregation.
    """
    return broadcast_if_small(materialize(frame))


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that the caller no longer needs. Other DataFrames are ignored."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            _delete_scratch_table(table.sparkSession, path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables written inside the block and delete them on exit."""
    paths: list[str] = []
    token = _paths_in_block.set(paths)
    try:
        yield
    finally:
        _paths_in_block.reset(token)
        for path in paths:
            _delete_scratch_table(spark, path)


def stores_result[**P](func: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch tables.

    If the function writes no scratch tables, the result stays lazy.
    """

    @wraps(func)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        source = next(
            arg
            for arg in (*args, *kwargs.values())
            if isinstance(arg, DataFrame | SparkSession)
        )
        outer_paths = _paths_in_block.get()
        with temporary_tables(
            source if isinstance(source, SparkSession) else source.sparkSession
        ):
            result, paths = func(*args, **kwargs), _paths_in_block.get()
            if paths:
                result = materialize(result)
            if (path := _table_paths.get(result)) in paths:
                paths.remove(path)
                if outer_paths is not None:
                    outer_paths.append(path)
        return result

    return wrapper


@contextmanager
def _discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def _delete_scratch_table(spark: SparkSession, path: str) -> None:
    """Delete a directory created by ``materialize`` in this process."""
    fs, hadoop_path = filesystem.resolve_path(spark, path)
    fs.delete(hadoop_path, True)
