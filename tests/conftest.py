"""Shared test fixtures."""

import os
from contextlib import contextmanager, suppress
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom import local_session, scratch
from keyloom.operators import choices, components, grouping
from tests.helpers import TRIPLES_SCHEMA, connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session()
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples, using the triple schema by default."""

    def create_dataframe(rows, schema=TRIPLES_SCHEMA):
        spark_schema = StructType.fromDDL(schema)
        records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
        )

    return create_dataframe


@pytest.fixture(scope="session")
def tables_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck(tables_folder):
    """Return a DuckDB connection with the test tables registered as views."""
    return connect_duckdb(tables_folder)


@pytest.fixture(params=["records", "rows"])
def either_path(request, monkeypatch):
    """Run a test with default limits, then with low limits that force the wide-subject and skewed-group paths."""
    if request.param == "rows":
        monkeypatch.setattr(grouping, "RECORD_ROWS", 4)
        monkeypatch.setattr(grouping, "LISTED_VALUES", 1)
        monkeypatch.setattr(grouping, "TASK_GROUP_ROWS", 0)
        monkeypatch.setattr(choices, "RECORD_CHOICES", 2)
        monkeypatch.setattr(components, "TASK_EDGES", 1)


@pytest.fixture
def written_rows(monkeypatch):
    """Provide a context manager that records the row count of every Parquet table written inside it."""

    @contextmanager
    def record_row_counts():
        def write_and_count(writer, path, **options):
            original_write(writer, path, **options)
            row_counts.append(ds.dataset(urlparse(path).path).count_rows())

        row_counts = []
        original_write = DataFrameWriter.parquet
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", write_and_count)
            yield row_counts

    return record_row_counts


@pytest.fixture
def shuffled_bytes(spark, monkeypatch):
    """Measure the shuffle bytes written for a function's scratch tables, with an 8 KiB broadcast threshold."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(folder.getPath()) for folder in disk_block_manager.localDirs()]

    def measure(func):
        @contextmanager
        def record_shuffle_sizes(_):
            yield
            for file in (
                file
                for folder in local_dirs
                for file in folder.glob("*/shuffle_*.data")
            ):
                with suppress(FileNotFoundError):
                    file_sizes[file] = file.stat().st_size

        file_sizes = {}
        existing_files = {
            file for folder in local_dirs for file in folder.glob("*/shuffle_*.data")
        }
        with monkeypatch.context() as patch:
            patch.setattr(scratch, "_discarding_shuffles", record_shuffle_sizes)
            func()
        return sum(
            size for file, size in file_sizes.items() if file not in existing_files
        )

    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 8 << 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    yield measure
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
