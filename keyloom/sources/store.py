"""Versioned outputs that are safe to read while they are being replaced.

Every write goes to a new numbered subdirectory and is committed by adding a marker file. Nothing
is renamed, overwritten or deleted, so a job that fails mid-write leaves the previous state intact,
even on object stores. Cleanup of superseded versions is left to the owner's retention policy.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keyloom import filesystem

COMPLETION_MARKER = "_COMPLETE"
VERSION_NAME_PATTERN = re.compile(r"(\d{10})-[\w-]+")


@dataclass(frozen=True)
class Version:
    """The version number and path of a committed write."""

    number: int
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of numbered versions whose names start with ``prefix``. Supports one writer at a time."""

    spark: SparkSession
    folder: str
    prefix: str = ""

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions from newest to oldest, skipping incomplete writes."""
        for name in reversed(filesystem.list_names(self.spark, self.folder)):
            match = VERSION_NAME_PATTERN.fullmatch(name.removeprefix(self.prefix))
            path = f"{self.folder}/{name}"
            if match and filesystem.exists(self.spark, f"{path}/{COMPLETION_MARKER}"):
                yield Version(int(match[1]), path)

    def next_number(self) -> int:
        """Return the latest committed version number plus one, or 0 if there is none."""
        return next((version.number + 1 for version in self.newest_first()), 0)

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        for version in self.newest_first():
            return version.path
        raise FileNotFoundError(f"nothing complete has been written to {self.folder}")

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without an error."""
        number = self.next_number() if number is None else number
        path = f"{self.folder}/{self.prefix}{number:010d}-{uuid.uuid4().hex[:8]}"
        yield path
        filesystem.touch(self.spark, f"{path}/{COMPLETION_MARKER}")


class StoredTable:
    """A Parquet table that each write fully replaces. With a ``schema``, it reads as empty before its first write."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.versions = VersionedFolder(spark, folder)
        self.schema = schema

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.next_number() > 0

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        if self.schema is None:
            return self.spark.read.parquet(self.versions.latest())
        return self.spark.read.schema(self.schema).parquet(
            *([self.versions.latest()] if self.exists() else [])
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored table."""
        with self.versions.new_version() as path:
            _write_parquet(df, path, partition_by)
        return self.read()


class BatchOutput:
    """A stream's micro-batch output, stored as Parquet partitioned by ``batch``. Partitions sort in batch order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.batches = VersionedFolder(spark, folder, "batch=")
        self.schema = schema
        self.partition_by = partition_by

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping replays of batches that are already committed."""
        if batch_id >= self.batches.next_number():
            with self.batches.new_version(batch_id) as path:
                _write_parquet(df, path, self.partition_by)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``.

        If there are none, return an empty DataFrame when ``schema`` is set and raise otherwise.
        """
        paths = [
            batch.path
            for batch in self.batches.newest_first()
            if before is None or batch.number < before
        ]
        if not paths and self.schema is None:
            raise FileNotFoundError(
                f"nothing complete has been written to {self.batches.folder}"
            )
        reader = (
            self.spark.read.schema(f"{self.schema}, batch string")
            if self.schema
            else self.spark.read
        )
        return (
            reader.option("basePath", self.batches.folder).parquet(*paths)
            if paths
            else reader.parquet()
        )


def overwrite_table(df: DataFrame, folder: str) -> DataFrame:
    """Replace the contents of the table in ``folder`` with ``df`` and return the stored table."""
    return StoredTable(df.sparkSession, folder).replace(df)


def _write_parquet(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    writer = (
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        if partition_by
        else df.write
    )
    writer.parquet(path)
