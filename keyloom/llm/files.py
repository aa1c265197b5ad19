"""Binary file I/O for Spark tasks on a shared file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from keyloom.llm.corpus import get_shuffle_partitions
from keyloom.scratch import materialize

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
BUFFER_BYTES = 1 << 20


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the URI (``file``) and ``length`` of each file at ``path``, skipping hidden and empty files."""
    return (
        spark.read.format("binaryFile").load(path).selectExpr("path AS file", "length")
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


class StagedFile:
    """A task output file written to a unique hidden staging path, then renamed by ``commit_staged_files``."""

    def __init__(self, folder: str, suffix: str) -> None:
        name = f"part-{TaskContext.get().partitionId():06d}{suffix}"
        self.file = f"{folder}/{name}"
        self.draft = f"{folder}/_{uuid.uuid4().hex}-{name}"
        filesystem, path = _resolve_uri(self.draft)
        self.stream = filesystem.open_output_stream(
            path, compression=None, buffer_size=BUFFER_BYTES
        )

    def names(self, num_rows: int) -> dict[str, pa.Array]:
        """Return the final (``file``) and staging (``draft``) path columns for ``num_rows`` rows of task output."""
        return {
            "file": pa.repeat(self.file, num_rows),
            "draft": pa.repeat(self.draft, num_rows),
        }


def commit_staged_files(task_output: DataFrame) -> DataFrame:
    """Run the write tasks, rename each staged file from ``draft`` to ``file``, and return the rows without ``draft``.

    Spark stores the rows of exactly one attempt per task. No row references the staged files of
    failed or duplicate attempts, so they stay hidden from readers.
    """
    task_output = materialize(task_output)
    renames = (
        task_output.select("draft", "file")
        .distinct()
        .repartition(get_shuffle_partitions(task_output), "file")
    )
    renames.mapInArrow(_rename_staged_files, renames.schema).write.format("noop").mode(
        "append"
    ).save()
    return task_output.drop("draft")


def _rename_staged_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            (filesystem, staging_path), (_, final_path) = _resolve_uri(
                row["draft"]
            ), _resolve_uri(row["file"])
            if filesystem.get_file_info(final_path).type == fs.FileType.NotFound:
                filesystem.move(staging_path, final_path)
        yield batch


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (with a scheme, not percent-encoded) to an Arrow file system and path."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )
