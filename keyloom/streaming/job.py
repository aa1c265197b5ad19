"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.scratch import materialize, temporary_tables
from keyloom.sources.store import BatchOutput


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and outputs in ``folder``.

    Per-key state lives in Spark's stateful operators. They use no watermark because input can arrive
    arbitrarily late and must never be dropped. Each micro-batch appends its state updates and derived
    rows to each output idempotently, so a restart at any point neither loses nor duplicates data.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def track(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateful operators to its input."""

    @abstractmethod
    def process(self, updates: DataFrame, batch_id: int) -> None:
        """Write the outputs for the new or updated rows that ``track`` emitted in one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all batches processed so far."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or restart the job, passing keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.track(stream).writeStream.outputMode("update")
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(self._run_batch)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark):
            self.process(materialize(batch_df, self.spark), batch_id)

    def _output(
        self, name: str, schema: str | None = None, partition_by: Sequence[str] = ()
    ) -> BatchOutput:
        return BatchOutput(self.spark, f"{self.folder}/{name}", schema, partition_by)


def latest(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the row from the most recent ``batch`` for each key."""
    value_struct = F.struct(
        *(name for name in df.columns if name not in (*key_columns, "batch"))
    )
    return (
        df.groupBy(*key_columns)
        .agg(F.max_by(value_struct, "batch").alias("latest"))
        .select(*key_columns, "latest.*")
    )
