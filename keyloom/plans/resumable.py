"""Checkpointed key discovery that can resume without recomputing completed steps."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.discovery import validate_threshold, discover
from keyloom.operators.values import drop_incomplete_triples
from keyloom.scratch import temporary_tables
from keyloom.sources.reports import write_key_report
from keyloom.sources.store import StoredTable

log = logging.getLogger(__name__)


class Paused(Exception):
    """Raised when a run reaches its step limit. Rerun the job to resume."""


class StepCheckpointStore:
    """Checkpoints each search step as a table in ``folder`` and reuses completed steps."""

    def __init__(
        self, spark: SparkSession, folder: str, max_steps: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.steps_left = max_steps

    def __call__(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = StoredTable(self.spark, f"{self.folder}/{name}")
        if table.exists():
            log.info("reusing step %s", name)
            return table.read()
        if self.steps_left is not None:
            if self.steps_left <= 0:
                raise Paused(f"paused before step {name}")
            self.steps_left -= 1
        log.info("running step %s", name)
        return table.replace(build())


def run_resumable(
    triples: DataFrame,
    n: int,
    work_dir: str,
    output: str,
    *,
    max_steps: int | None = None,
) -> DataFrame:
    """Discover keys, checkpointing each step in ``work_dir``, then publish the report to ``output``.

    After a crash, or a ``Paused`` raised once ``max_steps`` new steps have run, the same call
    resumes from the last completed step. Checkpoints for a different graph or threshold raise ``ValueError``.
    """
    validate_threshold(n)
    spark = triples.sparkSession
    _bind_work_dir_to_input(work_dir, triples, n)
    with temporary_tables(spark):
        result = discover(
            triples, n, step=StepCheckpointStore(spark, work_dir, max_steps)
        )
        return write_key_report(result.report(), output, n, text=False)


def _bind_work_dir_to_input(work_dir: str, triples: DataFrame, n: int) -> None:
    """Save or verify the input fingerprint in ``work_dir``: threshold, row count and order-independent checksum."""
    fingerprint = drop_incomplete_triples(triples).select(
        F.lit(n).alias("n"),
        F.count("*").alias("rows"),
        F.expr(
            "sum(cast(xxhash64(subject, predicate, object) AS decimal(38, 0))) AS checksum"
        ),
    )
    fingerprint_table = StoredTable(triples.sparkSession, f"{work_dir}/input")
    if not fingerprint_table.exists():
        fingerprint_table.replace(fingerprint)
    elif (saved := fingerprint_table.read().first()) != (
        current := fingerprint.first()
    ):
        raise ValueError(
            f"{work_dir} holds work for another input: saved {saved}, given {current}"
        )
