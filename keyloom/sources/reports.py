"""Write and read key reports.

Each report version contains ``table`` (its rows as Parquet) and optionally ``text`` (one UTF-8 file)::

    3-nonKeys:
    Set(Set(colour, size))

    2-almostKeys:
    Set(Set(code), Set(name))
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.sets import collect_sorted_set
from keyloom.operators.discovery import ALMOST_KEY, NON_KEY
from keyloom.sources.store import VersionedFolder

# The text format: n and the non-keys, then n - 1 and the almost-keys. Both headings have a trailing space.
REPORT_FORMAT = "%d-nonKeys: \n%s\n\n%d-almostKeys: \n%s"
SET_FORMAT = "Set(%s)"
SET_SEPARATOR = ", "


def format_report(report: DataFrame, n: int, group_by: Sequence[str] = ()) -> DataFrame:
    """Format each graph's report as a single ``text`` value, with all sets of the same kind on one line."""

    def format_set(elements: Column) -> Column:
        return F.format_string(SET_FORMAT, F.array_join(elements, SET_SEPARATOR))

    def format_section(kind: str) -> Column:
        return format_set(
            collect_sorted_set(
                F.when(F.col("kind") == kind, format_set(F.col("properties")))
            )
        )

    text = F.format_string(
        REPORT_FORMAT,
        F.lit(n),
        format_section(NON_KEY),
        F.lit(n - 1),
        format_section(ALMOST_KEY),
    )
    return report.groupBy(*group_by).agg(text.alias("text"))


def write_key_report(
    report: DataFrame,
    folder: str,
    n: int,
    *,
    text: bool = True,
    rejected: DataFrame | None = None,
    version: int | None = None,
) -> DataFrame:
    """Publish a report, quarantine any ``rejected`` input, and return the stored report rows.

    Readers see the previous report until this one is complete. The ``text`` output collects all sets
    in a single task, so disable it for very large reports.
    """
    with VersionedFolder(report.sparkSession, folder).new_version(version) as path:
        stored_report = _write_tables(report, rejected, path)
        if text:
            format_report(stored_report, n).write.text(f"{path}/text")
    return stored_report


def _write_tables(
    report: DataFrame, rejected: DataFrame | None, path: str
) -> DataFrame:
    if rejected is not None:
        rejected.write.parquet(f"{path}/quarantine")
    report.write.parquet(f"{path}/table")
    return report.sparkSession.read.schema(report.schema).parquet(f"{path}/table")


def read_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of the latest report."""
    return spark.read.parquet(f"{VersionedFolder(spark, folder).latest()}/table")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the input rejected by the latest run."""
    return spark.read.parquet(f"{VersionedFolder(spark, folder).latest()}/quarantine")


def read_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest report's text file into ``line_no`` and ``line`` columns."""
    text = spark.read.text(
        f"{VersionedFolder(spark, folder).latest()}/text", wholetext=True
    )
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    return text.select(F.posexplode(lines)).selectExpr(
        "pos + 1 AS line_no", "col AS line"
    )


def write_dataset_reports(
    report: DataFrame,
    datasets: DataFrame,
    folder: str,
    n: int,
    *,
    rejected: DataFrame | None = None,
) -> None:
    """Publish one report per ``dataset`` in ``datasets``. Reports for other datasets are unchanged."""
    with VersionedFolder(report.sparkSession, folder).new_version() as path:
        stored_report = _write_tables(
            datasets.join(report, "dataset", "left"), rejected, path
        )
        format_report(stored_report, n, ["dataset"]).write.partitionBy("dataset").text(
            f"{path}/text"
        )


def read_dataset_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of the latest report for each dataset."""
    version_dfs = [
        spark.read.parquet(f"{version.path}/table").withColumn(
            "version", F.lit(version.number)
        )
        for version in VersionedFolder(spark, folder).newest_first()
    ]
    if not version_dfs:
        raise FileNotFoundError(f"nothing complete has been written to {folder}")
    all_reports = reduce(DataFrame.unionByName, version_dfs)
    latest_versions = all_reports.groupBy("dataset").agg(
        F.max("version").alias("version")
    )
    # A dataset without triples is stored as a tombstone row with a null kind, which supersedes its older reports.
    return (
        all_reports.join(latest_versions, ["dataset", "version"])
        .drop("version")
        .filter("kind IS NOT NULL")
    )
