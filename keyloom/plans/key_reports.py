"""Jobs that build and publish key reports from raw files or tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.columns import discover_in_table
from keyloom.operators.discovery import validate_threshold, compare_reports, discover
from keyloom.operators.search import Measure
from keyloom.operators.values import drop_incomplete_triples
from keyloom.scratch import materialize, temporary_tables
from keyloom.sources.ntriples import count_lines, parse_ntriples, read_lines
from keyloom.sources.parsed import ParseResult
from keyloom.sources.rdfxml import parse_rdfxml, read_documents
from keyloom.sources.reports import (
    read_dataset_reports,
    read_key_report,
    write_dataset_reports,
    write_key_report,
)
from keyloom.sources.store import overwrite_table
from keyloom.sources.tables import create_single_column_df

SYNTAXES = ("ntriples", "rdfxml")


def read_rdf(
    spark: SparkSession,
    path: str,
    syntax: str,
    *,
    source_column: str | None = None,
    namespaces: Sequence[str] = (),
) -> ParseResult:
    """Read N-Triples or RDF/XML, collecting malformed input as rejected rows.

    ``path`` points to raw files. If ``source_column`` is set, it points to a Parquet table with a
    ``line`` (N-Triples) or ``content`` (RDF/XML) column, where ``source_column`` identifies the document.
    """
    if syntax not in SYNTAXES:
        raise ValueError(
            f"unknown syntax {syntax!r}; choose one of {', '.join(SYNTAXES)}"
        )
    if source_column is not None:
        raw = spark.read.parquet(path).withColumn(
            "source", F.col(source_column).cast("string")
        )
    else:
        raw = (
            read_lines(spark, path)
            if syntax == "ntriples"
            else read_documents(spark, path)
        )
    if syntax == "ntriples":
        return parse_ntriples(raw, drop_malformed=True)
    return parse_rdfxml(raw, namespaces=namespaces)


def run_line_check(
    lines: DataFrame, output: str, by: Sequence[str] = ("source",)
) -> DataFrame:
    """Validate numbered N-Triples lines before a run: write per-file ``counts`` and ``quarantine`` rejected lines."""
    overwrite_table(parse_ntriples(lines).rejected, f"{output}/quarantine")
    return overwrite_table(count_lines(lines, by), f"{output}/counts")


def run_key_report(
    spark: SparkSession,
    path: str,
    syntax: str,
    n: int,
    output: str,
    *,
    source_column: str | None = None,
    namespaces: Sequence[str] = (),
    in_parts: bool = False,
    measure: Measure | str = Measure.LARGEST_GROUP,
    max_size: int | None = None,
) -> DataFrame:
    """Read a graph, find its n-non-keys and (n-1)-almost-keys, and publish the report to ``output``.

    Malformed input is quarantined alongside the report. A failed run leaves the previous report intact.
    See ``read_rdf``, ``ParseResult.graph`` and ``discover`` for the keyword arguments.
    """
    validate_threshold(n)
    with temporary_tables(spark):
        parsed = read_rdf(
            spark, path, syntax, source_column=source_column, namespaces=namespaces
        )
        graph = materialize(drop_incomplete_triples(parsed.graph(in_parts=in_parts)))
        report = discover(graph, n, measure=measure, max_size=max_size).report()
        return write_key_report(report, output, n, rejected=parsed.rejected)


def run_dataset_reports(
    spark: SparkSession,
    path: str,
    n: int,
    output: str,
    *,
    only: Sequence[str] | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Publish one report per ``dataset=name`` partition of N-Triples files, using a single search.

    If ``only`` is set, just those datasets are read and their reports replaced. Returns the current
    reports of all datasets. ``in_parts`` is passed to ``ParseResult.graph``.
    """
    validate_threshold(n)
    lines = read_lines(spark, path, "dataset string").fillna({"dataset": ""})
    if only is None:
        datasets = lines.select("dataset").distinct()
    else:
        datasets = create_single_column_df(
            spark, "dataset", sorted(set(only)), "string"
        )
        lines = lines.filter(F.col("dataset").isin(list(only)))
    with temporary_tables(spark):
        parsed = parse_ntriples(lines, drop_malformed=True)
        graphs = materialize(
            drop_incomplete_triples(parsed.graph(in_parts=in_parts), ["dataset"])
        )
        report = discover(graphs, n, by=["dataset"]).report()
        write_dataset_reports(report, datasets, output, n, rejected=parsed.rejected)
    return read_dataset_reports(spark, output)


def run_table_report(
    table: DataFrame,
    subject_column: str,
    columns: Sequence[str] | None,
    n: int,
    output: str,
) -> DataFrame:
    """Publish a report of which combinations of ``columns`` identify a table's subjects and which do not."""
    with temporary_tables(table.sparkSession):
        return write_key_report(
            discover_in_table(table, subject_column, columns, n).report(),
            output,
            n,
            text=False,
        )


def merge_key_report(report: DataFrame, output: str, n: int) -> DataFrame:
    """Merge ``report`` into the stored report, inserting new rows and deleting those no longer present.

    Returns every row of either report with its ``status``. The write is skipped if nothing changed.
    """
    changes = materialize(
        compare_reports(read_key_report(report.sparkSession, output), report)
    )
    if not changes.filter("status != 'kept'").isEmpty():
        write_key_report(
            changes.filter("status != 'lost'").drop("status"), output, n, text=False
        )
    return changes
