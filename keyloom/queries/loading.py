"""Queries for RDF ingestion, triple storage and change feed processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.changes import apply_states, get_latest_triple_states
from keyloom.operators.discovery import discover
from keyloom.operators.profile import compute_predicate_counts
from keyloom.operators.values import TRIPLE_COLUMNS
from keyloom.plans.key_reports import (
    merge_key_report,
    read_rdf,
    run_key_report,
    run_line_check,
)
from keyloom.plans.triple_store import TripleStore
from keyloom.queries import sql
from keyloom.queries.common import (
    FEED_NAMESPACES,
    REPORT_COLUMNS,
    flatten_for_output,
    read_main_graph,
)
from keyloom.scratch import materialize, new_scratch_path, stores_result
from keyloom.sources.ntriples import read_ntriples, write_ntriples
from keyloom.sources.rdfxml import parse_rdfxml
from keyloom.sources.reports import write_key_report
from keyloom.sources.store import overwrite_table
from keyloom.sources.tables import read_table, table_path


@stores_result
def validate_ntriples(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid, skipped and malformed lines per file, and quarantine the malformed ones."""
    return run_line_check(
        read_table(spark, folder, "ntriples_lines"),
        new_scratch_path(spark, "line-check"),
        ["file_id"],
    )


LINE_COUNTS_SQL = sql.build_query(
    sql.NTRIPLES_CTE,
    """SELECT file_id, count(*) AS total_lines, count(*) FILTER (triple) AS triple_lines,
              count(*) FILTER (skipped) AS skipped_lines,
              count(*) FILTER (NOT triple AND NOT skipped) AS malformed_lines,
              min(line_no) FILTER (NOT triple AND NOT skipped) AS first_malformed
       FROM (SELECT *, coalesce(term.subject <> '', false) AS triple,
                    regexp_matches(line, '^[[:space:]]*(#|$)') AS skipped
             FROM matched)
       GROUP BY ALL""",
)


@stores_result
def read_rdfxml(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the fetched RDF/XML documents into triples, and quarantine those that fail to parse."""
    parsed = parse_rdfxml(
        read_table(spark, folder, "rdfxml_files"), namespaces=FEED_NAMESPACES
    )
    overwrite_table(parsed.rejected, new_scratch_path(spark, "quarantine"))
    return parsed.triples.select("xml_id", *TRIPLE_COLUMNS)


@stores_result
def rdfxml_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end key report job on the RDF/XML documents with n = 3."""
    input_path = table_path(folder, "rdfxml_files")
    output_path = new_scratch_path(spark, "key-report")
    report = run_key_report(
        spark,
        input_path,
        "rdfxml",
        3,
        output_path,
        source_column="xml_id",
        namespaces=FEED_NAMESPACES,
    )
    return flatten_for_output(report, *REPORT_COLUMNS)


@stores_result
def load_triple_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load N-Triples and RDF/XML into one deduplicated triple store, and count triples per predicate."""
    ntriples_path = table_path(folder, "ntriples_lines")
    rdfxml_path = table_path(folder, "rdfxml_files")
    store = TripleStore(spark, new_scratch_path(spark, "triple-store"))
    store.load(
        {
            "ntriples": read_rdf(
                spark, ntriples_path, "ntriples", source_column="file_id"
            ),
            "rdfxml": read_rdf(
                spark,
                rdfxml_path,
                "rdfxml",
                source_column="xml_id",
                namespaces=FEED_NAMESPACES,
            ),
        }
    )
    return compute_predicate_counts(store.read())


@stores_result
def export_ntriples(spark: SparkSession, folder: str) -> DataFrame:
    """Write the graph's distinct triples as N-Triples files for other RDF tools, and read them back."""
    output_path = new_scratch_path(spark, "export")
    write_ntriples(read_main_graph(spark, folder).distinct(), output_path)
    return read_ntriples(spark, output_path).triples.select(*TRIPLE_COLUMNS)


DISTINCT_TRIPLES_SQL = "SELECT DISTINCT subject, predicate, object FROM triples"


@stores_result
def merge_triple_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Store the graph, merge in the change feed of added and deleted triples, and return the result."""
    store = TripleStore(spark, new_scratch_path(spark, "triple-store"))
    store.add(read_main_graph(spark, folder))
    store.merge(read_table(spark, folder, "triple_changes"))
    return store.read()


CHANGED_GRAPH_SQL = sql.build_query(sql.CHANGED_GRAPH_CTE, "SELECT * FROM changed")


@stores_result
def refresh_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored report after applying the change feed, and label entries kept, gained or lost."""
    original_triples = read_main_graph(spark, folder)
    latest_states = materialize(
        get_latest_triple_states(read_table(spark, folder, "triple_changes"))
    )
    updated_triples = materialize(apply_states(original_triples, latest_states))
    graphs = original_triples.withColumn("changed", F.lit(False)).union(
        updated_triples.withColumn("changed", F.lit(True))
    )
    reports = materialize(discover(graphs, 2, by=["changed"]).report())
    output_path = new_scratch_path(spark, "key-report")
    write_key_report(
        reports.filter("NOT changed").drop("changed"), output_path, 2, text=False
    )
    report_changes = merge_key_report(
        reports.filter("changed").drop("changed"), output_path, 2
    )
    return flatten_for_output(report_changes, "kind", "properties", "arity", "status")


REPORT_CHANGES_SQL = sql.build_query(
    sql.CHANGED_GRAPH_CTE,
    sql.discovery_ctes(2, "before_and_after", "version"),
    """SELECT kind, array_to_string(r.properties, ',') AS properties, arity,
              CASE WHEN count(*) = 2 THEN 'kept' WHEN min(scope) = 'after' THEN 'gained' ELSE 'lost' END AS status
       FROM report r GROUP BY kind, r.properties, arity""",
)
