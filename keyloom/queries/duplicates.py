"""Queries that detect and resolve duplicate subjects within a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators import duplicates
from keyloom.operators.declared import get_linking_keys
from keyloom.plans.curation import run_duplicate_merge, run_key_repair
from keyloom.queries import sql
from keyloom.queries.common import read_main_graph
from keyloom.scratch import new_scratch_path, stores_result
from keyloom.sources.tables import read_table

CLUSTER_CTES = (
    sql.graph(),
    sql.DECLARED,
    sql.choices("linking_keys"),
    """agreements AS (
        SELECT a.subject AS src, b.subject AS dst FROM choices a JOIN choices b USING (properties, objects)
        WHERE a.subject < b.subject)""",
    sql.components("agreements"),
)


@stores_result
def indistinguishable_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Find the subjects that no key can uniquely identify because another subject has all their values."""
    return duplicates.find_indistinguishable_subjects(read_main_graph(spark, folder))


INDISTINGUISHABLE_SUBJECTS_SQL = sql.build_query(
    sql.graph(),
    """described AS MATERIALIZED (
        SELECT subject, list(fact) AS description, arg_min(fact, holders) AS rarest
        FROM (SELECT subject, [predicate, object] AS fact, count(*) OVER (PARTITION BY fact) AS holders FROM graph)
        GROUP BY ALL)""",
    """SELECT a.subject, len(a.description) AS facts, count(*) FILTER (len(a.description) = len(b.description)) AS twins
       FROM described a JOIN (SELECT *, unnest(description) AS fact FROM described) b ON a.rarest = b.fact
       WHERE a.subject <> b.subject AND list_has_all(b.description, a.description) GROUP BY ALL""",
)


@stores_result
def duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the subjects that the linking keys identify as the same entity."""
    keys = get_linking_keys(read_table(spark, folder, "declared_keys"))
    return duplicates.cluster_duplicates(read_main_graph(spark, folder), keys)


DUPLICATE_CLUSTERS_SQL = sql.build_query(
    *CLUSTER_CTES,
    "SELECT vertex AS subject, component AS canonical, size AS cluster_size FROM components",
)


@stores_result
def merge_duplicate_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the graph, merging each duplicate cluster into one canonical subject with all its triples."""
    declared_keys = read_table(spark, folder, "declared_keys")
    return run_duplicate_merge(
        read_main_graph(spark, folder),
        declared_keys,
        new_scratch_path(spark, "merged-graph"),
    )


MERGED_GRAPH_SQL = sql.build_query(
    *CLUSTER_CTES,
    """SELECT DISTINCT coalesce(s.component, subject) AS subject, predicate, coalesce(o.component, object) AS object
       FROM graph LEFT JOIN components s ON graph.subject = s.vertex
       LEFT JOIN components o ON graph.object = o.vertex""",
)


@stores_result
def key_repair_set(spark: SparkSession, folder: str) -> DataFrame:
    """Select subjects to quarantine so that all linking keys hold exactly, with no unnecessary removals."""
    declared_keys = read_table(spark, folder, "declared_keys")
    return run_key_repair(
        read_main_graph(spark, folder),
        declared_keys,
        new_scratch_path(spark, "key-repair"),
    )
