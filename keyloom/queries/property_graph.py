"""Queries on the property graph, which connects properties that may form non-keys together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.sets import format_set
from keyloom.operators import property_graph as graphs
from keyloom.operators.values import collision_graph
from keyloom.queries import sql
from keyloom.queries.common import (
    read_combined_graph,
    flatten_for_output,
    read_main_graph,
)
from keyloom.scratch import stores_result

OVERLAP_CTE = """overlap AS MATERIALIZED (
    SELECT a.predicate AS src, b.predicate AS dst, count(*) AS overlap
    FROM exceptions a JOIN exceptions b USING (subject) WHERE a.predicate <= b.predicate
    GROUP BY ALL HAVING count(*) >= 2),
adjacency AS MATERIALIZED (
    SELECT v.src AS predicate, v.overlap AS exceptions,
           coalesce(list(if(e.src = v.src, e.dst, e.src)) FILTER (e.src <> e.dst), []) AS neighbours
    FROM overlap v JOIN overlap e ON v.src IN (e.src, e.dst) WHERE v.src = v.dst GROUP BY ALL)"""

CLIQUES_CTE = """cliques(properties, common) AS (
    SELECT [predicate], neighbours FROM adjacency
    UNION ALL
    SELECT list_append(properties, predicate), list_intersect(common, neighbours)
    FROM (SELECT *, unnest(common) AS predicate FROM cliques) JOIN adjacency USING (predicate)
    WHERE predicate > properties[-1]),
candidates AS MATERIALIZED (SELECT properties FROM cliques WHERE len(common) = 0)"""

COMBINED_OVERLAP_CTES = (
    sql.graph(sql.COMBINED_SUBQUERY),
    sql.SHARED_VALUES_CTE,
    OVERLAP_CTE,
)


def _compute_combined_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.compute_property_overlap(
        collision_graph(read_combined_graph(spark, folder))
    )


@stores_result
def property_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find the property pairs with enough exceptions in common to form a non-key together."""
    return graphs.compute_property_overlap(
        collision_graph(read_main_graph(spark, folder))
    )


PROPERTY_OVERLAP_SQL = sql.build_query(
    sql.graph(), sql.SHARED_VALUES_CTE, OVERLAP_CTE, "SELECT * FROM overlap"
)


@stores_result
def property_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Return the property graph as an adjacency list with each property's exception count."""
    return graphs.build_property_graph(
        _compute_combined_overlap(spark, folder)
    ).withColumn("neighbours", format_set("neighbours"))


PROPERTY_GRAPH_SQL = sql.build_query(
    *COMBINED_OVERLAP_CTES,
    """SELECT predicate, exceptions, len(neighbours) AS degree,
              coalesce(array_to_string(list_sort(neighbours), ','), '') AS neighbours FROM adjacency""",
)


@stores_result
def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Split the properties into connected components that can be searched independently."""
    return graphs.find_property_components(_compute_combined_overlap(spark, folder))


CONNECTED_COMPONENTS_SQL = sql.build_query(
    *COMBINED_OVERLAP_CTES,
    sql.components("overlap"),
    "SELECT vertex AS predicate, component FROM components",
)


@stores_result
def component_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each component's properties and edges, to estimate search cost in advance."""
    return graphs.summarize_components(_compute_combined_overlap(spark, folder)).select(
        "component",
        format_set("properties").alias("properties"),
        format_set(
            F.expr("sort_array(transform(edges, e -> concat(e.src, ' ', e.dst)))")
        ).alias("edges"),
        F.expr("bigint(size(properties)) AS vertex_count"),
        F.expr("bigint(size(edges)) AS edge_count"),
    )


COMPONENT_SUMMARY_SQL = sql.build_query(
    *COMBINED_OVERLAP_CTES,
    sql.components("overlap"),
    """SELECT component, string_agg(src, ',' ORDER BY src) FILTER (src = dst) AS properties,
              coalesce(string_agg(src || ' ' || dst, ',' ORDER BY src || ' ' || dst) FILTER (src < dst), '') AS edges,
              count(*) FILTER (src = dst) AS vertex_count, count(*) FILTER (src < dst) AS edge_count
       FROM overlap JOIN components ON src = vertex GROUP BY ALL""",
)


@stores_result
def candidate_non_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the maximal cliques of the property graph; every non-key is a subset of one."""
    return flatten_for_output(
        graphs.find_candidate_non_keys(_compute_combined_overlap(spark, folder)),
        "properties",
        "arity",
    )


CANDIDATE_NON_KEYS_SQL = sql.build_query(
    *COMBINED_OVERLAP_CTES,
    CLIQUES_CTE,
    "SELECT array_to_string(c.properties, ',') AS properties, len(c.properties)::INT AS arity FROM candidates c",
)


@stores_result
def candidate_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each candidate against the data to determine whether it is itself a non-key."""
    evaluated_candidates = graphs.evaluate_candidates(
        read_combined_graph(spark, folder)
    )
    return flatten_for_output(
        evaluated_candidates, "properties", "arity", "largest_group", "is_non_key"
    )


CANDIDATE_VERDICTS_SQL = sql.build_query(
    *COMBINED_OVERLAP_CTES,
    CLIQUES_CTE,
    sql.choices("candidates"),
    """SELECT array_to_string(c.properties, ',') AS properties, len(c.properties)::INT AS arity,
              coalesce(max(group_size), 0) AS largest_group, coalesce(max(group_size), 0) >= 2 AS is_non_key
       FROM candidates c LEFT JOIN choices USING (properties) GROUP BY c.properties""",
)
