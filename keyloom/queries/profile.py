"""Data profiling queries for choosing properties and a threshold before key discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import profile, thresholds
from keyloom.operators.collisions import score_property_pairs
from keyloom.operators.scopes import get_scope_members, build_scoped_graphs
from keyloom.operators.values import collision_graph
from keyloom.queries import sql
from keyloom.queries.common import TYPE, read_combined_graph, read_main_graph
from keyloom.scratch import materialize, stores_result


@stores_result
def property_collision_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each property's coverage, multiplicity and collisions."""
    return profile.collision_profile(read_combined_graph(spark, folder))


PROPERTY_COLLISION_PROFILE_SQL = sql.build_query(
    sql.graph(sql.COMBINED_SUBQUERY),
    """SELECT predicate, count(*) AS triples, count(DISTINCT subject) AS subjects,
              count(DISTINCT object) AS distinct_values, max(held) AS max_values, max(holders) AS largest_group,
              count(DISTINCT subject) FILTER (holders > 1) AS exceptions
       FROM (SELECT *, count(*) OVER (PARTITION BY predicate, subject) AS held,
                    count(*) OVER (PARTITION BY predicate, object) AS holders FROM graph)
       GROUP BY ALL""",
)


@stores_result
def top_shared_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each property's top ten shared values, to detect placeholders that invalidate keys."""
    return profile.get_top_shared_values(read_main_graph(spark, folder), 10)


TOP_SHARED_VALUES_SQL = """
    SELECT predicate, (row_number() OVER (PARTITION BY predicate ORDER BY group_size DESC, object))::INT AS place,
           object, group_size, group_size / subjects AS share
    FROM (SELECT predicate, object, count(DISTINCT subject) AS group_size FROM triples GROUP BY ALL)
    JOIN (SELECT predicate, count(DISTINCT subject) AS subjects FROM triples GROUP BY ALL) USING (predicate)
    WHERE group_size >= 2 QUALIFY place <= 10"""


@stores_result
def pair_collision_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each pair of co-occurring properties as a potential composite key."""
    return score_property_pairs(read_main_graph(spark, folder))


PAIR_COLLISION_SCORES_SQL = sql.build_query(
    sql.graph(),
    """SELECT src, dst, count(DISTINCT subject) AS support, max(size) AS largest_group,
              count(DISTINCT subject) FILTER (size > 1) AS exceptions
       FROM (SELECT a.predicate AS src, b.predicate AS dst, subject,
                    count(*) OVER (PARTITION BY a.predicate, b.predicate, a.object, b.object) AS size
             FROM graph a JOIN graph b USING (subject) WHERE a.predicate < b.predicate)
       GROUP BY ALL""",
)


@stores_result
def suggest_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a per-class threshold that separates accidental duplicates from legitimately shared values."""
    triples = read_main_graph(spark, folder)
    members = materialize(get_scope_members(triples, TYPE))
    suggestions = thresholds.suggest_threshold(
        build_scoped_graphs(triples, members, TYPE), ["scope"]
    )
    return (
        members.groupBy("scope")
        .agg(F.count("*").alias("members"))
        .join(suggestions, "scope", "left")
        .fillna({"n": 2})
        .fillna(0)
        .withColumnRenamed("scope", "class_term")
    )


@stores_result
def approx_property_distinctness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each property's distinctness, to shortlist key properties cheaply."""
    return profile.approx_distinctness(read_combined_graph(spark, folder))


@stores_result
def approx_hot_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find approximate heavy hitters (values in at least 0.5% of rows) that would dominate key discovery."""
    return profile.approx_hot_values(
        read_main_graph(spark, folder), share=0.005, error=0.001
    )


@stores_result
def approx_group_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 collision group sizes for each property."""
    return profile.approx_group_size_quantiles(
        read_main_graph(spark, folder), (50, 90, 99)
    )


@stores_result
def approx_property_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the shared exception count of each property pair, to preview the property graph."""
    return profile.approx_property_overlap(
        collision_graph(read_main_graph(spark, folder))
    )
