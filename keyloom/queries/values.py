"""Queries on properties and the groups of subjects that share their values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import collisions, values
from keyloom.operators.families import create_family
from keyloom.plans.triple_store import read_collision_index, write_collision_index
from keyloom.queries import sql
from keyloom.queries.common import read_combined_graph, read_main_graph
from keyloom.scratch import broadcast_if_small, new_scratch_path, stores_result
from keyloom.sources.tables import read_table

MEMBER_COLUMNS = ("predicate", "object", "subject", "group_size")

MAXIMAL_GROUPS_CTE = """member_lists AS (
    SELECT predicate, min(object) AS object, members
    FROM (SELECT predicate, object, list(subject ORDER BY subject) AS members FROM shared GROUP BY ALL) GROUP BY ALL),
contained AS (
    SELECT predicate, a.object FROM shared a JOIN shared b USING (predicate, subject)
    WHERE a.group_size < b.group_size
    GROUP BY predicate, a.object, a.group_size, b.object HAVING count(*) = a.group_size),
maximal_groups AS (
    SELECT predicate, object, len(members) AS group_size
    FROM member_lists ANTI JOIN contained USING (predicate, object))"""


@stores_result
def select_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the graph to the properties used by the declared keys."""
    declared_keys = broadcast_if_small(read_table(spark, folder, "declared_keys"))
    return values.select_properties(
        read_main_graph(spark, folder), declared_keys
    ).distinct()


SELECT_PROPERTIES_SQL = """
    SELECT DISTINCT subject, predicate, object FROM triples
    WHERE predicate IN (SELECT unnest(properties) FROM declared_keys)"""


@stores_result
def property_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct properties available for key discovery."""
    return values.build_property_catalog(read_combined_graph(spark, folder))


PROPERTY_CATALOG_SQL = sql.build_query(
    sql.graph(sql.COMBINED_SUBQUERY), "SELECT DISTINCT predicate FROM graph"
)


@stores_result
def value_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct subjects for each property-value pair."""
    return values.compute_value_groups(read_main_graph(spark, folder))


VALUE_GROUPS_SQL = "SELECT predicate, object, count(DISTINCT subject) AS group_size FROM triples GROUP BY ALL"


@stores_result
def shared_value_groups(spark: SparkSession, folder: str) -> DataFrame:
    """List the members of every value group with at least two subjects."""
    return values.find_shared_value_groups(read_main_graph(spark, folder)).select(
        *MEMBER_COLUMNS
    )


SHARED_VALUE_GROUPS_SQL = sql.build_query(
    sql.graph(), sql.SHARED_VALUES_CTE, "SELECT * FROM shared"
)


@stores_result
def single_property_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the properties that uniquely identify subjects on their own, regardless of threshold."""
    return values.find_single_property_keys(read_combined_graph(spark, folder))


SINGLE_PROPERTY_KEYS_SQL = sql.build_query(
    sql.graph(sql.COMBINED_SUBQUERY),
    sql.SHARED_VALUES_CTE,
    "SELECT predicate FROM graph EXCEPT SELECT predicate FROM shared",
)


@stores_result
def property_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """List each property's exceptions: subjects that share a value with another subject."""
    return values.find_property_exceptions(
        values.collision_graph(read_main_graph(spark, folder))
    )


PROPERTY_EXCEPTIONS_SQL = sql.build_query(
    sql.graph(), sql.SHARED_VALUES_CTE, "SELECT * FROM exceptions"
)


@stores_result
def maximal_value_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the distinct shared value groups not contained in a larger group of the same property."""
    return values.find_maximal_value_groups(
        values.find_shared_value_groups(read_main_graph(spark, folder))
    ).drop("group")


MAXIMAL_VALUE_GROUPS_SQL = sql.build_query(
    sql.graph(),
    sql.SHARED_VALUES_CTE,
    MAXIMAL_GROUPS_CTE,
    "SELECT * FROM maximal_groups",
)


@stores_result
def collision_index(spark: SparkSession, folder: str) -> DataFrame:
    """Store an index of each property's maximal groups, reusable for key discovery at any threshold."""
    index_path = new_scratch_path(spark, "collision-index")
    write_collision_index(read_combined_graph(spark, folder), index_path)
    members, _ = read_collision_index(spark, index_path)
    return members.select(*MEMBER_COLUMNS)


COLLISION_INDEX_SQL = sql.build_query(
    sql.graph(sql.COMBINED_SUBQUERY),
    sql.SHARED_VALUES_CTE,
    MAXIMAL_GROUPS_CTE,
    "SELECT * FROM shared SEMI JOIN maximal_groups USING (predicate, object)",
)


@stores_result
def collision_groups(spark: SparkSession, folder: str) -> DataFrame:
    """List the groups of films that share a cast member, a maker and a language."""
    film_properties = create_family(spark, [["cast", "madeBy", "spokenIn"]])
    value_columns = ["cast_value", "made_by", "spoken_in"]
    return collisions.find_collision_groups(
        read_main_graph(spark, folder), film_properties
    ).select(
        *(
            F.get("objects", index).alias(column)
            for index, column in enumerate(value_columns)
        ),
        "subject",
        "group_size",
    )


COLLISION_GROUPS_SQL = sql.build_query(
    sql.graph(),
    """SELECT a.object AS cast_value, b.object AS made_by, c.object AS spoken_in, subject,
              count(*) OVER (PARTITION BY a.object, b.object, c.object) AS group_size
       FROM graph a JOIN graph b USING (subject) JOIN graph c USING (subject)
       WHERE a.predicate = 'cast' AND b.predicate = 'madeBy' AND c.predicate = 'spokenIn' QUALIFY group_size >= 2""",
)
