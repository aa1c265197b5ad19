"""Queries for functional dependencies between properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators import dependencies
from keyloom.queries import sql
from keyloom.queries.common import flatten_for_output, read_main_graph
from keyloom.scratch import stores_result


@stores_result
def property_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Find the minimal non-key property sets that determine another, possibly redundant, property."""
    result = dependencies.property_dependencies(read_main_graph(spark, folder))
    return flatten_for_output(result, "properties", "dependent", "arity", "evidence")


PROPERTY_DEPENDENCIES_SQL = sql.build_query(
    sql.graph(),
    sql.collision_ctes(2),
    """holders AS MATERIALIZED (
        SELECT properties, objects, subject, predicate AS dependent, object
        FROM collisions JOIN graph USING (subject) WHERE NOT list_contains(properties, predicate))""",
    """tested_groups AS (
        SELECT properties, dependent, list(DISTINCT subject) AS members, max(sharing) = len(members) AS agrees
        FROM (SELECT *, count(*) OVER (PARTITION BY properties, objects, dependent, object) AS sharing FROM holders)
        GROUP BY properties, objects, dependent HAVING len(members) > 1)""",
    """determining AS MATERIALIZED (
        SELECT properties AS names, dependent, count(DISTINCT subject) AS evidence
        FROM (SELECT properties, dependent, agrees, unnest(members) AS subject FROM tested_groups)
        GROUP BY ALL HAVING bool_and(agrees))""",
    """SELECT array_to_string(names, ',') AS properties, dependent, len(names)::INT AS arity, evidence
       FROM determining a WHERE NOT EXISTS (
           FROM determining b
           WHERE b.dependent = a.dependent AND len(b.names) < len(a.names) AND list_has_all(a.names, b.names))""",
)
