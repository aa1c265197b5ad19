"""Queries over families of known non-keys. These do not read a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators import derivation, families
from keyloom.queries import sql
from keyloom.queries.common import flatten_for_output
from keyloom.scratch import stores_result
from keyloom.sources.tables import read_table

FAMILIES_CTE = """subsets(scope, properties) AS (
    SELECT DISTINCT family_id, list_sort(list_distinct(properties)) FROM property_sets
    WHERE len(list_distinct(properties)) > 0
    UNION
    SELECT scope, list_filter(properties, lambda p: p <> dropped)
    FROM (SELECT *, unnest(properties) AS dropped FROM subsets) WHERE len(properties) > 1),
named AS (SELECT scope, unnest(properties) AS predicate FROM subsets)"""

FAMILY_SETS_SELECT = "SELECT scope AS family_id, array_to_string(properties, ',') AS properties, arity FROM report"


def _compute_maximal_sets(spark: SparkSession, folder: str) -> DataFrame:
    return families.maximal_sets(
        families.normalize_sets(read_table(spark, folder, "property_sets")),
        ["family_id"],
    )


@stores_result
def maximal_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce each family of property sets to its maximal members."""
    return flatten_for_output(
        _compute_maximal_sets(spark, folder), "family_id", "properties", "arity"
    )


MAXIMAL_SETS_SQL = sql.build_query(
    FAMILIES_CTE,
    sql.border_ctes(2, "subsets", "named"),
    f"{FAMILY_SETS_SELECT} WHERE kind = 'non_key'",
)


@stores_result
def derive_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the minimal keys of each family from its non-keys."""
    keys = derivation.derive_keys(
        _compute_maximal_sets(spark, folder), by=["family_id"]
    )
    return flatten_for_output(keys, "family_id", "properties", "arity")


DERIVE_KEYS_SQL = sql.build_query(
    FAMILIES_CTE,
    sql.border_ctes(2, "subsets", "named"),
    f"{FAMILY_SETS_SELECT} WHERE kind = 'almost_key'",
)
