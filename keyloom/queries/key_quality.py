"""Queries that measure the quality of discovered and declared keys and list their violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators import coverage, explanations
from keyloom.operators.declared import find_key_extensions
from keyloom.operators.discovery import discover
from keyloom.plans.curation import run_key_validation, run_violation_listing
from keyloom.queries import sql
from keyloom.queries.common import flatten_for_output, read_main_graph
from keyloom.scratch import new_scratch_path, stores_result
from keyloom.sources.tables import read_table

SUBJECT_PAIR_RENAMES = {"first_subject": "subject_a", "last_subject": "subject_b"}


@stores_result
def key_support(spark: SparkSession, folder: str) -> DataFrame:
    """Count the subjects each key applies to, and flag keys with zero support as vacuous."""
    triples = read_main_graph(spark, folder)
    support = coverage.compute_key_support(triples, discover(triples, 2).keys())
    return flatten_for_output(
        support, "properties", "arity", "support", "coverage", "vacuous"
    )


KEY_SUPPORT_SQL = sql.build_query(
    sql.discovery_ctes(2),
    sql.choices("keys"),
    """SELECT array_to_string(k.properties, ',') AS properties, len(k.properties)::INT AS arity,
              count(DISTINCT subject) AS support,
              count(DISTINCT subject) / (SELECT count(DISTINCT subject) FROM graph) AS coverage,
              count(subject) = 0 AS vacuous
       FROM keys k LEFT JOIN choices USING (properties) GROUP BY k.properties""",
)


@stores_result
def key_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select a small set of 2-almost-keys that together cover as many subjects as possible."""
    triples = read_main_graph(spark, folder)
    cover = coverage.select_greedy_key_cover(triples, discover(triples, 3).keys())
    return flatten_for_output(
        cover, "place", "properties", "new_subjects", "covered_subjects"
    )


@stores_result
def non_key_witnesses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shared values and two example subjects from each maximal non-key's largest collision group."""
    witnesses = explanations.find_non_key_witnesses(
        read_main_graph(spark, folder)
    ).withColumnsRenamed(SUBJECT_PAIR_RENAMES)
    return flatten_for_output(
        witnesses, "properties", "group_size", "objects", "subject_a", "subject_b"
    )


@stores_result
def almost_key_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """List the subject pairs that collide on a 2-almost-key. These are likely duplicates or data errors."""
    pairs = explanations.find_exception_pairs(
        read_main_graph(spark, folder)
    ).withColumnsRenamed(SUBJECT_PAIR_RENAMES)
    return flatten_for_output(pairs, "properties", "subject_a", "subject_b")


ALMOST_KEY_EXCEPTIONS_SQL = sql.build_query(
    sql.discovery_ctes(3),
    sql.choices("keys"),
    """SELECT DISTINCT array_to_string(a.properties, ',') AS properties, a.subject AS subject_a, b.subject AS subject_b
       FROM choices a JOIN choices b USING (properties, objects) WHERE a.subject < b.subject""",
)


@stores_result
def validate_declared_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all declared keys against the graph in one run."""
    declared_keys = read_table(spark, folder, "declared_keys")
    return run_key_validation(
        read_main_graph(spark, folder),
        declared_keys,
        new_scratch_path(spark, "key-validation"),
    )


DECLARED_KEY_VERDICTS_SQL = sql.build_query(
    sql.graph(),
    sql.DECLARED,
    sql.choices("declared"),
    """SELECT key_id, count(DISTINCT subject) AS support, coalesce(max(group_size), 0) AS largest_group,
              count(DISTINCT subject) FILTER (group_size > 1) AS exceptions, largest_group <= max_group AS holds
       FROM declared LEFT JOIN choices USING (properties) GROUP BY key_id, max_group""",
)


@stores_result
def declared_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List every subject that violates a declared key, with the colliding values."""
    declared_keys = read_table(spark, folder, "declared_keys")
    violations = run_violation_listing(
        read_main_graph(spark, folder),
        declared_keys,
        new_scratch_path(spark, "key-validation"),
    )
    return flatten_for_output(violations, *violations.columns)


DECLARED_KEY_VIOLATIONS_SQL = sql.build_query(
    sql.graph(),
    sql.DECLARED,
    sql.choices("declared"),
    """SELECT key_id, array_to_string(objects, ' | ') AS objects, subject, group_size
       FROM declared JOIN choices USING (properties) WHERE group_size > max_group""",
)


@stores_result
def declared_key_extensions(spark: SparkSession, folder: str) -> DataFrame:
    """For each violated declared key, suggest the single-property extensions that would make it valid."""
    return find_key_extensions(
        read_main_graph(spark, folder), read_table(spark, folder, "declared_keys")
    )


DECLARED_KEY_EXTENSIONS_SQL = sql.build_query(
    sql.graph(),
    sql.DECLARED,
    """extended AS (
        SELECT key_id, max_group, predicate AS added, list_sort(list_append(properties, predicate)) AS properties
        FROM declared JOIN (SELECT DISTINCT predicate FROM graph) ON NOT list_contains(properties, predicate))""",
    sql.choices(
        "(SELECT properties FROM declared UNION SELECT properties FROM extended)"
    ),
    """SELECT key_id, added, count(DISTINCT subject) AS support, max(group_size) AS largest_group
       FROM extended JOIN choices USING (properties)
       WHERE key_id IN (SELECT key_id FROM declared JOIN choices USING (properties) WHERE group_size > max_group)
       GROUP BY key_id, added, max_group HAVING largest_group <= max_group""",
)
