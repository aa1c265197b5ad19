"""Queries that discover the non-keys and almost-keys of an entire graph."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.sets import format_set
from keyloom.operators import families
from keyloom.operators.collisions import with_collision_counts
from keyloom.operators.discovery import discover, discover_from_index, sweep_thresholds
from keyloom.operators.sampling import sample_subjects
from keyloom.operators.search import Measure
from keyloom.operators.support import with_support
from keyloom.plans.resumable import Paused, run_resumable
from keyloom.plans.triple_store import read_collision_index, write_collision_index
from keyloom.queries import sql
from keyloom.queries.common import REPORT_COLUMNS, flatten_for_output, read_main_graph
from keyloom.scratch import new_scratch_path, stores_result
from keyloom.sources import reports
from keyloom.sources.tables import read_table

COMPLEMENTS_CTE = """complements AS (
    SELECT coalesce(properties, []) AS non_key,
           list_filter(everything, lambda p: NOT list_contains(coalesce(properties, []), p)) AS complement
    FROM (SELECT scope, list(predicate ORDER BY predicate) AS everything FROM universe GROUP BY ALL)
    LEFT JOIN maximal USING (scope))"""


@stores_result
def non_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the maximal property sets on which at least two subjects collide, with their largest group size."""
    result = discover(read_main_graph(spark, folder), 2, sized=True)
    return flatten_for_output(result.non_keys, "properties", "arity", "largest_group")


NON_KEYS_SQL = sql.build_query(
    sql.discovery_ctes(2),
    """SELECT array_to_string(properties, ',') AS properties, arity, largest_group
       FROM report JOIN colliding_sets USING (properties)""",
)


@stores_result
def almost_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the minimal property sets that identify subjects, allowing collision groups of size two."""
    keys = discover(read_main_graph(spark, folder), 3).keys()
    return flatten_for_output(
        keys.withColumn("threshold", F.lit(2)), "threshold", "properties", "arity"
    )


ALMOST_KEYS_SQL = sql.build_query(
    sql.discovery_ctes(3),
    f"SELECT * EXCLUDE (kind) FROM ({sql.REPORT_SELECT}) WHERE kind = 'almost_key'",
)


def _compute_complements(spark: SparkSession, folder: str) -> DataFrame:
    result = discover(read_main_graph(spark, folder), 2)
    return families.compute_non_key_complements(result.non_keys, result.universe)


@stores_result
def non_key_complements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each maximal non-key's complement. Adding any property from it turns the non-key into a key."""
    return _compute_complements(spark, folder).select(
        format_set("non_key").alias("non_key"),
        format_set("complement").alias("complement"),
        F.size("complement").alias("complement_size"),
    )


NON_KEY_COMPLEMENTS_SQL = sql.build_query(
    sql.discovery_ctes(2),
    COMPLEMENTS_CTE,
    """SELECT coalesce(array_to_string(c.non_key, ','), '') AS non_key,
              coalesce(array_to_string(c.complement, ','), '') AS complement, len(c.complement)::INT AS complement_size
       FROM complements c""",
)


@stores_result
def rank_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the properties by how many maximal non-keys they would turn into keys."""
    return families.rank_properties(_compute_complements(spark, folder))


RANK_PROPERTIES_SQL = sql.build_query(
    sql.discovery_ctes(2),
    COMPLEMENTS_CTE,
    """SELECT predicate, count(*) AS complements, (row_number() OVER (ORDER BY count(*) DESC, predicate))::INT AS place
       FROM (SELECT unnest(complement) AS predicate FROM complements) GROUP BY predicate""",
)


@stores_result
def keys_by_exception_count(spark: SparkSession, folder: str) -> DataFrame:
    """Discover keys using the stricter exception count measure: fewer than ten colliding subjects in total."""
    result = discover(read_main_graph(spark, folder), 10, measure=Measure.EXCEPTIONS)
    return flatten_for_output(
        with_collision_counts(result.report(), result.shared),
        *REPORT_COLUMNS,
        "exceptions",
    )


KEYS_BY_EXCEPTION_COUNT_SQL = sql.build_query(
    sql.graph(),
    sql.collision_ctes(2),
    sql.border_ctes(10, "(FROM colliding_sets WHERE exceptions >= 10)"),
    """SELECT kind, threshold, array_to_string(properties, ',') AS properties, arity,
              coalesce(exceptions, 0) AS exceptions
       FROM report LEFT JOIN colliding_sets USING (properties)""",
)


@stores_result
def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report non-keys and almost-keys at four thresholds to help choose an error tolerance."""
    report = sweep_thresholds(read_main_graph(spark, folder), [2, 3, 5, 10]).report()
    return flatten_for_output(report, "n", "kind", "properties", "arity")


THRESHOLD_SWEEP_SQL = sql.build_query(
    sql.discovery_ctes(
        "scope", "(SELECT *, unnest([2, 3, 5, 10]) AS n FROM triples)", "n"
    ),
    "SELECT scope AS n, kind, array_to_string(properties, ',') AS properties, arity FROM report",
)


@stores_result
def wide_schema_non_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the maximal non-keys, of any size, of a sparse graph with hundreds of properties."""
    return flatten_for_output(
        discover(read_table(spark, folder, "infobox_triples"), 2).non_keys,
        "properties",
        "arity",
    )


WIDE_SCHEMA_NON_KEYS_SQL = sql.build_query(
    sql.graph("infobox_triples"),
    """agreements AS MATERIALIZED (
        SELECT DISTINCT list_sort(list(DISTINCT predicate)) AS agreed
        FROM graph a JOIN graph b USING (predicate, object)
        WHERE a.subject < b.subject GROUP BY a.subject, b.subject)""",
    """SELECT array_to_string(agreed, ',') AS properties, len(agreed)::INT AS arity FROM agreements a
       WHERE NOT EXISTS (FROM agreements b WHERE len(b.agreed) > len(a.agreed) AND list_has_all(b.agreed, a.agreed))""",
)


@stores_result
def wide_schema_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find all minimal keys with nonzero support in the wide-schema graph, with no limit on key size."""
    triples = read_table(spark, folder, "infobox_triples")
    keys = with_support(discover(triples, 2).keys(), triples).filter("support > 0")
    return flatten_for_output(keys, "properties", "arity", "support")


@stores_result
def capped_key_search(spark: SparkSession, folder: str) -> DataFrame:
    """Search a wide schema for keys of up to three properties, flagging non-keys at that limit."""
    report = discover(
        read_table(spark, folder, "infobox_triples"), 2, max_size=3
    ).report()
    return flatten_for_output(report, "kind", "properties", "arity", "at_cap")


CAPPED_KEY_SEARCH_SQL = sql.build_query(
    sql.graph("infobox_triples"),
    sql.collision_ctes(2, max_size=3),
    sql.border_ctes(2),
    f"SELECT kind, properties, arity, kind = 'non_key' AND arity = 3 AS at_cap FROM ({sql.REPORT_SELECT}) WHERE arity <= 3",
)


@stores_result
def sampled_non_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Preview non-keys on a 20% sample of subjects. Some may be missed, but there are no false positives."""
    return flatten_for_output(
        discover(sample_subjects(read_main_graph(spark, folder), 0.2), 2).non_keys,
        "properties",
        "arity",
    )


@stores_result
def write_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the text report of 3-non-keys and 2-almost-keys, then read it back and return its lines."""
    output = new_scratch_path(spark, "key-report")
    reports.write_key_report(
        discover(read_main_graph(spark, folder), 3).report(), output, 3
    )
    return reports.read_report_lines(spark, output)


KEY_REPORT_LINES_SQL = sql.build_query(
    sql.discovery_ctes(3),
    "written AS (SELECT kind, 'Set(' || array_to_string(properties, ', ') || ')' AS text FROM report)",
    """SELECT unnest([1, 2, 3, 4, 5]) AS line_no,
              unnest(['3-nonKeys: ', non_keys, '', '2-almostKeys: ', keys]) AS line
       FROM (SELECT concat('Set(', string_agg(text, ', ' ORDER BY text) FILTER (kind = 'non_key'), ')') AS non_keys,
                    concat('Set(', string_agg(text, ', ' ORDER BY text) FILTER (kind = 'almost_key'), ')') AS keys
             FROM written)""",
)


@stores_result
def indexed_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the collision index, then report 5-non-keys and 4-almost-keys using only the index."""
    index_dir = new_scratch_path(spark, "collision-index")
    write_collision_index(read_main_graph(spark, folder), index_dir)
    return flatten_for_output(
        discover_from_index(*read_collision_index(spark, index_dir), 5).report(),
        *REPORT_COLUMNS,
    )


INDEXED_KEY_REPORT_SQL = sql.build_query(sql.discovery_ctes(5), sql.REPORT_SELECT)


@stores_result
def resumable_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Discover keys in two runs: stop after the first search level, then resume from the checkpoints."""
    triples = read_main_graph(spark, folder)
    work_dir = new_scratch_path(spark, "saved-steps")
    output = new_scratch_path(spark, "key-report")
    with suppress(Paused):
        run_resumable(triples, 3, work_dir, output, max_steps=4)
    return flatten_for_output(
        run_resumable(triples, 3, work_dir, output), *REPORT_COLUMNS
    )


KEY_REPORT_SQL = sql.build_query(sql.discovery_ctes(3), sql.REPORT_SELECT)
