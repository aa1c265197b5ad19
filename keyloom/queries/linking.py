"""Entity linking queries between the main graph and a partner graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators import discovery
from keyloom.operators.declared import get_linking_keys
from keyloom.operators.labels import (
    count_agreement_patterns,
    learn_link_keys,
    evaluate_link_quality,
)
from keyloom.operators.linking import link_collectively
from keyloom.operators.support import with_support
from keyloom.plans.curation import run_fusion, run_linking, run_matcher
from keyloom.queries import sql
from keyloom.queries.common import flatten_for_output, read_main_graph
from keyloom.scratch import new_scratch_path, stores_result
from keyloom.sources.tables import read_table

AGREEMENTS_CTE = """decided AS (FROM link_labels WHERE is_same IS NOT NULL),
agreements AS MATERIALIZED (
    SELECT DISTINCT review_id, is_same, t.predicate
    FROM decided d JOIN triples t USING (subject)
    JOIN partner_triples p ON (p.subject, p.predicate, p.object) = (d.partner_subject, t.predicate, t.object))"""


def _read_both_graphs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_main_graph(spark, folder), read_table(spark, folder, "partner_triples")


@stores_result
def common_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the minimal 2-almost-keys that hold in both graphs and can serve as linking keys."""
    triples, partner_triples = _read_both_graphs(spark, folder)
    keys = with_support(
        discovery.find_common_keys([triples, partner_triples], 3), partner_triples
    )
    keys = with_support(keys.withColumnRenamed("support", "partner_support"), triples)
    return flatten_for_output(keys, "properties", "arity", "support", "partner_support")


COMMON_KEYS_SQL = sql.build_query(
    """in_both AS (
        SELECT '' AS scope, predicate FROM triples
        INTERSECT SELECT '', predicate FROM partner_triples WHERE object IS NOT NULL)""",
    sql.graph(
        f"(FROM {sql.BOTH_PUBLISHERS_SUBQUERY} SEMI JOIN in_both USING (predicate))",
        "publisher",
    ),
    sql.collision_ctes(3),
    sql.border_ctes(
        3, "(SELECT DISTINCT '' AS scope, properties FROM colliding_sets)", "in_both"
    ),
    sql.choices("keys"),
    """SELECT array_to_string(k.properties, ',') AS properties, len(k.properties)::INT AS arity,
              count(DISTINCT subject) FILTER (c.scope = 'ours') AS support,
              count(DISTINCT subject) FILTER (c.scope = 'partner') AS partner_support
       FROM keys k LEFT JOIN choices c USING (properties) GROUP BY k.properties""",
)


@stores_result
def link_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Discover 2-almost-keys in the main graph and use them to link its subjects to the partner's."""
    return run_linking(
        *_read_both_graphs(spark, folder), 3, new_scratch_path(spark, "linking")
    )


KEY_LINKS_SQL = sql.build_query(
    sql.discovery_ctes(3, sql.BOTH_PUBLISHERS_SUBQUERY, "publisher"),
    sql.choices("(FROM keys WHERE scope = 'ours')"),
    """SELECT a.subject, b.subject AS partner_subject, count(DISTINCT properties) AS key_count,
              min(array_to_string(properties, ',')) AS first_key
       FROM choices a JOIN choices b USING (properties, objects) WHERE a.scope = 'ours' AND b.scope = 'partner'
       GROUP BY ALL""",
)


@stores_result
def fuse_partner_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Link the graphs on the main graph's 2-almost-keys and merge them, excluding ambiguous links."""
    return run_fusion(
        *_read_both_graphs(spark, folder), 3, new_scratch_path(spark, "fusion")
    )


FUSED_GRAPH_SQL = sql.build_query(
    f"""accepted AS MATERIALIZED (
        SELECT subject AS ours, partner_subject AS theirs FROM ({KEY_LINKS_SQL})
        QUALIFY count(*) OVER (PARTITION BY ours) = 1 AND count(*) OVER (PARTITION BY theirs) = 1)""",
    """either AS (
        SELECT subject, predicate, object, 'main' AS publisher FROM triples
        UNION
        SELECT coalesce(s.ours, subject), predicate, coalesce(o.ours, object), 'partner'
        FROM partner_triples LEFT JOIN accepted s ON s.theirs = subject LEFT JOIN accepted o ON o.theirs = object
        WHERE object IS NOT NULL)""",
    """SELECT subject, predicate, object, if(count(*) = 2, 'both', min(publisher)) AS origin
       FROM either GROUP BY subject, predicate, object""",
)


@stores_result
def collective_linking(spark: SparkSession, folder: str) -> DataFrame:
    """Link the graphs on keys whose values are linked entities, iterating until no new links are found."""
    return link_collectively(
        *_read_both_graphs(spark, folder),
        get_linking_keys(read_table(spark, folder, "declared_keys")),
    )


@stores_result
def link_quality_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate link precision and recall against labelled pairs at four key discovery thresholds."""
    return evaluate_link_quality(
        *_read_both_graphs(spark, folder),
        read_table(spark, folder, "link_labels"),
        [2, 3, 5, 10],
    )


LINK_QUALITY_SQL = sql.build_query(
    "thresholds AS (SELECT unnest([2, 3, 5, 10]) AS n)",
    sql.discovery_ctes("scope", "(FROM triples, thresholds)", "n"),
    AGREEMENTS_CTE,
    """linked AS (
        SELECT DISTINCT scope AS n, review_id, is_same
        FROM (SELECT review_id, is_same, list(predicate) AS agreed FROM agreements GROUP BY ALL)
        JOIN keys ON list_has_all(agreed, properties))""",
    """SELECT n, true_links, false_links, same - true_links AS missed_links,
              true_links / nullif(true_links + false_links, 0) AS link_precision,
              true_links / nullif(same, 0) AS link_recall
       FROM (SELECT n, count(*) FILTER (is_same) AS true_links, count(*) FILTER (NOT is_same) AS false_links,
                    (SELECT count(*) FROM decided WHERE is_same) AS same
             FROM thresholds LEFT JOIN linked USING (n) GROUP BY n)""",
)


@stores_result
def learned_link_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from labelled pairs the minimal property sets whose agreement predicts an entity match."""
    patterns = count_agreement_patterns(
        *_read_both_graphs(spark, folder), read_table(spark, folder, "link_labels")
    )
    keys = learn_link_keys(patterns, min_confirmed=5, min_percent=95)
    return flatten_for_output(
        keys, "properties", "arity", "matched", "confirmed", "link_recall"
    )


LEARNED_LINK_KEYS_SQL = sql.build_query(
    AGREEMENTS_CTE,
    """agreed_sets(review_id, is_same, agreed) AS (
        SELECT review_id, is_same, [predicate] FROM agreements
        UNION ALL
        SELECT review_id, is_same, list_append(agreed, predicate)
        FROM agreed_sets JOIN agreements USING (review_id, is_same) WHERE predicate > agreed[-1])""",
    """qualifying AS MATERIALIZED (
        SELECT agreed, count(*) AS matched, count(*) FILTER (is_same) AS confirmed FROM agreed_sets
        GROUP BY ALL HAVING confirmed >= 5 AND 100 * confirmed >= 95 * count(*))""",
    """SELECT array_to_string(agreed, ',') AS properties, len(agreed)::INT AS arity, a.matched, confirmed,
              confirmed / (SELECT count(*) FROM decided WHERE is_same) AS link_recall
       FROM qualifying a
       WHERE NOT EXISTS (FROM qualifying b WHERE len(b.agreed) < len(a.agreed) AND list_has_all(a.agreed, b.agreed))""",
)


@stores_result
def learned_link_matcher(spark: SparkSession, folder: str) -> DataFrame:
    """Learn per-property agreement weights and use them to score every labelled pair."""
    labels = read_table(spark, folder, "link_labels")
    return run_matcher(
        *_read_both_graphs(spark, folder), labels, new_scratch_path(spark, "matcher")
    )
