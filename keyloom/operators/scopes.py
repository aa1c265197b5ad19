"""Preprocess a graph for key discovery: scope it by class or condition, denormalize links, or clean values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.terms import normalize_term
from keyloom.operators.collisions import with_largest_group
from keyloom.operators.discovery import discover
from keyloom.operators.grouping import (
    bloom_prefilter,
    repartition_for_size,
    salted_join,
    split_groups,
    find_wide_subjects,
)
from keyloom.operators.support import with_support
from keyloom.operators.values import (
    VALUE_COLUMNS,
    drop_incomplete_triples,
    compute_value_groups,
)
from keyloom.scratch import materialize_lookup_table, materialize, release

PATH_SEPARATOR = "|"


def get_scope_members(triples: DataFrame, predicate: str) -> DataFrame:
    """Return the distinct (``scope``, ``subject``) pairs, using each object of ``predicate`` as a scope."""
    return (
        drop_incomplete_triples(triples)
        .filter(F.col("predicate") == predicate)
        .selectExpr("object AS scope", "subject")
        .distinct()
    )


def build_scoped_graphs(
    triples: DataFrame, members: DataFrame, excluded_predicate: str
) -> DataFrame:
    """Build one graph per ``scope`` from the triples of its ``members``, omitting ``excluded_predicate``."""
    return salted_join(
        materialize(members),
        _exclude_predicate(triples, excluded_predicate),
        ["subject"],
        member="scope",
    )


def build_scoped_graphs_for_keys(
    triples: DataFrame, members: DataFrame, excluded_predicate: str
) -> DataFrame:
    """Materialize the subset of ``build_scoped_graphs`` needed to compute keys and their support.

    The result is not suitable for counting values, because wide subjects are not fully replicated into
    each scope. They keep all their predicates and every value shared with another member. Subjects
    stay distinct, but their names may be replaced with numeric IDs.
    """
    facts = _exclude_predicate(triples, excluded_predicate)
    members = materialize(members)
    wide_subjects = materialize_lookup_table(
        find_wide_subjects(facts).join(members, "subject", "left_semi")
    )
    if wide_subjects.isEmpty():
        return materialize(_build_graphs_with_subject_ids(facts, members))
    narrow_graphs = facts.join(wide_subjects, "subject", "left_anti").join(
        members, "subject"
    )
    wide_members = members.join(wide_subjects, "subject", "left_semi")
    wide_facts = materialize(
        facts.join(wide_subjects, "subject", "left_semi").distinct()
    )
    representative_values = wide_facts.groupBy("subject", "predicate").agg(
        F.min("object").alias("object")
    )
    graphs = split_groups(wide_members, wide_facts, ["subject"], paired=narrow_graphs)
    return materialize(
        graphs.unionByName(representative_values.join(wide_members, "subject"))
    )


def _build_graphs_with_subject_ids(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate ``facts`` into each subject's scopes, replacing subject names with IDs to reduce shuffle size.

    IDs follow the sort order within each join partition, so they are stable across retries and need no extra shuffle.
    """
    facts = bloom_prefilter(facts, members, ["subject"])
    total_rows = facts.count() + members.count()
    members_with_ids = (
        repartition_for_size(members, total_rows, "subject")
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("subject").orderBy("scope"))
        )
        .withColumn("number", F.monotonically_increasing_id() - F.col("place"))
    )
    scoped_facts = repartition_for_size(facts, total_rows, "subject").join(
        members_with_ids.hint("merge"), "subject"
    )
    return scoped_facts.select(
        F.col("number").alias("subject"), *VALUE_COLUMNS, "scope"
    )


def _exclude_predicate(triples: DataFrame, predicate: str) -> DataFrame:
    return drop_incomplete_triples(triples).filter(F.col("predicate") != predicate)


def compute_transitive_closure(class_links: DataFrame) -> DataFrame:
    """Compute the transitive closure of the links from ``child_class`` to ``parent_class``.

    The maximum path length doubles with each iteration. Cycles are handled safely.
    """
    closure = materialize(
        class_links.select("child_class", "parent_class").dropna().distinct()
    )
    row_count = closure.count()
    while True:
        extended_paths = closure.toDF("child_class", "via").join(
            closure.toDF("via", "parent_class"), "via"
        )
        next_closure = materialize(
            closure.unionByName(extended_paths.drop("via")).distinct()
        )
        release(closure)
        closure = next_closure
        previous_count = row_count
        row_count = next_closure.count()
        if row_count == previous_count:
            return closure


def with_superclasses(members: DataFrame, class_links: DataFrame) -> DataFrame:
    """Add the ``members`` of each class to all of its superclasses."""
    ancestors = materialize_lookup_table(
        compute_transitive_closure(class_links)
    ).withColumnRenamed("child_class", "scope")
    inherited = members.join(ancestors, "scope").selectExpr(
        "parent_class AS scope", "subject"
    )
    # Deduplicate after the shuffle, so the tasks that fan out the members don't build a hash table of them.
    return members.unionByName(inherited).repartition("subject").distinct()


def find_conditional_keys(triples: DataFrame, condition: str, n: int = 2) -> DataFrame:
    """Find property sets that are minimal keys for one value of ``condition`` but not keys of the whole graph.

    Returns that value as ``scope``, the ``properties``, and their ``support`` within the scope. Keys with
    zero support are excluded.
    """
    graphs = build_scoped_graphs_for_keys(
        triples, get_scope_members(triples, condition), condition
    )
    keys = with_support(discover(graphs, n, by=["scope"]).keys(), graphs, ["scope"])
    keys_with_global_sizes = with_largest_group(keys.filter("support > 0"), triples)
    return keys_with_global_sizes.filter(F.col("largest_group") >= n).select(
        "scope", "properties", "support"
    )


def denormalize_link(triples: DataFrame, link: str) -> DataFrame:
    """Return the triples of subjects that have ``link``, enriched with the facts of the linked entities.

    Each fact of a linked entity appears under the predicate ``link|predicate``.
    """
    links = materialize(get_scope_members(triples, link))
    direct_facts = _exclude_predicate(triples, link).join(links, "subject", "left_semi")
    linked_facts = salted_join(
        links,
        drop_incomplete_triples(triples).withColumnRenamed("subject", "scope"),
        ["scope"],
    ).select(
        "subject",
        F.concat(F.lit(link + PATH_SEPARATOR), "predicate").alias("predicate"),
        "object",
    )
    return direct_facts.unionByName(linked_facts)


def drop_placeholders(
    triples: DataFrame, min_holders: int = 10, min_unique_percent: int = 75
) -> DataFrame:
    """Drop triples whose value is a placeholder, such as a default date.

    A value is a placeholder if at least ``min_holders`` subjects share it, even though at least
    ``min_unique_percent`` percent of its property's values belong to a single subject.
    """
    groups = materialize(compute_value_groups(triples))
    id_predicates = materialize_lookup_table(
        groups.groupBy("predicate")
        .agg(
            F.expr(
                f"100 * count_if(group_size = 1) >= {min_unique_percent} * count(*) AS identifying"
            )
        )
        .filter("identifying")
    )
    placeholders = materialize_lookup_table(
        groups.filter(F.col("group_size") >= min_holders).join(
            id_predicates, "predicate"
        )
    )
    return drop_incomplete_triples(
        triples.join(placeholders, list(VALUE_COLUMNS), "left_anti")
    )


def normalize_literals(triples: DataFrame) -> DataFrame:
    """Normalize the case and whitespace of literals, and strip their language tags and datatypes."""
    return triples.withColumn("object", normalize_term(F.col("object")))
