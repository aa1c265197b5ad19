"""Link subjects in a source graph to subjects in a partner graph by key."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.sets import fingerprint, format_set
from keyloom.operators.choices import (
    CHOICE_COLUMNS,
    assign_set_ids,
    enumerate_value_choices,
)
from keyloom.operators.grouping import salted_join
from keyloom.operators.values import VALUE_COLUMNS, select_properties
from keyloom.scratch import (
    broadcast_if_small,
    materialize_lookup_table,
    materialize,
    release,
    union_materialized,
)

# A value choice shared by more subjects than this is a hot key: its matches are counted without enumerating pairs.
LISTED_MATCHES = 100


def _enumerate_choices_for_graphs(
    triples: DataFrame, partner: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Enumerate the value choices of each ``subject`` and ``partner_subject`` for ``keys`` with set IDs.

    Values missing from the partner graph cannot match, so they are dropped before aggregation.
    """
    matchable_triples = triples.join(
        materialize_lookup_table(partner.select(*VALUE_COLUMNS).distinct()),
        list(VALUE_COLUMNS),
        "left_semi",
    )
    facts = materialize(
        matchable_triples.selectExpr(
            "struct(false AS partner, subject AS name) AS subject", *VALUE_COLUMNS
        ).union(
            partner.selectExpr(
                "struct(true AS partner, subject AS name) AS subject", *VALUE_COLUMNS
            )
        )
    )
    choices = materialize(
        enumerate_value_choices(facts, keys).rows.select(*CHOICE_COLUMNS, "subject.*")
    )
    release(facts)
    return (
        choices.filter("NOT partner").selectExpr(*CHOICE_COLUMNS, "name AS subject"),
        choices.filter("partner").selectExpr(
            *CHOICE_COLUMNS, "name AS partner_subject"
        ),
    )


def link_by_keys(triples: DataFrame, partner: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per ``subject`` and ``partner_subject`` that agree on at least one of ``keys``.

    ``key_count`` is the number of matching keys, and ``first_key`` is the lexicographically smallest, as text.
    """
    keys = assign_set_ids(keys)
    source_choices, partner_choices = _enumerate_choices_for_graphs(
        triples, select_properties(partner, keys), keys
    )
    return (
        salted_join(source_choices, partner_choices, CHOICE_COLUMNS)
        .select("subject", "partner_subject", "set_id")
        .distinct()
        .join(keys, "set_id")
        .groupBy("subject", "partner_subject")
        .agg(
            F.count("*").alias("key_count"),
            F.min(format_set("properties")).alias("first_key"),
        )
    )


def link_collectively(
    triples: DataFrame, partner: DataFrame, keys: DataFrame
) -> DataFrame:
    """Link by keys whose values may themselves be linked entities, iterating until no new links are found.

    Returns each linked ``subject`` and ``partner_subject``. ``link_round`` is 1 for direct value
    matches and increases by one for each earlier link in the dependency chain.

    Partner triples whose object is a linked subject are copied with that subject's source identifier.
    Only partner subjects that gain such a triple are matched again.
    """
    keys = assign_set_ids(keys)
    triples = materialize(select_properties(triples, keys))
    partner = materialize(select_properties(partner, keys))
    pair_columns = ["subject", "partner_subject"]

    def find_links(partner_facts: DataFrame, link_round: int) -> DataFrame:
        pairs = salted_join(
            *_enumerate_choices_for_graphs(triples, partner_facts, keys), CHOICE_COLUMNS
        )
        return pairs.select(
            *pair_columns, F.lit(link_round).alias("link_round")
        ).distinct()

    links = [materialize(find_links(partner, 1))]
    remapped_batches = []
    for link_round in count(2):
        id_mapping = links[-1].selectExpr(
            "partner_subject AS object", "subject AS our_name"
        )
        remapped_facts = materialize(
            partner.join(id_mapping, "object").selectExpr(
                "subject", "predicate", "our_name AS object"
            )
        )
        if remapped_facts.isEmpty():
            break
        remapped_batches.append(remapped_facts)
        known_facts = partner.unionByName(union_materialized(remapped_batches))
        affected_subjects = broadcast_if_small(remapped_facts).select("subject")
        round_links = find_links(
            known_facts.join(affected_subjects, "subject", "left_semi"), link_round
        )
        existing_links = union_materialized(links).join(
            affected_subjects.toDF("partner_subject"), "partner_subject", "left_semi"
        )
        links.append(
            materialize(round_links.join(existing_links, pair_columns, "left_anti"))
        )
    return union_materialized(links)


def count_matches(triples: DataFrame, partner: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the number of ``matches`` and the ``first_match`` for each matched ``partner_subject``.

    A placeholder value can match many subjects on both sides, so pairs are never enumerated for hot
    keys. Partner subjects with the same hot keys form a group (``crowd``) whose matches are counted
    once. Only matches outside that group are enumerated.
    """
    keys = assign_set_ids(keys)
    source_choices, partner_choices = _enumerate_choices_for_graphs(
        triples, select_properties(partner, keys), keys
    )
    hot_choices = materialize_lookup_table(
        source_choices.groupBy(*CHOICE_COLUMNS)
        .count()
        .filter(F.col("count") > LISTED_MATCHES)
        .drop("count")
    )
    enumerated_pairs = source_choices.join(
        partner_choices.join(hot_choices, list(CHOICE_COLUMNS), "left_anti"),
        list(CHOICE_COLUMNS),
    )
    match_aggs = [
        F.count_distinct("subject").alias("matches"),
        F.min("subject").alias("first_match"),
    ]
    if hot_choices.isEmpty():
        return enumerated_pairs.groupBy("partner_subject").agg(*match_aggs)

    partner_hot_choices = partner_choices.join(
        hot_choices, list(CHOICE_COLUMNS), "left_semi"
    )
    partner_groups = materialize(
        partner_hot_choices.groupBy("partner_subject").agg(
            fingerprint(*CHOICE_COLUMNS).alias("crowd")
        )
    )
    group_matches = materialize(
        partner_hot_choices.join(partner_groups, "partner_subject")
        .select("crowd", *CHOICE_COLUMNS)
        .distinct()
        .join(source_choices, list(CHOICE_COLUMNS))
        .select("crowd", "subject")
    )
    hot_counts = partner_groups.join(
        materialize_lookup_table(group_matches.groupBy("crowd").agg(*match_aggs)),
        "crowd",
    ).drop("crowd")
    remaining_counts = (
        enumerated_pairs.join(partner_groups, "partner_subject", "left")
        .join(group_matches, ["crowd", "subject"], "left_anti")
        .groupBy("partner_subject")
        .agg(*match_aggs)
    )
    return (
        hot_counts.unionByName(remaining_counts)
        .groupBy("partner_subject")
        .agg(
            F.sum("matches").alias("matches"), F.min("first_match").alias("first_match")
        )
    )
