"""Evaluate and learn linking keys from labelled pairs.

Each label has a ``review_id``, a ``subject``, a ``partner_subject`` and an ``is_same`` flag, which
is null while the review is undecided.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.sets import slice_from, collect_sorted_set
from keyloom.operators.discovery import sweep_thresholds
from keyloom.operators.families import join_supersets, minimal_sets
from keyloom.operators.grouping import bloom_prefilter
from keyloom.operators.values import drop_incomplete_triples
from keyloom.scratch import materialize_lookup_table, materialize, release
from keyloom.sources.tables import create_single_column_df

PAIR_COLUMNS = ("subject", "partner_subject")


def materialize_pair_facts(
    pairs: DataFrame, triples: DataFrame, partner: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize each graph's triples for the subjects in ``pairs``."""
    return _filter_facts_by_pairs(pairs, "subject", triples), _filter_facts_by_pairs(
        pairs, "partner_subject", partner
    )


def _filter_facts_by_pairs(
    pairs: DataFrame, subject_column: str, triples: DataFrame
) -> DataFrame:
    """Materialize the triples whose subject appears in ``subject_column`` of ``pairs``.

    Few subjects are labelled, so a Bloom filter drops most other triples before the join shuffles them.
    """
    subjects = pairs.select(
        F.col(subject_column).cast(triples.schema["subject"].dataType).alias("subject")
    )
    prefiltered = bloom_prefilter(
        drop_incomplete_triples(triples), subjects, ["subject"]
    )
    return materialize(prefiltered.join(subjects, "subject", "left_semi"))


def find_common_facts(
    pairs: DataFrame, source_facts: DataFrame, partner_facts: DataFrame
) -> DataFrame:
    """Return the facts shared by both subjects of each pair. ``pairs`` must be distinct.

    ``source_facts`` and ``partner_facts`` are materialized tables with the same columns, including
    ``subject``. Each pair is expanded on the side with fewer facts and semi-joined to the other, so
    a subject with many facts adds no extra cost however many pairs it appears in.
    """
    fact_columns = [name for name in source_facts.columns if name != "subject"]
    partner_facts = partner_facts.withColumnRenamed("subject", "partner_subject")
    source_counts = materialize_lookup_table(
        source_facts.groupBy("subject").agg(F.count("*").alias("ours"))
    )
    partner_counts = materialize_lookup_table(
        partner_facts.groupBy("partner_subject").agg(F.count("*").alias("theirs"))
    )
    pairs_with_counts = (
        pairs.select(*PAIR_COLUMNS)
        .join(source_counts, "subject")
        .join(partner_counts, "partner_subject")
    )
    from_source = (
        pairs_with_counts.filter("ours <= theirs")
        .join(source_facts, "subject")
        .join(partner_facts, partner_facts.columns, "left_semi")
    )
    from_partner = (
        pairs_with_counts.filter("ours > theirs")
        .join(partner_facts, "partner_subject")
        .join(source_facts, source_facts.columns, "left_semi")
    )
    return from_source.unionByName(from_partner).select(*PAIR_COLUMNS, *fact_columns)


def count_agreement_patterns(
    triples: DataFrame, partner: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count decided labels by the possibly empty set of ``properties`` on which their subjects agree.

    ``matched`` is the number of labels, and ``confirmed`` the number where ``is_same`` is true.
    """
    pairs = materialize(
        labels.filter("is_same IS NOT NULL")
        .groupBy(*PAIR_COLUMNS)
        .agg(F.count("*").alias("matched"), F.count_if("is_same").alias("confirmed"))
    )
    agreements = (
        find_common_facts(pairs, *materialize_pair_facts(pairs, triples, partner))
        .groupBy(*PAIR_COLUMNS)
        .agg(collect_sorted_set("predicate").alias("properties"))
    )
    return (
        pairs.join(agreements, list(PAIR_COLUMNS), "left")
        .groupBy(F.coalesce("properties", F.array()).alias("properties"))
        .agg(F.sum("matched").alias("matched"), F.sum("confirmed").alias("confirmed"))
    )


def evaluate_link_quality(
    triples: DataFrame, partner: DataFrame, labels: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Compute the precision and recall of linking by the almost-keys of ``triples``, per threshold ``n``.

    A pair agrees on a key if and only if its matching properties are not a subset of any non-key, so
    the keys themselves are never derived.
    """
    non_keys = sweep_thresholds(triples, thresholds).non_keys.withColumnRenamed(
        "properties", "superset"
    )
    threshold_column = F.explode(F.lit(sorted(set(thresholds)))).alias("n")
    patterns = materialize(count_agreement_patterns(triples, partner, labels)).select(
        "*", threshold_column
    )
    linked = join_supersets(
        patterns.filter("size(properties) > 0"), non_keys, "left_anti", by=["n"]
    )
    counts = [
        create_single_column_df(triples.sparkSession, "n", thresholds, "int"),
        patterns.selectExpr("n", "confirmed AS same"),
        linked.selectExpr(
            "n", "confirmed AS true_links", "matched - confirmed AS false_links"
        ),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            counts,
        )
        .groupBy("n")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("same", "true_links", "false_links")
            )
        )
        .selectExpr(
            "n",
            "true_links",
            "false_links",
            "same - true_links AS missed_links",
            "try_divide(true_links, true_links + false_links) AS link_precision",
            "try_divide(true_links, same) AS link_recall",
        )
    )


def learn_link_keys(
    patterns: DataFrame, min_confirmed: int = 5, min_percent: int = 95
) -> DataFrame:
    """Learn the minimal property sets that reliably predict a match from ``count_agreement_patterns`` output.

    A set qualifies if at least ``min_confirmed``, and at least ``min_percent`` percent, of the labels
    that agree on it are confirmed. The search adds one property per level. A set is not extended if it
    qualifies, has too few confirmations, or its last property did not reduce the number of matched
    labels, since no minimal set would then need that property.
    """
    patterns = materialize(patterns)
    qualifies = F.expr(
        f"confirmed >= {min_confirmed} AND 100 * confirmed >= {min_percent} * matched"
    )
    frontier = patterns.selectExpr(
        "slice(properties, 1, 0) AS properties",
        "properties AS rest",
        "matched",
        "confirmed",
        "-1L AS before",
    )
    keys_by_level = []
    while True:
        extended = (
            frontier.select("*", F.posexplode("rest").alias("index", "added"))
            .withColumn("properties", F.array_append("properties", F.col("added")))
            .withColumn("rest", slice_from("rest", F.col("index") + 1))
        )
        totals = materialize(
            extended.groupBy("properties", "before")
            .agg(
                F.sum("matched").alias("matched"), F.sum("confirmed").alias("confirmed")
            )
            .filter(
                (F.col("confirmed") >= min_confirmed)
                & (F.col("matched") != F.col("before"))
            )
        )
        keys_by_level.append(totals.filter(qualifies))
        sets_to_extend = totals.filter(~qualifies).selectExpr(
            "properties", "matched AS before"
        )
        if sets_to_extend.isEmpty():
            break
        next_frontier = materialize(
            extended.drop("index", "added", "before").join(sets_to_extend, "properties")
        )
        release(frontier)
        frontier = next_frontier

    total_confirmed = patterns.agg(F.sum("confirmed")).scalar()
    return minimal_sets(reduce(DataFrame.unionByName, keys_by_level)).select(
        "properties",
        "matched",
        "confirmed",
        (F.col("confirmed") / total_confirmed).alias("link_recall"),
    )
