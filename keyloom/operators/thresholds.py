"""Suggest a threshold based on how subjects agree across properties, without labeled data.

Subjects may share a value because they are duplicates of one entity (reported as ``accidents``), or
legitimately as distinct entities, like people with the same birthday. Group sizes cannot distinguish the
two cases, but the other properties can: duplicates agree on most of them, far more than expected by chance.

Properties may depend on each other, though. For example, a postcode determines the town. A property is
*descriptive* if most of its groups differ on some other property, as postcode groups do on the street. Properties
on which most of its groups agree are then treated as implied by it and provide no additional evidence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.sets import collect_sorted_set
from keyloom.operators.grouping import bloom_prefilter, deduplicate_groups, salted_join
from keyloom.operators.values import collision_graph, drop_incomplete_triples
from keyloom.scratch import materialize_lookup_table, materialize, stores_result

# Minimum observed-to-expected ratio for groups with the same agreement pattern to be flagged together as duplicates.
MIN_EXCESS = 4


@stores_result
def suggest_threshold(
    triples: DataFrame,
    by: Sequence[str] = (),
    *,
    coverage: float = 0.99,
    false_alarms: float = 0.05,
) -> DataFrame:
    """Return each graph's smallest threshold ``n`` that tolerates a ``coverage`` fraction of its duplicate groups.

    Subjects that share a value form a duplicate group if they agree on most of their properties so closely
    that fewer than ``false_alarms`` such groups are expected in the graph by chance, or if the number of groups
    with the same agreement pattern is equally unlikely. If there are no duplicate groups, ``n`` is 2.

    The result includes the supporting counts: the graph's ``shared_groups`` (deduplicated by membership), the
    duplicate groups among them (``accidents``), and the ``tolerated_groups`` that are smaller than ``n``.
    """
    # A constant join key lets a single graph be joined to its totals the same way as multiple graphs.
    triples = materialize(drop_incomplete_triples(triples, by)).withColumn(
        "whole", F.lit(0)
    )
    graph_cols = ["whole", *by]
    subjects = materialize(
        triples.groupBy(*graph_cols, "subject").agg(
            collect_sorted_set("predicate").alias("properties")
        )
    )
    shared = materialize(collision_graph(triples, by=graph_cols))
    groups = materialize(deduplicate_groups(shared, graph_cols, "group"))
    totals = materialize_lookup_table(
        subjects.groupBy(*graph_cols)
        .agg(F.count("*").alias("subjects"))
        .join(
            groups.groupBy(*graph_cols).agg(F.count("*").alias("shared_groups")),
            graph_cols,
            "left",
        )
    )
    agreements = materialize(
        _find_agreements(shared, groups, graph_cols).join(
            subjects, [*graph_cols, "subject"]
        )
    )
    scored_groups = materialize(
        _estimate_chance_agreement(agreements, totals, graph_cols)
    )
    is_significant = F.col("chance") * F.col("shared_groups") < false_alarms
    is_duplicate = F.col("chance").isNotNull() & (is_significant | F.col("in_excess"))
    size_histogram = (
        scored_groups.join(
            materialize_lookup_table(
                _flag_excess_groups(scored_groups, graph_cols, false_alarms)
            ),
            [*graph_cols, "own", "conflicts"],
            "left",
        )
        .groupBy(*graph_cols, "size")
        .agg(F.count("*").alias("groups"), F.count_if(is_duplicate).alias("accidents"))
        .union(totals.select(*graph_cols, F.lit(1), F.lit(0), F.lit(0)))
    )
    return _find_smallest_threshold(size_histogram, graph_cols, coverage).drop("whole")


def _find_agreements(
    shared: DataFrame, groups: DataFrame, graph_cols: Sequence[str]
) -> DataFrame:
    """Collect the predicates on which all members of a group agree into ``agreed``.

    Each entry includes ``holders``, the subject count of the predicate's rarest value that all members share.

    A value shared by all members must belong to the member with the fewest values (the group's ``subject``) and to
    any other member (its ``witness``). Only values common to both are checked against all members, excluding the
    one that defines the group. No other subjects are compared pairwise, and a hub's values are not collected.
    """
    subject_keys = [*graph_cols, "subject"]
    value_keys = ["object", "subject"]
    value_counts = materialize_lookup_table(
        shared.groupBy(*subject_keys).agg(F.count("*").alias("width"))
    )
    representatives = materialize(
        shared.join(value_counts, subject_keys)
        .groupBy("group")
        .agg(
            F.expr("min(struct(width, subject)) AS first"),
            F.expr("max(struct(width, subject)) AS last"),
        )
        .join(groups, "group")
        .select(
            *groups.columns, "first.subject", F.col("last.subject").alias("witness")
        )
    )
    candidates = materialize(
        representatives.join(
            bloom_prefilter(shared.drop("group"), representatives, subject_keys),
            subject_keys,
        )
        .filter("group_size >= size")
        .withColumnRenamed("subject", "narrowest")
        .withColumnRenamed("witness", "subject")
    )
    other_values = candidates.filter("object != group")
    matched = materialize(
        other_values.join(
            bloom_prefilter(shared.select(*value_keys), other_values, value_keys),
            value_keys,
            "left_semi",
        )
    )
    unverified = matched.filter("size > 2").select("group", "object", "size")
    verified = (
        salted_join(
            bloom_prefilter(shared.select("group", "subject"), unverified, ["group"]),
            unverified,
            ["group"],
        )
        .join(
            bloom_prefilter(shared.select(*value_keys), unverified, ["object"]),
            value_keys,
            "left_semi",
        )
        .groupBy(*unverified.columns)
        .count()
        .filter("count = size")
    )
    return (
        candidates.filter("object = group")
        .unionByName(matched.filter("size = 2"))
        .unionByName(
            matched.join(
                materialize_lookup_table(verified), ["group", "object"], "left_semi"
            )
        )
        .repartition("group")
        .groupBy(*groups.columns, "narrowest", "predicate")
        .agg(F.min("group_size").alias("holders"))
        .groupBy(*groups.columns, F.col("narrowest").alias("subject"))
        .agg(F.expr("collect_list(struct(holders, predicate)) AS agreed"))
    )


def _infer_dependencies(agreements: DataFrame, graph_cols: Sequence[str]) -> DataFrame:
    """Count each ``predicate``'s ``groups`` and, if it is descriptive, list the predicates ``implied`` by it."""
    return (
        agreements.withColumn(
            "predicate",
            F.expr("explode(filter(agreed, a -> a.holders = size).predicate)"),
        )
        .withColumn("other", F.explode("properties"))
        .groupBy(*graph_cols, "predicate", "other")
        .agg(
            F.count("*").alias("tested"),
            F.expr("count_if(array_contains(agreed.predicate, other)) AS alike"),
        )
        .groupBy(*graph_cols, "predicate")
        .agg(
            F.max("tested").alias("groups"),
            # Leave one agreeing group out, so that no group is explained by a dependency inferred from itself.
            F.expr(
                """if(2 * max(tested - alike) > max(tested),
                    collect_list(if(2 * (alike - 1) > tested, other, NULL)), NULL) AS implied"""
            ),
        )
    )


def _estimate_chance_agreement(
    agreements: DataFrame, totals: DataFrame, graph_cols: Sequence[str]
) -> DataFrame:
    """Return each group's ``own`` predicate, its ``conflicts``, and the probability of agreeing by ``chance``.

    The value that defines the group does not count as evidence, nor do predicates implied by a rarer value.
    ``chance`` is null if no agreements remain or the conflicts outnumber them.
    """
    evidence_expr = """filter(agreed, (later, place) -> place > 0
        AND exists(slice(agreed, 1, place), rarer -> array_contains(rarer.implied, later.predicate)) IS NOT TRUE)"""
    chance_expr = "exp((size - 1) * aggregate(telling, 0D, (sum, a) -> sum + ln((a.holders - 1) / (subjects - 1))))"
    return (
        agreements.selectExpr(
            *graph_cols,
            "group",
            "size",
            "size(properties) - size(agreed) AS conflicts",
            "inline(agreed)",
        )
        .join(
            materialize_lookup_table(_infer_dependencies(agreements, graph_cols)),
            [*graph_cols, "predicate"],
            "left",
        )
        .withColumn("groups", F.zeroifnull("groups"))
        .groupBy(*graph_cols, "group", "size", "conflicts")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(holders, -groups AS rank, predicate, groups, implied))) AS agreed"
            )
        )
        .join(totals, list(graph_cols))
        .withColumn("telling", F.expr(evidence_expr))
        .selectExpr(
            *graph_cols,
            "size",
            "shared_groups",
            "struct(agreed[0].predicate, agreed[0].groups) AS own",
            "conflicts",
            f"if(size(telling) >= greatest(conflicts, 1), {chance_expr}, NULL) AS chance",
        )
    )


def _flag_excess_groups(
    scored_groups: DataFrame, graph_cols: Sequence[str], false_alarms: float
) -> DataFrame:
    """Flag each (``own``, ``conflicts``) pattern as ``in_excess`` if it has significantly more groups than expected.

    With few properties, no single agreement is significant, but the number of agreeing groups can be. Its
    tail probability is estimated with the Chernoff bound for a Poisson count.
    """
    pattern_count = F.count("*").over(Window.partitionBy(*graph_cols))
    tail_bound = F.expr(
        "exp(found - expected + found * ln(greatest(expected, 1E-300) / found))"
    )
    return (
        scored_groups.filter("chance IS NOT NULL")
        .groupBy(*graph_cols, "own", "conflicts")
        .agg(
            F.count("*").alias("found"), F.expr("avg(chance * own.groups) AS expected")
        )
        .withColumn(
            "in_excess",
            (F.col("found") >= MIN_EXCESS * F.col("expected"))
            & (tail_bound * pattern_count < false_alarms),
        )
    )


def _find_smallest_threshold(
    size_histogram: DataFrame, graph_cols: Sequence[str], coverage: float
) -> DataFrame:
    # Window partitions stay small: one row per distinct group size, so at most sqrt(2 * input rows).
    graph_window = Window.partitionBy(*graph_cols)
    cumulative_window = graph_window.orderBy("size")
    return (
        size_histogram.select(
            *graph_cols,
            F.expr("int(size + 1) AS n"),
            F.sum("groups").over(graph_window).alias("shared_groups"),
            F.sum("groups").over(cumulative_window).alias("tolerated_groups"),
            F.sum("accidents").over(cumulative_window).alias("covered"),
            F.sum("accidents").over(graph_window).alias("accidents"),
        )
        .filter(F.col("covered") >= coverage * F.col("accidents"))
        .groupBy(*graph_cols)
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("n", "shared_groups", "accidents", "tolerated_groups")
            )
        )
    )
