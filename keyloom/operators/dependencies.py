"""Discover functional dependencies between properties, such as postcode -> town.

A set determines a *dependent* property if, in each of its collision groups, the members that have
the dependent all share one object for it, and at least one group has two such members.

The search is not level-wise. A group that disagrees on a dependent refutes every subset of the
properties that it agrees on. The minimal unrefuted sets are derived the same way keys are derived
from non-keys, and are tested in one batch. This repeats until there are no untested candidates.

Most sets are refuted by almost any of their groups. Large inputs are therefore tested on a sample
first, and the full data is checked only against the dependents that the sample did not refute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.sets import set_union, collect_sorted_set
from keyloom.operators.choices import (
    CHOICE_COLUMNS,
    aggregate_narrow_subjects,
    assign_set_ids,
    enumerate_value_choices,
)
from keyloom.operators.derivation import derive_keys
from keyloom.operators.families import drop_contained
from keyloom.operators.grouping import (
    distinct_with_groups,
    bloom_prefilter,
    salted_join,
)
from keyloom.operators.support import count_subject_signatures
from keyloom.operators.values import collision_graph, drop_incomplete_triples
from keyloom.scratch import (
    has_at_most_rows,
    materialize_lookup_table,
    materialize,
    release,
    stores_result,
    union_materialized,
)

# Above this many group members in total, test a sample of 1 in SAMPLE_ONE_IN members first.
TRIAL_MEMBERS = 200_000
SAMPLE_ONE_IN = 32
MEMBER_COLUMNS = ("set_id", "group", "group_size", "subject")


@stores_result
def property_dependencies(triples: DataFrame) -> DataFrame:
    """Return each minimal set of ``properties`` that determines a ``dependent``.

    ``evidence`` is the number of subjects that share a group and the dependent with another subject.
    """
    shared = materialize(collision_graph(triples))
    widths = materialize(
        drop_incomplete_triples(triples)
        .selectExpr("subject", "predicate", "0 AS shared")
        .union(shared.selectExpr("subject", "predicate", "1"))
        .groupBy("subject", "predicate")
        .agg(F.sum("shared").alias("width"))
    )
    # A property can only help determine a dependent if the two co-occur on some subject.
    universe = materialize(
        count_subject_signatures(widths)
        .select("signature", F.explode("signature").alias("dependent"))
        .select(
            "dependent",
            F.explode(F.array_remove("signature", F.col("dependent"))).alias(
                "predicate"
            ),
        )
        .distinct()
    )
    candidates = untested = universe.select(
        "dependent", F.array("predicate").alias("properties")
    )
    tested, results = [], []
    records, unaggregated = aggregate_narrow_subjects(shared)
    while True:
        tested.append(materialize(untested.select("properties").distinct()))
        if results and has_at_most_rows(tested[-1], 0):
            break
        sets = assign_set_ids(tested[-1])
        members = (
            _get_group_members(sets, records, unaggregated)
            if results
            else _get_value_group_members(sets, shared)
        )
        results.append(_evaluate_dependencies(sets, members, shared, widths))
        release(members)
        refuted = (
            union_materialized(results)
            .filter("refuted IS NOT NULL")
            .selectExpr("dependent", "refuted AS properties")
        )
        refuted = drop_contained(refuted.distinct(), ["dependent"])
        candidates = materialize(derive_keys(refuted, universe, by=["dependent"]))
        untested = candidates.join(
            union_materialized(tested), "properties", "left_anti"
        )
    confirmed = union_materialized(results).filter("evidence IS NOT NULL")
    return candidates.join(confirmed, ["properties", "dependent"]).select(
        "properties", "dependent", "evidence"
    )


def _get_value_group_members(sets: DataFrame, shared: DataFrame) -> DataFrame:
    """Return the group members of single-property sets, reusing the value groups in ``shared``."""
    return materialize(
        shared.join(sets, F.expr("properties[0] = predicate")).select(*MEMBER_COLUMNS)
    )


@stores_result
def _get_group_members(
    sets: DataFrame, records: DataFrame, unaggregated: DataFrame
) -> DataFrame:
    """Return the members of the collision groups of ``sets``."""
    choices = materialize(
        enumerate_value_choices(unaggregated, sets, gathered=records).rows
    )
    return distinct_with_groups(choices, CHOICE_COLUMNS, 2).select(*MEMBER_COLUMNS)


@stores_result
def _evaluate_dependencies(
    sets: DataFrame, members: DataFrame, shared: DataFrame, widths: DataFrame
) -> DataFrame:
    """Test ``sets`` against every ``dependent``. Each row has a ``refuted`` set, or ``properties`` with ``evidence``."""
    member_predicates = _join_dependent_predicates(members, sets, widths)

    def find_refutations(member_subset: DataFrame) -> DataFrame:
        return _find_refuted_dependencies(
            _with_agreement(
                materialize(_join_dependent_predicates(member_subset, sets, widths)),
                shared,
            ),
            sets,
        )

    if has_at_most_rows(members, TRIAL_MEMBERS):
        member_predicates = materialize(member_predicates)
        agreement = _with_agreement(member_predicates, shared)
        refuted = _find_refuted_dependencies(agreement, sets)
    else:
        refuted = materialize(find_refutations(_sample_group_members(members)))
        refuted_pairs = materialize_lookup_table(
            refuted.selectExpr("set_id", "dependent AS predicate").distinct()
        )
        member_predicates = materialize(
            member_predicates.join(refuted_pairs, refuted_pairs.columns, "left_anti")
        )
        agreement = _with_agreement(member_predicates, shared)
        # Recheck conflicting groups on all properties to get the largest refuted sets.
        conflicting_groups = materialize_lookup_table(
            agreement.filter("NOT agrees").select("group").distinct()
        )
        if not has_at_most_rows(conflicting_groups, 0):
            refuted = refuted.unionByName(
                find_refutations(
                    materialize(members.join(conflicting_groups, "group", "left_semi"))
                )
            )

    valid = (
        agreement.groupBy("set_id", "predicate")
        .agg(F.bool_and("agrees").alias("valid"))
        .filter("valid")
    )
    evidence = (
        member_predicates.join(
            materialize_lookup_table(valid), ["set_id", "predicate"], "left_semi"
        )
        .join(agreement, ["group", "predicate"], "left_semi")
        .groupBy("set_id", F.col("predicate").alias("dependent"))
        .agg(F.count_distinct("subject").alias("evidence"))
    )
    return (
        sets.join(evidence, "set_id")
        .unionByName(refuted, allowMissingColumns=True)
        .drop("set_id")
    )


def _join_dependent_predicates(
    members: DataFrame, sets: DataFrame, widths: DataFrame
) -> DataFrame:
    """Join each of the materialized ``members`` to every ``predicate`` that it has outside its set."""
    member_predicates = members.join(sets, "set_id").join(
        bloom_prefilter(widths, members, ["subject"]), "subject"
    )
    return member_predicates.filter("NOT array_contains(properties, predicate)").drop(
        "properties"
    )


def _sample_group_members(members: DataFrame) -> DataFrame:
    """Materialize a sample of whole small groups and of individual members of large groups.

    Any disagreement in the sample also holds for the full group.
    """
    sample_hash = F.when(
        F.col("group_size") > 2 * SAMPLE_ONE_IN, F.xxhash64("subject")
    ).otherwise(F.xxhash64("group"))
    sample = members.filter(F.pmod(sample_hash, SAMPLE_ONE_IN) == 0).drop("group_size")
    return materialize(
        sample.join(
            materialize_lookup_table(
                sample.groupBy("group").agg(F.count("*").alias("group_size"))
            ),
            "group",
        )
    )


def _find_refuted_dependencies(agreement: DataFrame, sets: DataFrame) -> DataFrame:
    """Per ``set_id``, return each ``dependent`` a group disagrees on, with the properties it agrees on as ``refuted``."""
    return (
        agreement.groupBy("set_id", "group")
        .agg(
            collect_sorted_set(
                F.expr("if(agrees AND holders = group_size, predicate, NULL)")
            ).alias("agreed"),
            collect_sorted_set(F.expr("if(agrees, NULL, predicate)")).alias(
                "disagreed"
            ),
        )
        .drop("group")
        .distinct()
        .join(sets, "set_id")
        .select(
            "set_id",
            set_union("properties", "agreed").alias("refuted"),
            F.explode("disagreed").alias("dependent"),
        )
    )


@stores_result
def _with_agreement(member_predicates: DataFrame, shared: DataFrame) -> DataFrame:
    """For each ``predicate`` that multiple members of a group have, set ``agrees`` if they all share an object.

    Only the objects of the member with the fewest are counted, since any common object must be among them.
    """
    group_predicates = materialize(
        member_predicates.groupBy("set_id", "group", "group_size", "predicate")
        .agg(
            F.count("*").alias("holders"), F.min_by("subject", "width").alias("subject")
        )
        .filter("holders > 1")
    )
    join_keys = ["subject", "predicate"]
    candidate_objects = (
        group_predicates.drop("set_id", "group_size")
        .join(
            bloom_prefilter(shared.drop("group"), group_predicates, join_keys),
            join_keys,
        )
        .filter("group_size >= holders")
        .select("group", "predicate", "object", "holders")
    )
    agreeing_groups = (
        salted_join(
            member_predicates.select("group", *join_keys),
            candidate_objects,
            ["group", "predicate"],
        )
        .join(
            bloom_prefilter(shared, member_predicates, join_keys).select(
                "subject", "object"
            ),
            ["subject", "object"],
            "left_semi",
        )
        .groupBy("group", "predicate", "object", "holders")
        .count()
        .filter("count = holders")
        .selectExpr("group", "predicate", "true AS agrees")
        .distinct()
    )
    return (
        group_predicates.drop("subject")
        .join(agreeing_groups, ["group", "predicate"], "left")
        .fillna({"agrees": False})
    )
