"""Find collision groups for given property sets and compute metrics from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.choices import Choices, enumerate_value_choices
from keyloom.operators.families import explode_property_pairs
from keyloom.operators.support import (
    with_support_from_signatures,
    count_subject_signatures,
)
from keyloom.operators.values import collision_graph, drop_incomplete_triples
from keyloom.scratch import materialize


def find_collision_groups(triples: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per collision group member: ``properties``, ``objects``, ``subject``, ``group_size``.

    If ``sets`` has a ``max_group``, groups that do not exceed it may be omitted.
    """
    choices = enumerate_value_choices(triples, sets, in_full=F.lit(True))
    return choices.named(choices.members().drop("group"))


def with_largest_group(sets: DataFrame, triples: DataFrame) -> DataFrame:
    """Add ``largest_group``: the size of the set's largest collision group, or null if it has no collisions."""
    sets = materialize(sets)
    choices = enumerate_value_choices(triples, sets)
    return sets.join(choices.named(choices.largest_groups()), "properties", "left")


def with_collision_counts(sets: DataFrame, triples: DataFrame) -> DataFrame:
    """Like ``with_largest_group``, but also add ``exceptions``: the number of distinct colliding subjects."""
    sets = materialize(sets)
    return _with_counts(sets, enumerate_value_choices(triples, sets))


def _with_counts(sets: DataFrame, choices: Choices) -> DataFrame:
    counts = (
        choices.members()
        .groupBy("set_id")
        .agg(
            F.max("group_size").alias("largest_group"),
            F.count_distinct("subject").alias("exceptions"),
        )
    )
    return sets.join(choices.named(counts), "properties", "left").fillna(
        {"exceptions": 0}
    )


def fill_missing_largest_group(scored_sets: DataFrame) -> DataFrame:
    """Fill ``largest_group`` with 1 for sets without collisions, or 0 if they have no ``support``."""
    return scored_sets.withColumn(
        "largest_group", F.expr("coalesce(largest_group, least(support, 1))")
    )


def score_sets(triples: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``support``, ``largest_group`` and ``exceptions`` to each row of ``sets``."""
    sets = materialize(sets)
    choices = enumerate_value_choices(triples, sets)
    return fill_missing_largest_group(
        _with_counts(with_support_from_signatures(sets, choices.signatures), choices)
    )


def score_property_pairs(triples: DataFrame) -> DataFrame:
    """Compute the ``score_sets`` metrics for every predicate pair ``src`` < ``dst`` that co-occurs on a subject."""
    pairs = (
        explode_property_pairs(
            count_subject_signatures(
                drop_incomplete_triples(triples)
            ).withColumnRenamed("signature", "properties")
        )
        .groupBy("src", "dst")
        .agg(F.sum("subjects").alias("support"))
        .withColumn("properties", F.array("src", "dst"))
    )
    collision_triples = materialize(collision_graph(triples))
    return fill_missing_largest_group(
        with_collision_counts(pairs, collision_triples)
    ).drop("properties")


def find_largest_collisions(triples: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one of each set's largest collision groups, with its size, ``objects`` and two of its members."""
    choices = enumerate_value_choices(triples, sets)
    witness = F.struct("group_size", "objects", "first_subject", "last_subject")
    largest_groups = (
        choices.groups().groupBy("set_id").agg(F.max(witness).alias("witness"))
    )
    return choices.named(largest_groups).select("properties", "witness.*")
