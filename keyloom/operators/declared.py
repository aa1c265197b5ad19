"""Validate user-declared key constraints against a graph.

A declaration has a ``key_id``, a list of ``properties``, the maximum number of subjects that may share
its values (``max_group``), and a ``for_linking`` flag meaning that matching subjects are the same entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.sets import set_add
from keyloom.operators.collisions import (
    find_collision_groups,
    fill_missing_largest_group,
    score_sets,
    with_largest_group,
)
from keyloom.operators.families import normalize_sets
from keyloom.operators.support import join_sets_to_signatures, count_subject_signatures
from keyloom.operators.values import collision_graph, drop_incomplete_triples
from keyloom.scratch import materialize


def get_valid_declarations(declarations: DataFrame) -> DataFrame:
    """Return the declarations with at least one predicate, clamping ``max_group`` to a minimum of 1."""
    return normalize_sets(declarations).withColumn(
        "max_group", F.expr("greatest(max_group, 1)")
    )


def get_empty_declarations(declarations: DataFrame) -> DataFrame:
    """Return the declarations that have no predicates and so cannot be validated."""
    return declarations.filter(
        "properties IS NULL OR size(array_compact(properties)) = 0"
    )


def get_linking_keys(declarations: DataFrame) -> DataFrame:
    """Return the property sets of the declarations flagged ``for_linking``."""
    return normalize_sets(declarations.filter("for_linking")).select("properties")


def validate_keys(triples: DataFrame, declarations: DataFrame) -> DataFrame:
    """Return each declaration's ``support``, ``largest_group``, ``exceptions`` and whether it ``holds``."""
    return score_sets(triples, get_valid_declarations(declarations)).selectExpr(
        "key_id",
        "support",
        "largest_group",
        "exceptions",
        "largest_group <= max_group AS holds",
    )


def find_key_violations(triples: DataFrame, declarations: DataFrame) -> DataFrame:
    """Return one row per declaration and member of a collision group that exceeds its ``max_group``."""
    keys = get_valid_declarations(declarations)
    return (
        find_collision_groups(triples, keys)
        .join(keys, "properties")
        .filter("group_size > max_group")
        .select("key_id", "objects", "subject", "group_size")
    )


def find_key_extensions(triples: DataFrame, declarations: DataFrame) -> DataFrame:
    """For each violated declaration, find the single properties that would satisfy it if added to the key.

    Returns the ``key_id``, the ``added`` property, and the ``support`` and ``largest_group`` of the
    extended key. Properties that never co-occur with the key are excluded, as the result would be vacuous.
    """
    collision_triples = materialize(collision_graph(triples))
    violated_keys = with_largest_group(
        get_valid_declarations(declarations), collision_triples
    ).filter("largest_group > max_group")
    extended_keys = (
        join_sets_to_signatures(
            violated_keys, count_subject_signatures(drop_incomplete_triples(triples))
        )
        .withColumn("added", F.explode(F.array_except("signature", "properties")))
        .groupBy(
            "key_id",
            "max_group",
            "added",
            set_add("properties", "added").alias("properties"),
        )
        .agg(F.sum("subjects").alias("support"))
    )
    return (
        fill_missing_largest_group(with_largest_group(extended_keys, collision_triples))
        .filter("largest_group <= max_group")
        .select("key_id", "added", "support", "largest_group")
    )
