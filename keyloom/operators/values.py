"""Value groups: sets of subjects that share the same predicate and object."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.terms import shorten_term
from keyloom.operators.containment import classify_sets
from keyloom.operators.grouping import distinct_with_groups, with_groups
from keyloom.scratch import (
    broadcast_if_small,
    materialize_lookup_table,
    materialize,
    stores_result,
)

TRIPLE_COLUMNS = ("subject", "predicate", "object")
VALUE_COLUMNS = ("predicate", "object")
TRIPLE_SCHEMA = "subject string, predicate string, object string"


def drop_incomplete_triples(triples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the triple and ``by`` columns and drop rows where any is null. Duplicates are kept."""
    columns = [*by, *TRIPLE_COLUMNS]
    return triples.select(*columns).filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns)
    )


def deduplicate_triples(triples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct, complete triples of each graph."""
    return drop_incomplete_triples(triples, by).distinct()


def select_properties(
    triples: DataFrame, properties: DataFrame | Sequence[str]
) -> DataFrame:
    """Filter triples to the predicates in ``properties``, a list of names or a DataFrame of property sets."""
    if not isinstance(properties, DataFrame):
        return drop_incomplete_triples(triples).filter(
            F.col("predicate").isin(list(properties))
        )
    predicates = properties.select(F.explode("properties").alias("predicate"))
    return drop_incomplete_triples(triples.join(predicates, "predicate", "left_semi"))


def build_property_catalog(triples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct predicates from which keys can be built."""
    return drop_incomplete_triples(triples, by).select(*by, "predicate").distinct()


def compute_value_groups(triples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the distinct subjects per predicate and object as ``group_size``."""
    return (
        deduplicate_triples(triples, by)
        .groupBy(*by, *VALUE_COLUMNS)
        .agg(F.count("*").alias("group_size"))
    )


def find_shared_value_groups(
    triples: DataFrame, min_size: int = 2, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per member of each value group with at least ``min_size`` subjects.

    Each row contains the triple, its ``group_size`` and a numeric ``group`` ID.
    """
    return with_groups(
        deduplicate_triples(triples, by), [*by, *VALUE_COLUMNS], min_size
    )


@stores_result
def collision_graph(
    triples: DataFrame, min_size: int = 2, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``find_shared_value_groups``, but encode each ``object`` as a numeric ID for equality checks.

    The result is a much smaller graph with the same collisions. Long literals are hashed before the
    shuffle. ``triples`` is read up to three times, so materialize it if it is expensive to compute.
    """
    shortened_triples = triples.withColumn(
        "object", shorten_term(F.col("object").cast("string"))
    )
    shared = distinct_with_groups(
        drop_incomplete_triples(shortened_triples, by), VALUE_COLUMNS, min_size, by
    )
    return shared.withColumn("object", F.col("group"))


def find_single_property_keys(triples: DataFrame) -> DataFrame:
    """Return the predicates for which no two subjects share an object."""
    max_group_sizes = (
        compute_value_groups(triples)
        .groupBy("predicate")
        .agg(F.max("group_size").alias("largest"))
    )
    return max_group_sizes.filter("largest = 1").select("predicate")


def find_property_exceptions(shared: DataFrame) -> DataFrame:
    """Return the colliding subjects per predicate, given the output of ``find_shared_value_groups``."""
    return shared.select("predicate", "subject").distinct()


def build_collision_index(shared: DataFrame) -> DataFrame:
    """Filter the output of ``find_shared_value_groups`` to the members of each predicate's maximal groups.

    A subset of another group of the same predicate adds no collisions, so dropping it does not change the
    non-keys a search finds. Among groups with identical members, the one with the smallest object is kept.
    """
    shared = materialize(shared)
    return shared.join(
        materialize_lookup_table(_find_redundant_groups(shared)), "group", "left_anti"
    )


def find_maximal_value_groups(shared: DataFrame) -> DataFrame:
    """Return ``predicate``, ``object``, ``group_size`` and ``group`` for each group in the collision index."""
    return (
        build_collision_index(shared)
        .select(*VALUE_COLUMNS, "group_size", "group")
        .distinct()
    )


def _find_redundant_groups(shared: DataFrame) -> DataFrame:
    """Return the groups that are strict subsets of another, or duplicate a group with a smaller object.

    The containment check uses numeric IDs and skips single-valued predicates, whose groups are
    disjoint. Objects are read only to break ties between identical groups.
    """
    candidate_groups = materialize(
        classify_sets(
            shared.selectExpr("group AS owner", "struct(predicate, subject) AS element")
        )
        .filter("contained OR copies > 1")
        .withColumnRenamed("owner", "group")
    )
    retained_groups = (
        shared.join(
            broadcast_if_small(candidate_groups).filter("NOT contained"), "group"
        )
        .groupBy("representative")
        .agg(F.min_by("group", "object").alias("group"))
    )
    return candidate_groups.join(retained_groups, "group", "left_anti").select("group")
