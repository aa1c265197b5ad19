"""Operators on families of property sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.sets import (
    to_sorted_set,
    slice_from,
    is_subset,
    collect_sorted_set,
)
from keyloom.operators.containment import BUCKET_SETS, classify_sets
from keyloom.operators.grouping import repartition_for_size, compute_salt
from keyloom.scratch import has_at_most_rows, materialize_lookup_table, materialize
from keyloom.sources.tables import create_single_column_df

# Families up to this size are compared by bucketing their sets on a single element.
SMALL_FAMILY_SETS = 5_000


def normalize_sets(property_lists: DataFrame) -> DataFrame:
    """Convert the ``properties`` lists to sorted sets and drop the rows whose set is empty."""
    return property_lists.withColumn("properties", to_sorted_set("properties")).filter(
        "size(properties) > 0"
    )


def create_family(spark: SparkSession, sets: Sequence[Sequence[str]]) -> DataFrame:
    """Create a family from lists of property names."""
    return normalize_sets(
        create_single_column_df(
            spark, "properties", [list(names) for names in sets], "array<string>"
        )
    )


def join_supersets(
    sets: DataFrame,
    candidates: DataFrame,
    how: str = "inner",
    *,
    by: Sequence[str] = (),
    proper: bool = False,
    small_families: bool = False,
) -> DataFrame:
    """Join the non-empty ``properties`` of ``sets`` to each matching ``superset`` in ``candidates``.

    This is an equi-join on one element of the set, its anchor, which any superset must contain. If one
    side is small, or the caller has checked for ``small_families``, the anchor is the first element.
    Otherwise it is the element that is least frequent in ``candidates``, and skewed anchors are
    salted to spread their sets across tasks.
    """
    sides = (sets, candidates) if how == "inner" else (candidates,)
    is_small = small_families or any(
        has_at_most_rows(side, SMALL_FAMILY_SETS) for side in sides
    )
    candidates = candidates if is_small else materialize(candidates)
    inverted_index = candidates.withColumn("anchor", F.explode("superset"))
    join_keys = [*by, "anchor"]
    if is_small or has_at_most_rows(candidates, SMALL_FAMILY_SETS):
        anchored = sets.withColumn("anchor", F.get("properties", 0))
    else:
        anchored = _with_rarest_anchor(materialize(sets), inverted_index, by)
        inverted_index = inverted_index.join(
            materialize_lookup_table(anchored.select(*join_keys, "salt").distinct()),
            join_keys,
        )
        join_keys.append("salt")
    if small_families and not has_at_most_rows(candidates, SMALL_FAMILY_SETS):
        # Spark would broadcast based on file size, which does not account for the explode.
        # Shuffle size also understates how much each task must sort, since the repeated sets compress well.
        estimated_work = (
            candidates.selectExpr("sum(pow(size(superset), 2))").first()[0] or 0
        )
        anchored = repartition_for_size(anchored, estimated_work, *join_keys)
        inverted_index = repartition_for_size(
            inverted_index, estimated_work, *join_keys
        ).hint("merge")
    conditions = [F.col(name) == F.col(f"other_{name}") for name in join_keys]
    conditions.append(
        F.expr(f"size(properties) {'<' if proper else '<='} size(superset)")
    )
    conditions.append(is_subset("properties", "superset"))
    key_aliases = {name: f"other_{name}" for name in join_keys}
    return anchored.join(
        inverted_index.withColumnsRenamed(key_aliases), conditions, how
    ).drop("anchor", "salt", *key_aliases.values())


def _with_rarest_anchor(
    sets: DataFrame, inverted_index: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add each set's least frequent element as ``anchor``, and a ``salt`` that varies if even that is a hot key."""
    rarest = (
        sets.select(*by, "properties", F.explode("properties").alias("anchor"))
        .join(
            materialize_lookup_table(inverted_index.groupBy(*by, "anchor").count()),
            [*by, "anchor"],
            "left",
        )
        .groupBy(*by, "properties")
        .agg(F.expr("min(struct(coalesce(count, 0) AS holders, anchor)) AS rarest"))
    )
    salt = F.when(
        F.col("rarest.holders") > BUCKET_SETS, compute_salt("properties")
    ).otherwise(0)
    anchors = rarest.select(*by, "properties", "rarest.anchor", salt.alias("salt"))
    return materialize(
        sets.join(anchors, [*by, "properties"]).select(*sets.columns, "anchor", "salt")
    )


def maximal_sets(sets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct sets that have no proper superset in their family."""
    sets = materialize(sets.select(*by, "properties").distinct())
    large_family_counts = (
        sets.groupBy(*by).count().filter(F.col("count") > SMALL_FAMILY_SETS)
    )
    if large_family_counts.isEmpty():
        return drop_contained(sets, by, small_families=True)
    large_family_sets, small_family_sets = split_families(sets, large_family_counts, by)
    return drop_contained(small_family_sets, by, small_families=True).unionByName(
        _find_maximal_in_large_families(large_family_sets, by)
    )


def split_families(
    sets: DataFrame, selected: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``sets`` into the families listed in ``selected``, which must be non-empty, and the rest."""
    if not by:
        return sets, sets.filter(F.lit(False))
    families = materialize_lookup_table(selected.select(*by).distinct())
    return sets.join(families, list(by), "left_semi"), sets.join(
        families, list(by), "left_anti"
    )


def drop_contained(
    sets: DataFrame, by: Sequence[str] = (), *, small_families: bool = False
) -> DataFrame:
    """Compute ``maximal_sets`` with a single anti-join. The input must already be deduplicated."""
    candidates = sets.withColumnRenamed("properties", "superset")
    return join_supersets(
        sets, candidates, "left_anti", by=by, proper=True, small_families=small_families
    )


def _find_maximal_in_large_families(sets: DataFrame, by: Sequence[str]) -> DataFrame:
    members = sets.withColumn("property", F.explode("properties")).select(
        F.struct(*by, "properties").alias("owner"),
        F.struct(*by, "property").alias("element"),
    )
    return classify_sets(members).filter("NOT contained").select("owner.*")


def minimal_sets(sets: DataFrame) -> DataFrame:
    """Return the rows whose set has no proper subset in ``sets``."""
    candidates = sets.select(F.col("properties").alias("superset"))
    supersets = join_supersets(sets.select("properties"), candidates, proper=True)
    return sets.join(
        supersets.select(F.col("superset").alias("properties")),
        "properties",
        "left_anti",
    )


def expand_oversized_sets(
    sets: DataFrame, size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Replace each set of more than ``size`` elements with all its subsets of that size."""
    subsets = sets.filter(F.size("properties") > size).select(
        *by,
        F.slice("properties", 1, 0).alias("properties"),
        F.col("properties").alias("rest"),
    )
    for _ in range(size):
        subsets = subsets.select(
            "*", F.posexplode("rest").alias("index", "element")
        ).select(
            *by,
            F.array_append("properties", F.col("element")).alias("properties"),
            slice_from("rest", F.col("index") + 1).alias("rest"),
        )
        subsets = subsets.filter(F.size("properties") + F.size("rest") >= size)
    small_sets = sets.filter(F.size("properties") <= size).select(*by, "properties")
    return small_sets.unionByName(subsets.drop("rest").distinct())


def explode_property_pairs(sets: DataFrame, *, with_self: bool = False) -> DataFrame:
    """Explode ``properties`` into one row per pair ``src`` < ``dst``, plus self-pairs if ``with_self`` is set."""
    dst_properties = slice_from("properties", F.col("index") + (0 if with_self else 1))
    return (
        sets.select("*", F.posexplode("properties").alias("index", "src"))
        .withColumn("dst", F.explode(dst_properties))
        .drop("index", "properties")
    )


def compute_non_key_complements(non_keys: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the ``complement`` of each maximal ``non_key``. Adding any one of its properties yields a key.

    If there are no non-keys, return the empty set with the whole ``universe`` as its complement.
    """
    non_keys = materialize(non_keys)
    all_predicates = universe.agg(collect_sorted_set("predicate").alias("complement"))
    if non_keys.isEmpty():
        return all_predicates.filter("size(complement) > 0").select(
            F.slice("complement", 1, 0).alias("non_key"), "complement"
        )
    return non_keys.select(
        F.col("properties").alias("non_key"),
        F.array_except(all_predicates.scalar(), "properties").alias("complement"),
    )


def rank_properties(complements: DataFrame) -> DataFrame:
    """Rank predicates by how many complements contain them, i.e. how many non-keys they turn into keys."""
    counts = (
        complements.select(F.explode("complement").alias("predicate"))
        .groupBy("predicate")
        .agg(F.count("*").alias("complements"))
    )
    # An unpartitioned window is safe here because there is only one row per predicate.
    rank_window = Window.orderBy(F.desc("complements"), "predicate")
    return counts.withColumn("place", F.row_number().over(rank_window))
