"""Set containment checks for sets of any size, stored as one row per element."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.sets import fingerprint
from keyloom.operators.grouping import with_groups
from keyloom.scratch import (
    broadcast_if_small,
    has_at_most_rows,
    materialize_lookup_table,
    materialize,
)

# A bucket with more sets than this is split further instead of being joined to its candidate supersets.
BUCKET_SETS = 32
# Always use a shuffle join above this many member rows.
MAX_BROADCAST_MEMBERS = 100_000


def classify_sets(members: DataFrame) -> DataFrame:
    """Identify duplicate sets and proper subsets in ``members``.

    ``members`` must have distinct (``owner``, ``element``) rows and be cheap to read twice.

    Returns one row per ``owner`` with its ``size``, the number of ``copies`` (owners of an equal
    set, itself included), the smallest of these as ``representative``, and whether the set is
    a proper subset of another (``contained``).

    Elements are first encoded as numeric IDs to keep later shuffles small. A set with a unique element
    needs no comparison. Equal sets are deduplicated by size and a 128-bit fingerprint, so duplicates
    add no comparison cost.
    """
    encoded_members = materialize(
        with_groups(members, ["element"], member="owner").selectExpr(
            "owner", "group AS element", "group_size"
        )
    )
    sets = materialize(
        encoded_members.groupBy("owner").agg(
            F.expr("count(*) AS size"),
            fingerprint("element").alias("fingerprint"),
            F.expr("bit_or(shiftleft(1L, pmod(hash(element), 64))) AS bloom"),
            F.min(_rarity_sort_key()).alias("last"),
        )
    )
    equivalence_classes = materialize(
        sets.filter("last.group_size > 1")
        .groupBy("fingerprint", "size", "bloom", "last")
        .agg(F.min("owner").alias("owner"), F.count("*").alias("copies"))
    )
    distinct_sets = sets.filter("last.group_size = 1").unionByName(
        equivalence_classes.drop("copies")
    )
    # An owner may be a long value stored only once on disk, so file size can underestimate the broadcast size.
    shared = encoded_members.filter("group_size > 1")
    shared = (
        shared
        if has_at_most_rows(encoded_members, MAX_BROADCAST_MEMBERS)
        else shared.hint("merge")
    )
    contained_owners = _find_contained_owners(
        equivalence_classes.filter("last.group_size > copies"), distinct_sets, shared
    )
    classified = equivalence_classes.join(
        contained_owners.withColumn("contained", F.lit(True)), "owner", "left"
    )
    return (
        sets.join(
            classified.selectExpr(
                "fingerprint", "owner AS first", "copies", "contained"
            ),
            "fingerprint",
            "left",
        )
        .selectExpr(
            "owner",
            "size",
            "copies",
            "coalesce(first, owner) AS representative",
            "contained",
        )
        .fillna({"copies": 1, "contained": False})
    )


def _rarity_sort_key() -> Column:
    return F.struct("group_size", "element")


def _find_contained_owners(
    subsets: DataFrame, distinct_sets: DataFrame, shared: DataFrame
) -> DataFrame:
    """Return the owners of the candidate ``subsets`` that are a proper subset of one of the ``distinct_sets``.

    Each set is bucketed by its rarest element, since only sets with that element can contain it.
    A skewed bucket is split by the next rarest element, which also prunes its candidate supersets,
    so no superset is compared with more than ``BUCKET_SETS`` sets per bucket.
    """
    subsets = subsets.select(
        "owner", "size", "bloom", "last", F.array("last.element").alias("bucket")
    )
    supersets = shared.join(distinct_sets, "owner").selectExpr(
        "array(element) AS bucket",
        "owner AS holder",
        "size AS holder_size",
        "bloom AS holder_bloom",
    )
    superset_elements = shared.select(F.col("owner").alias("holder"), "element")

    contained_owners, candidate_pairs = [], []
    while not (skewed_buckets := _find_skewed_buckets(subsets)).isEmpty():
        skewed_buckets = materialize_lookup_table(skewed_buckets)
        candidate_pairs.append(
            supersets.join(
                materialize_lookup_table(
                    subsets.join(skewed_buckets, "bucket", "left_anti")
                ),
                "bucket",
            )
        )
        skewed_subsets = subsets.join(skewed_buckets, "bucket", "left_semi")
        # A set equal to its bucket key is a subset of every other set in that bucket.
        contained_owners.append(
            skewed_subsets.filter("size = size(bucket)").select("owner")
        )
        subsets = materialize(
            skewed_subsets.join(
                shared.select("owner", _rarity_sort_key().alias("next")), "owner"
            )
            .filter("next > last")
            .groupBy("owner", "size", "bloom", "bucket")
            .agg(F.min("next").alias("last"))
            .withColumn("bucket", F.array_append("bucket", F.col("last.element")))
        )
        supersets = materialize(
            supersets.join(skewed_buckets, "bucket", "left_semi")
            .join(superset_elements, "holder")
            .withColumn("bucket", F.array_append("bucket", F.col("element")))
            .drop("element")
            .join(
                materialize_lookup_table(subsets.select("bucket").distinct()),
                "bucket",
                "left_semi",
            )
        )
    candidate_pairs.append(supersets.join(broadcast_if_small(subsets), "bucket"))

    verified_pairs = (
        reduce(DataFrame.unionByName, candidate_pairs)
        .filter("size < holder_size AND bloom & holder_bloom = bloom")
        .join(shared.select("owner", "element"), "owner")
        .join(superset_elements, ["holder", "element"])
        .groupBy("owner", "size", "holder")
        .count()
        .filter("count = size")
    )
    return reduce(
        DataFrame.unionByName, contained_owners, verified_pairs.select("owner")
    ).distinct()


def _find_skewed_buckets(subsets: DataFrame) -> DataFrame:
    return subsets.groupBy("bucket").count().filter(F.col("count") > BUCKET_SETS)
