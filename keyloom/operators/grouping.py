"""Skew-tolerant operators that attach group statistics to member rows."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.sets import fingerprint
from keyloom.scratch import (
    broadcast_if_small,
    is_broadcastable,
    materialize_lookup_table,
    materialize,
)

# One salt per bit of a long, so the salts of a group's members fit in a single bitmask.
NUM_SALTS = 64
# Maximum size of a group that may be sorted in a single task.
TASK_GROUP_ROWS = 50_000
# Maximum rows per subject to aggregate into one record. Subjects with more are considered wide.
RECORD_ROWS = 1024
# Above this many values for one property, look up a member's values instead of enumerating them.
LISTED_VALUES = 16
# Target rows per task for a shuffle of known size.
TASK_ROWS = 500_000
# Sample one in this many rows to detect hot groups.
SAMPLE_ONE_IN = 250
# A Bloom filter has at most 2 ** FILTER_SCALE 64-bit words.
FILTER_SCALE = 20


def repartition_for_size(df: DataFrame, work: float, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``work`` total rows. The keys must not be skewed."""
    if work <= TASK_ROWS:
        return df.repartition(*keys)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * ceil(work / TASK_ROWS / cores), *keys)


def compute_salt(member: str) -> Column:
    """Hash the ``member`` column to a deterministic salt in ``[0, NUM_SALTS)``."""
    return F.hash(member).bitwiseAND(NUM_SALTS - 1)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], member: str = "subject"
) -> DataFrame:
    """Join on ``keys`` with a salt, so a key with many rows on both sides is spread across tasks."""
    salted_left = left.withColumn("salt", compute_salt(member))
    replicated_right = right.join(
        salted_left.select(*keys, "salt").distinct(), list(keys)
    )
    return salted_left.join(replicated_right, [*keys, "salt"]).drop("salt")


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Before a join, drop most rows of ``df`` whose ``keys`` are not in ``lookup_df``. Both must be materialized.

    Each lookup key sets one bit in a broadcast Bloom filter of bounded size, so ``df`` is not shuffled
    and there are no false negatives. The keys must have the same types on both sides.
    """
    return (
        df
        if is_broadcastable(df)
        else _apply_bloom_filter(df, lookup_df, keys, "left_semi")
    )


def bloom_anti_join(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join two materialized tables, shuffling only the rows that pass ``bloom_prefilter``."""
    unmatched_candidates = bloom_prefilter(df, excluded_df, keys).join(
        broadcast_if_small(excluded_df), list(keys), "left_anti"
    )
    return (
        unmatched_candidates
        if is_broadcastable(df)
        else unmatched_candidates.unionByName(
            _apply_bloom_filter(df, excluded_df, keys, "left_anti")
        )
    )


def _apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    num_words = 1 << min((lookup_df.count() // 4).bit_length(), FILTER_SCALE)
    word_index = F.shiftright(key_hash, 6).bitwiseAND(num_words - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bit_mask).alias("filter_bits")
    )
    might_contain = (word_index == F.col("filter_word")) & (
        bit_mask.bitwiseAND(F.col("filter_bits")) != 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def deduplicate_groups(
    df: DataFrame, by: Sequence[str], group_column: str
) -> DataFrame:
    """Return the smallest ``group_column`` value and the ``size`` for each distinct set of two or more subjects."""
    return (
        df.groupBy(*by, group_column)
        .agg(fingerprint("subject").alias("members"))
        .filter("members.size > 1")
        .groupBy(*by, "members")
        .agg(F.min(group_column).alias(group_column))
        .select(*by, group_column, "members.size")
    )


def with_groups(
    df: DataFrame,
    keys: Sequence[str],
    min_size: int | Column = 1,
    *,
    member: str = "subject",
    size_bound: int | None = None,
) -> DataFrame:
    """Keep the rows whose group has at least ``min_size`` rows, and add ``group_size`` and ``group``.

    ``group`` is an ID assigned without hashing, so two groups never share one. IDs follow a sorted
    order and are therefore stable across task retries, but materialize the result before using
    them in two places.

    ``size_bound`` is a guaranteed upper bound on group size. If it is small, a single shuffle is
    enough. Otherwise groups are counted map-side and joined back with a salt derived from ``member``.
    """
    if size_bound is not None and size_bound <= TASK_GROUP_ROWS:
        return _with_small_groups(df, keys, min_size, keys[0])
    # The hash is only used as the leading sort key, because IRIs with a common prefix are slow to compare.
    salted = df.withColumns(
        {"key_hash": F.xxhash64(*keys), "salt": compute_salt(member)}
    )
    keys = ["key_hash", *keys]
    groups = (
        salted.groupBy(*keys)
        .agg(
            F.expr("count(*) AS group_size"),
            F.expr("bit_or(shiftleft(1L, salt)) AS salts"),
        )
        .filter(F.col("group_size") >= min_size)
        .sortWithinPartitions(*keys)
        .withColumn("group", F.monotonically_increasing_id())
    )
    salted_groups = groups.withColumn(
        "salt", F.expr(f"explode(sequence(0, {NUM_SALTS - 1}))")
    ).filter("bit_get(salts, salt) = 1")
    # Force a sort-merge join: both sides grow with the data, so broadcasting on a size estimate is unsafe.
    return salted.join(salted_groups.hint("merge"), [*keys, "salt"]).select(
        *df.columns, "group_size", "group"
    )


def distinct_with_groups(
    df: DataFrame, keys: Sequence[str], min_size: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate ``df`` and group it like ``with_groups``. It is shuffled only once but must be cheap to rescan.

    Rows contain only ``keys`` and ``subject``, all non-null. Hot groups are detected by sampling, which only
    affects the strategy: hot groups are counted across all tasks, others in one task, and both counts are exact.

    The ``by`` columns also separate groups, but are not partition keys. Copies of a row from overlapping graphs
    therefore stay adjacent in the shuffle, where they compress to a few bytes each.
    """
    columns = [*df.columns, "group_size"]
    key_hash = F.xxhash64(*keys)
    partition_keys = keys
    df = df.withColumn("key_hash", key_hash)
    keys = ["key_hash", *by, *keys]
    sample = df.sample(1 / SAMPLE_ONE_IN, seed=0)
    size_estimates = materialize(
        sample.groupBy("key_hash").agg((F.count("*") * SAMPLE_ONE_IN).alias("size"))
    )
    is_hot = F.col("size") > TASK_GROUP_ROWS / 2
    estimated_totals = dict(size_estimates.groupBy(is_hot).sum("size").collect())
    # Safe to broadcast: each hot group covers many rows, so there are few even in a large table.
    hot_keys = F.broadcast(size_estimates.filter(is_hot))

    cold_df = (
        df.join(hot_keys, "key_hash", "left_anti") if True in estimated_totals else df
    )
    # The hash speeds up the sort but does not compress, so it is recomputed after the shuffle.
    cold_df = (
        repartition_for_size(
            cold_df.drop("key_hash"), estimated_totals.get(False, 0), *partition_keys
        )
        .withColumn("key_hash", key_hash)
        .withColumn(
            "previous",
            F.lag("subject").over(Window.partitionBy(*keys).orderBy("subject")),
        )
        .filter("NOT subject <=> previous")
    )
    cold_df = _with_small_groups(cold_df, keys, min_size, "subject").select(
        *columns, F.expr("2 * group + 2 AS group")
    )
    if True not in estimated_totals:
        return cold_df
    # Duplicates are rare, so deduplicate only after the shuffle, in tasks small enough to avoid spilling.
    hot_df = df.join(hot_keys, "key_hash", "left_semi").drop("key_hash")
    hot_df = materialize(
        repartition_for_size(
            hot_df, estimated_totals[True], *partition_keys, "subject"
        ).distinct()
    )
    hot_groups = materialize(
        hot_df.groupBy(*keys[1:])
        .agg(F.count("*").alias("group_size"))
        .filter(F.col("group_size") >= min_size)
        .withColumn("group", 2 * F.monotonically_increasing_id() + 1)
    )
    return cold_df.unionByName(hot_df.join(broadcast_if_small(hot_groups), keys[1:]))


def _with_small_groups(
    df: DataFrame, keys: Sequence[str], min_size: int | Column, order_column: str
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(order_column)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counted = df.withColumns(
        {
            "group_size": F.count("*").over(unbounded_window),
            "place": F.row_number().over(ordered_window),
        }
    )
    group_id = F.monotonically_increasing_id() - F.col("place")
    return counted.filter(F.col("group_size") >= min_size).select(
        *df.columns, "group_size", group_id.alias("group")
    )


def find_wide_subjects(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the subjects with too many rows to aggregate into one record."""
    return (
        df.groupBy(*by, "subject")
        .count()
        .filter(F.col("count") > RECORD_ROWS)
        .drop("count")
    )


def split_groups(
    members: DataFrame,
    subject_values: DataFrame,
    join_keys: Sequence[str],
    paired: DataFrame | None = None,
) -> DataFrame:
    """Join group members to their values of another property, limiting fan-out from wide members.

    ``members`` has one row per group and ``subject``; its other columns describe the group.
    ``subject_values`` has the ``join_keys``, including ``subject``, and columns that describe a value.
    ``paired`` holds additional members of the same groups that are already joined to their values.

    A subject may be in many groups and have many values, and a plain join would multiply the two.
    The widest member of each group is therefore only checked for values that the other members
    have. This omits only the values unique to it within its group, which cannot collide.
    """
    members = materialize(members)
    group_columns = [name for name in members.columns if name != "subject"]
    widths = (
        subject_values.groupBy(*join_keys)
        .agg(F.count("*").alias("width"))
        .filter(F.col("width") > LISTED_VALUES)
    )
    widest_members = materialize(
        members.join(materialize_lookup_table(widths), list(join_keys))
        .groupBy(*group_columns)
        .agg(F.max(F.struct("width", "subject"))["subject"].alias("subject"))
    )
    other_member_values = members.join(
        widest_members, members.columns, "left_anti"
    ).join(subject_values, list(join_keys))
    other_member_values = materialize(
        other_member_values
        if paired is None
        else paired.unionByName(other_member_values)
    )
    candidate_values = (
        other_member_values.drop("subject")
        .distinct()
        .join(widest_members, group_columns)
    )
    return other_member_values.unionByName(
        candidate_values.join(subject_values, subject_values.columns, "left_semi")
    )
