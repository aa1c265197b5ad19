"""Exact and approximate per-property profiling, used to choose properties and a threshold."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.sets import collect_sorted_set
from keyloom.functions.terms import is_blank_node
from keyloom.operators.families import explode_property_pairs
from keyloom.operators.values import (
    find_shared_value_groups,
    drop_incomplete_triples,
    compute_value_groups,
)
from keyloom.scratch import materialize

# Base-2 logarithm of the sketch sizes: 2**15 entries give a standard error of about 0.6 percent.
SKETCH_BITS = 15
QUANTILE_ACCURACY = 10_000
# Number of buckets in the first sketch merge stage. A single task then merges their results.
SKETCH_MERGE_BUCKETS = 512


def compute_predicate_counts(triples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``triples``, ``subjects``, ``objects`` and ``blank_subjects`` per predicate. Expects distinct triples."""
    subject = F.col("subject")
    return triples.groupBy(*by, "predicate").agg(
        F.count("*").alias("triples"),
        F.count_distinct(subject).alias("subjects"),
        F.count_distinct("object").alias("objects"),
        F.count_distinct(F.when(is_blank_node(subject), subject)).alias(
            "blank_subjects"
        ),
    )


def collision_profile(triples: DataFrame) -> DataFrame:
    """Compute counts, maximum values per subject and collision statistics for each predicate."""
    coverage = (
        drop_incomplete_triples(triples)
        .distinct()
        .groupBy("predicate", "subject")
        .count()
        .groupBy("predicate")
        .agg(
            F.sum("count").alias("triples"),
            F.count("*").alias("subjects"),
            F.max("count").alias("max_values"),
        )
    )
    value_stats = (
        compute_value_groups(triples)
        .groupBy("predicate")
        .agg(
            F.count("*").alias("distinct_values"),
            F.max("group_size").alias("largest_group"),
        )
    )
    exception_counts = (
        find_shared_value_groups(triples)
        .groupBy("predicate")
        .agg(F.count_distinct("subject").alias("exceptions"))
    )
    return (
        coverage.join(value_stats, "predicate")
        .join(exception_counts, "predicate", "left")
        .fillna({"exceptions": 0})
        .select(
            "predicate",
            "triples",
            "subjects",
            "distinct_values",
            "max_values",
            "largest_group",
            "exceptions",
        )
    )


def get_top_shared_values(triples: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` shared objects per predicate, with the ``share`` of its subjects that have each."""
    # Spark pushes the row_number limit below the shuffle, so each task shuffles at most k rows per predicate.
    rank_window = Window.partitionBy("predicate").orderBy(
        F.desc("group_size"), "object"
    )
    top_values = (
        compute_value_groups(triples)
        .filter("group_size > 1")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
    )
    subject_counts = (
        drop_incomplete_triples(triples)
        .groupBy("predicate")
        .agg(F.count_distinct("subject").alias("subjects"))
    )
    return top_values.join(subject_counts, "predicate").selectExpr(
        "predicate", "place", "object", "group_size", "group_size / subjects AS share"
    )


def approx_distinctness(triples: DataFrame) -> DataFrame:
    """Count rows and estimate distinct triples, subjects and objects per predicate.

    Only sketches are shuffled.
    """

    def estimate_distinct_count(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
        )

    return (
        drop_incomplete_triples(triples)
        .groupBy("predicate")
        .agg(
            F.count("*").alias("row_count"),
            estimate_distinct_count("subject", "object").alias("approx_triples"),
            estimate_distinct_count("subject").alias("approx_subjects"),
            estimate_distinct_count("object").alias("approx_objects"),
        )
    )


def approx_hot_values(
    triples: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find heavy hitters: all values in at least ``share`` of the rows, and none below ``share - error``.

    Candidates come from a frequent-items sketch of 64-bit hashes, whose error is at most 3.5 / capacity
    of all rows. Per-partition sketches are merged in two stages, so no single task merges them all.
    A second scan counts only the candidates and recovers their original terms.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    capacity = math.ceil(8 / error)
    max_hot_values = math.ceil(1 / (share - error))
    hashed_triples = drop_incomplete_triples(triples).withColumn(
        "digest", F.xxhash64("predicate", "object")
    )
    candidates = (
        hashed_triples.withColumn(
            "merger", F.spark_partition_id() % SKETCH_MERGE_BUCKETS
        )
        .groupBy("merger")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(digest, {capacity}) AS sketch"),
        )
        .agg(
            F.sum("total").alias("total"),
            F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        )
        .selectExpr("total", f"inline(approx_top_k_estimate(sketch, {max_hot_values}))")
        .selectExpr("total", "item AS digest")
    )
    return (
        hashed_triples.join(F.broadcast(candidates), "digest")
        .groupBy("predicate", "object", "total")
        .agg(F.count("*").alias("approx_rows"))
        .filter(F.col("approx_rows") >= F.col("total") * (share - error / 2))
        .drop("total")
    )


def approx_group_size_quantiles(
    triples: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the count, maximum size and approximate size quantiles of each predicate's shared groups."""
    quantiles = F.percentile_approx(
        "group_size",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        compute_value_groups(triples)
        .filter("group_size > 1")
        .groupBy("predicate")
        .agg(
            F.count("*").alias("shared_groups"),
            F.max("group_size").alias("largest_group"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_property_overlap(shared: DataFrame) -> DataFrame:
    """Estimate the number of common exceptions for each pair of predicates in a ``collision_graph``.

    Each predicate's exceptions are aggregated into one theta sketch, which avoids a shuffle by subject.
    """
    sketches = materialize(
        shared.groupBy("predicate").agg(
            F.theta_sketch_agg(F.xxhash64("subject"), SKETCH_BITS).alias("sketch")
        )
    )
    pairs = explode_property_pairs(
        sketches.agg(collect_sorted_set("predicate").alias("properties"))
    )
    return (
        pairs.join(sketches.toDF("src", "src_sketch"), "src")
        .join(sketches.toDF("dst", "dst_sketch"), "dst")
        .selectExpr(
            "src",
            "dst",
            "theta_sketch_estimate(theta_intersection(src_sketch, dst_sketch)) AS approx_overlap",
        )
    )
