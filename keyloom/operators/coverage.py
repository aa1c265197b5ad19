"""Measure key coverage: how many subjects the keys apply to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.sets import format_set
from keyloom.operators.support import (
    join_sets_to_signatures,
    with_support_from_signatures,
    count_subject_signatures,
)
from keyloom.operators.values import drop_incomplete_triples
from keyloom.scratch import materialize, release, union_materialized


def compute_key_support(triples: DataFrame, keys: DataFrame) -> DataFrame:
    """Add each key's ``support``, its ``coverage`` as a fraction of all subjects, and whether it is ``vacuous``.

    A vacuous key holds only because no subject has all its properties.
    """
    signatures = materialize(count_subject_signatures(drop_incomplete_triples(triples)))
    total_subjects = signatures.agg(F.sum("subjects")).scalar()
    return with_support_from_signatures(keys, signatures).withColumns(
        {
            "coverage": F.col("support") / total_subjects,
            "vacuous": F.col("support") == 0,
        }
    )


def select_greedy_key_cover(triples: DataFrame, keys: DataFrame) -> DataFrame:
    """Compute a greedy set cover by repeatedly selecting the key that applies to the most uncovered subjects.

    Ties are broken by fewest properties, then by their string form. Returns each selected key's rank
    (``place``), ``properties``, ``new_subjects`` and the running total ``covered_subjects``.

    Subjects with the same properties are covered together, so selection runs on signatures. A key
    that ranks first for all of its signatures would eventually be selected with the same gain,
    so each iteration selects all such keys, and a final sort restores the greedy order.
    """
    uncovered = materialize(
        join_sets_to_signatures(
            keys.select("properties"),
            count_subject_signatures(drop_incomplete_triples(triples)),
        )
    )
    priority = F.struct(
        -F.col("gain"),
        F.size("properties"),
        format_set("properties"),
        "properties",
        "gain",
    )
    selected_batches = []
    while True:
        gains = uncovered.groupBy("properties").agg(F.sum("subjects").alias("gain"))
        selected_keys = materialize(
            uncovered.join(gains, "properties")
            .groupBy("signature", "subjects")
            .agg(F.min(priority).alias("best"))
            .groupBy("best.properties", "best.gain")
            .agg(F.sum("subjects").alias("won"))
            .filter("won = gain")
        )
        selected_batches.append(selected_keys)
        covered = uncovered.join(selected_keys, "properties", "left_semi").select(
            "signature"
        )
        remaining = materialize(uncovered.join(covered, "signature", "left_anti"))
        release(uncovered)
        uncovered = remaining
        if uncovered.isEmpty():
            break

    # The unpartitioned window has only one row per selected key.
    priority_window = Window.orderBy(priority)
    return union_materialized(selected_batches).select(
        F.row_number().over(priority_window).alias("place"),
        "properties",
        F.col("gain").alias("new_subjects"),
        F.sum("gain").over(priority_window).alias("covered_subjects"),
    )
