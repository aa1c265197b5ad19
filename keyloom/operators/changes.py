"""Apply a change data capture (CDC) feed of added and deleted triples.

Each change has a ``change_id``, a ``changed_at`` timestamp, an ``op`` and a triple. Changes to a triple
are resolved by last-write-wins, so out-of-order and duplicate deliveries do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.values import (
    TRIPLE_COLUMNS,
    TRIPLE_SCHEMA,
    drop_incomplete_triples,
)

VALID_CHANGE_CONDITION = (
    "coalesce(op IN ('add', 'delete'), false) AND object IS NOT NULL"
)
STATE_SCHEMA = (
    f"{TRIPLE_SCHEMA}, present boolean, changed_at timestamp, change_id bigint"
)


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes with a null object or an unknown ``op``."""
    return changes.filter(f"NOT ({VALID_CHANGE_CONDITION})").distinct()


def get_latest_triple_states(changes: DataFrame) -> DataFrame:
    """Return whether each changed triple is ``present``, with the timestamp and ID of its latest valid change."""
    return (
        changes.filter(VALID_CHANGE_CONDITION)
        .withColumn("present", F.col("op") == "add")
        .groupBy(*TRIPLE_COLUMNS)
        .agg(F.max(F.struct("changed_at", "change_id", "present")).alias("latest"))
        .select(
            *TRIPLE_COLUMNS, "latest.present", "latest.changed_at", "latest.change_id"
        )
    )


def drop_superseded_states(states: DataFrame, existing_states: DataFrame) -> DataFrame:
    """Drop rows from ``states`` that are superseded by a newer change in ``existing_states``."""
    existing_versions = existing_states.select(
        *TRIPLE_COLUMNS, F.struct("changed_at", "change_id").alias("decided")
    )
    return (
        states.join(existing_versions, list(TRIPLE_COLUMNS), "left")
        .filter("decided IS NULL OR struct(changed_at, change_id) >= decided")
        .drop("decided")
    )


def apply_states(triples: DataFrame, states: DataFrame) -> DataFrame:
    """Merge ``states`` from ``get_latest_triple_states`` into the graph, preserving unchanged triples."""
    unchanged_triples = drop_incomplete_triples(triples).join(
        states, list(TRIPLE_COLUMNS), "left_anti"
    )
    return unchanged_triples.unionByName(
        states.filter("present").select(*TRIPLE_COLUMNS)
    )
