"""A graph stored as an initial snapshot plus a changelog of inserted and deleted triples."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.grouping import bloom_prefilter, bloom_anti_join
from keyloom.operators.values import (
    TRIPLE_COLUMNS,
    TRIPLE_SCHEMA,
    VALUE_COLUMNS,
    deduplicate_triples,
)
from keyloom.scratch import is_broadcastable, materialize_lookup_table, materialize
from keyloom.sources.store import BatchOutput, StoredTable

# Partition by a checksum of the predicate, since an IRI may be empty or too long for a directory name.
PARTITION_EXPR = "crc32(predicate) AS predicate_crc"


class _InitialSnapshot(NamedTuple):
    triples: DataFrame
    sizes: DataFrame


class IncrementalGraph:
    """Provides a graph's initial and current state by aggregating plain Parquet tables.

    The initial snapshot and its value group sizes are written once, partitioned by predicate. Each batch
    appends deltas with a ``step`` of 1 for every inserted triple and -1 for every deleted one.
    """

    def __init__(self, graph: DataFrame, folder: str) -> None:
        self.graph = graph
        self.folder = folder
        self.steps = BatchOutput(
            graph.sparkSession, f"{folder}/steps", f"{TRIPLE_SCHEMA}, step int"
        )

    def apply(self, states: DataFrame, batch_id: int) -> DataFrame:
        """Apply the ``present`` flag of each triple in ``states`` and return the deltas, excluding no-ops."""
        deltas = materialize(
            states.select(*TRIPLE_COLUMNS, F.col("present").alias("now"))
            .join(
                self.facts(states.select(*TRIPLE_COLUMNS), before=batch_id),
                list(TRIPLE_COLUMNS),
                "left",
            )
            .selectExpr(*TRIPLE_COLUMNS, "int(now) - coalesce(int(present), 0) AS step")
            .filter("step != 0")
        )
        self.steps.append(deltas, batch_id)
        return deltas

    def facts(
        self, filter_df: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return all past and current triples that match ``filter_df``, with ``at_start`` and ``present`` flags."""
        return _aggregate_history(
            _filter_by_conditions(self._history(before), filter_df)
        )

    def current(self) -> DataFrame:
        """Return the current triples. A Bloom filter keeps almost all unchanged triples out of the shuffle."""
        deltas = materialize(
            self.steps.read().groupBy(*TRIPLE_COLUMNS).agg(F.sum("step").alias("step"))
        )
        retained = bloom_anti_join(
            self._start.triples.select(*TRIPLE_COLUMNS),
            deltas.filter("step < 0"),
            TRIPLE_COLUMNS,
        )
        return retained.unionByName(deltas.filter("step > 0").drop("step"))

    def sizes(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return ``size_before`` and ``size_after`` for all past and current values that match ``filter_df``."""
        initial_sizes = self._start.sizes.selectExpr(
            *VALUE_COLUMNS, "size", "size AS step", "predicate_crc"
        )
        deltas = self.steps.read().selectExpr(
            *VALUE_COLUMNS, "0L", "step", PARTITION_EXPR
        )
        return (
            _filter_by_conditions(initial_sizes.union(deltas), filter_df)
            .groupBy(*VALUE_COLUMNS)
            .agg(F.sum("size").alias("size_before"), F.sum("step").alias("size_after"))
        )

    def rarest_values(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate values of the most selective predicate (fewest subjects) for each ``question``.

        Any subject that matches a ``question`` on all of its ``properties`` must have one of these values.
        A ``question`` with no candidate value for one of its properties cannot match and is omitted.
        """
        candidates = materialize(candidates)
        sizes = materialize_lookup_table(self.sizes(candidates.select(*VALUE_COLUMNS)))
        most_selective_predicates = (
            candidates.join(sizes, list(VALUE_COLUMNS), "left")
            .groupBy("question", "predicate")
            .agg(F.expr("sum(greatest(size_before, size_after, 0)) AS holders"))
            .groupBy("question")
            .agg(
                F.expr("min(struct(holders, predicate)).predicate AS predicate"),
                F.count("*").alias("offered"),
            )
            .filter("offered = size(question.properties)")
        )
        return materialize(
            candidates.join(
                most_selective_predicates, ["question", "predicate"], "left_semi"
            )
        )

    def facts_of_holders(
        self, lookup_values: DataFrame, values: DataFrame
    ) -> DataFrame:
        """Return past and current triples matching ``values`` for subjects that ever had one of ``lookup_values``."""
        history = self._history()
        subjects = _filter_by_conditions(
            history, lookup_values.select(*VALUE_COLUMNS)
        ).select("subject")
        return _aggregate_history(_filter_by_conditions(history, values, subjects))

    def _history(self, before: int | None = None) -> DataFrame:
        """Return the union of the initial snapshot and subsequent deltas."""
        snapshot = self._start.triples.selectExpr(
            *TRIPLE_COLUMNS, "true AS at_start", "1 AS step", "predicate_crc"
        )
        return snapshot.union(
            self.steps.read(before).selectExpr(
                *TRIPLE_COLUMNS, "false", "step", PARTITION_EXPR
            )
        )

    @cached_property
    def _start(self) -> _InitialSnapshot:
        triples = self._saved("start", TRIPLE_SCHEMA, deduplicate_triples(self.graph))
        sizes = triples.groupBy(*VALUE_COLUMNS).agg(F.count("*").alias("size"))
        return _InitialSnapshot(
            triples,
            self._saved(
                "start_sizes", "predicate string, object string, size bigint", sizes
            ),
        )

    def _saved(self, name: str, schema: str, df: DataFrame) -> DataFrame:
        """Read a stored table, creating it from ``df`` on the job's first run. Later runs never evaluate ``df``."""
        table = StoredTable(
            self.graph.sparkSession,
            f"{self.folder}/{name}",
            f"{schema}, predicate_crc bigint",
        )
        return (
            table.read()
            if table.exists()
            else table.replace(df.selectExpr("*", PARTITION_EXPR), ["predicate_crc"])
        )


def _aggregate_history(history: DataFrame) -> DataFrame:
    return history.groupBy(*TRIPLE_COLUMNS).agg(
        F.bool_or("at_start").alias("at_start"), (F.sum("step") > 0).alias("present")
    )


def _filter_by_conditions(df: DataFrame, *conditions: DataFrame | None) -> DataFrame:
    """Semi-join ``df`` with each condition DataFrame, shuffling almost no unmatched rows.

    A broadcastable condition with a ``predicate`` column also enables dynamic partition pruning.
    """
    large_filters = []
    for filter_df in (
        materialize(condition.distinct())
        for condition in conditions
        if condition is not None
    ):
        if not is_broadcastable(filter_df):
            large_filters.append(filter_df)
            df = bloom_prefilter(df, filter_df, filter_df.columns)
            continue
        if "predicate" in filter_df.columns:
            # Dynamic partition pruning requires a filter on this side of the join, so add one that is always true.
            filter_df = filter_df.selectExpr("*", PARTITION_EXPR).filter(
                "predicate_crc >= 0"
            )
        df = df.join(F.broadcast(filter_df), filter_df.columns, "left_semi")
    for filter_df in large_filters:
        df = df.join(filter_df.hint("merge"), filter_df.columns, "left_semi")
    return df
