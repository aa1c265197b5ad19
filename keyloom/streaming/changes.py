"""Streaming jobs that maintain triple states, value group sizes and the key report from a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.changes import (
    STATE_SCHEMA,
    get_latest_triple_states,
    get_invalid_changes,
)
from keyloom.operators.discovery import validate_threshold, discover
from keyloom.operators.values import TRIPLE_COLUMNS, VALUE_COLUMNS
from keyloom.scratch import materialize
from keyloom.sources.reports import read_key_report, write_key_report
from keyloom.sources.store import VersionedFolder
from keyloom.streaming.graph import IncrementalGraph
from keyloom.streaming.job import StreamJob, latest


class TripleStateTracker(StreamJob):
    """Tracks the latest state of every changed triple, tolerating late and duplicate change events."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.states = self._output("states", STATE_SCHEMA)
        self.quarantine = self._output("quarantine")

    def track(self, stream: DataFrame) -> DataFrame:
        invalid_changes = get_invalid_changes(stream).select(
            F.struct("*").alias("refused")
        )
        return get_latest_triple_states(stream).unionByName(
            invalid_changes, allowMissingColumns=True
        )

    def process(self, updates: DataFrame, batch_id: int) -> None:
        states = updates.filter("refused IS NULL").drop("refused")
        self.quarantine.append(
            updates.filter("refused IS NOT NULL").select("refused.*"), batch_id
        )
        self.states.append(states, batch_id)
        self.follow(states, batch_id)

    def follow(self, updates: DataFrame, batch_id: int) -> None:
        """Hook for subclasses to process the states of the triples in a batch."""

    def result(self) -> DataFrame:
        """Return each changed triple's latest ``present`` flag and the change event that set it."""
        return latest(self.states.read(), TRIPLE_COLUMNS)


class ValueGroupSizeTracker(TripleStateTracker):
    """Tracks the size of every value group referenced by a change, using ``graph`` as the baseline.

    Baseline sizes are computed once, in the first batch. After that, sizes are updated incrementally
    from the triples that are actually inserted or deleted.
    """

    def __init__(self, graph: DataFrame, folder: str) -> None:
        super().__init__(graph.sparkSession, folder)
        self.graph = IncrementalGraph(graph, f"{folder}/graph")
        self.sizes = self._output(
            "sizes",
            "predicate string, object string, size_before bigint, size_after bigint",
        )

    def follow(self, updates: DataFrame, batch_id: int) -> None:
        self.graph.apply(updates, batch_id)
        values = updates.select(*VALUE_COLUMNS).distinct()
        self.sizes.append(
            values.join(self.graph.sizes(values), list(VALUE_COLUMNS), "left").fillna(
                0
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the initial (``size_before``) and current (``size_after``) group size of each value in the feed."""
        return latest(self.sizes.read(), VALUE_COLUMNS)


class LiveKeyReport(TripleStateTracker):
    """Publishes the complete key report for the updated ``graph`` after each batch.

    Key discovery reruns only if a batch adds or removes a predicate, or a subject of a value shared
    by at least ``n`` subjects. Otherwise, the previous report is republished unchanged.
    """

    def __init__(self, graph: DataFrame, n: int, folder: str) -> None:
        super().__init__(graph.sparkSession, folder)
        validate_threshold(n)
        self.first_graph = graph
        self.n = n
        self.graph = IncrementalGraph(graph, f"{folder}/graph")
        self.reports = VersionedFolder(self.spark, f"{folder}/report")

    def follow(self, updates: DataFrame, batch_id: int) -> None:
        deltas = self.graph.apply(updates, batch_id)
        next_version = self.reports.next_number()
        if next_version > batch_id:
            return
        if next_version and not self._may_change_report(deltas):
            report = self.result()
        else:
            report = discover(materialize(self.graph.current()), self.n).report()
        write_key_report(
            report, self.reports.folder, self.n, text=False, version=batch_id
        )

    def _may_change_report(self, deltas: DataFrame) -> bool:
        """Return whether the deltas could affect the report.

        True if, before or after the batch, a changed value has at least ``n`` subjects or a changed predicate has none.
        """

        def get_size_changes(*keys: str) -> DataFrame:
            net_deltas = deltas.groupBy(*keys).agg(F.sum("step").alias("step"))
            sizes = (
                self.graph.sizes(deltas.select(*keys))
                .groupBy(*keys)
                .agg(F.sum("size_after").alias("size"))
            )
            return sizes.join(net_deltas, list(keys))

        shared_values = get_size_changes(*VALUE_COLUMNS).filter(
            F.expr("greatest(size, size - step)") >= self.n
        )
        return not (
            shared_values.isEmpty()
            and get_size_changes("predicate").filter("size IN (0, step)").isEmpty()
        )

    def result(self) -> DataFrame:
        """Return the latest report, or compute one from the initial graph if none has been published."""
        if self.reports.next_number() == 0:
            return discover(self.first_graph, self.n).report()
        return read_key_report(self.spark, self.reports.folder)
