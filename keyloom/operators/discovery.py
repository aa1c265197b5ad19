"""Key discovery: from triples to maximal non-keys and minimal almost-keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.derivation import derive_keys
from keyloom.operators.search import Measure, Step, scratch_step, search_non_keys
from keyloom.operators.values import collision_graph, build_property_catalog
from keyloom.scratch import materialize

NON_KEY = "non_key"
ALMOST_KEY = "almost_key"


@dataclass(frozen=True)
class Discovery:
    """The result of a search, from which keys and reports are derived."""

    non_keys: DataFrame
    """The maximal non-keys of each graph."""
    universe: DataFrame
    """The predicates of each graph."""
    shared: DataFrame
    """The materialized ``collision_graph`` of the value groups that meet the minimum size."""
    n: int | Column
    by: Sequence[str] = ()
    max_size: int | None = None

    def keys(self) -> DataFrame:
        """Return the minimal almost-keys of each graph."""
        return derive_keys(
            self.non_keys, self.universe, by=self.by, max_size=self.max_size
        )

    def report(self) -> DataFrame:
        """Return non-keys and almost-keys as rows of ``kind``, ``threshold``, ``properties`` and ``arity``.

        A search with a size limit also has ``at_cap``, true for non-keys that may not be maximal.
        """

        def build_section(
            sets: DataFrame, kind: str, threshold: int | Column
        ) -> DataFrame:
            return sets.select(
                *self.by,
                F.lit(kind).alias("kind"),
                F.lit(threshold).alias("threshold"),
                "properties",
                F.size("properties").alias("arity"),
            )

        report = build_section(self.non_keys, NON_KEY, self.n).union(
            build_section(self.keys(), ALMOST_KEY, self.n - 1)
        )
        if self.max_size is None:
            return report
        return report.withColumn(
            "at_cap", (F.col("kind") == NON_KEY) & (F.col("arity") == self.max_size)
        )


def validate_threshold(n: int) -> None:
    """Raise ``ValueError`` if ``n`` is below 2, since a collision requires at least two subjects."""
    if n < 2:
        raise ValueError(f"n must be at least 2, not {n}")


def discover(
    triples: DataFrame,
    n: int = 2,
    *,
    by: Sequence[str] = (),
    measure: Measure | str = Measure.LARGEST_GROUP,
    max_size: int | None = None,
    universe: DataFrame | None = None,
    sized: bool = False,
    step: Step = scratch_step,
) -> Discovery:
    """Search a graph for the property sets on which ``n`` or more subjects collide.

    Args:
        triples: the input graph.
        n: the collision threshold. Almost-keys allow ``n - 1`` subjects in a group; 2 gives exact keys.
        by: columns that partition the rows into independent graphs.
        measure: the metric compared with ``n``.
        max_size: the maximum number of properties in a set.
        universe: each graph's properties. Defaults to the predicates in ``triples``.
        sized: add the ``largest_group`` size to each non-key of a single graph.
        step: stores each step's result, for runs that must be resumable.
    """
    validate_threshold(n)
    if max_size is not None and max_size < 1:
        raise ValueError(f"max_size must be at least 1, not {max_size}")
    measure = Measure(measure)
    shared = step(
        "shared-values", lambda: collision_graph(triples, measure.smallest_group(n), by)
    )
    non_keys = search_non_keys(
        shared, n, by=by, measure=measure, max_size=max_size, sized=sized, step=step
    )
    if universe is None:
        universe = build_property_catalog(triples, by)
    return Discovery(non_keys, universe, shared, n, by, max_size)


def discover_from_index(
    index: DataFrame, unshared_predicates: DataFrame, n: int = 2
) -> Discovery:
    """Search a stored index from ``build_collision_index``, given the predicates that have no shared value."""
    validate_threshold(n)
    universe = index.select("predicate").distinct().unionByName(unshared_predicates)
    return Discovery(search_non_keys(index, n), universe, index, n)


def sweep_thresholds(triples: DataFrame, thresholds: Sequence[int]) -> Discovery:
    """Search at several thresholds at once. Column ``n`` holds the threshold of each result."""
    thresholds = sorted(set(thresholds))
    if not thresholds:
        raise ValueError("at least one threshold is needed")
    validate_threshold(thresholds[0])
    shared = materialize(collision_graph(triples, thresholds[0]))
    non_keys = search_non_keys(shared, thresholds).withColumnRenamed("threshold", "n")
    universe = build_property_catalog(triples).withColumn(
        "n", F.explode(F.lit(thresholds))
    )
    return Discovery(non_keys, universe, shared, F.col("n"), ["n"])


def find_common_keys(graphs: Sequence[DataFrame], n: int = 2) -> DataFrame:
    """Return the minimal sets that are almost-keys in all ``graphs``, using only their common predicates."""
    tagged_graphs = [
        graph.select(F.lit(graph_id).alias("graph"), "subject", "predicate", "object")
        for graph_id, graph in enumerate(graphs)
    ]
    triples = reduce(DataFrame.union, tagged_graphs)
    common_predicates = materialize(
        build_property_catalog(triples, ["graph"])
        .groupBy("predicate")
        .count()
        .filter(F.col("count") == len(graphs))
        .select("predicate")
    )
    discovery = discover(
        triples.join(common_predicates, "predicate", "left_semi"), n, by=["graph"]
    )
    return derive_keys(discovery.non_keys, common_predicates)


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two reports, giving each row a ``status`` of ``kept``, ``gained`` or ``lost``."""
    return (
        before.withColumn("before", F.lit(True))
        .join(after.withColumn("after", F.lit(True)), before.columns, "full")
        .selectExpr(
            *before.columns,
            "CASE WHEN before AND after THEN 'kept' WHEN after THEN 'gained' ELSE 'lost' END AS status",
        )
    )
