"""Connected components by randomised contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.scratch import has_at_most_rows, materialize, release

# A graph with at most this many edges is processed in a single task.
TASK_EDGES = 2000


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``edges`` (``src``, ``dst``). Pass isolated vertices as self-loops.

    Returns each ``vertex`` with its ``component``, identified by its smallest vertex, and the
    ``component_size``.

    In each iteration, every vertex points to the neighbour with the lowest hash and merges into the vertex
    two hops away. Each iteration removes a constant fraction of the vertices, so even a long chain
    needs only O(log n) iterations. The last few edges are merged in a single task.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    labels = None
    for seed in count():
        if has_at_most_rows(edges, TASK_EDGES):
            break
        leaders = _select_leaders(edges, seed)
        contracted_edges = materialize(
            _replace_with_leaders(
                _replace_with_leaders(edges, "src", leaders), "dst", leaders
            )
            .filter("src != dst")
            .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
            .distinct()
        )
        release(edges)
        edges = contracted_edges
        labels = (
            leaders
            if labels is None
            else _replace_with_leaders(labels, "leader", leaders)
        )

    remaining_components = _find_small_components(edges)
    if labels is None:
        return remaining_components
    labels = materialize(
        _replace_with_leaders(
            labels,
            "leader",
            materialize(remaining_components.withColumnRenamed("component", "leader")),
        )
    )
    components = materialize(
        labels.groupBy("leader").agg(
            F.min("vertex").alias("component"), F.count("*").alias("component_size")
        )
    )
    return labels.join(components, "leader").drop("leader")


def _find_small_components(edges: DataFrame) -> DataFrame:
    """Find the components of a small graph by merging overlapping vertex neighbourhoods in a single task."""
    components_sql = """aggregate(stars, slice(stars, 1, 0), (components, star) -> array_append(
        filter(components, component -> NOT arrays_overlap(component, star)),
        array_union(star, flatten(filter(components, component -> arrays_overlap(component, star))))))"""
    return (
        edges.groupBy("src")
        .agg(F.expr("array_append(collect_list(dst), src) AS star"))
        .agg(
            F.expr(
                "filter(array_append(collect_list(star), NULL), star -> star IS NOT NULL) AS stars"
            )
        )
        .selectExpr(f"explode({components_sql}) AS members")
        .selectExpr(
            "members",
            "array_min(members) AS component",
            "bigint(size(members)) AS component_size",
        )
        .selectExpr("explode(members) AS vertex", "component", "component_size")
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``vertex`` to the ``leader`` that it merges into in this iteration."""
    src, dst = (
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS vertex)"
        for endpoint in ("src", "dst")
    )
    pointers = materialize(
        edges.selectExpr(
            "explode(array(src, dst)) AS vertex", f"least({src}, {dst}) AS lower_end"
        )
        .groupBy("vertex")
        .agg(F.expr("min(lower_end).vertex AS leader"))
    )
    return _replace_with_leaders(pointers, "leader", pointers)


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the vertices in ``column`` with their leaders, leaving unmatched vertices unchanged."""
    lookup = leaders.select(
        F.col("vertex").alias(column), F.col("leader").alias("replacement")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("replacement", column))
        .drop("replacement")
    )
