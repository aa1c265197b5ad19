"""Find maximal cliques in a graph whose adjacency lists each fit in a row, such as a graph of properties."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.scratch import materialize


def find_maximal_cliques(adjacency: DataFrame) -> DataFrame:
    """Return the maximal cliques, as ``properties``, of an adjacency table of ``vertex`` and ``neighbours``.

    Uses the Bron-Kerbosch algorithm with pivoting, expanding one level of the search tree per Spark
    job. Each branch has a ``clique`` and its common neighbours, split into candidates (``open``) and
    vertices excluded because another branch adds them (``closed``).
    """
    adjacency = materialize(adjacency)
    branches = adjacency.selectExpr(
        "array(vertex) AS clique",
        "filter(neighbours, v -> v > vertex) AS open",
        "filter(neighbours, v -> v < vertex) AS closed",
    )
    levels = [branches]
    while not (frontier := branches.filter("size(open) > 0")).isEmpty():
        branches = materialize(
            _branch_on_pivot(_add_universal_vertices(frontier, adjacency))
        )
        levels.append(branches)
    return (
        reduce(DataFrame.unionByName, levels)
        .filter("size(open) = 0 AND size(closed) = 0")
        .select(F.sort_array("clique").alias("properties"))
    )


def _add_universal_vertices(branches: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Extend each clique with the candidates adjacent to all other candidates, so a complete graph takes one level.

    Also adds ``near``: the adjacency lists of the subgraph induced by the branch's ``open`` and ``closed`` vertices.
    """
    return (
        branches.withColumn("around", F.concat("open", "closed"))
        .withColumn("vertex", F.explode("around"))
        .join(adjacency, "vertex")
        .groupBy("clique", "open", "closed")
        .agg(
            F.expr(
                "collect_list(struct(vertex, array_intersect(neighbours, around) AS neighbours)) AS near"
            )
        )
        .withColumn(
            "certain",
            F.expr(
                "filter(near, u -> array_except(open, u.neighbours) = array(u.vertex)).vertex"
            ),
        )
        .withColumn(
            "near",
            F.expr("filter(near, u -> size(array_except(certain, u.neighbours)) = 0)"),
        )
        .selectExpr(
            "sort_array(concat(clique, certain)) AS clique",
            "array_intersect(open, near.vertex) AS open",
            "array_intersect(closed, near.vertex) AS closed",
            "near",
        )
    )


def _branch_on_pivot(branches: DataFrame) -> DataFrame:
    """Branch on the candidates not adjacent to the pivot, the vertex with the most candidate neighbours.

    A branch with no candidates passes through. A branch whose candidates are all adjacent to the same
    excluded vertex is pruned, since none of its cliques can be maximal.
    """
    non_neighbours_sql = "transform(near, u -> array_except(open, u.neighbours))"
    return (
        branches.withColumn(
            "additions",
            F.expr(
                f"array_min(transform({non_neighbours_sql}, a -> struct(size(a), a AS vertices))).vertices"
            ),
        )
        .selectExpr("*", "posexplode_outer(additions) AS (index, added)")
        .filter("added IS NOT NULL OR size(open) = 0")
        .withColumn("earlier", F.expr("slice(additions, 1, index)"))
        .withColumn(
            "common", F.expr("get(filter(near, u -> u.vertex = added), 0).neighbours")
        )
        .selectExpr(
            "array_compact(array_append(clique, added)) AS clique",
            "coalesce(array_intersect(array_except(open, earlier), common), open) AS open",
            "coalesce(array_intersect(concat(closed, earlier), common), closed) AS closed",
        )
    )
