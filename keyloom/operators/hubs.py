"""Find collisions among *hubs*: subjects with too many values to enumerate their value combinations.

A few hubs can share more combinations than the graph has triples, but one combination is enough to prove a non-key.
The search therefore works on sets of subjects and stops at the first proof. A search *node* is the set of hubs that
share one value combination, stored as one row per member:

``node``, ``size``
    the root ID followed by the selected values, and the number of hubs that have them;
``head``, ``last``
    the properties on which the members agree, and the most recently selected of them;
``subject``, ``later``, ``width``
    the member, the remaining properties it can add to the head, and its value count;
``min_size``
    the size below which a child node is pruned.

Values are deduplicated by subject set, and nodes by head and members. Each pass descends from the pending nodes and,
at each level, splits only the largest nodes per head that fit the row budget. The rest are deferred, and most are
pruned without being split because later results make them redundant. The initial budget is the size of the hub
subgraph. It grows with each pass, so the search stays exact when it cannot terminate early.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.sets import fingerprint, set_add, set_union, collect_sorted_set
from keyloom.operators.families import drop_contained, join_supersets
from keyloom.operators.grouping import deduplicate_groups, salted_join
from keyloom.scratch import (
    broadcast_if_small,
    materialize_lookup_table,
    materialize,
    release,
    stores_result,
    union_materialized,
)

# Lower bound on the row budget. The budget is multiplied by GROWTH_FACTOR after each pass.
MIN_ROW_BUDGET = 10_000
GROWTH_FACTOR = 8

BRANCH_COLUMNS = ("root", "head", "last")


@stores_result
def hub_non_keys(
    hub_values: DataFrame,
    *,
    count_exceptions: bool = False,
    max_depth: int | None = None,
) -> DataFrame:
    """Find the sets of ``properties`` on which hubs collide with each other.

    ``hub_values`` has one row per ``subject``, ``property`` and ``value``, with the ``root`` and the threshold
    ``n`` of its graph. Property IDs must be unique across graphs.

    ``subject`` is null for sets that the hubs alone prove to be non-keys. With ``count_exceptions``, the result may
    also include sets on which fewer than ``n`` hubs collide; each such hub is listed with its maximal sets. With
    ``max_depth``, the result is complete only for sets up to that size.
    """
    hub_values = _deduplicate_hub_values(
        hub_values.withColumn("min_size", F.lit(2) if count_exceptions else F.col("n"))
    )
    roots = hub_values.groupBy("root", "min_size", "subject").agg(
        collect_sorted_set("property").alias("later"), F.count("*").alias("width")
    )
    thresholds = materialize_lookup_table(hub_values.select("root", "n").distinct())
    goal = (
        _ExceptionGoal(max_depth, thresholds)
        if count_exceptions
        else _NonKeyGoal(max_depth)
    )
    _run_search(roots, hub_values, goal)
    return (
        goal.findings()
        .join(thresholds, "root")
        .select(
            "root", "n", F.sort_array("superset.number").alias("properties"), "subject"
        )
    )


@stores_result
def largest_hub_groups(hub_values: DataFrame, property_sets: DataFrame) -> DataFrame:
    """Update each ``set_id``'s ``largest_group`` if a larger group of hubs agrees on its ``properties``."""
    hub_values = _deduplicate_hub_values(hub_values.withColumn("min_size", F.lit(2)))
    property_sets = materialize_lookup_table(
        property_sets.selectExpr(
            "set_id AS root", "properties", "size(properties) AS arity", "largest_group"
        )
    )
    roots = (
        hub_values.groupBy("subject", "property", "property.number")
        .count()
        .join(property_sets.withColumn("number", F.explode("properties")), "number")
        .groupBy("root", "arity", "subject")
        .agg(
            collect_sorted_set("property").alias("later"),
            F.sum("count").alias("width"),
            F.lit(2).alias("min_size"),
        )
    )
    goal = _LargestGroupGoal(property_sets.drop("properties"))
    _run_search(roots, hub_values, goal)
    return goal.best.selectExpr("root AS set_id", "largest_group")


class _SearchGoal(ABC):
    """Search objective that records results from new nodes and decides which nodes to prune."""

    @abstractmethod
    def learn(self, members: DataFrame) -> None:
        """Update the search state from materialized nodes."""

    @abstractmethod
    def still_open(self, members: DataFrame) -> DataFrame:
        """Return the ``members`` that can still yield new results. ``properties`` is the union of ``head`` and ``later``.

        A goal may set ``promising`` to the number of a node's members that are still relevant; by default all are.
        """


class _NonKeyGoal(_SearchGoal):
    """Record each head as a non-key, since every node meets the threshold, and prune members covered by a known non-key."""

    def __init__(self, max_depth: int | None) -> None:
        self.within_depth = (
            F.lit(True) if max_depth is None else F.size("node") <= max_depth
        )
        self.found: list[DataFrame] = []

    def learn(self, members: DataFrame) -> None:
        self._note(
            members.withColumn("subject", F.when(F.lit(False), F.col("subject")))
        )

    def still_open(self, members: DataFrame) -> DataFrame:
        return join_supersets(
            members.filter(self.within_depth),
            self.proven().select("superset"),
            "left_anti",
        )

    def proven(self) -> DataFrame:
        """Return each known non-key as ``superset``, with its ``root``."""
        return union_materialized(self.found)

    def findings(self) -> DataFrame:
        """Return the result rows for ``hub_non_keys``, with each property set as ``superset``."""
        return self.proven().distinct()

    def _note(self, members: DataFrame) -> None:
        heads = members.filter("size(head) > 0").selectExpr(
            "root", "head AS superset", "subject"
        )
        self.found.append(materialize(heads.distinct()))


class _ExceptionGoal(_NonKeyGoal):
    """Count exceptions across nodes with the same head, and also prune nodes whose members are all known exceptions."""

    def __init__(self, max_depth: int | None, thresholds: DataFrame) -> None:
        super().__init__(max_depth)
        self.thresholds = thresholds

    def learn(self, members: DataFrame) -> None:
        self._note(members)

    def still_open(self, members: DataFrame) -> DataFrame:
        members = super().still_open(members)
        known_exceptions = union_materialized(self.found).drop("root")
        unresolved = join_supersets(
            members, known_exceptions, "left_anti", by=["subject"]
        )
        unresolved_counts = unresolved.groupBy("node").agg(
            F.count("*").alias("promising")
        )
        return members.drop("promising").join(
            materialize_lookup_table(unresolved_counts), "node"
        )

    def proven(self) -> DataFrame:
        counts = (
            union_materialized(self.found)
            .distinct()
            .groupBy("root", "superset")
            .count()
        )
        return (
            counts.join(self.thresholds, "root")
            .filter("count >= n")
            .select("root", "superset")
        )

    def findings(self) -> DataFrame:
        non_keys = materialize(self.proven())
        subject_collisions = union_materialized(self.found).withColumnRenamed(
            "superset", "properties"
        )
        below_threshold = materialize(
            join_supersets(
                subject_collisions, non_keys.drop("root"), "left_anti"
            ).distinct()
        )
        maximal_sets = drop_contained(
            below_threshold, ["root", "subject"]
        ).withColumnRenamed("properties", "superset")
        return maximal_sets.unionByName(non_keys, allowMissingColumns=True)


class _LargestGroupGoal(_SearchGoal):
    """Find the largest group per property set (root), pruning nodes that cannot cover the set or exceed ``best``."""

    def __init__(self, best: DataFrame) -> None:
        self.best = best

    def learn(self, members: DataFrame) -> None:
        max_sizes = members.groupBy("root", F.size("head").alias("arity")).agg(
            F.max("size").alias("size")
        )
        joined = self.best.join(max_sizes, ["root", "arity"], "left")
        self.best = materialize_lookup_table(
            joined.selectExpr(
                "root", "arity", "greatest(largest_group, size) AS largest_group"
            )
        )

    def still_open(self, members: DataFrame) -> DataFrame:
        return (
            members.join(self.best, "root")
            .filter("size(properties) = arity")
            .withColumn("min_size", F.col("largest_group") + 1)
            .select(*members.columns)
        )


def _deduplicate_hub_values(hub_values: DataFrame) -> DataFrame:
    """Materialize one ``value`` per property and distinct subject set, with its subject count as ``holders``.

    ``property`` becomes a struct of its remaining row count and its ID (``number``), so the property with the
    lowest branching factor is selected first.
    """
    distinct_values = materialize(
        deduplicate_groups(hub_values, ["property", "min_size"], "value").filter(
            "size >= min_size"
        )
    )
    row_counts = materialize_lookup_table(
        distinct_values.groupBy("property").agg(F.sum("size").alias("rows"))
    )
    return materialize(
        hub_values.join(
            distinct_values.selectExpr("property", "value", "size AS holders"),
            ["property", "value"],
        )
        .join(row_counts, "property")
        .withColumn("property", F.expr("struct(rows, property AS number)"))
    )


def _run_search(roots: DataFrame, hub_values: DataFrame, goal: _SearchGoal) -> None:
    """Split nodes top-down from ``roots`` until ``goal`` reports no open nodes."""
    root_exprs = [
        "array(root) AS node",
        "0L AS size",
        "slice(later, 1, 0) AS head",
        "get(later, -1) AS last",
    ]
    pending = [
        materialize(
            roots.selectExpr(
                "root", *root_exprs, "subject", "later", "width", "min_size"
            )
        )
    ]
    goal.learn(pending[0])
    row_budget = max(hub_values.count(), MIN_ROW_BUDGET)
    hub_values = hub_values.select("subject", "property", "value", "holders")
    pruning_columns = {
        "properties": set_union("head", "later"),
        "promising": F.lit(None).cast("long"),
    }
    while pending:
        frontier, pending = pending, []
        while True:
            members = (
                union_materialized(frontier)
                .filter("size(later) > 0")
                .withColumns(pruning_columns)
            )
            members = materialize(goal.still_open(members).drop("properties", "size"))
            release(*frontier)
            if members.isEmpty():
                break
            selected, deferred = _select_nodes_to_split(
                _deduplicate_nodes(members), row_budget
            )
            if deferred is not None:
                pending.append(
                    materialize(members.drop("promising").join(deferred, "node"))
                )
            frontier = [_split(members.join(selected, "node"), hub_values)]
            release(members)
            goal.learn(frontier[0])
        row_budget *= GROWTH_FACTOR


def _deduplicate_nodes(members: DataFrame) -> DataFrame:
    """Materialize one ``node`` per branch and member set of at least ``min_size``, with its split ``cost`` in rows."""
    return materialize(
        members.groupBy(*BRANCH_COLUMNS, "node", "min_size", "promising")
        .agg(fingerprint("subject").alias("members"), F.sum("width").alias("cost"))
        .filter("members.size >= min_size")
        .groupBy(*BRANCH_COLUMNS, "members", "cost")
        .agg(F.min("node").alias("node"), F.max("promising").alias("promising"))
        .select(*BRANCH_COLUMNS, "node", "members.size", "cost", "promising")
    )


def _select_nodes_to_split(
    nodes: DataFrame, row_budget: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the nodes to split now, at least one per branch, and the deferred nodes, if any.

    To avoid a sort, each branch's nodes are hashed into as many buckets as the row budget allows, and the
    top-ranked node in each bucket is selected.
    """
    branch_costs = nodes.groupBy(*BRANCH_COLUMNS).agg(
        F.sum("cost").alias("total"), F.max("cost").alias("dearest")
    )
    total_cost, max_cost_sum = branch_costs.agg(
        F.zeroifnull(F.sum("total")), F.sum("dearest")
    ).first()
    if total_cost <= row_budget or total_cost == max_cost_sum:
        return broadcast_if_small(nodes).select("node", "size"), None
    bucket = F.pmod(F.xxhash64("node"), max(row_budget // max_cost_sum, 1))
    top_nodes = nodes.groupBy(*BRANCH_COLUMNS, bucket).agg(
        F.expr("max(struct(promising, size, node)) AS winner")
    )
    selected = materialize_lookup_table(top_nodes.select("winner.node", "winner.size"))
    return selected, nodes.select("node", "size").join(selected, "node", "left_anti")


@stores_result
def _split(members: DataFrame, hub_values: DataFrame) -> DataFrame:
    """Return the child nodes: for each ``later`` property, the distinct subsets of members that share a value.

    A property on which all of a node's members agree is added to the head of every child and is not branched on.
    """
    members = members.withColumn("property", F.explode("later")).withColumnRenamed(
        "size", "whole"
    )
    children = salted_join(
        hub_values, members, ["subject", "property"], member="value"
    ).filter("holders >= min_size")
    distinct_groups = deduplicate_groups(
        children, ["node", "whole", "min_size", "property"], "value"
    )
    distinct_groups = materialize_lookup_table(
        distinct_groups.filter("size >= min_size").select("node", "value", "size")
    )
    children = materialize(
        children.join(distinct_groups, ["node", "value"]).drop("later")
    )
    member_properties = children.groupBy("node", "subject").agg(
        collect_sorted_set(F.expr("if(size = whole, property, NULL)")).alias("agreed"),
        collect_sorted_set("property").alias("held"),
    )
    return (
        children.join(materialize_lookup_table(member_properties), ["node", "subject"])
        .filter("size = whole OR NOT array_contains(agreed, property)")
        .select(
            "root",
            F.expr("array_append(node, value) AS node"),
            "size",
            set_add(set_union("head", "agreed"), "property").alias("head"),
            F.col("property").alias("last"),
            "subject",
            F.expr(
                "filter(array_except(held, agreed), other -> size < whole AND other > property) AS later"
            ),
            "width",
            "min_size",
        )
    )
