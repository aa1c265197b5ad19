"""Derive minimal keys from maximal non-keys, without reading any graph.

A key is a set that is not a subset of any non-key. It is minimal if removing any property makes it
a subset of one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.sets import set_add, collect_sorted_set
from keyloom.operators import grouping
from keyloom.operators.families import split_families
from keyloom.operators.grouping import repartition_for_size
from keyloom.scratch import materialize, release
from keyloom.sources.tables import repartition_small_table

# Maximum non-key arity for subset enumeration. Families with a wider non-key use level-wise search.
LISTED_ARITY = 10
# Above this many non-keys, repartition across all cores even though the table is small.
TASK_NON_KEYS = 500


def derive_keys(
    non_keys: DataFrame,
    universe: DataFrame | None = None,
    *,
    by: Sequence[str] = (),
    max_size: int | None = None,
) -> DataFrame:
    """Return the minimal keys of each family of ``non_keys``, optionally limited to ``max_size`` properties.

    ``universe`` lists each family's predicates and defaults to the union of its non-keys.
    """
    non_keys = materialize(non_keys).select(*by, "properties")
    non_key_count, max_arity = non_keys.selectExpr(
        "count(*)", "coalesce(max(size(properties)), 0)"
    ).first()
    should_repartition = non_key_count > TASK_NON_KEYS
    enumerate_keys = (
        _enumerate_keys_in_bounded_tasks if should_repartition else _enumerate_keys
    )
    if max_arity <= LISTED_ARITY:
        keys = enumerate_keys(non_keys, by)
    else:
        wide_non_keys = non_keys.filter(F.size("properties") > LISTED_ARITY)
        wide_families, narrow_families = split_families(
            repartition_small_table(non_keys) if should_repartition else non_keys,
            wide_non_keys,
            by,
        )
        keys = enumerate_keys(narrow_families, by).unionByName(
            _search_keys_levelwise(wide_families, by, max_size)
        )
    if universe is not None:
        non_key_predicates = non_keys.select(
            *by, F.explode("properties").alias("predicate")
        )
        singleton_keys = universe.join(
            non_key_predicates, [*by, "predicate"], "left_anti"
        )
        keys = keys.unionByName(
            singleton_keys.select(*by, F.array("predicate").alias("properties"))
        )
    return keys if max_size is None else keys.filter(F.size("properties") <= max_size)


def _enumerate_keys_in_bounded_tasks(
    non_keys: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Run ``_enumerate_keys`` with partitions sized for the exploded rows, which are hundreds of times the input.

    A small family stays in one partition, so its subsets are never shuffled. A large one is spread across many.
    """
    work_estimate = F.expr(
        "sum(pow(size(properties), 2) * pow(2, size(properties) - 2)) AS work"
    )
    family_work = materialize(non_keys.groupBy(*by).agg(work_estimate))
    is_large = F.col("work") > grouping.TASK_GROUP_ROWS if by else F.lit(True)
    large_work, small_work = family_work.select(
        *(
            F.sum(F.when(condition, F.col("work")))
            for condition in (is_large, ~is_large)
        )
    ).first()
    if not small_work:
        return _enumerate_keys(
            repartition_for_size(non_keys, large_work or 0, *by, "properties"), by
        )
    if not large_work:
        return _enumerate_keys(repartition_for_size(non_keys, small_work, *by), by)
    large_families, small_families = split_families(
        non_keys, family_work.filter(is_large), by
    )
    large_family_keys = _enumerate_keys(
        repartition_for_size(large_families, large_work, *by, "properties"), by
    )
    return large_family_keys.unionByName(
        _enumerate_keys(repartition_for_size(small_families, small_work, *by), by)
    )


def _enumerate_keys(non_keys: DataFrame, by: Sequence[str]) -> DataFrame:
    """Enumerate composite keys in two shuffles. The cost doubles with each property of a non-key.

    For every subset of a non-key, collect its ``extensions``: the properties that can be added while
    it remains a non-key. A subset plus a property that sorts after it is a minimal key when that
    property extends each of the subset's parents but not the subset itself.
    """
    subset_extensions = (
        non_keys.withColumn(
            "mask", F.expr("explode(sequence(0, shiftleft(1, size(properties)) - 2))")
        )
        .withColumn(
            "subset", F.expr("filter(properties, (p, i) -> bit_get(mask, i) = 1)")
        )
        .select(
            *by,
            "subset",
            F.explode(F.array_except("properties", "subset")).alias("property"),
        )
        .groupBy(*by, "subset")
        .agg(F.collect_set("property").alias("extensions"))
        .withColumn(
            "later",
            F.expr(
                "filter(extensions, p -> size(subset) = 0 OR p > element_at(subset, -1))"
            ),
        )
        .filter("size(later) > 0")
    )
    # Propagate a subset's later extensions to each child that can use one, and to itself (added is null).
    targets_expr = "explode(array_append(array_remove(extensions, array_max(later)), NULL)) AS added"
    propagated_extensions = (
        subset_extensions.select("*", F.expr(targets_expr))
        .groupBy(
            *by,
            F.expr(
                "if(added IS NULL, subset, sort_array(array_append(subset, added))) AS subset"
            ),
        )
        .agg(
            F.expr("collect_list(if(added IS NULL, NULL, later)) AS of_parents"),
            F.expr("flatten(collect_list(if(added IS NULL, later, NULL))) AS own"),
        )
        .filter("size(subset) > 0 AND size(of_parents) = size(subset)")
    )
    key_completions_expr = "array_except(reduce(of_parents, get(of_parents, 0), (a, b) -> array_intersect(a, b)), own)"
    return (
        propagated_extensions.withColumn(
            "closer", F.explode(F.expr(key_completions_expr))
        )
        .filter("closer > array_max(subset)")
        .select(*by, F.array_append("subset", F.col("closer")).alias("properties"))
    )


def _search_keys_levelwise(
    non_keys: DataFrame, by: Sequence[str], max_size: int | None
) -> DataFrame:
    """Find composite keys with a level-wise search whose cost does not depend on non-key arity.

    A node has ``chosen`` properties and may add ``allowed`` ones. Its evidence rows are the non-keys
    that contain all chosen properties, or all but the ``missing`` one. A node is a key if no row
    contains them all, and is minimal if each chosen property is the missing one of some row. Any other
    node branches only on the properties outside its widest non-key, since a key must include one.
    """
    node_columns = [*by, "chosen"]
    evidence = non_keys.select(
        *by,
        F.slice("properties", 1, 0).alias("chosen"),
        F.get("properties", -1).alias("missing"),
        F.col("properties").alias("rest"),
    )
    nodes = (
        evidence.withColumn("property", F.explode("rest"))
        .groupBy(*node_columns)
        .agg(collect_sorted_set("property").alias("allowed"))
    )
    keys = []
    while True:
        evaluated_nodes = materialize(
            evidence.groupBy(*node_columns)
            .agg(
                F.expr(
                    "max(struct(size(rest), rest)) FILTER (WHERE missing IS NULL) AS widest"
                ),
                F.expr("size(collect_set(missing)) AS needed"),
            )
            .filter("needed = size(chosen)")
            .join(nodes, node_columns)
        )
        keys.append(
            evaluated_nodes.filter("widest IS NULL").select(
                *by, F.col("chosen").alias("properties")
            )
        )
        frontier = evaluated_nodes.filter("widest IS NOT NULL")
        if len(keys) - 1 == max_size or frontier.isEmpty():
            release(evidence)
            return reduce(DataFrame.unionByName, keys)

        branches = (
            frontier.withColumn("outside", F.array_except("allowed", "widest.rest"))
            .select("*", F.posexplode("outside").alias("index", "added"))
            .select(
                *node_columns,
                "added",
                F.expr("concat(widest.rest, slice(outside, 1, index)) AS allowed"),
            )
        )
        child = set_add("chosen", "added").alias("chosen")
        nodes = branches.select(*by, child, "allowed")
        next_evidence = materialize(
            evidence.join(branches, node_columns)
            .filter("missing IS NULL OR array_contains(rest, added)")
            .select(
                *by,
                child,
                F.expr("if(array_contains(rest, added), missing, added) AS missing"),
                F.array_intersect("rest", "allowed").alias("rest"),
            )
            .distinct()
        )
        release(evidence)
        evidence = next_evidence
