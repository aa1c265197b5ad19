"""Level-wise search for maximal non-keys.

The search splits groups of colliding subjects by one more property per level, for all property sets
and all graphs at once. A level has one row per group member:

``parent``, ``head``
    the group that was split, and the properties on which its members agree;
``property``, ``group``, ``group_size``
    the subgroup of the parent that also shares one value of this property;
``unanimous``
    whether that subgroup contains every member of the parent;
``subject``, ``wide``, ``n``
    the member, whether it is a hub (a subject with very many values or value combinations), and its graph's threshold.

Properties are numbered from most to least selective and a group is split only by later ones, so the
most skewed values are split last or not at all. Three rules keep the search a few levels deep even
when non-keys have dozens of properties:

* A unanimous property is added to the head without branching.
* Subjects that agree on all their remaining properties immediately prove that whole set is a non-key.
* A subject is pruned from a branch once every set it could still prove is a subset of a proven non-key.

With multi-valued properties, the second level is many times larger than the graph. The first-level
groups are then split in two batches, or waves. A small early wave proves the common non-keys. The late
wave covers all other groups and keeps only the subjects that collide on a set those non-keys don't cover.

Multiple thresholds share one search. Each group is built once and counts toward every threshold its size
meets. Only the proofs are tracked per threshold, and a branch stays open as long as any threshold needs it.

Subjects are never compared pairwise, and a group is never collected into a single record. Each subject's
values are collected, unless it is a hub. A hub's values remain separate rows and are only looked up for
combinations that occur among non-hub members. Collisions between hubs are precomputed by the ``hubs`` module.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from enum import StrEnum
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.sets import slice_from, set_add, set_union, collect_sorted_set
from keyloom.operators import grouping
from keyloom.operators.choices import find_hubs, enumerate_choices_from_records
from keyloom.operators.families import (
    expand_oversized_sets,
    drop_contained,
    join_supersets,
)
from keyloom.operators.grouping import repartition_for_size, salted_join, with_groups
from keyloom.operators.hubs import hub_non_keys, largest_hub_groups
from keyloom.scratch import (
    broadcast_if_small,
    has_at_most_rows,
    materialize_lookup_table,
    materialize,
    release,
    stores_result,
    union_materialized,
)

# At or below this record count, the size of the next level is not worth estimating.
FEW_RECORDS = 20_000
# Search the second level in two waves if its estimated row count exceeds this multiple of the first level's.
WAVE_GROWTH = 3
# The early wave samples one in this many groups.
EARLY_ONE_IN = 16

Step = Callable[[str, Callable[[], DataFrame]], DataFrame]
"""A callable that runs one named search step and returns its materialized result."""


class Measure(StrEnum):
    """The metric that must reach the threshold ``n`` for a property set to be a non-key."""

    LARGEST_GROUP = "largest_group"
    """The number of subjects that share the same combination of values."""
    EXCEPTIONS = "exceptions"
    """The number of subjects that collide with any other subject; two disjoint pairs count as four."""

    def smallest_group(self, n: int | Column) -> int | Column:
        """Return the minimum group size that can contribute to reaching ``n``."""
        return n if self is Measure.LARGEST_GROUP else 2


def scratch_step(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Run a step and materialize its result as a scratch table."""
    return materialize(build())


def search_non_keys(
    shared: DataFrame,
    n: int | Column | Sequence[int],
    *,
    by: Sequence[str] = (),
    measure: Measure = Measure.LARGEST_GROUP,
    max_size: int | None = None,
    sized: bool = False,
    step: Step = scratch_step,
) -> DataFrame:
    """Find the maximal non-keys.

    ``shared`` is the materialized output of ``collision_graph``, ``find_shared_value_groups`` or
    ``build_collision_index``.

    ``n`` may be a column that is constant within each graph. ``max_size`` limits the size of the sets
    considered. ``sized`` adds each non-key's ``largest_group`` and is only supported for a single graph.

    If ``n`` is a list of distinct thresholds, non-keys are returned for each, labeled by a ``threshold`` column.
    """
    if sized and by:
        raise ValueError("only the non-keys of a single graph can be sized")
    thresholds, threshold_cols = (), []
    if isinstance(n, Sequence):
        if sized or measure is Measure.EXCEPTIONS:
            raise ValueError(
                "several thresholds can be neither sized nor compared with exceptions"
            )
        n, thresholds, threshold_cols = min(n), sorted(n), ["threshold"]
    shared = shared.filter(F.col("group_size") >= measure.smallest_group(n))
    property_ids = step("properties", partial(_assign_property_ids, shared, by))
    hubs = materialize(find_hubs(shared, by))
    has_hubs = not hubs.isEmpty()
    first_level = _build_first_level(
        shared, property_ids, hubs if has_hubs else None, n, by, measure
    )

    shapes: list[DataFrame] = []
    hub_sets = None
    if has_hubs:
        options = {
            "count_exceptions": measure is Measure.EXCEPTIONS,
            "max_depth": max_size,
        }
        hub_sets = step(
            "hub-sets",
            partial(hub_non_keys, _get_hub_values(first_level, thresholds), **options),
        )
        shapes.append(
            step("hub-shapes", partial(_build_proven_hub_shapes, hub_sets, thresholds))
        )
    build_level = partial(
        _add_hub_proxies,
        first_level,
        hub_sets if measure is Measure.EXCEPTIONS else None,
    )

    def search_levels(
        build_level: Callable[[], DataFrame], rows: float, start: int, wave: str = ""
    ) -> DataFrame | None:
        """Search from depth ``start``, a level of about ``rows`` rows, appending the results to ``shapes``.

        Returns the first-level records if they are needed to compute ``largest_group``.
        """
        subject_records, to_release = None, []
        for depth in count(start):
            suffix = f"{depth}{wave}"
            is_reused = has_hubs or measure is Measure.EXCEPTIONS
            level = unfiltered_level = (
                step(f"level-{suffix}", build_level) if is_reused else build_level()
            )
            if measure is Measure.EXCEPTIONS:
                qualifying_sets = step(
                    f"exceptions-{suffix}",
                    partial(_filter_sets_by_exception_count, level),
                )
                level = level.drop("unanimous").join(
                    broadcast_if_small(qualifying_sets), ["head", "property"]
                )
            records = step(
                f"records-{suffix}",
                partial(_build_member_records, level, has_hubs, rows, thresholds),
            )
            release(*to_release)
            to_release = [unfiltered_level, records]
            if sized and depth == 1:
                subject_records = to_release.pop()

            shapes.append(
                level_shapes := step(
                    f"shapes-{suffix}",
                    partial(_build_member_shapes, records, measure, thresholds),
                )
            )
            if depth == max_size:
                break
            if thresholds:
                find_branches = partial(_merge_threshold_branches, records, thresholds)
            else:
                find_branches = partial(_find_open_branches, level_shapes)
            branches = step(
                f"branches-{suffix}", partial(find_branches, union_materialized(shapes))
            )
            largest = (
                branches.select("size_bound").orderBy(F.desc("size_bound")).first()
            )
            if largest is None:
                break
            wide_rows = level.filter("wide") if has_hubs else None
            split = partial(
                _build_next_level,
                wide_rows=wide_rows,
                measure=measure,
                size_bound=largest.size_bound,
            )
            previous_rows = rows
            rows = _estimate_split_rows(records, branches)
            if (
                depth == 1
                and measure is Measure.LARGEST_GROUP
                and rows > WAVE_GROWTH * previous_rows
            ):
                early_filter = f"pmod(xxhash64(p.group), {EARLY_ONE_IN}) = 0"
                rows = rows / EARLY_ONE_IN
                search_levels(
                    partial(split, records, branches, rows, wave=early_filter),
                    rows,
                    2,
                    "-early",
                )
                known_shapes = union_materialized(shapes)
                split = partial(split, wave=f"NOT {early_filter}")
                branches = step("branches-1-late", partial(find_branches, known_shapes))
                records = step(
                    "records-1-late",
                    partial(
                        _prune_records,
                        records,
                        branches,
                        known_shapes,
                        split,
                        threshold_cols,
                    ),
                )
                to_release.append(records)
                rows = _estimate_split_rows(records, branches)
                wave = "-late"
            build_level = partial(split, records, branches, rows)
        release(*to_release)
        return subject_records

    subject_records = search_levels(build_level, shared.count(), 1)
    non_keys = step(
        "non-keys",
        partial(
            _extract_maximal_non_keys,
            union_materialized(shapes),
            property_ids,
            by,
            max_size,
            threshold_cols,
        ),
    )
    return (
        _with_largest_group(
            non_keys, property_ids, subject_records, first_level, has_hubs
        )
        if sized
        else non_keys
    )


def _assign_property_ids(shared: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign IDs to each graph's predicates, ordered by colliding pair count, and to its root group."""
    property_ids = (
        shared.groupBy(*by, "predicate")
        .agg(F.expr("sum(double(group_size)) AS pairs"))
        .orderBy("pairs", "predicate", *by)
        .select(*by, "predicate", F.monotonically_increasing_id().alias("property"))
    )
    root_id = (
        F.min("property").over(Window.partitionBy(*by))
        if by
        else F.lit(0).cast("bigint")
    )
    return property_ids.withColumn("parent", root_id)


def _build_first_level(
    shared: DataFrame,
    numbers: DataFrame,
    hubs: DataFrame | None,
    n: int | Column,
    by: Sequence[str],
    measure: Measure,
) -> DataFrame:
    """Build the first level, in which each value group is a subgroup of a root group covering the whole graph.

    When counting exceptions, ``subject`` is a struct of its ``name`` and a ``stand_in`` proxy ID (0 for the original).
    """
    level = shared.join(broadcast_if_small(numbers), [*by, "predicate"])
    if hubs is None:
        level = level.withColumn("wide", F.lit(False))
    else:
        hub_flags = broadcast_if_small(hubs).withColumn("wide", F.lit(True))
        level = level.join(hub_flags, [*by, "subject"], "left").fillna({"wide": False})
    if measure is Measure.EXCEPTIONS:
        level = level.withColumn(
            "subject", F.expr("struct(subject AS name, 0L AS stand_in)")
        )
    return level.select(
        "parent",
        F.array().cast("array<bigint>").alias("head"),
        "property",
        "group",
        "group_size",
        F.lit(False).alias("unanimous"),
        "subject",
        "wide",
        F.lit(n).alias("n"),
    )


def _get_hub_values(
    first_level: DataFrame, thresholds: Sequence[int] = ()
) -> DataFrame:
    """Return the hubs' values. Each of the ``thresholds`` becomes a separate graph with its own property IDs."""
    hub_rows = first_level.filter("wide")
    if thresholds:
        remapped_ids = {
            name: F.col(name) * len(thresholds) + F.col("index")
            for name in ("parent", "property")
        }
        hub_rows = hub_rows.drop("n").select(
            "*", F.posexplode(F.lit(thresholds)).alias("index", "n")
        )
        hub_rows = hub_rows.filter("group_size >= n").withColumns(remapped_ids)
    return hub_rows.selectExpr(
        "parent AS root", "n", "subject", "property", "group AS value"
    )


def _build_proven_hub_shapes(
    hub_sets: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Convert the hub-only non-keys to the output schema of ``_build_member_shapes``."""
    shapes = hub_sets.filter("subject IS NULL").selectExpr(
        "properties AS agreed",
        "slice(properties, 1, 0) AS tail",
        "n",
        "true AS proven",
        "0L AS size_bound",
    )
    if not thresholds:
        return shapes
    original_ids = F.expr(f"transform(agreed, p -> p DIV {len(thresholds)})")
    return _propagate_to_lower_thresholds(
        shapes.withColumn("agreed", original_ids), thresholds
    )


def _propagate_to_lower_thresholds(
    shapes: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Set each shape's ``threshold`` to its ``n``, and copy proven shapes to lower thresholds, where they also hold."""
    exploded = shapes.withColumn("threshold", F.explode(F.lit(thresholds)))
    return exploded.filter("threshold = n OR proven AND threshold < n")


def _add_hub_proxies(first_level: DataFrame, hub_sets: DataFrame | None) -> DataFrame:
    """Add two proxy members for each hub and property set on which it collides with other hubs.

    The proxies carry the hub's name and agree on exactly that set. The hub therefore counts once among
    the set's exceptions, even though hub-only groups are never built.
    """
    if hub_sets is None:
        return first_level
    pairs = materialize(
        hub_sets.filter("subject IS NOT NULL").withColumn(
            "pair", F.monotonically_increasing_id()
        )
    )
    groups = materialize(
        pairs.withColumn("property", F.explode("properties")).withColumn(
            "group", -2 - F.monotonically_increasing_id()
        )
    )
    proxies = groups.withColumn("twin", F.explode(F.lit([1, 2]))).selectExpr(
        "root AS parent",
        "slice(properties, 1, 0) AS head",
        "property",
        "group",
        "2L AS group_size",
        "false AS unanimous",
        "struct(subject.name, 2 * pair + twin AS stand_in) AS subject",
        "false AS wide",
        "n",
    )
    return first_level.unionByName(proxies)


def _build_member_records(
    level: DataFrame, has_hubs: bool, size: float, thresholds: Sequence[int]
) -> DataFrame:
    """Aggregate a level of about ``size`` rows into one record per parent and member.

    ``agreed`` is the head plus the unanimous properties, ``tail`` the member's other properties and
    ``parts`` its groups for those. ``choice`` is its largest group for each property; a hub's record
    keeps only those groups. With multiple ``thresholds``, a record also has the ``sizes`` of those
    groups, and ``reach``, the highest threshold that each tail property meets.
    """
    member_cols = ["parent", "subject", "head", "wide", "n"]
    rows = level.select(
        *member_cols, F.expr("struct(property, group_size, group, unanimous) AS part")
    )
    if has_hubs:
        largest_parts = (
            rows.filter("wide")
            .groupBy(*member_cols, "part.property")
            .agg(F.max("part").alias("part"))
        )
        rows = rows.filter("NOT wide").unionByName(largest_parts.drop("property"))
    threshold_exprs = []
    if thresholds:
        when_clauses = " ".join(
            f"WHEN p.group_size >= {n} THEN {n}" for n in reversed(thresholds)
        )
        max_threshold_expr = f"transform(filter(top, p -> NOT p.unanimous), p -> CASE {when_clauses} END)"
        threshold_exprs = ["top.group_size AS sizes", f"{max_threshold_expr} AS reach"]
    # Aggregate after the shuffle: records are bounded in size, and collecting them map-side would not shrink the data.
    return (
        repartition_for_size(rows, size, "parent", "subject")
        .groupBy(*member_cols)
        .agg(F.sort_array(F.collect_list("part")).alias("parts"))
        .withColumn(
            "top",
            F.expr(
                "filter(parts, (p, i) -> NOT p.property <=> get(parts, i + 1).property)"
            ),
        )
        .withColumn("tail", F.expr("filter(top, p -> NOT p.unanimous).property"))
        .selectExpr(
            "parent",
            "subject",
            "wide",
            "n",
            "sort_array(concat(head, array_except(top.property, tail))) AS agreed",
            "tail",
            "parts",
            "top.group AS choice",
            "array_max(slice(top.group_size, 1, size(top) - 1)) AS size_bound",
            *threshold_exprs,
        )
    )


def _explode_by_threshold(records: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Emit one row per record and ``threshold`` >= ``n``, with the tail properties that meet it as ``reaching``."""
    return (
        records.withColumn("threshold", F.explode(F.lit(thresholds)))
        .filter("threshold >= n")
        .withColumn("reaching", F.expr("filter(tail, (p, i) -> reach[i] >= threshold)"))
    )


def _build_member_shapes(
    records: DataFrame, measure: Measure, thresholds: Sequence[int] = ()
) -> DataFrame:
    """Return the distinct (``agreed``, ``tail``) shapes, marked ``proven`` if enough members share a ``choice``."""
    if thresholds:
        choice_expr = "filter(choice, (g, i) -> sizes[i] >= threshold) AS choice"
        records = _explode_by_threshold(records, thresholds).filter(
            "threshold <= array_max(sizes)"
        )
        records = records.selectExpr(
            "agreed", "reaching AS tail", "threshold AS n", choice_expr, "size_bound"
        )
        return _propagate_to_lower_thresholds(
            _build_member_shapes(records, measure), thresholds
        )
    shape_cols = ["agreed", "tail", "n"]
    size_bound = F.max("size_bound").alias("size_bound")
    if measure is Measure.LARGEST_GROUP:
        choice_groups = records.groupBy("choice", *shape_cols).agg(
            F.count("*").alias("group_size"), size_bound
        )
        is_proven = F.expr("max(group_size) >= n AS proven")
    else:
        choice_groups = with_groups(records, ["parent", "choice"])
        is_proven = F.expr(
            "count(DISTINCT if(group_size > 1, subject.name, NULL)) >= n AS proven"
        )
    return choice_groups.groupBy(*shape_cols).agg(is_proven, size_bound)


def _extract_non_keys(shapes: DataFrame, apart: Sequence[str]) -> DataFrame:
    """Return each shape's non-keys: ``agreed`` plus the whole tail if proven, else plus one tail property at a time."""
    additions = F.expr(
        "explode(if(proven, array(tail), transform(tail, p -> array(p))))"
    )
    return shapes.withColumn("addition", additions).select(
        *apart, set_union("agreed", "addition").alias("properties")
    )


def _get_proven_sets(shapes: DataFrame, apart: Sequence[str]) -> DataFrame:
    return shapes.filter("proven").select(
        *apart, set_union("agreed", "tail").alias("superset")
    )


def _find_open_branches(shapes: DataFrame, all_shapes: DataFrame) -> DataFrame:
    """Return each shape's branches (a ``first`` property and the ``later`` ones) that no proven set covers."""
    branches = _find_unproven_branches(shapes.filter("NOT proven"), "tail", all_shapes)
    return branches.select("agreed", "tail", "first", "later", "size_bound")


def _find_unproven_branches(
    shapes: DataFrame, tail_col: str, all_shapes: DataFrame, apart: Sequence[str] = ()
) -> DataFrame:
    branches = (
        shapes.select("*", F.posexplode(tail_col).alias("index", "first"))
        .withColumn("later", slice_from(tail_col, F.col("index") + 1))
        .withColumn(
            "properties", set_union("agreed", slice_from(tail_col, F.col("index")))
        )
        .filter("size(later) > 0")
    )
    return join_supersets(
        branches, _get_proven_sets(all_shapes, apart), "left_anti", by=apart
    )


@stores_result
def _merge_threshold_branches(
    records: DataFrame, thresholds: Sequence[int], all_shapes: DataFrame
) -> DataFrame:
    """Deduplicate open branches across ``thresholds``, keeping the ``later`` properties that any threshold needs.

    ``n`` is the lowest and ``threshold`` the highest open threshold for this head across all shapes, so that all
    members of a group are handled consistently.
    """
    shape_cols = ["agreed", "tail", "reach"]
    head_cols = ["agreed", "first"]
    shapes = materialize(
        records.groupBy(*shape_cols, "n").agg(F.max("size_bound").alias("size_bound"))
    )
    branches = materialize(
        _find_unproven_branches(
            _explode_by_threshold(shapes, thresholds),
            "reaching",
            all_shapes,
            ["threshold"],
        )
        .groupBy(*shape_cols, "first")
        .agg(
            F.min_by("later", "threshold").alias("later"),
            F.max("size_bound").alias("size_bound"),
            F.min("threshold").alias("n"),
            F.max("threshold").alias("threshold"),
        )
    )
    threshold_ranges = branches.groupBy(*head_cols).agg(
        F.min("n").alias("n"), F.max("threshold").alias("threshold")
    )
    return branches.drop("n", "threshold").join(
        materialize_lookup_table(threshold_ranges), head_cols
    )


def _join_branches(records: DataFrame, branches: DataFrame) -> DataFrame:
    """Join records to their shape's open branches. Those from ``_merge_threshold_branches`` override ``n``."""
    if "reach" in branches.columns:
        return records.drop("n").join(
            broadcast_if_small(branches), ["agreed", "tail", "reach"]
        )
    return records.join(broadcast_if_small(branches), ["agreed", "tail"])


def _estimate_split_rows(records: DataFrame, branches: DataFrame) -> float:
    """Estimate the row count after splitting ``records`` by ``branches``, or return 0 if there are few records."""
    if has_at_most_rows(records, FEW_RECORDS):
        return 0
    members = _join_branches(records, branches)
    return (
        members.selectExpr(
            "sum(pow(size(parts.property) / size(tail), 2) * size(later))"
        ).first()[0]
        or 0
    )


@stores_result
def _prune_records(
    records: DataFrame,
    branches: DataFrame,
    shapes: DataFrame,
    split: Callable[..., DataFrame],
    apart: Sequence[str],
) -> DataFrame:
    """Keep only the records of subjects that could still yield a new non-key.

    A new non-key in a branch must include a property outside the largest proven superset of the branch's head.
    Its members are therefore among the subjects that collide when the groups are split by only those properties.
    """
    branches = branches.withColumn("properties", set_add("agreed", "first"))
    head_cols = [*apart, "properties"]
    largest_supersets = (
        join_supersets(
            branches.select(*head_cols).distinct(),
            _get_proven_sets(shapes, apart),
            by=apart,
        )
        .groupBy(*head_cols)
        .agg(F.expr("max(struct(size(superset), superset)).superset AS around"))
    )
    uncovered = F.coalesce(F.array_except("later", "around"), "later")
    branches = materialize(
        branches.join(largest_supersets, head_cols, "left").withColumn(
            "later", uncovered
        )
    )
    colliding_subjects = (
        split(records, branches, _estimate_split_rows(records, branches))
        .select("subject")
        .distinct()
    )
    return records.join(
        materialize_lookup_table(colliding_subjects), "subject", "left_semi"
    )


def _build_next_level(
    records: DataFrame,
    branches: DataFrame,
    rows: float,
    *,
    wide_rows: DataFrame | None,
    measure: Measure,
    size_bound: int,
    wave: str = "true",
) -> DataFrame:
    """Split the groups of each open branch's first property by the values of its later properties.

    ``wave`` is a SQL condition that selects which groups to split.
    """
    members = _join_branches(records, branches).withColumn(
        "head", set_add("agreed", "first")
    )
    split_cols = ["parent", "head", "n", "split", "split_size"]
    min_size = measure.smallest_group(F.col("n"))
    size_filter = "p.group_size >= fewest"
    parts = (
        members.filter("NOT wide")
        .withColumn("fewest", F.lit(min_size))
        .withColumn(
            "splits",
            F.expr(
                f"filter(parts, p -> p.property = first AND {size_filter} AND {wave})"
            ),
        )
        .withColumn(
            "values",
            F.expr(
                f"filter(parts, p -> {size_filter} AND array_contains(later, p.property))"
            ),
        )
        .selectExpr(
            "*",
            "inline(arrays_zip(splits.group, splits.group_size)) AS (split, split_size)",
        )
        .selectExpr(
            "*",
            "inline(arrays_zip(values.property, values.group)) AS (property, value)",
        )
        .select(*split_cols, "subject", "property", "value", "wide")
    )
    if wide_rows is not None:
        parts = materialize(parts)
        parts = parts.unionByName(
            _build_hub_parts(parts, members.filter("wide"), wide_rows)
        )
    return _regroup_parts(parts, min_size, size_bound, rows).selectExpr(
        "split AS parent",
        "head",
        "property",
        "group",
        "group_size",
        "group_size = split_size AS unanimous",
        "subject",
        "wide",
        "n",
    )


def _regroup_parts(
    parts: DataFrame, min_size: int | Column, size_bound: int, rows: float
) -> DataFrame:
    """Build the groups of a level, salting only the splits that are too large for a single task."""
    keys = ["split", "value", "n"]
    max_rows = grouping.TASK_GROUP_ROWS
    if size_bound <= max_rows:
        return with_groups(
            repartition_for_size(parts, rows, *keys),
            keys,
            min_size,
            size_bound=size_bound,
        )
    small_splits = repartition_for_size(
        parts.filter(F.col("split_size") <= max_rows), rows, *keys
    )
    small_splits = with_groups(small_splits, keys, min_size, size_bound=max_rows)
    large_splits = with_groups(
        parts.filter(F.col("split_size") > max_rows), keys, min_size
    )
    return small_splits.unionByName(
        large_splits.withColumn("group", -2 - F.col("group"))
    )


@stores_result
def _build_hub_parts(
    parts: DataFrame, hubs: DataFrame, wide_rows: DataFrame
) -> DataFrame:
    """Build rows for the hubs that match both the split and the value of a non-hub row in ``parts``.

    Each lookup first joins on the split or the value, whichever matches fewer hubs.
    """
    member_cols = ["parent", "subject"]
    hub_values = wide_rows.selectExpr(*member_cols, "property", "group AS value")
    branches = hubs.selectExpr(*member_cols, "first AS property")
    hub_splits = materialize(
        hub_values.join(branches, branches.columns).selectExpr(
            *member_cols, "value AS split"
        )
    )
    lookups = {"split": hub_splits, "value": hub_values.drop("property")}

    probes = parts.drop("subject", "wide").distinct()
    for key, lookup in lookups.items():
        probes = probes.join(
            lookup.groupBy("parent", key).agg(F.count("*").alias(f"{key}_hubs")),
            ["parent", key],
        )
    probes = materialize(
        probes.withColumn(
            "rarer", F.expr("if(split_hubs <= value_hubs, 'split', 'value')")
        )
    )

    def match_hubs(key: str, other_key: str) -> DataFrame:
        candidates = salted_join(
            probes.filter(F.col("rarer") == key),
            lookups[key],
            ["parent", key],
            member=other_key,
        )
        return candidates.join(
            lookups[other_key], [*member_cols, other_key], "left_semi"
        )

    matches = match_hubs("split", "value").unionByName(match_hubs("value", "split"))
    return matches.withColumn("wide", F.lit(True)).select(*parts.columns)


def _filter_sets_by_exception_count(level: DataFrame) -> DataFrame:
    """Return the (head, property) pairs whose groups cover at least ``n`` subjects. Only these are worth extending.

    Exceptions accumulate across groups, so all groups of a head must keep the same head. A property is
    therefore marked ``unanimous`` only if it is unanimous in every one of them.
    """
    parent_counts = level.groupBy("head").agg(
        F.count_distinct("parent").alias("parents")
    )
    return (
        level.groupBy("head", "property", "n")
        .agg(
            F.expr("count(DISTINCT subject.name) AS exceptions"),
            F.expr("count(DISTINCT if(unanimous, parent, NULL)) AS unanimous_parents"),
        )
        .filter("exceptions >= n")
        .join(parent_counts, "head")
        .selectExpr("head", "property", "unanimous_parents = parents AS unanimous")
    )


def _extract_maximal_non_keys(
    shapes: DataFrame,
    numbers: DataFrame,
    by: Sequence[str],
    max_size: int | None,
    apart: Sequence[str],
) -> DataFrame:
    """Keep the maximal sets across all levels and map their property IDs back to predicate names."""
    by = [*by, *apart]
    non_keys = (
        drop_contained(_extract_non_keys(shapes, apart).distinct(), apart)
        .select(
            *apart,
            F.col("properties").alias("numbers"),
            F.explode("properties").alias("property"),
        )
        .join(numbers, "property")
        .groupBy(*by, "numbers")
        .agg(collect_sorted_set("predicate").alias("properties"))
        .drop("numbers")
    )
    return (
        non_keys if max_size is None else expand_oversized_sets(non_keys, max_size, by)
    )


def _with_largest_group(
    non_keys: DataFrame,
    numbers: DataFrame,
    records: DataFrame,
    level: DataFrame,
    has_hubs: bool,
) -> DataFrame:
    """Add ``largest_group`` to each non-key, reusing the per-subject ``records`` of the first ``level``."""
    sets = materialize_lookup_table(
        non_keys.selectExpr("properties AS names", "explode(properties) AS predicate")
        .join(numbers, "predicate")
        .groupBy("names")
        .agg(collect_sorted_set("property").alias("properties"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    facts = F.expr("arrays_zip(parts.property, parts.group)").cast(
        "array<struct<predicate: long, object: long>>"
    )
    choices = enumerate_choices_from_records(
        records.select(
            "subject", facts.alias("facts"), F.col("tail").alias("signature"), "wide"
        ),
        level.selectExpr("subject", "property AS predicate", "group AS object"),
        sets.select("properties", "set_id"),
    )
    sizes = choices.largest_groups()
    if has_hubs:
        sizes = largest_hub_groups(
            _get_hub_values(level),
            sets.join(sizes, "set_id", "left").fillna(1, "largest_group"),
        )
    return sets.join(sizes, "set_id").selectExpr("names AS properties", "largest_group")
