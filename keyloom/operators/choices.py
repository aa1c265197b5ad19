"""Enumerate each subject's value combinations for given property sets.

A *choice* is a value combination with one object for each property of a set. Subjects that share a
choice form a collision group. All sets of a family are evaluated in the same Spark jobs.

Most subjects are *narrow*: they have few values, so one shuffle aggregates them and their choices are
computed as a Cartesian product within the row. A *wide* subject has too many values for that. It is
only matched against other subjects' choices, so its unique choices, which cannot collide, are never
enumerated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators import grouping
from keyloom.operators.grouping import (
    bloom_prefilter,
    repartition_for_size,
    split_groups,
    find_wide_subjects,
    with_groups,
)
from keyloom.operators.support import join_sets_to_signatures, count_subject_signatures
from keyloom.operators.values import (
    TRIPLE_COLUMNS,
    VALUE_COLUMNS,
    build_collision_index,
    select_properties,
    find_shared_value_groups,
    drop_incomplete_triples,
)
from keyloom.scratch import (
    broadcast_if_small,
    materialize_lookup_table,
    materialize,
    stores_result,
)

# A subject with more value combinations than this is considered wide.
RECORD_CHOICES = 4096

CHOICE_COLUMNS = ("set_id", "objects")


@dataclass(frozen=True)
class Choices:
    """Each subject's value combinations for a family of property sets."""

    sets: DataFrame
    """``set_id`` and ``properties`` of each distinct set."""
    rows: DataFrame
    """Distinct ``set_id``, ``objects`` and ``subject``. Each included choice has a row for every matching subject."""
    signatures: DataFrame
    """The result of ``count_subject_signatures`` for the graph, restricted to the predicates of the sets."""

    def members(self, min_size: int = 2) -> DataFrame:
        """Return the rows in collision groups of at least ``min_size``, with ``group_size`` and ``group``."""
        return with_groups(materialize(self.rows), CHOICE_COLUMNS, min_size)

    def groups(self) -> DataFrame:
        """Return each collision group's ``group_size``, ``first_subject`` and ``last_subject``."""
        return (
            self.rows.groupBy(*CHOICE_COLUMNS)
            .agg(
                F.count("*").alias("group_size"),
                F.min("subject").alias("first_subject"),
                F.max("subject").alias("last_subject"),
            )
            .filter("group_size > 1")
        )

    def largest_groups(self) -> DataFrame:
        """Return the ``largest_group`` size for each ``set_id`` that has a collision."""
        return (
            self.groups()
            .groupBy("set_id")
            .agg(F.max("group_size").alias("largest_group"))
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``set_id`` in ``df`` with the set's ``properties``."""
        return self.sets.join(df, "set_id").drop("set_id")


@stores_result
def find_hubs(triples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the wide subjects in distinct ``triples``: those with too many rows to aggregate or choices to enumerate.

    Lookups are only cheaper for outliers, so subjects above ``RECORD_CHOICES`` are still enumerated, fewest choices
    first, as long as this at most doubles the total number of enumerated choices.
    """
    choice_count = F.when(
        F.sum("count") <= grouping.RECORD_ROWS, F.product("count")
    ).otherwise(inf)
    subjects = materialize(
        repartition_for_size(triples, triples.count(), *by, "subject")
        .groupBy(*by, "subject", "predicate")
        .count()
        .groupBy(*by, "subject")
        .agg(choice_count.alias("choices"))
    )
    return subjects.filter(F.col("choices") > _compute_choice_limit(subjects)).drop(
        "choices"
    )


def _compute_choice_limit(subjects: DataFrame) -> float:
    """Compute the maximum ``choices`` to enumerate per subject. Collects one row per power of two to the driver."""
    bucket = F.when(
        F.col("choices") > RECORD_CHOICES, F.ceil(F.log2("choices"))
    ).otherwise(0)
    histogram = subjects.groupBy(bucket).agg(F.max("choices"), F.sum("choices"))
    limit, budget = RECORD_CHOICES, 0
    for _, max_choices, total_choices in sorted(histogram.collect()):
        budget += total_choices if max_choices <= RECORD_CHOICES else -total_choices
        if budget < 0:
            break
        limit = max(limit, max_choices)
    return limit


def assign_set_ids(sets: DataFrame) -> DataFrame:
    """Deduplicate ``sets`` by ``properties`` and materialize them with a ``set_id``, unless already assigned."""
    if sets.columns == ["properties", "set_id"]:
        return sets
    distinct_sets = sets.select("properties").distinct()
    return materialize_lookup_table(
        distinct_sets.withColumn("set_id", F.monotonically_increasing_id())
    )


def enumerate_value_choices(
    triples: DataFrame,
    sets: DataFrame,
    *,
    in_full: Column | None = None,
    gathered: DataFrame | None = None,
) -> Choices:
    """Enumerate the choices of the subjects in ``triples`` for each of ``sets``.

    Wide subjects can share a very large number of choices. By default, only enough are enumerated to
    identify which subjects collide. ``in_full`` is a filter on ``subject``; all choices shared among
    matching subjects are enumerated. If ``sets`` has a ``max_group``, this applies only to choices with
    more subjects than that. ``gathered`` adds more subjects, as records from ``aggregate_narrow_subjects``.
    """
    max_group = (
        F.col("max_group")
        if in_full is not None and "max_group" in sets.columns
        else F.lit(1)
    )
    min_sizes = sets.groupBy("properties").agg((F.min(max_group) + 1).alias("min_size"))
    sets = assign_set_ids(sets)
    facts = select_properties(triples, sets)
    narrow, wide = _split_narrow_and_wide(facts)
    return _build_choices(
        narrow if gathered is None else narrow.unionByName(gathered),
        wide,
        facts,
        sets,
        min_sizes,
        in_full,
    )


def aggregate_narrow_subjects(triples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return narrow subject records and the remaining triples, for reuse across ``enumerate_value_choices`` calls."""
    facts = drop_incomplete_triples(triples)
    narrow, wide = _split_narrow_and_wide(facts)
    return narrow, materialize(
        facts.join(materialize_lookup_table(wide), "subject", "left_semi")
    )


def _split_narrow_and_wide(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized records of narrow subjects and the IDs of wide subjects."""
    oversized = materialize(find_wide_subjects(facts))
    records = materialize(
        _group_facts_by_predicate(
            _aggregate_by_subject(
                facts.join(broadcast_if_small(oversized), "subject", "left_anti")
            )
        )
    )
    return records.filter("NOT wide"), oversized.union(
        records.filter("wide").select("subject")
    )


def enumerate_choices_from_records(
    records: DataFrame, triples: DataFrame, sets: DataFrame
) -> Choices:
    """Like ``enumerate_value_choices``, but using materialized ``records`` of all subjects.

    Each record has a ``subject``, its distinct ``facts``, its ``signature``, and a ``wide`` flag set if its facts are
    incomplete. Only wide subjects are read from ``triples``. Choices that occur only in wide subjects are omitted.
    """
    records = _group_facts_by_predicate(records)
    sets = assign_set_ids(sets)
    wide = records.filter("wide").select("subject")
    min_sizes = sets.selectExpr("properties", "2 AS min_size")
    return _build_choices(
        records.filter("NOT wide"),
        wide,
        select_properties(triples, sets),
        sets,
        min_sizes,
        F.lit(False),
    )


def _build_choices(
    narrow: DataFrame,
    wide: DataFrame,
    facts: DataFrame,
    sets: DataFrame,
    min_sizes: DataFrame,
    in_full: Column | None,
) -> Choices:
    """Explode the ``narrow`` records into choices and look up the ``wide`` subjects in ``facts``."""
    signatures = narrow.groupBy("signature").agg(F.count("*").alias("subjects"))
    choice_rows = _explode_choices(narrow, join_sets_to_signatures(sets, signatures))
    if wide.isEmpty():
        return Choices(sets, choice_rows, signatures)
    wide_facts = materialize(
        facts.join(materialize_lookup_table(wide), "subject", "left_semi").distinct()
    )
    choice_rows = _add_wide_subjects(
        materialize(choice_rows), wide_facts, sets, min_sizes, in_full
    )
    return Choices(
        sets, choice_rows, signatures.union(count_subject_signatures(wide_facts))
    )


def _aggregate_by_subject(facts: DataFrame) -> DataFrame:
    """Return one record per subject, with its distinct ``facts`` and their predicates as its ``signature``."""
    return (
        facts.repartition("subject")
        .groupBy("subject")
        .agg(F.collect_set(F.struct(*VALUE_COLUMNS)).alias("facts"))
        .withColumn("signature", F.expr("sort_array(array_distinct(facts.predicate))"))
        .withColumn("wide", F.lit(False))
    )


def _group_facts_by_predicate(records: DataFrame) -> DataFrame:
    """Replace ``facts`` with ``held`` (objects per predicate) and flag records with too many choices as ``wide``."""
    objects_sql = (
        "transform(signature, p -> filter(facts, f -> f.predicate = p).object)"
    )
    # Each extra value of a predicate at most doubles the choices. This cheap bound lets most records skip the exact count.
    upper_bound = F.expr("pow(2, size(facts) - size(signature))")
    exact_count = F.expr(
        f"aggregate({objects_sql}, 1D, (total, objects) -> total * size(objects))"
    )
    is_wide = F.col("wide") | (upper_bound > RECORD_CHOICES) & (
        exact_count > RECORD_CHOICES
    )
    return records.select(
        "subject", "signature", F.expr(objects_sql).alias("held"), is_wide.alias("wide")
    )


def _explode_choices(records: DataFrame, applicable_sets: DataFrame) -> DataFrame:
    """Explode each record into one row per choice, for the sets that apply to its signature."""
    positions_sql = (
        "transform(properties, p -> int(array_position(signature, p))) AS places"
    )
    product_sql = """
        aggregate(places, array(slice(get(held, 0), 1, 0)), (chosen, place) ->
            flatten(transform(element_at(held, place), object -> transform(chosen, c -> array_append(c, object)))))
    """
    set_positions = materialize_lookup_table(
        applicable_sets.selectExpr("signature", "set_id", positions_sql)
    )
    return records.join(set_positions, "signature").selectExpr(
        "set_id", f"explode({product_sql}) AS objects", "subject"
    )


def _add_wide_subjects(
    choice_rows: DataFrame,
    wide_facts: DataFrame,
    sets: DataFrame,
    min_sizes: DataFrame,
    in_full: Column | None,
) -> DataFrame:
    """Add the wide subjects that match a choice in ``choice_rows``, and the choices shared only by wide subjects."""
    shared_facts = materialize(
        find_shared_value_groups(
            wide_facts if in_full is None else wide_facts.filter(in_full)
        )
    )
    candidates = choice_rows
    if not shared_facts.isEmpty():
        collision_facts = (
            materialize(build_collision_index(shared_facts))
            if in_full is None
            else shared_facts
        )
        candidates = choice_rows.unionByName(
            _find_frequent_choices(
                collision_facts,
                materialize_lookup_table(sets.join(min_sizes, "properties")),
            )
        )
    # A match needs every object of a choice, so filtering on the first and last prunes most candidates.
    for position in (1, -1):
        candidates = bloom_prefilter(
            candidates.withColumn("object", F.element_at("objects", position)),
            wide_facts,
            ["object"],
        )
    return choice_rows.unionByName(
        _find_subjects_for_choices(
            candidates.select(*CHOICE_COLUMNS).distinct(), wide_facts, sets
        )
    )


def _find_frequent_choices(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Extend choices one property at a time, pruning those with fewer subjects than the set's ``min_size``."""
    facts = shared.select(*TRIPLE_COLUMNS)
    prefixes = (
        sets.withColumn("predicate", F.get("properties", 0))
        .join(shared, "predicate")
        .filter("group_size >= min_size")
        .select("set_id", F.array("object").alias("objects"), "subject")
    )
    completed = []
    while True:
        with_next_predicate = prefixes.join(sets, "set_id").select(
            *CHOICE_COLUMNS,
            "subject",
            "min_size",
            F.expr("get(properties, size(objects)) AS predicate"),
        )
        completed.append(
            with_next_predicate.filter("predicate IS NULL").drop(
                "predicate", "min_size"
            )
        )
        pending = with_next_predicate.filter("predicate IS NOT NULL")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, completed)
        extended = split_groups(pending, facts, ["subject", "predicate"]).selectExpr(
            "set_id", "array_append(objects, object) AS objects", "subject", "min_size"
        )
        colliding = with_groups(
            materialize(extended), [*CHOICE_COLUMNS, "min_size"], F.col("min_size")
        )
        prefixes = materialize(colliding.select(*CHOICE_COLUMNS, "subject"))


def _find_subjects_for_choices(
    choices: DataFrame, facts: DataFrame, sets: DataFrame
) -> DataFrame:
    """Find the subjects in ``facts`` that match each choice, joining on its rarest value to generate candidates."""
    explode_values_sql = (
        "inline(arrays_zip(properties, objects)) AS (predicate, object)"
    )
    value_counts = materialize_lookup_table(facts.groupBy(*VALUE_COLUMNS).count())
    rarest_values = materialize(
        choices.join(sets, "set_id")
        .selectExpr(*CHOICE_COLUMNS, explode_values_sql)
        .join(value_counts, list(VALUE_COLUMNS))
        .groupBy(*CHOICE_COLUMNS)
        .agg(
            F.min(F.struct("count", *VALUE_COLUMNS)).alias("rarest"),
            F.count("*").alias("found"),
        )
        .filter("found = size(objects)")
        .select(*CHOICE_COLUMNS, "rarest.predicate", "rarest.object")
    )
    return (
        rarest_values.join(facts, list(VALUE_COLUMNS))
        .join(sets, "set_id")
        .selectExpr(*CHOICE_COLUMNS, "subject", explode_values_sql)
        .join(facts, list(TRIPLE_COLUMNS), "left_semi")
        .groupBy(*CHOICE_COLUMNS, "subject")
        .count()
        .filter("count = size(objects)")
        .drop("count")
    )
