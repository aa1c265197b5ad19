"""Monitor a change feed for key violations and value collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.choices import CHOICE_COLUMNS, enumerate_value_choices
from keyloom.operators.declared import get_valid_declarations
from keyloom.operators.grouping import bloom_prefilter
from keyloom.operators.values import (
    VALUE_COLUMNS,
    select_properties,
    drop_incomplete_triples,
)
from keyloom.scratch import is_broadcastable, materialize_lookup_table, materialize
from keyloom.streaming.changes import TripleStateTracker
from keyloom.streaming.graph import IncrementalGraph
from keyloom.streaming.job import StreamJob, latest

VIOLATION_SCHEMA = "key_id bigint, first string, objects array<string>, size_before bigint, size_after bigint"
VIOLATION_KEY_COLUMNS = ("key_id", "first", "objects")
# Predicate suffix that marks the values for which all subjects have been fetched.
FETCHED_MARKER = "\nfetched"
SECONDS_PER_DAY = 86_400
DAILY_KEY_COLUMNS = ("change_day", "predicate")


class KeyViolationMonitor(TripleStateTracker):
    """Tracks open violations: groups that exceed both their key's limit and their initial size in ``graph``.

    Single-property keys are checked directly from per-value subject counts. For composite keys, a changed
    triple only affects combinations of its object with its subject's other values. Matching subjects are
    looked up by the least frequent of those values, which avoids recounting high-frequency values.
    """

    def __init__(self, graph: DataFrame, declared_keys: DataFrame, folder: str) -> None:
        super().__init__(graph.sparkSession, folder)
        self.keys = get_valid_declarations(declared_keys).select(
            "key_id", "properties", "max_group"
        )
        self.graph = IncrementalGraph(
            select_properties(graph, self.keys), f"{folder}/graph"
        )
        self.violations = self._output("violations", VIOLATION_SCHEMA)

    def follow(self, updates: DataFrame, batch_id: int) -> None:
        key_predicates = materialize_lookup_table(
            self.keys.withColumn("predicate", F.explode("properties"))
        )
        changed_triples = self.graph.apply(
            updates.join(key_predicates, "predicate", "left_semi"), batch_id
        )
        subject_triples = self.graph.facts(changed_triples.select("subject")).filter(
            "present"
        )
        subject_triples = materialize(
            drop_incomplete_triples(subject_triples)
            .union(drop_incomplete_triples(changed_triples))
            .distinct()
        )
        values = materialize_lookup_table(
            subject_triples.select(*VALUE_COLUMNS).distinct()
        )
        anchors = self._anchors(
            changed_triples.join(key_predicates, "predicate"), subject_triples
        )

        single_property_anchors = anchors.filter("size(properties) = 1").withColumn(
            "objects", F.array("object")
        )
        single_property_sizes = single_property_anchors.join(
            self.graph.sizes(single_property_anchors.select(*VALUE_COLUMNS)),
            list(VALUE_COLUMNS),
        )
        open_violations = materialize(
            single_property_sizes.unionByName(
                self._recount(anchors.filter("size(properties) > 1"), values),
                allowMissingColumns=True,
            )
            .filter("size_after > size_before AND size_after > max_group")
            .selectExpr(
                "key_id", "objects[0] AS first", "objects", "size_before", "size_after"
            )
            .distinct()
        )
        resolved_violations = self._recounted_violations(
            key_predicates, anchors, values, batch_id
        ).subtract(open_violations.select(*VIOLATION_KEY_COLUMNS))
        self.violations.append(
            open_violations.unionByName(resolved_violations, allowMissingColumns=True),
            batch_id,
        )

    def _anchors(self, changes: DataFrame, subject_triples: DataFrame) -> DataFrame:
        """Return anchor values per key, such that every value combination affected by ``changes`` includes one."""
        changes = changes.selectExpr(
            "struct(key_id, properties, max_group, subject, predicate AS changed) AS question",
            *VALUE_COLUMNS,
        )
        other_values = (
            changes.select("question", "question.subject")
            .distinct()
            .join(subject_triples, "subject")
            .filter(
                "predicate != question.changed AND array_contains(question.properties, predicate)"
            )
        )
        rarest_values = self.graph.rarest_values(
            changes.unionByName(other_values.drop("subject"))
        )
        return materialize(
            rarest_values.select("question.*", *VALUE_COLUMNS)
            .drop("subject", "changed")
            .distinct()
        )

    def _recount(self, anchors: DataFrame, values: DataFrame) -> DataFrame:
        """Compute group sizes for the combinations of ``values`` that include an anchor of their key."""
        triples = materialize(self.graph.facts_of_holders(anchors, values))
        marked_predicate = F.concat("predicate", F.lit(FETCHED_MARKER))
        anchor_triples = triples.join(
            anchors, list(VALUE_COLUMNS), "left_semi"
        ).withColumn("predicate", marked_predicate)
        snapshot_expr = "explode(filter(array(false, true), now -> if(now, present, at_start))) AS now"
        marked_properties = F.transform(
            "properties",
            lambda name: F.when(name == F.col("predicate"), marked_predicate).otherwise(
                name
            ),
        )
        property_sets = materialize(
            anchors.select(
                "key_id", marked_properties.alias("properties"), "max_group"
            ).distinct()
        )
        snapshots = _prefilter_facts_for_sets(
            triples, anchor_triples, property_sets
        ).selectExpr("*", snapshot_expr)
        choices = enumerate_value_choices(
            snapshots.selectExpr(
                "struct(now, subject AS name) AS subject", *VALUE_COLUMNS
            ),
            property_sets,
            in_full=F.col("subject.now"),
        )
        group_sizes = choices.rows.groupBy(*CHOICE_COLUMNS).agg(
            F.expr("count_if(NOT subject.now) AS size_before"),
            F.expr("count_if(subject.now) AS size_after"),
        )
        return choices.named(group_sizes).join(property_sets, "properties")

    def _recounted_violations(
        self,
        key_predicates: DataFrame,
        anchors: DataFrame,
        values: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Return the previously open violations whose groups were recounted in this batch."""
        first_predicates = key_predicates.filter("predicate = properties[0]").drop(
            "max_group"
        )
        lookup_keys = first_predicates.join(values, "predicate").selectExpr(
            "key_id", "object AS first"
        )
        return (
            latest(
                self.violations.read(batch_id).join(
                    lookup_keys, lookup_keys.columns, "left_semi"
                ),
                VIOLATION_KEY_COLUMNS,
            )
            .filter("size_after IS NOT NULL")
            .join(first_predicates.drop("predicate"), "key_id")
            .selectExpr(
                *VIOLATION_KEY_COLUMNS,
                "inline(arrays_zip(properties, objects)) AS (predicate, object)",
            )
            .join(values, list(VALUE_COLUMNS), "left_semi")
            .join(
                anchors.selectExpr("key_id", *VALUE_COLUMNS, "true AS anchored"),
                ["key_id", *VALUE_COLUMNS],
                "left",
            )
            .groupBy(*VIOLATION_KEY_COLUMNS)
            .agg(F.count("*").alias("known"), F.bool_or("anchored").alias("anchored"))
            .filter("anchored AND known = size(objects)")
            .select(*VIOLATION_KEY_COLUMNS)
        )

    def result(self) -> DataFrame:
        """Return the open violations, excluding those resolved by later changes."""
        return (
            latest(self.violations.read(), VIOLATION_KEY_COLUMNS)
            .filter("size_after IS NOT NULL")
            .drop("first")
        )


def _prefilter_facts_for_sets(
    triples: DataFrame, anchor_triples: DataFrame, property_sets: DataFrame
) -> DataFrame:
    """Union ``triples`` and ``anchor_triples``, pruning most rows that form no combination for ``property_sets``.

    A subject has a value combination for a set only if it has both the set's marked predicate and one of
    the others. Bloom filtering is skipped when ``triples`` is small enough to broadcast.
    """
    if is_broadcastable(triples):
        return triples.unionByName(anchor_triples)
    anchor_triples = materialize(anchor_triples)
    join_keys = ["subject", "predicate"]
    candidates = anchor_triples.join(
        materialize_lookup_table(
            property_sets.withColumn("predicate", F.explode("properties"))
        ),
        "predicate",
    ).selectExpr(
        "subject",
        "properties",
        "get(array_remove(properties, predicate), 0) AS predicate",
    )
    required_predicates = bloom_prefilter(candidates, triples, join_keys).select(
        "subject", F.explode("properties").alias("predicate")
    )
    return bloom_prefilter(
        triples.unionByName(anchor_triples), materialize(required_predicates), join_keys
    )


class DailyCollisionMonitor(StreamJob):
    """Counts collisions among the values added on each UTC day, per predicate.

    Late-arriving rows update the counts for their event date, with no lateness limit.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key_schema = "change_day date, predicate string"
        self.adds = self._output(
            "adds", f"{key_schema}, object string, holders bigint", ["change_day"]
        )
        self.days = self._output(
            "days",
            f"{key_schema}, added bigint, shared_values bigint, largest_group bigint",
        )

    def track(self, stream: DataFrame) -> DataFrame:
        utc_day = F.expr(
            f"date_from_unix_date(int(floor(unix_seconds(changed_at) / {SECONDS_PER_DAY})))"
        )
        added_triples = drop_incomplete_triples(
            stream.filter("op = 'add'").withColumn("change_day", utc_day),
            ["change_day"],
        )
        return (
            added_triples.dropDuplicates()
            .groupBy(*DAILY_KEY_COLUMNS, "object")
            .agg(F.count("*").alias("holders"))
        )

    def process(self, updates: DataFrame, batch_id: int) -> None:
        self.adds.append(updates, batch_id)
        affected_days = [
            day for (day,) in updates.select("change_day").distinct().collect()
        ]
        daily_stats = (
            self.adds.read()
            .filter(F.col("change_day").isin(affected_days))
            .join(
                materialize_lookup_table(updates.select(*DAILY_KEY_COLUMNS).distinct()),
                list(DAILY_KEY_COLUMNS),
                "left_semi",
            )
            .groupBy(*DAILY_KEY_COLUMNS, "object")
            .agg(F.max("holders").alias("holders"))
            .groupBy(*DAILY_KEY_COLUMNS)
            .agg(
                F.expr("sum(holders) AS added"),
                F.expr("count_if(holders > 1) AS shared_values"),
                F.expr("max(holders) AS largest_group"),
            )
        )
        self.days.append(daily_stats, batch_id)

    def result(self) -> DataFrame:
        """Return the ``added``, ``shared_values`` and ``largest_group`` counts per day and predicate."""
        return latest(self.days.read(), DAILY_KEY_COLUMNS)
