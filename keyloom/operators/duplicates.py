"""Find, merge or exclude duplicate subjects: those in one graph that keys cannot distinguish."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.choices import CHOICE_COLUMNS, enumerate_value_choices
from keyloom.operators.components import connected_components
from keyloom.operators.containment import classify_sets
from keyloom.operators.values import (
    TRIPLE_COLUMNS,
    VALUE_COLUMNS,
    deduplicate_triples,
    drop_incomplete_triples,
)
from keyloom.scratch import (
    materialize_lookup_table,
    materialize,
    release,
    union_materialized,
)


def find_indistinguishable_subjects(triples: DataFrame) -> DataFrame:
    """Find subjects whose values are a subset of another subject's, so no key can identify them.

    Returns each ``subject`` with its number of ``facts`` and of exact duplicates (``twins``).
    """
    subject_values = materialize(deduplicate_triples(triples)).select(
        F.col("subject").alias("owner"), F.struct(*VALUE_COLUMNS).alias("element")
    )
    return (
        classify_sets(subject_values)
        .filter("contained OR copies > 1")
        .selectExpr("owner AS subject", "size AS facts", "copies - 1 AS twins")
    )


def cluster_duplicates(triples: DataFrame, keys: DataFrame) -> DataFrame:
    """Cluster the subjects that match on any of ``keys``, directly or transitively.

    Returns each clustered ``subject``, its cluster's smallest subject as ``canonical``, and the
    ``cluster_size``. Members of a collision group link only to its smallest subject, avoiding all-pairs edges.
    """
    choices = materialize(enumerate_value_choices(triples, keys).rows)
    representatives = materialize(
        choices.groupBy(*CHOICE_COLUMNS)
        .agg(F.min("subject").alias("dst"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    edges = (
        choices.join(representatives, list(CHOICE_COLUMNS))
        .selectExpr("subject AS src", "dst")
        .filter("src != dst")
    )
    return connected_components(edges).selectExpr(
        "vertex AS subject", "component AS canonical", "component_size AS cluster_size"
    )


def get_subject_replacements(clusters: DataFrame) -> DataFrame:
    """Map each non-canonical ``subject`` from ``cluster_duplicates`` to its canonical ``replacement``."""
    return clusters.filter("subject != canonical").selectExpr(
        "subject", "canonical AS replacement"
    )


def replace_subjects(triples: DataFrame, replacements: DataFrame) -> DataFrame:
    """Apply ``replacements`` to the subject and object columns and deduplicate the resulting triples."""
    graph = drop_incomplete_triples(triples)
    for column in ("subject", "object"):
        graph = (
            graph.join(
                replacements.withColumnRenamed("subject", column), column, "left"
            )
            .withColumn(column, F.coalesce("replacement", column))
            .select(*TRIPLE_COLUMNS)
        )
    return graph.distinct()


def compute_repair_set(triples: DataFrame, keys: DataFrame) -> DataFrame:
    """Choose an inclusion-minimal set of subjects to exclude so that all ``keys`` hold exactly.

    Returns each ``subject`` that has a conflict, whether it is ``kept``, and if not, a kept subject
    that it conflicts with (``yields_to``).

    This is Luby's maximal independent set algorithm, run on group memberships instead of conflict
    pairs: a subject is kept when it has the lowest hash in all of its groups.
    """
    undecided = materialize(
        enumerate_value_choices(triples, keys).members().select("group", "subject")
    )
    decisions = []
    for seed in count():
        leaders = materialize(
            undecided.groupBy("group").agg(
                F.expr(
                    f"min(struct(xxhash64({seed}, subject), subject)).subject AS leader"
                )
            )
        )
        members_with_leader = undecided.join(leaders, "group")
        selected_subjects = (
            members_with_leader.groupBy("subject")
            .agg(F.expr("bool_and(leader = subject) AS wins"))
            .filter("wins")
        )
        decided = materialize(
            members_with_leader.join(
                materialize_lookup_table(
                    selected_subjects.selectExpr("subject AS leader")
                ),
                "leader",
                "left_semi",
            )
            .groupBy("subject")
            .agg(F.min("leader").alias("leader"))
        )
        decisions.append(decided)
        remaining = materialize(undecided.join(decided, "subject", "left_anti"))
        release(undecided, leaders)
        undecided = remaining
        if undecided.isEmpty():
            break
    return union_materialized(decisions).selectExpr(
        "subject", "leader = subject AS kept", "nullif(leader, subject) AS yields_to"
    )
