"""Compute support: the number of subjects that have every property in a set.

Subjects are first counted by *signature*, the set of predicates they have. There are far fewer
signatures than subjects, and any number of property sets can then be matched against them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.sets import collect_sorted_set
from keyloom.operators.families import join_supersets
from keyloom.operators.values import drop_incomplete_triples
from keyloom.scratch import materialize


def count_subject_signatures(triples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``subjects`` per ``signature``."""
    return (
        triples.groupBy(*by, "subject")
        .agg(collect_sorted_set("predicate").alias("signature"))
        .groupBy(*by, "signature")
        .agg(F.count("*").alias("subjects"))
    )


def join_sets_to_signatures(
    sets: DataFrame, signatures: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each set to the signatures that contain all its properties."""
    supersets = signatures.withColumnRenamed("signature", "superset")
    return join_supersets(sets, supersets, by=by).withColumnRenamed(
        "superset", "signature"
    )


def with_support(
    sets: DataFrame, triples: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``support``: the number of subjects that have every property of the set."""
    return with_support_from_signatures(
        sets, count_subject_signatures(drop_incomplete_triples(triples, by), by), by
    )


def with_support_from_signatures(
    sets: DataFrame, signatures: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``support`` like ``with_support``, using the precomputed output of ``count_subject_signatures``."""
    sets = materialize(sets)
    join_keys = [*by, "properties"]
    support = (
        join_sets_to_signatures(sets.select(*join_keys).distinct(), signatures, by)
        .groupBy(*join_keys)
        .agg(F.sum("subjects").alias("support"))
    )
    return sets.join(support, join_keys, "left").fillna({"support": 0})
