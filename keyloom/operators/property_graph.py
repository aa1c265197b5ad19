"""Build the graph of properties that can occur together in a non-key.

Two properties can be in the same n-non-key only if at least n subjects are exceptions of both. The graph
of such pairs shows, before any search, how the properties cluster and how large non-keys can get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.sets import collect_sorted_set
from keyloom.operators.cliques import find_maximal_cliques
from keyloom.operators.collisions import fill_missing_largest_group, with_largest_group
from keyloom.operators.components import connected_components
from keyloom.operators.families import explode_property_pairs
from keyloom.operators.support import count_subject_signatures, with_support
from keyloom.operators.values import collision_graph
from keyloom.scratch import materialize


def compute_property_overlap(shared: DataFrame, n: int = 2) -> DataFrame:
    """Return the property pairs ``src`` <= ``dst`` with at least ``n`` common exceptions, counted in ``overlap``.

    Subjects of the ``collision_graph`` are pre-aggregated by signature (the set of properties they are
    exceptions of), so pairs are generated once per signature instead of once per subject.
    """
    signatures = count_subject_signatures(shared).withColumnRenamed(
        "signature", "properties"
    )
    return (
        explode_property_pairs(signatures, with_self=True)
        .groupBy("src", "dst")
        .agg(F.sum("subjects").alias("overlap"))
        .filter(F.col("overlap") >= n)
    )


def build_property_graph(overlap: DataFrame) -> DataFrame:
    """Build an adjacency list with one row per ``predicate`` and its ``exceptions``, ``degree`` and ``neighbours``."""
    return (
        overlap.selectExpr("*", "explode(array(src, dst)) AS predicate")
        .groupBy("predicate")
        .agg(
            F.max("overlap").alias("exceptions"),
            collect_sorted_set(
                F.expr("nullif(if(src = predicate, dst, src), predicate)")
            ).alias("neighbours"),
        )
        .selectExpr(
            "predicate",
            "exceptions",
            "bigint(size(neighbours)) AS degree",
            "neighbours",
        )
    )


def find_property_components(overlap: DataFrame) -> DataFrame:
    """Return each predicate's connected ``component``, identified by its smallest predicate.

    A non-key never spans multiple components.
    """
    return connected_components(overlap).selectExpr("vertex AS predicate", "component")


def summarize_components(overlap: DataFrame) -> DataFrame:
    """Collect the ``properties`` and ``edges`` of each ``component``."""
    overlap = materialize(overlap)
    return (
        overlap.join(
            find_property_components(overlap).withColumnRenamed("predicate", "src"),
            "src",
        )
        .groupBy("component")
        .agg(
            collect_sorted_set("src").alias("properties"),
            collect_sorted_set(F.expr("if(src < dst, struct(src, dst), NULL)")).alias(
                "edges"
            ),
        )
    )


def find_candidate_non_keys(overlap: DataFrame) -> DataFrame:
    """Find the maximal cliques of the property graph. Every non-key is a subset of one of them."""
    return find_maximal_cliques(
        build_property_graph(overlap).selectExpr("predicate AS vertex", "neighbours")
    )


def evaluate_candidates(triples: DataFrame, n: int = 2) -> DataFrame:
    """Return each candidate with its ``largest_group`` and an ``is_non_key`` flag for the full property set."""
    shared = materialize(collision_graph(triples))
    candidates = with_support(
        find_candidate_non_keys(compute_property_overlap(shared, n)), triples
    )
    evaluated = fill_missing_largest_group(with_largest_group(candidates, shared))
    return evaluated.select(
        "properties", "largest_group", (F.col("largest_group") >= n).alias("is_non_key")
    )
