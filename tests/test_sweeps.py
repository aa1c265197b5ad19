"""Tests for sweeping multiple thresholds in a single search."""

import pytest

from keyloom import sweep_thresholds
from keyloom.operators import search
from keyloom.operators.labels import materialize_pair_facts
from keyloom.scratch import materialize
from tests import brute_force
from tests.helpers import to_multiset, random_graph, rows
from tests.test_waves import make_multivalued_graph

THRESHOLDS = [2, 3, 5, 8]


def assert_sweep_matches_brute_force(frame, graphs):
    """Give the graphs disjoint subjects and predicates, then check a sweep of their union against brute force."""
    graphs = [
        [(f"{s}/{i}", f"{p}/{i}", o) for s, p, o in graph]
        for i, graph in enumerate(graphs)
    ]
    result = sweep_thresholds(
        frame([triple for graph in graphs for triple in graph]), THRESHOLDS
    )
    assert rows(result.non_keys, "n", "properties") == to_multiset(
        (n, properties)
        for n in THRESHOLDS
        for graph in graphs
        for properties in brute_force.non_keys(graph, n)
    )


def test_sweep_finds_non_keys_for_each_threshold(frame, either_path):
    assert_sweep_matches_brute_force(
        frame, [random_graph(seed, 8 + 2 * seed, "abcde") for seed in range(25)]
    )


def test_sweep_with_wave_search_matches_brute_force(frame, monkeypatch):
    monkeypatch.setattr(search, "FEW_RECORDS", 0)
    monkeypatch.setattr(search, "WAVE_GROWTH", 0)
    graphs = [
        make_multivalued_graph([1, 2, 3] * (4 + seed), seed, a=4, b=6, c=12, d=40)
        for seed in range(25)
    ]
    assert_sweep_matches_brute_force(frame, graphs)


def test_subjects_are_not_reaggregated_per_threshold(frame, written_rows):
    graph = make_multivalued_graph([1] * 1000, a=20, b=30)
    with written_rows() as counts:
        actual = rows(
            sweep_thresholds(frame(graph), THRESHOLDS).non_keys, "n", "properties"
        )
    assert actual == to_multiset(
        (n, properties)
        for n in THRESHOLDS
        for properties in brute_force.non_keys(graph, n)
    )
    assert max(counts) <= len(graph)


def test_triples_of_unlabelled_subjects_are_not_shuffled(spark, shuffled_bytes):
    subjects_df = spark.range(40_000).selectExpr("id", "md5(string(id)) AS subject")
    graph_df = materialize(
        subjects_df.selectExpr(
            "subject", "'code' AS predicate", "sha2(subject, 256) AS object"
        )
    )
    pairs_df = materialize(
        subjects_df.filter("id % 20 = 0").selectExpr(
            "subject", "subject AS partner_subject"
        )
    )
    full_shuffle_bytes = shuffled_bytes(
        lambda: materialize(graph_df.repartition("subject"))
    )
    fact_dfs = []
    assert (
        shuffled_bytes(
            lambda: fact_dfs.extend(
                materialize_pair_facts(pairs_df, graph_df, graph_df)
            )
        )
        < full_shuffle_bytes / 2
    )
    assert [rows(df, "subject") for df in fact_dfs] == [rows(pairs_df, "subject")] * 2
