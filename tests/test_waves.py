"""Tests for searching graphs in which most subjects have multiple values for every property."""

import random

import pytest

from keyloom import discover
from keyloom.operators import search
from keyloom.operators.choices import find_hubs
from tests import brute_force
from tests.helpers import (
    GRAPHS_SCHEMA,
    to_multiset,
    collect_property_sets_by_graph,
    collect_property_sets,
    random_graph,
    rows,
    flatten_named_graphs,
)


def make_multivalued_graph(value_counts, seed=0, **cardinalities):
    """Generate one subject per entry in ``value_counts``, with that many random values for each predicate.

    ``cardinalities`` maps each predicate to the number of distinct values to sample from.
    """
    rng = random.Random(seed)
    return [
        (f"s{subject}", predicate, str(value))
        for subject, value_count in enumerate(value_counts)
        for predicate, cardinality in cardinalities.items()
        for value in rng.sample(range(cardinality), value_count)
    ]


@pytest.fixture
def waves(monkeypatch):
    """Lower the search limits so that even small graphs are searched in waves."""
    monkeypatch.setattr(search, "FEW_RECORDS", 0)
    monkeypatch.setattr(search, "WAVE_GROWTH", 0)


def test_only_outliers_are_hubs(frame):
    graph = make_multivalued_graph([6] * 100 + [9, 10, 12, 40], a=50, b=50, c=50, d=50)
    assert rows(find_hubs(frame(graph))) == to_multiset([["s103"]])


def test_wave_search_matches_brute_force(frame, waves, either_path):
    graphs = {
        f"baskets {seed}": make_multivalued_graph(
            [1, 2, 3] * 6, seed, a=6, b=12, c=25, d=50
        )
        for seed in range(30)
    }
    graphs |= {
        f"random {seed}": random_graph(seed, predicates="abcd") for seed in range(30)
    }
    actual = collect_property_sets_by_graph(
        discover(
            frame(flatten_named_graphs(graphs), GRAPHS_SCHEMA), 2, by=["graph"]
        ).non_keys
    )
    assert {name: actual[name] for name in graphs} == {
        name: brute_force.non_keys(graph, 2) for name, graph in graphs.items()
    }


def test_high_collision_property_pair_is_not_fully_enumerated(
    frame, waves, written_rows
):
    graph = make_multivalued_graph([4] * 1000, a=80, b=80) + [
        (f"s{subject}", "c", str(subject // 2)) for subject in range(1000)
    ]
    with written_rows() as counts:
        assert collect_property_sets(
            discover(frame(graph), 2).non_keys
        ) == brute_force.non_keys(graph, 2)
    assert max(counts) <= len(graph)
