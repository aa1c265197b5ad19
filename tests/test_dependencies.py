"""Tests for discovering functional dependencies between properties."""

from itertools import product

from keyloom.operators import dependencies
from keyloom.operators.dependencies import property_dependencies
from tests import brute_force
from tests.helpers import (
    to_multiset,
    graph_from_groups,
    random_duplicates,
    random_graph,
    rows,
)


def test_dependencies_match_brute_force(frame, either_path):
    # Each pair among the first three subjects shares a colour, but no colour is common to all three.
    graphs = [
        graph_from_groups(town="123", colour="12 23 13", street="12 3"),
        random_duplicates(4, "efghi"),
    ]
    graphs += [random_graph(3, 12, "abcd", "r"), random_graph(8, 9, "jklm", "t")]
    # The parity bit is determined by the other three bits together, but not by any two of them.
    digits = [(*bits, sum(bits) % 2) for bits in product((0, 1), repeat=3)] * 2
    graphs.append(
        [
            (f"n{row}", f"digit{position}", str(digits[row][position]))
            for row in range(16)
            for position in range(4)
        ]
    )
    # The graphs have disjoint predicates, so their dependencies can be computed independently.
    expected = [
        dependency
        for graph in graphs
        for dependency in brute_force.find_dependencies(graph)
    ]
    assert {len(properties) for properties, _, _ in expected} == {1, 2, 3}
    assert rows(
        property_dependencies(frame([triple for graph in graphs for triple in graph]))
    ) == to_multiset(expected)


def test_graph_without_collisions_has_no_dependencies(frame):
    for graph in ([], graph_from_groups(code="1 2", name="1 2")):
        assert property_dependencies(frame(graph)).isEmpty()


def test_sampling_does_not_miss_single_violation(frame, monkeypatch):
    monkeypatch.setattr(dependencies, "TRIAL_MEMBERS", 1000)
    group_sizes = {"street": 2, "postcode": 10, "town": 200}
    graph = [
        (f"s{i}", predicate, str(i // size))
        for i in range(2000)
        for predicate, size in group_sizes.items()
    ]
    graph += [
        ("stray", "street", "0"),
        ("stray", "postcode", "1"),
        ("stray", "town", "0"),
    ]
    assert rows(property_dependencies(frame(graph))) == to_multiset(
        brute_force.find_dependencies(graph)
    )
