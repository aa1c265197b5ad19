"""Test property overlaps, connected components and maximal cliques."""

import random
from itertools import combinations

from keyloom.operators import property_graph
from keyloom.operators.cliques import find_maximal_cliques
from keyloom.operators.components import connected_components
from keyloom.operators.values import find_shared_value_groups
from tests import brute_force
from tests.helpers import (
    FILMS,
    to_multiset,
    collect_property_sets,
    graph_from_groups,
    rows,
    make_colliding_pairs,
)

EDGES_SCHEMA = "src string, dst string"
ADJACENCY_SCHEMA = "vertex string, neighbours array<string>"


def test_builds_property_graph_for_films(frame):
    overlap = property_graph.compute_property_overlap(
        find_shared_value_groups(frame(FILMS))
    )
    assert rows(property_graph.build_property_graph(overlap)) == to_multiset(
        [
            ("actor", 4, 1, ["director"]),
            ("director", 5, 2, ["actor", "release"]),
            ("release", 2, 1, ["director"]),
            ("language", 2, 0, []),
        ]
    )
    assert rows(property_graph.summarize_components(overlap)) == to_multiset(
        [
            (
                "actor",
                ["actor", "director", "release"],
                [("actor", "director"), ("director", "release")],
            ),
            ("language", ["language"], []),
        ]
    )


def test_candidates_are_exact_cliques_but_not_necessarily_non_keys(frame):
    cycle = make_colliding_pairs("ab", "bc", "cd", "ad")
    triangle = make_colliding_pairs("xy", "yz", "xz")
    results = property_graph.evaluate_candidates(
        frame(cycle + triangle + graph_from_groups(row="12 34", col="13 24"))
    )
    assert rows(results) == to_multiset(
        [(["col", "row"], 1, False), (["x", "y", "z"], 0, False)]
        + [(list(pair), 2, True) for pair in ("ab", "bc", "cd", "ad")]
    )


def test_connected_components_of_chain_star_and_random_edges(frame, either_path):
    rng = random.Random(2)
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(1500)]
    edges += [("star", f"ray{n}") for n in range(300)] + [("alone", "alone")]
    edges += [(f"v{rng.randrange(400)}", f"v{rng.randrange(400)}") for _ in range(200)]
    expected = [
        (vertex, min(component), len(component))
        for vertex, component in brute_force.components(edges).items()
    ]
    assert rows(
        connected_components(frame(edges + edges[:9], EDGES_SCHEMA))
    ) == to_multiset(expected)


def test_maximal_cliques_match_brute_force_on_random_graphs(frame):
    adjacency, expected = [], []
    for seed in range(40):
        rng = random.Random(seed)
        vertices, density = [
            f"{seed}-{n}" for n in range(rng.randint(1, 9))
        ], rng.choice([0.2, 0.5, 0.8, 1.0])
        edges = {pair for pair in combinations(vertices, 2) if rng.random() < density}
        adjacency += [
            (v, [u for u in vertices if (u, v) in edges or (v, u) in edges])
            for v in vertices
        ]
        expected += brute_force.maximal_sets(
            [
                s
                for s in brute_force.subsets(vertices)
                if set(combinations(s, 2)) <= edges
            ]
        )
    assert collect_property_sets(
        find_maximal_cliques(frame(adjacency, ADJACENCY_SCHEMA))
    ) == sorted(expected)


def test_empty_graphs(frame):
    assert connected_components(frame([], EDGES_SCHEMA)).isEmpty()
    assert find_maximal_cliques(frame([], ADJACENCY_SCHEMA)).isEmpty()
