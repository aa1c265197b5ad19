"""Tests for non-key and almost-key discovery against hand-computed and brute-force results."""

import random
from itertools import combinations

import pytest

from keyloom import Measure, discover, sweep_thresholds
from keyloom.operators.discovery import find_common_keys, discover_from_index
from keyloom.operators.search import scratch_step
from keyloom.plans.triple_store import read_collision_index, write_collision_index
from tests import brute_force
from tests.helpers import (
    FILMS,
    GRAPHS_SCHEMA,
    to_multiset,
    collect_property_sets_by_graph,
    collect_property_sets,
    graph_from_groups,
    random_duplicates,
    random_graph,
    rows,
    flatten_named_graphs,
    make_colliding_pairs,
)

RANDOM_GRAPHS = {f"random{seed}": random_graph(seed) for seed in range(60)}
RANDOM_GRAPHS |= {f"duplicates{seed}": random_duplicates(seed) for seed in range(60)}
MEASURES = {
    Measure.LARGEST_GROUP: brute_force.largest_group,
    Measure.EXCEPTIONS: brute_force.exceptions,
}

# Each case is a graph, its maximal non-keys and its minimal keys at n = 2.
WORKED_CASES = {
    "films": (
        FILMS,
        "actor,director director,release language",
        "name actor,language actor,release director,language language,release",
    ),
    "two values shared by the same pair": (graph_from_groups(p="12 12"), "p", ""),
    "grid": (graph_from_groups(row="12 34", col="13 24"), "col row", "col,row"),
    "ring": (
        make_colliding_pairs("ab", "bc", "cd", "ad"),
        "a,b b,c c,d a,d",
        "a,c b,d",
    ),
    "keys are minimal": (
        make_colliding_pairs("abc", "abd", "acd", "bce", "bde", "cde"),
        "a,b,c a,b,d a,c,d b,c,e b,d,e c,d,e",
        "a,e b,c,d",
    ),
    "repeated triples": (2 * graph_from_groups(p="1 2", q="1 2"), "", "p q"),
    "terms differ by form": (
        [
            (f"s{i}", "p", term)
            for i, term in enumerate(
                ["<x>", '"x"', '"X"', '"x "', '"x"@en', '"x"^^<t>']
            )
        ],
        "",
        "p",
    ),
    "agreement is not transitive": (graph_from_groups(p="12 23", q="13"), "p q", "p,q"),
    "nulls never collide": (
        [("s1", "p", None), ("s2", "p", None), ("s1", "q", "x")],
        "",
        "q",
    ),
}


def parse_sets(text):
    return sorted(tuple(names.split(",")) for names in text.split())


@pytest.fixture(scope="module")
def worked_results(frame):
    graphs = {name: case[0] for name, case in WORKED_CASES.items()}
    result = discover(
        frame(flatten_named_graphs(graphs), GRAPHS_SCHEMA), 2, by=["graph"]
    )
    return collect_property_sets_by_graph(
        result.non_keys
    ), collect_property_sets_by_graph(result.keys())


@pytest.mark.parametrize("name", WORKED_CASES)
def test_discovery_matches_hand_computed_results(worked_results, name):
    non_keys, keys = worked_results
    assert (non_keys[name], keys[name]) == tuple(
        map(parse_sets, WORKED_CASES[name][1:])
    )


def test_film_report_ignores_row_order_partitioning_and_duplicates(frame):
    shuffled = random.Random(1).sample(FILMS * 2, 2 * len(FILMS))
    assert rows(discover(frame(shuffled).repartition(5), 3).report()) == to_multiset(
        [
            ("non_key", 3, ["actor", "director"], 2),
            ("almost_key", 2, ["language"], 1),
            ("almost_key", 2, ["name"], 1),
            ("almost_key", 2, ["release"], 1),
        ]
    )


@pytest.mark.parametrize(
    ("measure", "n"), [("largest_group", 2), ("largest_group", 3), ("exceptions", 5)]
)
def test_random_graphs_match_brute_force(frame, either_path, measure, n):
    result = discover(
        frame(flatten_named_graphs(RANDOM_GRAPHS), GRAPHS_SCHEMA),
        n,
        by=["graph"],
        measure=measure,
    )
    non_keys = collect_property_sets_by_graph(result.non_keys)
    keys = collect_property_sets_by_graph(result.keys())
    for name, graph in RANDOM_GRAPHS.items():
        assert non_keys[name] == brute_force.non_keys(graph, n, MEASURES[measure]), name
        assert keys[name] == brute_force.keys(graph, n, MEASURES[measure]), name


def test_only_exceptions_measure_sums_disjoint_collision_groups(frame):
    two_pairs_df = frame(graph_from_groups(p="12 34"))
    assert collect_property_sets(discover(two_pairs_df, 3).non_keys) == []
    assert collect_property_sets(
        discover(two_pairs_df, 3, measure=Measure.EXCEPTIONS).non_keys
    ) == [("p",)]


@pytest.mark.parametrize("max_size", [1, 3])
def test_size_limit_keeps_keys_exact_and_flags_non_keys(frame, max_size):
    report_df = discover(
        frame(flatten_named_graphs(RANDOM_GRAPHS), GRAPHS_SCHEMA),
        2,
        by=["graph"],
        max_size=max_size,
    ).report()
    expected = []
    for name, graph in RANDOM_GRAPHS.items():
        non_keys = brute_force.non_keys(graph, 2, max_size=max_size)
        expected += [
            (name, "non_key", non_key, len(non_key) == max_size) for non_key in non_keys
        ]
        expected += [
            (name, "almost_key", key, False)
            for key in brute_force.keys(graph, 2)
            if len(key) <= max_size
        ]
    assert rows(report_df, "graph", "kind", "properties", "at_cap") == to_multiset(
        expected
    )


def test_wide_near_duplicates_require_few_search_levels(frame):
    predicates = [f"p{i:02}" for i in range(80)]
    differing_predicates = predicates[-3:]
    graph = [
        (f"copy {changed}", p, f"changed {changed}" if p == changed else "same")
        for changed in differing_predicates
        for p in predicates
    ]
    # Extra colliding pairs make the differing properties the least selective, so they are searched last.
    graph += [
        (f"other {p} {i}", p, f"v{i // 2}")
        for p in differing_predicates
        for i in range(20)
    ]
    executed_steps = []

    def record_step(name, build):
        executed_steps.append(name)
        return scratch_step(name, build)

    result = discover(frame(graph), 2, step=record_step)
    assert collect_property_sets(result.non_keys) == [
        (*predicates[:-3], p) for p in differing_predicates
    ]
    assert collect_property_sets(result.keys()) == list(
        combinations(differing_predicates, 2)
    )
    assert "records-4" not in executed_steps


def test_threshold_sweep_matches_separate_runs(frame):
    graph = random_graph(3, subjects=25)
    expected = [(n, *row) for n in (2, 4, 30) for row in brute_force.report(graph, n)]
    assert rows(sweep_thresholds(frame(graph), [4, 2, 30, 2]).report()) == to_multiset(
        expected
    )


def test_stored_index_is_reusable_across_thresholds(spark, frame, tmp_path):
    index_path = str(tmp_path)
    write_collision_index(frame(FILMS), index_path)
    members_df, unshared_df = read_collision_index(spark, index_path)
    assert members_df.select("predicate", "object").distinct().count() == 7
    assert rows(unshared_df) == to_multiset([["name"]])
    for n in (2, 3):
        assert rows(
            discover_from_index(members_df, unshared_df, n).report()
        ) == to_multiset(brute_force.report(FILMS, n))


def test_common_keys_hold_in_each_graph_separately(frame):
    source_graph = random_graph(5, 8, "abcde")
    partner_graph = random_graph(6, 8, "bcdef")
    common_predicates = set(brute_force.universe(source_graph)) & set(
        brute_force.universe(partner_graph)
    )
    common_keys = [
        s
        for s in brute_force.subsets(common_predicates)
        if max(brute_force.largest_group(g, s) for g in (source_graph, partner_graph))
        < 3
    ]
    assert common_keys
    assert collect_property_sets(
        find_common_keys([frame(source_graph), frame(partner_graph)], 3)
    ) == brute_force.minimal_sets(common_keys)


def test_empty_graph_returns_empty_report(frame):
    report_df = discover(frame([]), 2).report()
    assert (
        report_df.schema.simpleString()
        == "struct<kind:string,threshold:int,properties:array<string>,arity:int>"
    )
    assert report_df.isEmpty()


@pytest.mark.parametrize(
    "arguments", [{"n": 1}, {"max_size": 0}, {"measure": "median"}]
)
def test_invalid_arguments_raise_value_error(frame, arguments):
    with pytest.raises(ValueError):
        discover(frame(FILMS), **arguments)
