"""Tests for value groups and for evaluating given property sets against a graph."""

import pytest

from keyloom.operators import collisions, coverage, declared, values
from keyloom.operators.discovery import discover
from keyloom.operators.families import create_family
from tests import brute_force
from tests.helpers import (
    DECLARED,
    FILMS,
    SETS_SCHEMA,
    to_multiset,
    graph_from_groups,
    random_graph,
    rows,
)

GRAPH = random_graph(11, subjects=20, predicates="abcd")
ALL_SETS = [*brute_force.subsets("abcd"), ("a", "unknown")]


def test_value_groups_for_film_graph(frame):
    films_df = frame(FILMS + FILMS[:5])
    shared_df = values.find_shared_value_groups(films_df)
    assert values.compute_value_groups(films_df).count() == 21
    assert shared_df.select("group").distinct().count() == 8
    assert rows(values.find_single_property_keys(films_df)) == to_multiset([["name"]])
    exceptions = {
        "actor": "1234",
        "director": "12356",
        "release": "26",
        "language": "45",
    }
    assert rows(values.find_property_exceptions(shared_df)) == to_multiset(
        (p, f"<s{s}>") for p in exceptions for s in exceptions[p]
    )
    assert rows(
        values.select_properties(films_df, ["language", "absent"]), "predicate"
    ) == to_multiset([["language"]] * 2)


def test_maximal_value_groups_keep_smallest_object_among_duplicates(frame):
    graph = graph_from_groups(p="12 12 34 345 6", q="12")
    assert rows(
        values.find_maximal_value_groups(
            values.find_shared_value_groups(frame(graph))
        ).drop("group")
    ) == to_multiset([("p", "<p0>", 2), ("p", "<p3>", 3), ("q", "<q0>", 2)])


def test_collision_groups_match_brute_force(spark, frame, either_path):
    expected = [
        (properties, objects, subject, len(group))
        for properties in ALL_SETS
        for objects, group in brute_force.groups(GRAPH, properties).items()
        for subject in group
        if len(group) > 1
    ]
    assert rows(
        collisions.find_collision_groups(frame(GRAPH), create_family(spark, ALL_SETS))
    ) == to_multiset(expected)


def test_set_scores_match_brute_force(spark, frame, either_path):
    measures = (brute_force.support, brute_force.largest_group, brute_force.exceptions)
    expected = [
        (properties, *(measure(GRAPH, properties) for measure in measures))
        for properties in ALL_SETS
    ]
    assert rows(
        collisions.score_sets(frame(GRAPH), create_family(spark, ALL_SETS))
    ) == to_multiset(expected)


def test_sized_discovery_reports_largest_group_size_per_non_key(frame, either_path):
    sizes = {
        properties: brute_force.largest_group(GRAPH, properties)
        for properties in ALL_SETS
    }
    non_keys = [properties for properties in ALL_SETS if sizes[properties] >= 3]
    expected = [
        (non_key, sizes[non_key])
        for non_key in non_keys
        if not any(set(non_key) < set(other) for other in non_keys)
    ]
    assert expected and rows(
        discover(frame(GRAPH), 3, sized=True).non_keys
    ) == to_multiset(expected)
    with pytest.raises(ValueError, match="single graph"):
        discover(frame([]).selectExpr("*", "1 AS scope"), by=["scope"], sized=True)


def test_collision_examples_come_from_largest_group(spark, frame):
    non_keys = [s for s in ALL_SETS if brute_force.largest_group(GRAPH, s) > 1]
    examples = collisions.find_largest_collisions(
        frame(GRAPH), create_family(spark, ALL_SETS)
    ).collect()
    assert sorted(tuple(row.properties) for row in examples) == sorted(non_keys)
    for row in examples:
        group = brute_force.groups(GRAPH, row.properties)[tuple(row.objects)]
        assert (
            row.group_size
            == len(group)
            == brute_force.largest_group(GRAPH, row.properties)
        )
        assert (
            row.first_subject < row.last_subject
            and {row.first_subject, row.last_subject} <= group
        )


def test_declared_keys_handle_nulls_duplicates_and_unknown_properties(frame):
    keys_df = frame(
        [
            (1, ["director", "actor", "actor", None], 2, True),
            (2, ["actor", "director"], 3, None),
            (3, ["name"], 0, False),
            (4, ["name", "unknown"], None, True),
            (5, [None], 1, True),
            (6, None, None, None),
        ],
        DECLARED,
    )
    assert rows(declared.validate_keys(frame(FILMS), keys_df)) == to_multiset(
        [
            (1, 5, 3, 3, False),
            (2, 5, 3, 3, True),
            (3, 6, 1, 0, True),
            (4, 0, 0, 0, True),
        ]
    )
    assert rows(declared.find_key_violations(frame(FILMS), keys_df)) == to_multiset(
        (1, ["<actor0>", "<director0>"], f"<s{subject}>", 3) for subject in "123"
    )
    assert rows(declared.get_empty_declarations(keys_df), "key_id") == to_multiset(
        [[5], [6]]
    )


def test_greedy_key_cover_matches_brute_force(spark, frame):
    graph = [
        (f"s{n}", p, "x")
        for n in range(1, 200)
        for bit, p in enumerate("abcdefgh")
        if n * n * 37 >> bit + 3 & 1
    ]
    keys = [
        tuple(letters) for letters in ["ab", "cd", "bce", "efg", "gh", "ah", "df", "az"]
    ]
    assert rows(
        coverage.select_greedy_key_cover(frame(graph), create_family(spark, keys))
    ) == to_multiset(brute_force.greedy_cover(graph, keys))


def test_empty_family_returns_no_rows(frame):
    assert collisions.find_collision_groups(
        frame(GRAPH), frame([], SETS_SCHEMA)
    ).isEmpty()
    assert coverage.select_greedy_key_cover(
        frame(GRAPH), frame([], SETS_SCHEMA)
    ).isEmpty()
