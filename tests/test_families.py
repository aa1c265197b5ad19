"""Tests for property set families: maximal sets, derived keys, complements and ranks."""

import random

import pytest

from keyloom.operators import containment, derivation
from keyloom.operators import families as operators
from keyloom.operators.containment import classify_sets
from keyloom.operators.families import (
    create_family,
    compute_non_key_complements,
    rank_properties,
    normalize_sets,
)
from tests import brute_force
from tests.helpers import (
    FAMILIES_SCHEMA,
    SETS_SCHEMA,
    to_multiset,
    collect_property_sets_by_graph,
    collect_property_sets,
    rows,
)

LETTERS = "abcdefg"


def random_sets(seed, count=None):
    rng = random.Random(seed)
    max_arity = rng.randint(2, len(LETTERS))
    return [
        tuple(sorted(rng.sample(LETTERS, rng.randint(1, max_arity))))
        for _ in range(count or rng.randint(1, 12))
    ]


RANDOM_FAMILIES = {f"family{seed}": random_sets(seed) for seed in range(50)}
FAMILY_ROWS = [
    (name, properties) for name, sets in RANDOM_FAMILIES.items() for properties in sets
]


def test_normalize_sets_sorts_deduplicates_and_drops_nulls(frame):
    input_rows = [[["b", "a", None, "b"]], [[]], [None], [[None]], [["é", "z", "Z"]]]
    assert collect_property_sets(normalize_sets(frame(input_rows, SETS_SCHEMA))) == [
        ("Z", "z", "é"),
        ("a", "b"),
    ]


@pytest.mark.parametrize("small_family", [1000, 4])
def test_maximal_sets_match_brute_force(frame, monkeypatch, small_family):
    monkeypatch.setattr(operators, "SMALL_FAMILY_SETS", small_family)
    actual = collect_property_sets_by_graph(
        operators.maximal_sets(frame(FAMILY_ROWS, FAMILIES_SCHEMA), ["graph"])
    )
    assert actual == {
        name: brute_force.maximal_sets(sets) for name, sets in RANDOM_FAMILIES.items()
    }


@pytest.mark.parametrize(("listed_arity", "max_size"), [(10, None), (3, None), (3, 2)])
def test_derived_keys_match_brute_force(frame, monkeypatch, listed_arity, max_size):
    monkeypatch.setattr(derivation, "LISTED_ARITY", listed_arity)
    actual = collect_property_sets_by_graph(
        derivation.derive_keys(
            frame(FAMILY_ROWS, FAMILIES_SCHEMA), by=["graph"], max_size=max_size
        )
    )
    for name, sets in RANDOM_FAMILIES.items():
        assert actual[name] == brute_force.derive_minimal_keys(
            sets, set().union(*sets), max_size
        ), name


def test_derives_keys_from_non_keys_too_wide_for_subset_enumeration(spark):
    core_properties = [f"core{i}" for i in range(100)]
    non_keys_df = create_family(
        spark,
        [
            [*core_properties, "a", "b"],
            [*core_properties, "b", "c"],
            [*core_properties, "a", "c"],
            ["a", "z"],
        ],
    )
    expected = [("a", "b", "c")] + [
        (name, "z") for name in [*core_properties, "b", "c"]
    ]
    assert collect_property_sets(derivation.derive_keys(non_keys_df)) == sorted(
        expected
    )


@pytest.mark.parametrize("bucket_sets", [1000, 1])
def test_classify_sets_detects_duplicates_and_proper_subsets(
    frame, monkeypatch, bucket_sets
):
    monkeypatch.setattr(containment, "BUCKET_SETS", bucket_sets)
    sets = dict(enumerate(map(set, [*random_sets(7, 90), ("x", "a"), ("y",), ("y",)])))
    members_df = frame(
        [(owner, e) for owner, elements in sets.items() for e in elements],
        "owner int, element string",
    )
    expected = []
    for owner, elements in sets.items():
        equal_set_ids = [other for other in sets if sets[other] == elements]
        expected.append(
            (
                owner,
                len(elements),
                len(equal_set_ids),
                min(equal_set_ids),
                any(elements < s for s in sets.values()),
            )
        )
    assert rows(classify_sets(members_df)) == to_multiset(expected)


def test_complements_and_ranks_for_film_non_keys(spark, frame):
    predicates_df = frame(
        [["actor"], ["director"], ["language"], ["name"], ["release"]],
        "predicate string",
    )
    non_keys_df = create_family(
        spark, [["actor", "director"], ["director", "release"], ["language"]]
    )
    complements_df = compute_non_key_complements(non_keys_df, predicates_df)
    assert (("language",), ("actor", "director", "name", "release")) in rows(
        complements_df
    )
    assert rows(rank_properties(complements_df)) == to_multiset(
        [
            ("name", 3, 1),
            ("actor", 2, 2),
            ("language", 2, 3),
            ("release", 2, 4),
            ("director", 1, 5),
        ]
    )


def test_complements_handle_empty_inputs_and_full_property_set(spark, frame):
    predicates_df = frame([["b"], ["a"]], "predicate string")
    empty_df = frame([], SETS_SCHEMA)
    assert rows(compute_non_key_complements(empty_df, predicates_df)) == to_multiset(
        [([], ["a", "b"])]
    )
    assert rows(
        compute_non_key_complements(create_family(spark, [["a", "b"]]), predicates_df)
    ) == to_multiset([(["a", "b"], [])])
    assert compute_non_key_complements(
        empty_df, frame([], "predicate string")
    ).isEmpty()
