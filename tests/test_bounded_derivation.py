"""Tests that key derivation scales to many set families by adding tasks while keeping task size bounded."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from keyloom.operators import derivation, grouping
from keyloom.operators.derivation import derive_keys
from keyloom.operators.families import maximal_sets
from keyloom.scratch import materialize
from tests import brute_force
from tests.helpers import (
    FAMILIES_SCHEMA,
    SETS_SCHEMA,
    collect_property_sets_by_graph,
    collect_property_sets,
    rows,
)
from tests.test_families import FAMILY_ROWS, RANDOM_FAMILIES


def make_identical_families(spark, n_families, sets):
    return materialize(
        spark.range(n_families).select(
            "id", F.explode(F.lit([list(s) for s in sets])).alias("properties")
        )
    )


@pytest.mark.parametrize(
    ("operator", "each"), [(maximal_sets, ["ab", "ac", "bc"]), (derive_keys, ["abc"])]
)
def test_task_size_does_not_grow_with_family_count(spark, monkeypatch, operator, each):
    monkeypatch.setattr(grouping, "TASK_ROWS", 3000)
    max_task_rows = []
    for n_families in (2000, 8000):
        result_df = materialize(
            operator(
                make_identical_families(spark, n_families, ["ab", "ac", "bc"]),
                by=["id"],
            )
        )
        assert rows(result_df, "properties") == {
            (tuple(properties),): n_families for properties in each
        }
        max_task_rows.append(max(rows(result_df, F.input_file_name()).values()))
    assert max_task_rows[1] < 1.3 * max_task_rows[0]


def test_subsets_of_small_families_are_not_shuffled(spark, shuffled_bytes):
    non_keys_df = make_identical_families(spark, 300, combinations("abcdef", 5))
    baseline_bytes = shuffled_bytes(lambda: materialize(non_keys_df.repartition("id")))
    assert (
        shuffled_bytes(lambda: materialize(derive_keys(non_keys_df, by=["id"])))
        < 3 * baseline_bytes
    )


@pytest.mark.parametrize(
    ("small_work", "listed_arity"), [(0, 10), (100, 10), (10**6, 10), (20, 4)]
)
def test_derived_keys_match_brute_force_across_size_thresholds(
    frame, monkeypatch, small_work, listed_arity
):
    monkeypatch.setattr(derivation, "TASK_NON_KEYS", 0)
    monkeypatch.setattr(derivation, "LISTED_ARITY", listed_arity)
    monkeypatch.setattr(grouping, "TASK_GROUP_ROWS", small_work)
    actual = collect_property_sets_by_graph(
        derive_keys(frame(FAMILY_ROWS, FAMILIES_SCHEMA), by=["graph"])
    )
    for name, sets in RANDOM_FAMILIES.items():
        assert actual[name] == brute_force.derive_minimal_keys(
            sets, set().union(*sets)
        ), name


@pytest.mark.parametrize("listed_arity", [10, 1])
def test_derives_keys_for_single_family_exceeding_task_non_key_limit(
    frame, monkeypatch, listed_arity
):
    monkeypatch.setattr(derivation, "TASK_NON_KEYS", 0)
    monkeypatch.setattr(derivation, "LISTED_ARITY", listed_arity)
    assert collect_property_sets(
        derive_keys(frame([[["a", "b"]], [["b", "c"]]], SETS_SCHEMA))
    ) == [("a", "c")]
