"""Explain discovery results with example subjects: witnesses for non-keys and exceptions to almost-keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyloom.operators.choices import enumerate_value_choices
from keyloom.operators.collisions import find_largest_collisions
from keyloom.operators.derivation import derive_keys
from keyloom.operators.discovery import validate_threshold
from keyloom.operators.search import search_non_keys
from keyloom.operators.values import (
    collision_graph,
    build_property_catalog,
    find_shared_value_groups,
)
from keyloom.scratch import materialize


def find_non_key_witnesses(triples: DataFrame, n: int = 2) -> DataFrame:
    """Return the largest collisions of the maximal n-non-keys (see ``find_largest_collisions``)."""
    validate_threshold(n)
    shared = materialize(find_shared_value_groups(triples, n))
    return find_largest_collisions(shared, search_non_keys(shared, n))


def find_exception_pairs(triples: DataFrame) -> DataFrame:
    """For each minimal 2-almost-key, return every ``first_subject`` and ``last_subject`` that collide on it.

    These keys have at most two subjects per group, so the first and last subject are the whole group.
    """
    shared = materialize(collision_graph(triples))
    choices = enumerate_value_choices(
        shared, derive_keys(search_non_keys(shared, 3), build_property_catalog(shared))
    )
    return choices.named(
        choices.groups().select("set_id", "first_subject", "last_subject").distinct()
    )
