"""Tests for detecting, merging and quarantining duplicate subjects."""

import random

from keyloom.operators.duplicates import (
    cluster_duplicates,
    find_indistinguishable_subjects,
)
from keyloom.operators.families import create_family
from keyloom.plans.curation import run_duplicate_merge, run_key_repair
from keyloom.sources.store import StoredTable
from tests import brute_force
from tests.helpers import DECLARED, to_multiset, graph_from_groups, random_graph, rows

KEYS = [("phone",), ("name", "town")]
DECLARATIONS = [
    (1, ["phone"], 4, True),
    (2, ["town", "name"], None, True),
    (3, ["town"], 1, False),
    (4, [], 1, True),
]


def make_venue_graph(seed=4):
    rng = random.Random(seed)
    graph = [
        (f"s{n}", "phone", f"{rng.randrange(260)}")
        for n in range(120)
        for _ in range(rng.randint(0, 2))
    ]
    cardinalities = {"name": 60, "town": 6}
    return graph + [
        (f"s{n}", p, f"{rng.randrange(size)}")
        for n in range(120)
        for p, size in cardinalities.items()
    ]


def test_finds_indistinguishable_subjects(frame):
    graph = random_graph(8, subjects=40, predicates="abc")
    facts = {
        s: {(p, o) for p in properties for o in properties[p]}
        for s, properties in brute_force.group_by_subject(graph).items()
    }
    expected = [
        (subject, len(subject_facts), list(facts.values()).count(subject_facts) - 1)
        for subject, subject_facts in facts.items()
        if any(subject_facts <= facts[other] for other in facts if other != subject)
    ]
    assert rows(find_indistinguishable_subjects(frame(graph))) == to_multiset(expected)


def test_duplicates_are_clustered_transitively_across_keys(spark, frame):
    clusters = brute_force.components(
        brute_force.find_conflicts(make_venue_graph(), KEYS)
    )
    assert rows(
        cluster_duplicates(frame(make_venue_graph()), create_family(spark, KEYS))
    ) == to_multiset(
        (subject, min(cluster), len(cluster)) for subject, cluster in clusters.items()
    )


def test_merge_rewrites_subjects_and_objects(spark, frame, tmp_path):
    graph = [
        ("b", "phone", "1"),
        ("a", "phone", "1"),
        ("b", "name", "x"),
        ("c", "near", "b"),
        ("c", "near", "a"),
    ]
    merged_df = run_duplicate_merge(
        frame(graph), frame(DECLARATIONS, DECLARED), str(tmp_path)
    )
    assert rows(merged_df) == to_multiset(
        [("a", "phone", "1"), ("a", "name", "x"), ("c", "near", "a")]
    )
    assert rows(StoredTable(spark, f"{tmp_path}/replacements").read()) == to_multiset(
        [("b", "a")]
    )


def test_repair_keeps_maximal_conflict_free_set(spark, frame, tmp_path):
    graph = make_venue_graph()
    conflicts = brute_force.find_conflicts(graph, KEYS)
    decisions = run_key_repair(
        frame(graph), frame(DECLARATIONS, DECLARED), str(tmp_path)
    ).collect()
    retained_subjects = {row.subject for row in decisions if row.kept}
    assert sorted(row.subject for row in decisions) == sorted(
        {subject for pair in conflicts for subject in pair}
    )
    assert not any(set(pair) <= retained_subjects for pair in conflicts)
    for subject, is_retained, survivor in decisions:
        assert (
            survivor is None
            if is_retained
            else survivor in retained_subjects
            and tuple(sorted([subject, survivor])) in conflicts
        )
    quarantined_subjects = {row.subject for row in decisions} - retained_subjects
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert rows(quarantine_df) == to_multiset(
        {triple for triple in graph if triple[0] in quarantined_subjects}
    )


def test_graph_without_conflicts_needs_no_repair(frame, tmp_path):
    assert run_key_repair(
        frame(graph_from_groups(phone="1 2")),
        frame(DECLARATIONS, DECLARED),
        str(tmp_path),
    ).isEmpty()
