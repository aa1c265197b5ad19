"""Tests for key-based record linkage between two graphs and for learning from labelled pairs."""

import random

import pytest

from keyloom.operators import linking
from keyloom.operators.families import create_family
from keyloom.operators.labels import (
    count_agreement_patterns,
    learn_link_keys,
    evaluate_link_quality,
)
from keyloom.operators.matcher import prepare_labelled_pairs, with_evidence
from keyloom.plans.curation import run_matcher
from keyloom.sources.store import StoredTable
from tests import brute_force
from tests.helpers import LABELS_SCHEMA, to_multiset, random_graph, rows

SOURCE_GRAPH = random_graph(31, 14, "abcd")
# The partner graph reuses the same subject IDs, which must not affect matching.
PARTNER_GRAPH = random_graph(32, 14, "abcd")
KEYS = [("a", "b"), ("b", "c", "d"), ("d",)]


def random_labels():
    rng = random.Random(5)
    source_records = brute_force.group_by_subject(SOURCE_GRAPH)
    partner_records = brute_force.group_by_subject(PARTNER_GRAPH)
    labels, agreements = [], []
    for label_id in range(400):
        subject = f"s{rng.randrange(15)}"
        partner_subject = f"s{rng.randrange(15)}"
        matched_predicates = brute_force.matching_predicates(
            source_records.get(subject, {}), partner_records.get(partner_subject, {})
        )
        label = (
            None
            if label_id % 13 == 0
            else rng.random() < 0.1 + 0.3 * len(matched_predicates)
        )
        labels.append((label_id, subject, partner_subject, label))
        if label is not None:
            agreements.append((matched_predicates, label))
    return labels, agreements


def test_link_by_keys_matches_brute_force(spark, frame, either_path):
    expected = [
        (*pair, len(keys), min(map(",".join, keys)))
        for pair, keys in brute_force.find_links(
            SOURCE_GRAPH, PARTNER_GRAPH, KEYS
        ).items()
    ]
    assert rows(
        linking.link_by_keys(
            frame(SOURCE_GRAPH), frame(PARTNER_GRAPH), create_family(spark, KEYS)
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize("listed_matches", [100, 2])
def test_counts_matches_per_partner_subject(spark, frame, monkeypatch, listed_matches):
    monkeypatch.setattr(linking, "LISTED_MATCHES", listed_matches)
    pairs = brute_force.find_links(SOURCE_GRAPH, PARTNER_GRAPH, KEYS)
    matches = {
        partner_subject: [
            subject for subject, other in pairs if other == partner_subject
        ]
        for _, partner_subject in pairs
    }
    assert rows(
        linking.count_matches(
            frame(SOURCE_GRAPH), frame(PARTNER_GRAPH), create_family(spark, KEYS)
        )
    ) == to_multiset(
        (partner_subject, len(subjects), min(subjects))
        for partner_subject, subjects in matches.items()
    )


def test_collective_linking_propagates_through_linked_entities(
    spark, frame, either_path
):
    def make_people_graph(prefix):
        graph = [(f"{prefix}0", "id", "7"), (f"{prefix}0", "mentor", f"{prefix}2")]
        graph += [
            (f"{prefix}{n}", "label", f"{name}{n}")
            for n in range(3)
            for name in ("ann", "bo", "cy", prefix)
        ]
        graph += [(f"{prefix}{n}", "mentor", f"{prefix}{n - 1}") for n in (1, 2)]
        return graph + [
            (f"{prefix}stranger", "mentor", f"{prefix}0"),
            (f"{prefix}stranger", "label", prefix),
        ]

    keys = [("id",), ("label", "mentor")]
    links_df = linking.link_collectively(
        frame(make_people_graph("a")),
        frame(make_people_graph("b")),
        create_family(spark, keys),
    )
    expected = [("a0", "b0", 1), ("a1", "b1", 2), ("a2", "b2", 3)]
    assert (
        rows(links_df)
        == to_multiset(expected)
        == to_multiset(
            brute_force.find_collective_links(
                make_people_graph("a"), make_people_graph("b"), keys
            )
        )
    )


def test_link_quality_reports_precision_and_recall_per_threshold(frame):
    labels, agreements = random_labels()
    total_positives = sum(label for _, label in agreements)
    expected = []
    for n in (2, 5, 20):
        keys = brute_force.keys(SOURCE_GRAPH, n)
        linked_labels = [
            label
            for matched_predicates, label in agreements
            if any(set(key) <= matched_predicates for key in keys)
        ]
        tp = sum(linked_labels)
        expected.append(
            (
                n,
                tp,
                len(linked_labels) - tp,
                total_positives - tp,
                tp / len(linked_labels) if linked_labels else None,
                tp / total_positives,
            )
        )
    assert rows(
        evaluate_link_quality(
            frame(SOURCE_GRAPH),
            frame(PARTNER_GRAPH),
            frame(labels, LABELS_SCHEMA),
            [2, 5, 20],
        )
    ) == to_multiset(expected)


def test_link_quality_without_labels(frame):
    assert rows(
        evaluate_link_quality(frame([]), frame([]), frame([], LABELS_SCHEMA), [2])
    ) == to_multiset([(2, 0, 0, 0, None, None)])


def test_learned_keys_are_minimal_sets_meeting_support_and_precision_thresholds(frame):
    labels, agreements = random_labels()
    patterns_df = count_agreement_patterns(
        frame(SOURCE_GRAPH), frame(PARTNER_GRAPH), frame(labels, LABELS_SCHEMA)
    )
    labels_by_set = {
        s: [
            label
            for matched_predicates, label in agreements
            if set(s) <= matched_predicates
        ]
        for s in brute_force.subsets("abcd")
    }
    total_positives = sum(label for _, label in agreements)
    for min_precision_pct in (55, 70):
        qualifying_sets = [
            s
            for s, v in labels_by_set.items()
            if sum(v) >= 2 and 100 * sum(v) >= min_precision_pct * len(v)
        ]
        assert qualifying_sets
        assert rows(learn_link_keys(patterns_df, 2, min_precision_pct)) == to_multiset(
            (
                s,
                len(labels_by_set[s]),
                sum(labels_by_set[s]),
                sum(labels_by_set[s]) / total_positives,
            )
            for s in brute_force.minimal_sets(qualifying_sets)
        )


def test_labelled_pairs_use_latest_non_null_label(frame):
    labels = [
        (5, "a", "x", True),
        (6, "a", "x", False),
        (7, "a", "x", None),
        (8, "b", "y", None),
        (10, "b", "y", None),
    ]
    assert rows(prepare_labelled_pairs(frame(labels, LABELS_SCHEMA))) == to_multiset(
        [("a", "x", False, True), ("b", "y", None, False)]
    )


def test_evidence_assigns_similarity_level_to_each_common_property(frame):
    # The names and numbers are synthetic test data.
    source_record = {
        "id": '"7"',
        "phone": '"555/01-02"',
        "name": '"Ada Quill"',
        "town": "<t1>",
        "extra": '"x"',
    }
    partner_record = {
        "id": '"7"',
        "phone": '"555 01 02"',
        "name": '"ada quil"@en',
        "town": "<t2>",
    }
    pairs_df = frame(
        [("a", "b"), ("a", "unknown")], "subject string, partner_subject string"
    )
    graph_dfs = [
        frame([(subject, *fact) for fact in record.items()])
        for subject, record in (("a", source_record), ("b", partner_record))
    ]
    assert rows(with_evidence(pairs_df, *graph_dfs)) == to_multiset(
        [
            (
                "a",
                "b",
                ["prior", "id: same", "name: partly", "phone: alike", "town: differ"],
            ),
            ("a", "unknown", ["prior"]),
        ]
    )


def test_matcher_learns_from_training_labels_only(spark, frame, tmp_path):
    source_df = frame(
        [
            (f"a{n}", p, f'"{p} w{n % m} v{n % m}"')
            for n in range(61)
            for p, m in (("name", 61), ("kind", 2))
        ]
    )
    partner_df = source_df.selectExpr(
        "concat('b', substr(subject, 2)) AS subject",
        "predicate",
        "upper(object) AS object",
    )
    labels = [(n, f"a{n % 61}", f"b{(n + n // 61) % 61}", n < 61) for n in range(183)]
    flipped_labels = [(n, *pair, label != (n % 5 == 0)) for n, *pair, label in labels]

    scores_df = run_matcher(
        source_df, partner_df, frame(labels, LABELS_SCHEMA), f"{tmp_path}/honest"
    )
    assert scores_df.filter("held_out").count() == 37
    assert scores_df.filter("predicted != label OR score NOT BETWEEN 0 AND 1").isEmpty()
    weights = dict(StoredTable(spark, f"{tmp_path}/honest/model").read().collect())
    assert weights["name: alike"] > 0 > weights["name: differ"]
    flipped_scores_df = run_matcher(
        source_df,
        partner_df,
        frame(flipped_labels, LABELS_SCHEMA),
        f"{tmp_path}/flipped",
    )
    assert rows(flipped_scores_df, "subject", "partner_subject", "score") == rows(
        scores_df, "subject", "partner_subject", "score"
    )


def test_matcher_without_training_labels_returns_neutral_score(frame, tmp_path):
    scores_df = run_matcher(
        frame(SOURCE_GRAPH),
        frame(PARTNER_GRAPH),
        frame([(1, "s1", "s1", None)], LABELS_SCHEMA),
        str(tmp_path),
    )
    assert rows(scores_df, "score") == to_multiset([[0.5]])
