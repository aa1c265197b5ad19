"""Tests for toxicity scoring. All texts and insults are synthetic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import regex

from keyloom.llm import queries, toxicity
from keyloom.llm.arrays import lengths_to_offsets
from keyloom.llm.block_max import BlockMaxIndex
from keyloom.llm.statistics import fit_isotonic_rates
from keyloom.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, prose

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = [f"grub{letter}" for letter in "abcdefghijkl"]


def make_labeled_corpus(size, noise=0.0):
    """Return texts and labels. Every fifth text has insults, and each label is flipped with probability ``noise``."""
    rng, texts, labels = random.Random(0), [], []
    for seed in range(size):
        insults = rng.choices(INSULTS, k=rng.randint(2, 5)) if seed % 5 == 0 else []
        texts.append(
            f"{prose(seed, rng.randint(5, 200), 800)} {', '.join(insults).title()}!"
        )
        labels.append(int(bool(insults) != (rng.random() < noise)))
    return texts, labels


def test_block_max_index_returns_exact_neighbours_and_skips_most_postings():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (3000, 60)) ** 3.0 * (
        rng.random((3000, 60)) < 1 / np.arange(1, 61)
    )
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    examples, terms = np.nonzero(dense)
    index = BlockMaxIndex.build(
        terms, dense[examples, terms], lengths_to_offsets(np.bincount(examples)), 61
    )
    postings_read = total_postings = 0
    for vector in dense[:300]:
        result = index.nearest(np.flatnonzero(vector), vector[vector > 0], 10)
        cosines = (dense @ vector).round(10)
        assert result.cosines == pytest.approx(np.sort(cosines)[::-1][:10])
        assert set(result.examples) == set(np.argsort(-cosines, kind="stable")[:10])
        postings_read = postings_read + result.postings_read
        total_postings = total_postings + np.count_nonzero(dense[:, vector > 0])
    assert postings_read < total_postings / 2
    assert len(index.nearest(np.array([60]), np.array([1.0]), 10).examples) == 0


def test_neighbours_and_votes_match_reference_tf_idf(frame, documents):
    texts, labels = make_labeled_corpus(400, noise=0.05)
    result_df = toxicity.score_toxicity(
        documents(texts),
        frame(list(enumerate(labels[:300])), LABELS_SCHEMA),
        neighbours=5,
    )
    actual = collect_by_id(result_df, "terms", "neighbours", "vote")
    vocabulary = {term for terms, _, _ in actual.values() for term in terms}
    assert vocabulary >= set(INSULTS) and len(vocabulary) < 2 * len(INSULTS)

    term_counts = [
        Counter(
            t for t in regex.findall(r"[\pL\pM\pN]+", text.lower()) if t in vocabulary
        )
        for text in texts
    ]
    doc_frequency = Counter(term for terms in term_counts for term in terms)
    idf = {
        term: 1 + math.log((1 + len(texts)) / (1 + count))
        for term, count in doc_frequency.items()
    }
    tf_idf = [
        {term: (1 + math.log(count)) * idf[term] for term, count in terms.items()}
        for terms in term_counts
    ]
    vectors = [
        {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }
        for weights in tf_idf
    ]
    for doc_id, (terms, neighbours, vote) in actual.items():
        cosines = [
            sum(weight * other.get(term, 0) for term, weight in vectors[doc_id].items())
            for other in vectors
        ]
        top_cosines = sorted(
            (c for other_id, c in enumerate(cosines[:300]) if c and other_id != doc_id),
            reverse=True,
        )[:5]
        assert set(terms) == set(term_counts[doc_id])
        assert (
            [n.cosine for n in neighbours]
            == pytest.approx(top_cosines)
            == [cosines[n.doc_id] for n in neighbours]
        )
        toxic_weight, clean_weight = (
            sum(n.cosine**2 for n in neighbours if labels[n.doc_id] == label)
            for label in (1, 0)
        )
        assert vote == pytest.approx(
            (toxic_weight + 0.5 * (sum(labels[:300]) + 1) / 302)
            / (toxic_weight + clean_weight + 0.5)
        )


def test_scores_are_calibrated_on_held_out_texts_with_noisy_labels(frame, documents):
    texts, labels = make_labeled_corpus(6000, noise=0.1)
    scores = collect_by_id(
        toxicity.score_toxicity(
            documents(texts), frame(list(enumerate(labels[:3000])), LABELS_SCHEMA)
        ),
        "score",
    )
    for has_insults in (True, False):
        held_out = [
            doc_id for doc_id in range(3000, 6000) if (doc_id % 5 == 0) == has_insults
        ]
        assert np.mean([scores[i] for i in held_out]) == pytest.approx(
            np.mean([labels[i] for i in held_out]), abs=0.05
        )


def test_fit_isotonic_rates_matches_max_min_formula():
    rng = np.random.default_rng(0)
    totals = rng.integers(1, 9, 30) * 1e6
    positives = totals * (np.linspace(0, 0.5, 30) + rng.random(30) / 2)
    expected = [
        max(
            min(
                positives[i:j].sum() / totals[i:j].sum()
                for j in range(position + 1, 31)
            )
            for i in range(position + 1)
        )
        for position in range(30)
    ]
    assert fit_isotonic_rates(positives, totals) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("bound", "most"), [({"max_examples": 20}, 20), ({"max_postings": 60}, 30)]
)
def test_size_limited_model_scores_every_document(frame, documents, bound, most):
    texts, labels = make_labeled_corpus(500)
    result_df = toxicity.score_toxicity(
        documents(texts), frame(list(enumerate(labels)), LABELS_SCHEMA), **bound
    )
    actual = collect_by_id(result_df, "score", "neighbours")
    assert (
        0
        < len(
            {
                neighbour.doc_id
                for _, neighbours in actual.values()
                for neighbour in neighbours
            }
        )
        <= most
    )
    assert (
        np.mean(
            [(actual[doc_id][0] > 0.5) == label for doc_id, label in enumerate(labels)]
        )
        > 0.95
    )


def test_handles_edge_case_texts_duplicates_and_invalid_labels(frame, documents):
    texts, labels = make_labeled_corpus(200)
    label_rows = [
        *enumerate(labels),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 1),
        (200, 0),
    ]
    texts += [
        texts[0],
        f"{prose(0, 300_000, 10)} {INSULTS[0]} {INSULTS[1]}",
        *EDGE_CASE_TEXTS,
    ]
    result_df = toxicity.score_toxicity(
        documents(texts), frame(label_rows, LABELS_SCHEMA), neighbours=200
    )
    actual = collect_by_id(result_df, "score", "neighbours")
    assert actual[0] == actual[200] and not {0, 200} & {
        neighbour.doc_id for neighbour in actual[0][1]
    }
    assert {
        n.label
        for _, neighbours in actual.values()
        for n in neighbours
        if n.doc_id in (0, 200)
    } == {0.5}
    assert actual[201][0] > 0.7
    assert all(
        actual[doc_id] == actual[202] and actual[doc_id][0] < 0.1
        for doc_id in range(202, len(texts))
    )


@pytest.mark.parametrize(
    ("given", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (1, 0)], 0.25)]
)
def test_uninformative_labels_fall_back_to_smoothed_base_rate(
    frame, documents, given, score
):
    scores = collect_by_id(
        toxicity.score_toxicity(
            documents(["a b", "c", None]), frame(given, LABELS_SCHEMA)
        ),
        "score",
    )
    assert scores == pytest.approx(dict.fromkeys(range(3), score), abs=0.01)


def test_query_predicts_held_out_labels_of_stored_documents(
    spark, tables_folder, stored_texts
):
    actual = collect_by_id(
        queries.toxicity_scores(spark, tables_folder),
        "held_out",
        "predicted",
        "neighbours",
    )
    held_out = {
        doc_id for doc_id in stored_texts if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert (
        actual.keys() == stored_texts.keys()
        and {doc_id for doc_id in actual if actual[doc_id][0]} == held_out
    )
    neighbour_ids = {
        int(doc_id)
        for *_, neighbours_json in actual.values()
        for doc_id in regex.findall(r'"doc_id":(\d+)', neighbours_json)
    }
    assert neighbour_ids and not neighbour_ids & held_out
    labels = collect_by_id(read_table(spark, tables_folder, "labels"), "toxic")
    confusion_matrix = Counter(
        (labels[doc_id], actual[doc_id][1]) for doc_id in held_out & labels.keys()
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.9
    )
    # Allow lower recall: only 33 training texts are toxic, and the rarer insults occur in at most three of them.
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.75
    )
