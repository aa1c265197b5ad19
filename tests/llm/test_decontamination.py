"""Tests for detecting benchmark contamination in documents."""

import random
from fractions import Fraction

import pytest
import regex

from keyloom.llm import decontamination, queries
from tests.helpers import to_multiset, rows
from tests.llm.samples import EDGE_CASE_TEXTS, replace_random_words, prose

ITEMS_SCHEMA = "item_id long, text string"
COLUMNS = ("doc_id", "item_id", "shared_shingles", "item_shingles")


def words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def shingles(text):
    tokens = words(text)
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def phrases(text):
    tokens = words(text)
    return {
        tuple(tokens[start : start + width])
        for width in range(1, 6)
        for start in range(len(tokens) - width + 1)
    }


def brute_force(texts, items, threshold="0.75"):
    items = [(item_id, shingles(text)) for item_id, text in set(items)]
    return to_multiset(
        (doc_id, item_id, len(item_shingles & doc_ngrams), len(item_shingles))
        for doc_id, doc_ngrams in zip(texts, map(phrases, texts.values()), strict=True)
        for item_id, item_shingles in items
        if item_shingles
        and len(item_shingles & doc_ngrams) >= Fraction(threshold) * len(item_shingles)
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.75", "1"])
def test_matches_brute_force_for_items_of_all_sizes(documents, frame, threshold):
    rng = random.Random(0)
    passages = [
        prose(length, length) for length in (3, 5, 6, 8, 12, 14, 24, 40, 90, 400, 2000)
    ]
    items = [
        *enumerate(passages),
        *enumerate(EDGE_CASE_TEXTS),
        (None, passages[6]),
        (99, passages[7]),
        (99, passages[7]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *passages,
        f"{prose(0.1, 100_000)} {passages[4]} {prose(0.2, 100_000)}",
    ]
    for seed in range(200):
        tokens = rng.choice(passages).split()
        excerpt = " ".join(
            tokens[
                : rng.choice(
                    [len(tokens), 4 + (len(tokens) - 4) * 3 // 4, len(tokens) // 2]
                )
            ]
        )
        texts.append(
            f"{prose(-seed - 0.5, rng.randrange(60))} {replace_random_words(excerpt, seed, rng.randrange(2))} {excerpt[:40]}"
        )
    texts = dict(enumerate(texts))
    matches = decontamination.find_contamination(
        documents(texts), frame(items, ITEMS_SCHEMA), min_containment=float(threshold)
    )
    assert rows(matches, *COLUMNS) == brute_force(texts, items, threshold)


def test_matching_ignores_case_punctuation_and_line_breaks(documents, frame):
    item = "Which river flows through the old town of Überstadt?"
    texts = [
        'Quiz: "WHICH river flows,\nthrough the old town of überstadt"!',
        "Which river flows through Paris?",
    ]
    matches = decontamination.find_contamination(
        documents(texts), frame([(7, item)], ITEMS_SCHEMA)
    )
    assert rows(matches, "doc_id", "item_id", "containment") == to_multiset(
        [(0, 7, 1.0)]
    )


def test_items_shorter_than_a_shingle_are_found_inside_documents(documents, frame):
    items = [
        "Zugspitze",
        "blue whale",
        "capital of Peru",
        "who painted the ceiling",
        "which river flows through Rome",
    ]
    texts = [f"{prose(1, 20)} {item.upper()}? {prose(2, 20)}" for item in items]
    texts += [
        "A blue whale",
        "Blue whale",
        "The whale is blue, and the capital of Chile is not in Peru.",
        "capital of",
    ]
    matches = decontamination.find_contamination(
        documents(texts), frame(list(enumerate(items)), ITEMS_SCHEMA)
    )
    expected_pairs = [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 1), (6, 1)]
    assert rows(matches, *COLUMNS) == to_multiset(
        (*pair, 1, 1) for pair in expected_pairs
    )


def test_empty_benchmark_returns_no_matches(documents, frame):
    assert decontamination.find_contamination(
        documents([prose(0, 30)]), frame([], ITEMS_SCHEMA)
    ).isEmpty()


def test_sketch_size_is_capped_for_large_items():
    sizes = [
        decontamination.compute_sketch_params(2**partition - 1, 0.75)[0]
        for partition in range(1, 30)
    ]
    assert sizes == sorted(sizes)
    assert sizes[0] == 2 and set(sizes[10:]) == {decontamination.LARGE_SKETCH_SIZE}


def test_shared_prefix_does_not_cause_join_explosion(documents, frame, written_rows):
    prefixes = [prose("question", 11), prose("instructions", 600)]
    items = [
        (item_id, f"{prefixes[0]} {prose(item_id, 4 + item_id % 30)}")
        for item_id in range(1000)
    ]
    items += [
        (item_id, f"{prefixes[1]} {prose(item_id, 400)}")
        for item_id in range(1000, 1020)
    ]
    texts = {
        seed: f"{prose(seed + 0.1, 30)} {prefixes[seed % 50 == 0]} {prose(seed + 0.2, 30)}"
        for seed in range(1000)
    }
    texts |= {
        1000 + item_id: f"{prose(item_id + 0.3, 30)} {text}"
        for item_id, text in items[::101]
    }
    with written_rows() as row_counts:
        matches = decontamination.find_contamination(
            documents(texts), frame(items, ITEMS_SCHEMA)
        )
    assert (
        rows(matches, *COLUMNS) == brute_force(texts, items) and matches.count() == 11
    )
    assert max(row_counts) <= sum(len(shingles(text)) for _, text in items)


def test_query_matches_brute_force(spark, tables_folder, stored_texts, duck):
    expected = brute_force(
        stored_texts, duck.sql("SELECT item_id, text FROM benchmark").fetchall()
    )
    assert (
        expected
        and rows(queries.contaminated_documents(spark, tables_folder), *COLUMNS)
        == expected
    )
