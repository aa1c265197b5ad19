"""Tests for near-duplicate document clustering."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from keyloom.llm import near_duplicates, queries
from keyloom.llm.statistics import binomial_lower_bound
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    prose,
    words,
)

COLUMNS = ("n_shingles", "component_id", "kept")


def brute_force(texts):
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = [word.encode().lower() for word in words(text)]
        shingle_sets[doc_id] = {
            hash(tuple(tokens[start : start + 5]))
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right)):
            overlap = len(left & right)
            if (
                100 * overlap >= 75 * (len(left) + len(right) - overlap)
                and components[left_id] != components[right_id]
            ):
                min_label, max_label = sorted(
                    (components[left_id], components[right_id])
                )
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return {
        doc_id: (len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in components.items()
    }


def assign_random_ids(texts):
    return dict(
        zip(random.Random(0).sample(range(-5000, 5000), len(texts)), texts, strict=True)
    )


@pytest.mark.parametrize("block_shingles", [600_000, 5000])
def test_matches_brute_force_on_chains_borderline_clusters_and_edge_cases(
    documents, monkeypatch, block_shingles
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    tokens = prose(1, 1000).split()
    chain = [" ".join(tokens[start : start + 100]) for start in range(0, 400, 10)]
    borderline = [
        replace_random_words(prose(2, 100), seed, 1 + seed % 4) for seed in range(80)
    ]
    boilerplate = [
        f"{prose(3, 80)} {prose(100 + seed, 5 + seed)}" for seed in range(40)
    ]
    at_threshold = [prose(4, 10), prose(4, 12), prose(5, 78), prose(5, 103)]
    case_variants = [
        "Äpfel UND Birnen",
        "Äpfel und  birnen",
        "äpfel und birnen",
        "a a a a a",
        "a a a a",
    ]
    long_texts = [prose(6, 60_000), replace_random_words(prose(6, 60_000), 0, 500)]
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *chain,
            *borderline,
            *boilerplate,
            *at_threshold,
            *case_variants,
            *long_texts,
        ]
    )
    assert collect_by_id(
        near_duplicates.near_duplicate_groups(documents(texts)), *COLUMNS
    ) == brute_force(texts)


@pytest.fixture
def shipped(monkeypatch):
    """Record the document count of each joined tile, using blocks of about 25 documents."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 30_000)
    tile_sizes = []
    original_merge = near_duplicates._merge_groups

    def record_tile_sizes(tiles_df, config):
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("tile").count().collect()
        )
        return original_merge(tiles_df, config)

    monkeypatch.setattr(near_duplicates, "_merge_groups", record_tile_sizes)
    return tile_sizes


def test_shared_header_joins_only_tiles_with_true_duplicates(documents, shipped):
    texts = [
        f"{prose(size, size)} {prose(seed + 0.5, 200 - size)}"
        for size in (130, 168)
        for seed in range(1500)
    ]
    texts += [replace_random_words(text, 0, 3) for text in texts[:10]]
    components = collect_by_id(
        near_duplicates.near_duplicate_groups(documents(texts)), "component_id"
    )
    assert components == {doc_id: doc_id % 3000 for doc_id in range(len(texts))}
    assert sum(shipped) <= 2 * len(texts) + 20


def test_large_near_duplicate_cluster_is_merged_with_linear_work(documents, shipped):
    texts = [replace_random_words(prose(1, 200), seed, 1) for seed in range(2000)] + [
        prose(2, 50)
    ] * 1000
    components = collect_by_id(
        near_duplicates.near_duplicate_groups(documents(texts)), "component_id"
    )
    assert components == {
        doc_id: 0 if doc_id < 2000 else 2000 for doc_id in range(3000)
    }
    assert sum(shipped) <= 2 * 2000
    assert max(shipped) < 100


def test_signature_collisions_at_threshold_follow_binomial_distribution():
    config = near_duplicates._SearchConfig(1, None, 128, 0)
    pairs = [[f"p{pair}w{word}" for word in range(40)] for pair in range(1000)]
    texts = [" ".join(part) for pair in pairs for part in (pair[:35], pair[5:])]
    (signature_batch,) = near_duplicates._compute_signatures(
        [pa.record_batch({"doc_id": [0] * len(texts), "text": texts})], config
    )
    signatures = np.array(signature_batch["signature"].to_pylist())
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.75, abs=0.6)
    assert collisions.var() == pytest.approx(128 * 0.75 * 0.25, rel=0.15)
    assert collisions.min() > binomial_lower_bound(
        128, 0.75, near_duplicates.MAX_FALSE_NEGATIVE_RATE
    )


def test_query_matches_brute_force(spark, tables_folder, stored_texts):
    assert collect_by_id(
        queries.near_duplicate_documents(spark, tables_folder), *COLUMNS
    ) == brute_force(stored_texts)


def test_rejects_signature_too_short_for_threshold(documents):
    with pytest.raises(ValueError, match="too few"):
        near_duplicates.near_duplicate_groups(
            documents([]), min_similarity=0.2, coordinates=8
        )
