"""Tests for writing flat token files and indexing their documents by separator token."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyloom.llm import queries, token_files
from keyloom.llm.tokens import get_default_tokenizer_path
from tests.helpers import to_multiset, rows
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, prose


def index(file_name, tokens, separator):
    entries, start = [], 0
    for position, token in enumerate(tokens):
        if token == separator:
            entries.append((file_name, len(entries), start, position - start, True))
            start = position + 1
    return entries + [(file_name, len(entries), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("token_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 16), (2, 1 << 22)]
)
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, monkeypatch, token_bytes, block_tokens
):
    monkeypatch.setattr(token_files, "STITCHED_BLOCKS", 3)
    rng, separator = random.Random(0), 0x0102
    files = {
        "mixed": [
            token
            for _ in range(80)
            for token in [9] * rng.choice([0, 1, 6, 7, 15, 100]) + [separator]
        ],
        "open": [separator, 5, 5, separator, 5, 5, 5],
        "one": [5] * 64,
        "separators": [separator] * 14,
        "misaligned": [0x0200, 0x0001, separator],
        "empty": [],
    }
    for name, tokens in files.items():
        np.array(tokens, f"<u{token_bytes}").tofile(tmp_path / name)
    counts_df = token_files.count_tokens(
        spark,
        str(tmp_path),
        separator=separator,
        token_bytes=token_bytes,
        block_tokens=block_tokens,
    )
    actual_df = counts_df.selectExpr(
        "substring_index(file, '/', -1)", "doc_index", "start", "n_tokens", "terminated"
    )
    assert rows(actual_df) == to_multiset(
        row for name, tokens in files.items() for row in index(name, tokens, separator)
    )


def test_count_tokens_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut").write_bytes(b"\1\0\1")
    with pytest.raises(Exception, match="whole number of 2-byte tokens"):
        token_files.count_tokens(spark, str(tmp_path), separator=0)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_index(spark, documents, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    separator = tokenizer.token_to_id("<|endoftext|>")
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        prose(0, 30_000),
        *(prose(seed, seed) for seed in range(40)),
    ]
    doc_order_df = token_files.write_token_files(
        documents(texts), str(tmp_path), separator=separator, tokenizer=path
    )
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "_lost-part-000000.tokens").write_bytes(b"\1")

    counts_df = token_files.count_tokens(
        spark, str(tmp_path), separator=separator, block_tokens=1000
    )
    locations = collect_by_id(
        counts_df.join(doc_order_df, ["file", "doc_index"], "full"),
        "file",
        "start",
        "n_tokens",
    )
    actual = {
        doc_id: np.fromfile(
            tmp_path / file.rsplit("/", 1)[1], "<u2", count, offset=2 * start
        ).tolist()
        for doc_id, (file, start, count) in locations.items()
    }
    assert actual == dict(
        enumerate(
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        )
    )


def test_write_rejects_separator_that_occurs_in_encoded_text(documents, tmp_path):
    with pytest.raises(Exception, match="cannot separate"):
        token_files.write_token_files(documents(["#~"]), str(tmp_path), separator=2)


def test_query_counts_tokens_per_stored_document(spark, tmp_path, stored_texts):
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    encoded = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in stored_texts.values()
    ]
    (tmp_path / "tokens").mkdir()
    np.concatenate([[*ids, queries.END_OF_TEXT_ID] for ids in encoded]).astype(
        "<u2"
    ).tofile(tmp_path / "tokens/all.bin")
    counts = queries.token_counts(spark, str(tmp_path)).orderBy("doc_index").collect()
    assert [row.n_tokens for row in counts] == list(map(len, encoded))
