"""Synthetic text samples and helpers for the corpus tests."""

import random
import re

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " Two\u00a0words  here\n",
    "naïve 😀 ΟΔΟΣ\x1c\ufeffİ\x00",
]
EDGE_CASE_TEXTS += ["a a a a a a a"]


def words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, num_words, vocabulary=5000):
    """Generate a text of random alphabetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bdfgkaeiou")
    return " ".join(
        "w" + str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Replace ``num_replacements`` randomly chosen words with new tokens."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def collect_by_id(df, *columns, key="doc_id"):
    """Collect the given columns into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.select(key, *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
