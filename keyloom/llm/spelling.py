"""Group spelling variants under their canonical form.

Two words at edit distance 1 (*neighbours*) share the prefix before the edit and the suffix after it. The
vocabulary is therefore indexed into *posting lists*, keyed by length, a *range* of positions, and the text outside
that range. Each pair belongs to the one list whose range contains its first mismatch. Oversized lists are split by
bisecting their range, until none remain or the alphabet size bounds them. Spark sorts the lists, ``edit_scan``
scans them, and each task emits only the neighbour count and most frequent neighbour per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.arrays import find_group_offsets, rebatch_by_key
from keyloom.llm.corpus import prepare_documents, get_shuffle_partitions
from keyloom.llm.edit_scan import SortedStrings
from keyloom.scratch import (
    materialize_lookup_table,
    materialize,
    release,
    stores_result,
)

# Latin-1 letters, plus the multiplication and division signs that fall in the same range.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Posting lists with more words than this are bisected.
MAX_POSTING_LIST_SIZE = 20_000
# Number of query words searched per batch.
SEARCH_BATCH_SIZE = 2048


def extract_word_occurrences(
    documents: DataFrame, *, min_length: int = 1, letter: str = LETTER_PATTERN
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each maximal run of at least ``min_length`` letters, lowercasing A-Z.

    ``letter`` is a regex character class. Null or empty text yields no rows. See ``corpus`` for other edge cases.
    """
    tokens = F.regexp_extract_all("text", F.lit(f"{letter}{{{min_length},}}+"), 0)
    lowercased = F.when(
        F.col("run").rlike("[A-Z]"), F.translate("run", UPPER_CASE, UPPER_CASE.lower())
    )
    return (
        prepare_documents(documents)
        .select("doc_id", F.explode(tokens).alias("run"))
        .select("doc_id", lowercased.otherwise(F.col("run")).alias("word"))
    )


@stores_result
def group_variants(
    occurrences: DataFrame,
    *,
    min_length: int = 7,
    min_count: int = 2,
    dominance: float = 10,
) -> DataFrame:
    """Count occurrences of each ``word`` and map likely misspellings to a much more frequent spelling.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included. Neighbours differ
    by one inserted, deleted or substituted code point. Returns each ``word`` with its count ``n`` and neighbour
    count ``n_near``. ``form`` is its most frequent neighbour (ties broken by code-point order), provided that
    neighbour's count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the
    last word in the chain of ``form`` links and identifies the group.

    Null words and other columns are ignored. There is no maximum word length. Empty input gives an empty result.
    """
    if min_length < 1 or dominance <= 1:
        raise ValueError("min_length must be positive and dominance greater than 1")
    vocabulary = materialize(
        occurrences.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter((F.col("n") >= min_count) & (F.length("word") >= min_length))
    )
    # Use a fixed partition count because posting lists are small in bytes but expensive to scan.
    neighbours = (
        _build_posting_lists(vocabulary, min_length)
        .selectExpr(
            "list",
            "substring(word, start + 1, length(word) - shorter + stop - start) AS inside",
            "shorter",
            "stop > shorter AS is_last",
            "word",
            "n",
        )
        .repartition(get_shuffle_partitions(vocabulary), "list")
        .sortWithinPartitions("list", "inside")
        .mapInArrow(
            _scan_posting_lists, "word string, n_near long, form string, form_n long"
        )
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.expr("min(struct(-form_n AS rank, form, form_n)) AS best"),
        )
    )
    variants = materialize(
        vocabulary.join(neighbours.hint("merge"), "word", "left")
        .withColumn(
            "best",
            F.when(F.col("best.form_n") >= dominance * F.col("n"), F.col("best")),
        )
        .select(
            "word",
            "best.form",
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            "best.form_n",
        )
    )
    return variants.join(_resolve_roots(variants).hint("merge"), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _build_posting_lists(vocabulary: DataFrame, min_length: int) -> DataFrame:
    """Add each word to every ``list`` that may hold a neighbour, as both the shorter and the longer word of a pair."""
    entries = (
        vocabulary.selectExpr(
            "word", "n", "explode(array(length(word), length(word) - 1)) AS shorter"
        )
        .filter(F.col("shorter") >= min_length)
        .selectExpr("*", "0 AS start", "shorter + 1 AS stop")
    )
    completed = []
    while True:
        entries = _bisect_entries(entries)
        list_sizes = entries.filter("stop - start > 1").groupBy("list").count()
        oversized = materialize_lookup_table(
            list_sizes.filter(F.col("count") > MAX_POSTING_LIST_SIZE).select("list")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, entries)
        completed.append(entries.join(oversized, "list", "left_anti"))
        entries = materialize(entries.join(oversized, "list", "left_semi"))


def _bisect_entries(entries: DataFrame) -> DataFrame:
    """Split each entry into two, one for each half of its position range ``[start, stop)``."""
    halves = "array(struct(start, middle AS stop), struct(middle AS start, stop))"
    return (
        entries.withColumn("middle", F.expr("int((start + stop) DIV 2)"))
        .selectExpr("word", "n", "shorter", f"inline({halves})")
        .selectExpr(
            "*",
            "concat_ws(' ', shorter, start, stop, left(word, start), right(word, shorter - stop)) AS list",
        )
    )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Find each variant's ``root`` by pointer doubling. Counts increase along ``form`` links, ruling out cycles."""
    roots = materialize(
        variants.filter("form IS NOT NULL").selectExpr(
            "word", "form AS root", "true AS moved"
        )
    )
    while not roots.filter("moved").isEmpty():
        previous_roots = roots
        next_hops = roots.selectExpr("word AS root", "root AS further")
        roots = materialize(
            roots.join(next_hops.hint("merge"), "root", "left").selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
        release(previous_roots)
    return roots.drop("moved")


def _scan_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and top-ranked ``form`` for each entry that has neighbours in its posting list."""
    for entries in rebatch_by_key(batches, "list"):
        offsets = find_group_offsets(entries["list"])
        words = entries["word"]
        counts = entries["n"]
        strings = SortedStrings(entries["inside"], offsets)
        is_last = entries["is_last"].to_numpy(zero_copy_only=False)
        by_rank = pc.sort_indices(
            entries, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        ranks = np.argsort(by_rank)
        n_near = np.zeros(len(words), np.int64)
        best_rank = np.full(len(words), len(words))

        queries = np.flatnonzero(pc.equal(pc.utf8_length(words), entries["shorter"]))
        for start in range(0, len(queries), SEARCH_BATCH_SIZE):
            for query_idx, match_idx, is_append in strings.within_one_edit(
                queries[start : start + SEARCH_BATCH_SIZE]
            ):
                # A pair whose first mismatch is past this range belongs to a later list, unless this is the last.
                in_list = ~is_append | is_last[query_idx]
                # Longer words are not queried, so record those pairs in both directions.
                needs_reverse = in_list & (
                    strings.lengths[match_idx] > strings.lengths[query_idx]
                )
                for word_idx, neighbour_idx in (
                    (query_idx[in_list], match_idx[in_list]),
                    (match_idx[needs_reverse], query_idx[needs_reverse]),
                ):
                    np.add.at(n_near, word_idx, 1)
                    np.minimum.at(best_rank, word_idx, ranks[neighbour_idx])
        matched = np.flatnonzero(n_near)
        form_idx = by_rank[best_rank[matched]]
        yield pa.record_batch(
            {
                "word": words.take(matched),
                "n_near": n_near[matched],
                "form": words.take(form_idx),
                "form_n": counts.take(form_idx),
            }
        )
