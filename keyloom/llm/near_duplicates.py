"""Group near-duplicate documents using an inverted index over MinHash signatures.

Each document is indexed by every (coordinate, value) pair of its signature. Similar documents share at
least ``min_matches`` posting lists, so they must also share a list in their *prefixes*, which exclude
each document's ``min_matches - 1`` longest lists. Candidates are generated from the prefix lists only,
filtered by their match count over all lists, and then verified against their shingle sets.

Posting lists are never exploded into document pairs. Documents that share lists are partitioned into
*blocks* of bounded size. Each task processes a *tile* (a pair of blocks) and emits only the group merges.
The first pass joins adjacent blocks, which merges a large cluster of near-duplicates in linear time.
The second pass joins the remaining block pairs that still contain different groups, pruned by an exact
bound: linked documents must share one of their rarest shingles. Boilerplate alone therefore creates no tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.arrays import (
    EncodedWords,
    lengths_to_offsets,
    pack_binary,
    split_batches,
    concat_ranges,
    find_run_starts,
    mix64,
    unpack_binary,
    window_hashes,
)
from keyloom.llm.corpus import prepare_documents, get_shuffle_partitions
from keyloom.llm.joins import join_texts
from keyloom.llm.statistics import binomial_lower_bound
from keyloom.operators.components import connected_components
from keyloom.operators.grouping import salted_join
from keyloom.scratch import (
    materialize_lookup_table,
    materialize,
    release,
    stores_result,
)

# Probability that a pair exactly at the similarity threshold has too few collisions. Drops quickly above the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-7
# Target block size and fixed per-document overhead, both measured in shingles.
BLOCK_SHINGLES = 600_000
DOCUMENT_SHINGLES = 1000
# Shingles processed per chunk when computing a signature, regardless of text length.
SIGNATURE_CHUNK_SIZE = 2048
# Bytes of text shingled per batch. The hashes use many times more memory than the text.
SHINGLE_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class _SearchConfig:
    shingle_words: int
    similarity: Fraction
    coordinates: int
    min_matches: int


@stores_result
def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.75,
    coordinates: int = 128,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``min_similarity``.

    Text is split on ASCII whitespace and A-Z is lowercased. Shingles are compared by their 64-bit
    hashes. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (true for the document with that id).

    A text with fewer than ``shingle_words`` words produces one shingle. A null or blank text produces
    none and matches no other document. See ``corpus`` for how other edge cases are handled.
    """
    if not 0 < min_similarity <= 1 or shingle_words < 1:
        raise ValueError("min_similarity must be in (0, 1] and shingle_words positive")
    min_matches = binomial_lower_bound(
        coordinates, min_similarity, MAX_FALSE_NEGATIVE_RATE
    )
    if min_matches < 1:
        raise ValueError(
            f"{coordinates} coordinates are too few for a similarity of {min_similarity}"
        )
    search = _SearchConfig(
        shingle_words,
        Fraction(min_similarity).limit_denominator(),
        coordinates,
        min_matches,
    )

    documents = prepare_documents(documents)
    schema = "doc_id long, n_shingles long, digest binary, signature array<long>"
    signatures = materialize(
        documents.mapInArrow(partial(_compute_signatures, search=search), schema)
    )
    initial_labels = materialize(_label_identical_sets(signatures))
    exact_duplicates = materialize_lookup_table(
        initial_labels.filter("doc_id != label").select("doc_id")
    )
    prefixes = materialize(
        _build_prefixes(
            signatures.join(exact_duplicates, "doc_id", "left_anti"), min_matches
        )
    )
    release(signatures)

    members = materialize(_assign_blocks(documents, prefixes, search)).withColumn(
        "label", F.col("doc_id")
    )
    adjacent_merges = _merge_groups(_build_adjacent_tiles(members), search)
    remaining_merges = _merge_groups(
        _build_unresolved_tiles(_relabel(members, adjacent_merges), search.similarity),
        search,
    )
    return _relabel(
        _relabel(initial_labels, adjacent_merges), remaining_merges
    ).selectExpr(
        "doc_id", "n_shingles", "label AS component_id", "doc_id = label AS kept"
    )


def _label_identical_sets(signed: DataFrame) -> DataFrame:
    """Set ``label`` to the smallest id with an identical shingle set, which serves as the representative."""
    duplicate_digests = (
        signed.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return signed.join(
        materialize_lookup_table(duplicate_digests), "digest", "left"
    ).selectExpr("doc_id", "n_shingles", "coalesce(first, doc_id) AS label")


def _build_prefixes(signed: DataFrame, min_matches: int) -> DataFrame:
    """Return each document's shared posting ``lists``, shortest first, and their ``prefix``.

    Documents in fewer than ``min_matches`` shared lists cannot match and are dropped.
    """
    postings = signed.select("doc_id", F.explode("signature").alias("list"))
    shared_lists = materialize_lookup_table(
        postings.groupBy("list").agg(F.count("*").alias("length")).filter("length > 1")
    )
    return (
        postings.join(shared_lists, "list")
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_list(struct(length, list))).list AS lists"))
        .filter(F.size("lists") >= min_matches)
        .withColumn("prefix", F.slice("lists", 1, F.size("lists") - min_matches + 1))
    )


def _assign_blocks(
    documents: DataFrame, prefixes: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Return the documents that share a prefix list with another, with their ``shingles`` and ``block``.

    Documents are blocked by ``anchor``, the smallest id in any of their prefix lists.
    Oversized anchors are hash-partitioned into several ``parts``.
    """
    postings = prefixes.select("doc_id", F.explode("prefix").alias("list"))
    list_stats = postings.groupBy("list").agg(
        F.min("doc_id").alias("head"), F.count("*").alias("length")
    )
    anchors = materialize(
        postings.join(materialize_lookup_table(list_stats.filter("length > 1")), "list")
        .groupBy("doc_id")
        .agg(F.min("head").alias("anchor"))
    )
    shingle_sets = materialize(
        join_texts(documents, anchors, "doc_id", "inner").mapInArrow(
            partial(_add_shingles, width=search.shingle_words),
            "doc_id long, anchor long, shingles binary",
        )
    )
    weight = F.length("shingles") / 8 + DOCUMENT_SHINGLES
    part_counts = shingle_sets.groupBy("anchor").agg(
        F.least(F.ceil(F.sum(weight) / BLOCK_SHINGLES), F.count("*")).alias("parts")
    )
    return (
        shingle_sets.join(materialize_lookup_table(part_counts), "anchor")
        .join(prefixes, "doc_id")
        .withColumn("block", _block_key(F.pmod(F.xxhash64("doc_id"), "parts")))
    )


def _block_key(part: Column) -> Column:
    return F.struct("anchor", part.alias("part"))


def _build_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Build a ``tile`` for each pair of consecutive blocks in an anchor. A lone block gets its own tile."""
    first_tile = F.expr("greatest(block.part - 1, 0)")
    last_tile = F.expr("least(block.part, greatest(parts - 2, 0))")
    return members.withColumn(
        "link", F.explode(F.sequence(first_tile, last_tile))
    ).withColumn("tile", _block_key(F.col("link")))


def _build_unresolved_tiles(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Build a ``tile`` for each pair of non-adjacent blocks that may contain a match between different groups.

    A *cell* is the set of documents in one block that contain a given rare shingle. Joining two cells that contain
    only the shingle's dominant group cannot merge anything, so only the other cells probe for matches.
    """
    postings = _index_rare_shingles(_find_unresolved_members(members), similarity)
    cells = materialize(
        postings.groupBy("shingle", "block").agg(
            F.expr("if(min(label) = max(label), min(label), NULL) AS label"),
            F.min("size").alias("size"),
            F.max("room").alias("room"),
        )
    )
    dominant_labels = materialize_lookup_table(
        cells.groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(F.expr("max(if(label IS NULL, NULL, struct(count, label))).label AS main"))
    )
    probe_cells = cells.join(dominant_labels, "shingle").filter(
        "(label = main) IS NOT TRUE"
    )
    probe_cells = probe_cells.selectExpr(
        "shingle", "struct(block, label, size, room) AS other"
    )
    candidate_tiles = (
        salted_join(cells, probe_cells, ["shingle"], member="block")
        .filter(
            "(label = other.label) IS NOT TRUE AND size <= other.room AND other.size <= room"
        )
        .filter(
            "block.anchor != other.block.anchor OR abs(block.part - other.block.part) > 1"
        )
        .selectExpr("shingle", "sort_array(array(block, other.block)) AS tile")
        .distinct()
        .withColumn("block", F.explode("tile"))
    )
    tile_assignments = (
        postings.join(candidate_tiles.hint("merge"), ["shingle", "block"])
        .select("doc_id", "tile")
        .distinct()
    )
    return members.join(materialize(tile_assignments).hint("merge"), "doc_id")


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of prefix lists that span multiple blocks and still contain multiple groups."""
    postings = members.select(
        "doc_id",
        F.xxhash64("block").alias("block"),
        "label",
        F.explode("prefix").alias("list"),
    )
    is_unresolved = F.expr(
        "min(label) < max(label) AND min(block) < max(block) AS is_open"
    )
    unresolved_lists = materialize_lookup_table(
        postings.groupBy("list").agg(is_unresolved).filter("is_open")
    )
    return join_texts(
        members,
        postings.join(unresolved_lists, "list").select("doc_id").distinct(),
        "doc_id",
        "left_semi",
    )


@stores_result
def _index_rare_shingles(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Index each member by every ``shingle`` that could be the rarest one it shares with a matching document.

    The overlap is then limited to that shingle and the more frequent ones, which gives an upper bound (``room``)
    on the other document's ``size``. This is the positional filter of Xiao, Wang, Lin and Yu (2008).
    """
    schema = "shingles array<long>, doc_id long, label long, block struct<anchor: long, part: long>"
    members = materialize(
        members.select("shingles", "doc_id", "label", "block").mapInArrow(
            _unpack_shingles, schema
        )
    )
    doc_shingles = members.select(
        "doc_id", "label", F.explode("shingles").alias("shingle")
    )
    # A shingle that occurs in only one group cannot link two groups.
    frequencies = materialize_lookup_table(
        doc_shingles.groupBy("shingle")
        .agg(F.expr("if(min(label) < max(label), count(*), NULL) AS holders"))
        .filter("holders IS NOT NULL")
    )
    numerator, denominator = similarity.as_integer_ratio()
    postings = materialize(
        doc_shingles.join(frequencies, "shingle")
        .groupBy("doc_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(holders, shingle))).shingle AS shared"
            )
        )
        .join(
            members.selectExpr(
                "doc_id", "block", "label", "bigint(size(shingles)) AS size"
            ).hint("merge"),
            "doc_id",
        )
        .withColumn("n_shared", F.size("shared"))
        .select(
            "doc_id",
            "block",
            "label",
            "size",
            "n_shared",
            F.posexplode("shared").alias("rarer", "shingle"),
        )
        .withColumn(
            "room",
            F.expr(
                f"(n_shared - rarer) * {numerator + denominator}L DIV {numerator} - size"
            ),
        )
        .filter(f"{denominator} * room >= {numerator} * size")
        .drop("n_shared", "rarer")
    )
    size_bounds = postings.groupBy("shingle").agg(
        F.min("size").alias("smallest"), F.max("room").alias("most_room")
    )
    filtered_postings = postings.join(
        materialize_lookup_table(size_bounds), "shingle"
    ).filter("smallest <= room AND size <= most_room")
    return filtered_postings.select(*postings.columns)


def _merge_groups(tiles: DataFrame, search: _SearchConfig) -> DataFrame:
    """Cluster every tile and map each merged ``label`` to the ``smallest`` label in its connected component."""

    def cluster(tile: pa.Table) -> pa.Table:
        return _cluster_tile(tile, search)

    # Use a fixed partition count because tiles are small in bytes but expensive to process.
    edges = materialize(
        tiles.select(
            F.to_json("tile").alias("tile"),
            "label",
            "lists",
            F.size("prefix").alias("prefix"),
            "shingles",
        )
        .repartition(get_shuffle_partitions(tiles), "tile")
        .groupBy("tile")
        .applyInArrow(cluster, "label long, root long")
    )
    min_roots = materialize(edges.groupBy("label").agg(F.min("root").alias("vertex")))
    root_edges = (
        edges.join(min_roots, "label")
        .filter("root != vertex")
        .selectExpr("root AS src", "vertex AS dst")
    )
    return materialize_lookup_table(
        min_roots.join(
            materialize_lookup_table(connected_components(root_edges)), "vertex", "left"
        )
        .selectExpr("label", "coalesce(component, vertex) AS smallest")
        .filter("smallest < label")
    )


def _relabel(df: DataFrame, label_mapping: DataFrame) -> DataFrame:
    return (
        df.join(label_mapping, "label", "left")
        .withColumn("label", F.coalesce("smallest", "label"))
        .drop("smallest")
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text. Texts shorter than ``width`` words are zero-padded."""
    words = EncodedWords(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = words.hashes()
    hashes = window_hashes(padded, width)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    sorted_shingles = (
        np.sort(hashes[start : start + count])
        for start, count in zip(offsets[:-1], shingle_counts, strict=True)
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], search: _SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each text's MinHash signature. Each entry hashes a (coordinate, value) pair into a posting list key."""
    seeds = mix64(np.arange(search.coordinates, dtype=np.uint64))
    multipliers = seeds.astype(np.uint32)[:, None] | np.uint32(1)
    for batch in split_batches(batches, "text", SHINGLE_BATCH_BYTES):
        shingle_sets = _compute_shingle_sets(batch["text"], search.shingle_words)
        signatures = [
            (
                _select_minhash_shingles(shingles, multipliers) ^ seeds
                if len(shingles)
                else shingles
            )
            for shingles in shingle_sets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": [signature.view(np.int64) for signature in signatures],
            }
        )


def _select_minhash_shingles(
    shingles: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the shingle with the minimum permuted hash for each coordinate."""
    coordinates = np.arange(len(multipliers))
    min_shingles = None
    for start in range(0, len(shingles), SIGNATURE_CHUNK_SIZE):
        chunk = shingles[start : start + SIGNATURE_CHUNK_SIZE]
        best = chunk[(multipliers * chunk.astype(np.uint32)).argmin(axis=1)]
        if min_shingles is not None:
            candidates = np.stack([min_shingles, best], axis=1)
            best = candidates[
                coordinates, (multipliers * candidates.astype(np.uint32)).argmin(axis=1)
            ]
        min_shingles = best
    return min_shingles


def _add_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", SHINGLE_BATCH_BYTES):
        shingle_sets = _compute_shingle_sets(batch["text"], width)
        shingles = pack_binary(
            np.concatenate(shingle_sets),
            lengths_to_offsets([len(shingle_set) for shingle_set in shingle_sets]),
        )
        yield batch.select(["doc_id", "anchor"]).append_column("shingles", shingles)


def _unpack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "shingles"):
        shingles, offsets = unpack_binary(batch["shingles"], np.int64)
        yield batch.set_column(
            0, "shingles", pa.ListArray.from_arrays(offsets.astype(np.int32), shingles)
        )


class _DenseSets:
    """Dictionary-encoded integer sets that support vectorised one-to-many intersection counts."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray) -> None:
        encoded = pa.array(values).dictionary_encode()
        self.values = encoded.indices.to_numpy()
        self.bounds = bounds
        self.sizes = np.diff(bounds)
        self._marks = np.zeros(len(encoded.dictionary), bool)

    def overlaps(self, one: int, others: np.ndarray) -> np.ndarray:
        query_values = self.values[self.bounds[one] : self.bounds[one + 1]]
        sizes = self.sizes[others]
        self._marks[query_values] = True
        hits = self._marks[self.values[concat_ranges(self.bounds[others], sizes)]]
        self._marks[query_values] = False
        return np.add.reduceat(hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64)


def _cluster_tile(tile: pa.Table, search: _SearchConfig) -> pa.Table:
    """Cluster a tile's documents and map each ``label`` to its ``root``, the smallest label in its cluster."""
    labels = tile["label"].to_numpy()
    posting_lists = tile["lists"].combine_chunks()
    posting_lists = _DenseSets(
        posting_lists.flatten().to_numpy(),
        lengths_to_offsets(posting_lists.value_lengths().to_numpy()),
    )
    shingles = _DenseSets(*unpack_binary(tile["shingles"].combine_chunks(), np.int64))
    numerator, denominator = search.similarity.as_integer_ratio()
    roots, sizes = labels.copy(), shingles.sizes

    for doc_index, candidates in enumerate(
        _merge_prefix_lists(posting_lists, tile["prefix"].to_numpy())
    ):
        size = sizes[doc_index]
        candidates = candidates[roots[candidates] != roots[doc_index]]
        candidates = candidates[
            denominator * np.minimum(sizes[candidates], size)
            >= numerator * np.maximum(sizes[candidates], size)
        ]
        # One match merges a whole group, so verify the most likely candidates first, starting with a small batch.
        batch_size = 2
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            batch = batch[
                posting_lists.overlaps(doc_index, batch) >= search.min_matches
            ]
            overlaps = shingles.overlaps(doc_index, batch)
            matches = batch[
                denominator * overlaps >= numerator * (sizes[batch] + size - overlaps)
            ]
            if len(matches):
                is_merged = np.isin(roots, roots[[doc_index, *matches]])
                roots[is_merged] = roots[is_merged].min()
                candidates = candidates[~is_merged[candidates]]
    unique_indices = np.unique(labels, return_index=True)[1]
    return pa.table({"label": labels[unique_indices], "root": roots[unique_indices]})


def _merge_prefix_lists(
    posting_lists: _DenseSets, prefix_lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """For each document, yield the earlier documents in its prefix lists, by descending collision count."""
    postings = posting_lists.values[
        concat_ranges(posting_lists.bounds[:-1], prefix_lengths)
    ]
    order = np.argsort(postings, kind="stable")
    posting_docs = np.repeat(np.arange(len(prefix_lengths)), prefix_lengths)[order]
    list_starts = np.searchsorted(postings[order], postings)
    positions = np.argsort(order)
    offsets = lengths_to_offsets(prefix_lengths)
    for doc_index in range(len(prefix_lengths)):
        doc_slice = slice(offsets[doc_index], offsets[doc_index + 1])
        collision_counts = np.bincount(
            posting_docs[
                concat_ranges(
                    list_starts[doc_slice],
                    positions[doc_slice] - list_starts[doc_slice],
                )
            ]
        )
        candidates = np.flatnonzero(collision_counts)
        yield candidates[np.argsort(-collision_counts[candidates])]
