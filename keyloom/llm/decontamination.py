"""Detect benchmark contamination in documents using MinHash containment search.

Jaccard similarity cannot detect a short item in a long document, so the search is asymmetric. Each item
gets a bottom-k sketch of its shingle hashes, and a document that contains the item must match enough of
them. Items are partitioned by size, and each partition uses the sketch size its largest item requires. A
document's sketch holds all its hashes up to the maximum hash of any partition whose items could fit in it.
Candidate pairs are then verified against the actual shingles.

Common phrases, such as a shared question stem, must not pair every document with every item. Sketches are
therefore drawn from the half of an item's shingles shared by the fewest other items, and documents are joined
only on *probes*: the sketch hashes that are rarest in the corpus, one more than a document is allowed to miss.

Items shorter than a shingle get separate partitions, one per distinct word count, and documents are also
shingled at those widths.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.corpus import prepare_documents, index_range
from keyloom.llm.joins import join_texts, split_by_bitmap
from keyloom.llm.statistics import binomial_lower_bound
from keyloom.operators.grouping import salted_join
from keyloom.scratch import (
    broadcast_if_small,
    materialize_lookup_table,
    materialize,
    stores_result,
)

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Probability of missing a long item whose containment is exactly at the threshold. Short items are never missed.
MAX_FALSE_NEGATIVE_RATE = 1e-9
# Sketch size is capped at this value, or at its first multiple with a positive lower bound on hits.
LARGE_SKETCH_SIZE = 256
# Prevents floating-point error from rounding a product such as 0.7 * 10 up to the next integer.
ROUNDING_TOLERANCE = 1e-9


@stores_result
def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.75,
) -> DataFrame:
    """Match documents to benchmark items (``item_id``, ``text``) whose shingle containment meets the threshold.

    Returns ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their ratio
    ``containment``. Text is tokenized into lowercase runs of letters and digits, so matching ignores
    case, punctuation and spacing. The ``min_containment`` threshold is inclusive.

    An item with fewer than ``shingle_words`` words is a single shingle and matches any document containing those
    words consecutively. Null and empty texts match nothing. Every distinct benchmark row is an item, even if
    its ID is null or duplicated. See ``corpus`` for how other edge cases are handled.
    """
    if not 0 < min_containment <= 1 or shingle_words < 1:
        raise ValueError("min_containment must be in (0, 1] and shingle_words positive")
    documents = prepare_documents(documents)
    items = materialize(
        benchmark.selectExpr("item_id", "string(text) AS text")
        .filter("text IS NOT NULL")
        .distinct()
        .withColumn("item", F.unhex(F.md5("text")))
    )
    shingles = materialize(
        _explode_shingles(
            items.select("item", "text").distinct(), "item", shingle_words
        ).distinct()
    )
    sketches = materialize(_build_item_sketches(shingles, min_containment))
    widths = sorted(
        width for (width,) in sketches.select("width").distinct().collect()
    ) or [shingle_words]
    hits = materialize(
        reduce(
            DataFrame.union,
            (_find_sketch_hits(documents, sketches, width) for width in widths),
        ).distinct()
    )
    candidates = materialize(_find_candidate_pairs(hits, sketches))

    candidate_docs = join_texts(documents, candidates, "doc_id", "left_semi")
    doc_shingles = reduce(
        DataFrame.union,
        (_explode_shingles(candidate_docs, "doc_id", width) for width in widths),
    )
    filtered_doc_shingles, _ = split_by_bitmap(doc_shingles, shingles, "hash")
    verified = (
        candidates.join(broadcast_if_small(shingles), "item")
        .join(filtered_doc_shingles, ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", "item", "item_shingles", "needed")
        .agg(F.count("*").alias("shared_shingles"))
        .filter("shared_shingles >= needed")
    )
    return verified.join(
        materialize_lookup_table(items.select("item", "item_id")), "item"
    ).selectExpr(
        "doc_id",
        "item_id",
        "shared_shingles",
        "item_shingles",
        "shared_shingles / item_shingles AS containment",
    )


def compute_sketch_params(max_shingles: int, min_containment: float) -> tuple[int, int]:
    """Return the sketch size for items of up to ``max_shingles`` shingles and a lower bound on a full sketch's hits.

    A contained item can miss only a limited number of shingles, so most hashes match in a sketch over twice that
    size. A long item's sketch is a random sample of such a pool, so the bound is probabilistic: hits follow a
    binomial distribution.
    """
    hit_probability = min(min_containment, 0.5)
    max_sketch_size = LARGE_SKETCH_SIZE
    while not binomial_lower_bound(
        max_sketch_size, hit_probability, MAX_FALSE_NEGATIVE_RATE
    ):
        max_sketch_size += LARGE_SKETCH_SIZE
    sketch_size = min(
        2
        * (
            max_shingles - ceil(min_containment * max_shingles - ROUNDING_TOLERANCE) + 1
        ),
        max_sketch_size,
    )
    return sketch_size, binomial_lower_bound(
        sketch_size, hit_probability, MAX_FALSE_NEGATIVE_RATE
    )


def _explode_shingles(df: DataFrame, id_col: str, width: int) -> DataFrame:
    """Return one row per ``shingle``, with its ``hash``, its ``width`` and the text's shingle count (``places``)."""
    words = F.col("words")
    word_count = F.size("words")
    tokens = [F.get(words, F.col("start") + offset) for offset in range(width)]
    return (
        df.select(
            id_col,
            F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN), 0).alias(
                "words"
            ),
        )
        .withColumn(
            "places", F.greatest(word_count - width + 1, F.least(word_count, F.lit(1)))
        )
        .withColumn("width", F.least(word_count, F.lit(width)))
        .withColumn("start", F.explode(index_range(F.col("places"))))
        .select(
            id_col,
            "places",
            "width",
            F.xxhash64(*tokens).alias("hash"),
            F.concat_ws(" ", *tokens).alias("shingle"),
        )
    )


def _build_item_sketches(shingles: DataFrame, min_containment: float) -> DataFrame:
    """Return one row per ``item`` and sketch ``hash``. Partition p holds items with fewer than 2 ** p shingles."""
    sketch_sizes, hit_bounds = zip(
        *(
            compute_sketch_params(2**partition - 1, min_containment)
            for partition in range(32)
        ),
        strict=True,
    )
    sketch_size, hit_bound = (
        F.lit(list(values))[F.col("partition")] for values in (sketch_sizes, hit_bounds)
    )
    max_missing = F.col("item_shingles") - F.col("needed")
    rarest_hashes = F.slice(
        "hashes", 1, F.greatest(sketch_size, 2 * max_missing.cast("int") + 2)
    )
    hash_frequencies = materialize_lookup_table(
        shingles.groupBy("hash").agg(F.count("*").alias("items"))
    )
    return (
        shingles.join(hash_frequencies, "hash")
        .groupBy("item", "width")
        .agg(F.expr("sort_array(collect_list(struct(items, hash))).hash AS hashes"))
        .withColumn("item_shingles", F.size("hashes").cast("long"))
        .withColumn("partition", F.length(F.bin("item_shingles")))
        .withColumn(
            "needed",
            F.ceil(F.col("item_shingles") * min_containment - ROUNDING_TOLERANCE),
        )
        .withColumn("sketch", F.slice(F.sort_array(rarest_hashes), 1, sketch_size))
        .withColumn(
            "min_hits",
            F.greatest(
                F.size("sketch") - max_missing,
                F.when(F.size("sketch") == sketch_size, hit_bound),
            ),
        )
        .select(
            "item",
            "width",
            "item_shingles",
            "partition",
            "needed",
            "min_hits",
            F.explode("sketch").alias("hash"),
        )
    )


def _find_sketch_hits(
    documents: DataFrame, sketches: DataFrame, width: int
) -> DataFrame:
    """Return each document's shingle hashes of this ``width`` that occur in a sketch, plus a few false positives."""
    sketches = sketches.filter(F.col("width") == width)
    hash_threshold = F.lit(None).cast("long")
    partition_bounds = (
        sketches.groupBy("partition")
        .agg(F.max("hash"), F.min("needed"))
        .drop("partition")
    )
    for max_hash, min_shingles in sorted(partition_bounds.collect()):
        hash_threshold = F.when(F.col("places") >= min_shingles, max_hash).otherwise(
            hash_threshold
        )
    hashes = (
        _explode_shingles(documents, "doc_id", width)
        .filter(F.col("hash") <= hash_threshold)
        .select("doc_id", "hash")
    )
    return split_by_bitmap(hashes, sketches, "hash")[0]


def _find_candidate_pairs(hits: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return document-item pairs that match on a probe and share at least ``min_hits`` sketch hashes."""
    item_columns = ["item", "item_shingles", "needed", "min_hits"]
    # A hash that occurs in no document counts among the rarest and is a miss for every document.
    matched_sketches = materialize(
        sketches.join(
            materialize_lookup_table(
                hits.groupBy("hash").agg(F.count("*").alias("holders"))
            ),
            "hash",
        )
        .groupBy(*item_columns)
        .agg(F.expr("sort_array(collect_list(struct(holders, hash))).hash AS hashes"))
        .filter("size(hashes) >= min_hits")
    )
    probes = matched_sketches.selectExpr(
        "item", "explode(slice(hashes, 1, size(hashes) - int(min_hits) + 1)) AS hash"
    )
    probe_matches = materialize(
        salted_join(hits.hint("merge"), probes, ["hash"], "doc_id")
        .select("doc_id", "item")
        .distinct()
    )
    return (
        probe_matches.join(broadcast_if_small(matched_sketches), "item")
        .select("doc_id", *item_columns, F.explode("hashes").alias("hash"))
        .join(hits.hint("merge"), ["doc_id", "hash"], "left_semi")
        .groupBy("doc_id", *item_columns)
        .count()
        .filter("count >= min_hits")
        .drop("count", "min_hits")
    )
