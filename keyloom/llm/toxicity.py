"""Score documents for toxicity with a k-nearest-neighbours (kNN) classifier.

With the full vocabulary, similarity reflects topic rather than tone. Feature selection therefore keeps only terms
associated with toxic labels, as is standard for kNN (Yang and Pedersen, 1997). Terms are weighted by TF-IDF, with
document frequencies from the whole corpus. ``block_max`` finds each document's exact nearest training examples,
whose votes are weighted by similarity. Isotonic regression, fitted on the votes for the training examples,
calibrates each vote to a probability.

Near-duplicates with the same label count as one example. Otherwise a large cluster would make all its terms look toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.arrays import lengths_to_offsets, split_batches, concat_ranges
from keyloom.llm.block_max import BlockMaxIndex
from keyloom.llm.corpus import (
    prepare_documents,
    get_shuffle_partitions,
    exclude_documents,
)
from keyloom.llm.joins import join_texts
from keyloom.llm.near_duplicates import near_duplicate_groups
from keyloom.llm.statistics import fit_isotonic_rates
from keyloom.scratch import materialize, release, stores_result

TERM_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
# A term's likelihood ratio must exceed the example count raised to this power, as more examples yield more spurious terms.
EVIDENCE_POWER = 1.5
# Minimum effect size for a term, since even a weak association is significant given enough examples.
MIN_ODDS_RATIO = 4
# Weight of the prior (the overall toxic rate) in each vote, which limits the influence of a few distant neighbours.
PRIOR_WEIGHT = 0.5
# Votes are quantised to this many equal steps before fitting the calibration curve.
CALIBRATION_STEPS = 200

TERM_COUNT_SCHEMA = "doc_id long, digest long, terms array<int>, counts array<int>"
VOTE_SCHEMA = """doc_id long, vote double, terms array<string>,
    neighbours array<struct<doc_id: long, cosine: double, label: double>>"""


class _KnnModel(NamedTuple):
    """The ``vocabulary``, its ``idf`` weights, the search ``index`` and metadata for each indexed example."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: tuple
    digests: np.ndarray
    doc_ids: np.ndarray
    labels: np.ndarray


@stores_result
def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 15,
    max_terms: int = 50_000,
    max_examples: int = 100_000,
    max_postings: int = 2_000_000,
) -> DataFrame:
    """Return a toxicity probability ``score`` for each ``doc_id``, learned from ``labels`` (doc_id, toxic).

    Also returns the document's discriminative ``terms`` by descending weight, its ``neighbours`` with their
    ``doc_id``, ``cosine`` and ``label``, and their ``vote``, the toxic rate weighted by squared cosine similarity.
    The score depends only on the text. A text is never its own neighbour, so labelled texts are scored like unseen ones.

    The model is broadcast, and three parameters limit its size: it holds the ``max_terms`` most discriminative terms
    and a uniform sample of examples within ``max_examples`` and ``max_postings``. Feature selection and calibration
    use all examples. Every document is scored on its full text.

    Labels other than 0 and 1, or without a matching document, are ignored. A text with multiple labels or ids
    becomes one example with the mean label. A text with no discriminative terms, including null or empty text, has
    no neighbours, and its vote is the overall toxic rate. Without labels every score is 0.5. Ties between
    neighbours are broken by text hash. See ``corpus`` for other input edge cases.
    """
    if min(neighbours, max_terms, max_examples, max_postings) < 1:
        raise ValueError("neighbours and the bounds of the model must be positive")
    documents = prepare_documents(documents).withColumn("digest", F.xxhash64("text"))
    labelled = materialize(
        join_texts(
            documents.drop("digest"),
            _deduplicate_labelled_texts(documents, labels),
            "doc_id",
            "inner",
        )
    )
    examples = materialize(_select_examples(labelled))
    num_examples, num_toxic = examples.agg(
        F.count("*"), F.zeroifnull(F.sum("label"))
    ).first()
    near_duplicates = labelled.select("doc_id").join(
        examples.hint("merge"), "doc_id", "left_anti"
    )
    vocabulary = _select_discriminative_terms(
        exclude_documents(labelled, near_duplicates), num_examples, num_toxic, max_terms
    )
    release(labelled)
    term_counts = materialize(
        documents.mapInArrow(
            partial(_count_terms, vocabulary=vocabulary), TERM_COUNT_SCHEMA
        )
    )
    idf = _compute_idf(term_counts, len(vocabulary))

    sample = _sample_examples(
        term_counts.drop("digest").join(examples.hint("merge"), "doc_id"),
        max_examples,
        max_postings,
    )
    index = BlockMaxIndex.build(*_compute_tfidf_vectors(sample, idf), len(vocabulary))
    example_metadata = (
        sample[name].to_numpy() for name in ("digest", "doc_id", "label")
    )
    # Broadcast plain tuples, since executors without this package installed cannot unpickle its classes.
    model = documents.sparkSession.sparkContext.broadcast(
        (vocabulary, idf, tuple(index), *example_metadata)
    )
    # Set the partition count explicitly, because term counts are small but expensive to score.
    repartitioned = term_counts.repartition(
        get_shuffle_partitions(term_counts), "doc_id"
    )
    compute_votes = partial(
        _compute_knn_votes,
        shared=model,
        neighbours=neighbours,
        prior=(num_toxic + 1) / (num_examples + 2),
    )
    votes = materialize(repartitioned.mapInArrow(compute_votes, VOTE_SCHEMA))
    model.unpersist()
    score = _calibrate_votes(votes, examples) if num_examples else F.col("vote")
    return votes.select("doc_id", score.alias("score"), "vote", "terms", "neighbours")


def _deduplicate_labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate labelled texts by ``digest``, keeping the smallest ``doc_id`` and the mean ``label``."""
    parsed_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "try_cast(toxic AS double) AS label"
    )
    return (
        documents.select("doc_id", "digest")
        .join(
            parsed_labels.filter("label IN (0, 1)").distinct().hint("merge"), "doc_id"
        )
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.avg("label").alias("label"))
    )


def _select_examples(labelled: DataFrame) -> DataFrame:
    """Select the ``digest`` and ``doc_id`` of one representative text per near-duplicate group and ``label``."""
    return (
        labelled.drop("text")
        .join(near_duplicate_groups(labelled).hint("merge"), "doc_id")
        .groupBy("component_id", "label")
        .agg(
            F.min("digest").alias("digest"),
            F.min_by("doc_id", "digest").alias("doc_id"),
        )
        .drop("component_id")
    )


def _select_discriminative_terms(
    labelled: DataFrame, num_examples: int, num_toxic: float, max_terms: int
) -> pa.Array:
    """Select up to ``max_terms`` terms whose presence predicts toxicity, using a likelihood ratio test."""

    def log_likelihood(positives: str, total: str) -> str:
        outcomes = (f"({positives})", f"({total} - ({positives}))")
        return " + ".join(
            f"if({count} > 0, {count} * ln(try_divide({count}, {total})), 0)"
            for count in outcomes
        )

    split_log_likelihood = f"{log_likelihood('toxic', 'texts')} + {log_likelihood(f'{num_toxic}D - toxic', f'{num_examples} - texts')}"
    selected_terms = (
        labelled.mapInArrow(_count_labels, "term string, texts long, toxic double")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(
            f"toxic * ({num_examples - num_toxic}D - texts + toxic) >= {MIN_ODDS_RATIO} * (texts - toxic) * ({num_toxic}D - toxic)"
        )
        .withColumn(
            "gain",
            F.expr(
                f"round({split_log_likelihood} - ({log_likelihood(f'{num_toxic}D', str(num_examples))}), 6)"
            ),
        )
        .filter(F.col("gain") > EVIDENCE_POWER * log(num_examples + 1))
        .orderBy(F.desc("gain"), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in selected_terms.collect()], pa.string())


def _compute_idf(term_counts: DataFrame, num_terms: int) -> np.ndarray:
    doc_counts = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_frequencies = np.bincount(
        doc_counts["term"].to_numpy(), doc_counts["count"].to_numpy(), num_terms
    )
    return 1 + np.log((1 + term_counts.count()) / (1 + doc_frequencies))


def _sample_examples(
    examples: DataFrame, max_examples: int, max_postings: int
) -> pa.Table:
    """Take examples with at least one term, in digest order, up to ``max_examples`` and ``max_postings``."""
    examples = materialize(examples.filter("size(terms) > 0"))
    candidates = (
        examples.select("digest", F.size("terms").alias("size"))
        .orderBy("digest")
        .limit(max_examples)
        .toArrow()
    )
    sampled_digests = candidates["digest"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_postings
    ]
    is_sampled = (
        F.col("digest") <= int(sampled_digests[-1])
        if len(sampled_digests)
        else F.lit(False)
    )
    return examples.filter(is_sampled).toArrow().sort_by("digest")


def _calibrate_votes(votes: DataFrame, examples: DataFrame) -> Column:
    """Map ``vote`` to a probability by isotonic regression on the toxic rate of the examples in each bin."""
    vote_bin = F.round(F.col("vote") * CALIBRATION_STEPS).cast("int")
    bin_stats = (
        votes.join(examples.hint("merge"), "doc_id")
        .groupBy(vote_bin)
        .agg(F.sum("label"), F.count("*"))
    )
    bins, toxic_counts, example_counts = np.transpose(sorted(bin_stats.collect()))
    return F.lit(
        np.interp(
            range(CALIBRATION_STEPS + 1),
            bins,
            fit_isotonic_rates(toxic_counts, example_counts),
        )
    )[vote_bin]


def _build_term_matrix(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, *tuple[np.ndarray, ...]]:
    """Return the vocabulary (by default all terms) and a sparse document-term matrix as COO rows, terms and counts.

    A term is a lowercased sequence of letters and digits. Terms are extracted once per distinct word.
    """
    words = pc.ascii_split_whitespace(texts)
    encoded_words = words.flatten().dictionary_encode()
    word_terms = pc.split_pattern_regex(
        pc.utf8_lower(encoded_words.dictionary), TERM_SEPARATOR_PATTERN
    )
    if vocabulary is None:
        vocabulary = pc.unique(word_terms.flatten())
        vocabulary = vocabulary.filter(pc.not_equal(vocabulary, ""))
    term_ids = pc.index_in(word_terms.flatten(), vocabulary).fill_null(-1).to_numpy()
    bounds = lengths_to_offsets(term_ids >= 0)[word_terms.offsets.to_numpy()]

    codes = encoded_words.indices.to_numpy()
    lengths = np.diff(bounds)[codes]
    terms = term_ids[term_ids >= 0][concat_ranges(bounds[codes], lengths)]
    rows = np.repeat(pc.list_parent_indices(words).to_numpy(), lengths)
    flat_indices, counts = np.unique(rows * len(vocabulary) + terms, return_counts=True)
    return vocabulary, *np.divmod(flat_indices, len(vocabulary)), counts


def _count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        vocabulary, rows, terms, _ = _build_term_matrix(batch["text"])
        toxic_counts = np.bincount(terms, batch["label"].to_numpy()[rows]).astype(
            np.float64
        )
        yield pa.record_batch(
            {"term": vocabulary, "texts": np.bincount(terms), "toxic": toxic_counts}
        )


def _count_terms(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        _, rows, *terms_and_counts = _build_term_matrix(batch["text"], vocabulary)
        bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
        terms, counts = (
            _to_list_array(bounds, pa.array(values, pa.int32()))
            for values in terms_and_counts
        )
        yield batch.select(["doc_id", "digest"]).append_column(
            "terms", terms
        ).append_column("counts", counts)


def _compute_tfidf_vectors(
    rows: pa.Table | pa.RecordBatch, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors in CSR form: term ids, weights and row offsets."""
    terms, counts = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("terms", "counts")
    )
    sizes = pc.list_value_length(rows["terms"]).to_numpy()
    weights = (1 + np.log(counts)) * idf[terms]
    row_indices = np.repeat(np.arange(len(rows)), sizes)
    return (
        terms,
        weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
        lengths_to_offsets(sizes),
    )


def _compute_knn_votes(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, neighbours: int, prior: float
) -> Iterator[pa.RecordBatch]:
    model = _KnnModel(*shared.value)
    index = BlockMaxIndex(*model.index)
    for batch in batches:
        terms, weights, bounds = _compute_tfidf_vectors(batch, model.idf)
        digests = batch["digest"].to_numpy()
        examples, cosines = [index.examples[:0]] * len(batch), [
            index.weights[:0]
        ] * len(batch)
        for row in np.flatnonzero(np.diff(bounds)):
            row_slice = slice(bounds[row], bounds[row + 1])
            candidates = index.nearest(
                terms[row_slice], weights[row_slice], neighbours + 1
            )
            non_self_indices = np.flatnonzero(
                model.digests[candidates.examples] != digests[row]
            )[:neighbours]
            examples[row], cosines[row] = (
                candidates.examples[non_self_indices],
                candidates.cosines[non_self_indices],
            )

        sizes, examples, cosines = (
            list(map(len, examples)),
            np.concatenate(examples),
            np.concatenate(cosines),
        )
        row_indices, labels = (
            np.repeat(np.arange(len(batch)), sizes),
            model.labels[examples],
        )
        toxic_weight, total_weight = (
            np.bincount(row_indices, factor * cosines**2, len(batch))
            for factor in (labels, 1)
        )
        neighbour_structs = pa.StructArray.from_arrays(
            [model.doc_ids[examples], cosines, labels], ["doc_id", "cosine", "label"]
        )
        term_order = np.lexsort(
            (-weights, np.repeat(np.arange(len(batch)), np.diff(bounds)))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "vote": (toxic_weight + PRIOR_WEIGHT * prior)
                / (total_weight + PRIOR_WEIGHT),
                "terms": _to_list_array(
                    bounds, model.vocabulary.take(terms[term_order])
                ),
                "neighbours": _to_list_array(
                    lengths_to_offsets(sizes), neighbour_structs
                ),
            }
        )


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
