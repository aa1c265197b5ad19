"""Score candidate matches with learned weights when no strict key resolves them.

Each property present on both subjects of a pair yields one ``evidence`` feature, such as
``label: partly``. Logistic regression learns a weight per feature. The model is just a table of
these weights, so it can be stored and read like any other table.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.sets import collect_sorted_set
from keyloom.functions.terms import is_literal, extract_literal_text
from keyloom.operators.labels import (
    PAIR_COLUMNS,
    find_common_facts,
    materialize_pair_facts,
)
from keyloom.scratch import materialize_lookup_table, materialize

# Constant feature added to every pair; its weight is the model's intercept.
PRIOR = "prior"
REGULARIZATION = 0.001
MAX_ITERATIONS = 30


def prepare_labelled_pairs(labels: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Return one row per pair, with its latest non-null decision as ``label`` and a ``held_out`` test set flag."""
    return labels.groupBy(*PAIR_COLUMNS).agg(
        F.expr(
            "max_by(is_same, review_id) FILTER (WHERE is_same IS NOT NULL) AS label"
        ),
        (F.min("review_id") % hold_out_every == 0).alias("held_out"),
    )


def with_evidence(
    pairs: DataFrame, triples: DataFrame, partner: DataFrame
) -> DataFrame:
    """Add ``evidence`` features to distinct ``pairs`` by comparing the subjects on each common property.

    The comparison levels are ``same`` (exact match), ``alike`` (match ignoring case, punctuation and
    word order), ``partly`` (partial word overlap) and ``differ``.
    """
    pairs = materialize(pairs)
    source_tokens, partner_tokens = (
        _tokenize_facts(facts)
        for facts in materialize_pair_facts(pairs, triples, partner)
    )
    token_overlap = (
        find_common_facts(pairs, source_tokens, partner_tokens)
        .groupBy(*PAIR_COLUMNS, "predicate")
        .agg(
            F.expr("bool_or(whole) AS same"),
            F.expr("count_if(NOT whole) AS common_words"),
        )
    )
    comparison = """
        CASE WHEN same THEN 'same'
             WHEN common_words = least(our_words, their_words) THEN 'alike'
             WHEN 2 * common_words >= least(our_words, their_words) THEN 'partly'
             ELSE 'differ' END
    """
    evidence = (
        _find_common_properties(pairs, source_tokens, partner_tokens)
        .join(token_overlap, [*PAIR_COLUMNS, "predicate"], "left")
        .groupBy(*PAIR_COLUMNS)
        .agg(
            collect_sorted_set(F.expr(f"concat(predicate, ': ', {comparison})")).alias(
                "evidence"
            )
        )
    )
    return pairs.join(evidence, list(PAIR_COLUMNS), "left").withColumn(
        "evidence", F.array_prepend(F.coalesce("evidence", F.array()), PRIOR)
    )


def _tokenize_facts(facts: DataFrame) -> DataFrame:
    """Return a hashed ``token`` for each full value (flagged ``whole``) and each word of a literal."""
    term = F.col("object")
    words = F.regexp_extract_all(
        F.lower(extract_literal_text(term)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    tokens = F.array_prepend(
        F.when(is_literal(term), F.array_distinct(words)).otherwise(F.array()), term
    )
    return materialize(
        facts.select("subject", "predicate", F.posexplode(tokens))
        .selectExpr(
            "subject", "predicate", "pos = 0 AS whole", "xxhash64(col) AS token"
        )
        .distinct()
    )


def _find_common_properties(
    pairs: DataFrame, source_tokens: DataFrame, partner_tokens: DataFrame
) -> DataFrame:
    """Return the predicates present on both subjects of each pair, with the word count on each side."""
    source_word_counts, partner_word_counts = (
        materialize_lookup_table(
            tokens.groupBy("subject", "predicate").agg(
                F.expr("count_if(NOT whole) AS words")
            )
        )
        for tokens in (source_tokens, partner_tokens)
    )
    return (
        pairs.select(*PAIR_COLUMNS)
        .join(source_word_counts.toDF("subject", "predicate", "our_words"), "subject")
        .join(
            partner_word_counts.toDF("partner_subject", "predicate", "their_words"),
            ["partner_subject", "predicate"],
        )
    )


def learn_weights(training_pairs: DataFrame) -> DataFrame:
    """Fit a ``weight`` for each ``evidence`` feature on pairs that have a ``label``."""
    spark = training_pairs.sparkSession
    # One intercept-only example per class keeps the fit well defined with few labels or a single class.
    dummy_examples = spark.range(2, numPartitions=1).select(
        F.array(F.lit(PRIOR)), F.col("id") == 1
    )
    examples = materialize(
        training_pairs.filter("label IS NOT NULL")
        .select("evidence", "label")
        .union(dummy_examples)
        .groupBy("evidence", F.col("label").cast("double").alias("label"))
        .count()
    )
    # Use the largest vocabulary size Spark accepts so that rare features are not dropped.
    vectorizer = CountVectorizer(
        inputCol="evidence", outputCol="features", binary=True, vocabSize=2**31 - 1
    ).fit(examples)
    model = LogisticRegression(
        weightCol="count",
        regParam=REGULARIZATION,
        maxIter=MAX_ITERATIONS,
        fitIntercept=False,
        standardization=False,
    ).fit(vectorizer.transform(examples))
    weights = pa.table(
        {"evidence": vectorizer.vocabulary, "weight": model.coefficients.toArray()}
    )
    return spark.createDataFrame(weights).withColumn(
        "weight", F.col("weight").cast("decimal(12, 6)")
    )


def score_pairs(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace the ``evidence`` of ``pairs`` with a ``score`` from 0 to 1 and a ``predicted`` label."""
    group_columns = [name for name in pairs.columns if name != "evidence"]
    return (
        pairs.withColumn("evidence", F.explode("evidence"))
        .join(weights, "evidence", "left")
        .groupBy(*group_columns)
        .agg(F.expr("1 / (1 + exp(-coalesce(sum(weight), 0))) AS score"))
        .withColumn("predicted", F.col("score") >= 0.5)
    )
