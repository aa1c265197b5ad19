"""Weak supervision: train on votes from noisy labeling functions, without ground-truth labels."""

from __future__ import annotations

import json
from collections.abc import Sequence
from math import exp, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.corpus import sample_by_hash
from keyloom.scratch import materialize

# Votes are aggregated by pattern, and this limit caps the number of patterns at 531,441.
MAX_LABELERS = 12
# Weight of a labeler's prior reliability, as a pseudo-count of votes.
PRIOR_VOTES = 10.0
RELIABILITY_RANGE = (0.55, 0.999)
# Prior probability that a row is positive when no labeler supports it.
UNSUPPORTED_PRIOR = 0.05
TOLERANCE, MAX_ITERATIONS = 1e-6, 1000
# Number of feature hashing buckets, which bounds the model size.
FEATURE_BUCKETS = 1 << 16
# Sample weight for rows where all labelers abstain, since these are more likely unknown than negative.
ABSTAIN_WEIGHT = 0.25
# L2 regularization strength and number of gradient descent steps.
PENALTY, TRAINING_STEPS = 4.0, 200


def estimate_reliabilities(df: DataFrame, priors: Sequence[float]) -> list[float]:
    """Estimate each labeler's accuracy, excluding abstentions, using expectation-maximization (EM).

    ``votes`` is an array with one entry per labeler: 1, -1 or 0 (abstain). All rows are used: Spark
    aggregates them into counts per vote pattern, which are sufficient statistics for both EM steps.
    """
    if len(priors) > MAX_LABELERS:
        raise ValueError(f"at most {MAX_LABELERS} labelers are supported")
    pattern_counts = sorted(df.groupBy("votes").count().collect())
    reliabilities, (lower, upper) = list(priors), RELIABILITY_RANGE
    for _ in range(MAX_ITERATIONS):
        correct_votes, total_votes = [prior * PRIOR_VOTES for prior in priors], [
            PRIOR_VOTES
        ] * len(priors)
        for votes, count in pattern_counts:
            log_odds = sum(
                vote * _logit(accuracy)
                for vote, accuracy in zip(votes, reliabilities, strict=True)
            )
            for labeler, vote in enumerate(votes):
                if vote:
                    correct_votes[labeler] += count / (1 + exp(-vote * log_odds))
                    total_votes[labeler] += count
        previous = reliabilities
        reliabilities = [
            min(max(correct / total, lower), upper)
            for correct, total in zip(correct_votes, total_votes, strict=True)
        ]
        if all(
            abs(new - old) < TOLERANCE
            for new, old in zip(reliabilities, previous, strict=True)
        ):
            break
    return reliabilities


def evidence(reliabilities: Sequence[float]) -> Column:
    """Return the log odds that a row is positive, given its ``votes``."""
    return sum(
        F.col("votes")[i] * _logit(accuracy) for i, accuracy in enumerate(reliabilities)
    )


def hash_features(*features: Column) -> Column:
    """Hash features into an array of bucket indices, namespaced by the row's ``kind``."""
    buckets = (
        F.pmod(F.xxhash64("kind", F.lit(i), feature), FEATURE_BUCKETS)
        for i, feature in enumerate(features)
    )
    return F.array(*buckets).cast("array<int>")


def train_classifier(df: DataFrame, max_rows: int) -> Column:
    """Fit a logistic regression on hashed ``features`` with soft labels from ``evidence``; return its log odds.

    Training uses a uniform sample of at most ``max_rows`` distinct rows, so duplicates count once. The result
    adds the vote log odds to the feature score, so features can identify positives that all labelers missed.
    """
    distinct_rows = materialize(df.select("features", "evidence").distinct())
    sample = sample_by_hash(
        distinct_rows, F.xxhash64("features", "evidence"), max_rows
    ).collect()
    base_log_odds = F.col("evidence") + F.when(F.col("evidence") > 0, 0).otherwise(
        _logit(UNSUPPORTED_PRIOR)
    )
    if not sample:
        return base_log_odds
    weights = fit_weights(
        np.array([row.features for row in sample]),
        np.array([row.evidence for row in sample]),
    )
    # Serialize the weights as JSON so the plan has a single literal instead of one expression per weight.
    weight_lookup = F.from_json(
        F.lit(json.dumps(weights.round(6).tolist())), "array<double>"
    )
    return F.aggregate(
        "features", base_log_odds, lambda acc, bucket: acc + weight_lookup[bucket]
    )


def fit_weights(features: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Fit bucket weights that minimize L2-regularized log loss against soft labels from the vote ``log_odds``.

    Uses Nesterov accelerated gradient descent. Each bucket's step size is the inverse of a bound on its curvature.
    """
    labels = np.where(
        log_odds > 0, _sigmoid(log_odds), _sigmoid(log_odds + _logit(UNSUPPORTED_PRIOR))
    )
    sample_weights = np.where(log_odds == 0, ABSTAIN_WEIGHT, 1)
    num_features = features.shape[1]

    def sum_by_bucket(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), np.repeat(values, num_features), FEATURE_BUCKETS
        )

    step_sizes = 1 / (sum_by_bucket(sample_weights) * num_features / 4 + PENALTY)
    weights = lookahead = np.zeros(FEATURE_BUCKETS)
    for step in range(TRAINING_STEPS):
        errors = (
            _sigmoid(lookahead[features].sum(axis=1) + _logit(UNSUPPORTED_PRIOR))
            - labels
        )
        previous = weights
        weights = lookahead - step_sizes * (
            sum_by_bucket(sample_weights * errors) + PENALTY * lookahead
        )
        lookahead = weights + step / (step + 3) * (weights - previous)
    return weights


def _logit(probability: float) -> float:
    return log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
