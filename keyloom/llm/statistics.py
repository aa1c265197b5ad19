"""A binomial lower bound for thresholds, and isotonic regression for probability calibration."""

from __future__ import annotations

from math import comb

import numpy as np


def binomial_lower_bound(trials: int, success_prob: float, alpha: float) -> int:
    """Return the largest k such that P(X < k) <= ``alpha``, where X ~ Binomial(``trials``, ``success_prob``)."""
    cdf = 0.0
    for k in range(trials):
        cdf += comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        if cdf > alpha:
            return k
    return trials


def fit_isotonic_rates(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Fit non-decreasing rates to ``positives / totals`` by isotonic regression (pool adjacent violators).

    Targets are smoothed by sample size as in Platt (1999), so the rates never reach 0 or 1.
    """
    negatives = totals - positives
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    pools: list[np.ndarray] = []
    for pool in np.column_stack([targets, totals, np.ones(len(totals))]):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_targets, pooled_totals, pool_sizes = np.transpose(pools)
    return np.repeat(pooled_targets / pooled_totals, pool_sizes.astype(int))
