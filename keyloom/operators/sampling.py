"""Sample a graph by subject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_subjects(triples: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Deterministically sample about ``fraction`` of the subjects, keeping all of their triples.

    Any collision in the sample also exists in the full graph, so the sample yields no false non-keys.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "subject"), 11) / 2.0**53
    )
    return triples.filter(normalized_hash < fraction)
