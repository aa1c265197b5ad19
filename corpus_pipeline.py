"""Turn a directory's ``documents`` into training sequences: filter, deduplicate, decontaminate, redact and pack.

Every stage takes a session, the previous stage's output, and the table directory. All but the last
preserve the input columns. ``keyloom.llm.corpus`` documents how edge cases are handled; a null or
empty text fails the quality rules, and passes through any other stage unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import decontamination, near_duplicates, packing, pii, quality
from keyloom.llm.corpus import deduplicate_by_id, exclude_documents
from keyloom.scratch import release, stores_result
from keyloom.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source whose documents mostly fail."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(docs, quality.judge_documents(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate group."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, near_duplicates.near_duplicate_groups(docs).filter("NOT kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        decontamination.find_contamination(
            docs, read_table(spark, sf_dir, "benchmark")
        ),
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if the column exists."""
    docs = deduplicate_by_id(docs)
    redacted = pii.redact(docs, pii.find_personal_data(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments packed into 4,096-token sequences."""
    # Earlier stages have grown the executor heaps, leaving less memory for the Python workers.
    return packing.pack_documents(docs, portion_bytes=1 << 20)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared directory for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = stores_result(stage)(spark, docs, sf_dir)
        release(previous)
    return docs
