"""Input handling shared by all corpus operators.

- Null text is treated as an empty string. Text is never truncated.
- Rows with a null ID cannot be referenced and are dropped.
- Rows are deduplicated by ID, keeping the row whose text sorts last, then the one whose other values sort last.
- Identical texts with different IDs are distinct documents. Ties go to the smaller ID.
- Columns that an operator does not use are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.joins import join_texts
from keyloom.scratch import materialize_lookup_table
from keyloom.sources.tables import named_column, repartition_small_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prepare_documents(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per ``doc_id``, with non-null ``text`` and any ``extra_columns``."""
    documents = df.select(
        _cast_id("doc_id"), _cast_text("text"), *map(named_column, extra_columns)
    )
    return repartition_small_table(deduplicate_by_id(documents, "doc_id", "text"))


def prepare_pages(df: DataFrame) -> DataFrame:
    """Return one row per ``page_id``, with its ``url`` and non-null ``html``."""
    pages = df.select(
        _cast_id("page_id"),
        F.col("url").cast("string").alias("url"),
        _cast_text("html"),
    )
    return repartition_small_table(deduplicate_by_id(pages, "page_id", "html"))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and keep one row per ID. Full rows are aggregated only for duplicate IDs."""
    valid_rows = df.filter(F.col(id_col).isNotNull())
    duplicate_ids = (
        valid_rows.groupBy(id_col).count().filter("count > 1").select(id_col)
    )
    if duplicate_ids.isEmpty():
        return valid_rows
    duplicate_ids = materialize_lookup_table(duplicate_ids)
    row_struct = F.struct(*map(named_column, df.columns))
    deduplicated = (
        valid_rows.join(duplicate_ids, id_col, "left_semi")
        .groupBy(id_col)
        .agg(
            F.max_by(
                row_struct,
                F.struct(F.coalesce(content_col, F.lit("")), F.to_json(row_struct)),
            ).alias("row")
        )
    )
    return deduplicated.select("row.*").unionByName(
        valid_rows.join(duplicate_ids, id_col, "left_anti")
    )


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``rejected`` on ``doc_id``, preserving the input columns and their order."""
    retained = join_texts(documents, rejected.select("doc_id"), "doc_id", "left_anti")
    return retained.select(*map(named_column, documents.columns))


def sample_by_hash(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Return the ``size`` rows of a materialized table with the smallest 64-bit hashes, ordered by hash.

    Larger hashes are filtered out first, so little more than ``size`` rows reach the sort for any partition count.
    """
    fraction = (1.1 * size + 1000) / max(df.count(), 1)
    return (
        df.filter(hash_col <= (2 * fraction - 1) * 2.0**63)
        .orderBy(hash_col)
        .limit(size)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _cast_id(name: str) -> Column:
    return F.col(name).cast("long").alias(name)


def _cast_text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
