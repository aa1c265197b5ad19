"""Joins that prefilter with a fixed-size broadcast bitmap to avoid shuffling most texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.scratch import materialize

# Maximum number of 64-bit words in a bitmap, regardless of key cardinality.
BITMAP_WORDS = 1 << 21


def split_by_bitmap(
    df: DataFrame, keys_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches with ``keys_df`` on the integer ``join_key``."""

    def get_bit_position(source_df: DataFrame) -> tuple[Column, Column]:
        key_hash = F.xxhash64(source_df[join_key].cast("long"))
        return F.shiftright(key_hash, 6).bitwiseAND(
            BITMAP_WORDS - 1
        ), key_hash.bitwiseAND(63).cast("int")

    word_index, bit_index = get_bit_position(keys_df)
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index))
    bitmap_df = F.broadcast(
        materialize(
            keys_df.groupBy(word_index.alias("word")).agg(bitmask.alias("bits"))
        )
    )
    word_index, bit_index = get_bit_position(df)
    is_bit_set = (bitmap_df["word"] == word_index) & (
        F.bit_get(bitmap_df["bits"], bit_index) == 1
    )
    return df.join(bitmap_df, is_bit_set, "left_semi"), df.join(
        bitmap_df, is_bit_set, "left_anti"
    )


def join_texts(
    texts_df: DataFrame, annotations_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join large text rows to annotations for a subset of them, shuffling only the rows that may match.

    ``annotations_df`` grows with the corpus, so it is never broadcast. The shuffle savings shrink as it grows.
    """
    annotations_df = materialize(annotations_df)
    candidates_df, unmatched_df = split_by_bitmap(texts_df, annotations_df, join_key)
    joined_df = candidates_df.join(annotations_df.hint("merge"), join_key, how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )
