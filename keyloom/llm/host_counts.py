"""Aggregate content statistics for each slot of a host's wrapper (page template) across all its pages.

Pages are represented by ``marks``: the position, hash and length of each text block. Slot keys include the
host, so different hosts never share a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.grouping import salted_join
from keyloom.scratch import materialize_lookup_table, materialize, stores_result

LAYOUT_COLUMNS = ["site", "layout_key"]
# A page is a duplicate unless the total novelty of its blocks not seen on earlier pages of its host reaches this value.
MIN_NOVELTY = 0.2
# A block is constant in a slot if it appears there on at least this fraction of the pages with that slot.
CONSTANT_SHARE = 0.9


@stores_result
def slot_totals(pages: DataFrame, aligned_layouts: DataFrame) -> DataFrame:
    """Compute the ``articles.SlotStats`` fields per ``slot`` from parsed ``pages`` and their layouts' ``slots``.

    Duplicate pages would make an article look constant, so they count only for slots that have no original pages.
    """
    page_features = pages.select("page_id", *LAYOUT_COLUMNS, "marks", "nodes", "signed")
    page_features = page_features.join(
        _find_original_pages(pages).hint("merge"), "page_id", "left"
    ).fillna({"original": False})
    pages_with_slots = salted_join(
        page_features,
        aligned_layouts.select(*LAYOUT_COLUMNS, "slots"),
        LAYOUT_COLUMNS,
        member="page_id",
    )

    slot_counts = (
        pages_with_slots.selectExpr(
            "original",
            "inline(arrays_zip(slots, nodes, signed)) AS (slot, nodes, signed)",
        )
        .groupBy("slot", "original")
        .agg(
            F.count("*").alias("pages"),
            F.sum("nodes").alias("nodes"),
            F.sum("signed").alias("signed"),
        )
    )
    agg_exprs = (
        F.max_by(name, "original").alias(name)
        for name in ("original", "pages", "nodes", "signed")
    )
    slots = materialize_lookup_table(slot_counts.groupBy("slot").agg(*agg_exprs))
    block_hashes = pages_with_slots.select(
        "page_id", "original", "slots", F.inline("marks")
    ).withColumn("slot", F.expr("slots[place]"))
    slot_hashes = block_hashes.groupBy("page_id", "slot", "original").agg(
        F.bit_xor("text").alias("text"), F.sum("chars").alias("chars")
    )
    block_counts, slot_hashes = (
        materialize(_count_text_occurrences(texts)).join(slots, ["slot", "original"])
        for texts in (block_hashes, slot_hashes)
    )
    repeated_chars = F.expr("sum(if(holders > 1, holders * chars, 0))")
    unique_chars = F.expr("sum(if(holders = 1, chars, 0))")
    return (
        slots.join(
            block_counts.groupBy("slot").agg(
                unique_chars.alias("varying"), repeated_chars.alias("recurring")
            ),
            "slot",
            "left",
        )
        .join(
            slot_hashes.groupBy("slot").agg(repeated_chars.alias("repeated")),
            "slot",
            "left",
        )
        .join(_constants(block_counts), "slot", "left")
        .fillna(0)
    )


def _count_text_occurrences(texts: DataFrame) -> DataFrame:
    return texts.groupBy("slot", "original", "text").agg(
        F.count("*").alias("holders"), F.max("chars").alias("chars")
    )


def _find_original_pages(pages: DataFrame) -> DataFrame:
    return (
        pages.select("page_id", "site", F.inline("marks"))
        .filter("novelty > 0")
        .groupBy("site", "text")
        .agg(
            F.min("page_id").alias("page_id"),
            F.min_by("novelty", "page_id").alias("novelty"),
        )
        .groupBy("page_id")
        .agg((F.round(F.sum("novelty"), 6) >= MIN_NOVELTY).alias("original"))
    )


def _constants(block_counts: DataFrame) -> DataFrame:
    """Collect each slot's constant blocks into ``constants``, an array roughly bounded by one page's block count.

    Every page of a small host may quote the same popular line, even though it is not boilerplate elsewhere. A block
    therefore qualifies only if it is constant for most of the pages that contain it, across all hosts.
    """
    is_constant = F.col("holders") >= CONSTANT_SHARE * F.col("pages")
    comparable_blocks = block_counts.filter("pages > 1")
    net_constant_count = F.sum(
        F.when(is_constant, F.col("holders")).otherwise(-F.col("holders"))
    )
    template_blocks = (
        comparable_blocks.groupBy("text")
        .agg(net_constant_count.alias("balance"))
        .filter("balance > 0")
    )
    return (
        comparable_blocks.filter(is_constant)
        .join(template_blocks, "text", "left_semi")
        .groupBy("slot")
        .agg(F.collect_list(F.array("text", "holders")).alias("constants"))
    )
