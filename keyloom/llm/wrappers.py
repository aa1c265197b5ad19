"""Extract the main text of web pages by wrapper induction.

Pages on the same host share templates. Each page is parsed once into its text blocks and full layout
(``layouts``). A host's distinct layouts are aligned into one tree of slots (``tree_matching``), and Spark
aggregates across its pages to find which slots are constant and which vary (``host_counts``). These statistics
yield an extraction rule for each layout (``articles``), which is applied to every page with that layout.

Alignment and rule inference run once per layout, however many pages share it. Hosts with many layouts are
aligned in cohorts of bounded size, so a large host is never processed by a single task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.llm.arrays import find_group_offsets, split_batches, rebatch_by_key
from keyloom.llm.articles import (
    ExtractionRule,
    SlotStats,
    infer_extraction_rule,
    compute_novelty_scores,
)
from keyloom.llm.corpus import prepare_pages, get_shuffle_partitions
from keyloom.llm.dom import parse_html
from keyloom.llm.host_counts import LAYOUT_COLUMNS, slot_totals
from keyloom.llm.layouts import PageLayout, LayoutNode, build_page_layout
from keyloom.llm.side_parts import describe
from keyloom.llm.tree_matching import align_layouts, stable_text_hash
from keyloom.operators.grouping import salted_join
from keyloom.scratch import is_broadcastable, materialize_lookup_table, materialize

HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
PARSED_PAGE_SCHEMA = """page_id long, url string, host string, site long, layout_key long, layout string, nodes array<int>,
    signed array<int>, marks array<struct<place: int, text: long, chars: int, novelty: float>>,
    block_places array<int>, texts binary"""
RULE_SCHEMA = "site long, layout_key long, " + ", ".join(
    f"{name} array<long>" for name in ExtractionRule._fields
)


def extract_main_text(pages: DataFrame, *, cohort_layouts: int = 64) -> DataFrame:
    """Extract the article ``text`` and ``host`` of each page (``page_id``, ``url``, ``html``).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a
    blank line. A paragraph or subheading shared with other pages is kept, unless it appears on nearly all of
    them and starts or ends the article. No rule depends on DOM depth or width, or on the size of a host.

    Null or empty ``html`` produces empty text, and malformed markup is parsed on a best-effort basis. If a page
    has no host or is its host's only page, no template can be learned, so extraction relies on its markup and
    text volume. Duplicate articles count as one page. See ``corpus`` for other edge cases.

    Each task aligns a host's distinct layouts in cohorts of about ``cohort_layouts``.
    """
    if cohort_layouts < 1:
        raise ValueError("cohort_layouts must be positive")
    host = F.nullif(F.regexp_extract(F.lower("url"), HOST_PATTERN, 1), F.lit(""))
    site_key = F.expr(
        "shiftrightunsigned(if(host IS NULL, xxhash64(page_id), xxhash64(host)), 1)"
    )
    schema = StructType.fromDDL(PARSED_PAGE_SCHEMA)
    pages = prepare_pages(pages).withColumn("host", host).withColumn("site", site_key)
    parsed = materialize(
        pages.mapInArrow(partial(_parse_pages, schema=to_arrow_schema(schema)), schema)
    )

    aligned = materialize(
        _align_layouts(
            materialize(parsed.select(*LAYOUT_COLUMNS, "layout").distinct()),
            cohort_layouts,
        )
    )
    rules = materialize(_build_rules(aligned, slot_totals(parsed, aligned)))
    texts = parsed.select(
        "page_id", "url", "host", *LAYOUT_COLUMNS, "block_places", "texts"
    )
    if is_broadcastable(rules):
        texts_with_rules = texts.join(F.broadcast(rules), LAYOUT_COLUMNS)
    else:
        texts_with_rules = salted_join(
            texts.hint("merge"), rules, LAYOUT_COLUMNS, member="page_id"
        )
    return texts_with_rules.mapInArrow(
        _apply_rules, "page_id long, url string, host string, text string"
    )


def _align_layouts(layouts: DataFrame, cohort_layouts: int) -> DataFrame:
    """Add a ``slots`` column that maps each layout position to its aligned slot."""
    cohort_counts = (
        layouts.groupBy("site")
        .agg(F.ceil(F.count("*") / cohort_layouts).alias("cohorts"))
        .where("cohorts > 1")
    )
    return (
        layouts.join(materialize_lookup_table(cohort_counts), "site", "left")
        .selectExpr(
            *LAYOUT_COLUMNS,
            "layout",
            "concat_ws(' ', site, layout_key % cohorts) AS cohort",
        )
        .repartition(get_shuffle_partitions(layouts), "cohort")
        .sortWithinPartitions("cohort", "layout_key")
        .mapInArrow(
            _align_cohorts,
            "site long, layout_key long, layout string, slots array<long>",
        )
    )


def _build_rules(aligned: DataFrame, slot_stats: DataFrame) -> DataFrame:
    """Infer a rule for each layout, with one column per field of ``articles.ExtractionRule``."""
    layout_stats = (
        aligned.select(*LAYOUT_COLUMNS, F.posexplode("slots").alias("place", "slot"))
        .join(slot_stats.hint("merge"), "slot")
        .groupBy(*LAYOUT_COLUMNS)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("place", F.struct(*SlotStats._fields).alias("total"))
                )
            ).alias("totals")
        )
    )
    return (
        aligned.join(layout_stats.hint("merge"), LAYOUT_COLUMNS)
        .selectExpr(*LAYOUT_COLUMNS, "layout", "totals.total AS totals")
        .mapInArrow(_infer_layout_rules, RULE_SCHEMA)
    )


def _parse_pages(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Parse each page's HTML into a layout, text statistics for per-host aggregation, and compressed text blocks."""
    compressor = zstandard.ZstdCompressor(level=5)
    for batch in split_batches(batches, "html"):
        rows = batch.to_pylist()
        cached_describe = cache(describe)
        for row in rows:
            page = build_page_layout(parse_html(row.pop("html")), cached_describe)
            layout = json.dumps(page.layout, separators=(",", ":"))
            row.update(
                layout=layout,
                layout_key=stable_text_hash(layout),
                nodes=page.nodes,
                signed=page.signed,
            )
            row.update(
                marks=_marks(page),
                block_places=[position for position, _ in page.blocks],
            )
            row["texts"] = compressor.compress(
                "\n".join(block.text for _, block in page.blocks).encode()
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _marks(page: PageLayout) -> list[tuple[int, int, int, float]]:
    """Return (position, text hash, character count, novelty) for each distinct text at each layout position.

    Novelty is summed per text, so a text has the same score at every position.
    """
    novelty: dict[str, float] = {}
    for (_, block), score in zip(
        page.blocks, compute_novelty_scores(page), strict=True
    ):
        novelty[block.text] = novelty.get(block.text, 0) + score
    char_counts = {
        (position, block.text): block.plain_chars for position, block in page.blocks
    }
    return [
        (position, stable_text_hash(text), count, novelty[text])
        for (position, text), count in char_counts.items()
    ]


def _align_cohorts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cohort"):
        slots = []
        for start, end in pairwise(find_group_offsets(batch["cohort"])):
            slots += align_layouts(
                list(map(_parse_layout, batch["layout"][start:end].to_pylist())),
                batch["site"][start].as_py(),
            )
        yield batch.drop_columns("cohort").append_column(
            "slots", pa.array(slots, pa.list_(pa.int64()))
        )


def _infer_layout_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "layout"):
        rows = zip(
            batch["layout"].to_pylist(), batch["totals"].to_pylist(), strict=True
        )
        rules = [
            infer_extraction_rule(
                _parse_layout(layout), [SlotStats(**stats) for stats in slot_stats]
            )
            for layout, slot_stats in rows
        ]
        columns = [
            pa.array(column, pa.list_(pa.int64()))
            for column in zip(*rules, strict=True)
        ]
        yield pa.record_batch(
            batch.select(LAYOUT_COLUMNS).columns + columns,
            [*LAYOUT_COLUMNS, *ExtractionRule._fields],
        )


def _apply_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in split_batches(batches, "texts"):
        articles = []
        for row in batch.select(
            ["texts", "block_places", *ExtractionRule._fields]
        ).to_pylist():
            texts = decompressor.decompress(row.pop("texts")).decode().split("\n")
            articles.append(
                _build_article_text(
                    texts, row.pop("block_places"), ExtractionRule(**row)
                )
            )
        yield batch.select(["page_id", "url", "host"]).append_column(
            "text", pa.array(articles, pa.string())
        )


def _build_article_text(
    texts: list[str], block_positions: list[int], rule: ExtractionRule
) -> str:
    """Join the text blocks selected by ``rule``, excluding notices.

    Leading and trailing boilerplate (remarks and constant text) is trimmed, unless that would leave no blocks.
    """
    content_positions, notice_hashes, remark_positions, constant_hashes = map(set, rule)
    hashes = {
        i: stable_text_hash(texts[i])
        for i, position in enumerate(block_positions)
        if position in content_positions
    }
    candidates = [i for i in hashes if hashes[i] not in notice_hashes]
    body_indices = [
        i
        for i in candidates
        if block_positions[i] not in remark_positions
        and hashes[i] not in constant_hashes
    ] or candidates
    return "\n\n".join(
        texts[i] for i in candidates if body_indices[0] <= i <= body_indices[-1]
    )


def _parse_layout(text: str) -> list[LayoutNode]:
    return [
        LayoutNode(parent, tag, tuple(names), hint)
        for parent, tag, names, hint in json.loads(text)
    ]
