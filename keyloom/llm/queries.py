"""Predefined queries over a corpus stored as a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import (
    decontamination,
    licenses,
    near_duplicates,
    packing,
    pii,
    quality,
    spelling,
    substrings,
    token_files,
    toxicity,
    warc,
    whitening,
    wrappers,
)
from keyloom.llm.corpus import split_words
from keyloom.llm.pii_candidates import BASE_KINDS
from keyloom.scratch import new_scratch_path, stores_result
from keyloom.sources.tables import read_table

# The id of <|endoftext|> in the default tokenizer.
END_OF_TEXT_ID = 49407


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item and measure the overlap."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads and other boilerplate."""
    texts = wrappers.extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


@stores_result
def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return per-document word counts and a hash of the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window=20
    )
    digest = F.sha2(F.array_join(split_words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM placed QUALIFY place + 19 <= n_words
), later AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM later) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tokens per document in the flat files under ``tokens``, splitting on the end-of-text token."""
    return token_files.count_tokens(spark, f"{sf_dir}/tokens", separator=END_OF_TEXT_ID)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the documents that pass the quality rules and whose source has an acceptable failure rate."""
    return quality.judge_documents(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repetitive')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "round(host_failure_rate, 6) AS host_failure_rate",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return PII counts and spans for each document, with spans formatted as kind:start:end."""
    documents = read_table(spark, sf_dir, "documents")
    pii_summary = (
        pii.find_personal_data(documents)
        .groupBy("doc_id")
        .agg(
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in BASE_KINDS),
            F.count("*").alias("n_spans"),
            _format_spans(F.col("is_base")).alias("base"),
            _format_spans(F.lit(True)).alias("spans"),
        )
    )
    return (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(pii_summary, "doc_id", "left")
        .select(
            "doc_id",
            *(F.zeroifnull(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
            F.expr("sha2(coalesce(base, ''), 256) AS base_sha256"),
            F.expr("coalesce(spans, '') AS spans"),
            F.zeroifnull("n_spans").alias("n_spans"),
        )
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, sf_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    headers = F.expr(
        "if(error IS NULL, headers, raise_error(concat(file, ': ', error)))"
    )
    payload_size_sql = "if(record_type = 'response', length(payload), bigint(http_headers['content-length']))"
    return warc.read_archives(spark, archive_dir).select(
        warc.extract_page_id(headers["warc-record-id"]).alias("page_id"),
        F.expr(payload_size_sql).alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        warc.extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents with five-word shingle similarity of at least 0.75 and pick one to keep per cluster."""
    documents = read_table(spark, sf_dir, "documents")
    return near_duplicates.near_duplicate_groups(
        documents, shingle_words=5, min_similarity=0.75
    )


def stated_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's declared licence. Documents with a ``path`` can also inherit one within their source."""
    documents = read_table(spark, sf_dir, "documents")
    path_sql = "path" if "path" in documents.columns else "string(NULL) AS path"
    return licenses.scan_licenses(
        documents.selectExpr("doc_id", "source AS repo", path_sql, "text")
    )


@stores_result
def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return the position of each chunk."""
    chunks = packing.pack_documents(
        read_table(spark, sf_dir, "documents"), sequence_length=4096, end_id=2
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project embeddings onto the top 16 principal components, scaled to zero mean and unit variance."""
    return whitening.whiten(
        read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"),
        components=16,
    )


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match words of seven or more letters to a word at edit distance 1 that is at least ten times as frequent."""
    words = spelling.extract_word_occurrences(
        read_table(spark, sf_dir, "documents"), min_length=7
    )
    return spelling.group_variants(words, min_length=7, min_count=2, dominance=10)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each document's toxicity probability, holding out a third of the labels for evaluation."""
    is_held_out = F.expr("crc32(string(doc_id)) % 3 = 1")
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out)
    return toxicity.score_toxicity(
        read_table(spark, sf_dir, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.7D) AS predicted"),
        F.array_join("terms", " ").alias("terms"),
        F.to_json("neighbours").alias("neighbours"),
    )


def _format_spans(condition: Column) -> Column:
    span = F.struct(
        "start",
        pii.kind_rank().alias("rank"),
        F.concat_ws(":", "kind", "start", "end").alias("text"),
    )
    return F.array_join(
        F.sort_array(F.collect_list(F.when(condition, span)))["text"], ","
    )
