"""The corpus operators as commands. Each writes its result as a new version of the table ``output``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from keyloom.llm import (
    decontamination,
    licenses,
    near_duplicates,
    packing,
    pii,
    quality,
    substrings,
    token_files,
    warc,
)
from keyloom.llm.corpus import deduplicate_by_id
from keyloom.llm.spelling import group_variants, extract_word_occurrences
from keyloom.llm.toxicity import score_toxicity
from keyloom.llm.whitening import whiten as whiten_embeddings
from keyloom.llm.wrappers import extract_main_text
from keyloom.scratch import temporary_tables
from keyloom.session import cluster_session
from keyloom.sources.store import overwrite_table

PREVIEW_ROWS = 10
PATH_HELP = {
    "documents": "Parquet with doc_id and text",
    "benchmark": "Parquet with item_id and text",
    "labels": "Parquet with doc_id and toxic",
    "embeddings": "Parquet with embedding",
    "pages": "Parquet with page_id, url and html",
    "files": "Parquet with doc_id, repo, path and text",
    "archives": "a folder of .warc.zst files",
    "tokens": "a folder of flat token files",
    "output": "the folder for the resulting table",
}


def read_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read and validate the records of web archives."""
    return warc.read_archives(spark, args.archives)


def write_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive web pages, storing equal payloads once."""
    return warc.write_archives(spark.read.parquet(args.pages), args.archives)


def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the main text of web pages."""
    return extract_main_text(spark.read.parquet(args.pages))


def judge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the quality rules to documents and their hosts."""
    return quality.judge_documents(spark.read.parquet(args.documents), host=args.host)


def group(spark: SparkSession, args: Namespace) -> DataFrame:
    """Group near-duplicate documents."""
    return near_duplicates.near_duplicate_groups(
        spark.read.parquet(args.documents), min_similarity=args.threshold
    )


def cut_repeats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove passages that occurred earlier in the corpus."""
    return substrings.remove_repeated_passages(
        spark.read.parquet(args.documents), window=args.window
    )


def find_leaks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find benchmark items inside documents."""
    documents = spark.read.parquet(args.documents)
    benchmark = spark.read.parquet(args.benchmark)
    return decontamination.find_contamination(
        documents, benchmark, min_containment=args.threshold
    )


def redact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace personal data in documents by tags."""
    documents = deduplicate_by_id(spark.read.parquet(args.documents))
    return pii.redact(documents, pii.find_personal_data(documents))


def scan_licenses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the licence of every file of some repositories."""
    templates = args.templates and spark.read.parquet(args.templates)
    return licenses.scan_licenses(spark.read.parquet(args.files), templates=templates)


def pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pack documents into training sequences."""
    pieces = packing.pack_documents(
        spark.read.parquet(args.documents),
        tokenizer=args.tokenizer,
        sequence_length=args.length,
        end_id=args.end_id,
    )
    return packing.assemble_sequences(pieces, sequence_length=args.length)


def count_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the tokens of each document in flat token files."""
    return token_files.count_tokens(
        spark, args.tokens, separator=args.end_id, token_bytes=args.token_bytes
    )


def whiten(spark: SparkSession, args: Namespace) -> DataFrame:
    """Whiten embeddings."""
    return whiten_embeddings(
        spark.read.parquet(args.embeddings), components=args.components
    )


def group_spellings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Group the spellings of each word under its usual form."""
    words = extract_word_occurrences(
        spark.read.parquet(args.documents), min_length=args.min_length
    )
    return group_variants(words, min_length=args.min_length)


def find_toxic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score documents for toxicity by their nearest labelled examples."""
    return score_toxicity(
        spark.read.parquet(args.documents), spark.read.parquet(args.labels)
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(
        prog="keyloom.llm", description="Prepare a text corpus for training."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[SparkSession, Namespace], DataFrame], *paths: str
    ) -> ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        for path in (*paths, "output"):
            sub.add_argument(path, help=PATH_HELP[path])
        sub.set_defaults(command=command)
        return sub

    add(read_archives, "archives")
    add(write_archives, "pages", "archives")
    add(extract, "pages")
    add(judge, "documents").add_argument(
        "--host", default="source", help="the column that names a document's host"
    )
    add(group, "documents").add_argument(
        "--threshold", type=float, default=0.75, help="the least Jaccard similarity"
    )
    add(cut_repeats, "documents").add_argument(
        "--window", type=int, default=20, help="words in the shortest passage"
    )
    options = add(find_leaks, "documents", "benchmark")
    options.add_argument(
        "--threshold",
        type=float,
        default=0.75,
        help="the least share of an item's shingles",
    )
    add(redact, "documents")
    add(scan_licenses, "files").add_argument(
        "--templates", help="Parquet with license and text"
    )
    options = add(pack, "documents")
    options.add_argument(
        "--tokenizer", help="a tokenizers file (default: one in TOKENIZER_DIR)"
    )
    options.add_argument(
        "--length", type=int, default=4096, help="tokens in a sequence"
    )
    options.add_argument(
        "--end-id", type=int, default=2, help="the id that ends a document"
    )
    options = add(count_tokens, "tokens")
    options.add_argument(
        "--end-id", type=int, required=True, help="the id that ends a document"
    )
    options.add_argument("--token-bytes", type=int, default=2, help="bytes in an id")
    add(whiten, "embeddings").add_argument(
        "--components", type=int, help="how many to keep (default: all)"
    )
    add(group_spellings, "documents").add_argument(
        "--min-length", type=int, default=7, help="of the words to group"
    )
    add(find_toxic, "documents", "labels")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of what it stored."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = cluster_session()
    try:
        with temporary_tables(spark):
            overwrite_table(args.command(spark, args), args.output).show(PREVIEW_ROWS)
    except (ValueError, FileExistsError) as error:
        parser.error(str(error))
