"""Flat token files: little-endian ids with a separator after each document, and no index.

To count tokens per document, files are split into blocks regardless of document boundaries. Each
block is scanned for separators independently. A prefix scan then computes, for each block, the number
of preceding documents and the start offset of its first document, which may be many blocks earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom import filesystem
from keyloom.llm.arrays import split_batches
from keyloom.llm.corpus import prepare_documents, get_shuffle_partitions
from keyloom.llm.files import StagedFile, list_files, open_file, commit_staged_files
from keyloom.llm.scan import prefix_scan
from keyloom.llm.tokens import Encoder, get_default_tokenizer_path
from keyloom.scratch import materialize, stores_result

# Number of consecutive blocks of a file that one task processes in the prefix scan.
STITCHED_BLOCKS = 256


@stores_result
def count_tokens(
    spark: SparkSession,
    path: str,
    *,
    separator: int,
    token_bytes: int = 2,
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Index the token files at ``path``, returning one row per document. Files may be of any size.

    Returns ``file``, ``doc_index`` within that file, the token offset ``start``, ``n_tokens`` excluding
    the separator, and ``terminated``. Two consecutive separators delimit an empty document. Tokens
    after the last separator form an unterminated document. An empty file or directory produces no
    rows, and a file truncated mid-token raises an error.
    """
    if (
        token_bytes not in (1, 2, 4, 8)
        or not 0 <= separator < 256**token_bytes
        or block_tokens < 1
    ):
        raise ValueError(
            "tokens need 1, 2, 4 or 8 bytes that can hold the separator, and blocks a positive size"
        )
    truncation_error = F.raise_error(
        F.concat("file", F.lit(f" is not a whole number of {token_bytes}-byte tokens"))
    )
    token_count = F.when(
        F.col("length") % token_bytes == 0, F.expr(f"length DIV {token_bytes}")
    ).otherwise(truncation_error)
    files = list_files(spark, path)
    blocks = materialize(
        files.filter("length > 0")
        .select("file", token_count.alias("size"))
        .withColumn(
            "first", F.explode(F.expr(f"sequence(0L, size - 1, {block_tokens}L)"))
        )
        .repartition(get_shuffle_partitions(files), "file", "first")
        .mapInArrow(
            partial(
                _find_document_ends,
                separator=separator,
                dtype=np.dtype(f"<u{token_bytes}"),
                block_tokens=block_tokens,
            ),
            "file string, size long, first long, ends array<long>",
        )
        .selectExpr(
            "*",
            f"first DIV {block_tokens * STITCHED_BLOCKS} AS part",
            "size(ends) AS documents",
            "array_max(ends) AS last_end",
        )
    )
    return (
        prefix_scan(
            blocks, ["first"], sums=["documents"], maxima=["last_end"], by=["file"]
        )
        .withColumn(
            "previous",
            F.expr(
                "slice(array_prepend(ends, coalesce(last_end_before, -1L)), 1, documents)"
            ),
        )
        .select(
            "file",
            "size",
            "documents_before",
            F.posexplode(F.arrays_zip("previous", "ends")),
        )
        .selectExpr(
            "file",
            "documents_before + pos AS doc_index",
            "col.previous + 1 AS start",
            "col.ends - col.previous - 1 AS n_tokens",
            "col.ends < size AS terminated",
        )
    )


def write_token_files(
    documents: DataFrame, folder: str, *, separator: int, tokenizer: str | None = None
) -> DataFrame:
    """Tokenise documents into flat files in a new or empty directory, using 2 bytes per id, or 4 if needed.

    Returns the ``file`` and ``doc_index`` of each ``doc_id``. Special token strings are encoded as plain
    text, so any special token can be the ``separator``. A separator id that occurs in an encoded text
    raises an error. Null or empty text is written as just a separator. See ``corpus`` for other input
    edge cases.
    """
    spark = documents.sparkSession
    encoder = Encoder(
        spark, tokenizer or get_default_tokenizer_path(), separator, plain_specials=True
    )
    write_partition = partial(
        _write_tokens,
        encoder=encoder,
        folder=filesystem.create_empty_directory(spark, folder),
    )
    return commit_staged_files(
        prepare_documents(documents).mapInArrow(
            write_partition, "doc_id long, doc_index long, file string, draft string"
        )
    )


def _find_document_ends(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Append ``ends`` to each block: the token offsets in the file where documents end, at a separator or EOF."""
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            start = block["first"]
            num_tokens = min(block_tokens, block["size"] - block["first"])
            with open_file(block["file"]) as source:
                tokens = np.frombuffer(
                    source.read_at(num_tokens * dtype.itemsize, start * dtype.itemsize),
                    dtype,
                    num_tokens,
                )
            ends = np.flatnonzero(tokens == separator) + start
            if start + num_tokens == block["size"] and tokens[-1] != separator:
                ends = np.append(ends, block["size"])
            yield batch.slice(row_index, 1).append_column("ends", pa.array([ends]))


def _write_tokens(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, folder: str
) -> Iterator[pa.RecordBatch]:
    staged_file, rows_written = None, 0
    for batch in split_batches(batches, "text"):
        token_ids = encoder.encode(batch["text"])[0]
        num_rows = batch.num_rows
        if np.count_nonzero(token_ids == encoder.end_id) != num_rows:
            raise ValueError(
                f"id {encoder.end_id} occurs in a text, so it cannot separate documents"
            )
        staged_file = staged_file or StagedFile(folder, ".tokens")
        staged_file.stream.write(token_ids)
        doc_indices = np.arange(rows_written, rows_written + num_rows)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "doc_index": doc_indices,
                **staged_file.names(num_rows),
            }
        )
        rows_written += num_rows
    if staged_file:
        staged_file.stream.close()
