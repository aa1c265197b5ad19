"""Read and write Zstandard-compressed web archives (``.warc.zst``).

Each file starts with a skippable frame containing a compression dictionary, which may itself be
compressed. Each record is stored in its own frame, so it can be located and decoded independently.

Files are divided into fixed-size byte ranges and read as frame-aligned *splits*. A candidate split
starts at the first magic number in its range and follows frame headers until it reaches the start of a
later candidate. A magic number can be a false positive, for example when a payload is itself an archive,
so only candidates that form a contiguous chain from the start of the file are kept.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keyloom import filesystem
from keyloom.llm.arrays import MAX_BATCH_BYTES, MAX_BATCH_ROWS, split_batches
from keyloom.llm.corpus import prepare_pages, get_shuffle_partitions
from keyloom.llm.files import (
    BUFFER_BYTES,
    StagedFile,
    list_files,
    open_file,
    commit_staged_files,
)
from keyloom.llm.joins import join_texts
from keyloom.scratch import materialize_lookup_table, materialize, stores_result

# Magic numbers for Zstandard frames, skippable frames, and the skippable frame that stores the dictionary.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
# Maximum frame header size and the run-length-encoded block type (RFC 8878).
FRAME_HEADER_BYTES = 18
RLE_BLOCK_TYPE = 1
# Header fields that the WARC standard requires in every record.
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
BLANK_LINE = b"\r\n\r\n"

DICTIONARY_BYTES = 32 << 10
# Each file's dictionary is trained on the leading bytes of its first pages. This only affects file size.
TRAINING_PAGES, TRAINING_BYTES = 256, 4096
# Compressed bytes to decode at a time. The decompressed size limit is checked after each chunk.
DECODE_CHUNK_BYTES = 4096

SPLIT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "dictionary": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    max_record_bytes: int = 1 << 30,
    split_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the archives at ``path`` into one row per record, in parallel splits of about ``split_bytes``.

    Each row has the ``file``, ``offset`` and ``frame_bytes`` of the frame, the ``record_type``, the
    ``headers`` and any ``http_headers`` keyed by lowercase name, and the ``payload``.

    Validates the version line, mandatory fields, Content-Length, record terminator, frame checksum and
    SHA-1 digests. A record that is invalid or exceeds ``max_record_bytes`` produces a row with its location
    and an ``error``, and reading resumes at the next frame. Empty files and directories produce no rows.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    splits = _plan_splits(list_files(spark, path), split_bytes)
    return splits.repartition(
        get_shuffle_partitions(splits), "file", "start"
    ).mapInArrow(
        partial(_read_splits, limit=max_record_bytes), from_arrow_schema(RECORD_SCHEMA)
    )


@stores_result
def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to a new or empty folder; return each ``file`` and its counts.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is
    written as a response record, and the rest as revisit records that keep only their HTTP headers. A null
    ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``. Characters that are invalid
    in a URI are percent-encoded. See ``corpus`` for other edge cases.
    """
    folder = filesystem.create_empty_directory(pages.sparkSession, folder)
    pages = prepare_pages(pages)
    digests = materialize(
        pages.where(F.octet_length("html") >= min_revisit_bytes).select(
            "page_id", F.unhex(F.sha2("html", 256)).alias("digest")
        )
    )
    digest_counts = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    revisits = digests.join(
        materialize_lookup_table(digest_counts.where("copies > 1")), "digest"
    ).where("page_id != original")
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return commit_staged_files(
        join_texts(
            pages, revisits.select("page_id", "original"), "page_id", "left"
        ).mapInArrow(
            partial(_write_archive, folder=folder, date=timestamp),
            "file string, draft string, records long, bytes long",
        )
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by ``write_archives``, or return null for other IDs."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _plan_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    """Return the frame-aligned ``start`` and ``stop`` of each split, with the offset of its active ``dictionary``."""
    split_chain_expr = """aggregate(guesses, slice(guesses, 1, 0), (chain, guess) ->
        if(guess.start = coalesce(try_element_at(chain, -1).stop, 0), array_append(chain, guess), chain))"""
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        files.where("length > 0")
        .selectExpr(
            "file", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS split"
        )
        .repartition(get_shuffle_partitions(files), "file", "split")
        .mapInArrow(
            partial(_find_candidate_splits, split_bytes=split_bytes),
            from_arrow_schema(SPLIT_SCHEMA),
        )
        .groupBy("file")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, stop, dictionary))) AS guesses"
            )
        )
        .selectExpr("file", f"inline({split_chain_expr})")
        .withColumn("dictionary", F.max("dictionary").over(preceding_window))
    )


def _find_candidate_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(byte_range["file"]) as source:
            if candidate := _FrameScanner(source).stretch(
                byte_range["split"], split_bytes
            ):
                yield pa.RecordBatch.from_pylist(
                    [{"file": byte_range["file"], **candidate._asdict()}], SPLIT_SCHEMA
                )


def _read_splits(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        file = split.pop("file")
        with open_file(file) as source:
            for row in _ArchiveReader(source, limit).records(_FileSplit(**split)):
                rows.append(row | {"file": file})
                batch_bytes += len(row.get("payload", b""))
                if batch_bytes >= MAX_BATCH_BYTES or len(rows) >= MAX_BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


class _FileSplit(NamedTuple):
    start: int
    stop: int
    dictionary: int | None


class _FrameScanner:
    """Buffered scanner that finds frame boundaries in a file without decompressing it."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source, self._size = source, source.size()
        self._buffer, self._buffer_offset = b"", 0

    def stretch(self, range_start: int, split_bytes: int) -> _FileSplit | None:
        """Return the candidate split for a byte range, or None if no frame starts in it.

        The split extends from the first frame in this range to the first frame in a later range, or to the
        end of the file. It includes the offset of the last dictionary encountered.
        """
        start = (
            self._next_frame(range_start, range_start + split_bytes)
            if range_start
            else 0
        )
        if start >= min(range_start + split_bytes, self._size):
            return None
        offset, dictionary_offset = start, None
        while offset < self._size and range_start + split_bytes < self._size:
            if self._number(offset, 4) == DICTIONARY_MAGIC:
                dictionary_offset = offset
            offset = self._frame_end(offset) or self._next_frame(offset + 1, self._size)
            if (
                offset >= range_start + split_bytes
                and self._read(offset, 4) == FRAME_MAGIC
            ):
                range_start = offset - offset % split_bytes
                if self._next_frame(range_start, offset) == offset:
                    return _FileSplit(start, offset, dictionary_offset)
        return _FileSplit(start, self._size, dictionary_offset)

    def _frame_end(self, offset: int) -> int | None:
        """Return the end of the frame at ``offset`` using only its headers, or None if they are invalid."""
        if self._number(offset, 4) in SKIPPABLE_MAGICS:
            end = offset + 8 + self._number(offset + 4, 4)
            return end if end <= self._size else None
        header = self._read(offset, FRAME_HEADER_BYTES)
        try:
            checksum_bytes = 4 * zstandard.get_frame_parameters(header).has_checksum
        except zstandard.ZstdError:
            return None
        end = offset + zstandard.frame_header_size(header)
        is_last = False
        while not is_last and end < self._size:
            block_header = self._number(end, 3)
            end = (
                end
                + 3
                + (1 if block_header >> 1 & 3 == RLE_BLOCK_TYPE else block_header >> 3)
            )
            is_last = block_header & 1
        end += checksum_bytes
        has_next_frame = (
            self._read(end, 4) == FRAME_MAGIC
            or self._number(end, 4) in SKIPPABLE_MAGICS
        )
        return end if has_next_frame or end == self._size else None

    def _next_frame(self, offset: int, stop: int) -> int:
        """Return the offset of the first frame magic number in ``[offset, stop)``, or ``stop`` if there is none."""
        while offset < min(stop, self._size):
            if (
                index := self._read(offset, DECODE_CHUNK_BYTES + len(FRAME_MAGIC)).find(
                    FRAME_MAGIC
                )
            ) >= 0:
                return min(offset + index, stop)
            offset += DECODE_CHUNK_BYTES
        return stop

    def _number(self, offset: int, length: int) -> int:
        return int.from_bytes(self._read(offset, length), "little")

    def _read(self, offset: int, length: int) -> bytes:
        if offset >= self._size:
            return b""
        length = min(length, self._size - offset)
        start = offset - self._buffer_offset
        if start < 0 or start + length > len(self._buffer):
            self._buffer, self._buffer_offset = (
                self._source.read_at(max(length, BUFFER_BYTES), offset),
                offset,
            )
            start = 0
        return self._buffer[start : start + length]


class _ArchiveReader(_FrameScanner):
    """Reader that decompresses and parses the WARC records in a file."""

    def __init__(self, source: pa.NativeFile, limit: int) -> None:
        super().__init__(source)
        self._limit = limit
        self._decompressor = zstandard.ZstdDecompressor()

    def records(self, split: _FileSplit) -> Iterator[dict]:
        if split.dictionary is not None:
            # A corrupt dictionary is reported by the split that contains it.
            with suppress(ValueError, zstandard.ZstdError):
                self._skip(split.dictionary)
        offset = split.start
        while offset < split.stop:
            end = record = None
            try:
                if not (end := self._skip(offset)):
                    content, end = self._decode(offset)
                    record = _parse_record(content)
            except (ValueError, zstandard.ZstdError) as error:
                record, end = {"error": str(error)}, end or self._next_frame(
                    offset + 1, split.stop
                )
            if record:
                yield record | {"offset": offset, "frame_bytes": end - offset}
            offset = end

    def _skip(self, offset: int) -> int | None:
        """Return the end of the frame at ``offset`` if it is skippable, loading any dictionary for later frames."""
        magic, length = struct.unpack("<II", self._read(offset, 8).ljust(8, b"\0"))
        if magic not in SKIPPABLE_MAGICS:
            return None
        if length > min(self._limit, self._size - offset - 8):
            raise ValueError("skippable frame is cut off or too large")
        if magic == DICTIONARY_MAGIC:
            self._decompressor = zstandard.ZstdDecompressor()
            content = self._read(offset + 8, length)
            if content.startswith(FRAME_MAGIC):
                content = self._decode(offset + 8)[0]
            self._decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )
        return offset + 8 + length

    def _decode(self, offset: int) -> tuple[bytes, int]:
        """Decompress the frame at ``offset`` and return its content and end offset."""
        decoder = self._decompressor.decompressobj()
        content = bytearray()
        while not decoder.eof:
            if not (chunk := self._read(offset, DECODE_CHUNK_BYTES)):
                raise ValueError("frame is cut off")
            offset += len(chunk)
            content += decoder.decompress(chunk)
            if len(content) > self._limit:
                raise ValueError(f"record exceeds {self._limit} bytes")
        return bytes(content), offset - len(decoder.unused_data)


def _parse_record(record: bytes) -> dict:
    """Parse and validate a WARC record."""
    raw_headers, _, body = record.partition(BLANK_LINE)
    version, headers = _fields(raw_headers)
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("no WARC version line")
    if missing := [name for name in MANDATORY_FIELDS if not headers.get(name)]:
        raise ValueError(f"missing {', '.join(missing)}")
    if not body.endswith(BLANK_LINE):
        raise ValueError("record does not end in two line breaks")
    block = payload = body.removesuffix(BLANK_LINE)
    if not re.fullmatch(f"0*{len(block)}", headers["content-length"]):
        raise ValueError(f"Content-Length is not the block's {len(block)} bytes")

    http_headers = None
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, payload = (*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b"")[
            :2
        ]
        http_headers = _fields(raw_http_headers)[1]
    # For revisit, segmented, truncated and chunked records, the payload digest is not computed over the stored bytes.
    can_verify_payload = headers[
        "warc-type"
    ] != "revisit" and "transfer-encoding" not in (http_headers or ())
    if can_verify_payload and not headers.keys() & {
        "warc-segment-number",
        "warc-truncated",
    }:
        _check_digest(headers, "warc-payload-digest", payload)
    _check_digest(headers, "warc-block-digest", block)
    return {
        "record_type": headers["warc-type"],
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _fields(raw_headers: bytes) -> tuple[str, dict[str, str]]:
    """Parse a header block into its start line and fields, joining folded lines and repeated fields."""
    start_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line.strip(), fields


def _check_digest(headers: dict[str, str], field: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(field, "").upper().partition(":")
    if (
        algorithm == "SHA1"
        and expected != _compute_digest(data)
        and expected.lower() != hashlib.sha1(data).hexdigest()
    ):
        raise ValueError(f"{field} does not match")


def _compute_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write one partition of pages to a single archive."""
    output, record_count = None, 0
    for batch in split_batches(batches, "html"):
        records = [_serialize_record(date=date, **page) for page in batch.to_pylist()]
        if output is None:
            output = StagedFile(folder, ".warc.zst")
            dictionary = _train_dictionary(records)
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=True
            )
            if dictionary is not None:
                compressed_dict = zstandard.ZstdCompressor(
                    write_checksum=True
                ).compress(dictionary.as_bytes())
                output.stream.write(
                    struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict))
                    + compressed_dict
                )
        output.stream.write(b"".join(map(compressor.compress, records)))
        record_count += len(records)
    if output:
        file_size = output.stream.tell()
        output.stream.close()
        yield pa.record_batch(
            {**output.names(1), "records": [record_count], "bytes": [file_size]}
        )


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on ``records``, or return None if there are too few samples."""
    samples = [record[:TRAINING_BYTES] for record in records[:TRAINING_PAGES]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8, f=16)
    except zstandard.ZstdError:
        return None


def _serialize_record(
    page_id: int, url: str | None, html: str, original: int | None, date: str
) -> bytes:
    payload = html.encode()
    digest = _compute_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        block += payload
    else:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = f"<urn:page:{original}:{digest}>"
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE
