"""Tests for Zstandard-compressed WARC files. All records, including the corrupt ones, are synthetic."""

import base64
import hashlib
import random
import struct

import pytest
import zstandard
from pyspark.sql import functions as F

from keyloom.llm import queries, warc
from tests.llm.samples import EDGE_CASE_TEXTS, PAGES_SCHEMA, collect_by_id, prose


def record(
    body,
    version=b"WARC/1.0",
    length=None,
    fields=b"WARC-Date: 2024-03-01T00:00:00Z\r\n",
    end=b"\r\n\r\n",
):
    header = b"%s\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\n%s" % (
        version,
        fields,
    )
    return (
        header
        + b"content-length: %d\r\n\r\n" % (len(body) if length is None else length)
        + body
        + end
    )


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def read(spark, folder, files, **options):
    """Write the files, read them back, and return each record's payload or error, grouped by file in offset order."""
    for name, content in files.items():
        (folder / name).write_bytes(content)
    results_by_file = {name: [] for name in files}
    for row in (
        warc.read_archives(spark, str(folder), **options).orderBy("offset").collect()
    ):
        results_by_file[row.file.rsplit("/", 1)[1]].append(
            row.error or bytes(row.payload)
        )
    return results_by_file


@pytest.mark.parametrize("split_bytes", [1000, 1 << 20])
def test_reads_archives_with_raw_compressed_or_no_dictionary(
    spark, tmp_path, split_bytes
):
    bodies = [prose(seed, 40).encode() for seed in range(200)] + [
        b"",
        warc.FRAME_MAGIC + b"\r\n\r\nWARC/1.0\r\n",
    ]
    records = [record(body) for body in bodies]
    dictionary = zstandard.train_dictionary(4096, records)
    frames = list(
        map(
            zstandard.ZstdCompressor(
                dict_data=dictionary, write_content_size=False
            ).compress,
            records,
        )
    )
    files = {
        "plain %41.warc.zst": make_skippable_frame(0x184D2A5D, dictionary.as_bytes())
        + b"".join(frames),
        "packed.warc.zst": make_skippable_frame(
            0x184D2A5D, zstandard.compress(dictionary.as_bytes())
        )
        + b"".join(frames),
        "none.warc.zst": make_skippable_frame(0x184D2A50, b"note").join(
            map(zstandard.compress, records)
        ),
    }
    actual = read(
        spark,
        tmp_path,
        files | {"empty.warc.zst": b"", "lost.warc.zst": frames[0]},
        split_bytes=split_bytes,
    )
    assert all(actual[name] == bodies for name in files)
    assert actual["empty.warc.zst"] == []
    assert "ictionary" in actual["lost.warc.zst"][0]


@pytest.mark.parametrize("split_bytes", [50, 1 << 20])
def test_corrupt_record_does_not_affect_adjacent_records(spark, tmp_path, split_bytes):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid_frame = compress(record(b"good"))
    corrupt_frames = {
        "version line": compress(record(b"x", version=b"HTTP/1.1")),
        "missing warc-date": compress(record(b"x", fields=b"")),
        "Content-Length": compress(record(b"x", length=2)),
        "block's": compress(record(b"x") * 2),
        "line breaks": compress(record(b"x", end=b"\r\n")),
        "warc-block-digest": compress(
            record(
                b"x", fields=b"WARC-Date: 2024\r\nWARC-Block-Digest:\r\n sha1:AAAA\r\n"
            )
        ),
        "exceeds": compress(record(b"x" * 5000)),
        "checksum": valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        "frame": b"garbage" * 2000,
    }
    files = {
        name: valid_frame + frame + valid_frame
        for name, frame in corrupt_frames.items()
    } | {"end": valid_frame + valid_frame[:-9]}
    actual = read(
        spark, tmp_path, files, max_record_bytes=1000, split_bytes=split_bytes
    )
    assert actual.pop("end") == [b"good", "frame is cut off"]
    for name, (before, error, after) in actual.items():
        assert before == after == b"good" and name in error


@pytest.mark.parametrize("split_bytes", [97, 5000, 100_000])
def test_splits_handle_nested_archives_and_multiple_dictionaries(
    spark, tmp_path, split_bytes
):
    rng = random.Random(0)
    inner_frame = zstandard.compress(record(b"inner"))
    nested_body = (
        b"".join(
            rng.randbytes(20_000) + zstandard.compress(record(rng.randbytes(99)))
            for _ in range(8)
        )
        + inner_frame
    )
    bodies, content = [], b""
    for part in range(2):
        part_bodies = [prose(f"{part}x{seed}", 40).encode() for seed in range(150)]
        dictionary = zstandard.train_dictionary(4096, list(map(record, part_bodies)))
        part_bodies[70:70] = [nested_body, b"a" * 400_000]
        frames = map(
            zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=part
            ).compress,
            map(record, part_bodies),
        )
        bodies = bodies + part_bodies
        content = (
            content
            + make_skippable_frame(0x184D2A5D, dictionary.as_bytes())
            + b"".join(frames)
        )
    assert content.count(warc.FRAME_MAGIC) > len(bodies)
    assert read(spark, tmp_path, {"joined": content}, split_bytes=split_bytes) == {
        "joined": bodies
    }


def test_large_file_is_split_evenly_across_partitions(spark, tmp_path):
    content = b"".join(
        zstandard.compress(record(prose(seed, 40).encode())) for seed in range(3000)
    )
    (tmp_path / "large.warc.zst").write_bytes(content)
    records_df = warc.read_archives(
        spark, str(tmp_path), split_bytes=len(content) // 100
    )
    partition_sizes = [
        count
        for _, count in records_df.groupBy(F.spark_partition_id().alias("task"))
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 1000


def test_pages_round_trip_and_records_support_random_access(spark, frame, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        prose(0, 1_000_000),
        *(prose(seed, 50) for seed in range(1, 300)),
    ]
    urls = [
        None,
        "http://a.example/ü\r\nWARC-Type: forged",
        *["http://a.example/?q=%20"] * len(texts),
    ]
    pages_df = frame(
        list(zip(range(-3, len(texts) - 3), urls, texts)), PAGES_SCHEMA
    ).repartition(2)
    files = warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=1).collect()
    assert sum(file.records for file in files) == len(texts)

    records = warc.read_archives(spark, str(tmp_path))
    records = records.orderBy(
        warc.extract_page_id(records.headers["warc-record-id"])
    ).collect()
    assert [bytes(row.payload).decode() for row in records] == [
        text or "" for text in texts
    ]
    assert {row.record_type for row in records} == {"response"}
    assert [row.headers["warc-target-uri"] for row in records[:3]] == [
        "about:blank",
        "http://a.example/%C3%BC%0D%0AWARC-Type:%20forged",
        "http://a.example/?q=%20",
    ]

    last = records[-1]
    content = (tmp_path / last.file.rsplit("/", 1)[1]).read_bytes()
    magic, length = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + length])
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    assert texts[-1].encode() in decompressor.decompress(
        content[last.offset : last.offset + last.frame_bytes]
    )


def test_write_rejects_non_empty_directory(frame, tmp_path):
    (tmp_path / "earlier").write_text("kept")
    with pytest.raises(FileExistsError):
        warc.write_archives(frame([(1, None, "x")], PAGES_SCHEMA), str(tmp_path))


def test_query_deduplicates_identical_payloads(spark, frame, stored_pages, tmp_path):
    pages = [
        *stored_pages,
        *((10**6 + i, None, text) for i, text in enumerate([None, "", "é", "é", "é"])),
    ]
    pages.append((-1, "http://copy.example", stored_pages[0].html))
    frame(pages, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = {page_id: (text or "").encode() for page_id, _, text in sorted(pages)}
    response_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = {
        page_id: (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in payloads.items()
    }
    result_df = queries.archived_pages(spark, str(tmp_path))
    assert (
        collect_by_id(
            result_df,
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            key="page_id",
        )
        == expected
    )
