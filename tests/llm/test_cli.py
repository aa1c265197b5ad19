"""Tests for the corpus CLI commands."""

import pytest

from keyloom.llm import cli
from keyloom.sources.store import StoredTable
from tests.helpers import to_multiset, rows
from tests.llm.samples import PAGES_SCHEMA


def test_pages_round_trip_through_archives(spark, frame, tmp_path):
    pages_path, archives_path, output_path = (
        str(tmp_path / name) for name in ("pages", "archives", "output")
    )
    frame([(1, "http://a.example", "<p>text")], PAGES_SCHEMA).write.parquet(pages_path)
    cli.main(["write-archives", pages_path, archives_path, f"{tmp_path}/written"])
    cli.main(["read-archives", archives_path, output_path])
    assert rows(
        StoredTable(spark, output_path).read(), "record_type", "payload"
    ) == to_multiset([("response", b"<p>text")])


def test_invalid_argument_exits_with_error_message(documents, tmp_path, capsys):
    documents(["text"]).write.parquet(f"{tmp_path}/documents")
    with pytest.raises(SystemExit):
        cli.main(
            [
                "cut-repeats",
                f"{tmp_path}/documents",
                f"{tmp_path}/output",
                "--window",
                "0",
            ]
        )
    assert "window must be positive" in capsys.readouterr().err


def test_embeddings_are_whitened(spark, frame, tmp_path):
    frame([([1.0],), ([5.0],)], "embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings"
    )
    cli.main(["whiten", f"{tmp_path}/embeddings", f"{tmp_path}/output"])
    assert rows(StoredTable(spark, f"{tmp_path}/output").read()) == to_multiset(
        [([-1.0],), ([1.0],)]
    )
