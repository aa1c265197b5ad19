"""Tests for reading and writing N-Triples. All lines are synthetic, and some are intentionally malformed."""

import random

import pytest
from pyspark.errors import SparkRuntimeException

from keyloom import read_ntriples
from keyloom.sources.ntriples import (
    count_lines,
    parse_ntriples,
    read_numbered_lines,
    write_ntriples,
)
from tests.helpers import to_multiset, rows

LINES_SCHEMA = "source string, line string"
TRIPLE_COLUMNS = ("subject", "predicate", "object")

GOOD_LINES = {
    "<f1><actor><A.Name>.": ("<f1>", "actor", "<A.Name>"),
    "\t<s> <http://x.example/p#q> <a b%20> . # note\r": (
        "<s>",
        "http://x.example/p#q",
        "<a b%20>",
    ),
    "_:a.b<p>_:c.d.": ("_:a.b", "p", "_:c.d"),
    "<><><>.": ("<>", "", "<>"),
    '<s> <p> "" .': ("<s>", "p", '""'),
    '<s> <p> "a . # b"@en-GB .': ("<s>", "p", '"a . # b"@en-GB'),
    '<s> <p> "x\ry\u2028z" .': ("<s>", "p", '"x\ry\u2028z"'),
    r'<s> <p> "\t\b\n\r\f\"\'\\" .': ("<s>", "p", '"\t\b\n\r\f"\'\\"'),
    r'<s> <p> "\u00e9\U0001F600\uD83D\uDE00\uFEFF\U0000FEFF" .': (
        "<s>",
        "p",
        '"é😀😀\ufeff\ufeff"',
    ),
    r'<s> <p> "\\n \u005Cn \\u0041" .': ("<s>", "p", r'"\n \n \u0041"'),
    r'<s> <p> "\q \u12G4 \uD800 \U00110000" .': (
        "<s>",
        "p",
        r'"\q \u12G4 \uD800 \U00110000"',
    ),
    r'<\u0041> <\n> "\n"^^<t\n"> .': (r"<\u0041>", r"\n", '"\n"^^<t\\n">'),
}
SKIPPED_LINES = ["", " \t\r", "# comment", "  # <s> <p> <o> ."]
MALFORMED_LINES = [
    "<s> <p> <o>",
    "<s> <p> .",
    "<s> <p> <o> <g> .",
    "<s> <p> 12 .",
    '<s> <p> "a "b" c" .',
    r'<s> <p> "cut\" .',
    '<s> <p> "x"@ .',
    '"s" <p> <o> .',
    "<s> _:p <o> .",
    "_:a. <p> <o> .",
    "_: <p> <o> .",
    "<s> <p> <o> . more",
    "@prefix p: <x> .",
    "\u00a0",
]


def test_lines_are_parsed_skipped_or_rejected(frame):
    lines_df = frame(
        [(line, line) for line in [*GOOD_LINES, *SKIPPED_LINES, *MALFORMED_LINES]],
        LINES_SCHEMA,
    )
    parsed = parse_ntriples(lines_df, drop_malformed=True)
    assert {
        row.source: tuple(row[1:]) for row in parsed.triples.collect()
    } == GOOD_LINES
    assert rows(parsed.rejected, "line") == to_multiset(
        [line] for line in MALFORMED_LINES
    )


def test_reads_triples_from_files(spark, tmp_path):
    (tmp_path / "graph.nt").write_bytes(
        "\n".join([*SKIPPED_LINES, *GOOD_LINES]).encode()
    )
    assert rows(
        read_ntriples(spark, str(tmp_path)).triples, *TRIPLE_COLUMNS
    ) == to_multiset(GOOD_LINES.values())


def test_partition_columns_exist_with_or_without_partition_directories(spark, tmp_path):
    assert (
        read_ntriples(spark, str(tmp_path), partitions="day int")
        .triples.select("day")
        .isEmpty()
    )
    (tmp_path / "day=7").mkdir()
    (tmp_path / "day=7" / "graph.nt").write_text("<s> <p> <o> .")
    assert rows(
        read_ntriples(spark, str(tmp_path), partitions="day int").triples, "day"
    ) == to_multiset([[7]])


def test_malformed_line_raises_with_filename_by_default(spark, tmp_path):
    (tmp_path / "broken.nt").write_text("<s> <p> <o> .\n<s> <p> 12 .\n")
    with pytest.raises(
        SparkRuntimeException, match=r"malformed N-Triples line.*12.*broken\.nt"
    ):
        read_ntriples(spark, str(tmp_path)).triples.count()


def test_long_literal_is_decoded_without_truncation(frame):
    parsed = parse_ntriples(
        frame([("file", '<s> <p> "' + r"ab\n\u00e9" * 30_000 + '" .')], LINES_SCHEMA)
    )
    assert parsed.triples.first().object == '"' + "ab\né" * 30_000 + '"'


def test_write_read_round_trip_preserves_triples(spark, frame, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices('"\\\n\r\t #.<>@^un0é😀', k=rng.randrange(9)))
        for _ in range(500)
    ]
    graph = [
        ("_:b", "p", f'"{text}"{rng.choice(["", "@en", "^^<t>"])}') for text in texts
    ] + [("<s>", "p", "<o>")]
    write_ntriples(frame([*graph, ("<s>", "p", None)]), f"{tmp_path}/out")
    assert rows(
        read_ntriples(spark, f"{tmp_path}/out").triples, *TRIPLE_COLUMNS
    ) == to_multiset(graph)


def test_blank_nodes_are_scoped_to_source_file(frame):
    lines = [
        ("one", "_:b <p> _:b ."),
        ("one", '_:b <q> "_:b" .'),
        ("two", "_:b <p> <o> ."),
    ]
    first_row, second_row, other_file_row = (
        parse_ntriples(frame(lines, LINES_SCHEMA)).graph().collect()
    )
    assert (
        first_row.subject
        == first_row.object
        == second_row.subject
        != other_file_row.subject
    )
    assert other_file_row.subject.startswith("_:") and second_row.object == '"_:b"'


def test_part_files_in_same_directory_share_blank_nodes(frame):
    lines = [
        (path, "_:b <p> <o> .")
        for path in ("dumps/a/part-0", "dumps/a/part-1", "dumps/b/part-0")
    ]
    first_row, second_row, other_dump_row = (
        parse_ntriples(frame(lines, LINES_SCHEMA)).graph(in_parts=True).collect()
    )
    assert first_row.subject == second_row.subject != other_dump_row.subject


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [
        f"<s> <p> <{line_no}> ." if line_no % 700 else "broken"
        for line_no in range(1, 3001)
    ]
    (tmp_path / "long.nt").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        numbered_df = read_numbered_lines(spark, str(tmp_path))
        assert rows(numbered_df, "line_no", "line") == to_multiset(enumerate(lines, 1))
        assert rows(count_lines(numbered_df).drop("source")) == to_multiset(
            [(3000, 2996, 0, 4, 700)]
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "triple",
    [
        ("orders/0", "p", '"x"'),
        ("<s>", "p", "85"),
        ("<s>", "a>b", "<o>"),
        ("<s\n>", "p", "<o>"),
        (None, "p", "<o>"),
    ],
)
def test_invalid_rdf_terms_raise_without_writing_output(frame, tmp_path, triple):
    with pytest.raises(ValueError, match="not a triple of RDF terms"):
        write_ntriples(frame([("<s>", "p", "<o>"), triple]), f"{tmp_path}/export")
    assert not list(tmp_path.iterdir())
