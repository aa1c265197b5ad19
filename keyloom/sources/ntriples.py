"""Read and write N-Triples, including the compact form ``<s><p><o>.`` with relative IRIs.

Parsing uses built-in Spark expressions, and large files are split across tasks like any text file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.terms import is_literal, extract_literal_text
from keyloom.sources.parsed import ParseResult

# Line grammar. Whitespace between terms is optional.
IRI = r"<[^>]*+>"
BLANK_NODE = r"_:[^\s<]*[^\s<.]"
LITERAL = rf'"[^"\\]*+(?:\\.[^"\\]*+)*+"(?:@[A-Za-z0-9-]++|\^\^{IRI})?'
LINE_START = rf"(?s)\A\s*+({IRI}|{BLANK_NODE})\s*+<([^>]*+)>"
TRIPLE_LINE = rf"{LINE_START}\s*+({IRI}|{BLANK_NODE}|{LITERAL})\s*+\.\s*+(?:#.*+)?\z"
SKIPPED_LINE = r"\A\s*+(?:#|\z)"

# Escape sequences in literals. Only those that represent a Unicode scalar value are decoded.
HEX = "[0-9A-Fa-f]"
SURROGATE = "[Dd][89A-Fa-f]"
CODE_POINT_ESCAPE = (
    rf"\\u[Dd][89ABab]{HEX}{{2}}\\u[Dd][C-Fc-f]{HEX}{{2}}"
    rf"|\\u(?!{SURROGATE}){HEX}{{4}}"
    rf"|\\U(?!0000{SURROGATE})00(?:0{HEX}|10){HEX}{{4}}"
)
CHARACTER_ESCAPES = {
    "t": "\t",
    "b": "\b",
    "n": "\n",
    "r": "\r",
    "f": "\f",
    '"': '"',
    "'": "'",
    "\\": "\\",
}


def read_lines(spark: SparkSession, path: str, partitions: str = "") -> DataFrame:
    """Read text files into ``line`` and ``source`` (file path) columns.

    ``partitions`` is the DDL schema of any ``name=value`` partition directories, e.g. ``"dataset string"``.
    """
    if partitions and not spark.read.text(path).inputFiles():
        # With no partition directories to discover, Spark would treat partition columns as data columns.
        return spark.createDataFrame([], f"line string, {partitions}, source string")
    return _with_source(
        spark.read.schema(_text_schema(partitions)).text(path, lineSep="\n")
    )


def stream_lines(
    spark: SparkSession, path: str, partitions: str = "", **options: object
) -> DataFrame:
    """Stream text files as they arrive in a directory, with the same columns as ``read_lines``."""
    reader = spark.readStream.schema(_text_schema(partitions)).options(**options)
    return _with_source(reader.text(path, lineSep="\n"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files like ``read_lines``, adding a per-file ``line_no``. Requires a shuffle."""
    split_keys = ["source", "split"]
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS source",
        "_metadata.file_block_start AS split",
        "value AS line",
    )
    # The first window orders the splits within a file, the second the lines within a split.
    file_window = Window.partitionBy("source").orderBy("split")
    split_window = Window.partitionBy(*split_keys).orderBy("arrival")
    offsets = (
        lines.groupBy(*split_keys)
        .count()
        .select(
            *split_keys,
            (F.sum("count").over(file_window) - F.col("count")).alias("offset"),
        )
    )
    return (
        lines.withColumn("arrival", F.monotonically_increasing_id())
        .join(offsets, split_keys)
        .select(
            "source",
            (F.col("offset") + F.row_number().over(split_window)).alias("line_no"),
            "line",
        )
    )


def _text_schema(partitions: str) -> str:
    return f"value string, {partitions}" if partitions else "value string"


def _with_source(df: DataFrame) -> DataFrame:
    return df.withColumn("source", F.col("_metadata.file_path")).withColumnRenamed(
        "value", "line"
    )


def read_ntriples(
    spark: SparkSession,
    path: str,
    *,
    partitions: str = "",
    drop_malformed: bool = False,
) -> ParseResult:
    """Read N-Triples files. A malformed line fails the job unless ``drop_malformed`` is set."""
    return parse_ntriples(
        read_lines(spark, path, partitions), drop_malformed=drop_malformed
    )


def parse_ntriples(lines: DataFrame, *, drop_malformed: bool = False) -> ParseResult:
    """Parse the ``line`` column of ``lines``. Comments and blank lines are skipped."""
    line = F.col("line")
    is_triple = line.rlike(TRIPLE_LINE)
    if not drop_malformed:
        parse_error = F.raise_error(
            F.concat(
                F.lit("malformed N-Triples line: "), F.to_json(F.struct(*lines.columns))
            )
        )
        is_triple = (
            F.when(is_triple, True)
            .when(line.rlike(SKIPPED_LINE), False)
            .otherwise(parse_error)
        )
    terms = {
        "subject": F.regexp_extract(line, LINE_START, 1),
        "predicate": F.regexp_extract(line, LINE_START, 2),
        "object": F.regexp_extract(line, TRIPLE_LINE, 3),
    }
    triples = (
        lines.filter(is_triple)
        .withColumns(terms)
        .withColumn("object", _unescape_literal(F.col("object")))
    )
    return ParseResult(
        triples.drop("line"), lines.filter(_classify_line(line) == "malformed")
    )


def write_ntriples(triples: DataFrame, path: str) -> None:
    """Write RDF triples to the new directory ``path`` as part files of a single N-Triples document.

    Raises ``ValueError`` before writing if any triple could not be read back, e.g. one with raw table values.
    """
    escaped_triples = triples.filter("object IS NOT NULL").withColumn(
        "object", _escape_literal(F.col("object"))
    )
    line = F.format_string("%s <%s> %s .", "subject", "predicate", "object")
    is_valid = (
        F.col("subject").rlike(rf"\A(?:{IRI}|{BLANK_NODE})\z")
        & ~F.col("predicate").contains(">")
        & F.col("object").rlike(rf"\A(?:{IRI}|{BLANK_NODE}|{LITERAL})\z")
        & ~line.rlike(r"[\r\n]")
    )
    if (
        invalid_row := escaped_triples.filter(~is_valid.eqNullSafe(True))
        .select(F.left(line, F.lit(200)))
        .first()
    ):
        raise ValueError(f"not a triple of RDF terms: {invalid_row[0]}")
    escaped_triples.select(line).write.text(path)


def count_lines(lines: DataFrame, group_by: Sequence[str] = ("source",)) -> DataFrame:
    """Count numbered lines of each kind and find the ``first_malformed`` line number, per file by default."""
    return (
        lines.withColumn("kind", _classify_line(F.col("line")))
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("total_lines"),
            *(
                F.count_if(F.col("kind") == kind).alias(f"{kind}_lines")
                for kind in ("triple", "skipped", "malformed")
            ),
            F.expr("min(line_no) FILTER (WHERE kind = 'malformed') AS first_malformed"),
        )
    )


def _classify_line(line: Column) -> Column:
    return (
        F.when(line.rlike(TRIPLE_LINE), "triple")
        .when(line.rlike(SKIPPED_LINE), "skipped")
        .otherwise("malformed")
    )


def _escape_literal(term: Column) -> Column:
    """Escape double quotes, backslashes, line feeds and carriage returns in a literal."""
    text = F.regexp_replace(extract_literal_text(term), r'["\\]', r"\\$0")
    text = F.replace(
        F.replace(text, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r")
    )
    literal = F.concat(F.lit('"'), text, F.lit('"'), F.substring_index(term, '"', -1))
    return F.when(is_literal(term), literal).otherwise(term)


def _unescape_literal(term: Column) -> Column:
    """Decode a literal's escapes in one left-to-right pass. The language tag or datatype is the last token."""
    tokens = F.regexp_extract_all(
        term, F.lit(rf'(?s)\A"|{CODE_POINT_ESCAPE}|\\.|[^\\"]++|".*+'), 0
    )
    has_escapes = term.startswith('"') & term.contains("\\")
    return F.when(
        has_escapes, F.array_join(F.transform(tokens, _decode_escape), "")
    ).otherwise(term)


def _decode_escape(token: Column) -> Column:
    escape_map = F.create_map(
        *(
            F.lit(text)
            for name, char in CHARACTER_ESCAPES.items()
            for text in ("\\" + name, char)
        )
    )
    utf16 = F.unhex(F.replace(token, F.lit("\\u"), F.lit("")))
    # Prepend a byte order mark so that an escaped U+FEFF is not mistaken for one.
    utf32 = F.unhex(F.replace(token, F.lit("\\U"), F.lit("0000FEFF")))
    return (
        F.when(~token.startswith("\\"), token)
        .when(
            F.length(token) == 2, F.coalesce(F.try_element_at(escape_map, token), token)
        )
        .when(token.startswith("\\u"), F.decode(utf16, "UTF-16BE"))
        .otherwise(F.decode(utf32, "UTF-32"))
    )
