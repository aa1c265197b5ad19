"""Extract candidate PII spans and build their classifier features.

Each candidate has a ``kind``, a ``value``, offsets, and ``before`` and ``after`` context. It never ends inside
a token. Name boundaries are resolved downstream, so every n-gram in a ``run`` of capitalised tokens is a
candidate. Capitalisation is uninformative in long runs, such as all-caps text, so there an n-gram must also
start with a given name, follow a title or end the run.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.corpus import get_shuffle_partitions

# Characters of context kept on each side of a candidate.
CONTEXT_CHARS = 48
# Maximum tokens per name. Longer names are detected as multiple spans.
MAX_NAME_TOKENS = 5

# Secret tokens are delimited by whitespace, quotes and brackets; assigned values only by whitespace and quotes.
IN_TOKEN = r"""[^\s"'`=:(),;<>\[\]{}|]"""
IN_VALUE = r"""[^\s"'`]"""
TITLES = "Dr Hr Mlle Mme Mr Mrs Ms Mx Prof Rev Sr Sra Srta".split()
NAME_PARTICLES = "al bin da de del della der di du la le van von".split()
# Match what follows the leading capital of a title, an initial, or a word such as "McDonald", "O'Brien" or "Jean-Luc".
ABBREVIATION_TAIL_PATTERN = rf"\p{{Ll}}{{0,3}}+\.(?= \p{{Lu}})(?<=(?<!\p{{L}})(?:{'|'.join(TITLES)}|\p{{Lu}})\.)"
FULL_WORD_TAIL_PATTERN = r"[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]*+){0,3}+(?![\d_@])"
TOKEN_TAIL_PATTERN = f"(?:{ABBREVIATION_TAIL_PATTERN}|{FULL_WORD_TAIL_PATTERN})"
NEXT_TOKEN_PATTERN = (
    rf"(?: (?:(?:{'|'.join(NAME_PARTICLES)}) ){{0,2}}\p{{Lu}}{TOKEN_TAIL_PATTERN})"
)


class CandidatePattern(NamedTuple):
    """A regex for candidates of one ``kind``, applied only to texts that match the ``hint`` prefilter."""

    kind: str
    hint: str
    regex: str


# Possessive quantifiers and lookbehinds keep matching linear-time and non-recursive on any input.
PATTERNS = [
    CandidatePattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidatePattern("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidatePattern("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9]){13,}+"),
    CandidatePattern("phone", "[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
    CandidatePattern(
        "local_phone",
        "[0-9]",
        r"(?<![\w+.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
    ),
    CandidatePattern("ssn", "[0-9]", r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"),
    CandidatePattern(
        "iban", "[0-9]", r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    CandidatePattern(
        "birth_date",
        "[0-9]",
        r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?![\w-])",
    ),
    CandidatePattern("address", "[0-9]", r"(?<![\w.-])\d{1,5}(?: \p{Lu}\p{Ll}++){2,3}"),
    # A token that mixes letters and digits, or consists of 20 uppercase letters.
    CandidatePattern(
        "secret",
        "[0-9A-Z](?:(?<=[0-9])|[A-Z]{19})",
        rf"(?<!{IN_TOKEN})(?={IN_TOKEN}{{8}})(?:[A-Z]{{20}}(?!\w)"
        rf"|(?={IN_TOKEN}*?\d)(?={IN_TOKEN}*?[A-Za-z]){IN_TOKEN}+(?<![.?])(?:==?(?!{IN_TOKEN}))?)",
    ),
    # The right-hand side of an assignment.
    CandidatePattern(
        "secret",
        "[=:]",
        rf"""(?<=[=:] ?["']?)(?:(?<=")[^"\n]{{4,200}}+(?=")|(?!//|=){IN_VALUE}{{6,}}(?<![.,;)]))""",
    ),
    # A run of capitalised tokens, or a single capitalised token that does not start a sentence.
    CandidatePattern(
        "name",
        r"\p{Lu}",
        rf"\p{{Lu}}(?<![\p{{L}}\p{{M}}\d_-].)"
        rf"(?:{TOKEN_TAIL_PATTERN}{NEXT_TOKEN_PATTERN}{{1,15}}+|(?<=[\p{{Ll}},:] .){TOKEN_TAIL_PATTERN})",
    ),
]
KINDS = tuple(dict.fromkeys(pattern.kind for pattern in PATTERNS))
# Well-formed matches of these kinds are always treated as PII, regardless of labeler votes.
BASE_KINDS = KINDS[:4]


def extract_candidates(documents: DataFrame, given_names: Sequence[str]) -> DataFrame:
    """Return all candidate spans in ``documents``, each with its character ``entropy`` in bits."""
    is_plausible_span = (
        F.expr(f"size(tokens) <= {MAX_NAME_TOKENS + 2} OR first + count = size(tokens)")
        | F.lower("token").isin(*given_names)
        | F.expr("rtrim('.', lower(get(tokens, first - 1)))").isin(
            *map(str.lower, TITLES)
        )
    )
    char_frequency = "(1 - length(replace(value, symbol)) / length(value))"
    entropy = f"aggregate(array_distinct(split(value, '')), 0D, (bits, symbol) -> bits - {char_frequency} * log2({char_frequency}))"
    return (
        _find_matches(documents)
        .withColumn(
            "tokens", F.expr("if(kind = 'name', split(value, ' '), array(value))")
        )
        .select("*", F.posexplode("tokens").alias("first", "token"))
        .withColumn(
            "count",
            F.expr(
                f"explode(sequence(1, least({MAX_NAME_TOKENS}, size(tokens) - first)))"
            ),
        )
        .filter(is_plausible_span)
        .withColumn(
            "skipped",
            F.expr("length(array_join(slice(tokens, 1, first), ' ')) + int(first > 0)"),
        )
        .withColumn(
            "length", F.expr("length(array_join(slice(tokens, first + 1, count), ' '))")
        )
        .selectExpr(
            "doc_id",
            "kind",
            "start AS run",
            "start + skipped AS start",
            "start + skipped + length AS `end`",
            "substr(value, skipped + 1, length) AS value",
            f"right(concat(before, left(value, skipped)), {CONTEXT_CHARS}) AS before",
            f"left(concat(substr(value, skipped + length + 1), after), {CONTEXT_CHARS}) AS after",
        )
        .filter(
            (F.col("kind") != "name")
            | F.col("value").rlike(r"^(?=\p{Lu})(?:.* )?\p{Lu}\S*[^\s.]$")
        )
        .withColumn("entropy", F.expr(entropy))
    )


def features() -> list[Column]:
    """Return a span's classifier features: word shape, length, entropy, first and last tokens, and context."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    context_shapes = [
        _word_shape(F.regexp_extract(before, r"\S*+\s*+\z", 0)),
        _word_shape(F.regexp_extract(after, r"^\s*+\S*+", 0)),
    ]
    previous_words = (
        F.regexp_extract(before, rf"(?:\p{{L}}++\P{{L}}*+){{{count}}}\z", 0)
        for count in (1, 2)
    )
    next_words = (
        F.regexp_extract(after, rf"^(?:\P{{L}}*+\p{{L}}++){{{count}}}", 0)
        for count in (1, 2)
    )
    # Context words on one side are evidence for a span only if it is not truncated on the other side.
    return [
        _word_shape(value),
        F.round(2 * F.log2(F.length(value))),
        F.round(2 * F.col("entropy")),
        *(F.lower(F.substring_index(value, " ", side)) for side in (1, -1)),
        *context_shapes,
        *(
            F.struct(F.lower(words), context_shapes[1].contains("X"))
            for words in previous_words
        ),
        *(
            F.struct(F.lower(words), context_shapes[0].endswith("Xx "))
            for words in next_words
        ),
    ]


def _find_matches(documents: DataFrame) -> DataFrame:
    """Return every match of every pattern, with its ``start`` offset and context.

    Splitting the text on a pattern yields the gaps between matches. The gaps provide the context, and a
    running sum of gap and match lengths gives the offsets, which avoids rescanning the text for each match.
    """
    hint_columns = {
        hint: f"hint{index}"
        for index, hint in enumerate(
            dict.fromkeys(pattern.hint for pattern in PATTERNS)
        )
    }
    patterns = {f"matches{index}": pattern for index, pattern in enumerate(PATTERNS)}
    match_columns = {
        name: F.when(
            F.col(hint_columns[hint]), F.regexp_extract_all("text", F.lit(regex), 0)
        )
        for name, (_, hint, regex) in patterns.items()
    }
    match_structs = [
        F.when(
            F.size(name) > 0,
            F.struct(F.lit(name), F.lit(kind), F.col(name), F.split("text", regex)),
        ).cast(
            "struct<pattern: string, kind: string, matches: array<string>, gaps: array<string>>"
        )
        for name, (kind, _, regex) in patterns.items()
    ]
    cumulative_window = (
        Window.partitionBy("doc_id", "pattern")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        documents.withColumns(
            {name: F.col("text").rlike(hint) for hint, name in hint_columns.items()}
        )
        .withColumns(match_columns)
        .select("doc_id", F.inline(F.array(*match_structs)))
        .selectExpr(
            "doc_id",
            "pattern",
            "kind",
            f"""inline(transform(matches, (value, place) -> struct(place, value, length(gaps[place]) AS gap,
                right(gaps[place], {CONTEXT_CHARS}) AS before, left(gaps[place + 1], {CONTEXT_CHARS}) AS after)))""",
        )
        # Use a fixed partition count because matches are small in bytes but expensive to process.
        .repartition(get_shuffle_partitions(documents), "doc_id", "pattern")
        .withColumn(
            "start",
            F.sum(F.col("gap") + F.length("value")).over(cumulative_window)
            - F.length("value"),
        )
    )


def _word_shape(text: Column) -> Column:
    """Collapse each run of lowercase letters, uppercase letters or digits to a single x, X or 9, respectively."""
    for pattern, replacement in (
        (r"[\p{Ll}\p{M}]+", "x"),
        (r"\p{Lu}+", "X"),
        (r"\d+", "9"),
    ):
        text = F.regexp_replace(text, pattern, replacement)
    return text
