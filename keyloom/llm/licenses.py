"""Detect the licence of every file in a collection of repositories.

``license_matching`` compares the templates with the full text of licence files and with the *notices* of other files
(consecutive paragraphs with legal keywords). If a notice matches no template, its clauses are checked for licence
names. A file that declares no licence inherits from the licence files in the nearest enclosing directory that has any.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.corpus import prepare_documents
from keyloom.llm.license_matching import (
    PARAGRAPH_BREAK_PATTERN,
    UNRECOGNISED,
    match_templates,
    extract_content_words,
    text_digest,
)
from keyloom.llm.license_templates import ALL_RIGHTS_RESERVED, get_builtin_templates
from keyloom.scratch import materialize_lookup_table, materialize, stores_result
from keyloom.sources.tables import create_single_column_df

# Common licence file names, such as LICENSE, COPYING.txt or LICENSE-MIT.
LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:\w+-)?(?:(?:un)?licen[cs]e|copying)(?:-[\w-]+(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser))?$"
# A line must contain one of these stems to start or end a notice.
LEGAL_STEMS = """licens licenc copyright rights permission permitted redistribut warrant liable liabilit damage domain
    commons commercial""".split() + [
    "cc by",
    "cc-by",
]
LEGAL_WORDS_PATTERN = f"(?i){'|'.join(LEGAL_STEMS)}"
SPDX_TAG_PATTERN = r"(?i)SPDX-License-Identifier:[ \t]*+([\w(][\w.+:() -]*)?"
SPDX_ID_PATTERN = r"\w[\w.+:-]*"
# A licensing clause, such as "released under ...", up to the end of its sentence.
CLAUSE_PATTERN = r"""(?ix) \b (?<!not\ )
    (?: (?:licen[cs]ed|released|distributed|available|published|provided|offered|used|it|you) \ under
      | subject\ to\ the\ terms\ of | governed\ by | licen[cs]e: )
    \ (?: [^.;(] | \.(?=\ ?\d) ){1,300}+"""
NAME_CONTEXT_PATTERN = (
    r"^.*?(?i:under|terms of|by|:) |,? (?:see|which|that|found|by|as) .*| [-–—] .*"
)
# Explicit licence declarations, even if no template matches: a clause that mentions a licence, or the start of a grant.
LICENSE_MENTION_PATTERN = (
    r"(?i)^licen[cs](?:ed|e:)|(?<!\b(?:a|the|this|that|same|such)) licen[cs]e\b"
)
GRANT_PATTERN = r"(?i)permission\W++(?:is\W++(?:hereby\W++)?granted|to\W++use,)|redistribution\W++and\W++use"
# A line break after a complete licence name ends the clause, unless the next line continues it.
CLAUSE_BREAK_PATTERN = r"""(?ix) \n\n | (?<=licen[cs]e|\d) [^\S\n]*+ \n [^\p{L}\p{N}]*+
    (?! \d | (?:version|v|as|of|or|and|with|international|universal) \b )"""
LINE_BREAK_PATTERN = r"(?<!\s)[^\S\n]*+\n[^\p{L}\p{N}(]*+"
PUBLISHER_PATTERN = r",? as published by the Free Software Foundation[;,]?"


@stores_result
def scan_licenses(
    files: DataFrame,
    *,
    templates: DataFrame | None = None,
    min_cosine: float = 0.8,
    min_coverage: float = 0.85,
) -> DataFrame:
    """Return the ``license`` of each file (``doc_id``, ``repo``, ``path``, ``text``) as an SPDX expression.

    ``origin`` is ``license_file``, ``header`` (a notice or an SPDX tag anywhere in the text), ``inherited`` or
    null, ``cosine`` is the similarity of the best match, and ``license_doc_id`` identifies the file that matched.
    ``templates`` (``license``, ``text``) replaces the built-in templates, for example with the SPDX list.

    Licences declared in one file are sorted by name and joined with AND, as are those from the licence files of one
    directory. Alternative licences keep their OR. A licence file, tag or grant that matches no template yields
    ``NOASSERTION``, which is inherited and overrides ancestors like any other licence. A known text with additional
    conditions yields that licence ``AND NOASSERTION``. A null or empty text declares no licence, and a file with a
    null repo or path neither inherits nor propagates one. See ``corpus`` for how other malformed rows are handled.
    """
    templates = materialize(
        _load_default_templates(files.sparkSession) if templates is None else templates
    )
    path_segments = F.filter(
        F.split(F.col("path").cast("string"), "/"),
        lambda segment: ~segment.isin("", "."),
    )
    has_legal_keywords = F.col("is_legal")
    untagged_text = F.regexp_replace("text", SPDX_TAG_PATTERN, "")
    parsed_files_df = materialize(
        prepare_documents(files, "repo", "path")
        .withColumn(
            "is_license_file",
            F.coalesce(
                F.col("path").cast("string").rlike(LICENSE_FILE_PATTERN), F.lit(False)
            ),
        )
        .withColumn(
            "directory",
            F.slice(path_segments, 1, F.greatest(F.size(path_segments) - 1, F.lit(0))),
        )
        .withColumn("lower_case", F.lower("text"))
        .withColumn(
            "is_legal",
            reduce(or_, (F.col("lower_case").contains(stem) for stem in LEGAL_STEMS)),
        )
        .withColumn(
            "tags",
            F.when(
                has_legal_keywords,
                F.regexp_extract_all("text", F.lit(SPDX_TAG_PATTERN)),
            ),
        )
        .withColumn(
            "notices",
            F.when(F.col("is_license_file"), F.array(untagged_text)).when(
                has_legal_keywords, _extract_notices(untagged_text)
            ),
        )
        .drop("text", "lower_case", "is_legal")
    )
    notices_df = parsed_files_df.select(
        "doc_id", "is_license_file", F.explode("notices").alias("text")
    )
    notices_df = notices_df.withColumn(
        "notice", text_digest(F.concat(F.col("is_license_file").cast("string"), "text"))
    )
    tags_df = parsed_files_df.select("doc_id", F.explode("tags").alias("tag"))
    notice_matches_df = _match_notices(
        notices_df.drop("doc_id").distinct(), templates, min_cosine, min_coverage
    )
    declared_licenses_df = (
        notices_df.join(materialize_lookup_table(notice_matches_df), "notice")
        .unionByName(
            tags_df.join(
                materialize_lookup_table(_parse_spdx_tags(tags_df, templates)), "tag"
            ),
            allowMissingColumns=True,
        )
        .select("doc_id", "cosine", F.explode("licenses").alias("license"))
        .groupBy("doc_id")
        .agg(
            F.collect_set("license").alias("licenses"), F.max("cosine").alias("cosine")
        )
    )
    file_licenses_df = materialize(
        parsed_files_df.drop("tags", "notices")
        .join(declared_licenses_df.hint("merge"), "doc_id", "left")
        .withColumn(
            "licenses",
            F.coalesce(
                "licenses", F.when(F.col("is_license_file"), F.lit([UNRECOGNISED]))
            ),
        )
    )
    resolved_license = F.expr(
        """if(licenses IS NULL, inherited, struct(
            licenses, if(is_license_file, 'license_file', 'header') AS origin, cosine, doc_id AS license_doc_id))"""
    )
    return (
        file_licenses_df.join(
            materialize_lookup_table(_resolve_inherited_licenses(file_licenses_df)),
            ["repo", "directory"],
            "left",
        )
        .withColumn("verdict", resolved_license)
        .select(
            "doc_id",
            "repo",
            "path",
            _join_with_and(F.col("verdict.licenses")).alias("license"),
            "verdict.*",
        )
        .drop("licenses")
    )


def _extract_notices(text: Column) -> Column:
    """Extract notices as runs of consecutive paragraphs that contain legal keywords.

    Each paragraph is trimmed to span its first line with a keyword through its last sentence with one.
    """
    line_start_pattern = rf"^(?=[^\n]*?(?:{LEGAL_WORDS_PATTERN}))"
    span_pattern = rf"(?smd){line_start_pattern}.*(?:{LEGAL_WORDS_PATTERN}).*?(?:\.[^\p{{L}}\p{{N}}\n]*+$|\z)"
    spans = F.transform(
        F.split(text, PARAGRAPH_BREAK_PATTERN),
        lambda paragraph: F.regexp_extract(paragraph, span_pattern, 0),
    )
    return F.array_remove(F.split(F.array_join(spans, "\n\n"), r"\n{4,}"), "")


def _match_notices(
    notices_df: DataFrame,
    templates_df: DataFrame,
    min_cosine: float,
    min_coverage: float,
) -> DataFrame:
    """Return ``licenses`` and ``cosine`` for each ``notice``, matching its full text or falling back to its clauses."""
    passages_df = materialize(_extract_passages(notices_df))
    matches_df = match_templates(
        passages_df.select("key", "text").distinct(),
        templates_df,
        min_cosine,
        min_coverage,
    )
    declares_license = F.col("is_explicit") & (
        F.size(extract_content_words("text")) > 0
    )
    alternatives = F.sort_array(F.collect_set("licenses"))
    or_expression = F.array(
        F.concat(
            F.lit("("),
            F.array_join(F.transform(alternatives, _join_with_and), " OR "),
            F.lit(")"),
        )
    )
    return (
        passages_df.join(materialize_lookup_table(matches_df), "key", "left")
        .withColumn(
            "licenses",
            F.coalesce("licenses", F.when(declares_license, F.lit([UNRECOGNISED]))),
        )
        .groupBy("notice", "clause")
        .agg(
            F.when(F.size(alternatives) > 1, or_expression)
            .otherwise(F.get(alternatives, 0))
            .alias("licenses"),
            _max_cosine(),
        )
        .groupBy("notice")
        .agg(
            F.expr(
                "max(if(clause IS NULL AND cosine IS NOT NULL, licenses, NULL)) AS whole"
            ),
            F.flatten(F.collect_set("licenses")).alias("parts"),
            _max_cosine(),
        )
        .selectExpr("notice", "coalesce(whole, parts) AS licenses", "cosine")
    )


def _extract_passages(notices_df: DataFrame) -> DataFrame:
    """Extract passages to match: each full notice and, outside licence files, its sentences and licence names.

    Names from the same ``clause`` are alternatives. ``is_explicit`` marks passages that definitely declare a licence.
    """
    is_explicit = F.col("is_license_file") | F.col("text").rlike(GRANT_PATTERN)
    full_notices_df = notices_df.select(
        "notice", "text", is_explicit.alias("is_explicit")
    )
    notices_df = notices_df.filter("NOT is_license_file")
    sentences_df = notices_df.select(
        "notice", F.explode(F.split("text", r"\n|(?<=[.!?]) ++(?!\d)")).alias("clause")
    )
    sentences_df = sentences_df.filter(
        F.col("clause").rlike(LEGAL_WORDS_PATTERN)
    ).selectExpr("*", "clause AS text")
    unwrapped_text = F.col("text")
    for pattern, replacement in (
        (CLAUSE_BREAK_PATTERN, "; "),
        (LINE_BREAK_PATTERN, " "),
        (PUBLISHER_PATTERN, ""),
    ):
        unwrapped_text = F.regexp_replace(unwrapped_text, pattern, replacement)
    license_names_df = (
        notices_df.select(
            "notice",
            F.explode(
                F.regexp_extract_all(unwrapped_text, F.lit(CLAUSE_PATTERN), 0)
            ).alias("clause"),
        )
        .withColumn("is_explicit", F.col("clause").rlike(LICENSE_MENTION_PATTERN))
        .withColumn(
            "text",
            F.explode(
                F.split(
                    F.regexp_replace("clause", NAME_CONTEXT_PATTERN, ""), r"(?i) or\b"
                )
            ),
        )
    )
    passages_df = license_names_df.unionByName(
        sentences_df, allowMissingColumns=True
    ).unionByName(full_notices_df, allowMissingColumns=True)
    return passages_df.withColumn("key", text_digest("text"))


def _parse_spdx_tags(tags_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Parse each SPDX ``tag`` into a ``licenses`` expression, using ``NOASSERTION`` for ids that have no template."""
    known_ids_df = materialize_lookup_table(
        templates_df.groupBy(F.lower("license").alias("id")).agg(
            F.min("license").alias("known")
        )
    )
    suffix_pattern = r"(?i)(?:-only|-or-later|\+)$"
    normalized_token = F.expr(
        f"""CASE WHEN upper(token) IN ('AND', 'OR', 'WITH', '(', ')') THEN upper(token)
            WHEN upper(get(tokens, place - 1)) = 'WITH' THEN token
            ELSE coalesce(known || lower(suffix), '{UNRECOGNISED}') END"""
    )
    return (
        tags_df.select("tag")
        .distinct()
        .withColumn(
            "tokens", F.regexp_extract_all("tag", F.lit(f"{SPDX_ID_PATTERN}|[()]"), 0)
        )
        .select("*", F.posexplode_outer("tokens").alias("place", "token"))
        .withColumn(
            "suffix",
            F.explode(
                F.array_distinct(
                    F.array(F.lit(""), F.regexp_extract("token", suffix_pattern, 0))
                )
            ),
        )
        .withColumn("id", F.expr("lower(left(token, length(token) - length(suffix)))"))
        .join(known_ids_df, "id", "left")
        .groupBy("tag", "place")
        .agg(F.max_by(normalized_token, F.isnotnull("known")).alias("token"))
        .groupBy("tag")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(place, token))).token, ' ') AS text"
            )
        )
        .withColumn(
            "text", F.regexp_replace("text", r"^\( ([^()]*) \)$|(?<=\() | (?=\))", "$1")
        )
        .selectExpr(
            "tag",
            "array(if(contains(text, ' OR '), concat('(', text, ')'), text)) AS licenses",
        )
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the ``inherited`` licences of each ``directory``, deduplicating directories before expanding ancestors."""
    directory_licenses_df = (
        files.filter("is_license_file")
        .withColumn("license", F.explode("licenses"))
        .groupBy("repo", F.col("directory").alias("ancestor"))
        .agg(
            F.expr(
                """struct(collect_set(license) AS licenses, 'inherited' AS origin,
                    min(cosine) AS cosine, min(doc_id) AS license_doc_id) AS inherited"""
            )
        )
    )
    return (
        files.select("repo", "directory")
        .dropna()
        .distinct()
        .selectExpr(
            "*",
            "explode(transform(sequence(0, size(directory)), n -> slice(directory, 1, n))) AS ancestor",
        )
        .join(materialize_lookup_table(directory_licenses_df), ["repo", "ancestor"])
        .groupBy("repo", "directory")
        .agg(F.expr("max_by(inherited, size(ancestor)) AS inherited"))
    )


def _join_with_and(licenses: Column) -> Column:
    """Join licence expressions with AND, stripping the outer parentheses from a standalone OR expression."""
    sorted_licenses = F.sort_array(
        F.when(
            F.size(licenses) > 1, F.array_remove(licenses, ALL_RIGHTS_RESERVED)
        ).otherwise(licenses)
    )
    expression = F.array_join(sorted_licenses, " AND ")
    return F.when(
        F.size(sorted_licenses) == 1,
        F.regexp_replace(expression, r"^\((.* OR .*)\)$", "$1"),
    ).otherwise(expression)


def _max_cosine() -> Column:
    return F.max("cosine").alias("cosine")


def _load_default_templates(spark: SparkSession) -> DataFrame:
    pairs_df = create_single_column_df(
        spark, "pair", [list(pair) for pair in get_builtin_templates()], "array<string>"
    )
    return pairs_df.selectExpr("pair[0] AS license", "pair[1] AS text")
