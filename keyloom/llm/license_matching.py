"""Match texts to licence templates using sparse TF-IDF vectors, implemented as a join on terms.

Licences share wording, so the nearest template is often the wrong licence. A text therefore *matches* a template
only if it contains the template's first paragraph verbatim and covers nearly all of its weight. Each term is then
attributed to the matching template with the highest cosine similarity that contains it. Licences with enough
attributed weight are reported for the text. Unmatched words may be additional conditions, and are reported as such.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.scratch import materialize_lookup_table, materialize

# The SPDX value for a licence that could not be determined.
UNRECOGNISED = "NOASSERTION"
PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
WORD_PATTERN = r"\p{L}++|\d++(?:\.\d++)*+"
# Text that varies between copies of the same licence.
NOISE_PATTERN = r"""(?mx)
    ^ [^\p{L}\n]*+ Copyright (?= [^\n]{0,150}+ $ ) (?= [^\n]*? (?: \d{4} | \([cC]\) | © ) ) [^\n]*+  # its holder
    | (?<!\S) \S*? (?: @ | :// ) \S*+   # an address
    | ^ [^\p{L}\p{N}\n]*+ \d [.)] \x20  # the number of a clause
    | [vV] (?=\d) | (?<=\d) \.0 (?! \.? \d )  # what "v3" and "3.0" add to a version
    | [Tt]his \x20 library"""
# Filler words that notices include inconsistently.
STOP_WORDS = """a an and any are as at available be c code copy details distributed either file files for in is it later
    licence licenced licences license licensed licenses made more of only option or package program project
    released see software terms the this to under v version work your""".split()
# Words that accompany copyright holder names and do not indicate additional conditions.
ATTRIBUTION_WORDS = "affiliates author authors by contributors copyright its other others owner reserved rights".split()
# Minimum fraction of a template's own weight that must be attributed to it for its licence to be reported.
MIN_EXPLAINED_SHARE = 0.3
# Tolerance for unmatched lowercase words: a fixed count plus a fraction of the text's distinct words.
STRAY_WORDS, STRAY_SHARE = 2, 0.005


def match_templates(
    texts_df: DataFrame, templates_df: DataFrame, min_cosine: float, min_coverage: float
) -> DataFrame:
    """Return ``licenses`` and ``cosine`` for each text (``key``, ``text``) matching a template (``license``, ``text``).

    A single-paragraph template, such as a name, must also reach ``min_cosine``, since a text may merely mention it.
    Document frequencies are computed over the licences. As a result, terms are weighted by how well they distinguish
    licences, out-of-vocabulary terms get the highest weight, and scores do not depend on the rest of the corpus.
    """
    templates_df = materialize(
        templates_df.select("license", text_digest("text").alias("template"), "text")
        .dropna()
        .distinct()
    )
    postings_df, idf_df, max_idf = _build_tfidf_index(templates_df)
    template_keys = ["license", "template"]
    paragraphs = F.filter(
        F.split("text", PARAGRAPH_BREAK_PATTERN), lambda p: p.rlike(WORD_PATTERN)
    )
    first_paragraphs_df = materialize_lookup_table(
        templates_df.select(
            *template_keys,
            _normalize_text(F.get(paragraphs, 0)).alias("opening"),
            F.size(paragraphs).alias("parts"),
        )
    )
    candidates_df = materialize(
        _compute_term_frequencies(texts_df)
        .join(idf_df, "term", "left")
        .withColumn("weight", F.col("tf") * F.coalesce("idf", F.lit(max_idf)))
        .groupBy("key")
        .agg(
            F.expr("sqrt(sum(weight * weight)) AS norm"),
            F.expr(
                "collect_list(if(idf IS NULL, NULL, struct(term, weight))) AS known"
            ),
        )
        .select("key", "norm", F.inline("known"))
        .join(postings_df, "term")
        .groupBy("key", *template_keys)
        .agg(
            F.expr("round(sum(weight * unit_weight / norm), 9) AS cosine"),
            F.expr("round(sum(unit_weight * unit_weight), 9) AS coverage"),
        )
        .filter(F.col("coverage") >= min_coverage)
        .join(first_paragraphs_df, template_keys)
        .filter((F.col("parts") > 1) | (F.col("cosine") >= min_cosine))
    )
    matches_df = materialize(
        candidates_df.join(texts_df.hint("merge"), "key")
        .filter(F.contains(_normalize_text("text"), "opening"))
        .drop("text", "opening")
    )
    terms_df = materialize(
        _compute_term_frequencies(
            texts_df.join(matches_df.select("key").hint("merge"), "key", "left_semi")
        )
    )
    license_scores_df = (
        matches_df.join(postings_df, template_keys)
        .join(terms_df, ["key", "term"], "right")
        .groupBy("key", "term", "is_plain")
        .agg(F.expr("max(struct(cosine, license, unit_weight)) AS best"))
        .groupBy("key", "best.license")
        .agg(
            F.expr("sum(pow(best.unit_weight, 2)) AS share"),
            F.max("best.cosine").alias("cosine"),
            F.count_if("is_plain").alias("words"),
        )
    )
    exceeds_unmatched_limit = F.expr(
        "sum(if(license IS NULL, words, 0))"
    ) > STRAY_WORDS + STRAY_SHARE * F.sum("words")
    matched_licenses = F.collect_set(
        F.when(F.col("share") >= MIN_EXPLAINED_SHARE, F.col("license"))
    )
    licenses = F.when(
        exceeds_unmatched_limit, F.array_append(matched_licenses, UNRECOGNISED)
    ).otherwise(matched_licenses)
    return license_scores_df.groupBy("key").agg(
        F.sort_array(licenses).alias("licenses"), F.max("cosine").alias("cosine")
    )


def extract_content_words(text: Column | str) -> Column:
    """Tokenize a text into words and version numbers, preserving case and removing noise and stop words."""
    words = F.regexp_extract_all(
        F.regexp_replace(text, NOISE_PATTERN, " "), F.lit(WORD_PATTERN), 0
    )
    return F.filter(words, lambda word: ~F.lower(word).isin(STOP_WORDS))


def text_digest(text: Column | str) -> Column:
    """Return the binary MD5 digest of a text, for use as a join key."""
    return F.unhex(F.md5(text))


def _normalize_text(text: Column | str) -> Column:
    return F.lower(F.concat_ws(" ", F.lit(""), extract_content_words(text), F.lit("")))


def _build_tfidf_index(templates_df: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Return the ``unit_weight`` per template and term, the ``idf`` per term, and the out-of-vocabulary IDF."""
    tf_df = materialize(_compute_term_frequencies(templates_df))
    max_idf = 1 + log(1 + templates_df.select("license").distinct().count())
    idf_df = materialize_lookup_table(
        tf_df.groupBy("term").agg(
            (max_idf - F.log1p(F.count_distinct("license"))).alias("idf")
        )
    )
    tfidf_df = tf_df.join(idf_df, "term")
    norms_df = tfidf_df.groupBy("license", "template").agg(
        F.expr("sqrt(sum(pow(tf * idf, 2))) AS norm")
    )
    postings_df = tfidf_df.join(norms_df, ["license", "template"]).selectExpr(
        "term", "license", "template", "tf * idf / norm AS unit_weight"
    )
    return materialize_lookup_table(postings_df), idf_df, max_idf


def _compute_term_frequencies(texts_df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``term`` (unigram or bigram) with its log-scaled frequency ``tf``.

    ``is_plain`` marks words that appear in lowercase at least once, unlike names, and are not in ``ATTRIBUTION_WORDS``.
    """
    key_columns = [name for name in texts_df.columns if name != "text"]
    unigram_sql = "lower(col), col = lower(col) AND col != upper(col)"
    bigram_sql = "lower(concat(col, ' ', next)), false"
    return (
        texts_df.withColumn("words", extract_content_words("text"))
        .select(*key_columns, "words", F.posexplode("words"))
        .withColumn("next", F.expr("get(words, pos + 1)"))
        .selectExpr(
            *key_columns, f"stack(2, {unigram_sql}, {bigram_sql}) AS (term, is_plain)"
        )
        .filter("term IS NOT NULL")
        .groupBy(*key_columns, "term")
        .agg(
            F.expr("1 + ln(count(*)) AS tf"),
            (F.bool_or("is_plain") & ~F.col("term").isin(ATTRIBUTION_WORDS)).alias(
                "is_plain"
            ),
        )
    )
