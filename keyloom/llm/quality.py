"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail the rules, the ones that pass are probably low quality too.
Host failure rates are shrunk towards the mean across hosts, so a small site is not rejected over a few bad pages.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.corpus import WORD_PATTERN, prepare_documents, index_range, split_words
from keyloom.scratch import materialize_lookup_table, materialize, stores_result

SYMBOL_PATTERN = "[#*$%&|<>]"
# Each rule is a SQL predicate over the ``compute_text_statistics`` columns that is true when a document fails.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "4 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}
# Cap the prior's effective sample size (in documents), so a host with enough data can always outweigh it.
MAX_PRIOR_WEIGHT = 1000.0


@stores_result
def judge_documents(
    documents: DataFrame,
    *,
    host: str | Column = "source",
    rules: Mapping[str, str] = RULES,
    max_host_failure_rate: float = 0.5,
) -> DataFrame:
    """Apply ``rules`` to every document, score each host by failure rate, and join the host results back.

    Returns the ``compute_text_statistics`` columns plus ``host``, ``failed_rules``, ``host_failure_rate``,
    ``host_rejected`` and ``kept``, which is true if the document passes every rule and its host is not rejected.

    Null or empty text has no words and fails ``too_short``. Documents with a null host are evaluated on the
    rules alone. A host exactly at the threshold is not rejected. See ``corpus`` for other edge cases.
    """
    host = F.col(host) if isinstance(host, str) else host
    prepared = prepare_documents(
        documents.select("doc_id", "text", host.cast("string").alias("host")), "host"
    )
    failure_exprs = [
        F.when(F.expr(condition), name) for name, condition in rules.items()
    ]
    doc_stats = materialize(compute_text_statistics(prepared)).withColumn(
        "failed_rules", F.array_compact(F.array(*failure_exprs).cast("array<string>"))
    )
    host_scores = score_hosts(doc_stats, max_host_failure_rate).select(
        "host", "host_failure_rate", "host_rejected"
    )
    return (
        doc_stats.join(materialize_lookup_table(host_scores), "host", "left")
        .select(
            *doc_stats.columns,
            "host_failure_rate",
            F.expr("coalesce(host_rejected, false) AS host_rejected"),
        )
        .withColumn("kept", F.expr("size(failed_rules) = 0 AND NOT host_rejected"))
    )


def score_hosts(documents: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into document counts, a smoothed failure rate and a rejection flag."""
    host_counts = materialize(
        documents.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.expr("count(*) AS n_documents"),
            F.expr("count_if(size(failed_rules) > 0) AS n_failed"),
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_documents") + alpha + beta)
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the true host failure rates using the method of moments.

    Hosts are weighted equally, so one large host cannot dominate the prior. The observed variance
    combines between-host variance and sampling noise; the noise is subtracted. Falls back to a
    uniform prior when the two cannot be separated.
    """
    mean, variance, noise_fraction = host_counts.selectExpr(
        "avg(n_failed / n_documents)",
        "var_samp(n_failed / n_documents)",
        "avg(1 / n_documents)",
    ).first()
    if variance is None or noise_fraction == 1 or mean in (0, 1):
        return 1.0, 1.0
    correlation = (variance / (mean * (1 - mean)) - noise_fraction) / (
        1 - noise_fraction
    )
    prior_weight = max(1 / max(correlation, 1 / (1 + MAX_PRIOR_WEIGHT)) - 1, 1.0)
    return mean * prior_weight, (1 - mean) * prior_weight


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the counts used by the quality rules. Requires no shuffle.

    ``word_chars`` counts code points in words; ``n_capitals`` and ``n_symbols`` count the upper-case letters
    and symbols among them. ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated trigram.
    """
    other_cols = [name for name in df.columns if name != "text"]
    words, lines = F.col("words"), F.col("lines")
    tokenized = df.withColumns(
        {
            "words": split_words("text"),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.expr(
            "size(array_distinct(flatten(transform(repeats, i -> array(i, i + 1, i + 2)))))"
        ),
    }
    return _add_repeated_trigrams(tokenized).select(
        *other_cols, *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _add_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the start positions of trigrams that occur more than once in ``words``.

    Packing each trigram's hash (high bits) and position (low bits) into a long and sorting rules out most
    trigrams cheaply. Only those that share a hash are then sorted by text to exclude hash collisions.
    """
    return (
        df.withColumn("starts", index_range(F.size("words") - 2))
        .selectExpr(
            "*",
            """sort_array(transform(starts,
                i -> shiftleft(bigint(hash(words[i], words[i + 1], words[i + 2])), 32) | i)) AS hashed""",
        )
        .selectExpr(
            "*",
            """transform(filter(hashed, (entry, k) -> shiftright(entry ^ get(hashed, k - 1), 32) = 0
                                                   OR shiftright(entry ^ get(hashed, k + 1), 32) = 0),
                entry -> int(entry & 2147483647)) AS suspects""",
        )
        .selectExpr(
            "*",
            """sort_array(transform(suspects,
                i -> struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS gram, i AS start))) AS grams""",
        )
        .selectExpr(
            "*",
            """filter(grams, (entry, k) -> entry.gram = get(grams, k - 1).gram
                                        OR entry.gram = get(grams, k + 1).gram).start AS repeats""",
        )
    )
