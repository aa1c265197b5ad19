"""Tests for document quality statistics, quality rules and host-level filtering."""

import random
import re
from collections import Counter
from statistics import fmean, variance

import pytest

from keyloom.llm import quality, queries
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, prose, words

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def compute_text_statistics(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_on_edge_cases_and_long_texts(frame):
    # The longest text has enough trigrams to cause 32-bit hash collisions.
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n\na b\n \n \na b\r\na b",
        "#a <b> $1 | 5%",
        "x y z x y z x",
        prose(0, 300_000, 10**6),
    ]
    texts += [prose(seed, seed, 3) for seed in range(30)]
    scored_df = quality.judge_documents(
        frame(
            [(doc_id, text, "host") for doc_id, text in enumerate(texts)],
            DOCUMENTS_WITH_SOURCE_SCHEMA,
        )
    )
    assert collect_by_id(scored_df, *COUNT_COLUMNS) == {
        doc_id: compute_text_statistics(text) for doc_id, text in enumerate(texts)
    }


def test_query_computes_statistics_and_retains_high_quality_documents(
    spark, tables_folder, stored_texts, duck
):
    result_df = queries.quality_verdicts(spark, tables_folder)
    expected = {
        doc_id: compute_text_statistics(text) for doc_id, text in stored_texts.items()
    }
    failed_by_id = {
        doc_id: counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        for doc_id, counts in expected.items()
    }
    assert collect_by_id(result_df, *COUNT_COLUMNS) == expected
    assert collect_by_id(result_df, "base_failed") == failed_by_id

    retained_by_id = collect_by_id(result_df, "kept")
    assert not any(
        retained_by_id[doc_id] for doc_id in failed_by_id if failed_by_id[doc_id]
    )
    labels = [
        row
        for row in duck.sql("SELECT doc_id, quality FROM labels").fetchall()
        if not failed_by_id[row[0]]
    ]
    assert sum(
        retained_by_id[doc_id] == is_high_quality for doc_id, is_high_quality in labels
    ) >= 0.99 * len(labels)


def test_each_quality_defect_fails_only_its_corresponding_rule(frame):
    clean_text = prose(1, 80)
    texts_by_rule = {
        "too_short": prose(1, 49),
        "repetitive": f"{prose(1, 30)} " * 3,
        "symbols": clean_text.replace(" ", "## "),
        "duplicate_lines": "".join(
            f"menu\nhome\n{prose(line, 20)}\n" for line in range(5)
        ),
        "word_length": clean_text.replace("w", "w" * 20),
        "capitals": clean_text.upper(),
    }
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate([*texts_by_rule.values(), prose(1, 50)])
    ]
    failures = collect_by_id(
        quality.judge_documents(frame(rows, DOCUMENTS_WITH_SOURCE_SCHEMA)),
        "failed_rules",
    )
    assert [failures[doc_id] for doc_id in range(len(rows))] == [
        *([name] for name in texts_by_rule),
        [],
    ]


def test_drops_all_documents_from_low_quality_host_unless_sample_is_small(frame):
    host_counts = {f"plain{i}": (1, 19) for i in range(30)} | {
        "spam": (80, 20),
        "tiny": (2, 1),
        None: (50, 1),
    }
    records = [
        (text, host)
        for host, (n_failed, n_passed) in host_counts.items()
        for text in ["junk"] * n_failed + [prose(2, 60)] * n_passed
    ]
    scored_df = quality.judge_documents(
        frame(
            [(doc_id, *row) for doc_id, row in enumerate(records)],
            DOCUMENTS_WITH_SOURCE_SCHEMA,
        )
    )
    retained_counts = Counter(row.host for row in scored_df.filter("kept").collect())
    assert retained_counts == {
        host: n_passed for host, (_, n_passed) in host_counts.items() if host != "spam"
    }
    assert 0.05 < scored_df.filter("host = 'tiny'").first().host_failure_rate < 0.5


def test_smoothed_rates_equal_posterior_means_under_method_of_moments_prior(frame):
    rng = random.Random(1)
    failures_by_host = {
        str(host): [rng.random() < host / 50 for _ in range(rng.randint(1, 30))]
        for host in range(40)
    }
    rates = [fmean(failures) for failures in failures_by_host.values()]
    mean = fmean(rates)
    mean_inverse_size = fmean(
        1 / len(failures) for failures in failures_by_host.values()
    )
    prior_variance = (variance(rates) - mean_inverse_size * mean * (1 - mean)) / (
        1 - mean_inverse_size
    )
    prior_strength = mean * (1 - mean) / prior_variance - 1
    records = [
        (host, ["rule"] * failed)
        for host, failures in failures_by_host.items()
        for failed in failures
    ]
    scored_df = quality.score_hosts(
        frame(records, "host string, failed_rules array<string>")
    )
    assert collect_by_id(scored_df, "host_failure_rate", key="host") == pytest.approx(
        {
            host: (sum(failures) + prior_strength * mean)
            / (len(failures) + prior_strength)
            for host, failures in failures_by_host.items()
        }
    )


def test_fitted_prior_recovers_true_beta_parameters(frame):
    rng = random.Random(0)
    sizes = [rng.choice([1, 3, 10, 50]) for _ in range(20_000)] + [200_000]
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 6))) for size in sizes
    ]
    assert quality.fit_beta_prior(
        frame(host_counts, "n_documents long, n_failed long")
    ) == pytest.approx((2, 6), rel=0.15)


@pytest.mark.parametrize(
    "hosts", [[], [(5, 2)], [(1, 0), (1, 1)], [(4, 0), (9, 0)], [(4, 4), (9, 9)]]
)
def test_prior_falls_back_to_uniform_with_insufficient_data(frame, hosts):
    assert quality.fit_beta_prior(frame(hosts, "n_documents long, n_failed long")) == (
        1,
        1,
    )
