"""Tests for PII detection and redaction. All names, numbers, addresses and credentials are fictional."""

import hashlib
import random
import re

import numpy as np
import pytest

from keyloom.llm import gazetteers, pii, queries, weak_supervision
from tests.helpers import to_multiset, rows
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, prose

SPAN_COLUMNS = ("doc_id", "kind", "start", "end")
SPANS_SCHEMA = "doc_id long, kind string, start long, end long"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_baseline_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_detected_values(spans_df, texts):
    return {
        (row.doc_id, row.kind, texts[row.doc_id][row.start : row.end])
        for row in spans_df.collect()
    }


def test_base_spans_match_baseline_regexes_on_random_strings(documents):
    rng = random.Random(0)
    fragments = [
        *"0123459..--  +@()a_%é😀\n",
        "255",
        "256",
        "007",
        "4111 1111 1111 1111",
        "1.2.3",
        "b@c.d",
        "+1 555",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "+30569309025904",
        "0.0.0.0" + "0" * 30,
    ]
    expected = to_multiset(
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in find_baseline_spans(text)
    )
    assert {kind for _, kind, _, _ in expected} == set(BASELINE_DETECTORS)
    assert (
        rows(pii.find_personal_data(documents(texts)).filter("is_base"), *SPAN_COLUMNS)
        == expected
    )


def test_scales_to_long_character_runs_and_many_matches(documents):
    runs = [
        "a" * 400_000 + " @",
        "7" * 400_000,
        "1 " * 200_000,
        "+1" + "(" * 400_000,
        "Ab " * 30_000,
        "a-" * 200_000,
    ]
    texts = ["é 10.0.0.1 " * 30_000, "x@" + "b." * 200_000 + "c", *runs]
    docs_df = documents(texts)
    spans_df = pii.find_personal_data(docs_df)
    assert rows(spans_df.groupBy("doc_id", "kind").count()) == to_multiset(
        [(0, "ip", 30_000), (1, "email", 1)]
    )
    assert collect_by_id(pii.redact(docs_df, spans_df), "text") == dict(
        enumerate(["é [IP] " * 30_000, "[EMAIL]", *runs])
    )


def test_query_returns_spans_for_all_stored_documents(
    spark, tables_folder, stored_texts
):
    columns = ("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    result = collect_by_id(queries.personal_data(spark, tables_folder), *columns)
    assert result.keys() == stored_texts.keys()
    for doc_id, text in stored_texts.items():
        *counts, digest, spans = result[doc_id]
        base_spans = [":".join(map(str, span)) for span in find_baseline_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in BASELINE_DETECTORS
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        secrets = re.finditer(
            r'AKIA\w{16,}|(?<=password=)\w{8,}|(?<=token = ")\w{8,}',
            text,
            re.IGNORECASE,
        )
        assert set(filter(None, spans.split(","))) == {
            *base_spans,
            *(f"secret:{m.start()}:{m.end()}" for m in secrets),
        }


def test_labelers_detect_pii_and_reject_false_positives(documents):
    positive_cases = [
        ("Please ask {} about it.", "name", "Maria Garcia"),
        ("It was signed by Dr. {} today.", "name", "Zorblat Quenwick"),
        ("You can call me on {} tonight.", "local_phone", "(212) 555-0142"),
        ("SSN: {}", "ssn", "219-09-9999"),
        ("Transfer it to {} soon.", "iban", "GB82 WEST 1234 5698 7654 32"),
        ("They were born on {} at home.", "birth_date", "1984-02-29"),
        ("They live at {} now.", "address", "42 Quenwick Avenue"),
        ("export API_KEY={}", "secret", "q8Zr41mXw0Lp7Tn2"),
    ]
    negative_cases = [
        "The Golden Gate Bridge opened on 1937-05-27.",
        "See commit 3c094d17c405b9dbbd8819f68cbd3632330dd0d3 for the fix.",
        "They visited Saint Peter and then Thomas Road.",
        "password=changeme123",
        "Tickets 000-12-3456 and 123-123-1234 and code GB00 WEST 1234 5698 7654 32.",
        "There were 12 Angry Men.",
    ]
    texts = [
        template.format(value) for template, _, value in positive_cases
    ] + negative_cases
    expected = {
        (doc_id, kind, value) for doc_id, (_, kind, value) in enumerate(positive_cases)
    }
    assert (
        collect_detected_values(pii.find_personal_data(documents(texts)), texts)
        == expected
    )


def test_classifier_detects_held_out_names_missed_by_labelers(documents):
    rng = random.Random(0)
    known_names = [
        f"{rng.choice(gazetteers.GIVEN_NAMES)} {rng.choice(gazetteers.SURNAMES)}"
        for _ in range(300)
    ]
    held_out, places = (
        [prose(seed + offset, 2) for seed in range(count)]
        for offset, count in ((0.1, 40), (0.2, 900))
    )
    texts = [
        f"the patient {name.title()} complained of a cough"
        for name in known_names + held_out
    ]
    texts += [f"we drove towards {place.title()} on the coast" for place in places]
    expected = {
        (doc_id, "name", name.title())
        for doc_id, name in enumerate(known_names + held_out)
    }
    assert (
        collect_detected_values(pii.find_personal_data(documents(texts)), texts)
        == expected
    )


def test_names_and_secrets_are_fully_redacted(documents):
    cases = {
        "password=Tr0ub4dor&3xyz!": "password=[SECRET]",
        "aws_secret_access_key = q8Zr/41mXw0Lp+7Tn2/bVc5Hs9==, sadly": "aws_secret_access_key = [SECRET], sadly",
        'passphrase: "wabe gyre gimble 7"': 'passphrase: "[SECRET]"',
        "We met John McDonald there.": "We met [NAME] there.",
        "Mr. Smith is out.": "Mr. [NAME] is out.",
        "It is by John F. Smith.": "It is by [NAME].",
        "Mary O'Brien's coat": "[NAME]'s coat",
        "Dear JOHN SMITH,": "Dear [NAME],",
        "Yesterday Anna van der Quenwick-Zorblat left.": "Yesterday [NAME] left.",
        "WHY DID YOU NOT CALL JOHN SMITH ABOUT THIS AT ONCE": "WHY DID YOU NOT CALL [NAME] ABOUT THIS AT ONCE",
        "Dear Customer, the secret: patience.": "Dear Customer, the secret: patience.",
    }
    docs_df = documents(list(cases))
    assert collect_by_id(
        pii.redact(docs_df, pii.find_personal_data(docs_df)), "text"
    ) == dict(enumerate(cases.values()))


@pytest.fixture(scope="module")
def planted():
    """Return synthetic texts and their ground-truth name spans.

    Texts mention people, most of them absent from the gazetteers, or places with person-like names.
    """
    rng, texts, spans = random.Random(0), [], set()
    person_templates = [
        "we spoke with {} about it",
        "a letter from {} arrived",
        "and {} said no",
        "Later {} thanked us",
    ]
    place_templates = [
        "we stayed at {} overnight",
        "they drove towards {} slowly",
        "a map of {} hangs here",
    ]

    def sample_word(gazetteer, gazetteer_rate):
        return (
            rng.choice(gazetteer)
            if rng.random() < gazetteer_rate
            else prose(rng.random(), 1, 90_000)
        ).title()

    for doc_id in range(4000):
        if doc_id % 2:
            middle = rng.choice(["", "", "", "", "K. ", "van ", "Mc", "O'"])
            entity = f"{sample_word(gazetteers.GIVEN_NAMES, 0.2)} {middle}{sample_word(gazetteers.SURNAMES, 0.2)}"
            prefix, suffix = rng.choice(person_templates).split("{}")
            prefix = f"{prose(doc_id, 4)}. {prefix}{rng.choice(['', '', '', 'Dr. ', 'Mrs. '])}"
            spans.add((doc_id, "name", len(prefix), len(prefix + entity)))
        else:
            entity = f"{sample_word(gazetteers.GIVEN_NAMES, 0.5)} {sample_word(gazetteers.INSTITUTION_WORDS, 0.9)}"
            prefix, suffix = rng.choice(place_templates).split("{}")
        texts.append(prefix + entity + suffix)
    return texts, spans


def test_detects_exact_spans_of_names_not_in_gazetteers(documents, planted):
    texts, true_spans = planted
    detected_spans = set(rows(pii.find_personal_data(documents(texts)), *SPAN_COLUMNS))
    known_names = {*gazetteers.GIVEN_NAMES, *gazetteers.SURNAMES}
    unknown_name_spans = {
        span
        for span in true_spans
        if known_names.isdisjoint(texts[span[0]].lower().split())
    }
    assert len(unknown_name_spans) > len(true_spans) / 2
    assert len(detected_spans & true_spans) >= 0.9 * len(detected_spans) and len(
        detected_spans & unknown_name_spans
    ) >= 0.9 * len(unknown_name_spans)


def test_fitted_reliabilities_have_lower_log_loss_than_priors(documents, planted):
    texts, true_spans = planted
    votes_df, priors = pii.label_candidates(documents(texts), gazetteers.Gazetteers())
    agreements = np.array(
        [
            np.multiply(row.votes, 1 if row[:4] in true_spans else -1)
            for row in votes_df.collect()
        ]
    )

    def log_loss(rates):
        return np.logaddexp(
            0, -agreements @ np.log(np.divide(rates, np.subtract(1, rates)))
        ).mean()

    assert log_loss(
        weak_supervision.estimate_reliabilities(votes_df, priors)
    ) < log_loss(priors)


def test_classifier_weights_match_newton_method_optimum():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 8, (500, 3)) + [0, 8, 16]
    votes = np.where(
        features[:, 0] < 3, rng.choice([0, 2.0], 500), rng.choice([0, -1.0], 500)
    )
    design_matrix = np.eye(24)[features].sum(axis=1)
    prior_logit = np.log(0.05 / 0.95)
    labels = 1 / (1 + np.exp(-votes - prior_logit * (votes <= 0)))
    sample_weights = np.where(votes, 1, 0.25)
    weights = np.zeros(24)
    for _ in range(200):
        probs = 1 / (1 + np.exp(-design_matrix @ weights - prior_logit))
        hessian = (
            design_matrix.T * sample_weights * probs * (1 - probs)
        ) @ design_matrix + 4 * np.eye(24)
        weights -= (
            np.linalg.solve(
                hessian,
                design_matrix.T @ (sample_weights * (probs - labels)) + 4 * weights,
            )
            / 4
        )
    assert weak_supervision.fit_weights(features, votes)[:24] == pytest.approx(
        weights, abs=1e-3
    )


def test_reliabilities_are_recovered_without_labels(frame):
    rng = random.Random(0)
    true_rates = [0.95, 0.85, 0.7, 0.6]
    votes = [
        (
            [
                (label if rng.random() < rate else -label) * (rng.random() < 0.7)
                for rate in true_rates
            ],
        )
        for label in rng.choices([1, -1], k=30_000)
    ]
    estimates = weak_supervision.estimate_reliabilities(
        frame(votes, "votes array<int>"), [0.8] * len(true_rates)
    )
    assert estimates == pytest.approx(true_rates, abs=0.02)


def test_redaction_handles_overlapping_spans_and_preserves_other_data(frame):
    records = [(1, "😀 0123456789\ufeff!", "x"), (2, None, "y"), (3, "ab", None)]
    docs_df = frame(records, "doc_id long, text string, edits string")
    spans = [(1, "phone", 2, 9), (1, "card", 3, 8), (1, "ip", 7, 12), (3, "name", 0, 2)]
    redacted_df = pii.redact(docs_df, frame(spans, SPANS_SCHEMA))
    assert rows(redacted_df) == to_multiset(
        [(1, "😀 [PHONE][IP]\ufeff!", "x"), (2, None, "y"), (3, "[NAME]", None)]
    )


def test_redaction_preserves_null_texts_duplicate_rows_and_null_ids(frame):
    docs_df = frame(
        [(1, None), (2, "ab c"), (2, "ab c"), (None, "ab")], "doc_id long, text string"
    )
    spans_df = frame(
        [(doc_id, "name", 0, 2) for doc_id in (1, 2, 2, 9, None)], SPANS_SCHEMA
    )
    assert rows(pii.redact(docs_df, spans_df)) == to_multiset(
        [(1, None), (2, "[NAME] c"), (2, "[NAME] c"), (None, "ab")]
    )
