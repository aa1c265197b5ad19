"""Labeling functions that vote on whether a candidate is PII.

Each labeler reads the ``pii_candidates`` columns and the ``is_miscut`` boundary error flag, and
votes 1 (PII), -1 (not PII) or 0 (abstain). No single labeler is treated as ground truth.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.llm.gazetteers import Gazetteers
from keyloom.llm.pii_candidates import BASE_KINDS, NAME_PARTICLES, TITLES

SALUTATIONS = "|".join(
    [
        *TITLES,
        "dear|hello|hi|miss|sir|doctor|professor|herr|frau|señora?|madame|monsieur",
    ]
)
# Context keywords: positive cues indicate a kind of PII, negative cues indicate a likely false positive.
POSITIVE_CUES = {
    "email": "e-?mail|contact|write|reach",
    "ip": "ip|host|client|login",
    "card": "card|visa|mastercard|amex|payment",
    "phone": "phone|tel|call|mobile|fax",
    "local_phone": "phone|tel|call|mobile|fax",
    "ssn": "ssn|social security",
    "iban": "iban|account|transfer",
    "birth_date": "born|birth|birthday|dob",
    "address": "lives?|address|ship|deliver|resides?",
    "secret": "password|passphrase|passwd|pwd|secret|token|(?:api|access|private|secret)[_ -]?key|bearer",
    "name": f"{SALUTATIONS}|name is|signed|signed by|written by|regards|sincerely",
}
NEGATIVE_CUES = "version|release|build|order|invoice|isbn|serial|part|tracking|commit|checksum|sha|md5|section"
LOCATION_CUES = "at|in|into|near|the|towards"
# Verbs that follow person names far more often than other named entities.
PERSON_VERBS = "added|asked|died|married|replied|said|says|smiled|told|was born|wrote"
PLACEHOLDER_PATTERN = r"(?i)([a-z0-9])\1{6}|1234567|123-45-?6|changeme|example|placeholder|your[_-]|^[$<{*]+[\w {}]*[>}*]$"
GENERIC_ADDRESSEE_PATTERN = r"(?i)^(?:all|colleagues|customer|everyone|friends?|madam|reader|there|user|world)\b"


class Labeler(NamedTuple):
    """A vote expression and the prior probability that its vote is correct."""

    vote: Column
    prior_reliability: float = 0.85


def is_base() -> Column:
    """Check whether a candidate is a well-formed match of a base kind."""
    return F.col("kind").isin(*BASE_KINDS) & _is_well_formed()


def build_labelers(gazetteers: Gazetteers) -> dict[str, Labeler]:
    """Build all labelers, keyed by name. Negative-only labelers are highly specific, so they get a higher prior."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    words = F.split(F.lower("value"), " ")
    # Partial names match the same gazetteers and cues as full names, so only context_bounds votes on them.
    is_miscut = F.col("is_miscut")
    is_secret = F.col("kind") == "secret"
    is_name = (F.col("kind") == "name") & ~is_miscut
    gazetteer_matches = {
        "name": words[0].isin(*gazetteers.given_names),
        "address": F.exists(words, lambda word: word.isin(*gazetteers.street_types)),
        "secret": F.exists(
            F.lit(list(gazetteers.key_prefixes)),
            lambda prefix: value.startswith(prefix),
        )
        & (F.length(value) > 15),
    }
    # Names and secrets must directly follow their cue; other kinds allow up to two words in between.
    cue_matches = {
        kind: _is_preceded_by_cue(cues, 0 if kind in ("name", "secret") else 2)
        for kind, cues in POSITIVE_CUES.items()
    }
    adjacent_words = F.regexp_extract(
        before, r"(\p{Lu}\p{L}+) \z", 1
    ), F.regexp_extract(after, r"^ (\p{Lu}\p{L}+)", 1)
    phrase = F.concat(words, F.array(*map(F.lower, adjacent_words)))
    is_institution = F.exists(
        phrase,
        lambda word: word.isin(*gazetteers.institutions, *gazetteers.street_types),
    )

    is_random = (F.col("entropy") > 4) & value.rlike(
        r"^(?=.*\d)(?=.*[a-z])(?=.*[A-Z])[\w+/=-]++$"
    )
    is_assigned = before.rlike(
        r"""(?i)(?:auth|cred|key|pass|secret|token)\w*+["']? ?(?:= ?["']?|: ?["'])\z"""
    )
    is_prose = value.rlike(r"^\p{L}\p{Ll}*+$") & before.endswith(" ")
    has_name_shape = value.rlike(
        r"^\p{Lu}\p{Ll}++ (?:\p{Lu}\. \p{Lu}\p{L}|(?:Ma?c|O['’])\p{Lu})"
    )
    return {
        "regex_format": Labeler(_vote(_is_well_formed(), ~_is_well_formed())),
        "regex_shape": Labeler(_vote(is_secret & is_random | is_name & has_name_shape)),
        "regex_placeholder": _make_negative_labeler(
            value.rlike(PLACEHOLDER_PATTERN) & (F.col("kind") != "email")
            | is_secret & is_prose
            | is_name & value.rlike(GENERIC_ADDRESSEE_PATTERN)
        ),
        "gazetteer": Labeler(_vote(_dispatch_by_kind(gazetteer_matches) & ~is_miscut)),
        "gazetteer_surname": Labeler(
            _vote(is_name & F.element_at(words, -1).isin(*gazetteers.surnames))
        ),
        "gazetteer_institution": _make_negative_labeler(is_name & is_institution),
        "context_cue": Labeler(_vote(_dispatch_by_kind(cue_matches) & ~is_miscut)),
        "context_use": Labeler(
            _vote(
                is_secret & is_assigned & (F.col("entropy") > 3.3)
                | is_name & after.rlike(rf"^ (?:{PERSON_VERBS})\b"),
                is_name & _is_preceded_by_cue(LOCATION_CUES, 0),
            )
        ),
        "context_counter_cue": _make_negative_labeler(
            _is_preceded_by_cue(NEGATIVE_CUES, 1)
        ),
        "context_bounds": _make_negative_labeler(is_miscut),
    }


def has_boundary_error(gazetteers: Gazetteers) -> Column:
    """Check whether a name span starts with a salutation or opener, or omits an adjacent capitalised token.

    A preceding token is ignored if it is a salutation or may be capitalised only because it starts the sentence.
    A span that starts with a known given name and ends with a known surname is complete regardless of context.
    """
    separator = rf" (?:(?:{'|'.join(NAME_PARTICLES)}) ){{0,2}}"
    before = F.col("before")
    is_single_word = ~F.col("value").rlike(r"^\S*[^\s.] ")
    token_pattern = rf"\p{{Lu}}(?:\.|[\p{{L}}\p{{M}}'’-]++){separator}\z"
    continues_name = before.rlike(
        rf"[\p{{L}},:] {token_pattern}"
    ) | is_single_word & before.rlike(token_pattern)
    follows_title = before.rlike(
        rf"(?<!\p{{L}})(?:{'|'.join(TITLES)})\. {token_pattern}"
    )
    starts_late = (continues_name | follows_title) & ~_is_preceded_by_cue(
        "|".join([SALUTATIONS, *gazetteers.openers]), 0
    )
    starts_early = F.col("value").rlike(
        rf"(?iu)^(?:(?:{SALUTATIONS})\.?|{'|'.join(gazetteers.openers)})(?: |$)"
    )
    ends_early = F.col("after").rlike(rf"^{separator}\p{{Lu}}\S")
    first_word, last_word = (
        F.lower(F.substring_index("value", " ", index)) for index in (1, -1)
    )
    is_known_name = (
        first_word.isin(*gazetteers.given_names)
        & last_word.isin(*gazetteers.surnames)
        & ~is_single_word
    )
    return (
        (F.col("kind") == "name")
        & (starts_early | starts_late | ends_early)
        & ~is_known_name
    )


def _make_negative_labeler(condition: Column) -> Labeler:
    return Labeler(_vote(against=condition), 0.98)


def _is_well_formed() -> Column:
    """Validate a candidate against the range and checksum rules for its kind; null if the kind has none."""
    digits = "regexp_replace(value, '[^0-9]', '')"
    luhn_sum = f"""aggregate(transform(split(reverse({digits}), ''),
        (digit, i) -> int(if(i % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))), 0, (a, b) -> a + b)"""
    iban_remainder = """aggregate(split(replace(concat(substr(value, 5), left(value, 4)), ' '), ''), 0,
        (rest, symbol) -> (rest * if(symbol > '9', 100, 10) + int(conv(symbol, 36, 10))) % 97)"""
    return _dispatch_by_kind(
        {
            "email": F.lit(True),
            "ip": F.expr(
                "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"
            ),
            "card": F.expr(
                f"if(length({digits}) BETWEEN 14 AND 19, {luhn_sum} % 10 = 0, false)"
            ),
            "phone": F.expr(f"length({digits}) BETWEEN 10 AND 15"),
            "local_phone": F.expr(digits).rlike("^[2-9]..[2-9]"),
            "ssn": F.col("value").rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"),
            "iban": F.expr(f"{iban_remainder} = 1"),
        }
    )


def _is_preceded_by_cue(cues: str, max_words_between: int) -> Column:
    separator = r"[^\p{L}\p{N}]"
    filler = rf"(?: is)?(?:{separator}++\p{{L}}++){{0,{max_words_between}}}"
    return F.col("before").rlike(rf"(?iu)(?<!\p{{L}})(?:{cues}){filler}{separator}*+\z")


def _dispatch_by_kind(conditions: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind, condition)
            for kind, condition in conditions.items()
        )
    )


def _vote(in_favour: Column | bool = False, against: Column | bool = False) -> Column:
    return F.when(F.lit(against), -1).when(F.lit(in_favour), 1).otherwise(0)
