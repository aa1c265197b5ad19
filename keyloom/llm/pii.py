"""Detect and redact personally identifiable information (PII) using weak supervision.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on each.
Expectation-maximisation estimates the labelers' reliabilities from their agreement. The resulting
soft labels train a classifier that accepts or rejects spans and selects name boundaries among
overlapping candidates. All text processing uses built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm import pii_candidates, pii_labelers, weak_supervision
from keyloom.llm.corpus import prepare_documents
from keyloom.llm.gazetteers import Gazetteers
from keyloom.llm.joins import join_texts
from keyloom.scratch import materialize, stores_result
from keyloom.sources.tables import named_column

SPAN_COLUMNS = ("doc_id", "kind", "start", "end", "is_base")


@stores_result
def find_personal_data(
    documents: DataFrame,
    *,
    min_probability: float = 0.5,
    gazetteers: Gazetteers = Gazetteers(),
    max_training_spans: int = 100_000,
) -> DataFrame:
    """Return one row per PII span: ``doc_id``, ``kind``, ``start``, ``end``, ``is_base`` and classifier ``probability``.

    Offsets are in code points, and ``end`` is exclusive. Well-formed email addresses, IP addresses,
    card numbers and international phone numbers are *base* spans and are always returned, even
    when two kinds overlap. Spans of other kinds are returned if the classifier accepts them and
    they are not contained in another span. Labeler reliabilities are estimated from all candidates,
    and the classifier is trained on at most ``max_training_spans`` of them.

    A null or empty text has no spans. See ``corpus`` for how other edge cases are handled.
    """
    candidate_votes, priors = label_candidates(documents, gazetteers)
    reliabilities = weak_supervision.estimate_reliabilities(candidate_votes, priors)
    labeled_spans = candidate_votes.withColumn(
        "evidence", weak_supervision.evidence(reliabilities)
    )
    log_odds = weak_supervision.train_classifier(labeled_spans, max_training_spans)

    probability = 1 / (1 + F.exp(-F.col("log_odds")))
    is_accepted = ~F.col("kind").isin(*pii_candidates.BASE_KINDS) & (
        probability > min_probability
    )
    return (
        _resolve_overlaps(
            labeled_spans.withColumn("log_odds", log_odds).filter(
                F.col("is_base") | is_accepted
            )
        )
        .withColumn("reach", _max_preceding_end())
        .filter("is_base OR `end` > reach")
        .select(*SPAN_COLUMNS, probability.alias("probability"))
    )


def label_candidates(
    documents: DataFrame, gazetteers: Gazetteers
) -> tuple[DataFrame, tuple[float, ...]]:
    """Return materialized candidates with ``run``, ``votes`` and ``features`` but no text, and the labeler priors."""
    votes, priors = zip(*pii_labelers.build_labelers(gazetteers).values(), strict=True)
    candidates = pii_candidates.extract_candidates(
        prepare_documents(documents), gazetteers.given_names
    )
    candidate_votes = candidates.withColumn(
        "is_miscut", pii_labelers.has_boundary_error(gazetteers)
    ).select(
        *SPAN_COLUMNS[:-1],
        pii_labelers.is_base().alias("is_base"),
        "run",
        F.array(*votes).alias("votes"),
        weak_supervision.hash_features(*pii_candidates.features()).alias("features"),
    )
    return materialize(candidate_votes), priors


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace ``spans`` in ``text`` with tags such as ``[EMAIL]``, leaving all other columns and rows unchanged.

    A span nested in another gets no tag of its own; partially overlapping spans get one tag each.
    Null text stays null. Rows with a duplicate id all receive that id's spans, whose offsets are valid only
    for the text they were detected in, so call ``deduplicate_by_id`` first. Rows with a null id are
    unchanged, and spans with no matching document are ignored.
    """
    edits = (
        spans.withColumn("reach", _max_preceding_end())
        .filter("`end` > reach")
        .groupBy("doc_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(reach, start, `end`, kind))) AS edits"
            )
        )
    )
    # UTF-32 is fixed-width, so offsets need no scan. The decoder strips the byte order mark prepended to each slice.
    slice_template = (
        "decode(concat(X'0000FEFF', substring(wide, 4 * {} + 1, {})), 'UTF-32')"
    )
    redacted = F.expr(
        f"""if(edits IS NULL, row.text, transform(array(encode(row.text, 'UTF-32')), wide -> concat(
            array_join(transform(edits, edit -> concat(
                {slice_template.format("edit.reach", "4 * greatest(edit.start - edit.reach, 0)")},
                '[', upper(edit.kind), ']')), ''),
            {slice_template.format("element_at(edits, -1).`end`", "length(wide)")}))[0])"""
    )
    rows = documents.select(
        "doc_id", F.struct(*map(named_column, documents.columns)).alias("row")
    )
    return join_texts(rows, edits, "doc_id", "left").select(
        *(
            (redacted if name == "text" else F.col("row")[name]).alias(name)
            for name in documents.columns
        )
    )


def kind_rank() -> Column:
    """Return the 1-based position of a span's kind in ``KINDS``, where base kinds come first."""
    return F.array_position(F.lit(list(pii_candidates.KINDS)), F.col("kind"))


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Greedily select non-overlapping spans by descending ``log_odds`` from the few candidates in each ``run``."""
    selection_expr = """aggregate(spans, slice(spans, 1, 0), (taken, new) ->
        if(exists(taken, old -> old.start < new.`end` AND new.start < old.`end`), taken, array_append(taken, new)))"""
    return (
        spans.groupBy("doc_id", "kind", "run")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(log_odds, `end`, start, is_base)), false) AS spans"
            )
        )
        .select("doc_id", "kind", F.inline(F.expr(selection_expr)))
    )


def _max_preceding_end() -> Column:
    """Return the maximum ``end`` offset of the preceding spans in the document, or 0 if there are none."""
    window = Window.partitionBy("doc_id").orderBy(
        "start", F.desc("end"), kind_rank(), "kind"
    )
    return F.zeroifnull(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
