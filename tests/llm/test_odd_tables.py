"""Tests for the input contract shared by all corpus operators."""

import pytest
from pyspark.sql import functions as F

from keyloom.llm import (
    decontamination,
    licenses,
    near_duplicates,
    packing,
    pii,
    quality,
    spelling,
    substrings,
    token_files,
    toxicity,
    warc,
    wrappers,
)
from keyloom.llm.corpus import deduplicate_by_id
from keyloom.scratch import new_scratch_path
from tests.helpers import to_multiset, rows
from tests.llm.samples import prose

# The email address is fictional.
TEXT = f"{prose(0, 60)} write to someone@mail.example\nReleased under the MIT License."
CLEAN_ROWS = [(1, TEXT, "a"), (2, TEXT, None), (3, None, "a"), (4, "", "b")]
DIRTY_ROWS = [
    *CLEAN_ROWS,
    CLEAN_ROWS[0],
    (2, "a smaller text", "z"),
    (2, None, "z"),
    (None, TEXT, "a"),
]
CONFLICTING_COLUMN_NAMES = """count words host label hash start end kind part ids row kept cuts key license cohort original a.b
    word n run site layout digest toxic score terms""".split()


def as_pages(table):
    return table.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )


def archive(table):
    warc.write_archives(
        as_pages(table), output_dir := new_scratch_path(table.sparkSession, "archives")
    )
    return warc.read_archives(table.sparkSession, output_dir).selectExpr(
        "headers['warc-record-id']", "record_type"
    )


def count_tokens(table):
    index_df = token_files.write_token_files(
        table,
        output_dir := new_scratch_path(table.sparkSession, "tokens"),
        separator=49407,
    )
    counts_df = token_files.count_tokens(
        table.sparkSession, output_dir, separator=49407
    )
    return counts_df.join(index_df, ["file", "doc_index"], "full").select(
        "doc_id", "n_tokens"
    )


def decontaminate(table):
    benchmark_df = table.sparkSession.range(1).select(
        F.col("id").alias("item_id"), F.lit(prose(0, 20)).alias("text")
    )
    return decontamination.find_contamination(table, benchmark_df)


def score_toxicity(table):
    return toxicity.score_toxicity(
        table, table.sparkSession.range(4).selectExpr("id AS doc_id", "id < 3 AS toxic")
    )


OPERATORS = {
    "decontamination": decontaminate,
    "extraction": lambda table: wrappers.extract_main_text(as_pages(table)),
    "substrings": substrings.remove_repeated_passages,
    "token_counts": count_tokens,
    "quality": quality.judge_documents,
    "personal_data": pii.find_personal_data,
    "archives": archive,
    "near_duplicates": near_duplicates.near_duplicate_groups,
    "licenses": lambda table: licenses.scan_licenses(
        table.selectExpr("*", "source AS repo", "source AS path")
    ),
    "packing": packing.pack_documents,
    "spelling": lambda table: spelling.group_variants(
        spelling.extract_word_occurrences(table)
    ),
    "toxicity": score_toxicity,
}
BUILT_IN_ONLY = ("decontamination", "quality", "personal_data", "licenses")


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_duplicate_and_null_ids_extra_columns_and_empty_input(
    frame, name, monkeypatch
):
    schema = "doc_id long, text string, source string"
    operator = OPERATORS[name]
    clean_df, plans = frame(CLEAN_ROWS, schema), []
    original_write = type(clean_df).write

    def capture_plan(table):
        plans.append(table._jdf.queryExecution().sparkPlan().toString())
        return original_write.fget(table)

    with monkeypatch.context() as patch:
        patch.setattr(type(clean_df), "write", property(capture_plan))
        expected_df = operator(clean_df)
    forbidden_nodes = [
        "CartesianProduct",
        "NestedLoop",
        *(["Python", "Arrow", "Pandas"] if name in BUILT_IN_ONLY else []),
    ]
    assert plans and not [
        node for node in forbidden_nodes for plan in plans if node in plan
    ]

    dirty_df = frame(DIRTY_ROWS, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.create_map(F.lit("x"), F.lit(1)))
    )
    assert rows(operator(dirty_df)) == rows(expected_df) != to_multiset([])
    empty_df = operator(frame([], schema))
    assert empty_df.isEmpty() and empty_df.dtypes == expected_df.dtypes


def test_deduplication_breaks_text_ties_regardless_of_row_order(frame):
    records = [(1, "text", "b"), (1, "text", "a"), (1, "text", "c")]
    for input_rows in (records, records[::-1]):
        assert rows(
            deduplicate_by_id(
                frame(input_rows, "doc_id long, text string, source string")
            )
        ) == to_multiset([records[2]])
