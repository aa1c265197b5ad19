"""Tests for the corpus pipeline, from raw documents to packed sequences."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keyloom import filesystem
from keyloom.llm.tokens import get_default_tokenizer_path
from keyloom.scratch import materialize, get_scratch_dir
from tests.llm.samples import collect_by_id, replace_random_words, prose

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string"
)
BENCHMARK_ITEM = prose("item", 20)
# The email address is fictional.
TEXTS = {
    0: prose(1, 49),
    1: prose(1, 55),
    2: prose(2, 200),
    3: replace_random_words(prose(2, 200), 0, 2),
    4: f"{prose(3, 80)} {BENCHMARK_ITEM}",
    5: f"{prose(4, 80)} write to someone@mail.example today",
    6: None,
    7: "",
    8: prose(5, 20_000),
}
REDACTED = TEXTS[5].replace("someone@mail.example", "[EMAIL]")
DROPPED_IDS_BY_STAGE = {
    "quality_rules": {0, 6, 7},
    "near_duplicates": {1, 3},
    "decontamination": {4},
    "personal_data": set(),
}


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    records = [
        (doc_id, text, None, f"host{doc_id % 2}", len(text or ""), "extra")
        for doc_id, text in TEXTS.items()
    ]
    frame(
        [*records, records[2], (None, *records[8][1:])], DOCUMENTS_SCHEMA
    ).write.parquet(f"{path}/documents.parquet")
    frame([(0, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_each_stage_runs_independently_and_preserves_schema(spark, folder, name, stage):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = materialize(stage(spark, docs_df, folder))
    expected = {
        doc_id: (text, "extra")
        for doc_id, text in TEXTS.items()
        if doc_id not in DROPPED_IDS_BY_STAGE[name]
    }
    if name == "personal_data":
        expected[5] = (REDACTED, "extra")
    assert result_df.dtypes == docs_df.dtypes
    assert collect_by_id(result_df, "text", "kept") == expected
    assert result_df.filter("n_chars != length(text)").isEmpty()


def test_last_stage_packs_each_input_document_once(spark, folder):
    segments_df = corpus_pipeline.STAGES[-1][1](
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    assert collect_by_id(
        segments_df.groupBy("doc_id").sum("length"), "sum(length)"
    ) == {
        doc_id: len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        for doc_id, text in TEXTS.items()
    }


def test_pipeline_packs_retained_documents_and_cleans_up_intermediate_output(
    spark, folder
):
    scratch_dir = f"{get_scratch_dir(spark)}/keyloom"
    initial_entry_count = len(filesystem.list_names(spark, scratch_dir))
    token_ids_by_doc = {}
    for segment in (
        corpus_pipeline.run_pipeline(spark, folder).orderBy("start").collect()
    ):
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4")
        )
    assert len(filesystem.list_names(spark, scratch_dir)) == initial_entry_count + 1

    # Document 1 is retained because the quality filter drops its near-duplicate before deduplication.
    retained_texts = {1: TEXTS[1], 2: TEXTS[2], 5: REDACTED, 8: TEXTS[8]}
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in retained_texts.items()
    }


def test_all_stages_handle_empty_input(spark, frame, folder):
    df = frame([], DOCUMENTS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, folder))
    assert df.isEmpty() and "sequence_id" in df.columns
