"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import pytest

import corpus_pipeline
from corate.scale.scratch import materialize
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_unchanged,
    documents,
    perturb_text,
    generate_text,
)

PASSAGE = generate_text(-1, 60)
ADDRESS = "someone@mail.example.com"
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(2, 30)} | {
    None: generate_text(99, 20_000)
}
LOW_QUALITY_DOCS = {
    40: " | ".join(generate_text(40, 100).split()),
    **dict(enumerate(EDGE_CASE_TEXTS, 41)),
}
DUPLICATE_DOCS = {50: CLEAN_DOCS[2], 51: perturb_text(CLEAN_DOCS[3], 1, 2)}
SHARED_PASSAGE_DOCS = {
    60: f"{generate_text(60, 90)}\n{PASSAGE}",
    61: f"{generate_text(61, 90)}\n{PASSAGE}",
}
PII_DOCS = {70: f"{generate_text(70, 90)} {ADDRESS}"}


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [
            *(
                CLEAN_DOCS
                | LOW_QUALITY_DOCS
                | DUPLICATE_DOCS
                | SHARED_PASSAGE_DOCS
                | PII_DOCS
            ).items(),
            (4, CLEAN_DOCS[4]),
        ],
    )


@pytest.fixture(scope="module")
def results(spark, docs):
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "unused")))
    return stage_dfs[1:]


def test_each_stage_changes_only_its_target_documents(docs, results):
    filtered_df, deduped_df, trimmed_df, redacted_df = (
        df.select("doc_id", "text") for df in results[:-1]
    )
    assert_rows_equal(
        filtered_df,
        [
            *(CLEAN_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS | PII_DOCS).items(),
            (4, CLEAN_DOCS[4]),
        ],
    )
    assert_rows_equal(deduped_df, (CLEAN_DOCS | SHARED_PASSAGE_DOCS | PII_DOCS).items())
    expected = CLEAN_DOCS | SHARED_PASSAGE_DOCS | {61: generate_text(61, 90)}
    assert_rows_equal(trimmed_df, (expected | PII_DOCS).items())
    texts = dict(collect_rows(redacted_df))
    assert (
        texts[70].startswith(generate_text(70, 90))
        and ADDRESS not in texts.pop(70)
        and texts == expected
    )
    for df in results[:-1]:
        assert_other_columns_unchanged(df, docs)


def test_remaining_documents_are_fully_packed(results):
    packed_df = results[-1].groupBy("doc_id", "doc_tokens").sum("length")
    complete_df = packed_df.filter("doc_tokens = `sum(length)`").select("doc_id")
    assert_rows_equal(
        complete_df,
        [(doc_id,) for doc_id in CLEAN_DOCS | SHARED_PASSAGE_DOCS | PII_DOCS],
    )


def test_run_matches_stage_by_stage_output(spark, docs, results, tmp_path):
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)), collect_rows(results[-1])
    )


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
