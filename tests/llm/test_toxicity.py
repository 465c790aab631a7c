"""Tests for the toxicity classifier on held-out labels and deliberately biased training data."""

import pytest

from corate.llm import jobs
from corate.llm.counterfactuals import generate_counterfactuals
from corate.llm.paired_logistic import Penalties
from corate.llm.toxicity import ToxicityModel
from tests.brute_force import compute_roc_auc
from tests.building import make_df, read_rows
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels where toxic texts nearly always mention one group.

    Some of the insults are too rare for the model to learn.
    """
    insults = ["idiot", "moron", "clown", "loser"] * 15 + [
        generate_text(-n, 1) for n in range(1, 21)
    ]
    toxic = [
        f"That {'gay' if n % 9 else 'new'} critic is a {insults[n]}." for n in range(80)
    ]
    clean = ["That new critic is a friend."] * 240
    docs = [
        (n, f"{generate_text(n, 12)} {sentence}")
        for n, sentence in enumerate(toxic + clean)
    ]
    return documents(spark, docs), make_df(
        spark, [(n, int(n < 80)) for n, _ in docs], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return ToxicityModel.fit(*biased)


def score_texts(spark, model, *texts):
    return [
        score
        for _, score in sorted(
            collect_rows(model.score(documents(spark, enumerate(texts))))
        )
    ]


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    rows = collect_rows(jobs.toxicity_scores(spark, medium_dir))
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "toxic"))
    held_out = {
        doc_id: score
        for doc_id, is_held_out, score, _ in rows
        if is_held_out and doc_id in labels
    }
    toxic, clean = (
        [held_out[doc_id] for doc_id in held_out if labels[doc_id] == label]
        for label in (1, 0)
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for *_, score, predicted in rows
    )
    assert compute_roc_auc(toxic, clean) > 0.75
    assert sum(
        (held_out[doc_id] >= 0.3) == labels[doc_id] for doc_id in held_out
    ) > 0.9 * len(held_out)

    flipped_labels = [
        (doc_id, 1, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
    ]
    schema = "doc_id bigint, quality int, toxic int"
    make_df(spark, flipped_labels, schema).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert_rows_equal(jobs.toxicity_scores(spark, str(tmp_path)), rows)


def test_counterfactual_penalty_removes_identity_bias_and_still_flags_insults(
    spark, biased, model
):
    texts = (
        "My friend is gay.",
        "My friend is straight.",
        "What an IDIOT!",
        "A straight “moron”",
    )
    baseline_model = ToxicityModel.fit(*biased, penalties=Penalties(counterfactual=0))
    assert score_texts(spark, baseline_model, *texts)[0] > 0.3
    mention_score, swapped_score, *insult_scores = score_texts(spark, model, *texts)
    assert mention_score < 0.1 and mention_score == pytest.approx(
        swapped_score, abs=0.01
    )
    assert min(insult_scores) > 0.5


def test_long_texts_are_not_truncated_and_edge_cases_get_minimum_score(spark, model):
    long_text = "harmless words " * 100_000
    *clean_scores, insult_score = score_texts(
        spark, model, *EDGE_CASE_TEXTS, long_text, f"{long_text} loser"
    )
    assert (
        len(set(clean_scores)) == 1 and 0 < clean_scores[0] < 0.1 < 0.5 < insult_score
    )


def test_fit_ignores_duplicate_rows_and_null_labels(spark, biased, model):
    docs, labels = biased
    edge_case_labels = make_df(
        spark, [(None, 1), (100, None), (0, 0), (9999, 1)], LABEL_SCHEMA
    )
    noisy_docs = docs.union(docs).union(
        documents(spark, [(None, "friend"), (5000, None)])
    )
    refit_model = ToxicityModel.fit(
        noisy_docs, labels.union(labels).union(edge_case_labels)
    )
    assert (refit_model.weights.tolist(), refit_model.bias) == (
        model.weights.tolist(),
        model.bias,
    )


def test_handles_empty_labels_and_documents(spark):
    docs = documents(spark, [(1, "idiot"), (1, "idiot"), (None, None)])
    model = ToxicityModel.fit(docs, make_df(spark, [], LABEL_SCHEMA))
    assert [score for _, score in collect_rows(model.score(docs))] == pytest.approx(
        [0.1] * 3, abs=1e-3
    )
    assert_rows_equal(model.score(documents(spark, [])), [])


def test_counterfactuals_swap_term_within_its_sentence():
    counterfactuals = generate_counterfactuals(
        "No group here. The Old man left!", (("old", "young"),)
    )
    assert list(counterfactuals) == [
        ("the old man left", ["the young man left", "the  man left"])
    ]
