from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelloom.llm import quality, queries
from pixelloom.sources.tables import small_table
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, random_text, words


def ids(spark, doc_ids):
    return small_table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id BIGINT")


def make_mixed_quality_corpus(n_clean: int, n_corrupted: int) -> list[tuple]:
    """Return rows of clean text followed by rows of deliberately corrupted text."""
    corruptions = [
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w} " * 9,
        lambda w: f"<{w}>=1234",
    ]
    clean_texts = [random_text(n, 60 + n % 200) for n in range(n_clean)]
    corrupted_texts = [
        " ".join(map(corruptions[n % 3], words(-n, 40 + n % 100)))
        for n in range(n_corrupted)
    ]
    return list(enumerate(clean_texts + corrupted_texts))


def test_estimates_prior_and_drops_low_quality_without_negative_labels(spark):
    corpus = documents(spark, make_mixed_quality_corpus(600, 400))
    model = quality.fit_quality_model(
        corpus, ids(spark, range(0, 600, 3)), max_training_rows=500
    )
    assert model.prior == pytest.approx(0.6, abs=0.04)
    filtered_df = quality.drop_low_quality(corpus, model)
    assert filtered_df.columns == corpus.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(600))


def test_keeps_large_unlabelled_cluster_of_clean_text(spark):
    near_duplicates = [
        (1000 + n, f"{random_text(5000, 150)} {random_text(n // 2, 2)}")
        for n in range(200)
    ]
    corpus = documents(spark, make_mixed_quality_corpus(300, 60) + near_duplicates)
    filtered_df = quality.score_quality(corpus, ids(spark, range(0, 300, 2))).filter(
        "score >= 0.3"
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        *range(300),
        *range(1000, 1200),
    ]


def test_risk_has_correct_gradient_and_clamps_negative_class_term_at_zero():
    rng = np.random.default_rng(0)
    trusted = rng.normal(2, 1, (50, 3))
    unlabelled = rng.normal(0, 1, (80, 3))
    weights = np.array([0.1, -0.2, 0.05])
    for loss in (quality.sigmoid_loss, quality.logistic_loss):
        risk_fn = partial(quality.non_negative_risk, trusted, unlabelled, 0.5, loss)
        risk, gradient = risk_fn(weights)
        perturbed_risks = np.array(
            [risk_fn(weights + step)[0] for step in 1e-6 * np.eye(3)]
        )
        assert gradient == pytest.approx((perturbed_risks - risk) / 1e-6, abs=1e-4)
    overfit_weights = np.full(3, 4.0)
    positive_risk = 0.5 * np.logaddexp(0, -trusted @ overfit_weights).mean()
    assert risk_fn(overfit_weights)[0] == pytest.approx(positive_risk)


def test_predicts_held_out_labels(spark, sample_dir):
    labels_df = queries.table(spark, sample_dir, "labels")
    scores_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    assert scores_df.join(queries.trusted_ids(spark, sample_dir), "doc_id").isEmpty()
    by_label_df = (
        scores_df.join(labels_df, "doc_id").groupBy("quality").agg(F.avg("predicted"))
    )
    positive_rates = dict(by_label_df.collect())
    assert positive_rates[1] >= 0.98 and positive_rates[0] <= 0.1


def test_edge_case_scores_depend_only_on_text(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + n, text) for n, text in make_mixed_quality_corpus(60, 20)
    ]
    scored_rows = sorted_rows(
        quality.score_quality(
            documents(spark, rows), ids(spark, [None, 5, 5, *range(100, 140)])
        )
    )
    assert [doc_id for doc_id, _ in scored_rows] == [
        doc_id for doc_id, _ in sorted_rows(rows)
    ]
    assert all(0 <= score <= 1 for _, score in scored_rows)
    scores = dict(scored_rows)
    assert scores[1] == scores[2] and scores[5] == scores[6]


def test_scores_are_neutral_without_trusted_documents(spark):
    scores_df = quality.score_quality(
        documents(spark, EDGE_CASE_ROWS), ids(spark, [None, 404])
    )
    assert {row.score for row in scores_df.collect()} == {0.5}
    assert (
        sorted_rows(quality.score_quality(documents(spark, []), ids(spark, [1]))) == []
    )
