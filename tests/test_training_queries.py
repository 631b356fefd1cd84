"""Tests for the training queries, with model quality evaluated on held-out examples."""

import math

import numpy as np
import pytest

from pixelloom.queries import shared_sql, streams, training
from tests.support import plain
from tests.support.sql import run_sql

MIN_ACCURACY = 0.75


@pytest.fixture(scope="module")
def train(sample_dir):
    return plain.load_usable_split(sample_dir, "train")


@pytest.fixture(scope="module")
def test(sample_dir):
    return plain.load_usable_split(sample_dir, "test")


def compute_split_accuracy(predictions, split) -> float:
    """Return the accuracy of a pandas result, which must cover exactly the split's usable examples."""
    positions, _, labels = split
    predictions = predictions.sort_values("pos")
    assert np.array_equal(predictions.pos, positions) and np.array_equal(
        predictions.label, labels
    )
    return (predictions.prediction == predictions.label).mean()


def test_train_job(spark, sample_dir, train, test):
    predictions = training.train_job(spark, sample_dir).toPandas()
    accuracy = compute_split_accuracy(predictions, test)
    assert accuracy > MIN_ACCURACY
    run_metrics = predictions[["n_train", "test_loss", "test_accuracy"]]
    assert np.allclose(run_metrics, [len(train[0]), predictions.loss.mean(), accuracy])
    correct = predictions[predictions.prediction == predictions.label]
    assert np.allclose(correct.confidence, 100 * np.exp(-correct.loss))


def test_train_from_shard_files(spark, odd_dir):
    usable_images = [
        image for image in plain.load_valid_images(odd_dir) if image["height"] == 28
    ]
    n_train = sum(image["split"] == "train" for image in usable_images)
    expected = [
        image | {"prediction": image["label"], "n_train": n_train}
        for image in usable_images
        if image["split"] == "test"
    ]
    result_df = training.train_from_shard_files(spark, odd_dir)
    plain.assert_matches_expected_rows(result_df.drop("confidence"), expected)


def test_train_and_report(spark, sample_dir, sample, train, test):
    [row] = training.train_and_report(spark, sample_dir).collect()
    actual = dict(sample.class_names.collect())[test[2][0]]
    assert (row.pos, row.n_train, row.n_test) == (
        test[0][0],
        len(train[0]),
        len(test[0]),
    )
    assert row.line.split(" | ") == [
        f" Prediction: {row.predicted_name}",
        f"Confidence: {row.confidence:2.0f}%",
        f"Actual: {actual}",
    ]
    assert row.test_accuracy > MIN_ACCURACY


def test_publish_run_reports_metrics_on_corrected_labels(spark, sample_dir):
    labels = shared_sql.latest(shared_sql.VALID_FEED_LABELS)
    [test_stats, train_stats] = run_sql(
        sample_dir,
        f"""SELECT count(*) AS n, sum(coalesce(l.label, e.label))::BIGINT AS total
        FROM {shared_sql.USABLE_IMAGES} e LEFT JOIN {labels} l USING (split, pos)
        WHERE coalesce(l.label, e.label) BETWEEN 0 AND 9 GROUP BY split ORDER BY split""",
    ).to_pylist()
    epochs = sorted(training.publish_run(spark, sample_dir).collect())
    assert [row[:2] for row in epochs] == [
        (epoch, train_stats["n"]) for epoch in range(1, 11)
    ]
    assert {row[4:8] for row in epochs} == {(101_770, *test_stats.values(), 1)}
    assert epochs[-1].loss < epochs[0].loss and epochs[0].test_accuracy > MIN_ACCURACY


def test_larger_dataset_improves_model_quality(spark, large_sample_dir):
    batch_result = training.train_job(spark, large_sample_dir).first()
    assert batch_result.n_train >= 10_000 and batch_result.test_accuracy >= 0.8
    stream_result = streams.stream_training(spark, large_sample_dir).toPandas()
    assert (
        stream_result.n_learned[0] >= 1500
        and stream_result.loss.mean() < stream_result.loss_before.mean()
    )


def test_fit_classifier(spark, sample_dir, train):
    epochs = sorted(training.fit_classifier(spark, sample_dir).collect())
    assert [row[:2] for row in epochs] == [
        (epoch, len(train[0])) for epoch in range(1, 11)
    ]
    assert 0 < epochs[-1].loss < epochs[0].loss / 2


def test_exported_weights_are_sufficient_for_inference(spark, sample_dir, test):
    weights = training.export_trained_weights(spark, sample_dir).toPandas()
    params = []
    for _, layer in weights.groupby("layer"):
        matrix = layer.pivot(
            index="unit", columns="input_index", values="weight"
        ).to_numpy()
        params += [matrix[:, 1:], matrix[:, 0]]
    assert len(weights) == 101_770
    assert plain.compute_loss_and_accuracy(params, *test[1:])[1] > MIN_ACCURACY


def test_resume_training(spark, odd_dir):
    epochs = sorted(training.resume_training(spark, odd_dir).collect())
    assert [row.attempt for row in epochs] == [1] * 4 + [2] * 6
    assert [row.loss for row in epochs] == [row.unstopped_loss for row in epochs]
    assert epochs[-1].loss < epochs[0].loss


def test_continue_training(spark, sample_dir, sample, train, test):
    splits = dict(
        list(training.continue_training(spark, sample_dir).toPandas().groupby("split"))
    )
    initial_loss, _ = plain.compute_loss_and_accuracy(
        plain.get_weights_and_biases(sample.model("previous")), *train[1:]
    )
    assert splits["train"].loss_before.mean() == pytest.approx(initial_loss)
    assert splits["train"].loss.mean() < 0.8 * initial_loss
    assert compute_split_accuracy(splits["test"], test) > MIN_ACCURACY


def test_train_until_plateau(spark, sample_dir, train):
    epochs = sorted(training.train_until_plateau(spark, sample_dir).collect())
    [best] = [row for row in epochs if row.is_best]
    assert best == min(epochs, key=lambda row: row.holdout_loss)
    assert len(epochs) == min(30, best.epoch + 2)
    assert (best.n_fit, best.n_holdout) == (
        sum(train[0] % 5 != 0),
        sum(train[0] % 5 == 0),
    )
    assert best.holdout_accuracy > MIN_ACCURACY


def test_tune_hyperparameters(spark, sample_dir):
    trials = sorted(training.tune_hyperparameters(spark, sample_dir).collect())
    assert [row[1:3] for row in trials] == [
        (32, 0.001),
        (32, 0.01),
        (128, 0.001),
        (128, 0.01),
    ]
    [best_trial] = [
        row for row in trials if row.is_best or row.test_accuracy is not None
    ]
    assert best_trial == min(trials, key=lambda row: row.holdout_loss)
    assert best_trial.test_accuracy > MIN_ACCURACY


def test_cross_validate(spark, sample_dir, train):
    predictions = training.cross_validate(spark, sample_dir).toPandas()
    assert compute_split_accuracy(predictions, train) > MIN_ACCURACY
    assert np.array_equal(predictions.fold, predictions.pos % 5)
    accuracy_by_fold = (
        (predictions.prediction == predictions.label)
        .groupby(predictions.fold)
        .transform("mean")
    )
    assert np.allclose(predictions.fold_accuracy, accuracy_by_fold)


def test_training_stability(spark, sample_dir, test):
    predictions = training.training_stability(spark, sample_dir).toPandas()
    for _, trial in predictions.groupby("trial"):
        assert np.allclose(trial.test_accuracy, compute_split_accuracy(trial, test))
    assert predictions.test_accuracy.min() > MIN_ACCURACY
    assert predictions.groupby("trial").confidence.sum().nunique() == 3
    assert np.array_equal(
        predictions.is_stable,
        predictions.groupby("pos").prediction.transform("nunique") == 1,
    )


def test_linear_baseline(spark, sample_dir, test):
    predictions = training.linear_baseline(spark, sample_dir).toPandas()
    assert np.allclose(
        predictions.test_accuracy, compute_split_accuracy(predictions, test)
    )
    assert predictions.test_accuracy.min() > MIN_ACCURACY


def test_vector_classes_are_inferred_from_usable_rows(spark, odd_dir):
    predictions = training.fit_vector_classifier(spark, odd_dir).toPandas()
    assert sorted(predictions.vec_id) == list(range(-5, 55)) and set(
        predictions.n_classes
    ) == {3}
    assert set(predictions.prediction) == {-7, 3, 1000}
    assert predictions.loss.mean() < math.log(3)
    low_loss_rows = predictions[predictions.loss < math.log(2)]
    assert len(low_loss_rows) and np.array_equal(
        low_loss_rows.prediction, low_loss_rows.label
    )


def test_vector_classifier_returns_no_rows_with_fewer_than_two_classes(
    spark, empty_dir
):
    assert training.fit_vector_classifier(spark, empty_dir).collect() == []


def test_stream_training(spark, sample_dir, sample):
    predictions = streams.stream_training(spark, sample_dir).toPandas()
    labeled = f"{shared_sql.VALID_FEED_IMAGES} JOIN {shared_sql.VALID_FEED_LABELS} USING (split, pos)"
    train_positions = run_sql(
        sample_dir, f"SELECT DISTINCT pos FROM {labeled} WHERE split = 'train'"
    )
    assert len(predictions) == sample.saved_examples.count()
    assert set(predictions.n_learned) == {train_positions.num_rows}
    assert predictions.loss.mean() < predictions.loss_before.mean()
