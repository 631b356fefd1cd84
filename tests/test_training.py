"""Tests for training blocks, model averaging, full-batch optimizers and the Spark ML estimator."""

from dataclasses import replace
from itertools import repeat

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from pixelloom.errors import InvalidModelError, JobFailedError, NoTrainingDataError
from pixelloom.network import Network
from pixelloom.plans import training
from pixelloom.queries import training as queries
from pixelloom.sources.models import load_model
from pixelloom.sources.tables import small_table
from pixelloom.training import blocks, full_batch
from pixelloom.training.blocks import Layout, training_images
from pixelloom.training.epochs import (
    Fold,
    TrainingSettings,
    fit,
    init_learner,
    train_learners,
)
from pixelloom.training.estimator import DenseClassifier
from tests.support import plain

SMALL_TRAINING_SETTINGS = TrainingSettings(
    hidden_units=(8,), epochs=2, batch_size=16, learning_rate=0.001
)


def train_and_get_weights(
    examples_df, settings=SMALL_TRAINING_SETTINGS, holdout=None
) -> np.ndarray:
    with training_images(examples_df, n_shards=settings.n_shards) as data:
        [learner], _ = train_learners(data, [init_learner(data, settings, holdout)], 2)
    return learner.network.parameters


@pytest.mark.parametrize("n_rows", [0, 1, 10**4, 10**7, 6 * 10**10])
@pytest.mark.parametrize("row_bytes", [784, 224 * 224 * 3])
def test_block_size_is_bounded_at_any_scale(n_rows, row_bytes):
    n_shards, n_rounds = Layout.plan(n_rows, row_bytes)
    rows_per_block = n_rows / (n_shards * n_rounds)
    assert n_shards > 1
    assert rows_per_block <= min(
        blocks.MAX_BLOCK_ROWS, blocks.MAX_BLOCK_BYTES / row_bytes
    )


def test_single_shard_matches_reference_adam(odd, odd_dir):
    _, x, y = plain.load_usable_split(odd_dir, "train")
    permutations = [
        np.random.default_rng([0, epoch, 0]).permutation(len(y)) for epoch in (1, 2)
    ]
    batches = [
        order[start : start + 16]
        for order in permutations
        for start in range(0, len(y), 16)
    ]
    initial_params = plain.get_weights_and_biases(Network.random((784, 8, 10), seed=0))
    *_, expected = plain.run_adam(
        initial_params, ((x[indices], y[indices]) for indices in batches)
    )
    weights = train_and_get_weights(
        odd.examples, replace(SMALL_TRAINING_SETTINGS, n_shards=1)
    )
    assert weights == pytest.approx(np.concatenate(expected, axis=None), abs=1e-5)


def test_weights_depend_only_on_distinct_training_examples(odd):
    is_test = F.col("split") == "test"
    perturbed_df = odd.examples.union(odd.examples.filter("pos % 3 = 0")).repartition(7)
    perturbed_df = perturbed_df.withColumn(
        "label", F.when(is_test, 0).otherwise(F.col("label"))
    )
    assert np.array_equal(
        train_and_get_weights(odd.examples), train_and_get_weights(perturbed_df)
    )


def test_held_out_examples_never_influence_the_weights(odd):
    corrupted_label = F.when(
        F.col("pos") % 5 == 2, F.when(F.col("label").between(0, 9), 0)
    )
    relabeled_df = odd.examples.withColumn(
        "label", F.coalesce(corrupted_label, "label")
    )
    expected, actual = (
        train_and_get_weights(df, SMALL_TRAINING_SETTINGS, Fold(2, 5))
        for df in (odd.examples, relabeled_df)
    )
    assert np.array_equal(expected, actual)


def test_training_in_a_shared_pass_matches_training_alone(odd):
    with training_images(odd.examples) as data:
        other_learner = init_learner(
            data, replace(SMALL_TRAINING_SETTINGS, hidden_units=(4, 4)), Fold(0, 2)
        )
        learners, _ = train_learners(
            data, [other_learner, init_learner(data, SMALL_TRAINING_SETTINGS)], 2
        )
    assert np.array_equal(
        learners[1].network.parameters, train_and_get_weights(odd.examples)
    )


def test_multiple_rounds_and_deep_tree_aggregation_use_each_example_once(
    sample, sample_dir, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 100)
    monkeypatch.setattr(blocks, "MAX_FAN_IN", 2)
    _, x, y = plain.load_usable_split(sample_dir, "train")
    with training_images(sample.examples, n_shards=5) as data:
        assert data.layout == (5, 3)
        network, history = fit(data, TrainingSettings(epochs=2, batch_size=8))
        (_, metrics), (updated_network, _) = full_batch.full_batch_adam(
            data, network, 1
        )
    assert [epoch.n for epoch in history] == [len(y)] * 2
    assert metrics[1:] == pytest.approx(
        plain.compute_loss_and_accuracy(plain.get_weights_and_biases(network), x, y)
    )
    assert metrics.accuracy > 0.65
    [expected] = plain.run_adam(plain.get_weights_and_biases(network), [(x, y)])
    assert updated_network.parameters == pytest.approx(
        np.concatenate(expected, axis=None), abs=1e-9
    )


def test_more_shards_than_examples(odd):
    with training_images(
        odd.examples.filter("pos BETWEEN 100 AND 114"), n_shards=16
    ) as data:
        assert [epoch.n for epoch in fit(data, SMALL_TRAINING_SETTINGS)[1]] == [3, 3]


def test_retried_tasks_are_not_double_counted(odd, odd_dir):
    def count_rows(block, _):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")
        return [np.array([len(block.keys)])]

    with training_images(odd.examples) as data:
        [[n_rows]] = data.add_up(count_rows, None)
    assert n_rows == len(plain.load_usable_split(odd_dir, "train")[0])


def test_training_failures_raise_descriptive_errors(odd):
    with pytest.raises(NoTrainingDataError, match="no usable example"):
        train_and_get_weights(odd.examples.filter("pos < 20"))
    with pytest.raises(NoTrainingDataError, match="held out"):
        train_and_get_weights(odd.examples, SMALL_TRAINING_SETTINGS, Fold(0, 1))
    with pytest.raises(JobFailedError, match="diverged"):
        train_and_get_weights(
            odd.examples, replace(SMALL_TRAINING_SETTINGS, learning_rate=1e30)
        )
    with pytest.raises(InvalidModelError, match="784"), training_images(
        odd.examples
    ) as data:
        fit(data, start=odd.model("vectors"))
    with pytest.raises(ValueError, match="positive"):
        TrainingSettings(epochs=0)


def test_full_batch_adam_matches_the_reference_update_rule(
    spark, sample, sample_dir, tmp_path
):
    splits = {
        name: plain.load_usable_split(sample_dir, name)[1:]
        for name in ("test", "train")
    }
    initial_network = sample.model("untrained")
    param_history = [plain.get_weights_and_biases(initial_network)]
    param_history += plain.run_adam(param_history[0], repeat(splits["train"], 10))
    learning_curve = sorted(
        training.full_batch_adam(
            sample.examples, initial_network, tmp_path, "m"
        ).collect()
    )
    assert [row[:2] for row in learning_curve] == [
        (step, name) for step in range(11) for name in splits
    ]
    for step, name, *metrics in learning_curve:
        assert metrics == pytest.approx(
            plain.compute_loss_and_accuracy(param_history[step], *splits[name]),
            rel=1e-9,
        )
    saved_params = load_model(spark, tmp_path, "m").parameters
    np.testing.assert_allclose(
        saved_params, np.concatenate(param_history[-1], axis=None), atol=1e-9
    )


def test_refitted_output_layer_minimizes_the_objective(spark, sample, sample_dir):
    rows = sorted(queries.refit_output_layer(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == [
        (unit, i) for unit in range(10) for i in range(-1, 128)
    ]
    coefficients = np.array([row.coefficient for row in rows]).reshape(10, 129)
    params = [
        *plain.get_weights_and_biases(sample.model("previous"))[:2],
        coefficients[:, 1:],
        coefficients[:, 0],
    ]
    _, x, y = plain.load_usable_split(sample_dir, "train")
    for gradient, values in zip(plain.compute_gradients(params, x, y)[2:], params[2:]):
        assert np.abs(gradient + 0.01 * values).max() <= 1e-4
    objective = (
        plain.compute_loss_and_accuracy(params, x, y)[0]
        + 0.005 * np.square(coefficients).sum()
    )
    assert [row.objective for row in rows] == pytest.approx([objective] * 1290)


def test_refit_converges_from_a_diverged_model(odd):
    with training_images(odd.examples) as data:
        refit = full_batch.refit_output_layer(data, odd.model("diverged"))
    assert np.abs(refit.gradient).max() <= 1e-4


def test_refit_converges_without_a_hessian_for_wide_layers(odd, odd_dir):
    with training_images(odd.examples) as data:
        refit = full_batch.refit_output_layer(
            data, Network.random((784, 512, 10), seed=0)
        )
    params = plain.get_weights_and_biases(refit.network)
    gradients = plain.compute_gradients(
        params, *plain.load_usable_split(odd_dir, "train")[1:]
    )
    assert refit.hessian is None
    for gradient, values in zip(gradients[2:], params[2:]):
        assert np.abs(gradient + 0.01 * values).max() <= 1e-4


def points(spark):
    """Return a DataFrame of 2D points in two classes that are not linearly separable."""
    xy = np.random.default_rng(0).uniform(-1, 1, (600, 2))
    rows = [
        (i, point, int(point[0] * point[1] > 0)) for i, point in enumerate(xy.tolist())
    ]
    return small_table(spark, rows, "id BIGINT, xy ARRAY<DOUBLE>, side INT")


def test_estimator_fits_and_round_trips_in_a_spark_ml_pipeline(spark, tmp_path):
    classifier = DenseClassifier(
        featuresCol="xy",
        labelCol="side",
        keyCol="id",
        batchSize=8,
        learningRate=0.02,
        epochs=4,
    )
    model = Pipeline(stages=[classifier]).fit(points(spark).filter("id >= 100"))
    model.save(str(tmp_path / "model"))
    holdout_df = points(spark).filter("id < 100")
    predictions = (
        PipelineModel.load(str(tmp_path / "model")).transform(holdout_df).collect()
    )
    assert predictions == model.transform(holdout_df).collect()
    assert np.mean([row.prediction == row.side for row in predictions]) > 0.9


@pytest.mark.parametrize("label", ["-1", "2", "NULL"])
def test_estimator_rejects_invalid_labels(spark, label):
    df = points(spark).withColumn("label", F.expr(f"if(id = 5, {label}, side)"))
    with pytest.raises(PythonException, match="between 0 and 1"):
        DenseClassifier(featuresCol="xy", keyCol="id", numClasses=2).fit(df)
