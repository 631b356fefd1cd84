"""Tests for network computations against independently calculated values for a tiny network."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from pixelloom import cluster
from pixelloom.errors import InvalidModelError
from pixelloom.network import LINEAR, RELU, Layer, Network, compute_batch_totals
from pixelloom.operators import scoring
from pixelloom.operators.dataset import filter_valid_examples
from pixelloom.operators.diagnostics import loss_gradient
from pixelloom.operators.metrics import evaluate
from pixelloom.schemas import RAW_PIXELS
from pixelloom.sources.tables import small_table
from pixelloom.training.adam import adam_update
from tests.support.sql import assert_same_rows

TINY_NETWORK = Network.from_layers(
    [
        Layer(
            np.array([[1, 0.5, -1, 0.5], [-1, -1, 0.5, 0.25]]),
            np.array([0, 0.25]),
            RELU,
        ),
        Layer(np.array([[2.0, 0], [0, 2], [-2, 2]]), np.zeros(3), LINEAR),
    ]
)
PIXELS = np.array([[0, 255, 51, 102], [0, 0, 255, 0]])
LABELS = np.array([0, 2])


def images(spark, pixels=PIXELS, labels=LABELS):
    return small_table(spark, zip(pixels, labels), "pixels ARRAY<SMALLINT>, label INT")


def test_scores_match_reference_values(spark):
    scored_df = scoring.with_loss(
        scoring.score(images(spark), TINY_NETWORK, RAW_PIXELS)
    )
    first, second = scored_df.orderBy("label").collect()
    assert first.logits + second.logits == pytest.approx([1, 0, -1, 0, 1.5, 1.5])
    assert (first.prediction, second.prediction) == (0, 1)
    assert (first.confidence, second.confidence) == pytest.approx(
        (66.5241, 44.9816), abs=1e-4
    )
    assert tuple(evaluate(scored_df).first()) == pytest.approx(
        (2, 1, 0.5, 0.603261), abs=1e-6
    )


def test_gradient_matches_reference_values(spark):
    rows = (
        loss_gradient(images(spark), TINY_NETWORK)
        .orderBy("layer", "unit", "input_index")
        .collect()
    )
    hidden_grad = [
        -0.424790,
        0,
        -0.424790,
        -0.084958,
        -0.169916,
        -0.100368,
        0,
        0,
        -0.100368,
        0,
    ]
    output_grad = [-0.117196, -0.083690, 0.037638, 0.347272, 0.061182, 0.168681]
    output_grad += [-0.230077, 0.022508, -0.206319]
    assert [row.gradient for row in rows] == pytest.approx(
        hidden_grad + output_grad, abs=1e-6
    )


def test_first_adam_update_matches_reference_values():
    network = TINY_NETWORK.with_parameters(TINY_NETWORK.parameters.copy())
    gradient, *moments = np.zeros((3, len(network.parameters)))
    network.backpropagate(PIXELS / 255, LABELS, gradient)
    direction = np.sign(gradient)
    adam_update(network.parameters, moments, gradient, step=1, rate=0.001)
    assert TINY_NETWORK.parameters - network.parameters == pytest.approx(
        0.001 * direction, abs=1e-8
    )
    assert compute_batch_totals(network.logits(PIXELS / 255), LABELS)[
        1
    ] / 2 == pytest.approx(0.600685, abs=1e-6)


@pytest.mark.parametrize("sizes", [(5, 3), (5, 4, 3), (5, 6, 4, 3)])
def test_gradient_matches_finite_differences_at_any_depth(sizes):
    rng = np.random.default_rng(1)
    network = Network.random(sizes, seed=2)
    params = network.parameters + rng.normal(0, 0.1, len(network.parameters))
    x = rng.normal(size=(7, 5))
    y = rng.integers(0, 3, 7)

    def loss(parameters):
        return compute_batch_totals(network.with_parameters(parameters).logits(x), y)[
            1
        ] / len(y)

    gradient = np.empty_like(params)
    network.with_parameters(params).backpropagate(x, y, gradient)
    numerical_grad = [
        (loss(params + h) - loss(params - h)) / 2e-6 for h in 1e-6 * np.eye(len(params))
    ]
    assert gradient == pytest.approx(numerical_grad, abs=1e-7)


def test_null_image_yields_null_prediction(spark):
    df = images(spark, [None, PIXELS[1], None, PIXELS[0]], range(4)).coalesce(1)
    scored_rows = scoring.score(df, TINY_NETWORK, RAW_PIXELS).orderBy("label").collect()
    assert [row.prediction for row in scored_rows] == [None, 1, None, 0]


@pytest.mark.parametrize("pixels", [[1, 2, 3], [1, 2, 3, None]])
def test_scoring_fails_on_malformed_image(spark, pixels):
    with pytest.raises(PythonException, match="input"):
        scoring.score(images(spark, [pixels], [0]), TINY_NETWORK, RAW_PIXELS).collect()


def test_scores_are_independent_of_partitioning_and_batch_size(spark, odd):
    valid_df = filter_valid_examples(odd.examples)
    network = odd.model("deep")
    columns = ["split", "pos", "prediction", "confidence"]
    expected = scoring.score_examples(valid_df, network).select(columns).toArrow()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        repartitioned_df = scoring.score_examples(valid_df.repartition(5), network)
        assert_same_rows(repartitioned_df.select(columns), expected)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_oversized_model_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(cluster, "MAX_SHARED_BYTES", 100)
    with pytest.raises(InvalidModelError, match="can be shared"):
        scoring.score(images(spark), TINY_NETWORK, RAW_PIXELS)


def test_score_with_models_rejects_mismatched_input_sizes(spark):
    networks = {"tiny": TINY_NETWORK, "wider": Network.random((5, 3), seed=0)}
    with pytest.raises(InvalidModelError, match="inputs"):
        scoring.score_with_models(images(spark), networks, RAW_PIXELS)
