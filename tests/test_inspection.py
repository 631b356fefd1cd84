"""Tests for input drift and occlusion-based explanations of individual predictions."""

from itertools import product

import numpy as np
import pytest

from pixelloom.errors import InvalidSettingError
from pixelloom.network import log_softmax
from pixelloom.operators.drift import input_drift
from pixelloom.operators.occlusion import explain_predictions
from pixelloom.queries import prediction


@pytest.mark.parametrize("name", ["current", "deep", "linear"])
def test_explanations_match_scoring_each_occluded_image(odd, name):
    network = odd.model(name)
    saved_df = odd.saved_examples.drop("label")
    actual = {
        row[:4]: row[4:] for row in explain_predictions(saved_df, network).collect()
    }
    assert len(actual) == 49 * saved_df.count()
    for (*key, features), row, column in product(
        saved_df.collect(), range(7), range(7)
    ):
        images = np.tile(features, 2).reshape(2, 28, 28)
        images[1, 4 * row : 4 * row + 4, 4 * column : 4 * column + 4] = 0
        logits = network.logits(images.reshape(2, -1))
        original_pred, occluded_pred = logits.argmax(axis=1)
        percents = 100 * np.exp(log_softmax(logits)[:, original_pred])
        assert actual[*key, row, column] == pytest.approx(
            (original_pred, *percents, occluded_pred)
        )


def test_explanations_handle_empty_input_and_reject_invalid_patch_size(
    spark, odd, empty_dir
):
    assert prediction.explain_predictions(spark, empty_dir).collect() == []
    with pytest.raises(InvalidSettingError):
        explain_predictions(odd.saved_examples, odd.model("current"), patch=5)


def test_drift_is_null_without_training_examples(odd):
    daily_drift = input_drift(
        odd.examples.filter("split = 'test'"), odd.image_feed
    ).collect()
    assert daily_drift and {row[2:] for row in daily_drift} == {(0, None, None)}
