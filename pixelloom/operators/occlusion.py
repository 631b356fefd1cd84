"""Occlusion sensitivity analysis: explain predictions by masking one image patch at a time."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pixelloom.cluster import ModelBroadcast
from pixelloom.errors import InvalidSettingError
from pixelloom.functions.matrices import chunk_slices, to_matrix
from pixelloom.network import RELU, Network, log_softmax
from pixelloom.schemas import DEFAULT_SPEC, ImageSpec

_EFFECTS_SCHEMA = (
    "patch_row INT, patch_col INT, prediction INT, confidence DOUBLE, blanked_confidence DOUBLE,"
    " blanked_prediction INT"
)


def _compute_occlusion_logits(
    network: Network, images: np.ndarray, patches: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the baseline logits per image and the masked logits per patch and image.

    The first layer is linear in the pixels, so masking a patch just subtracts its contribution.
    This costs one extra pass through that layer in total, rather than one per patch.
    """
    first, *remaining = network.layers
    baseline = network.logits(images)
    patch_pixels = images.T[patches].transpose(0, 2, 1)
    activations = (
        images @ first.weights.T + first.bias - patch_pixels @ first.weights.T[patches]
    )
    if first.activation == RELU:
        np.maximum(activations, 0, out=activations)
    masked = (
        Network.from_layers(remaining).logits(activations) if remaining else activations
    )
    return baseline, np.where(patch_pixels.any(axis=2, keepdims=True), masked, baseline)


def explain_predictions(
    df: DataFrame, network: Network, patch: int = 4, spec: ImageSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return one row per input row and square patch, with patches indexed from the top left.

    Expects scaled ``features`` and passes the other columns through. Adds the original image's
    ``prediction`` and ``confidence``, plus the confidence in that same class and the new
    prediction after setting the patch to 0. Requires no shuffle.
    """
    if (
        patch < 1
        or spec.height % patch
        or spec.width % patch
        or network.n_inputs != spec.n_pixels
    ):
        raise InvalidSettingError(
            f"the model or patches of {patch} pixels do not fit {spec}"
        )
    grid = (
        np.arange(spec.n_pixels)
        .reshape(spec.height // patch, patch, -1, patch)
        .swapaxes(1, 2)
    )
    patches = grid.reshape(-1, patch * patch)
    n_columns = grid.shape[1]
    broadcast = ModelBroadcast(df.sparkSession, network)

    def explain_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        images = to_matrix(batch["features"], spec.n_pixels)
        baseline, masked = _compute_occlusion_logits(
            broadcast.cached(), images, patches
        )
        masked = masked.reshape(-1, baseline.shape[1])
        row_idx = np.arange(len(masked), dtype=np.int32)
        patch_idx, image_idx = np.divmod(row_idx, len(images))
        predictions = baseline.argmax(axis=1).astype(np.int32)[image_idx]
        columns = {
            "patch_row": patch_idx // n_columns,
            "patch_col": patch_idx % n_columns,
            "prediction": predictions,
            "confidence": 100 * np.exp(log_softmax(baseline)[image_idx, predictions]),
            "blanked_confidence": 100
            * np.exp(log_softmax(masked)[row_idx, predictions]),
            "blanked_prediction": masked.argmax(axis=1).astype(np.int32),
        }
        passthrough = batch.drop_columns("features").take(image_idx)
        return pa.record_batch(
            dict(zip(passthrough.column_names, passthrough.columns)) | columns
        )

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        width = len(patches) * max(broadcast.cached().sizes[1:])
        return (
            explain_batch(batch[chunk])
            for batch in batches
            for chunk in chunk_slices(len(batch), width)
        )

    schema = StructType(
        [*df.drop("features").schema, *StructType.fromDDL(_EFFECTS_SCHEMA)]
    )
    return df.mapInArrow(explain_partition, schema)
