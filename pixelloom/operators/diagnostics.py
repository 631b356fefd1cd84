"""Model diagnostics: gradients, dead units and the nearest-mean baseline.

``clean_df`` parameters expect valid, deduplicated examples, as returned by ``clean_examples``.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.cluster import ModelBroadcast
from pixelloom.functions.matrices import (
    apply_matrix_udf,
    chunk_slices,
    scale_matrix,
    to_matrix,
)
from pixelloom.network import RELU, Network
from pixelloom.operators.dataset import (
    clean_examples,
    deduplicate_examples,
    filter_valid_examples,
)
from pixelloom.operators.profile import class_mean_images
from pixelloom.operators.scoring import map_model_groups
from pixelloom.schemas import (
    DEFAULT_SPEC,
    EXAMPLE_KEY,
    MAX_PIXEL,
    RAW_PIXELS,
    TEST,
    TRAIN,
    UNITS_SCHEMA,
    ImageSpec,
)
from pixelloom.sources.models import parameter_rows, unit_batches

_ACTIVITY_SCHEMA = "model_file STRING, layer INT, unit INT, n BIGINT, n_active BIGINT, total DOUBLE, peak DOUBLE"


def _iter_scaled_chunks(
    batches: Iterator[pa.RecordBatch], n_pixels: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        images = to_matrix(batch["pixels"], n_pixels)
        labels = batch["label"].to_numpy()
        for rows in chunk_slices(*images.shape):
            yield scale_matrix(images[rows], MAX_PIXEL), labels[rows]


def loss_gradient(clean_df: DataFrame, network: Network) -> DataFrame:
    """Compute the gradient of the mean loss, with one row per weight or bias.

    Each task emits a partial gradient sum, and these are aggregated per parameter.
    """
    broadcast_model = ModelBroadcast(clean_df.sparkSession, network)

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, n_rows = broadcast_model.get(), 0
        total, gradient = np.zeros((2, len(model.parameters)))
        for inputs, labels in _iter_scaled_chunks(batches, model.n_inputs):
            model.backpropagate(inputs, labels, out=gradient)
            total += len(labels) * gradient
            n_rows += len(labels)
        if n_rows:
            for units in unit_batches(model.with_parameters(total)):
                yield units.append_column("n", pa.repeat(n_rows, units.num_rows))

    partial_sums = clean_df.select("label", "pixels").mapInArrow(
        sum_gradients, f"{UNITS_SCHEMA}, n BIGINT"
    )
    return (
        parameter_rows(partial_sums, "total")
        .groupBy("layer", "unit", "input_index")
        .agg((F.sum("total") / F.sum("n")).alias("gradient"))
    )


def hidden_unit_activity(
    clean_df: DataFrame, networks: Mapping[str, Network], spec: ImageSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the activation count, mean and maximum for every ReLU unit in each model."""
    return map_model_groups(
        networks, lambda group: _unit_activity(clean_df, group, spec.n_pixels)
    )


def _unit_activity(
    clean_df: DataFrame, networks: dict[str, Network], n_pixels: int
) -> DataFrame:
    broadcast_models = ModelBroadcast(clean_df.sparkSession, networks)

    def aggregate_activations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        models = broadcast_models.get()
        n_rows = 0
        stats = {}
        for inputs, _ in _iter_scaled_chunks(batches, n_pixels):
            n_rows += len(inputs)
            for name, model in models.items():
                for layer_index, output in enumerate(model.outputs(inputs)):
                    if model.activations[layer_index] == RELU:
                        n_active, total, peak = stats.get(
                            (name, layer_index), (0, 0.0, 0.0)
                        )
                        stats[name, layer_index] = (
                            n_active + np.count_nonzero(output, axis=0),
                            total + output.sum(axis=0),
                            np.maximum(peak, output.max(axis=0)),
                        )
        for (name, layer_index), (n_active, total, peak) in stats.items():
            yield pa.record_batch(
                {
                    "model_file": [name] * len(total),
                    "layer": np.full(len(total), layer_index + 1, np.int32),
                    "unit": np.arange(len(total), dtype=np.int32),
                    "n": np.full(len(total), n_rows),
                    "n_active": n_active,
                    "total": total,
                    "peak": peak,
                }
            )

    return (
        clean_df.select("label", "pixels")
        .mapInArrow(aggregate_activations, _ACTIVITY_SCHEMA)
        .groupBy("model_file", "layer", "unit")
        .agg(
            F.sum("n_active").alias("n_active"),
            (F.sum("total") / F.sum("n")).alias("mean_output"),
            F.max("peak").alias("max_output"),
        )
        .withColumn("is_dead", F.col("n_active") == 0)
    )


def nearest_mean_baseline(
    examples: DataFrame, spec: ImageSpec = DEFAULT_SPEC
) -> DataFrame:
    """Classify each test example by the nearest mean training image and report the distance.

    The means have one value per class and pixel, regardless of dataset size.
    """
    pixel_means = class_mean_images(
        clean_examples(examples, TRAIN, spec), spec
    ).toArrow()
    pixel_means = pixel_means.sort_by(
        [(name, "ascending") for name in ("label", "pixel_row", "pixel_col")]
    )
    labels = pixel_means["label"].unique().to_pylist()
    class_means = (
        pixel_means["mean_intensity"].to_numpy().reshape(len(labels), spec.n_pixels)
    )
    broadcast_means = ModelBroadcast(examples.sparkSession, class_means)

    def make_distance_fn():
        centroids = broadcast_means.get()

        def compute_distances(images: np.ndarray) -> np.ndarray:
            diffs = (images - centroid for centroid in centroids)
            return np.sqrt(
                np.column_stack([np.einsum("ij,ij->i", diff, diff) for diff in diffs])
            )

        return compute_distances

    test_examples = filter_valid_examples(
        examples if labels else examples.limit(0), TEST, spec
    )
    with_distances = test_examples.withColumn(
        "all", apply_matrix_udf(RAW_PIXELS, spec.n_pixels, make_distance_fn)
    )
    nearest_index = F.array_position("all", F.array_min("all")).cast("int")
    return deduplicate_examples(
        with_distances.select(
            *EXAMPLE_KEY,
            "label",
            F.element_at(F.lit(labels).cast("array<int>"), nearest_index).alias(
                "prediction"
            ),
            F.array_min("all").alias("distance"),
        )
    )
