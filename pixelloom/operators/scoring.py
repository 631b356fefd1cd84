"""Model inference on DataFrames.

Matrix multiplication runs on Arrow batches against broadcast weights. Everything downstream of the
logits uses native column expressions, so Spark can prune unused columns. Scoring requires no
shuffle and works unchanged on streaming DataFrames.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.cluster import ModelBroadcast
from pixelloom.errors import InvalidModelError, MissingInputError
from pixelloom.functions.logits import (
    argmax,
    confidence,
    cross_entropy,
    format_prediction,
    softmax,
)
from pixelloom.functions.matrices import (
    map_chunks,
    apply_matrix_udf,
    to_list_array,
    to_matrix,
)
from pixelloom.network import LINEAR, RELU, Layer, Network, group_by_broadcast_limit
from pixelloom.operators.dataset import decode_labels, deduplicate_examples
from pixelloom.schemas import OK, RAW_PIXELS, ModelInput


def with_predictions(rows: DataFrame) -> DataFrame:
    """Add ``probability``, ``prediction`` and ``confidence``, derived from ``logits``."""
    logits = F.col("logits")
    return rows.withColumns(
        {
            "probability": softmax(logits),
            "prediction": argmax(logits),
            "confidence": confidence(logits),
        }
    )


def with_loss(scored: DataFrame) -> DataFrame:
    """Add each row's cross-entropy ``loss``, computed from ``logits`` and ``label``."""
    return scored.withColumn("loss", cross_entropy(F.col("logits"), F.col("label")))


def with_logits(
    rows: DataFrame, network: Network, source: ModelInput, output_col: str = "logits"
) -> DataFrame:
    """Add the network's logits. Null inputs produce null; malformed inputs fail the query."""
    broadcast = ModelBroadcast(rows.sparkSession, network)
    logits = apply_matrix_udf(
        source, network.n_inputs, lambda: broadcast.cached().logits
    )
    return rows.withColumn(output_col, logits)


def score(rows: DataFrame, network: Network, source: ModelInput) -> DataFrame:
    """Add ``logits``, ``probability``, ``prediction`` and ``confidence`` to every row."""
    return with_predictions(with_logits(rows, network, source))


def score_validated(validated: DataFrame, network: Network) -> DataFrame:
    """Score raw images whose ``status`` is ``ok``; other rows are kept with null scores."""
    masked = validated.withColumn(
        "pixels", F.when(F.col("status") == OK, F.col("pixels"))
    )
    return score(masked, network, RAW_PIXELS).drop("pixels")


def score_examples(valid_df: DataFrame, network: Network) -> DataFrame:
    """Score valid stored examples, add ``loss`` and deduplicate the result.

    Deduplication runs after scoring, so scores are shuffled instead of images.
    """
    return deduplicate_examples(
        with_loss(score(valid_df, network, RAW_PIXELS)).drop("shape", "pixels")
    )


def map_model_groups(
    networks: Mapping[str, Network], func: Callable[[dict[str, Network]], DataFrame]
) -> DataFrame:
    """Apply ``func`` to each broadcast-sized model group (usually one) and union the results."""
    sizes = (
        ((name, network), len(network.parameters)) for name, network in networks.items()
    )
    return reduce(
        DataFrame.union,
        (func(dict(group)) for group in group_by_broadcast_limit(sizes)),
    )


def with_logits_per_model(
    rows: DataFrame, networks: Mapping[str, Network], source: ModelInput
) -> DataFrame:
    """Add ``models``, an array of ``(model_file, logits)`` structs, in one pass over the inputs."""
    if not networks:
        raise MissingInputError("there is no model to score with")
    input_dims = {network.n_inputs for network in networks.values()}
    if len(input_dims) > 1:
        raise InvalidModelError(
            f"models with {sorted(input_dims)} inputs cannot read one column"
        )
    broadcast = ModelBroadcast(rows.sparkSession, list(networks.values()))

    def make_predict_fn():
        models = broadcast.cached()
        return lambda inputs: np.hstack([network.logits(inputs) for network in models])

    class_counts = [network.n_classes for network in networks.values()]
    model_structs = [
        F.struct(
            F.lit(name).alias("model_file"),
            F.slice("models", start, count).alias("logits"),
        )
        for name, start, count in zip(
            networks, accumulate(class_counts, initial=1), class_counts
        )
    ]
    stacked = rows.withColumn(
        "models", apply_matrix_udf(source, input_dims.pop(), make_predict_fn)
    )
    return stacked.withColumn("models", F.array(*model_structs))


def score_with_models(
    rows: DataFrame, networks: Mapping[str, Network], source: ModelInput
) -> DataFrame:
    """Return one scored row per input row and model, identified by ``model_file``."""
    passthrough_cols = [name for name in rows.columns if name != source.column]
    scored = map_model_groups(
        networks, lambda group: with_logits_per_model(rows, group, source)
    )
    return with_predictions(scored.select(*passthrough_cols, F.inline_outer("models")))


def score_with_named(
    rows: DataFrame, networks: Mapping[str, Network], source: ModelInput
) -> DataFrame:
    """Score each row with the model specified in its ``model_file`` column."""
    broadcast = ModelBroadcast(rows.sparkSession, dict(networks))

    @F.arrow_udf("array<double>")
    def named_logits(model_files: pa.Array, inputs: pa.Array) -> pa.Array:
        models = broadcast.cached()
        encoded = model_files.dictionary_encode()
        row_indices, results = [], []
        for code, name in enumerate(encoded.dictionary.to_pylist()):
            row_indices.append(np.flatnonzero(encoded.indices.to_numpy() == code))
            matrix = to_matrix(inputs.take(row_indices[-1]), models[name].n_inputs)
            results.append(
                to_list_array(map_chunks(matrix, source.divisor, models[name].logits))
            )
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(row_indices)))

    return with_predictions(
        rows.withColumn("logits", named_logits("model_file", source.column))
    )


def score_ensemble(
    rows: DataFrame, networks: Mapping[str, Network], source: ModelInput
) -> DataFrame:
    """Predict from mean probabilities; ``n_agreeing`` counts the models predicting that class."""
    if len({network.n_classes for network in networks.values()}) > 1:
        raise InvalidModelError("the models of an ensemble must have the same classes")
    scored = with_logits_per_model(rows, networks, source).withColumn(
        "members", F.transform("models", lambda model: softmax(model["logits"]))
    )
    prob_sums = F.col("members")[0]
    for i in range(1, len(networks)):
        prob_sums = F.zip_with(prob_sums, F.col("members")[i], lambda a, b: a + b)
    agreeing = F.filter("members", lambda member: argmax(member) == F.col("prediction"))
    return (
        scored.withColumn(
            "probability", F.transform(prob_sums, lambda p: p / len(networks))
        )
        .withColumn("prediction", argmax(F.col("probability")))
        .withColumn("confidence", 100 * F.array_max("probability"))
        .withColumn("n_agreeing", F.array_size(agreeing))
        .drop("models", "members")
    )


def score_before_and_after(
    rows: DataFrame, old_network: Network, new_network: Network, source: ModelInput
) -> DataFrame:
    """Score labeled rows with a new model, adding the old model's prediction and loss."""
    scored = with_logits_per_model(
        rows, {"before": old_network, "after": new_network}, source
    )
    old_logits, new_logits = (F.col("models")[i]["logits"] for i in range(2))
    compared = scored.withColumns(
        {
            "prediction_before": argmax(old_logits),
            "loss_before": cross_entropy(old_logits, F.col("label")),
            "logits": new_logits,
        }
    )
    return with_loss(with_predictions(compared.drop("models")))


def score_vectors(vectors: DataFrame, network: Network, input_col: str) -> DataFrame:
    """Score unscaled vectors. Invalid ones are kept with ``usable`` false and null scores."""
    values = F.col(input_col)
    all_finite = F.forall(values, lambda value: F.abs(value) < float("inf"))
    is_valid = F.coalesce(
        (F.array_size(values) == network.n_inputs) & all_finite, F.lit(False)
    )
    validated = vectors.withColumn("usable", is_valid)
    masked = validated.withColumn("_input", F.when(F.col("usable"), values))
    return score(masked, network, ModelInput("_input")).drop("_input")


def dense_layer(rows: DataFrame, layer: Layer, source: ModelInput) -> DataFrame:
    """Return a layer's ``pre_activation`` and ``activated`` values per input row and ``unit``."""
    passthrough_cols = [name for name in rows.columns if name != source.column]
    affine = Network.from_layers([layer._replace(activation=LINEAR)])
    units = with_logits(rows, affine, source, "sums").select(
        *passthrough_cols, F.posexplode_outer("sums").alias("unit", "pre_activation")
    )
    value = F.col("pre_activation")
    activated = (
        F.when(value < 0, 0.0).otherwise(value) if layer.activation == RELU else value
    )
    return units.withColumn("activated", activated)


def class_probabilities(scored: DataFrame, *key_cols: str) -> DataFrame:
    """Explode each scored row into one row per class, with its logit and probability."""
    pairs = F.posexplode_outer(F.arrays_zip("logits", "probability")).alias(
        "class_index", "pair"
    )
    return scored.select(*key_cols, "prediction", pairs).select(
        *key_cols,
        "class_index",
        F.col("pair.logits").alias("logit"),
        F.col("pair.probability").alias("probability"),
        (F.col("class_index") == F.col("prediction")).alias("is_prediction"),
    )


def with_report_line(scored: DataFrame, class_names: DataFrame) -> DataFrame:
    """Add ``predicted_name``, ``actual_name`` and the report ``line``."""
    decoded = decode_labels(
        scored, class_names, predicted_name="prediction", actual_name="label"
    )
    line = format_prediction(
        F.col("predicted_name"), F.col("confidence"), F.col("actual_name")
    )
    return decoded.withColumn("line", line)
