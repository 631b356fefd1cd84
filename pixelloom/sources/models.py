"""Model storage as tables with one row per unit: layer, unit, activation, weights and bias."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelloom.errors import InvalidModelError, MissingInputError
from pixelloom.functions.matrices import to_list_array, to_matrix
from pixelloom.network import (
    LINEAR,
    MAX_PARAMETERS,
    RELU,
    Layer,
    Network,
    group_by_broadcast_limit,
)
from pixelloom.schemas import UNITS_SCHEMA
from pixelloom.sources.folders import join_path, safe_name
from pixelloom.sources.tables import SnapshotTable

# Every saved row includes the layer sizes so that missing units or layers can be detected.
SAVED_UNITS = f"{UNITS_SCHEMA}, layer_sizes ARRAY<INT>"


def unit_batches(network: Network) -> list[pa.RecordBatch]:
    """Convert a network to unit rows, with one Arrow record batch per layer."""
    return [
        pa.record_batch(
            {
                "layer": np.full(len(bias), layer_number, np.int32),
                "unit": np.arange(len(bias), dtype=np.int32),
                "activation": [activation] * len(bias),
                "weights": to_list_array(weights.astype(np.float64)),
                "bias": bias.astype(np.float64),
            }
        )
        for layer_number, (weights, bias, activation) in enumerate(
            network.layers, start=1
        )
    ]


def units_table(spark: SparkSession, network: Network) -> DataFrame:
    """Convert a network to a DataFrame with one row per unit."""
    return spark.createDataFrame(pa.Table.from_batches(unit_batches(network)))


def parameter_rows(units_df: DataFrame, name: str) -> DataFrame:
    """Explode units into one row per parameter, in column ``name``; bias has ``input_index`` -1."""
    other_columns = [
        column for column in units_df.columns if column not in ("weights", "bias")
    ]
    exploded = F.posexplode(F.concat(F.array("bias"), "weights")).alias("place", name)
    return units_df.select(*other_columns, exploded).select(
        *other_columns, (F.col("place") - 1).alias("input_index"), name
    )


def _collect_units(units_df: DataFrame) -> pa.Table:
    """Collect unit rows to the driver after checking that they fit the broadcast limit."""
    n_parameters = units_df.agg(F.sum(F.array_size("weights") + 1)).first()[0] or 0
    if n_parameters > MAX_PARAMETERS:
        raise InvalidModelError(
            f"{n_parameters} parameters were asked for; at most {MAX_PARAMETERS} load at once"
        )
    return units_df.toArrow()


def _build_network(units: pa.Table, name: str) -> Network:
    """Build a network from unordered unit rows, validating that layer dimensions match."""
    units = units.sort_by(
        [("layer", "ascending"), ("unit", "ascending")]
    ).combine_chunks()
    layers: list[Layer] = []
    for layer_number in range(1, pc.count_distinct(units["layer"]).as_py() + 1):
        rows = units.filter(pc.equal(units["layer"], layer_number))
        error_prefix = f"model {name!r} is incomplete: layer {layer_number}"
        if rows.num_rows == 0 or rows["unit"].to_pylist() != list(range(rows.num_rows)):
            raise InvalidModelError(f"{error_prefix} lacks or repeats units")
        activations = pc.unique(rows["activation"]).to_pylist()
        if activations not in ([RELU], [LINEAR]):
            raise InvalidModelError(f"{error_prefix} has the activations {activations}")
        n_inputs = (
            len(layers[-1].bias) if layers else len(rows["weights"][0].as_py() or ())
        )
        try:
            weights = to_matrix(rows["weights"].combine_chunks(), n_inputs)
        except ValueError as error:
            raise InvalidModelError(
                f"{error_prefix} has unfit weights ({error})"
            ) from error
        bias = rows["bias"].to_numpy()
        if not np.isfinite(bias).all():
            raise InvalidModelError(f"{error_prefix} has a bias that is not finite")
        layers.append(Layer(weights, bias, activations[0]))
    if not layers or layers[-1].activation != LINEAR:
        raise InvalidModelError(
            f"model {name!r} is incomplete: it has no layer of logits"
        )
    return Network.from_layers(layers)


def _build_networks(model_weights: DataFrame) -> dict[str, Network]:
    units = _collect_units(model_weights)
    return {
        name: _build_network(units.filter(pc.equal(units["model_file"], name)), name)
        for name in sorted(pc.unique(units["model_file"]).to_pylist())
    }


def load_models_by_name(
    model_weights: DataFrame, names: Sequence[str]
) -> dict[str, Network]:
    """Load models by ``model_file`` from a multi-model table, in the order of ``names``."""
    networks = _build_networks(
        model_weights.filter(F.col("model_file").isin(list(names)))
    )
    for name in names:
        if name not in networks:
            raise MissingInputError(f"there is no model named {name!r}")
    return {name: networks[name] for name in names}


class LazyModelCollection(Mapping[str, Network]):
    """A name-to-network mapping of the models in a weights table with a given input width.

    Models are filtered and sized in Spark, then loaded on demand in groups that fit the broadcast
    limit. Only one group is cached at a time, so the table can be arbitrarily large.
    """

    def __init__(self, model_weights: DataFrame, n_inputs: int):
        input_width = F.max(F.when(F.col("layer") == 1, F.array_size("weights")))
        stats_df = model_weights.groupBy("model_file").agg(
            F.sum(F.array_size("weights") + 1).alias("size"), input_width.alias("width")
        )
        sizes = sorted(
            stats_df.filter(F.col("width") == n_inputs).drop("width").collect()
        )
        self._group_of = {
            name: group for group in group_by_broadcast_limit(sizes) for name in group
        }
        self._model_weights = model_weights
        self._held = {}

    def __getitem__(self, name: str) -> Network:
        if name not in self._held:
            self._held = load_models_by_name(self._model_weights, self._group_of[name])
        return self._held[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._group_of)

    def __len__(self) -> int:
        return len(self._group_of)


def model_folder(data_path: str, model_file: str) -> str:
    """Return the directory for a model's weights and training artifacts."""
    return join_path(data_path, "models", safe_name(model_file))


def _weights_table(
    spark: SparkSession, data_path: str, model_file: str
) -> SnapshotTable:
    path = join_path(model_folder(data_path, model_file), "weights")
    return SnapshotTable(spark, path, SAVED_UNITS)


def save_model(
    spark: SparkSession, network: Network, data_path: str, model_file: str
) -> None:
    """Save weights, layer sizes and activations, overwriting any model with the same name."""
    units_df = units_table(spark, network).withColumn(
        "layer_sizes", F.lit(list(network.sizes))
    )
    _weights_table(spark, data_path, model_file).commit(units_df.coalesce(1))


def save_units(units_df: DataFrame, data_path: str, model_file: str) -> None:
    """Save a units DataFrame like ``save_model``, without collecting weights to the driver."""
    sizes = F.lit(_layer_sizes(units_df, model_file))
    table = _weights_table(units_df.sparkSession, data_path, model_file)
    table.commit(units_df.withColumn("layer_sizes", sizes))


def load_units(spark: SparkSession, data_path: str, model_file: str) -> DataFrame:
    """Load a model as a units DataFrame, validated in Spark; raise if missing or incomplete."""
    units_df = _read_saved_units(spark, data_path, model_file)
    sizes = _layer_sizes(units_df, model_file)
    _check_sizes(sizes, units_df.select("layer_sizes").first()[0], model_file)
    return units_df.drop("layer_sizes")


def _layer_sizes(units_df: DataFrame, name: str) -> list[int]:
    """Return the input width and each layer's size, collecting one aggregate row per layer."""
    unit_count = F.count("*").cast("int")
    is_complete = F.array_sort(F.collect_list("unit")) == F.sequence(
        F.lit(0), unit_count - 1
    )
    lengths = F.collect_set(F.coalesce(F.array_size("weights"), F.lit(-1)))
    layer_stats = sorted(
        units_df.groupBy("layer").agg(unit_count, is_complete, lengths).collect()
    )
    if not layer_stats:
        raise InvalidModelError(f"model {name!r} is incomplete: it has no layer")
    sizes = layer_stats[0][-1][:1]
    for layer_number, n_units, has_each_unit_once, input_widths in layer_stats:
        if (
            layer_number != len(sizes)
            or not has_each_unit_once
            or input_widths != sizes[-1:]
        ):
            raise InvalidModelError(
                f"model {name!r} is incomplete at layer {len(sizes)}"
            )
        sizes.append(n_units)
    return sizes


def _read_saved_units(
    spark: SparkSession, data_path: str, model_file: str
) -> DataFrame:
    table = _weights_table(spark, data_path, model_file)
    if not table.exists():
        raise MissingInputError(
            f"there is no model named {model_file!r} under {data_path}"
        )
    return table.read()


def _check_sizes(
    actual: Sequence[int], expected: Sequence[int] | None, name: str
) -> None:
    if list(actual) != list(expected or ()):
        raise InvalidModelError(
            f"model {name!r} is incomplete: saved as {expected}, found {actual}"
        )


def model_version(spark: SparkSession, data_path: str, model_file: str) -> int | None:
    """Return the model's version, which increments on every save, or None if never saved."""
    return _weights_table(spark, data_path, model_file).last_number()


def load_model(spark: SparkSession, data_path: str, model_file: str) -> Network:
    """Load a model exactly as saved; raise if it is missing or incomplete."""
    units = _collect_units(_read_saved_units(spark, data_path, model_file))
    network = _build_network(units, model_file)
    _check_sizes(network.sizes, units["layer_sizes"][0].as_py(), model_file)
    return network
