"""A ``pyspark.ml`` estimator and model for classifying fixed-length numeric arrays."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.cluster import temporary_folder
from pixelloom.errors import NoTrainingDataError
from pixelloom.network import Network
from pixelloom.operators.scoring import score
from pixelloom.schemas import ModelInput
from pixelloom.sources.models import load_model, save_model
from pixelloom.training.blocks import Encoding, TrainingSet
from pixelloom.training.epochs import DEFAULT_SETTINGS, Metrics, TrainingSettings, fit

_MODEL_FILE = "network"


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _InputParams(HasFeaturesCol):
    divisor = _param(
        "divisor", "inputs are divided by it; 255 for pixels", TypeConverters.toFloat
    )

    def __init__(self):
        super().__init__()
        self._setDefault(divisor=1.0)

    def _source(self) -> ModelInput:
        return ModelInput(self.getFeaturesCol(), self.getOrDefault(self.divisor))


class DenseClassifier(
    Estimator,
    _InputParams,
    HasLabelCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """A dense ReLU network trained with Adam on cross-entropy loss. Labels are zero-based.

    Rows are deduplicated by ``keyCol`` before training.
    """

    keyCol = _param(
        "keyCol", "integer column that identifies a row", TypeConverters.toString
    )
    numClasses = _param(
        "numClasses", "by default the highest label plus 1", TypeConverters.toInt
    )
    hiddenUnits = _param(
        "hiddenUnits", "width of each hidden layer", TypeConverters.toListInt
    )
    epochs = _param("epochs", "passes over the data", TypeConverters.toInt)
    batchSize = _param(
        "batchSize", "rows per update within a shard", TypeConverters.toInt
    )
    learningRate = _param("learningRate", "Adam's step size", TypeConverters.toFloat)
    numShards = _param(
        "numShards", "by default chosen from the row count", TypeConverters.toInt
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            keyCol="pos",
            numClasses=None,
            numShards=None,
            hiddenUnits=list(DEFAULT_SETTINGS.hidden_units),
            epochs=DEFAULT_SETTINGS.epochs,
            batchSize=DEFAULT_SETTINGS.batch_size,
            learningRate=DEFAULT_SETTINGS.learning_rate,
            seed=DEFAULT_SETTINGS.seed,
        )
        self._set(**params)

    def _settings(self) -> TrainingSettings:
        return TrainingSettings(
            hidden_units=tuple(self.getOrDefault(self.hiddenUnits)),
            epochs=self.getOrDefault(self.epochs),
            batch_size=self.getOrDefault(self.batchSize),
            learning_rate=self.getOrDefault(self.learningRate),
            seed=self.getSeed(),
            n_shards=self.getOrDefault(self.numShards),
        )

    def _fit(self, dataset: DataFrame) -> "DenseClassifierModel":
        train_df = dataset.withColumn("label", F.col(self.getLabelCol()))
        source = self._source()
        settings = self._settings()
        size_row = train_df.select(F.array_size(source.column)).first()
        if size_row is None:
            raise NoTrainingDataError("there is no row to train on")
        if not size_row[0]:
            raise ValueError(f"{source.column} must not be null or empty")
        n_classes = self.getOrDefault(self.numClasses)
        if n_classes is None:
            n_classes = int(train_df.agg(F.max("label")).first()[0] or 0) + 1
        with temporary_folder(train_df.sparkSession, "training-blocks") as folder:
            data = TrainingSet.write(
                train_df,
                folder,
                Encoding(source, size_row[0], n_classes),
                key=self.getOrDefault(self.keyCol),
                n_shards=settings.n_shards,
            )
            network, history = fit(data, settings)
        return self._copyValues(DenseClassifierModel(network, history))


class DenseClassifierModel(
    Model, _InputParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds ``logits``, ``probability``, ``prediction`` and ``confidence`` columns."""

    def __init__(self, network: Network | None = None, history: Sequence[Metrics] = ()):
        super().__init__()
        self.network = network
        self.history = list(history)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score(dataset, self.network, self._source())

    def write(self) -> "_ModelWriter":
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> "_ModelReader":
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        save_model(self.sparkSession, self.instance.network, path, _MODEL_FILE)
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> DenseClassifierModel:
        model = super().load(path)
        model.network = load_model(self.sparkSession, path, _MODEL_FILE)
        return model
