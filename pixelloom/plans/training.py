"""Training jobs that fit and save a model."""

from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelloom.cluster import run_concurrently, small_batches
from pixelloom.network import MAX_PARAMETERS, Network
from pixelloom.operators.dataset import select_split, filter_valid_examples
from pixelloom.operators.metrics import evaluate, evaluate_models
from pixelloom.operators.scoring import score, with_loss
from pixelloom.plans.ingest import ingest_images
from pixelloom.plans.preparation import quarantine_examples, save_test_data
from pixelloom.schemas import DEFAULT_SPEC, SCALED_FEATURES, TEST, TRAIN, ImageSpec
from pixelloom.sources.folders import join_path
from pixelloom.sources.models import model_folder, model_version, save_model
from pixelloom.sources.tables import SnapshotTable, save_table, small_table
from pixelloom.training import full_batch
from pixelloom.training.blocks import load_or_write_training_images, training_images
from pixelloom.training.epochs import (
    DEFAULT_SETTINGS,
    Metrics,
    TrainingSettings,
    fit,
    measure,
    init_learner,
    train_epoch,
)
from pixelloom.training.state import TrainingLog

_SUMMARY_SCHEMA = (
    "n_train BIGINT, n_test BIGINT, test_loss DOUBLE, test_accuracy DOUBLE, settings STRING,"
    " origin STRING"
)
_EPOCHS_SCHEMA = "epoch INT, n_train BIGINT, loss DOUBLE, accuracy DOUBLE, n_shards INT"
_CURVE_SCHEMA = "n_updates INT, split STRING, loss DOUBLE, accuracy DOUBLE"


class Summary(NamedTuple):
    """Summary of a completed training job. Test metrics are None if there are no test examples."""

    n_train: int
    n_test: int
    test_loss: float | None
    test_accuracy: float | None
    settings: str
    # Optional caller-supplied identifier for the input dataset.
    origin: str | None


class TrainingResult(NamedTuple):
    """A run's summary and one prediction row per valid test example."""

    summary: Summary
    test_predictions: DataFrame


def _summary_table(
    spark: SparkSession, data_path: str, model_file: str
) -> SnapshotTable:
    return SnapshotTable(
        spark,
        join_path(model_folder(data_path, model_file), "summary"),
        _SUMMARY_SCHEMA,
    )


def read_summary(
    spark: SparkSession, data_path: str, model_file: str
) -> Summary | None:
    """Read the current model version's training summary, or None if no completed job wrote one."""
    table = _summary_table(spark, data_path, model_file)
    if not table.exists() or table.last_number() != model_version(
        spark, data_path, model_file
    ):
        return None
    return Summary(*table.read().first())


def _learning_curve_table(
    spark: SparkSession, data_path: str, model_file: str
) -> SnapshotTable:
    path = join_path(model_folder(data_path, model_file), "learning_curve")
    return SnapshotTable(spark, path, _EPOCHS_SCHEMA)


def read_learning_curve(
    spark: SparkSession, data_path: str, model_file: str
) -> DataFrame:
    """Read a saved model's per-epoch loss, accuracy and number of averaged shards."""
    return _learning_curve_table(spark, data_path, model_file).read()


def fit_classifier(
    examples: DataFrame,
    data_path: str,
    model_file: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    spec: ImageSpec = DEFAULT_SPEC,
    start: Network | None = None,
) -> tuple[Network, list[Metrics]]:
    """Fit a model on the valid training examples, save it, and return it with per-epoch metrics.

    The learning curve is saved alongside the model. Pass ``start`` to warm-start from that
    network's weights instead of initializing randomly.
    """
    with training_images(examples, spec, settings.n_shards) as data:
        network, history = fit(data, settings, start)
    spark = examples.sparkSession
    epoch_rows = [
        (n, *metrics, data.layout.n_shards)
        for n, metrics in enumerate(history, start=1)
    ]
    curve = small_table(spark, epoch_rows, _EPOCHS_SCHEMA).coalesce(1)
    run_concurrently(
        spark,
        lambda: save_model(spark, network, data_path, model_file),
        lambda: _learning_curve_table(spark, data_path, model_file).commit(curve),
    )
    return network, history


def train_job(
    examples: DataFrame,
    data_path: str,
    model_file: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    spec: ImageSpec = DEFAULT_SPEC,
    origin: str | None = None,
) -> TrainingResult:
    """Train, evaluate on the test split, and save the inference artifacts under ``data_path``.

    Invalid examples are quarantined with a reason. The previous model and test data are overwritten
    only after training succeeds. The summary is written last and acts as the completion marker.
    """
    spark = examples.sparkSession
    (network, history), _ = run_concurrently(
        spark,
        lambda: fit_classifier(examples, data_path, model_file, settings, spec),
        lambda: quarantine_examples(examples, data_path, spec),
    )
    scored = with_loss(
        score(save_test_data(examples, data_path, spec), network, SCALED_FEATURES)
    )
    with small_batches(spark):
        predictions = save_table(
            scored.select("pos", "label", "prediction", "confidence", "loss"),
            join_path(model_folder(data_path, model_file), "test_predictions"),
        )
    test_metrics = evaluate(predictions).first()
    stats = (
        history[-1].n,
        test_metrics.n_examples,
        test_metrics.loss,
        test_metrics.accuracy,
    )
    summary = Summary(*stats, repr(settings), origin)
    _summary_table(spark, data_path, model_file).commit(
        small_table(spark, [summary], _SUMMARY_SCHEMA),
        model_version(spark, data_path, model_file),
    )
    return TrainingResult(summary, predictions)


def train_from_shard_files(
    spark: SparkSession,
    input_folder: str,
    data_path: str,
    model_file: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    spec: ImageSpec = DEFAULT_SPEC,
) -> TrainingResult:
    """Ingest raw shard files and train. Predictions include each image's shard and item index."""
    examples = ingest_images(spark, input_folder, data_path)
    summary, predictions = train_job(examples, data_path, model_file, settings, spec)
    lineage = select_split(examples, TEST).select("pos", "shard", "item_index")
    return TrainingResult(summary, predictions.join(lineage, "pos"))


def resume_training(
    examples: DataFrame,
    data_path: str,
    model_file: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    spec: ImageSpec = DEFAULT_SPEC,
    stop_after: int | None = None,
) -> DataFrame:
    """Train with a full checkpoint after each epoch, resuming from the last completed one.

    The prepared training data is stored with the checkpoints, so every attempt uses the same data
    and only the first reads ``examples``. ``stop_after`` ends this attempt after the given epoch;
    the model is saved only after the final epoch. Returns the metrics after each completed epoch.
    """
    spark = examples.sparkSession
    folder = model_folder(data_path, model_file)
    data = load_or_write_training_images(examples, folder, spec, settings.n_shards)
    log = TrainingLog(spark, join_path(folder, "epochs"))
    checkpoint_epoch = log.last_number(before=settings.epochs + 1)
    learner, attempts = log.restore(checkpoint_epoch, init_learner(data, settings))
    end_epoch = (
        settings.epochs if stop_after is None else min(stop_after, settings.epochs)
    )
    for epoch in range((checkpoint_epoch or 0) + 1, end_epoch + 1):
        [learner], _ = train_epoch(data, [learner], epoch)
        [metrics] = measure(data, [(learner.model, None)])
        log.save(epoch, learner, metrics, attempts + 1)
    if end_epoch == settings.epochs:
        save_model(spark, learner.model, data_path, model_file)
    return log.progress().withColumnRenamed("number", "epoch")


def full_batch_adam(
    examples: DataFrame,
    start: Network,
    data_path: str,
    model_file: str,
    n_updates: int = 10,
    spec: ImageSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Run full-batch Adam on the train split, save the model, and return the learning curve.

    Training metrics are computed during the gradient passes. The test split is scanned afterwards,
    once per batch of intermediate networks, with each batch sized to fit in a broadcast.
    """
    spark = examples.sparkSession
    test_df = filter_valid_examples(examples, TEST, spec)
    curves = []
    models_per_batch = max(1, MAX_PARAMETERS // 2 // len(start.parameters))
    with training_images(examples, spec) as data:
        updates = enumerate(full_batch.full_batch_adam(data, start, n_updates))
        for steps in batched(updates, models_per_batch):
            networks = {str(n): network for n, (network, _) in steps}
            train_rows = [
                (n, TRAIN, metrics.loss, metrics.accuracy) for n, (_, metrics) in steps
            ]
            test_metrics = evaluate_models(test_df, networks).select(
                F.col("model_file").cast("int"), F.lit(TEST), "loss", "accuracy"
            )
            curves += [small_table(spark, train_rows, _CURVE_SCHEMA), test_metrics]
    save_model(spark, networks[str(n_updates)], data_path, model_file)
    return reduce(DataFrame.union, curves)


def refit_output_layer(
    examples: DataFrame,
    start: Network,
    data_path: str,
    model_file: str,
    spec: ImageSpec = DEFAULT_SPEC,
) -> full_batch.RefitCandidate:
    """Refit only the network's output layer on the train split and save the model."""
    with training_images(examples, spec) as data:
        refit = full_batch.refit_output_layer(data, start)
    save_model(examples.sparkSession, refit.network, data_path, model_file)
    return refit
