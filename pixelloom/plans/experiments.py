"""Training experiments. Models within an experiment share each pass over the data."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.cluster import materialize
from pixelloom.errors import InvalidModelError, NoTrainingDataError
from pixelloom.functions.logits import accuracy, argmax, cross_entropy
from pixelloom.operators.dataset import deduplicate_examples, filter_valid_examples
from pixelloom.operators.metrics import evaluate
from pixelloom.operators.scoring import (
    score_examples,
    score_with_named,
    with_logits_per_model,
    with_predictions,
)
from pixelloom.schemas import (
    DEFAULT_SPEC,
    EXAMPLE_KEY,
    RAW_PIXELS,
    TEST,
    TRAIN,
    ImageSpec,
)
from pixelloom.sources.folders import join_path
from pixelloom.sources.models import model_folder, save_model
from pixelloom.sources.tables import save_table, small_table
from pixelloom.training.blocks import training_images
from pixelloom.training.epochs import (
    DEFAULT_SETTINGS,
    Fold,
    Metrics,
    TrainingSettings,
    fit,
    measure,
    init_learner,
    train_epoch,
    train_learners,
)
from pixelloom.training.estimator import DenseClassifier

DEFAULT_HOLDOUT = Fold(remainder=0, n_folds=5)
PLATEAU_SETTINGS = TrainingSettings(epochs=30)
# A single layer needs a higher learning rate than the full network to converge equally well.
LINEAR_SETTINGS = TrainingSettings(hidden_units=(), learning_rate=0.01)
MAX_CLASSES = 10_000

_HOLDOUT_SCHEMA = (
    "n_fit BIGINT, n_holdout BIGINT, holdout_loss DOUBLE, holdout_accuracy DOUBLE"
)
_TRIALS_SCHEMA = f"trial INT, hidden_units ARRAY<INT>, learning_rate DOUBLE, {_HOLDOUT_SCHEMA}, settings STRING"


def _require_holdout_metrics(metrics: Metrics) -> Metrics:
    if metrics.n == 0:
        raise NoTrainingDataError("no usable example falls into the holdout")
    return metrics


def _with_model_accuracy(
    scored: DataFrame, model_column: str, output_column: str
) -> DataFrame:
    """Add per-model accuracy to each row. The broadcast table has one row per trained model."""
    scored = materialize(scored)
    accuracies = scored.groupBy(model_column).agg(
        accuracy(F.col("prediction"), F.col("label")).alias(output_column)
    )
    return scored.join(F.broadcast(accuracies), model_column).select(
        *scored.columns, output_column
    )


def train_until_plateau(
    examples: DataFrame,
    data_path: str,
    model_file: str,
    settings: TrainingSettings = PLATEAU_SETTINGS,
    patience: int = 2,
    holdout: Fold = DEFAULT_HOLDOUT,
    spec: ImageSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Train with early stopping and save the model from the best epoch.

    Training stops after ``patience`` consecutive epochs without a lower holdout loss.
    """
    rows, best_epoch, best_loss = [], 0, float("inf")
    with training_images(examples, spec, settings.n_shards) as data:
        best_learner = learner = init_learner(data, settings, holdout)
        for epoch in range(1, settings.epochs + 1):
            [learner], [train_metrics] = train_epoch(data, [learner], epoch)
            holdout_metrics = _require_holdout_metrics(
                *measure(data, [(learner.model, holdout)])
            )
            rows.append((epoch, train_metrics.n, *holdout_metrics))
            if holdout_metrics.loss < best_loss:
                best_learner, best_epoch, best_loss = (
                    learner,
                    epoch,
                    holdout_metrics.loss,
                )
            elif epoch - best_epoch >= patience:
                break
    save_model(examples.sparkSession, best_learner.model, data_path, model_file)
    learning_curve = small_table(
        examples.sparkSession, rows, f"epoch INT, {_HOLDOUT_SCHEMA}"
    )
    return learning_curve.withColumn("is_best", F.col("epoch") == best_epoch)


def tune_hyperparameters(
    examples: DataFrame,
    data_path: str,
    model_file: str,
    trials: Sequence[TrainingSettings],
    holdout: Fold = DEFAULT_HOLDOUT,
    spec: ImageSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Train every trial and evaluate only the one with the lowest holdout loss on the test split.

    The best model is saved with the trials table, which records its settings. Trials share passes
    over the data, so they must use the same number of epochs and shards.
    """
    if len({(trial.epochs, trial.n_shards) for trial in trials}) != 1:
        raise ValueError("trials must exist and agree on epochs and n_shards")
    spark = examples.sparkSession
    with training_images(examples, spec, trials[0].n_shards) as data:
        learners = [init_learner(data, trial, holdout) for trial in trials]
        learners, histories = train_learners(data, learners, trials[0].epochs)
        results = measure(data, [(learner.model, holdout) for learner in learners])
    best_index = min(
        range(len(trials)), key=lambda i: _require_holdout_metrics(results[i]).loss
    )
    network = learners[best_index].model
    test_metrics = evaluate(
        score_examples(filter_valid_examples(examples, TEST, spec), network)
    ).first()
    rows = [
        (
            number,
            trial.hidden_units,
            trial.learning_rate,
            history[-1].n,
            *metrics,
            repr(trial),
        )
        for number, (trial, history, metrics) in enumerate(
            zip(trials, histories, results), 1
        )
    ]
    is_best = F.col("trial") == best_index + 1
    table = small_table(spark, rows, _TRIALS_SCHEMA).withColumns(
        {
            "is_best": is_best,
            "test_accuracy": F.when(
                is_best, F.lit(test_metrics.accuracy).cast("double")
            ),
        }
    )
    save_model(spark, network, data_path, model_file)
    return save_table(
        table.coalesce(1), join_path(model_folder(data_path, model_file), "trials")
    )


def cross_validate(
    examples: DataFrame,
    n_folds: int = 5,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    spec: ImageSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return an out-of-fold prediction for every valid training example."""
    with training_images(examples, spec, settings.n_shards) as data:
        learners = [
            init_learner(data, settings, Fold(i, n_folds)) for i in range(n_folds)
        ]
        learners, _ = train_learners(data, learners, settings.epochs)
    networks = {str(fold): learner.model for fold, learner in enumerate(learners)}
    examples_with_fold = (
        filter_valid_examples(examples, TRAIN, spec)
        .withColumn("fold", F.pmod("pos", n_folds).cast("int"))
        .withColumn("model_file", F.col("fold").cast("string"))
    )
    scored = deduplicate_examples(
        score_with_named(examples_with_fold, networks, RAW_PIXELS)
    )
    results = scored.select("pos", "fold", "label", "prediction", "confidence")
    return _with_model_accuracy(results, "fold", "fold_accuracy")


def training_stability(
    examples: DataFrame,
    n_trials: int = 3,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    spec: ImageSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return test predictions from runs that differ only by seed, flagging where all agree."""
    with training_images(examples, spec, settings.n_shards) as data:
        seeds = range(settings.seed, settings.seed + n_trials)
        learners = [init_learner(data, replace(settings, seed=seed)) for seed in seeds]
        learners, _ = train_learners(data, learners, settings.epochs)
    networks = {
        str(trial): learner.model for trial, learner in enumerate(learners, start=1)
    }
    test_logits = with_logits_per_model(
        filter_valid_examples(examples, TEST, spec), networks, RAW_PIXELS
    )
    distinct_predictions = F.array_distinct(
        F.transform("models", lambda model: argmax(model["logits"]))
    )
    trial_logits = deduplicate_examples(
        test_logits.select(*EXAMPLE_KEY, "label", "models")
    ).select(
        "pos",
        "label",
        (F.array_size(distinct_predictions) == 1).alias("is_stable"),
        F.inline("models"),
    )
    trial = F.col("model_file").cast("int").alias("trial")
    results = with_predictions(trial_logits).select(
        trial, "pos", "label", "prediction", "confidence", "is_stable"
    )
    return _with_model_accuracy(results, "trial", "test_accuracy")


def linear_baseline(
    examples: DataFrame,
    settings: TrainingSettings = LINEAR_SETTINGS,
    spec: ImageSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Train a classifier with no hidden layers and return its test predictions."""
    with training_images(examples, spec, settings.n_shards) as data:
        network, _ = fit(data, replace(settings, hidden_units=()))
    scored = score_examples(filter_valid_examples(examples, TEST, spec), network)
    scored = materialize(scored.select("pos", "label", "prediction", "confidence"))
    test_accuracy = scored.agg(accuracy(F.col("prediction"), F.col("label")))
    return scored.withColumn("test_accuracy", test_accuracy.scalar())


def fit_vector_classifier(vectors: DataFrame, classifier: DenseClassifier) -> DataFrame:
    """Train on vectors with arbitrary integer labels, then score the same vectors.

    Each distinct label is a class. With fewer than two classes, training is skipped and the
    result is empty. Adds ``n_classes``, ``prediction`` (an original label value) and ``loss``.
    """
    label_rows = (
        vectors.select("label").distinct().orderBy("label").take(MAX_CLASSES + 1)
    )
    if len(label_rows) > MAX_CLASSES:
        raise InvalidModelError(f"the labels form more than {MAX_CLASSES} classes")
    df = vectors.withColumn("n_classes", F.lit(len(label_rows)))
    if len(label_rows) < 2:
        return df.limit(0).withColumns(
            {"prediction": F.col("label"), "loss": F.lit(0.0)}
        )
    labels = F.lit([row.label for row in label_rows])
    df = df.withColumn(
        "class", (F.array_position(labels, F.col("label")) - 1).cast("int")
    )
    model = classifier.fit(
        df, {classifier.labelCol: "class", classifier.numClasses: len(label_rows)}
    )
    return model.transform(df).select(
        *vectors.columns,
        "n_classes",
        F.get(labels, "prediction").alias("prediction"),
        cross_entropy(F.col("logits"), F.col("class")).alias("loss"),
    )
