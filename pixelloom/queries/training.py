"""Training queries on the stored data. By default, they train a 784-128-10 model for ten epochs."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelloom.cluster import (
    materialize,
    run_concurrently,
    new_scratch_path,
    small_batches,
)
from pixelloom.operators import feeds, merging, metrics
from pixelloom.operators.dataset import deduplicate_examples, filter_valid_examples
from pixelloom.operators.scoring import score, score_before_and_after, with_loss
from pixelloom.plans import experiments, training, workflow
from pixelloom.schemas import EXAMPLE_KEY, RAW_PIXELS, SCALED_FEATURES
from pixelloom.sources.catalog import Catalog
from pixelloom.sources.examples import read_examples
from pixelloom.sources.folders import join_path
from pixelloom.sources.models import load_model, parameter_rows, units_table
from pixelloom.sources.reports import read_report
from pixelloom.sources.shard_files import write_shard_files
from pixelloom.sources.tables import save_table
from pixelloom.training.epochs import TrainingSettings
from pixelloom.training.estimator import DenseClassifier

MODEL_FILE = "classifier"
EMBEDDING_SIZE = 64


def _with_summary(df: DataFrame, summary: training.Summary, *fields: str) -> DataFrame:
    """Add the given run summary fields as literal columns."""
    values = summary._asdict()
    types = {name: "bigint" if name.startswith("n_") else "double" for name in fields}
    return df.withColumns(
        {name: F.lit(values[name]).cast(types[name]) for name in fields}
    )


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return its test predictions with overall loss and accuracy."""
    examples = Catalog(spark, data_dir).examples
    data_path = new_scratch_path(spark, "train-job")
    summary, predictions = training.train_job(examples, data_path, MODEL_FILE)
    return _with_summary(predictions, summary, "n_train", "test_loss", "test_accuracy")


def train_from_shard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on a folder of raw shard files and return its test predictions."""
    shard_dir = new_scratch_path(spark, "shard-files")
    data_path = new_scratch_path(spark, "train-job")
    write_shard_files(Catalog(spark, data_dir).shard_files, shard_dir)
    summary, predictions = training.train_from_shard_files(
        spark, shard_dir, data_path, MODEL_FILE
    )
    results = predictions.select(
        "shard", "item_index", "label", "prediction", "confidence"
    )
    return _with_summary(results, summary, "n_train")


def train_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow and return the result and reloaded report line for test image 0."""
    catalog = Catalog(spark, data_dir)
    data_path = new_scratch_path(spark, "train-and-report")
    summary, report, line = workflow.train_and_report(
        catalog.examples, catalog.class_names, data_path, MODEL_FILE, image_number=0
    )
    report_with_line = report.withColumn("line", F.lit(line))
    return _with_summary(
        report_with_line, summary, "n_train", "n_test", "test_accuracy"
    )


def publish_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a run's artifacts after rerunning the workflow with corrected labels."""
    catalog = Catalog(spark, data_dir)
    data_path = new_scratch_path(spark, "publish-run")
    changes = merging.label_changes(
        catalog.examples, feeds.latest_labels(catalog.label_feed)
    )
    corrected = merging.apply_label_changes(catalog.examples, materialize(changes))
    for examples in (catalog.examples, corrected):
        workflow.train_and_report(
            examples, catalog.class_names, data_path, MODEL_FILE, 0
        )
    network = load_model(spark, data_path, MODEL_FILE)
    test_df = read_examples(spark, data_path)
    with small_batches(spark):
        test_metrics = metrics.evaluate(
            with_loss(score(test_df, network, SCALED_FEATURES))
        ).first()
    curve = training.read_learning_curve(spark, data_path, MODEL_FILE).drop("n_shards")
    return curve.withColumns(
        {
            "n_parameters": F.lit(len(network.parameters)).cast("bigint"),
            "n_test": F.lit(test_metrics.n_examples).cast("bigint"),
            "label_sum": test_df.agg(F.sum("label")).scalar(),
            "n_result_lines": read_report(spark, data_path).agg(F.count("*")).scalar(),
            "test_accuracy": F.lit(test_metrics.accuracy),
        }
    )


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier and return its training loss and accuracy per epoch."""
    examples = Catalog(spark, data_dir).examples
    data_path = new_scratch_path(spark, "fit-classifier")
    training.fit_classifier(examples, data_path, MODEL_FILE)
    return training.read_learning_curve(spark, data_path, MODEL_FILE).drop("n_shards")


def export_trained_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and export its weights as a flat table for systems without array columns.

    Each unit computes ``activation(bias + sum(weight * input))``. Its bias is stored at input -1.
    """
    examples = Catalog(spark, data_dir).examples
    data_path = new_scratch_path(spark, "export-weights")
    network, _ = training.fit_classifier(examples, data_path, MODEL_FILE)
    parameters = parameter_rows(units_table(spark, network), "weight")
    return save_table(parameters, join_path(data_path, "parameters"))


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-epoch loss between a run resumed after epoch 4 and an uninterrupted run."""
    examples = Catalog(spark, data_dir).examples
    data_path = new_scratch_path(spark, "resume")

    def stop_and_resume() -> DataFrame:
        training.resume_training(examples, data_path, "stopped", stop_after=4)
        return training.resume_training(examples, data_path, "stopped")

    resumed, uninterrupted = run_concurrently(
        spark,
        stop_and_resume,
        lambda: training.resume_training(examples, data_path, "unstopped"),
    )
    control = uninterrupted.select("epoch", F.col("loss").alias("unstopped_loss"))
    return resumed.drop("accuracy").join(control, "epoch")


def continue_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid example before and after fine-tuning the ``previous`` model."""
    catalog = Catalog(spark, data_dir)
    data_path = new_scratch_path(spark, "continue-training")
    baseline = catalog.model("previous")
    fine_tuned, _ = training.fit_classifier(
        catalog.examples, data_path, "continued", start=baseline
    )
    scored = score_before_and_after(
        filter_valid_examples(catalog.examples), baseline, fine_tuned, RAW_PIXELS
    )
    result_columns = ["label", "prediction_before", "loss_before", "prediction", "loss"]
    return deduplicate_examples(scored.select(*EXAMPLE_KEY, *result_columns))


def full_batch_adam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reproducible learning curve of ten full-batch steps from model ``untrained``."""
    catalog = Catalog(spark, data_dir)
    data_path = new_scratch_path(spark, "full-batch-adam")
    initial_model = catalog.model("untrained")
    return training.full_batch_adam(
        catalog.examples, initial_model, data_path, MODEL_FILE
    )


def refit_output_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the output layer of ``previous`` on the stored data, with its hidden layer frozen."""
    catalog = Catalog(spark, data_dir)
    data_path = new_scratch_path(spark, "refit-output-layer")
    baseline = catalog.model("previous")
    refit = training.refit_output_layer(
        catalog.examples, baseline, data_path, "refitted"
    )
    output_layer = units_table(spark, refit.network).filter(
        F.col("layer") == len(baseline.layers)
    )
    coefficients = parameter_rows(
        output_layer.drop("layer", "activation"), "coefficient"
    )
    return coefficients.withColumn("objective", F.lit(refit.objective))


def train_until_plateau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with early stopping and return holdout loss and accuracy per epoch."""
    examples = Catalog(spark, data_dir).examples
    data_path = new_scratch_path(spark, "plateau")
    return experiments.train_until_plateau(examples, data_path, MODEL_FILE)


def tune_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search hidden size and learning rate on a holdout and test the best model's accuracy."""
    examples = Catalog(spark, data_dir).examples
    data_path = new_scratch_path(spark, "tune")
    trials = [
        TrainingSettings(hidden_units=(units,), learning_rate=rate)
        for units, rate in product([32, 128], [0.001, 0.01])
    ]
    results = experiments.tune_hyperparameters(examples, data_path, MODEL_FILE, trials)
    return results.withColumn("hidden_units", F.get("hidden_units", 0)).drop("settings")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from five-fold cross-validation on the train split."""
    return experiments.cross_validate(Catalog(spark, data_dir).examples)


def training_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test predictions across three runs with different random initializations."""
    return experiments.training_stability(Catalog(spark, data_dir).examples)


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a linear baseline's test predictions to measure the hidden layer's contribution."""
    return experiments.linear_baseline(Catalog(spark, data_dir).examples)


def fit_vector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a dense classifier on the valid labeled embeddings and return its prediction for each."""
    valid_embeddings = Catalog(spark, data_dir).embeddings.filter(
        F.col("label").isNotNull()
        & (F.array_size("embedding") == EMBEDDING_SIZE)
        & F.forall("embedding", lambda value: value.between(-1, 1))
    )
    classifier = DenseClassifier(featuresCol="embedding", keyCol="vec_id")
    predictions = experiments.fit_vector_classifier(valid_embeddings, classifier)
    return predictions.select("vec_id", "label", "prediction", "loss", "n_classes")
