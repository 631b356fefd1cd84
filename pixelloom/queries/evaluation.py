"""Evaluation and error analysis queries for saved models on the stored examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelloom.operators import diagnostics, estimates, metrics
from pixelloom.operators.dataset import (
    clean_examples,
    decode_labels,
    filter_scorable_examples,
    filter_valid_examples,
)
from pixelloom.operators.scoring import (
    score,
    score_examples,
    score_with_models,
    with_loss,
)
from pixelloom.queries import SERVING_MODEL
from pixelloom.schemas import DEFAULT_SPEC, EXAMPLE_KEY, SCALED_FEATURES, TEST, TRAIN
from pixelloom.sources.catalog import Catalog


def _scored(catalog: Catalog, split: str | None = None) -> DataFrame:
    """Score the valid examples with the serving model, optionally filtering to one split."""
    return score_examples(
        filter_valid_examples(catalog.examples, split), catalog.model(SERVING_MODEL)
    )


def _score_saved_with_all_models(catalog: Catalog) -> DataFrame:
    return score_with_models(
        catalog.saved_examples, catalog.image_models(), SCALED_FEATURES
    )


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's loss and accuracy on the train and test splits."""
    return metrics.evaluate(_scored(Catalog(spark, data_dir)), "split")


def evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's loss and accuracy on each previous run's saved test data."""
    catalog = Catalog(spark, data_dir)
    scored = score(
        catalog.saved_examples, catalog.model(SERVING_MODEL), SCALED_FEATURES
    )
    return metrics.evaluate(with_loss(scored), "data_path")


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's cross-entropy loss for each valid example."""
    return _scored(Catalog(spark, data_dir)).select(*EXAMPLE_KEY, "label", "loss")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per image model and split; a large train/test gap indicates overfitting."""
    catalog = Catalog(spark, data_dir)
    valid_df = filter_valid_examples(catalog.examples)
    networks = catalog.image_models()
    results = metrics.evaluate_models(valid_df, networks, "split")
    return results.select("model_file", "split", "accuracy")


def softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving model's expected class counts with the actual counts per data path."""
    catalog = Catalog(spark, data_dir)
    scored = score(
        catalog.saved_examples, catalog.model(SERVING_MODEL), SCALED_FEATURES
    )
    return metrics.expected_class_sizes(scored, "data_path")


def argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per image model and class; a collapsed model predicts only one class."""
    scored = _score_saved_with_all_models(Catalog(spark, data_dir))
    return scored.groupBy("model_file", "prediction").agg(
        F.count("*").alias("n_images")
    )


def confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, mean and max confidence per image model; it saturates if a model diverges."""
    scored = _score_saved_with_all_models(Catalog(spark, data_dir))
    return scored.groupBy("model_file").agg(
        F.min("confidence").alias("min_confidence"),
        F.avg("confidence").alias("mean_confidence"),
        F.max("confidence").alias("max_confidence"),
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved image models, regardless of depth, by test accuracy."""
    catalog = Catalog(spark, data_dir)
    return metrics.compare_models(
        filter_valid_examples(catalog.examples, TEST), catalog.image_models()
    )


def model_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find examples where the serving and ``candidate`` models disagree, and label the outcome."""
    catalog = Catalog(spark, data_dir)
    serving, candidate = catalog.models(SERVING_MODEL, "candidate").values()
    return metrics.model_disagreements(
        filter_valid_examples(catalog.examples), serving, candidate
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's confusion matrix on the test split."""
    catalog = Catalog(spark, data_dir)
    matrix = metrics.confusion_matrix(_scored(catalog, TEST), DEFAULT_SPEC.n_classes)
    return decode_labels(
        matrix, catalog.class_names, actual_name="label", predicted_name="prediction"
    ).select(
        "label",
        "prediction",
        "actual_name",
        "predicted_name",
        "n_examples",
        "share_of_label",
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and loss on the test split."""
    catalog = Catalog(spark, data_dir)
    return metrics.class_metrics(_scored(catalog, TEST), catalog.class_names)


def top_k_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's top-k accuracy for each split and value of k."""
    return metrics.top_k_accuracy(
        _scored(Catalog(spark, data_dir)), DEFAULT_SPEC.n_classes
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean confidence with observed accuracy per confidence bin on the test split."""
    scored = _scored(Catalog(spark, data_dir), TEST)
    return metrics.confidence_calibration(scored, DEFAULT_SPEC.n_classes)


def confidence_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and accuracy at each confidence threshold on the test split."""
    return metrics.confidence_thresholds(_scored(Catalog(spark, data_dir), TEST))


def confident_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 highest-confidence test misclassifications per class for inspection."""
    catalog = Catalog(spark, data_dir)
    return metrics.confident_mistakes(_scored(catalog, TEST), catalog.class_names)


def class_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC for each class on the test split."""
    return metrics.class_roc_auc(
        _scored(Catalog(spark, data_dir), TEST), DEFAULT_SPEC.n_classes
    )


def accuracy_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's metrics per image source to find where it underperforms."""
    return metrics.accuracy_by_source(_scored(Catalog(spark, data_dir)))


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence percentiles per predicted class over all scorable stored images."""
    catalog = Catalog(spark, data_dir)
    scored = score_examples(
        filter_scorable_examples(catalog.examples), catalog.model(SERVING_MODEL)
    )
    return estimates.approx_quantiles(
        scored, ["prediction"], "confidence", [5, 25, 50, 75, 95]
    )


def sampled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the serving model's accuracy from a random sample of 1,000 examples per split."""
    catalog = Catalog(spark, data_dir)
    return estimates.sampled_accuracy(catalog.examples, catalog.model(SERVING_MODEL))


def hidden_unit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each image model's hidden activations on the train split to detect dead units."""
    catalog = Catalog(spark, data_dir)
    train_df = clean_examples(catalog.examples, TRAIN)
    return diagnostics.hidden_unit_activity(train_df, catalog.image_models())


def loss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient of the mean training loss for each serving model parameter."""
    catalog = Catalog(spark, data_dir)
    train_df = clean_examples(catalog.examples, TRAIN)
    return diagnostics.loss_gradient(train_df, catalog.model(SERVING_MODEL))


def nearest_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test images by the nearest training class centroid, as a baseline for models."""
    return diagnostics.nearest_mean_baseline(Catalog(spark, data_dir).examples).drop(
        "split"
    )
