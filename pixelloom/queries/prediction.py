"""Queries that classify images and serve prediction requests using saved models."""

from pyspark.sql import DataFrame, SparkSession

from pixelloom.cluster import new_scratch_path
from pixelloom.functions.matrices import vector_checksum
from pixelloom.operators import occlusion, requests, scoring
from pixelloom.operators.dataset import decode_labels, filter_valid_examples
from pixelloom.operators.metrics import summarize_predictions
from pixelloom.plans import maintenance, prediction
from pixelloom.plans.backfill import Backfill
from pixelloom.queries import MAIN_FOLDER, SERVING_MODEL
from pixelloom.schemas import EXAMPLE_KEY, SAVED_KEY, SCALED_FEATURES, TEST
from pixelloom.sources import reports
from pixelloom.sources.catalog import Catalog
from pixelloom.training.estimator import DenseClassifierModel


def predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving model's prediction and report line for the main folder's first image."""
    catalog = Catalog(spark, data_dir)
    output_path = new_scratch_path(spark, "predict-job")
    report = prediction.predict_from_catalog(
        catalog, MAIN_FOLDER, SERVING_MODEL, "0", output_path
    )
    return report.withColumn("line", reports.read_report(spark, output_path).scalar())


def predict_all_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the predicted class, confidence and true class of every saved image, per folder."""
    catalog = Catalog(spark, data_dir)
    output_path = new_scratch_path(spark, "predict-all-saved")
    return prediction.predict_all_saved(
        catalog.saved_examples,
        catalog.model(SERVING_MODEL),
        catalog.class_names,
        output_path,
    )


def format_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid test example from its raw pixels and format its report line."""
    catalog = Catalog(spark, data_dir)
    test_examples = filter_valid_examples(catalog.examples, TEST)
    scored = scoring.score_examples(test_examples, catalog.model(SERVING_MODEL))
    return scoring.with_report_line(scored, catalog.class_names).select("pos", "line")


def read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one report for all saved images, read it back and count each line's occurrences."""
    catalog = Catalog(spark, data_dir)
    output_path = new_scratch_path(spark, "report")
    scored = scoring.score(
        catalog.saved_examples, catalog.model(SERVING_MODEL), SCALED_FEATURES
    )
    reports.write_report(
        scoring.with_report_line(scored, catalog.class_names), output_path
    )
    line_counts = reports.read_report(spark, output_path).groupBy("line").count()
    return line_counts.withColumnRenamed("count", "n_lines")


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the serving model as a Spark ML model, then score every saved image."""
    catalog = Catalog(spark, data_dir)
    model_path = new_scratch_path(spark, "spark-ml-model")
    DenseClassifierModel(catalog.model(SERVING_MODEL)).write().session(spark).save(
        model_path
    )
    model = DenseClassifierModel.read().session(spark).load(model_path)
    return model.transform(catalog.saved_examples).select(
        *SAVED_KEY, "prediction", "confidence"
    )


def score_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored image compatible with the serving model, including unlabeled images."""
    catalog = Catalog(spark, data_dir)
    output_path = new_scratch_path(spark, "score-images")
    scored, _ = prediction.score_images(
        catalog.examples, catalog.model(SERVING_MODEL), output_path
    )
    decoded = decode_labels(
        scored, catalog.class_names, predicted_name="prediction", actual_name="label"
    )
    return decoded.selectExpr(
        *EXAMPLE_KEY,
        "prediction",
        "predicted_name",
        "confidence",
        "actual_name",
        "CASE WHEN actual_name IS NOT NULL THEN prediction = label END AS is_correct",
    )


def score_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every embedding with the non-image model ``vectors``."""
    catalog = Catalog(spark, data_dir)
    scored = scoring.score_vectors(
        catalog.embeddings, catalog.model("vectors"), "embedding"
    )
    return scored.select("vec_id", "usable", "prediction", "confidence")


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class logits and probabilities for every saved image."""
    catalog = Catalog(spark, data_dir)
    scored = scoring.score(
        catalog.saved_examples, catalog.model(SERVING_MODEL), SCALED_FEATURES
    )
    probabilities = scoring.class_probabilities(scored, *SAVED_KEY)
    return decode_labels(
        probabilities, catalog.class_names, class_name="class_index"
    ).select(
        *SAVED_KEY, "class_index", "class_name", "logit", "probability", "is_prediction"
    )


def dense_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's first-layer activations for every saved image."""
    catalog = Catalog(spark, data_dir)
    hidden_layer = catalog.model(SERVING_MODEL).layers[0]
    return scoring.dense_layer(
        catalog.saved_examples.drop("label"), hidden_layer, SCALED_FEATURES
    )


def ensemble_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every saved image by averaging the class probabilities of three models."""
    catalog = Catalog(spark, data_dir)
    networks = catalog.models(SERVING_MODEL, "candidate", "deep")
    scored = scoring.score_ensemble(catalog.saved_examples, networks, SCALED_FEATURES)
    return scored.select(*SAVED_KEY, "label", "prediction", "confidence", "n_agreeing")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's occlusion sensitivity for each patch of every saved image."""
    catalog = Catalog(spark, data_dir)
    images = catalog.saved_examples.drop("label")
    return occlusion.explain_predictions(images, catalog.model(SERVING_MODEL))


def refresh_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for the stored images after upserting new and updated feed images."""
    catalog = Catalog(spark, data_dir)
    output_path = new_scratch_path(spark, "refresh-predictions")
    refreshed = maintenance.refresh_predictions(
        catalog.examples, catalog.image_feed, catalog.model(SERVING_MODEL), output_path
    )
    return refreshed.select(
        *EXAMPLE_KEY, "prediction", "confidence", "image_version.message_id"
    )


def backfill_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial backfill, resume it and summarize predictions per image model and folder."""
    catalog = Catalog(spark, data_dir)
    output_path = new_scratch_path(spark, "backfill-predictions")
    networks = catalog.image_models()
    for max_parts in (1, None):
        backfill = Backfill(catalog.saved_examples, networks, output_path)
        backfill.run(max_parts)
    return summarize_predictions(backfill.predictions.read(), "model_file", "data_path")


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction or failure reason for every submitted run."""
    catalog = Catalog(spark, data_dir)
    return prediction.predict_requests(
        catalog.run_requests,
        catalog.saved_examples,
        catalog.image_models(),
        catalog.class_names,
        new_scratch_path(spark, "predict-requests"),
    )


def example_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the saved image and label for each run's image number, without scoring."""
    catalog = Catalog(spark, data_dir)
    output_path = new_scratch_path(spark, "example-at")
    checksum = vector_checksum("features")
    matched, _ = prediction.fetch_requested_examples(
        catalog.run_requests, catalog.saved_examples, output_path, weighted_sum=checksum
    )
    return matched.select(
        "run_id", "data_path", "image_index", "pos", "label", "weighted_sum"
    )


def experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored runs and correct predictions per experiment."""
    catalog = Catalog(spark, data_dir)
    runs = requests.deduplicate_runs(catalog.run_requests, "experiment")
    scored = requests.score_requests(
        runs, catalog.saved_examples, catalog.image_models()
    )
    return requests.summarize_experiments(scored)


def frequent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find argument combinations used in at least 1% of runs, as candidates for result caching."""
    frequent = requests.frequent_requests(Catalog(spark, data_dir).run_requests)
    return frequent.withColumnRenamed("n_runs", "approx_runs")
