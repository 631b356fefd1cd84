"""Jobs that classify images with saved models and write the results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelloom.cluster import materialize
from pixelloom.errors import JobFailedError, MissingInputError
from pixelloom.network import Network
from pixelloom.operators import requests
from pixelloom.operators.dataset import validate_images, deduplicate_examples
from pixelloom.operators.ordering import example_at
from pixelloom.operators.scoring import score, score_validated, with_report_line
from pixelloom.schemas import DEFAULT_SPEC, OK, SCALED_FEATURES, ImageSpec
from pixelloom.sources.catalog import Catalog
from pixelloom.sources.examples import read_examples
from pixelloom.sources.folders import join_path
from pixelloom.sources.models import load_model
from pixelloom.sources.reports import report_name, write_folder_reports, write_report
from pixelloom.sources.tables import save_with_quarantine, save_table

REPORT_COLUMNS = ["pos", "predicted_name", "confidence", "actual_name", "line"]


def _predict_and_report(
    saved_examples: DataFrame,
    network: Network,
    image_number: int | str | None,
    class_names: DataFrame,
    output: str,
) -> DataFrame:
    """Classify one saved image, or all if ``image_number`` is None, and write a text report.

    The image is selected before scoring, so inference runs only on that row.
    """
    selected = (
        saved_examples
        if image_number is None
        else example_at(saved_examples, image_number)
    )
    scored = with_report_line(score(selected, network, SCALED_FEATURES), class_names)
    report = materialize(scored.select(REPORT_COLUMNS))
    write_report(report, output)
    return report


def predict_job(
    spark: SparkSession,
    data_path: str,
    model_file: str,
    image_number: int | str | None,
    class_names: DataFrame,
) -> DataFrame:
    """Write a prediction report using the model and test data saved under ``data_path``."""
    network = load_model(spark, data_path, model_file)
    examples = read_examples(spark, data_path)
    return _predict_and_report(examples, network, image_number, class_names, data_path)


def predict_from_catalog(
    catalog: Catalog,
    data_path: str,
    model_file: str,
    image_number: int | str | None,
    output: str,
) -> DataFrame:
    """Write a prediction report using a model and test data from tables shared across runs."""
    network = catalog.model(model_file)
    examples = catalog.saved_examples.filter(F.col("data_path") == data_path)
    if not examples.select("pos").take(1):
        raise MissingInputError(f"there is no saved test data under {data_path}")
    return _predict_and_report(
        examples, network, image_number, catalog.class_names, output
    )


def predict_all_saved(
    saved_examples: DataFrame, network: Network, class_names: DataFrame, output: str
) -> DataFrame:
    """Classify the saved images in all folders and write one report per folder.

    The reports under ``output/reports`` are read back for reconciliation. The job fails if any
    report's line count differs from its folder's image count.
    """
    scored = with_report_line(
        score(saved_examples, network, SCALED_FEATURES), class_names
    )
    report = materialize(scored.select("data_path", *REPORT_COLUMNS))
    written_lines = write_folder_reports(report, join_path(output, "reports"))
    expected_counts = saved_examples.groupBy("data_path").count()
    count_diffs = (
        expected_counts.select(report_name(F.col("data_path")).alias("report"), "count")
        .union(written_lines.select("report", F.lit(-1)))
        .groupBy("report")
        .agg(F.sum("count").alias("missing"))
    )
    mismatch = count_diffs.filter(F.col("missing") != 0).first()
    if mismatch is not None:
        raise JobFailedError(
            f"report {mismatch.report} is off by {-mismatch.missing} lines"
        )
    return report


def score_images(
    examples: DataFrame, network: Network, output: str, spec: ImageSpec = DEFAULT_SPEC
) -> tuple[DataFrame, DataFrame]:
    """Write scores for all valid stored images, labeled or not, and quarantine invalid ones."""
    deduplicated = deduplicate_examples(
        score_validated(validate_images(examples, spec), network).drop("shape")
    )
    return save_with_quarantine(
        deduplicated, join_path(output, "scores"), F.col("status") == OK
    )


def predict_requests(
    run_requests: DataFrame,
    saved_examples: DataFrame,
    networks: Mapping[str, Network],
    class_names: DataFrame,
    output: str,
) -> DataFrame:
    """Write one row per run to ``output/results``, with its prediction or failure status."""
    runs = requests.deduplicate_runs(run_requests)
    scored = requests.score_requests(runs, saved_examples, networks)
    results = with_report_line(scored, class_names).select(
        "run_id",
        "status",
        "pos",
        "prediction",
        "confidence",
        F.when(F.col("status") == OK, F.col("line")).alias("line"),
    )
    return save_table(results, join_path(output, "results"))


def fetch_requested_examples(
    run_requests: DataFrame, saved_examples: DataFrame, output: str, **values: Column
) -> tuple[DataFrame, DataFrame]:
    """Write the example requested by each run, and quarantine runs with no matching example.

    ``values`` are small columns to select from the saved row in addition to ``pos`` and ``label``.
    """
    runs = requests.deduplicate_runs(run_requests).drop("model_file")
    fetched = requests.fetch_examples(runs, saved_examples, **values)
    return save_with_quarantine(
        fetched, join_path(output, "requested_examples"), F.col("status") == OK
    )
