"""End-to-end training, prediction and reporting in a single Spark application."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from pixelloom.errors import MissingInputError
from pixelloom.functions.image_numbers import parse_image_number
from pixelloom.operators.dataset import filter_valid_examples
from pixelloom.plans.prediction import predict_job
from pixelloom.plans.training import Summary, read_summary, train_job
from pixelloom.schemas import DEFAULT_SPEC, EXAMPLE_KEY, TEST, ImageSpec
from pixelloom.sources.reports import read_report
from pixelloom.sources.tables import content_digest
from pixelloom.training.epochs import DEFAULT_SETTINGS, TrainingSettings


class WorkflowResult(NamedTuple):
    """The training summary, the prediction row, and the report line read back from storage."""

    summary: Summary
    report: DataFrame
    line: str


def train_and_report(
    examples: DataFrame,
    class_names: DataFrame,
    data_path: str,
    model_file: str,
    image_number: int | str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    spec: ImageSpec = DEFAULT_SPEC,
    retrain: bool = False,
) -> WorkflowResult:
    """Train and save a model, reload it to classify one test image, and read back the report.

    Steps communicate only through files under ``data_path``, and a failure aborts the later steps.
    Unless ``retrain`` is set, training is skipped if it already completed with the same examples
    and settings, so the workflow is safe to rerun after a failure or for another image. When
    training does run, the model, test data, learning curve and report are all overwritten.
    """
    spark = examples.sparkSession
    number = parse_image_number(image_number)
    summary = None if retrain else read_summary(spark, data_path, model_file)
    origin = f"{spec} {content_digest(examples.select(*EXAMPLE_KEY, 'shape', 'pixels', 'label'))}"
    if summary is None or (summary.settings, summary.origin) != (
        repr(settings),
        origin,
    ):
        if filter_valid_examples(examples, TEST, spec).isEmpty():
            raise MissingInputError("there is no usable example in the test split")
        summary = train_job(
            examples, data_path, model_file, settings, spec, origin
        ).summary
    report = predict_job(spark, data_path, model_file, number, class_names)
    return WorkflowResult(summary, report, read_report(spark, data_path).first().line)
