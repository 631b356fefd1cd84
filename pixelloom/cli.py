"""CLI entry point: run ``python -m pixelloom <command>`` or pass the arguments via spark-submit."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pixelloom import schemas
from pixelloom.errors import MissingInputError, PixelloomError
from pixelloom.network import Network
from pixelloom.operators.metrics import summarize_predictions
from pixelloom.plans import (
    ingest,
    maintenance,
    prediction,
    preparation,
    training,
    workflow,
)
from pixelloom.plans.backfill import Backfill
from pixelloom.queries.registry import all_queries
from pixelloom.schemas import DEFAULT_SPEC, ImageSpec
from pixelloom.sources.catalog import Catalog
from pixelloom.sources.classes import default_class_names
from pixelloom.sources.models import load_model
from pixelloom.sources.reports import read_report
from pixelloom.sources.tables import read_table, save_table
from pixelloom.streaming.ingest import ShardIngest
from pixelloom.streaming.job import StreamJob
from pixelloom.streaming.labels import LatestLabels, OverdueLabels
from pixelloom.streaming.learning import OnlineTraining
from pixelloom.streaming.messages import read_feed
from pixelloom.streaming.monitoring import (
    ConfusionCounts,
    DailyAccuracy,
    DatasetProfile,
    PredictionDistribution,
)
from pixelloom.streaming.pairing import LabelPairing
from pixelloom.streaming.scoring import ImageScoring, RequestScoring
from pixelloom.training.epochs import DEFAULT_SETTINGS, TrainingSettings

_MAX_DISPLAY_ROWS = 40

_OPTIONS = {
    "data": {"help": "folder of input tables, each named <table>.parquet"},
    "examples": {"help": "table of examples (default: the one in --data)"},
    "class-names": {
        "help": "table of class names (default: the one in --data, else built in)"
    },
    "shards": {"help": "folder of shard files"},
    "images": {"help": "folder in which image messages arrive"},
    "labels": {"help": "folder in which label messages arrive"},
    "requests": {"help": "folder in which prediction requests arrive"},
    "output": {"help": "folder for what the job writes"},
    "data-path": {"help": "folder through which training hands over to prediction"},
    "model-file": {
        "default": "classifier",
        "help": "name of the model (default: %(default)s)",
    },
    "image-number": {"help": "index of a test image from 0, or negative from the end"},
    "every": {"help": "keep running with a batch this often, such as '1 minute'"},
    "batch-bytes": {
        "type": int,
        "default": 16 << 30,
        "help": "most input per micro-batch",
    },
    "horizon-hours": {
        "type": float,
        "help": "how far out of order feeds are; lets old ids expire",
    },
    "flush": {
        "action": "store_true",
        "help": "the feeds have ended: alert on all waiting images",
    },
    "state-partitions": {"type": int, "help": "fixed by a stream's first start"},
    "retrain": {
        "action": "store_true",
        "help": "train even if an earlier run finished",
    },
    "height": {"type": int, "default": DEFAULT_SPEC.height},
    "width": {"type": int, "default": DEFAULT_SPEC.width},
    "classes": {"type": int, "default": DEFAULT_SPEC.n_classes},
    "hidden-units": {
        "type": int,
        "nargs": "*",
        "default": DEFAULT_SETTINGS.hidden_units,
    },
    "epochs": {"type": int, "default": DEFAULT_SETTINGS.epochs},
    "batch-size": {"type": int, "default": DEFAULT_SETTINGS.batch_size},
    "learning-rate": {"type": float, "default": DEFAULT_SETTINGS.learning_rate},
    "seed": {"type": int, "default": DEFAULT_SETTINGS.seed},
    "n-shards": {
        "type": int,
        "help": "models trained side by side (default: by data size)",
    },
}
_SPEC_OPTIONS = "height width classes"
_STREAMING_OPTIONS = "shards images labels requests every batch-bytes state-partitions horizon-hours flush"
_TRAINING_OPTIONS = f"data-path model-file hidden-units epochs batch-size learning-rate seed n-shards {_SPEC_OPTIONS}"


class Arguments:
    """Resolves parsed CLI options into the DataFrames and settings that jobs require."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def need(self, name: str) -> str:
        value = getattr(self.options, name.replace("-", "_"))
        if value is None:
            raise MissingInputError(f"this needs --{name}")
        return value

    @property
    def catalog(self) -> Catalog:
        return Catalog(self.spark, self.need("data"))

    @property
    def examples(self) -> DataFrame:
        if self.options.examples is None:
            return self.catalog.examples
        return read_table(self.spark, self.options.examples, schemas.EXAMPLES_SCHEMA)

    @property
    def class_names(self) -> DataFrame:
        if self.options.class_names is not None:
            return read_table(
                self.spark, self.options.class_names, schemas.CLASS_NAMES_SCHEMA
            )
        return (
            self.catalog.class_names
            if self.options.data
            else default_class_names(self.spark)
        )

    @property
    def model_location(self) -> tuple[str, str]:
        return self.need("data-path"), self.options.model_file

    @property
    def model(self) -> Network:
        """The named model, loaded from --data-path if set, otherwise from --data."""
        if self.options.data_path is None:
            return self.catalog.model(self.options.model_file)
        return load_model(self.spark, *self.model_location)

    def feed(self, name: str, schema: str) -> DataFrame:
        return read_feed(self.spark, self.need(name), schema, self.options.batch_bytes)

    @property
    def images(self) -> DataFrame:
        return self.feed("images", schemas.IMAGE_FEED_SCHEMA)

    @property
    def labels(self) -> DataFrame:
        return self.feed("labels", schemas.LABEL_FEED_SCHEMA)

    @property
    def output(self) -> str:
        return self.need("output")

    @property
    def spec(self) -> ImageSpec:
        return ImageSpec(self.options.height, self.options.width, self.options.classes)

    @property
    def horizon(self) -> dict[str, timedelta]:
        """The ``horizon`` kwarg for a streaming job; empty if unset, so its default applies."""
        hours = self.options.horizon_hours
        return {} if hours is None else {"horizon": timedelta(hours=hours)}

    @property
    def settings(self) -> TrainingSettings:
        return TrainingSettings(
            hidden_units=tuple(self.options.hidden_units),
            epochs=self.options.epochs,
            batch_size=self.options.batch_size,
            learning_rate=self.options.learning_rate,
            seed=self.options.seed,
            n_shards=self.options.n_shards,
        )


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=80)


def _print_summary(given: Arguments, summary: training.Summary) -> None:
    for row in sorted(
        training.read_learning_curve(given.spark, *given.model_location).collect()
    ):
        print(f"Epoch {row.epoch}: loss {row.loss:.4f}, accuracy {row.accuracy:.4f}")
    print(f"Trained on {summary.n_train} examples and tested on {summary.n_test}")
    print(f"Test loss: {summary.test_loss}")
    print(f"Test accuracy: {summary.test_accuracy}")


def _ingest(given: Arguments) -> None:
    """Load a folder of shard files into a table of examples."""
    examples = ingest.ingest_images(given.spark, given.need("shards"), given.output)
    _show(examples.groupBy("split").count())


def _explore(given: Arguments) -> None:
    """Profile the examples, list their labels and write a preview."""
    splits, labels, _ = preparation.explore_dataset(
        given.examples, given.class_names, given.output, given.spec
    )
    _show(splits)
    _show(labels.orderBy("place"))


def _validate(given: Arguments) -> None:
    """Deduplicate the examples and split them into a clean table and a quarantine table."""
    clean, quarantine = preparation.validate_examples(
        given.examples, given.output, given.spec
    )
    _show(clean.union(quarantine).groupBy("status").count())


def _train(given: Arguments) -> None:
    """Train on examples or shard files, evaluate, and save the model and the test data."""
    train_args = (*given.model_location, given.settings, given.spec)
    if given.options.shards is None:
        result = training.train_job(given.examples, *train_args)
    else:
        result = training.train_from_shard_files(
            given.spark, given.options.shards, *train_args
        )
    _print_summary(given, result.summary)


def _resume(given: Arguments) -> None:
    """Train with checkpointing, resuming from the last completed epoch."""
    train_args = (*given.model_location, given.settings, given.spec)
    _show(training.resume_training(given.examples, *train_args).orderBy("epoch"))


def _predict(given: Arguments) -> None:
    """Classify one saved test image, or all of them, and write the result."""
    predict_args = (*given.model_location, given.options.image_number)
    if given.options.output is None:
        prediction.predict_job(given.spark, *predict_args, given.class_names)
    else:
        prediction.predict_from_catalog(given.catalog, *predict_args, given.output)
    output_dir = given.options.output or predict_args[0]
    lines = read_report(given.spark, output_dir).take(_MAX_DISPLAY_ROWS + 1)
    for row in lines[:_MAX_DISPLAY_ROWS]:
        print(row.line)
    if len(lines) > _MAX_DISPLAY_ROWS:
        print(
            f"These are the first {_MAX_DISPLAY_ROWS} lines; all are in {output_dir}/result"
        )


def _run(given: Arguments) -> None:
    """Train unless already trained on this data, classify one test image and print the result."""
    result = workflow.train_and_report(
        given.examples,
        given.class_names,
        *given.model_location,
        given.need("image-number"),
        given.settings,
        given.spec,
        given.options.retrain,
    )
    _print_summary(given, result.summary)
    print(result.line)


def _answer(given: Arguments) -> None:
    """Process all submitted prediction requests."""
    catalog = given.catalog
    networks = catalog.image_models(given.spec)
    results = prediction.predict_requests(
        catalog.run_requests,
        catalog.saved_examples,
        networks,
        catalog.class_names,
        given.output,
    )
    _show(results.groupBy("status").count())


def _merge(given: Arguments) -> None:
    """Upsert the image and label feeds into a maintained copy of the examples."""
    feeds = given.catalog.image_feed, given.catalog.label_feed
    merged = maintenance.upsert_examples(
        given.examples, *feeds, given.output, given.spec
    )
    _show(merged.groupBy("image_change").count())


def _correct(given: Arguments) -> None:
    """Apply label corrections to a maintained copy of the examples and log the changes."""
    inputs = given.examples, given.catalog.label_feed, given.class_names
    _show(maintenance.apply_label_corrections(*inputs, given.output, given.spec))


def _refresh(given: Arguments) -> None:
    """Refresh a predictions table from the image feed."""
    inputs = given.examples, given.catalog.image_feed, given.model
    predictions = maintenance.refresh_predictions(*inputs, given.output, given.spec)
    _show(predictions.groupBy("prediction").count())


def _backfill(given: Arguments) -> None:
    """Score all saved test data with all image models; rerun to resume after an interruption."""
    catalog = given.catalog
    backfill = Backfill(
        catalog.saved_examples, catalog.image_models(given.spec), given.output
    )
    backfill.run()
    _show(summarize_predictions(backfill.predictions.read(), "model_file"))


_STREAM_JOBS: dict[str, Callable[[Arguments], StreamJob]] = {
    "ingest": lambda a: ShardIngest(
        a.spark, a.need("shards"), a.output, a.options.batch_bytes
    ),
    "score": lambda a: ImageScoring(
        a.images, a.model, a.class_names, a.output, spec=a.spec, **a.horizon
    ),
    "answer": lambda a: RequestScoring(
        a.feed("requests", schemas.RUN_REQUESTS_SCHEMA),
        a.catalog.saved_examples,
        a.catalog.image_models(a.spec),
        a.class_names,
        a.output,
        **a.horizon,
    ),
    "labels": lambda a: LatestLabels(a.labels, a.output, spec=a.spec, **a.horizon),
    "pair": lambda a: LabelPairing(
        a.images, a.labels, a.output, spec=a.spec, **a.horizon
    ),
    "overdue": lambda a: OverdueLabels(
        a.images, a.labels, a.output, spec=a.spec, **a.horizon
    ),
    "profile": lambda a: DatasetProfile(a.images, a.output, spec=a.spec, **a.horizon),
    "mix": lambda a: PredictionDistribution(
        a.images, a.model, a.output, spec=a.spec, **a.horizon
    ),
    "accuracy": lambda a: DailyAccuracy(
        a.images, a.labels, a.model, a.output, spec=a.spec
    ),
    "confusion": lambda a: ConfusionCounts(
        a.images, a.labels, a.model, a.class_names, a.output, a.spec
    ),
    "learn": lambda a: OnlineTraining(
        a.images, a.labels, a.model, a.output, "online", spec=a.spec
    ),
}


def _stream(given: Arguments) -> None:
    """Run a streaming job from its checkpoint, once or continuously."""
    job = _STREAM_JOBS[given.options.name](given)
    job.start(given.options.every, given.options.state_partitions).awaitTermination()
    if given.options.flush and isinstance(job, OverdueLabels):
        job.flush()


def _query(given: Arguments) -> None:
    """Run a registered query and show its result, or save it to --output."""
    result = all_queries()[given.options.name](given.spark, given.need("data"))
    _show(result if given.options.output is None else save_table(result, given.output))


_COMMANDS = {
    "ingest": (_ingest, "shards output"),
    "explore": (_explore, f"data examples class-names output {_SPEC_OPTIONS}"),
    "validate": (_validate, f"data examples output {_SPEC_OPTIONS}"),
    "train": (_train, f"data examples shards {_TRAINING_OPTIONS}"),
    "resume": (_resume, f"data examples {_TRAINING_OPTIONS}"),
    "predict": (_predict, "data-path model-file image-number class-names data output"),
    "run": (
        _run,
        f"data examples class-names image-number retrain {_TRAINING_OPTIONS}",
    ),
    "answer": (_answer, f"data output {_SPEC_OPTIONS}"),
    "merge": (_merge, f"data examples output {_SPEC_OPTIONS}"),
    "correct": (_correct, f"data examples class-names output {_SPEC_OPTIONS}"),
    "refresh": (_refresh, f"data examples data-path model-file output {_SPEC_OPTIONS}"),
    "backfill": (_backfill, f"data output {_SPEC_OPTIONS}"),
    "stream": (
        _stream,
        f"{_STREAMING_OPTIONS} data data-path model-file class-names output {_SPEC_OPTIONS}",
    ),
    "query": (_query, "data output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pixelloom", description="Image classification on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, options) in _COMMANDS.items():
        help_text = inspect.getdoc(action)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    for name, choices in (("stream", _STREAM_JOBS), ("query", all_queries())):
        choices_help = ", ".join(choices)
        subparsers.choices[name].add_argument(
            "name", choices=choices, metavar="name", help=choices_help
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Master, memory and ``spark.checkpoint.dir`` come from Spark's settings."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("pixelloom").getOrCreate()
    try:
        options.action(Arguments(spark, options))
    except PixelloomError as error:
        print(f"pixelloom: {error}", file=sys.stderr)
        return 1
    return 0
