"""Jobs that profile a dataset and prepare it for training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.cluster import run_concurrently
from pixelloom.operators import dataset, feeds, profile
from pixelloom.operators.repeats import deduplicate_with_counts
from pixelloom.schemas import DEFAULT_SPEC, EXAMPLE_KEY, OK, TEST, TRAIN, ImageSpec
from pixelloom.sources.examples import write_examples
from pixelloom.sources.folders import join_path
from pixelloom.sources.tables import save_with_quarantine, save_table


def explore_dataset(
    examples: DataFrame,
    class_names: DataFrame,
    output: str,
    spec: ImageSpec = DEFAULT_SPEC,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write and return the ``profile`` (per split), ``train_labels`` and ``preview`` tables."""
    train = dataset.select_split(examples, TRAIN)

    def save(name: str, df: DataFrame) -> DataFrame:
        return save_table(df, join_path(output, name))

    split_profiles, train_labels, preview = run_concurrently(
        examples.sparkSession,
        lambda: save("profile", profile.profile_splits(examples, class_names)),
        lambda: save("train_labels", profile.distinct_labels(train, class_names)),
        lambda: save(
            "preview", profile.preview_examples(train, class_names, spec=spec)
        ),
    )
    return split_profiles, train_labels, preview


def validate_examples(
    examples: DataFrame, output: str, spec: ImageSpec = DEFAULT_SPEC
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate examples and write each full row, with status, to a clean or quarantine table."""
    validated = dataset.check_examples(
        deduplicate_with_counts(examples, EXAMPLE_KEY), spec
    )
    return save_with_quarantine(
        validated, join_path(output, "examples"), F.col("status") == OK
    )


def quarantine_examples(
    examples: DataFrame, output: str, spec: ImageSpec = DEFAULT_SPEC
) -> DataFrame:
    """Write only the examples excluded from training, with the reason in ``status``."""
    invalid_examples = dataset.check_examples(examples, spec).filter(
        F.col("status") != OK
    )
    return save_table(
        dataset.deduplicate_examples(invalid_examples),
        join_path(output, "quarantined_examples"),
    )


def save_test_data(
    examples: DataFrame, data_path: str, spec: ImageSpec = DEFAULT_SPEC
) -> DataFrame:
    """Scale the valid test examples and save them under ``data_path`` for the prediction job."""
    test = dataset.clean_examples(examples, TEST, spec)
    return write_examples(dataset.scale_examples(test), data_path)


def separate_labels(examples: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write and return an ``images`` table and a ``labels`` table."""
    images, labels = dataset.separate_labels(examples)
    saved_images, saved_labels = run_concurrently(
        examples.sparkSession,
        lambda: save_table(images, join_path(output, "images")),
        lambda: save_table(labels, join_path(output, "labels")),
    )
    return saved_images, saved_labels


def attach_labels(
    image_feed: DataFrame,
    label_feed: DataFrame,
    output: str,
    spec: ImageSpec = DEFAULT_SPEC,
) -> tuple[DataFrame, DataFrame]:
    """Join each example's latest feed image and label; write matches and quarantine the rest."""
    joined = dataset.attach_labels(
        feeds.latest_images(image_feed, spec), feeds.latest_labels(label_feed, spec)
    )
    examples = joined.select(
        *EXAMPLE_KEY,
        F.when(F.col("pixels").isNotNull(), F.lit([spec.height, spec.width])).alias(
            "shape"
        ),
        "pixels",
        "label",
        "source_id",
        "status",
        F.col("image_version.message_id").alias("image_message_id"),
        F.col("label_version.message_id").alias("label_message_id"),
    )
    return save_with_quarantine(
        examples, join_path(output, "examples"), F.col("status") == dataset.PAIRED
    )
