"""Idempotent jobs that keep stored examples and predictions up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.cluster import materialize, run_concurrently, materialize_parquet
from pixelloom.network import Network
from pixelloom.operators import feeds, merging
from pixelloom.operators.dataset import (
    decode_labels,
    deduplicate_examples,
    filter_scorable_examples,
)
from pixelloom.operators.repeats import deduplicate_by_key
from pixelloom.operators.scoring import score
from pixelloom.schemas import (
    DEFAULT_SPEC,
    EXAMPLE_KEY,
    EXAMPLES_SCHEMA,
    OK,
    RAW_PIXELS,
    ImageSpec,
)
from pixelloom.sources.folders import join_path
from pixelloom.sources.tables import (
    AppendTable,
    RangePartitionedTable,
    UpsertTable,
    check_or_record_origin,
    save_table,
)

LABEL_CHANGES_SCHEMA = (
    "split STRING, pos BIGINT, old_label INT, new_label INT, old_name STRING, new_name STRING,"
    " message_id BIGINT, sent_at TIMESTAMP"
)
PREDICTIONS_SCHEMA = (
    "split STRING, pos BIGINT, prediction INT, confidence DOUBLE,"
    f" image_version {feeds.VERSION_TYPE}"
)


def _quarantine_messages(validated_feed: DataFrame, path: str) -> DataFrame:
    invalid_messages = validated_feed.filter(F.col("status") != OK).drop("pixels")
    return save_table(invalid_messages.dropDuplicates(["message_id"]), path)


def upsert_examples(
    examples: DataFrame,
    image_feed: DataFrame,
    label_feed: DataFrame,
    output: str,
    spec: ImageSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Upsert the image and label feeds into ``output/examples`` and return that table.

    The first run initializes the table from ``examples``. A merge rewrites only the affected
    position ranges, and readers see the previous snapshot until all are written. Invalid messages
    are quarantined with their ``status``.
    """
    spark = examples.sparkSession
    table = RangePartitionedTable(
        spark, join_path(output, "examples"), merging.TRACKED_EXAMPLES_SCHEMA
    )
    table.settle()

    def merge() -> DataFrame:
        if not table.exists():
            table.commit(merging.init_tracked_examples(examples))
        images = materialize_parquet(
            feeds.latest_images(image_feed, spec), "latest-images"
        )
        labels = feeds.latest_labels(label_feed, spec)
        changes = materialize(merging.plan_changes(table.read(), images, labels))
        if not changes.isEmpty():
            affected_ranges = table.read(around=changes)
            table.replace_ranges(
                merging.merge_feeds(affected_ranges, images, changes, spec)
            )
        return table.read()

    merged_examples, *_ = run_concurrently(
        spark,
        merge,
        lambda: _quarantine_messages(
            feeds.validate_images(image_feed, spec), join_path(output, "bad_images")
        ),
        lambda: _quarantine_messages(
            feeds.validate_labels(label_feed, spec), join_path(output, "bad_labels")
        ),
    )
    return merged_examples


def apply_label_corrections(
    examples: DataFrame,
    label_feed: DataFrame,
    class_names: DataFrame,
    output: str,
    spec: ImageSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Correct the labels in ``output/examples``, a copy of ``examples``; return the change log.

    Changes go to a write-ahead log and are then applied under the same commit number. A run
    interrupted between the two steps is completed before new changes are processed. ``label_feed``
    must contain the full feed history, since the latest message per example takes precedence. Only
    position ranges containing a changed label are rewritten.
    """
    spark = examples.sparkSession
    table = RangePartitionedTable(spark, join_path(output, "examples"), EXAMPLES_SCHEMA)
    change_log = AppendTable(
        spark, join_path(output, "label_changes"), LABEL_CHANGES_SCHEMA
    )

    def apply_pending_changes() -> None:
        table.settle()
        if not change_log.has(commit_number := table.next_number()):
            return
        pending = change_log.read([commit_number])
        if commit_number:
            table.replace_ranges(
                merging.apply_label_changes(table.read(around=pending), pending)
            )
        else:
            deduplicated = deduplicate_by_key(examples, EXAMPLE_KEY)
            table.commit(merging.apply_label_changes(deduplicated, pending))

    apply_pending_changes()
    current_examples = table.read() if table.exists() else examples
    changes = merging.label_changes(
        current_examples, feeds.latest_labels(label_feed, spec)
    )
    if not table.exists() or not changes.isEmpty():
        change_log.commit(
            decode_labels(
                changes, class_names, old_name="old_label", new_name="new_label"
            )
        )
        apply_pending_changes()
    return change_log.read()


def refresh_predictions(
    examples: DataFrame,
    image_feed: DataFrame,
    network: Network,
    output: str,
    spec: ImageSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Incrementally update ``output/predictions`` and return that table.

    The first run scores the stored examples. After that, only feed images newer than the last
    scored version of their example are scored and upserted. A different model therefore needs a
    new ``output``; reusing this one raises an error.
    """
    check_or_record_origin(examples.sparkSession, output, f"{spec} {network.digest}")
    table = UpsertTable(
        examples.sparkSession,
        join_path(output, "predictions"),
        PREDICTIONS_SCHEMA,
        EXAMPLE_KEY,
    )
    if not table.exists():
        initial_scores = score(
            filter_scorable_examples(examples, spec), network, RAW_PIXELS
        )
        null_version = F.lit(None).cast(feeds.VERSION_TYPE)
        table.commit(
            deduplicate_examples(initial_scores).withColumn(
                "image_version", null_version
            )
        )
    new_scores = score(
        merging.find_unscored_images(table.read(), image_feed, spec),
        network,
        RAW_PIXELS,
    )
    updates = materialize(deduplicate_examples(new_scores.select(table.schema.names)))
    if not updates.isEmpty():
        table.commit(updates)
    return table.read()
