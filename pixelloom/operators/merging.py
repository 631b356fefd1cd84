"""Incrementally update stored examples and predictions from the feeds.

Merged rows store the version of the message that last updated them, and only a newer message
changes them. Merges are therefore idempotent, and feeds can be replayed in full as they grow. A
label whose example is not yet stored is applied by the first merge that receives both the label
and the image.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelloom.cluster import materialize
from pixelloom.operators.dataset import deduplicate_examples
from pixelloom.operators.feeds import (
    VERSION_TYPE,
    is_newer,
    message_version,
    filter_valid_images,
)
from pixelloom.operators.joins import join_sparse
from pixelloom.operators.repeats import deduplicate_by_key
from pixelloom.schemas import DEFAULT_SPEC, EXAMPLE_KEY, EXAMPLES_SCHEMA, ImageSpec

# ``image_change`` is relative to the initial load: kept, replaced or inserted.
TRACKED_EXAMPLES_SCHEMA = f"{EXAMPLES_SCHEMA}, image_change STRING, image_version {VERSION_TYPE}, label_version {VERSION_TYPE}"


def init_tracked_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate examples and initialize their change tracking columns."""
    null_version = F.lit(None).cast(VERSION_TYPE)
    return deduplicate_by_key(examples, EXAMPLE_KEY).withColumns(
        {
            "image_change": F.lit("kept"),
            "image_version": null_version,
            "label_version": null_version,
        }
    )


def plan_changes(tracked: DataFrame, images: DataFrame, labels: DataFrame) -> DataFrame:
    """Determine which examples to insert or update, comparing only keys and versions."""
    existing = tracked.select(
        *EXAMPLE_KEY, "label", "image_change", "image_version", "label_version"
    )
    incoming = images.select(
        *EXAMPLE_KEY, F.col("image_version").alias("offered_image")
    ).join(
        labels.withColumnsRenamed(
            {"label_version": "offered_label", "label": "new_label"}
        ),
        EXAMPLE_KEY,
        "full",
    )
    has_newer_image = is_newer("offered_image", "image_version")
    has_newer_label = is_newer("offered_label", "label_version")
    change = F.col("image_change")
    new_change = F.when(change.isin("kept", "replaced"), "replaced").otherwise(
        "inserted"
    )

    def resolve_label_column(incoming_col: str, current_col: str) -> Column:
        return F.when(has_newer_label, F.col(incoming_col)).otherwise(
            F.col(current_col)
        )

    return (
        incoming.join(existing, EXAMPLE_KEY, "left")
        .filter(has_newer_image | (has_newer_label & change.isNotNull()))
        .select(
            *EXAMPLE_KEY,
            F.when(has_newer_image, new_change).alias("new_change"),
            resolve_label_column("new_label", "label").alias("new_label"),
            resolve_label_column("offered_label", "label_version").alias(
                "new_label_version"
            ),
        )
    )


def merge_feeds(
    tracked: DataFrame,
    images: DataFrame,
    changes: DataFrame,
    spec: ImageSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Apply the changes from ``plan_changes`` to the tracked examples.

    Images are upserted; a label without an image never inserts a row. Unchanged stored images
    pass through without a shuffle.
    """
    retained = (
        join_sparse(tracked, changes, EXAMPLE_KEY, "left")
        .filter(F.col("new_change").isNull())
        .withColumn("label", F.coalesce("new_label", "label"))
        .withColumn("label_version", F.coalesce("new_label_version", "label_version"))
    )
    upserts = (
        images.join(changes, EXAMPLE_KEY)
        .filter(F.col("new_change").isNotNull())
        .withColumn("shape", F.lit([spec.height, spec.width]))
        .withColumnsRenamed(
            {
                "new_change": "image_change",
                "new_label": "label",
                "new_label_version": "label_version",
            }
        )
    )
    return retained.select(tracked.columns).unionByName(upserts)


def label_changes(examples: DataFrame, labels: DataFrame) -> DataFrame:
    """Return stored examples whose label differs from their latest label in the feed."""
    stored = deduplicate_examples(
        examples.select(*EXAMPLE_KEY, F.col("label").alias("old_label"))
    )
    return (
        stored.join(labels, EXAMPLE_KEY)
        .filter(~F.col("old_label").eqNullSafe(F.col("label")))
        .select(
            *EXAMPLE_KEY,
            "old_label",
            F.col("label").alias("new_label"),
            "label_version.*",
        )
    )


def apply_label_changes(examples: DataFrame, changes: DataFrame) -> DataFrame:
    """Set ``label`` to ``new_label`` for matching examples, leaving everything else unchanged."""
    joined = join_sparse(
        examples, changes.select(*EXAMPLE_KEY, "new_label"), EXAMPLE_KEY, "left"
    )
    return joined.withColumn("label", F.coalesce("new_label", "label")).select(
        examples.columns
    )


def find_unscored_images(
    predictions: DataFrame, image_feed: DataFrame, spec: ImageSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each example's latest feed image if it is newer than the last scored version.

    Selection uses keys and versions, before any image is shuffled. Duplicate messages are kept.
    """
    images = filter_valid_images(image_feed, spec).withColumn(
        "image_version", message_version()
    )
    latest = images.groupBy(EXAMPLE_KEY).agg(F.max("image_version").alias("offered"))
    scored = predictions.filter("image_version IS NOT NULL").select(
        *EXAMPLE_KEY, "image_version"
    )
    unscored = latest.join(scored, EXAMPLE_KEY, "left").filter(
        is_newer("offered", "image_version")
    )
    unscored_ids = materialize(unscored.select("offered.message_id"))
    return join_sparse(images, unscored_ids, ["message_id"], "inner")
