"""Queries that replay the archived feeds through each streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelloom.cluster import new_scratch_path
from pixelloom.functions.matrices import pixel_checksum
from pixelloom.operators.scoring import score_before_and_after
from pixelloom.queries import SERVING_MODEL
from pixelloom.schemas import (
    IMAGE_FEED_SCHEMA,
    LABEL_FEED_SCHEMA,
    RUN_REQUESTS_SCHEMA,
    SCALED_FEATURES,
)
from pixelloom.sources.catalog import Catalog
from pixelloom.streaming.ingest import ShardIngest
from pixelloom.streaming.labels import LatestLabels, OverdueLabels
from pixelloom.streaming.learning import OnlineTraining
from pixelloom.streaming.monitoring import (
    ConfusionCounts,
    DailyAccuracy,
    DatasetProfile,
    PredictionDistribution,
)
from pixelloom.streaming.pairing import LabelPairing
from pixelloom.streaming.replay import Replay
from pixelloom.streaming.scoring import ImageScoring, RequestScoring


def _replay_image_and_label_feeds(
    replay: Replay, catalog: Catalog
) -> tuple[DataFrame, DataFrame]:
    return (
        replay.messages(catalog.image_feed, IMAGE_FEED_SCHEMA),
        replay.messages(catalog.label_feed, LABEL_FEED_SCHEMA),
    )


def stream_ingest_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the images of each valid shard once both of its files have arrived."""
    replay = Replay(spark, n_deliveries=3)
    input_dir = replay.shard_folder(Catalog(spark, data_dir).shard_files)
    job = ShardIngest(spark, input_dir, new_scratch_path(spark, "stream-ingest-shards"))
    replay.play(job)
    return job.examples.read().select(
        "split",
        "shard",
        "item_index",
        F.get("shape", 0).alias("height"),
        F.get("shape", 1).alias("width"),
        "label",
        pixel_checksum("pixels").alias("weighted_sum"),
        "ready_at",
    )


def stream_score_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid image message with the serving model as it arrives."""
    catalog = Catalog(spark, data_dir)
    replay = Replay(spark)
    job = ImageScoring(
        replay.messages(catalog.image_feed, IMAGE_FEED_SCHEMA),
        catalog.model(SERVING_MODEL),
        catalog.class_names,
        new_scratch_path(spark, "stream-score-images"),
    )
    replay.play(job)
    return job.predictions.read()


def stream_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score prediction requests as they are submitted."""
    catalog = Catalog(spark, data_dir)
    replay = Replay(spark)
    job = RequestScoring(
        replay.messages(catalog.run_requests, RUN_REQUESTS_SCHEMA),
        catalog.saved_examples,
        catalog.image_models(),
        catalog.class_names,
        new_scratch_path(spark, "stream-predict-requests"),
    )
    replay.play(job)
    return job.answers.read()


def stream_latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's latest label after processing all labels and corrections."""
    replay = Replay(spark)
    labels = replay.messages(Catalog(spark, data_dir).label_feed, LABEL_FEED_SCHEMA)
    job = LatestLabels(labels, new_scratch_path(spark, "stream-latest-labels"))
    replay.play(job)
    return job.labels.read()


def stream_attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each example's images and labels sent within a day of each other, ignoring late data."""
    catalog = Catalog(spark, data_dir)
    replay = Replay(spark)
    output_path = new_scratch_path(spark, "stream-attach-labels")
    job = LabelPairing(*_replay_image_and_label_feeds(replay, catalog), output_path)
    replay.play(job)
    return (
        job.pairs.read()
        .withColumn("weighted_sum", pixel_checksum("pixels"))
        .drop("pixels")
    )


def stream_overdue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each image that was still unlabeled a day after it arrived."""
    catalog = Catalog(spark, data_dir)
    replay = Replay(spark)
    job = OverdueLabels(
        replay.messages(catalog.image_feed.drop("image"), IMAGE_FEED_SCHEMA),
        replay.messages(catalog.label_feed, LABEL_FEED_SCHEMA),
        new_scratch_path(spark, "stream-overdue-labels"),
    )
    replay.play(job)
    job.flush()
    return job.alerts.read()


def stream_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate image counts and pixel value ranges per split and day."""
    replay = Replay(spark)
    images = replay.messages(Catalog(spark, data_dir).image_feed, IMAGE_FEED_SCHEMA)
    job = DatasetProfile(images, new_scratch_path(spark, "stream-dataset-profile"))
    replay.play(job)
    return job.profile.read()


def stream_prediction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track predictions and confidence in one-day sliding windows to show drift without labels."""
    catalog = Catalog(spark, data_dir)
    replay = Replay(spark)
    images = replay.messages(catalog.image_feed, IMAGE_FEED_SCHEMA)
    output_path = new_scratch_path(spark, "stream-prediction-mix")
    job = PredictionDistribution(images, catalog.model(SERVING_MODEL), output_path)
    replay.play(job)
    return job.windows.read()


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's daily accuracy on the image feed, including all late labels."""
    catalog = Catalog(spark, data_dir)
    replay = Replay(spark)
    output_path = new_scratch_path(spark, "stream-daily-accuracy")
    job = DailyAccuracy(
        *_replay_image_and_label_feeds(replay, catalog),
        catalog.model(SERVING_MODEL),
        output_path,
    )
    replay.play(job)
    return job.days.read_before()


def stream_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving model's confusion matrix on the image feed after all labels arrive."""
    catalog = Catalog(spark, data_dir)
    replay = Replay(spark)
    job = ConfusionCounts(
        *_replay_image_and_label_feeds(replay, catalog),
        catalog.model(SERVING_MODEL),
        catalog.class_names,
        new_scratch_path(spark, "stream-confusion-matrix"),
    )
    replay.play(job)
    return job.current()


def stream_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved image's loss before and after training model ``previous`` on the feeds."""
    catalog = Catalog(spark, data_dir)
    replay = Replay(spark)
    baseline = catalog.model("previous")
    output_path = new_scratch_path(spark, "stream-training")
    job = OnlineTraining(
        *_replay_image_and_label_feeds(replay, catalog), baseline, output_path, "online"
    )
    replay.play(job)
    scored = score_before_and_after(
        catalog.saved_examples, baseline, job.model(), SCALED_FEATURES
    )
    n_learned = (
        job.learned.read().agg(F.count_distinct("pos")).scalar().alias("n_learned")
    )
    return scored.select(
        "data_path", "pos", "label", "loss_before", "loss", "prediction", n_learned
    )
