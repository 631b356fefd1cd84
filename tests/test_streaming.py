"""Streaming jobs match the batch results regardless of micro-batch boundaries and restarts."""

from datetime import timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pixelloom.errors import StaleOutputError
from pixelloom.queries import streams, streams_sql
from pixelloom.schemas import IMAGE_FEED_SCHEMA, LABEL_FEED_SCHEMA, RUN_REQUESTS_SCHEMA
from pixelloom.sources.models import load_model
from pixelloom.sources.tables import small_table
from pixelloom.streaming import pairing
from pixelloom.streaming.ingest import ShardIngest
from pixelloom.streaming.job import StreamJob
from pixelloom.streaming.labels import LatestLabels, OverdueLabels
from pixelloom.streaming.learning import OnlineTraining
from pixelloom.streaming.messages import read_feed
from pixelloom.streaming.monitoring import DailyAccuracy, PredictionDistribution
from pixelloom.streaming.replay import Replay
from pixelloom.streaming.scoring import ImageScoring, RequestScoring
from tests.support import plain
from tests.support.faults import Stopped, inject_commit_failure
from tests.support.odd_data import START, hours, reshape_pixels, make_image
from tests.support.sql import (
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
)


def inject_write_and_commit_failures(monkeypatch) -> list[str]:
    """Fail the second batch twice: mid-write, then after writing but before the checkpoint commit.

    Jobs are restarted after each failure. Returns a list that collects the error messages.
    """
    inject_commit_failure(monkeypatch, lambda path, batch_id: batch_id > 0)
    catch_up = StreamJob.catch_up
    on_batch = StreamJob._on_batch
    failures = []

    def fail_before_checkpoint(job, batch_df, batch_id):
        on_batch(job, batch_df, batch_id)
        if len(failures) == 1:
            raise Stopped("before the checkpoint")

    def catch_up_with_restart(job, *args):
        try:
            catch_up(job, *args)
        except StreamingQueryException as error:
            assert "Stopped" in str(error)
            failures.append(str(error))
            catch_up_with_restart(job, *args)

    monkeypatch.setattr(StreamJob, "_on_batch", fail_before_checkpoint)
    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_restart)
    return failures


class ManualFeed:
    """A Parquet-backed streaming source that tests append messages to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        self.stream = read_feed(spark, folder, schema)

    def deliver(self, messages) -> None:
        if isinstance(messages, list):
            messages = small_table(self._spark, messages, self._schema)
        messages.coalesce(1).write.mode("append").parquet(self._folder)


@pytest.fixture
def images(spark, tmp_path) -> ManualFeed:
    return ManualFeed(spark, tmp_path / "images", IMAGE_FEED_SCHEMA)


@pytest.fixture
def labels(spark, tmp_path) -> ManualFeed:
    return ManualFeed(spark, tmp_path / "labels", LABEL_FEED_SCHEMA)


def image(pos: int, hour: float, delay_hours: float = 0) -> tuple:
    sent_at = START + hours(hour)
    return (
        pos,
        "train",
        pos,
        reshape_pixels(make_image(1, pos)),
        None,
        sent_at,
        sent_at + hours(delay_hours),
    )


def label(pos: int, hour: float) -> tuple:
    return pos, "train", pos, 1, START + hours(hour), START + hours(hour)


@pytest.mark.parametrize(
    "name", [name for name in SQL_STATEMENTS if name.startswith("stream_")]
)
def test_restarts_do_not_drop_or_duplicate_rows(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(streams, "Replay", partial(Replay, n_deliveries=4))
    failures = inject_write_and_commit_failures(monkeypatch)
    assert_matches_sql(spark, odd_dir, name)
    assert len(failures) == 2


def test_shard_ingest_accounts_for_every_file_across_restarts(
    odd, odd_dir, tmp_path, monkeypatch
):
    failures = inject_write_and_commit_failures(monkeypatch)
    replay = Replay(odd.spark, 4)
    job = ShardIngest(odd.spark, replay.shard_folder(odd.shard_files), tmp_path)
    replay.play(job)
    ingested_df = job.examples.read().select(
        "split", "shard", "item_index", "label", "ready_at"
    )
    plain.assert_matches_expected_rows(ingested_df, plain.load_valid_images(odd_dir))
    invalid_files = [
        file for file in plain.validate_shard_files(odd_dir) if file["status"] != "ok"
    ]
    for table, has_partner in ((job.quarantine, True), (job.waiting, False)):
        expected = [
            file for file in invalid_files if bool(file["partner"]) == has_partner
        ]
        plain.assert_matches_expected_rows(table.read().select("file_name"), expected)
    assert len(failures) == 2


def test_restart_does_not_train_on_a_batch_twice(spark, odd, tmp_path, monkeypatch):
    def train_online(output_dir) -> np.ndarray:
        replay = Replay(spark)
        feeds = map(
            replay.messages,
            (odd.image_feed, odd.label_feed),
            (IMAGE_FEED_SCHEMA, LABEL_FEED_SCHEMA),
        )
        replay.play(OnlineTraining(*feeds, odd.model("previous"), output_dir, "m"))
        return load_model(spark, output_dir, "m").parameters

    expected_weights = train_online(tmp_path / "unstopped")
    failures = inject_write_and_commit_failures(monkeypatch)
    assert np.array_equal(train_online(tmp_path / "stopped"), expected_weights)
    assert len(failures) == 2


def test_online_training_buffers_images_until_labels_arrive(
    odd, images, labels, tmp_path
):
    job = OnlineTraining(
        images.stream, labels.stream, odd.model("previous"), tmp_path / "out", "m"
    )
    images.deliver([image(1, 0), image(2, 0)])
    labels.deliver([label(3, 0)])
    job.catch_up()
    assert np.allclose(job.model().parameters, odd.model("previous").parameters)
    images.deliver([image(3, 500)])
    labels.deliver([label(1, 500)])
    job.catch_up()
    assert sorted(row.pos for row in job.learned.read().collect()) == [1, 3]
    assert [row.pos for row in job.waiting.read().collect()] == [2]
    assert sorted(row.pos for row in job.parked.read().collect()) == [1, 2]
    assert [row.n_train for row in job.log.progress().orderBy("number").collect()] == [
        0,
        2,
    ]


def test_out_of_order_and_duplicate_messages_do_not_change_results(
    odd, odd_dir, images, labels, tmp_path
):
    model = odd.model("current")
    labels_job = LatestLabels(labels.stream, tmp_path / "latest")
    accuracy_job = DailyAccuracy(
        images.stream, labels.stream, model, tmp_path / "daily"
    )
    scoring_job = ImageScoring(
        images.stream, model, odd.class_names, tmp_path / "scoring"
    )
    for predicate in ("arrived_at > TIMESTAMP '2025-03-11'", "true"):
        images.deliver(odd.image_feed.filter(predicate))
        labels.deliver(odd.label_feed.filter(predicate))
        for job in (labels_job, accuracy_job, scoring_job):
            job.catch_up()
    assert_same_rows(
        labels_job.labels.read(), run_sql(odd_dir, streams_sql.STREAM_LATEST_LABELS)
    )
    assert_same_rows(
        accuracy_job.days.read(), run_sql(odd_dir, streams_sql.STREAM_DAILY_ACCURACY)
    )
    assert_same_rows(
        scoring_job.predictions.read(),
        run_sql(odd_dir, streams_sql.STREAM_SCORE_IMAGES),
    )
    unscored_df = odd.image_feed.distinct().join(
        scoring_job.predictions.read(), "message_id", "left_anti"
    )
    assert sorted(scoring_job.quarantine.read().drop("status").collect()) == sorted(
        unscored_df.collect()
    )


def test_restart_reuses_cached_predictions_for_repeated_requests(spark, odd, tmp_path):
    request_feed = ManualFeed(spark, tmp_path / "requests", RUN_REQUESTS_SCHEMA)

    def create_job(networks) -> RequestScoring:
        inputs = request_feed.stream, odd.saved_examples, networks, odd.class_names
        return RequestScoring(*inputs, tmp_path / "out")

    for id_offset in (0, 10**6):
        request_feed.deliver(
            odd.run_requests.withColumn("run_id", F.col("run_id") + id_offset)
        )
        job = create_job(odd.image_models())
        job.catch_up()
    assert job.verdicts.last_number() == 0
    assert job.answers.read([0]).count() == job.answers.read([1]).count() > 0
    with pytest.raises(StaleOutputError):
        create_job(odd.models("deep"))


def test_alerts_wait_for_the_label_feed_and_are_not_retracted(images, labels, tmp_path):
    job = OverdueLabels(
        images.stream, labels.stream, tmp_path / "out", grace=hours(100)
    )

    def run_and_get_alerts() -> list[int]:
        job.catch_up()
        return sorted(row.pos for row in job.alerts.read().collect())

    images.deliver([image(1, 0), image(2, 0), image(3, 100)])
    assert run_and_get_alerts() == []
    labels.deliver([label(1, 24), label(9, 25)])
    assert run_and_get_alerts() == [2]
    job.flush()
    job.flush()
    labels.deliver([label(2, 26), label(8, 200)])
    assert run_and_get_alerts() == [2, 3]


def test_alerts_are_emitted_when_the_label_feed_stalls(images, labels, tmp_path):
    job = OverdueLabels(images.stream, labels.stream, tmp_path / "out")
    images.deliver([image(1, 0), image(2, 2), image(3, 49)])
    job.catch_up()
    assert [row.pos for row in job.alerts.read().collect()] == [1]


def count_state_rows(job: StreamJob) -> int:
    query = job.start()
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_pairing_state_expires_despite_extreme_clock_skew(images, labels, tmp_path):
    job = pairing.LabelPairing(images.stream, labels.stream, tmp_path / "out")
    state_sizes = []
    late = image(90, -49, 49)
    future = image(91, 30, -30)
    far_future = image(92, 20_000, -20_000)
    images.deliver([late, late, future, far_future])
    labels.deliver([label(91, 8)])
    for week in range(4):
        images.deliver([image(week, 168 * week)])
        labels.deliver([label(week, 168 * week + 1)])
        state_sizes.append(count_state_rows(job))
    assert state_sizes[2] == state_sizes[3]
    assert [job.held.has(week) for week in range(4)] == [True, False, True, True]
    labels.deliver([label(92, 20_001)])
    job.catch_up()
    assert sorted(row.pos for row in job.pairs.read().collect()) == [0, 1, 2, 3, 91, 92]
    assert job.set_aside.read().select("pos", "reason").collect() == [(90, "late")]


def test_handles_epoch_pre_epoch_and_far_future_timestamps(
    odd, images, labels, tmp_path
):
    unix_epoch_hour = -START.timestamp() / 3600
    pairing_job = pairing.LabelPairing(images.stream, labels.stream, tmp_path / "pairs")
    distribution_job = PredictionDistribution(
        images.stream, odd.model("current"), tmp_path / "mix"
    )
    for pos, hour in enumerate([unix_epoch_hour - 7, unix_epoch_hour]):
        images.deliver([image(pos, hour), image(10 + pos, 50_000, hour - 50_000)])
        labels.deliver([label(pos, hour)])
        pairing_job.catch_up()
        distribution_job.catch_up()
    assert pairing_job.pairs.read().count() == 2
    assert (
        sum(
            row.n_images
            for row in distribution_job.windows.read().select("n_images").collect()
        )
        == 16
    )


def test_deduplication_horizon_evicts_old_ids_from_state(odd, images, tmp_path):
    model, state_sizes = odd.model("current"), []
    job = ImageScoring(
        images.stream, model, odd.class_names, tmp_path / "out", timedelta(hours=1)
    )
    for day in range(3):
        images.deliver([image(day, 24 * day)] * 2)
        state_sizes.append(count_state_rows(job))
    assert state_sizes == [1, 2, 2]
    assert job.predictions.read().count() == 3


def test_hot_keys_are_salted_by_message_count(spark):
    messages_df = spark.range(90_000).selectExpr(
        "id AS message_id",
        "'test' AS split",
        "greatest(id, 29999) AS pos",
        "if(id > 0, 'image', 'label') AS feed",
    )
    salt_counts_df = (
        pairing.salt_hot_keys(messages_df)
        .groupBy("pos", "image_salt", "label_salt")
        .count()
    )
    assert salt_counts_df.filter("pos = 29999").count() == 3
    assert salt_counts_df.agg(F.max("count") < 11_000, F.sum("count")).first() == (
        True,
        90_002,
    )


def test_aggressive_salting_does_not_change_pairs(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(pairing, "MAX_PART_MESSAGES", 1)
    assert_matches_sql(spark, odd_dir, "stream_attach_labels")


def test_backlog_is_processed_in_bounded_batches(spark, odd_dir, tmp_path):
    backlog = read_feed(
        spark, f"{odd_dir}/label_feed.parquet", LABEL_FEED_SCHEMA, batch_bytes=1
    )
    job = LatestLabels(backlog, tmp_path)
    job.catch_up()
    assert job.labels.next_number() == 3
    assert_same_rows(
        job.labels.read(), run_sql(odd_dir, streams_sql.STREAM_LATEST_LABELS)
    )


def test_job_uses_the_callers_session_without_changing_its_config(spark, tmp_path):
    (tmp_path / "in").mkdir()
    original_conf = spark.conf.getAll
    query = ShardIngest(spark, tmp_path / "in", tmp_path / "out").start("1 second", 5)
    try:
        assert [active.id for active in spark.streams.active] == [query.id]
        assert spark.conf.getAll == original_conf
    finally:
        query.stop()
