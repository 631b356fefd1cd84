"""Tests for batch job outputs and behavior on failure, interruption and rerun."""

from collections import Counter
from dataclasses import replace

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelloom.errors import (
    ImageNumberError,
    InvalidModelError,
    JobFailedError,
    MissingInputError,
    NoTrainingDataError,
    StaleOutputError,
)
from pixelloom.operators import requests
from pixelloom.operators.metrics import summarize_predictions
from pixelloom.plans import (
    experiments,
    maintenance,
    prediction,
    preparation,
    training,
    workflow,
)
from pixelloom.plans.backfill import Backfill
from pixelloom.queries import loading_sql, prediction_sql, shared_sql
from pixelloom.schemas import EXAMPLE_KEY, EXAMPLES_SCHEMA
from pixelloom.sources.examples import read_examples
from pixelloom.sources.models import load_model, model_version, save_model
from pixelloom.sources.reports import read_report
from pixelloom.sources.tables import SnapshotTable, read_table
from pixelloom.training import blocks
from pixelloom.training.epochs import TrainingSettings
from tests.support import plain
from tests.support.faults import Stopped, list_completed_commits, inject_commit_failure
from tests.support.odd_data import LARGE_POS
from tests.support.sql import assert_same_rows, run_sql

FAST_TRAINING_SETTINGS = TrainingSettings(hidden_units=(8,), epochs=1)


def collect_sorted(examples) -> list:
    return examples.orderBy(EXAMPLE_KEY).collect()


def test_validation_splits_examples_without_data_loss(odd, tmp_path):
    clean_df, quarantine_df = preparation.validate_examples(odd.examples, tmp_path)
    assert {row.status for row in clean_df.collect()} == {"ok"}
    assert len({row.status for row in quarantine_df.collect()} - {"ok"}) == 7
    combined_df = clean_df.union(quarantine_df).select(odd.examples.columns)
    assert collect_sorted(combined_df) == collect_sorted(odd.examples.distinct())


def test_save_test_data_overwrites_and_round_trips(
    spark, odd, odd_dir, sample, tmp_path
):
    for catalog in (sample, odd):
        preparation.save_test_data(catalog.examples, tmp_path)
    saved = read_examples(spark, tmp_path).orderBy("pos").collect()
    assert np.array_equal(
        [row.features for row in saved], plain.load_usable_split(odd_dir, "test")[1]
    )


def test_workflow_trains_only_when_needed(spark, odd, tmp_path):
    def run(image_number, settings=FAST_TRAINING_SETTINGS, **kwargs):
        inputs = odd.examples, odd.class_names, tmp_path, "m"
        return workflow.train_and_report(*inputs, image_number, settings, **kwargs)

    with pytest.raises(ImageNumberError, match="not an integer"):
        run("last")
    assert list_completed_commits(tmp_path) == []
    with pytest.raises(ImageNumberError, match="out of range"):
        run(10_000)
    run(0)
    result = run("-1")
    assert model_version(spark, tmp_path, "m") == 0
    assert result.report.first().pos == LARGE_POS
    assert read_report(spark, tmp_path).collect() == [(result.report.first().line,)]
    run(0, retrain=True)
    run(0, replace(FAST_TRAINING_SETTINGS, seed=1))
    assert model_version(spark, tmp_path, "m") == 2


def test_changed_examples_overwrite_all_published_outputs(spark, odd, tmp_path):
    def run(examples):
        return workflow.train_and_report(
            examples, odd.class_names, tmp_path, "m", 0, FAST_TRAINING_SETTINGS
        )

    (tmp_path / "notes.txt").write_text("unrelated")
    run(odd.examples)
    with pytest.raises(MissingInputError, match="test split"):
        run(odd.examples.where("split = 'train'"))
    result = run(odd.examples.withColumn("label", F.lit(3)))
    assert model_version(spark, tmp_path, "m") == 1
    [test_data, curve] = (
        duckdb.read_parquet(f"{tmp_path}/{name}/**/*.parquet").df()
        for name in ("test_data", "models/m/learning_curve")
    )
    assert test_data.label.tolist() == [3] * result.summary.n_test
    assert curve[["epoch", "n_train"]].to_numpy().tolist() == [
        [1, result.summary.n_train]
    ]
    texts = (file.read_text("utf-8") for file in (tmp_path / "result").rglob("*.txt"))
    assert "".join(texts) == f"{result.line}\n"
    assert (tmp_path / "notes.txt").read_text() == "unrelated"


def test_failed_training_preserves_previous_run(spark, odd, tmp_path):
    summary, predictions = training.train_job(
        odd.examples, tmp_path, "m", FAST_TRAINING_SETTINGS
    )
    quarantine_df = read_table(
        spark, tmp_path / "quarantined_examples", "status STRING"
    )
    assert (
        summary.n_train + summary.n_test + quarantine_df.count()
        == odd.examples.distinct().count()
    )
    with pytest.raises(NoTrainingDataError):
        training.train_job(
            odd.examples.where("pos < 20"), tmp_path, "m", FAST_TRAINING_SETTINGS
        )
    assert training.read_summary(spark, tmp_path, "m") == summary
    report = prediction.predict_job(spark, tmp_path, "m", None, odd.class_names)
    assert_same_rows(
        report["pos", "confidence"], predictions["pos", "confidence"].toArrow()
    )
    save_model(spark, odd.model("linear"), tmp_path, "m")
    assert training.read_summary(spark, tmp_path, "m") is None


def test_prediction_error_identifies_missing_input(spark, odd, tmp_path):
    with pytest.raises(MissingInputError, match="no model named 'm'"):
        prediction.predict_job(spark, tmp_path, "m", 0, odd.class_names)
    save_model(spark, odd.model("linear"), tmp_path, "m")
    with pytest.raises(MissingInputError, match="no saved test data"):
        prediction.predict_job(spark, tmp_path, "m", 0, odd.class_names)
    with pytest.raises(MissingInputError, match="no saved test data under nowhere"):
        prediction.predict_from_catalog(odd, "nowhere", "current", 0, tmp_path)


def test_partially_written_epoch_is_retried(spark, odd, tmp_path, monkeypatch):
    settings = replace(FAST_TRAINING_SETTINGS, epochs=3)
    training.resume_training(odd.examples, tmp_path, "whole", settings)
    inject_commit_failure(monkeypatch, lambda path, number: number == 3)
    with pytest.raises(Stopped):
        training.resume_training(odd.examples, tmp_path, "m", settings)
    with pytest.raises(InvalidModelError, match="other settings"):
        training.resume_training(odd.examples, tmp_path, "m", replace(settings, seed=1))
    epochs = training.resume_training(odd.examples, tmp_path, "m", settings)
    assert sorted(epochs["epoch", "attempt"].collect()) == [(1, 1), (2, 1), (3, 2)]
    resumed, uninterrupted = (
        load_model(spark, tmp_path, name).parameters for name in ("m", "whole")
    )
    assert np.array_equal(resumed, uninterrupted)


def test_resume_uses_all_stored_examples_without_rereading_source(
    spark, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 150)
    settings = replace(FAST_TRAINING_SETTINGS, epochs=2)
    initial_df = sample.examples.where("pos % 5 > 0")
    assert (
        blocks.Layout.plan(950, 784) == (2, 4) and blocks.Layout.plan(4100, 784)[0] == 4
    )
    training.resume_training(initial_df, tmp_path, "whole", settings)
    training.resume_training(initial_df, tmp_path, "m", settings, stop_after=1)
    expanded_df = sample.examples.withColumn(
        "pos", F.explode(F.expr("sequence(9 * pos, 9 * pos + 8)"))
    )
    unreadable_df = expanded_df.where(
        F.raise_error("the table was read again").isNull()
    )
    training.resume_training(unreadable_df, tmp_path, "m", settings)
    resumed, uninterrupted = (
        load_model(spark, tmp_path, name).parameters for name in ("m", "whole")
    )
    assert np.array_equal(resumed, uninterrupted)

    next((tmp_path / "models" / "m" / "blocks").rglob("*.parquet")).unlink()
    with pytest.raises(JobFailedError, match="epoch 3 saw"):
        training.resume_training(initial_df, tmp_path, "m", replace(settings, epochs=3))


@pytest.mark.parametrize("search", ["plateau", "tuning"])
def test_saved_model_has_lowest_holdout_loss(
    spark, sample, sample_dir, tmp_path, search
):
    if search == "plateau":
        settings = TrainingSettings(hidden_units=(16,), epochs=30, learning_rate=0.03)
        results = experiments.train_until_plateau(
            sample.examples, tmp_path, "m", settings
        )
    else:
        trials = [
            replace(FAST_TRAINING_SETTINGS, learning_rate=rate)
            for rate in (1e-5, 1e-2, 1e-4)
        ]
        results = experiments.tune_hyperparameters(
            sample.examples, tmp_path, "m", trials
        )
    positions, x, y = plain.load_usable_split(sample_dir, "train")
    parameters = plain.get_weights_and_biases(load_model(spark, tmp_path, "m"))
    holdout_mask = positions % 5 == 0
    losses = [row.holdout_loss for row in sorted(results.collect())]
    assert min(losses) < losses[-1]
    saved_loss, _ = plain.compute_loss_and_accuracy(
        parameters, x[holdout_mask], y[holdout_mask]
    )
    assert saved_loss == pytest.approx(min(losses))


def test_report_lines_are_partitioned_by_data_path(odd, tmp_path):
    for name in ("deep", "collapsed"):
        inputs = odd.saved_examples, odd.model(name), odd.class_names
        report = prediction.predict_all_saved(*inputs, tmp_path).toPandas()
    written_lines = [
        sorted(
            "".join(
                file.read_text("utf-8") for file in folder.glob("*.txt")
            ).splitlines()
        )
        for folder in list_completed_commits(tmp_path)[-1].glob("report=*")
    ]
    assert sorted(written_lines) == sorted(
        sorted(rows.line) for _, rows in report.groupby("data_path")
    )
    assert max(Counter(report.line).values()) > 1


def test_report_line_count_mismatch_fails_job(odd, tmp_path, monkeypatch):
    original_write = prediction.write_folder_reports
    monkeypatch.setattr(
        prediction,
        "write_folder_reports",
        lambda df, path: original_write(df.where("pos <> 9"), path),
    )
    inputs = odd.saved_examples, odd.model("deep"), odd.class_names
    with pytest.raises(JobFailedError, match="off by -1 lines"):
        prediction.predict_all_saved(*inputs, tmp_path)


def test_predict_requests_rerun_does_not_duplicate_results(spark, odd, tmp_path):
    inputs = odd.run_requests, odd.saved_examples, odd.image_models(), odd.class_names
    for _ in range(2):
        prediction.predict_requests(*inputs, tmp_path)
    results = spark.read.parquet(str(tmp_path / "results"))
    assert results.count() == odd.run_requests.distinct().count()
    assert results.select("status").distinct().count() == 5


def test_each_requested_image_model_pair_is_scored_once(odd, odd_dir, monkeypatch):
    score_with_named = requests.score_with_named
    scored_keys = []

    def score_spy(df, *args):
        scored_keys.extend(df.select("data_path", "pos", "model_file").collect())
        return score_with_named(df, *args)

    monkeypatch.setattr(requests, "score_with_named", score_spy)
    runs = requests.deduplicate_runs(odd.run_requests)
    requests.score_requests(runs, odd.saved_examples, odd.image_models())
    valid_runs_sql = f"{shared_sql.RESOLVED_RUNS} WHERE status = 'ok'"
    requested_keys = run_sql(
        odd_dir, f"SELECT DISTINCT data_path, pos, model_file FROM {valid_runs_sql}"
    )
    assert sorted(scored_keys) == sorted(zip(*requested_keys.to_pydict().values()))


def test_interrupted_backfill_resumes_without_duplicates_or_data_loss(
    odd, odd_dir, tmp_path, monkeypatch
):
    def make_backfill(networks):
        return Backfill(odd.saved_examples, networks, tmp_path, files_per_part=2)

    networks = odd.image_models()
    inject_commit_failure(monkeypatch, lambda path, number: number == 2)
    with pytest.raises(Stopped):
        make_backfill(networks).run()
    with pytest.raises(InvalidModelError, match="was started with"):
        make_backfill(odd.models("deep")).run()
    assert make_backfill(networks).run(max_parts=1) == 1
    assert make_backfill(networks).run() == 0
    assert len(list_completed_commits(tmp_path / "predictions")) == 4
    predictions = odd.spark.read.parquet(str(tmp_path / "predictions"))
    summary = summarize_predictions(predictions, "model_file", "data_path")
    assert_same_rows(summary, run_sql(odd_dir, prediction_sql.BACKFILL_PREDICTIONS))


def test_upsert_is_atomic_and_idempotent(odd, tmp_path, monkeypatch):
    inputs = odd.examples, odd.image_feed, odd.label_feed, tmp_path
    inject_commit_failure(monkeypatch, lambda path, number: number == 1)
    with pytest.raises(Stopped):
        maintenance.upsert_examples(*inputs)
    stored_df = read_table(odd.spark, tmp_path / "examples", EXAMPLES_SCHEMA)
    assert collect_sorted(stored_df) == collect_sorted(odd.examples.distinct())
    merged = collect_sorted(maintenance.upsert_examples(*inputs))
    assert collect_sorted(maintenance.upsert_examples(*inputs)) == merged
    assert (
        SnapshotTable(odd.spark, tmp_path / "examples", EXAMPLES_SCHEMA).last_number()
        == 1
    )
    bad_labels = read_table(
        odd.spark, tmp_path / "bad_labels", "status STRING"
    ).collect()
    assert sorted(row.status for row in bad_labels) == [
        "bad_label",
        "bad_label",
        "no_label",
    ]


def test_late_message_does_not_overwrite_newer_record(odd, tmp_path):
    feeds = odd.image_feed, odd.label_feed
    merged = collect_sorted(maintenance.upsert_examples(odd.examples, *feeds, tmp_path))
    stale_feeds = [feed.where("sent_at < TIMESTAMP '2025-03-10'") for feed in feeds]
    assert (
        collect_sorted(
            maintenance.upsert_examples(odd.examples, *stale_feeds, tmp_path)
        )
        == merged
    )
    maintenance.upsert_examples(odd.examples, *stale_feeds, tmp_path / "stepwise")
    incremental_df = maintenance.upsert_examples(
        odd.examples, *feeds, tmp_path / "stepwise"
    )
    assert collect_sorted(incremental_df) == merged


def test_corrections_update_only_labels_and_are_idempotent(
    odd, odd_dir, tmp_path, monkeypatch
):
    inputs = odd.examples, odd.label_feed, odd.class_names, tmp_path
    inject_commit_failure(monkeypatch, lambda path, number: path.endswith("examples"))
    with pytest.raises(Stopped):
        maintenance.apply_label_corrections(*inputs)
    maintenance.apply_label_corrections(*inputs)
    change_log = maintenance.apply_label_corrections(*inputs)
    assert_same_rows(change_log, run_sql(odd_dir, loading_sql.APPLY_LABEL_CORRECTIONS))
    assert len(list_completed_commits(tmp_path)) == 2
    new_labels = {row[:2]: row.new_label for row in change_log.collect()}
    expected = [
        row.asDict() | {"label": new_labels.get(row[:2], row.label)}
        for row in collect_sorted(odd.examples.distinct())
    ]
    corrected_df = read_table(odd.spark, tmp_path / "examples", EXAMPLES_SCHEMA)
    assert (
        new_labels
        and [row.asDict() for row in collect_sorted(corrected_df)] == expected
    )


def test_refresh_scores_only_new_image_versions(odd, tmp_path):
    initial_feed = odd.image_feed.where("sent_at < TIMESTAMP '2025-03-10'")
    model = odd.model("current")
    initial_df = maintenance.refresh_predictions(
        odd.examples, initial_feed, model, tmp_path
    )
    with pytest.raises(StaleOutputError):
        maintenance.refresh_predictions(
            odd.examples, odd.image_feed, odd.model("deep"), tmp_path
        )
    refreshed_df = maintenance.refresh_predictions(
        odd.examples, odd.image_feed, model, tmp_path
    )
    commits = list_completed_commits(tmp_path)
    maintenance.refresh_predictions(odd.examples, odd.image_feed, model, tmp_path)
    assert list_completed_commits(tmp_path) == commits
    existing_rows = {
        (row.split, row.pos, row.image_version): row for row in initial_df.collect()
    }
    new_rows = set(refreshed_df.collect()) - set(existing_rows.values())
    assert new_rows and new_rows == set(
        odd.spark.read.parquet(str(commits[-1])).collect()
    )
    assert not any(
        (row.split, row.pos, row.image_version) in existing_rows for row in new_rows
    )
