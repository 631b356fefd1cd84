"""Tests for table storage, model persistence and scratch directories."""

from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pixelloom import cluster
from pixelloom.errors import InvalidModelError, MissingInputError
from pixelloom.network import Network
from pixelloom.sources import models, tables
from pixelloom.sources.folders import exists
from pixelloom.sources.tables import (
    AppendTable,
    SnapshotTable,
    UpsertTable,
    read_table,
    save_with_quarantine,
    save_table,
    small_table,
)
from tests.support.faults import Stopped, list_completed_commits, inject_commit_failure


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_interrupted_write_preserves_previous_snapshot(spark, tmp_path, monkeypatch):
    table = SnapshotTable(spark, tmp_path, "id BIGINT")
    with pytest.raises(MissingInputError):
        table.read()
    table.commit(spark.range(2))
    inject_commit_failure(monkeypatch, lambda path, number: True)
    with pytest.raises(Stopped):
        table.commit(spark.range(5))
    assert ids(table.read()) == ids(spark.read.parquet(str(tmp_path))) == [0, 1]
    table.commit(spark.range(7, 9))
    assert ids(read_table(spark, tmp_path, "id BIGINT")) == [7, 8]
    assert ids(spark.read.parquet(str(tmp_path))) == [7, 8]
    assert sorted(pq.read_table(tmp_path / "snapshot=current")["id"].to_pylist()) == [
        7,
        8,
    ]


def test_interrupted_directory_swap_loses_no_data(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise Stopped("between the two renames")

    save_table(spark.range(2), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(tables.Table, "_publish", fail_publish)
        save_table(spark.range(5), tmp_path)
    assert ids(read_table(spark, tmp_path, "id BIGINT")) == [0, 1]
    assert ids(save_table(spark.range(7, 9), tmp_path)) == [7, 8]
    assert SnapshotTable(spark, tmp_path, "id BIGINT").last_number() == 1


def test_cleanup_deletes_only_files_from_current_run(spark, tmp_path, monkeypatch):
    (tmp_path / "_notes.txt").write_text("somebody else's")
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_THIS_RUN", "earlier")
        save_table(spark.range(2), tmp_path)
    for start in (10, 20):
        save_table(spark.range(start, start + 1), tmp_path)
    archived, current = (
        ids(spark.read.parquet(str(path))) for path in list_completed_commits(tmp_path)
    )
    assert (archived, current, ids(spark.read.parquet(str(tmp_path)))) == (
        [0, 1],
        [20],
        [20],
    )
    assert (tmp_path / "_notes.txt").read_text() == "somebody else's"


def test_state_table_retains_only_commits_needed_for_batch_replay(spark, tmp_path):
    table = tables.StateTable(spark, tmp_path, "id BIGINT")
    for batch_id in range(4):
        table.commit(spark.range(batch_id, batch_id + 1))
    assert (ids(table.read()), ids(table.read_before(3))) == ([3], [2])
    assert len(list_completed_commits(tmp_path)) == 2


def test_reserved_partition_column_name_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="'snapshot' is taken"):
        save_table(spark.range(1).toDF("snapshot"), tmp_path)


def test_append_is_idempotent_per_commit_number(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id BIGINT")
    assert ids(table.read()) == []
    for commit_number, start in [(0, 0), (1, 10), (1, 20)]:
        table.commit(spark.range(start, start + 2), commit_number)
    assert ids(read_table(spark, tmp_path, "id BIGINT")) == [0, 1, 10, 11]


def test_upserts_keep_latest_row_per_key_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, "id BIGINT, v INT", ["id"])
    table.fold_every, expected = 3, {}
    for step in range(6):
        changes = {step: step, step // 2: None if step == 4 else step}
        table.commit(small_table(spark, changes.items(), "id BIGINT, v INT"))
        assert dict(table.read(before=step).collect()) == expected
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert ids(table.read(keys=spark.range(4, 9))) == [4, 5]
    assert (
        dict(read_table(spark, tmp_path, "id BIGINT, v INT", ["id"]).collect())
        == expected
    )
    with pytest.raises(ValueError, match="name its key"):
        read_table(spark, tmp_path, "id BIGINT, v INT")


def test_clean_and_quarantined_rows_can_be_read_separately(spark, tmp_path):
    clean_df, quarantine_df = save_with_quarantine(
        spark.range(4), tmp_path, F.nullif("id", F.lit(3)) > 0
    )
    assert (ids(clean_df), ids(quarantine_df)) == ([1, 2], [0, 3])
    [commit] = list_completed_commits(tmp_path)
    assert ids(spark.read.parquet(str(commit / "verdict=clean"))) == [1, 2]


@pytest.mark.parametrize("name", ["plain", "../up", "_hidden", "grün [1]*:"])
def test_model_round_trips_and_stays_within_models_directory(spark, tmp_path, name):
    for sizes in [(6, 2), (5, 4, 3, 2)]:
        network = Network.random(sizes, seed=1)
        models.save_model(spark, network, tmp_path, name)
        loaded = models.load_model(spark, tmp_path, name)
        assert loaded[:2] == network[:2]
        assert np.array_equal(loaded.parameters, network.parameters)
    assert {commit.parents[2] for commit in list_completed_commits(tmp_path)} == {
        tmp_path / "models"
    }


def test_missing_model_raises(spark, tmp_path, odd):
    with pytest.raises(MissingInputError, match="no model named 'absent'"):
        models.load_model(spark, tmp_path, "absent")
    with pytest.raises(MissingInputError, match="no model named 'Current'"):
        odd.model("Current")


@pytest.mark.parametrize(
    "lost",
    [
        "true",
        "layer = 1",
        "layer = 3",
        "layer = 2 AND unit = 0",
        "layer = 3 AND unit = 1",
    ],
)
def test_incomplete_model_is_rejected(spark, tmp_path, lost):
    models.save_model(spark, Network.random((5, 4, 3, 2), seed=1), tmp_path, "m")
    weights_path = tmp_path / "models" / "m" / "weights"
    save_table(
        read_table(spark, weights_path, models.SAVED_UNITS).filter(f"NOT ({lost})"),
        weights_path,
    )
    with pytest.raises(InvalidModelError, match="incomplete"):
        models.load_model(spark, tmp_path, "m")


def test_model_size_is_checked_before_loading(odd, monkeypatch):
    monkeypatch.setattr(models, "MAX_PARAMETERS", 1000)
    assert odd.model("vectors").sizes == (64, 8, 10)
    with pytest.raises(InvalidModelError, match="at most 1000"):
        dict(odd.image_models())


def test_scratch_directory_is_under_checkpoint_dir_and_cleaned_up(spark):
    with cluster.temporary_folder(spark, "trial") as scratch_dir:
        spark.range(1).write.parquet(scratch_dir)
        assert exists(spark, scratch_dir)
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(checkpoint_dir) and not exists(spark, scratch_dir)


def test_cluster_without_checkpoint_dir_is_rejected():
    session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda name, default: default),
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        cluster.new_scratch_path(session, "trial")
