"""Tests for Python worker memory usage and data collected to the driver during training."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pixelloom import cluster
from pixelloom.functions import matrices
from pixelloom.plans.experiments import cross_validate
from pixelloom.plans.training import train_job
from pixelloom.training import blocks
from pixelloom.training.epochs import TrainingSettings, init_learner, train_epoch

ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_gray_examples(spark, n_train: int, n_test: int = 0):
    return spark.range(0, n_train + n_test, 1, 1).selectExpr(
        f"if(id < {n_train}, 'train', 'test') AS split",
        "id AS pos",
        "array(28, 28) AS shape",
        "array_repeat(CAST(id % 256 AS SMALLINT), 784) AS pixels",
        "CAST(id % 10 AS INT) AS label",
    )


def test_large_partition_is_split_into_small_arrow_batches(
    spark, tmp_path, monkeypatch
):
    to_matrix = matrices.to_matrix
    unpack = blocks.Encoding.unpack_blocks

    def check_size(batch):
        if batch.nbytes > 6 << 20:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    for module in (matrices, blocks):
        monkeypatch.setattr(
            module, "to_matrix", lambda rows, width: to_matrix(check_size(rows), width)
        )
    monkeypatch.setattr(
        blocks.Encoding,
        "unpack_blocks",
        lambda self, batches: unpack(self, map(check_size, batches)),
    )
    settings = TrainingSettings(hidden_units=(), epochs=1, n_shards=16)
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        summary, _ = train_job(
            make_gray_examples(spark, 10_000, 1_500), tmp_path, "m", settings
        )
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert summary[:2] == (10_000, 1_500)


@pytest.mark.parametrize("own", [None, "1000000"])
def test_small_batches_respects_and_restores_session_config(spark, own):
    session = spark.newSession()
    if own:
        session.conf.set(ARROW_MAX_BATCH_BYTES_KEY, own)
    with pytest.raises(KeyError), cluster.small_batches(session):
        assert session.conf.get(ARROW_MAX_BATCH_BYTES_KEY) == (
            own or str(cluster.SMALL_BATCH_BYTES)
        )
        raise KeyError
    assert session.conf.get(ARROW_MAX_BATCH_BYTES_KEY, None) == own


def test_pack_block_sorts_by_key_with_single_copy():
    rng = np.random.default_rng(0)
    keys = rng.permutation(5000)
    images = rng.integers(0, 256, (5000, 784), np.uint8)
    inputs = [image.tobytes() for image in images[keys]]
    zeros = np.zeros_like(keys)
    table = pa.table(
        dict(shard=zeros, leg=zeros, key=keys, label=keys % 10, inputs=inputs)
    )
    table = pa.Table.from_batches(table.to_batches(700))
    tracemalloc.start()
    try:
        packed = blocks._pack_block(table)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    [block] = packed.to_pylist()
    assert block["keys"] == list(range(5000))
    assert block["labels"] == [key % 10 for key in range(5000)]
    assert block["inputs"] == images.tobytes()
    assert peak < 1.5 * images.nbytes


@pytest.fixture
def collected(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of each table subsequently collected with ``toArrow``."""
    sizes, dataframe_cls = [], type(spark.range(0))
    to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


def test_many_shards_collect_one_aggregate_with_identical_results(
    spark, collected, monkeypatch
):
    with blocks.training_images(make_gray_examples(spark, 200), n_shards=8) as data:
        initial_learner = init_learner(data, TrainingSettings())
        [trained], metrics = train_epoch(data, [initial_learner], 1)
        assert 0 < sum(collected) < 2.1 * initial_learner.state.nbytes
        monkeypatch.setattr(blocks, "MAX_COLLECTED_BYTES", 1 << 30)
        [expected], expected_metrics = train_epoch(data, [initial_learner], 1)
    assert np.array_equal(trained.state, expected.state)
    assert metrics == expected_metrics


@pytest.mark.parametrize("n_shards", [4, 32])
def test_cross_validation_collects_one_aggregate_per_fold(spark, collected, n_shards):
    settings = TrainingSettings(epochs=1, n_shards=n_shards)
    assert (
        cross_validate(make_gray_examples(spark, 300), settings=settings).count() == 300
    )
    float64_state_bytes = 3 * 101_770 * 8
    assert sum(collected) == pytest.approx(5 * float64_state_bytes, rel=0.01)
