"""Tests for shard file validation and ingestion against a reference decoder."""

import gzip

import numpy as np
import pytest

from pixelloom.errors import MissingInputError
from pixelloom.operators import shards
from pixelloom.plans import ingest
from pixelloom.queries import loading, streams
from pixelloom.sources.tables import read_table
from pixelloom.streaming.ingest import ShardIngest
from tests.support import plain
from tests.support.odd_data import encode_idx_images, encode_idx_labels


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def deliver(folder, files: dict[str, bytes]):
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return folder


@pytest.fixture
def inflations(spark, monkeypatch):
    """Return an accumulator that counts how often tasks start decompressing gzip data."""
    counter = spark.sparkContext.accumulator(0)
    original_unpack = shards._unpack

    def unpack_spy(content, compressed, kind=None):
        counter.add(int(bool(content) and compressed))
        return original_unpack(content, compressed, kind)

    monkeypatch.setattr(shards, "_unpack", unpack_spy)
    return counter


def test_validation_assigns_status_to_every_file(spark, data_dir):
    expected = [
        file | {"declared_count": file["count"]}
        for file in plain.validate_shard_files(data_dir)
    ]
    plain.assert_matches_expected_rows(
        loading.validate_shard_files(spark, data_dir), expected
    )


def test_valid_shards_are_ingested_as_numbered_examples(spark, data_dir):
    plain.assert_matches_expected_rows(
        loading.ingest_images(spark, data_dir), plain.load_valid_images(data_dir)
    )


def test_streaming_ingest_matches_reference_decoder(spark, data_dir):
    result = streams.stream_ingest_shards(spark, data_dir)
    plain.assert_matches_expected_rows(result, plain.load_valid_images(data_dir))


def test_labels_stay_aligned_when_images_use_smaller_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shards, "PIECE_ITEMS", 8)
    monkeypatch.setattr(shards, "PIECE_BYTES", 15)
    pixels = np.random.default_rng(0).integers(0, 256, (21, 6)).tolist()
    files = {
        "test-1-images.idx": encode_idx_images(pixels, 2, 3),
        "test-1-labels.idx": encode_idx_labels(list(range(21))),
    }
    examples = ingest.ingest_images(
        spark, deliver(tmp_path / "in", files), tmp_path / "out"
    )
    rows = sorted(examples.select("pos", "label", "shape", "pixels").collect())
    assert rows == [(i, i, [2, 3], image) for i, image in enumerate(pixels)]


def test_invalid_files_are_quarantined_and_rerun_overwrites_table(spark, tmp_path):
    images = encode_idx_images([[128, 255]], 1, 2)
    labels = encode_idx_labels([7])
    output_dir = tmp_path / "out"
    first_batch = {"train-1-images.idx": images, "train-1-labels.idx": labels}
    ingest.ingest_images(spark, deliver(tmp_path / "first", first_batch), output_dir)
    invalid_files = {
        "notes.txt": ("bad_name", b"made up for the test"),
        "test-1-images.idx": ("unreadable", b""),
        "test-2-images.idx": ("bad_length", images[:-1]),
        "test-2-labels.idx": ("unpaired", labels),
        "test-3-images.idx": ("duplicate", images),
        "test-03-images.idx": ("duplicate", images),
        "test-3-labels.idx": ("duplicate", labels),
    }
    second_batch = {name: content for name, (_, content) in invalid_files.items()}
    second_batch |= {"test-4-images.idx": images, "test-4-labels.idx": labels}
    ingest.ingest_images(spark, deliver(tmp_path / "second", second_batch), output_dir)

    stored_df = read_table(
        spark, output_dir / "examples", "split STRING, pixels ARRAY<SMALLINT>"
    )
    assert stored_df.collect() == [("test", [128, 255])]
    quarantine_df = read_table(
        spark, output_dir / "quarantined_files", "file_name STRING, reason STRING"
    )
    assert dict(quarantine_df.collect()) == {
        name: reason for name, (reason, _) in invalid_files.items()
    }


def test_each_gzip_file_is_decompressed_once(spark, tmp_path, inflations):
    files = {
        "test-1-images.idx.gz": gzip.compress(encode_idx_images([[1, 2]], 1, 2)),
        "test-1-labels.idx.gz": gzip.compress(encode_idx_labels([7])),
    }
    examples = ingest.ingest_images(
        spark, deliver(tmp_path / "in", files), tmp_path / "out"
    )
    assert examples.select("pixels", "label").collect() == [([1, 2], 7)]
    assert inflations.value == 2


def test_image_file_is_not_decompressed_again_when_labels_arrive_late(
    spark, tmp_path, inflations
):
    images = gzip.compress(encode_idx_images([[1, 2]], 1, 2))
    input_dir = deliver(tmp_path / "in", {"test-1-images.idx.gz": images})
    job = ShardIngest(spark, input_dir, tmp_path / "out")
    job.catch_up()
    (input_dir / "test-1-labels.idx").write_bytes(encode_idx_labels([7]))
    job.catch_up()
    assert job.examples.read().select("pixels", "label").collect() == [([1, 2], 7)]
    assert inflations.value == 1


def test_corruption_detected_after_last_chunk_rejects_entire_shard(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shards, "PIECE_ITEMS", 2)
    valid_gzip = gzip.compress(encode_idx_images([[9]] * 5, 1, 1))
    labels = encode_idx_labels([0, 1, 2, 3, 4])
    # Simulate corruption by zeroing the checksum in the gzip trailer.
    corrupt_gzip = valid_gzip[:-8] + bytes(4) + valid_gzip[-4:]
    files = {"test-1-images.idx.gz": corrupt_gzip, "test-1-labels.idx": labels}
    files |= {"test-2-images.idx.gz": valid_gzip, "test-2-labels.idx": labels}
    examples = ingest.ingest_images(
        spark, deliver(tmp_path / "in", files), tmp_path / "out"
    )
    assert sorted(examples.select("pos", "shard").collect()) == [
        (pos, 2) for pos in range(5)
    ]


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no folder"):
        ingest.ingest_images(spark, tmp_path / "absent", tmp_path / "out")
