"""End-to-end CLI tests, from ingesting raw files to printing a prediction."""

import re

import pytest

from pixelloom.cli import main
from tests.support.faults import list_completed_commits
from tests.support.odd_data import encode_idx_images, encode_idx_labels

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    """Return a function that runs a CLI command, asserts that it succeeds and returns stdout."""

    def run_command(command: str, **options) -> str:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert main([*command.split(), *flags]) == 0
        return capsys.readouterr().out

    return run_command


def test_end_to_end_with_custom_image_size(run, tmp_path):
    shards = tmp_path / "shards"
    data_path = tmp_path / "run"
    shards.mkdir()
    for split, labels in (("train", [0, 1, 2] * 40), ("t10k", [2, 0, 1])):
        images = [
            [255 * (index // 2 == label) for index in range(6)] for label in labels
        ]
        (shards / f"{split}-images-idx3-ubyte").write_bytes(
            encode_idx_images(images, 3, 2)
        )
        (shards / f"{split}-labels-idx1-ubyte").write_bytes(encode_idx_labels(labels))
    opts = {"height": 3, "width": 2, "classes": 3, "epochs": 2, "batch_size": 4}

    assert "|train|  120|" in run("ingest", shards=shards, output=tmp_path / "data")
    examples = tmp_path / "data" / "examples"
    stdout = run("run", examples=examples, data_path=data_path, image_number=0, **opts)
    assert "Epoch 2: loss 0." in stdout and "Test accuracy: 1.0" in stdout
    assert re.search(
        r"\n Prediction: Pullover \| Confidence: \d+% \| Actual: Pullover\n", stdout
    )
    assert "Actual: Trouser" in run("predict", data_path=data_path, image_number=-1)
    assert "Test accuracy: 1.0" in run(
        "train", shards=shards, data_path=data_path, **opts
    )
    assert run("predict", data_path=data_path).count("Prediction") == 3
    assert "|    2|      1|    120|" in run(
        "resume", examples=examples, data_path=data_path, **opts
    )


@pytest.mark.parametrize(
    "words",
    [
        "explore",
        "validate",
        "answer",
        "merge",
        "correct",
        "refresh --model-file current",
        "backfill",
        "predict --data-path runs/main --model-file deep --image-number -1",
        "query confusion_matrix",
    ],
)
def test_batch_commands_write_and_print_results(run, odd_dir, tmp_path, words):
    assert run(words, data=odd_dir, output=tmp_path)
    assert list_completed_commits(tmp_path)


@pytest.mark.parametrize(
    "name",
    "ingest score answer labels pair overdue profile mix accuracy confusion learn".split(),
)
def test_streaming_commands_process_available_data_and_stop(
    run, odd_dir, tmp_path, name
):
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards" / "test-0-labels.idx").write_bytes(encode_idx_labels([1]))
    feeds = {"images": "image_feed", "labels": "label_feed", "requests": "run_requests"}
    inputs = {option: f"{odd_dir}/{table}.parquet" for option, table in feeds.items()}
    inputs |= {"shards": tmp_path / "shards", "data": odd_dir, "model_file": "current"}
    run(
        f"stream {name} --flush --horizon-hours=1",
        output=tmp_path / "out",
        state_partitions=2,
        **inputs,
    )
    assert list_completed_commits(tmp_path / "out")


def test_handled_error_prints_one_line_and_exits_nonzero(capsys, tmp_path):
    assert main(["predict", "--data-path", str(tmp_path)]) == 1
    assert capsys.readouterr().err.startswith(
        "pixelloom: there is no model named 'classifier'"
    )
    assert main(["ingest"]) == 1
    assert capsys.readouterr().err == "pixelloom: this needs --shards\n"


@pytest.mark.parametrize("option", ["--epochs=0", "--seed=-1"])
def test_invalid_settings_fail_fast(capsys, odd_dir, tmp_path, option):
    assert main(["train", "--data", odd_dir, "--data-path", str(tmp_path), option]) == 1
    assert "must" in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []
