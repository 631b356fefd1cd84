"""Simple, unoptimized reference implementations, independent of the library code under test."""

import gzip
import math
import zlib

import numpy as np

from pixelloom.queries.shared_sql import USABLE
from tests.support.sql import run_sql


def load_usable_split(
    data_dir: str, split: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return positions, scaled images and labels of a split's usable rows, ordered by position."""
    rows = run_sql(
        data_dir, f"FROM {USABLE} WHERE split = '{split}' ORDER BY pos"
    ).to_pydict()
    return (
        np.array(rows["pos"]),
        np.array(rows["pixels"]) / 255,
        np.array(rows["label"]),
    )


def get_weights_and_biases(network) -> list[np.ndarray]:
    """Return the weights and bias of the hidden layer, followed by those of the output layer."""
    return [np.array(param, float) for layer in network.layers for param in layer[:2]]


def forward(params: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run a forward pass and return the hidden activations and class probabilities."""
    w1, b1, w2, b2 = params
    hidden = np.maximum(x @ w1.T + b1, 0)
    exp_logits = np.exp(hidden @ w2.T + b2)
    return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def compute_loss_and_accuracy(
    params: list[np.ndarray], x: np.ndarray, y: np.ndarray
) -> tuple:
    probabilities = forward(params, x)[1]
    loss = -np.log(probabilities[range(len(y)), y]).mean()
    return loss, (probabilities.argmax(axis=1) == y).mean()


def compute_gradients(
    params: list[np.ndarray], x: np.ndarray, y: np.ndarray
) -> list[np.ndarray]:
    hidden, probabilities = forward(params, x)
    d_logits = (probabilities - np.eye(probabilities.shape[1])[y]) / len(y)
    d_hidden = (d_logits @ params[2]) * (hidden > 0)
    return [
        d_hidden.T @ x,
        d_hidden.sum(axis=0),
        d_logits.T @ hidden,
        d_logits.sum(axis=0),
    ]


def run_adam(params: list[np.ndarray], batches, learning_rate: float = 0.001):
    """Yield the parameters after each batch, using the update rule from the Adam paper."""
    first_moments, second_moments = [0] * 4, [0] * 4
    for t, (x, y) in enumerate(batches, start=1):
        gradients = compute_gradients(params, x, y)
        first_moments = [0.9 * m + 0.1 * g for m, g in zip(first_moments, gradients)]
        second_moments = [
            0.999 * v + 0.001 * g * g for v, g in zip(second_moments, gradients)
        ]
        params = [
            p
            - learning_rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
            for p, m, v in zip(params, first_moments, second_moments)
        ]
        yield params


def _parse_shard_file(file: dict) -> dict:
    data, header_size = file["content"], 16 if file["kind"] == "images" else 8
    if file["file_name"].endswith(".gz"):
        try:
            data = gzip.decompress(data) if data else None
        except (OSError, EOFError, zlib.error):
            data = None
    if data is None:
        return file | {"fault": "unreadable", "n_bytes": None, "count": None}
    magic, count, *shape = (
        int.from_bytes(data[i : i + 4]) for i in range(0, header_size, 4)
    )
    if len(data) < header_size or magic != (2051 if shape else 2049):
        return file | {"fault": "bad_header", "n_bytes": len(data), "count": None}
    error = (
        None if len(data) == header_size + count * math.prod(shape) else "bad_length"
    )
    parsed = {
        "n_bytes": len(data),
        "count": count,
        "shape": shape,
        "body": data[header_size:],
    }
    return file | parsed | {"fault": error}


def validate_shard_files(data_dir: str) -> list[dict]:
    """Return each shard file with its status and paired file, ordered by split and shard."""
    rows = run_sql(data_dir, "FROM shard_files ORDER BY split, shard").to_pylist()
    files = {
        (row["split"], row["shard"], row["kind"]): _parse_shard_file(row)
        for row in rows
    }
    for (split, shard, kind), file in files.items():
        paired_file = files.get(
            (split, shard, "labels" if kind == "images" else "images")
        )
        if file["fault"]:
            file["status"] = file["fault"]
        elif paired_file is None or paired_file["fault"]:
            file["status"] = "unpaired"
        else:
            file["status"] = (
                "ok" if file["count"] == paired_file["count"] else "count_mismatch"
            )
        file["partner"] = paired_file
    return list(files.values())


def load_valid_images(data_dir: str) -> list[dict]:
    """Return the expected ingestion record for each image in the valid shards."""
    images, next_pos = [], {"train": 0, "test": 0}
    for file in validate_shard_files(data_dir):
        if file["status"] != "ok" or file["kind"] != "images":
            continue
        height, width = file["shape"]
        for index, label in enumerate(file["partner"]["body"]):
            pixels = file["body"][index * height * width : (index + 1) * height * width]
            images.append(
                {
                    "split": file["split"],
                    "pos": next_pos[file["split"]] + index,
                    "shard": file["shard"],
                    "item_index": index,
                    "height": height,
                    "width": width,
                    "label": label,
                    "pixel_sum": sum(pixels),
                    "weighted_sum": sum(
                        i * value for i, value in enumerate(pixels, start=1)
                    ),
                    "ready_at": max(file["arrived_at"], file["partner"]["arrived_at"]),
                }
            )
        next_pos[file["split"]] += file["count"]
    return images


def assert_matches_expected_rows(result, expected: list[dict]) -> None:
    """Assert that the rows match in any order, comparing only the columns in ``result``."""
    actual = [tuple(row.values()) for row in result.toArrow().to_pylist()]
    assert sorted(actual) == sorted(
        tuple(row[name] for name in result.columns) for row in expected
    )
