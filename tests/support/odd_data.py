"""Edge-case test tables. All data, including the corrupt files, is synthetic."""

import gzip
import struct
from datetime import UTC, datetime, timedelta
from itertools import count, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# Two days before daylight saving time starts in New York.
START = datetime(2025, 3, 7, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
LARGE_POS = 2**62

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_KEY_COLUMNS = {"split": pa.string(), "pos": pa.int64()}
_TIMESTAMP_COLUMNS = {"sent_at": _TIMESTAMP_TYPE, "arrived_at": _TIMESTAMP_TYPE}
_TABLE_SCHEMAS = {
    "examples": _KEY_COLUMNS
    | {"shape": pa.list_(pa.int32()), "pixels": pa.list_(pa.int16())}
    | {"label": "int32", "source_id": "int64"},
    "shard_files": {
        "file_name": "string",
        "split": "string",
        "shard": "int64",
        "kind": "string",
    }
    | {"content": "binary", "arrived_at": _TIMESTAMP_TYPE},
    "image_feed": {
        "message_id": "int64",
        **_KEY_COLUMNS,
        "image": pa.list_(pa.list_(pa.int16())),
    }
    | {"source_id": "int64", **_TIMESTAMP_COLUMNS},
    "label_feed": {
        "message_id": "int64",
        **_KEY_COLUMNS,
        "label": "int32",
        **_TIMESTAMP_COLUMNS,
    },
    "saved_examples": {"data_path": "string", "pos": "int64"}
    | {"features": pa.list_(pa.float64()), "label": "int32"},
    "run_requests": {"run_id": "int64", "experiment": "string", "data_path": "string"}
    | {"model_file": "string", "image_number": "string", **_TIMESTAMP_COLUMNS},
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
    "class_names": {"label": "int32", "class_name": "string"},
    "model_weights": {"model_file": "string", "layer": "int32", "unit": "int32"}
    | {"activation": "string", "weights": pa.list_(pa.float64()), "bias": "float64"},
}


def hours(n: float) -> timedelta:
    return timedelta(hours=n)


def make_image(label: int, seed: int) -> list[int]:
    """Generate a flattened noise image with a bright band whose row encodes the label."""
    image = np.random.default_rng(seed).integers(0, 128, (28, 28))
    image[4 + 2 * label : 6 + 2 * label, 2:22] += 128
    return image.ravel().tolist()


def reshape_pixels(pixels: list, width: int = 28) -> list[list]:
    return [pixels[start : start + width] for start in range(0, len(pixels), width)]


def encode_idx_images(
    images: list[list[int]], height: int = 28, width: int = 28
) -> bytes:
    return struct.pack(">4I", 2051, len(images), height, width) + b"".join(
        map(bytes, images)
    )


def encode_idx_labels(labels: list[int]) -> bytes:
    return struct.pack(">2I", 2049, len(labels)) + bytes(labels)


def _make_examples() -> list[tuple]:
    valid = make_image(3, 0)
    edge_cases = [
        (None, valid, 1),
        ([], valid, 1),
        ([28, None], valid, 1),
        ([14, 56], valid, 1),
        ([28, 28, 1], valid, 1),
        ([-28, -28], valid, 1),
        ([2**31 - 1] * 4, valid, 1),
        ([0, 5], [], 1),
        ([28, 28], None, None),
        ([28, 28], [], 1),
        ([28, 28], valid[:-1], 1),
        ([28, 28], [None] * 784, 1),
        ([28, 28], [-1, None, *valid[2:]], 1),
        ([28, 28], [-1, *valid[1:]], 1),
        ([28, 28], [*valid[1:], 256], 77),
        ([28, 28], [-32768, 32767, *valid[2:]], 1),
        *(([28, 28], valid, label) for label in (None, -1, 10, 2**31 - 1, -(2**31))),
        ([28, 28], [0] * 784, 0),
        ([28, 28], [255] * 784, 1),
    ]
    rows = []
    # The train split lacks class 9 and the test split lacks class 0; positions have gaps.
    for split, size, first_label in (("train", 90, 0), ("test", 27, 1)):
        rows += [
            (split, pos, *edge_case, None) for pos, edge_case in enumerate(edge_cases)
        ]
        for i in range(size):
            label = first_label + i % 9
            image = make_image(label, 1000 * first_label + i)
            rows.append((split, 100 + 7 * i, [28, 28], image, label, i % 4 or None))
        rows.append((split, LARGE_POS, [28, 28], valid, 3, 1))
    return rows + rows[::10] + [rows[30]] * 100


def _make_image_feed() -> list[tuple]:
    valid = reshape_pixels(make_image(2, 1))
    images = [
        None,
        [],
        [[]],
        [None],
        [[1, 2, 3], [4, 5, 6]],
        [[-5, 300]],
        [[1, None], [3, 4]],
        [[1], None, [], [2, None, 3]],
        [valid[0] + valid[1][:1], valid[1][1:], *valid[2:]],
        [*valid, None],
        [None, *valid[1:]],
        [[None, *valid[0][1:]], *valid[1:]],
        [[256, *valid[0][1:]], *valid[1:]],
        reshape_pixels(make_image(2, 1), 56),
    ]
    events = [
        ("train", 100 + 7 * i, image, hours(i), hours(1))
        for i, image in enumerate(images)
    ]
    for i in range(40):
        image = reshape_pixels(make_image(i % 10, 2000 + i))
        events.append(
            (("train", "test")[i % 5 == 0], 100 + i, image, hours(5 * i), hours(i % 3))
        )
    events += [
        ("train", 101, valid, hours(5), hours(30)),
        ("train", 102, valid, hours(190), hours(1)),
        ("train", 103, valid, hours(-30), hours(230)),
        ("train", 8, valid, hours(48) - MICROSECOND, hours(48)),
        ("train", 9, valid, hours(48), hours(48) + MICROSECOND),
        ("train", 10, valid, hours(150), hours(-140)),
        ("test", LARGE_POS + 1, valid, hours(42), hours(0)),
    ]
    return _messages(
        [(*row[:3], i % 3 or None, *row[3:]) for i, row in enumerate(events)]
    )


def _make_label_feed() -> list[tuple]:
    events = [
        (
            ("train", "test")[i % 5 == 0],
            100 + i,
            i % 10,
            hours(5 * i + i % 7 * 6),
            hours(i % 4),
        )
        for i in range(34)
    ]
    events += [("train", 136, label, hours(180), hours(0)) for label in (None, -1, 10)]
    events += [("train", 107, label, hours(35), hours(label)) for label in (4, 2, 4)]
    offsets = (hours(24), hours(24) + MICROSECOND, hours(-24), hours(-24) - MICROSECOND)
    events += [
        ("test", LARGE_POS + 1, 5, hours(42) + offset, hours(48)) for offset in offsets
    ]
    events += [
        ("train", 137, 7, hours(0), hours(0)),
        ("train", 138, 8, hours(216), hours(0)),
        ("train", 139, 9, hours(219), MICROSECOND),
        ("train", 101, 6, hours(-20), hours(220)),
        ("train", 104, 0, hours(210), hours(0)),
        ("train", 10, 2, hours(160), hours(-150)),
        ("train", 10, 3, hours(170), hours(40)),
        ("train", 16, 3, hours(1), hours(0)),
        ("train", 18, 3, hours(1), hours(0)),
        ("test", 101, 3, hours(5), hours(0)),
    ]
    return _messages(events)


def _messages(events: list[tuple]) -> list[tuple]:
    """Convert (*payload, sent_offset, delay) rows to messages with unordered IDs and duplicates."""
    rows = [
        (i * 7919 % 10007, *payload, START + sent_offset, START + sent_offset + delay)
        for i, (*payload, sent_offset, delay) in enumerate(events)
    ]
    return rows + rows[::6] + [rows[20]] * (len(rows) // 2)


_POSITIONS_BY_FOLDER = {
    "runs/main": [3, 4, 20_000, 20_001, 2**33, *range(LARGE_POS, LARGE_POS + 9)],
    "runs/Main": [0],
    "runs/a b=c%20/../é": [5, 6, 9],
    "runs/" + "試" * 120: [0, 1],
    "": [7],
}


def _make_saved_examples() -> list[tuple]:
    return [
        (
            folder,
            pos,
            [value / 255 for value in make_image(pos % 10, pos % 5)],
            pos % 10,
        )
        for folder, positions in _POSITIONS_BY_FOLDER.items()
        for pos in positions
    ]


def _make_run_requests() -> list[tuple]:
    numbers = [
        None,
        "",
        " ",
        "0",
        "-0",
        "00",
        "+2",
        " 1\n",
        "\t\r\f\v2",
        "-1",
        "13",
        "14",
        "-14",
    ]
    numbers += [
        "-15",
        "1.0",
        "1e1",
        "1_0",
        "- 1",
        "٣",
        " 1",
        "1\n2",
        "first",
        "0" * 40 + "3",
    ]
    numbers += ["9" * 30, str(-(2**63)), str(2**63), str(2**64 + 1), str(2**32)]
    folders = [*_POSITIONS_BY_FOLDER, None, "runs/main ", "nowhere"]
    models = [
        "current",
        "deep",
        "diverged",
        "collapsed",
        "vectors",
        "Current",
        "",
        None,
    ]
    requests = [("runs/main", "current", number) for number in numbers]
    requests += product(folders, models, ["-1", "2", "x"])
    requests += [("runs/main", "current", "0")] * 100
    experiments = [None, "a", "A", "a ", "long " * 500]
    return _messages(
        [
            (experiments[i % 5], *row, hours(i / 2), hours(i % 60))
            for i, row in enumerate(requests)
        ]
    )


def _make_shard_files() -> list[tuple]:
    def make_shard(n: int, seed: int) -> tuple[bytes, bytes]:
        labels = [(seed + i) % 10 for i in range(n)]
        images = [make_image(label, seed + i) for i, label in enumerate(labels)]
        return encode_idx_images(images), encode_idx_labels(labels)

    def compress(content: bytes) -> tuple[str, bytes]:
        return ".gz", gzip.compress(content, mtime=0)

    images, labels = make_shard(3, 1)
    gzipped_images = compress(images)[1]
    tiny_images = [[i % 256, i // 256, 128, 255] for i in range(2500)]
    pairs = [
        make_shard(40, 10),
        tuple(map(compress, make_shard(20, 60))),
        (compress(images), labels),
        ((".gz", compress(images[:100])[1] + compress(images[100:])[1]), labels),
        (
            compress(encode_idx_images(tiny_images, 2, 2)),
            encode_idx_labels([i % 251 for i in range(2500)]),
        ),
        (encode_idx_images([[], []], 0, 28), encode_idx_labels([1, 255])),
        (encode_idx_images([]), encode_idx_labels([])),
        (None, labels),
        (b"", labels),
        ((".gz", b""), labels),
        ((".gz", images), labels),
        ((".gz", gzipped_images[:-4]), labels),
        ((".gz", gzipped_images[:-8] + bytes(8)), labels),
        ((".gz", gzipped_images + b"tail"), labels),
        (compress(b""), labels),
        (gzipped_images, labels),
        (images[:15], labels),
        (images[:-1], labels),
        (images, labels + b"\0"),
        (labels, images),
        (struct.pack(">4I", 2051, *[2**32 - 1] * 3), labels),
        (struct.pack(">4I", 2051, 2**32 - 1, 2**32 - 1, 0), labels),
        (struct.pack(">4I", 2051, 4, 2**31, 2**31), encode_idx_labels([1] * 4)),
        (images, encode_idx_labels([1, 2])),
        (images,),
        make_shard(5, 90),
    ]
    rows, counter = [], count()
    for split, (index, pair) in product(("train", "test"), enumerate(pairs)):
        for kind, file in zip(("images", "labels"), pair):
            suffix, content = file if isinstance(file, tuple) else ("", file)
            shard_id = index**8
            arrived_at = START + hours(next(counter) * 37 % 101) + MICROSECOND
            name = f"{split}-{shard_id:08d}-{kind}.idx{suffix}"
            rows.append((name, split, shard_id, kind, content, arrived_at))
    return rows


def _make_embeddings() -> list[tuple]:
    vectors = np.random.default_rng(5).uniform(-0.3, 0.3, (60, 64)).tolist()
    rows = [(vector, (-7, 3, 1000)[i % 3]) for i, vector in enumerate(vectors)]
    tail = vectors[0][1:]
    invalid_vectors = [
        None,
        [],
        tail,
        *([value, *tail] for value in (None, np.nan, -np.inf, 1.5)),
    ]
    rows += [(vector, 5) for vector in invalid_vectors] + [(vectors[0], None)]
    return [(i - 5, *row) for i, row in enumerate(rows)]


def _model_weights() -> list[tuple]:
    shapes = dict.fromkeys(
        ["current", "candidate", "previous", "untrained"], (784, 12, 10)
    )
    shapes |= {"deep": (784, 8, 6, 10), "linear": (784, 10), "vectors": (64, 8, 10)}
    shapes |= {"diverged": (784, 4, 10), "collapsed": (784, 4, 10)}
    rng, rows = np.random.default_rng(9), []
    for name, sizes in shapes.items():
        for layer, (n_inputs, n_units) in enumerate(pairwise(sizes), start=1):
            stddev = (100 if name == "diverged" else 3) / np.sqrt(n_inputs)
            activation = "linear" if layer == len(sizes) - 1 else "relu"
            for unit in range(n_units):
                weights = rng.normal(0, stddev, n_inputs)
                bias = rng.normal(0, 0.1)
                if name == "collapsed":
                    weights = -np.abs(weights)
                    bias = float(layer == 2 and unit in (4, 7))
                rows.append((name, layer, unit, activation, weights.tolist(), bias))
    return rows


def write_edge_case_tables(data_dir: Path, empty: bool = False) -> str:
    """Write each table in random order as three Parquet files, so duplicates span files."""
    row_builders = {
        "examples": _make_examples,
        "shard_files": _make_shard_files,
        "image_feed": _make_image_feed,
        "label_feed": _make_label_feed,
        "saved_examples": _make_saved_examples,
        "run_requests": _make_run_requests,
        "embeddings": _make_embeddings,
    }
    tables = {name: [] if empty else build() for name, build in row_builders.items()}
    tables["class_names"] = [(label, f"Pièce {label}/%s") for label in range(10)]
    tables["model_weights"] = _model_weights()
    for name, rows in tables.items():
        schema = pa.schema(_TABLE_SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        order = np.random.default_rng(0).permutation(len(rows))
        for part, indices in enumerate(np.array_split(order, 3)):
            pq.write_table(
                table.take(indices), data_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(data_dir)
