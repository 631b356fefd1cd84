"""Removing passages that occur earlier in the corpus, found through difference-cover anchors.

A difference cover is a set of remainders modulo a period such that any two positions, moved on by
the same shift of less than a period, both land on it. *Anchors* are short runs of words that start
at such positions, so two equal windows always hold an anchor at the same place. For a period of 13,
four positions in 13 are hashed and shuffled.

Equal anchors are extended by ``period - 1`` words on both sides, which takes in every window around
them. If that whole *context* occurs earlier, it is removed; successive contexts chain up to the
whole match. Where the contexts of an anchor differ, a match ends. Such a *fork* is extended one
word at a time, into each of the windows around it, and those are compared.

Occurrences are grouped and never paired. Each task settles its own first, and sends on at most two
per anchor and chunk, so a passage in a third of all documents overloads no task. Runs of words are
taken for equal when 96 or more bits of their hashes are.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.cluster import materialize_parquet
from pixelloom.errors import InvalidSettingError
from pixelloom.llm.documents import as_bytes, select_id_and_text, slice_batches
from pixelloom.llm.hashing import Words, mix

# Occurrences are judged in chunks of this many, and a bucket is planned for this much text.
CHUNK_ROWS = 1 << 19
BUCKET_TEXT_BYTES = 4 << 20

# An occurrence of a run of words. The upper half of its key is its bucket.
_OCCURRENCE = np.dtype(
    [
        ("key", "i8"),
        ("context", "i8"),
        ("place", "i8"),
        ("version", "i4"),
        ("start", "i4"),
        ("verdict", "i1"),
    ]
)
_SORT_ORDER = _OCCURRENCE.names[:-1]
_PENDING, _REPEAT, _FORK, _SAME_ROW = range(4)

_BUCKETS = (
    "bucket BIGINT, key ARRAY<INT>, context ARRAY<BIGINT>, place ARRAY<BIGINT>, "
    "version ARRAY<INT>, start ARRAY<INT>, verdict ARRAY<TINYINT>"
)
_VERDICTS = "place BIGINT, version INT, start INT, verdict TINYINT"
_RESULT = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING"
_DOCUMENT = ["place", "version"]


@dataclass(frozen=True)
class AnchorConfig:
    """The length of the windows to match, and the difference cover that places the anchors."""

    window: int = 20
    period: int = 13
    cover: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self) -> None:
        if not 1 <= self.period <= self.window:
            raise InvalidSettingError(
                "the period must be between 1 and the window length"
            )
        remainders = set(range(self.period))
        differences = {(a - b) % self.period for a in self.cover for b in self.cover}
        if differences != remainders or not remainders.issuperset(self.cover):
            raise InvalidSettingError(
                f"{self.cover} is no difference cover modulo {self.period}"
            )

    @property
    def reach(self) -> int:
        """How many words before its anchor a window may start."""
        return self.period - 1


DEFAULT_ANCHORING = AnchorConfig()


def _is_first(rows: np.ndarray, *fields: str) -> np.ndarray:
    first = np.arange(len(rows)) == 0
    for field in fields:
        first[1:] |= rows[field][1:] != rows[field][:-1]
    return first


def _is_duplicate_key(sorted_keys: np.ndarray) -> np.ndarray:
    same = np.zeros(len(sorted_keys) + 1, bool)
    same[1:-1] = sorted_keys[1:] == sorted_keys[:-1]
    return same[1:] | same[:-1]


def _resolve_local_occurrences(rows: np.ndarray, n_witnesses: float) -> None:
    """Give pending occurrences the verdicts that no other part of the corpus can change.

    The first ``n_witnesses`` different contexts of a key stay pending, to show others that it
    forks.
    """
    order = np.argsort(rows["key"])
    order = order[_is_duplicate_key(rows["key"][order])]
    order = order[np.lexsort([rows[field][order] for field in reversed(_SORT_ORDER)])]
    shared = rows.take(order)
    verdicts = rows["verdict"]
    earliest = _is_first(shared, "key", "context")
    verdicts[order[~earliest]] = _REPEAT
    verdicts[order[~_is_first(shared, *_SORT_ORDER)]] = _SAME_ROW
    keys = shared["key"][earliest]
    spare = np.arange(len(keys)) - np.searchsorted(keys, keys) >= n_witnesses
    verdicts[order[earliest][spare & _is_duplicate_key(keys)]] = _FORK


def _rechunk(parts: Iterable[np.ndarray], chunk_rows: int) -> Iterator[np.ndarray]:
    held, n_rows = [], 0
    for part in parts:
        held.append(part)
        n_rows += len(part)
        if n_rows >= chunk_rows:
            chunk, held, n_rows = np.concatenate(held), [], 0
            yield chunk
    if n_rows:
        yield np.concatenate(held)


def _to_resolved_batch(rows: np.ndarray) -> pa.RecordBatch:
    settled = rows.compress((rows["verdict"] == _REPEAT) | (rows["verdict"] == _FORK))
    return pa.record_batch(
        {field: settled[field].copy() for field in _OCCURRENCE.names[2:]}
    )


def _unpack(batch: pa.RecordBatch) -> np.ndarray:
    columns = [batch[field].flatten().to_numpy() for field in _OCCURRENCE.names]
    return np.asarray(np.rec.fromarrays(columns, dtype=_OCCURRENCE), _OCCURRENCE)


def _coverage_mask(n_places: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    opened, closed = (
        np.bincount(edges, minlength=n_places + 1) for edges in (starts, stops)
    )
    return np.cumsum(opened[:n_places] - closed[:n_places]) > 0


@dataclass(frozen=True)
class _ComparisonStage:
    """One shuffle that compares anchors, or else the windows around forks."""

    anchoring: AnchorConfig
    n_buckets: int
    chunk_rows: int
    of_anchors: bool

    def verdicts(self, texts: DataFrame) -> DataFrame:
        """Rows of ``place, version, start, verdict`` for the occurrences that repeat or fork."""
        buckets = texts.mapInArrow(self._send, _BUCKETS).groupBy("bucket")

        def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return self._settle(batches)

        return buckets.applyInArrow(settle, _VERDICTS)

    @property
    def _n_witnesses(self) -> float:
        return 2 if self.of_anchors else math.inf

    def _anchors(self, words: Words) -> tuple[np.ndarray, ...]:
        window = self.anchoring.window
        reach = self.anchoring.reach
        period = self.anchoring.period
        rows, starts = words.windows(window - reach)
        on_cover = np.isin(np.arange(period), self.anchoring.cover)
        chosen = on_cover[(starts - words.bounds[rows]) % period]
        chosen &= (np.diff(words.bounds) >= window)[rows]
        rows, starts = rows[chosen], starts[chosen]
        left = np.maximum(starts - reach, words.bounds[rows])
        right = np.minimum(starts + window, words.bounds[rows + 1])
        contexts = words.run_hashes(left, right, seed=2) + (starts - left).astype(
            np.uint64
        )
        return rows, starts, words.run_hashes(starts, starts + window - reach), contexts

    def _windows(self, words: Words, forks: pa.ListArray) -> tuple[np.ndarray, ...]:
        window = self.anchoring.window
        owners = np.repeat(np.arange(len(forks)), forks.value_lengths().to_numpy())
        anchors = words.bounds[owners] + forks.flatten().to_numpy()
        earliest = np.maximum(anchors - self.anchoring.reach, 0)
        near = _coverage_mask(len(words.hashes), earliest, anchors + 1)
        rows, starts = words.windows(window)
        rows, starts = rows[near[starts]], starts[near[starts]]
        return (
            rows,
            starts,
            *(words.run_hashes(starts, starts + window, seed) for seed in (1, 2)),
        )

    def _bucket_bits(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) % self.n_buckets << 32

    def _occurrences(self, batch: pa.RecordBatch) -> np.ndarray:
        words = Words.of(text.split() for text in as_bytes(batch["text"]))
        found = (
            self._anchors(words)
            if self.of_anchors
            else self._windows(words, batch["forks"])
        )
        rows, starts, hashes, contexts = found
        occurrences = np.zeros(len(rows), _OCCURRENCE)
        occurrences["key"] = self._bucket_bits(hashes) | hashes & 0xFFFFFFFF
        occurrences["context"] = contexts
        occurrences["start"] = starts - words.bounds[rows]
        for field in _DOCUMENT:
            occurrences[field] = batch[field].to_numpy()[rows]
        return occurrences

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row of arrays per chunk and bucket. What is settled travels by document instead."""
        for rows in _rechunk(
            map(self._occurrences, slice_batches(batches)), self.chunk_rows
        ):
            _resolve_local_occurrences(rows, self._n_witnesses)
            settled = rows["verdict"] != _PENDING
            rows["key"][settled] = self._bucket_bits(
                mix(rows["place"][settled].view(np.uint64))
            )
            rows["context"][settled] = 0
            rows = rows.take(np.argsort(rows["key"] >> 32, stable=True))
            buckets, firsts = np.unique(rows["key"] >> 32, return_index=True)
            offsets = np.append(firsts, len(rows)).astype(np.int32)
            columns = {field: rows[field].copy() for field in _OCCURRENCE.names}
            columns["key"] = columns["key"].astype(np.int32)
            arrays = {
                name: pa.ListArray.from_arrays(offsets, flat)
                for name, flat in columns.items()
            }
            yield pa.record_batch({"bucket": buckets} | arrays)

    def _settle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Judge one bucket chunk by chunk, holding only the occurrences that are still pending."""
        pending = np.empty(0, _OCCURRENCE)
        for rows in _rechunk(map(_unpack, batches), self.chunk_rows):
            yield _to_resolved_batch(rows)
            pending = np.concatenate(
                [pending, rows.compress(rows["verdict"] == _PENDING)]
            )
            _resolve_local_occurrences(pending, self._n_witnesses)
            yield _to_resolved_batch(pending)
            pending = pending.compress(pending["verdict"] == _PENDING)
        if self.of_anchors:
            _resolve_local_occurrences(pending, n_witnesses=0)
            yield _to_resolved_batch(pending)


def _remove_passages(batch: pa.RecordBatch, anchoring: AnchorConfig) -> pa.RecordBatch:
    originals = as_bytes(batch["text"])
    n_words = []
    n_removed = []
    texts = []
    for text, contexts, windows in zip(originals, batch["contexts"], batch["windows"]):
        kept = words = text.split()
        marks = [(contexts, anchoring.reach), (windows, 0)]
        marks = [
            (starts.values.to_numpy(), reach)
            for starts, reach in marks
            if starts.is_valid
        ]
        if marks:
            firsts = np.concatenate(
                [np.maximum(starts - reach, 0) for starts, reach in marks]
            )
            stops = np.concatenate([starts + anchoring.window for starts, _ in marks])
            kept = list(
                compress(words, (~_coverage_mask(len(words), firsts, stops)).tolist())
            )
        n_words.append(len(words))
        n_removed.append(len(words) - len(kept))
        texts.append(b" ".join(kept))
    columns = [batch["doc_id"], n_words, n_removed, pa.array(texts).view(pa.string())]
    return pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(
    documents: DataFrame, anchoring: AnchorConfig = DEFAULT_ANCHORING
) -> DataFrame:
    """One row per input row: ``doc_id, n_words, n_removed`` and the ``text`` that is left.

    Words are separated by ASCII white space. A word goes if it lies in a window whose words also
    start earlier: in a document with a smaller id, or earlier in the same one. Windows are judged
    on the input. The remaining words are joined by one space.

    Null and empty texts have no words, and a text shorter than a window keeps all. Rows equal in id
    and text are one document and get the same result; different texts under one id are ordered by
    their hash. A row without an id has no place in the order and is compared with nothing. Other
    columns are ignored; no rows give no rows.
    """
    texts = select_id_and_text(documents).withColumns(
        {"place": F.coalesce("doc_id", F.lit(2**63 - 1)), "version": F.hash("text")}
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sizes = (anchoring, n_bytes // BUCKET_TEXT_BYTES + 1, CHUNK_ROWS)

    anchors = _ComparisonStage(*sizes, of_anchors=True).verdicts(
        texts.filter("doc_id IS NOT NULL")
    )
    marks = anchors.groupBy(_DOCUMENT).agg(
        F.collect_list(F.when(F.col("verdict") == _REPEAT, F.col("start"))).alias(
            "contexts"
        ),
        F.collect_list(F.when(F.col("verdict") == _FORK, F.col("start"))).alias(
            "forks"
        ),
    )
    marks = materialize_parquet(marks, "anchor-marks")

    # Both joins take the same columns of the texts by the same key, so one shuffle serves them.
    forking = texts.join(marks.filter(F.size("forks") > 0).drop("contexts"), _DOCUMENT)
    windows = _ComparisonStage(*sizes, of_anchors=False).verdicts(forking)
    windows = windows.groupBy(_DOCUMENT).agg(F.collect_list("start").alias("windows"))
    marked = texts.join(marks.drop("forks"), _DOCUMENT, "left").join(
        windows, _DOCUMENT, "left"
    )
    return marked.mapInArrow(
        lambda batches: (
            _remove_passages(batch, anchoring) for batch in slice_batches(batches)
        ),
        _RESULT,
    )
