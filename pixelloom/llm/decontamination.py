"""Detect benchmark contamination in training documents with sliding-window SimHash.

For each item length, windows of that length slide over the documents one word at a time. Their
fingerprints are looked up with multi-index hashing (Norouzi et al., 2012): with m bit blocks, a
fingerprint within Hamming distance r differs by at most ``r // m`` bits in at least one block, so
the lookup has no false negatives. Candidates are then verified by the exact weighted Jaccard
similarity of their shingles.

Shingles are down-weighted by the number of distinct benchmark items that contain them, so shared
prompt templates contribute little. The fraction of a window's weight that comes from indexed
shingles is an upper bound on its similarity to any item. Windows whose bound is below the threshold
are pruned before fingerprinting, which does not affect the result.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.cluster import MAX_SHARED_BYTES, ModelBroadcast, materialize_parquet
from pixelloom.errors import InvalidSettingError
from pixelloom.llm.documents import (
    as_strings,
    select_id_and_text,
    slice_batches,
    text_hash,
    text_or_empty,
    exclude_documents,
)
from pixelloom.llm.hashing import Words, from_bits, hash_bits, concat_ranges

# Larger benchmarks are indexed and broadcast in partitions of about this much text, one pass each.
BENCHMARK_PART_BYTES = 16 << 20
# Common shingles and their weights are broadcast with every partition, at nine bytes each.
MAX_COMMON_SHINGLES = MAX_SHARED_BYTES // 2 // 9

_WORD = re.compile(r"\w+")
_FULL_WEIGHT = 16
_STARTS_AT_ONCE = 1 << 13
_CANDIDATES_AT_ONCE = 1 << 20
_OVERLAPS = (
    "doc_id BIGINT, text_hash BIGINT, item_id BIGINT, start_word BIGINT, end_word BIGINT, "
    "similarity DOUBLE"
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching windows to items. At 0.8 similarity, about 10 SimHash bits differ."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    max_bits: int = 15
    n_blocks: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise InvalidSettingError(
                "shingles need a word, and the similarity must be in (0, 1]"
            )
        if not 0 <= self.max_bits <= 64 or not 4 <= self.n_blocks <= 64:
            raise InvalidSettingError(
                "the radius must be from 0 to 64 bits, in 4 to 64 blocks"
            )


DEFAULT_MATCHING = MatchConfig()


def plain_words(text: str) -> list[bytes]:
    """Tokenize text into words after NFKC normalization and case folding."""
    return (
        " ".join(_WORD.findall(unicodedata.normalize("NFKC", text).casefold()))
        .encode()
        .split()
    )


def _shingles(texts: Iterable[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the offsets that delimit each text's shingles."""
    words = Words.of(map(plain_words, texts))
    text_indices, starts = words.windows(length)
    bounds = np.searchsorted(text_indices, np.arange(len(words.bounds)))
    return words.run_hashes(starts, starts + length), bounds


def _document_frequencies(
    shingles: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles and the number of texts that contain each."""
    unique_per_text = map(np.unique, np.split(shingles, bounds[1:-1]))
    return np.unique(np.concatenate([*unique_per_text]), return_counts=True)


def _weighted_bit_votes(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (2 * hash_bits(shingles).astype(np.int32) - 1) * weights[:, np.newaxis]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(values) + 1, *values.shape[1:]), np.int32)
    np.cumsum(values, axis=0, dtype=np.int32, out=sums[1:])
    return sums


class HammingIndex:
    """Index for Hamming-distance search over fingerprints, with one sorted table per bit block."""

    def __init__(self, fingerprints: np.ndarray, max_bits: int, n_blocks: int):
        self._prints = fingerprints
        self._max_bits = max_bits
        self._tables = []
        for low, high in pairwise(
            64 * block // n_blocks for block in range(n_blocks + 1)
        ):
            bits = [1 << bit for bit in range(low, high)]
            flip_counts = range(max_bits // n_blocks + 1)
            flip_masks = [
                sum(subset) for n in flip_counts for subset in combinations(bits, n)
            ]
            mask = np.uint64(sum(bits))
            keys = (
                (fingerprints & mask)[:, np.newaxis] ^ np.array(flip_masks, np.uint64)
            ).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (mask, keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the Hamming radius."""
        pairs = set()
        batch_size = max(1, _CANDIDATES_AT_ONCE // len(self._prints))
        for offset in range(0, len(queries), batch_size):
            batch = queries[offset : offset + batch_size]
            for mask, keys, fingerprint_indices in self._tables:
                low, high = (
                    np.searchsorted(keys, batch & mask, side)
                    for side in ("left", "right")
                )
                query_indices = np.repeat(
                    np.arange(offset, offset + len(batch)), high - low
                )
                candidates = fingerprint_indices[concat_ranges(low, high - low)]
                in_radius = (
                    np.bitwise_count(queries[query_indices] ^ self._prints[candidates])
                    <= self._max_bits
                )
                pairs.update(
                    zip(
                        query_indices[in_radius].tolist(),
                        candidates[in_radius].tolist(),
                    )
                )
        return pairs


class CommonShingles(NamedTuple):
    """Shingles shared by multiple items. Weights are integers, so sums are exact."""

    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_counts(
        cls, shingles: np.ndarray, item_counts: np.ndarray
    ) -> "CommonShingles":
        weights = np.ceil(_FULL_WEIGHT / np.log2(1 + item_counts[item_counts > 1]))
        return cls(shingles[item_counts > 1].view(np.uint64), weights.astype(np.int8))

    @classmethod
    def count(cls, items: DataFrame, length: int) -> "CommonShingles":
        """Count common shingles over distinct texts; collect them if small enough to broadcast."""

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                shingles, item_counts = _document_frequencies(
                    *_shingles(as_strings(batch["text"]), length)
                )
                yield pa.record_batch(
                    {"shingle": shingles.view(np.int64), "n": item_counts}
                )

        partial_counts = (
            items.select("text")
            .distinct()
            .mapInArrow(count_shingles, "shingle BIGINT, n BIGINT")
        )
        common = (
            partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")).filter("n > 1")
        )
        counts = common.limit(MAX_COMMON_SHINGLES + 1).toArrow()
        if len(counts) > MAX_COMMON_SHINGLES:
            raise InvalidSettingError(
                f"items have over {MAX_COMMON_SHINGLES} shingles in common; search for each"
                " benchmark on its own"
            )
        return cls.from_counts(counts["shingle"].to_numpy(), counts["n"].to_numpy())


class BenchmarkIndex:
    """Weighted shingles of benchmark items, with one Hamming index per item length.

    ``common`` supplies benchmark-wide weights when ``texts`` is only one partition.
    """

    def __init__(
        self,
        texts: list[str],
        config: MatchConfig,
        common: CommonShingles | None = None,
    ):
        self._matching = config
        self._shingles, self._bounds = _shingles(texts, config.shingle_words)
        items = np.split(self._shingles, self._bounds[1:-1])
        common = common or CommonShingles.from_counts(
            *_document_frequencies(self._shingles, self._bounds)
        )
        vocabulary = np.union1d(self._shingles, common.shingles)
        # The last entry is a sentinel for out-of-vocabulary shingles.
        self._known = np.append(vocabulary, np.uint64(2**64 - 1))
        self._weights = np.full(len(self._known), _FULL_WEIGHT, np.int8)
        self._weights[np.searchsorted(vocabulary, common.shingles)] = common.weights
        self._may_know = np.zeros(1 << max(16, len(vocabulary).bit_length() + 3), bool)
        self._may_know[self._slots(vocabulary)] = True
        fingerprints = np.array([self.fingerprint(item) for item in items], np.uint64)
        sizes, self._by_size = np.diff(self._bounds), {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            item_indices = np.flatnonzero(sizes == size)
            index = HammingIndex(
                fingerprints[item_indices], config.max_bits, config.n_blocks
            )
            self._by_size[size] = item_indices.tolist(), index

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & (len(self._may_know) - 1)

    def _weigh(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's weight and whether it is in the index."""
        positions = np.full(len(shingles), -1)
        candidates = np.flatnonzero(self._may_know.take(self._slots(shingles)))
        indices = np.searchsorted(self._known, shingles[candidates])
        positions[candidates] = np.where(
            self._known[indices] == shingles[candidates], indices, -1
        )
        return self._weights.take(positions), positions >= 0

    def fingerprint(self, shingles: np.ndarray) -> np.uint64:
        return from_bits(
            _weighted_bit_votes(shingles, self._weigh(shingles)[0]).sum(axis=0) > 0
        )[0]

    def similarity(self, window: np.ndarray, item_idx: int) -> float:
        """Return the weighted Jaccard similarity of the window and item shingle multisets."""
        item_shingles = self._shingles[
            self._bounds[item_idx] : self._bounds[item_idx + 1]
        ]
        intersection = Counter(window.tolist()) & Counter(item_shingles.tolist())
        shared = np.fromiter(intersection.elements(), np.uint64)
        shared_weight, window_weight, item_weight = (
            int(self._weigh(x)[0].sum()) for x in (shared, window, item_shingles)
        )
        return shared_weight / (window_weight + item_weight - shared_weight)

    def _candidates(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, stop, item index) for each window within the Hamming radius of an item."""
        weights, is_known = self._weigh(shingles)
        max_size = max(self._by_size, default=0)
        known_counts = np.pad(_prefix_sums(is_known), max_size, "edge")
        nearby_positions = np.flatnonzero(
            known_counts[2 * max_size + 1 :] > known_counts[: len(shingles)]
        )
        for offset in range(0, len(nearby_positions), _STARTS_AT_ONCE):
            # A window with a known shingle lies entirely in nearby_positions, so it has no gaps.
            positions = nearby_positions[offset : offset + _STARTS_AT_ONCE + max_size]
            votes = _prefix_sums(
                _weighted_bit_votes(shingles[positions], weights[positions])
            )
            total_weight = _prefix_sums(weights[positions])
            known_weight = _prefix_sums(weights[positions] * is_known[positions])
            starts = np.arange(min(len(positions), _STARTS_AT_ONCE))
            text_indices = np.searchsorted(bounds, positions[starts], "right") - 1
            remaining = bounds[text_indices + 1] - positions[starts]
            lengths = np.diff(bounds)[text_indices]
            remaining = np.minimum(remaining, len(positions) - starts)
            for size, (item_indices, index) in self._by_size.items():
                sizes = np.minimum(size, lengths)
                left = starts[sizes <= remaining]
                right = left + sizes[left]
                upper_bound = (known_weight[right] - known_weight[left]) / (
                    total_weight[right] - total_weight[left]
                )
                can_match = upper_bound >= self._matching.min_similarity
                left, right = left[can_match], right[can_match]
                for window, hit in index.search(from_bits(votes[right] > votes[left])):
                    yield int(positions[left[window]]), int(
                        positions[right[window] - 1]
                    ) + 1, item_indices[hit]

    def overlaps(self, texts: list[str]) -> list[tuple[int, int, int, int, float]]:
        """Return the best window for each matching text-item pair, taking the earliest on ties.

        Each result is (text index, item index, start word, end word, similarity).
        """
        shingles, bounds = _shingles(texts, self._matching.shingle_words)
        best: dict[tuple[int, int], tuple[int, int, float]] = {}
        for start, stop, item_idx in sorted(self._candidates(shingles, bounds)):
            text_idx = int(np.searchsorted(bounds, start, "right")) - 1
            similarity = self.similarity(shingles[start:stop], item_idx)
            is_better = (text_idx, item_idx) not in best or similarity > best[
                text_idx, item_idx
            ][2]
            if similarity >= self._matching.min_similarity and is_better:
                end = stop + self._matching.shingle_words - 1
                best[text_idx, item_idx] = (
                    start - int(bounds[text_idx]),
                    end - int(bounds[text_idx]),
                    similarity,
                )
        return [(*pair, *window) for pair, window in best.items()]


def _search_overlaps(
    texts: DataFrame, items: pa.Table, config: MatchConfig, common: CommonShingles
) -> DataFrame:
    index = BenchmarkIndex(as_strings(items["text"]), config, common)
    broadcast = ModelBroadcast(
        texts.sparkSession, (index, items["item_id"].combine_chunks())
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, item_ids = broadcast.cached()
        for batch in slice_batches(batches):
            if matches := index.overlaps(as_strings(batch["text"])):
                row_indices, item_indices, *window = map(pa.array, zip(*matches))
                names = [
                    "doc_id",
                    "text_hash",
                    "item_id",
                    "start_word",
                    "end_word",
                    "similarity",
                ]
                doc_keys = batch.select(names[:2]).take(row_indices)
                yield pa.record_batch(
                    [*doc_keys.columns, item_ids.take(item_indices), *window], names
                )

    try:
        return materialize_parquet(
            texts.mapInArrow(search, _OVERLAPS), "benchmark-overlaps"
        )
    finally:
        broadcast.release()


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = DEFAULT_MATCHING,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Find the best window for each matching document-item pair, taking the earliest on ties.

    ``benchmark`` has columns ``item_id, text``. Returns
    ``doc_id, text_hash, item_id, start_word, end_word, similarity``. Matching ignores case and
    punctuation. A document shorter than an item is compared in full. Documents are not shuffled,
    and ``part_bytes`` affects only performance.

    Texts and items that are null or shorter than a shingle never match. Null ids are preserved.
    Duplicate documents produce duplicate results; duplicate items count once. Other columns are
    ignored. The result is empty if either input is empty.
    """
    texts = select_id_and_text(documents).select("doc_id", text_hash(), "text")
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    items = materialize_parquet(items.distinct(), "benchmark-items")
    common = CommonShingles.count(items, config.shingle_words)
    n_partitions = (
        items.agg(F.sum(F.octet_length("text") + 128)).first()[0] or 0
    ) // part_bytes + 1
    partition_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions))
    partitions = (
        items.filter(partition_id == i).toArrow() for i in range(n_partitions)
    )
    return reduce(
        DataFrame.union,
        [
            _search_overlaps(texts, partition, config, common)
            for partition in partitions
        ],
    )


def score_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = DEFAULT_MATCHING
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and max ``similarity`` (or 0) per input row."""
    scores = (
        find_benchmark_overlaps(documents, benchmark, config)
        .groupBy(
            F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")
        )
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n"),
            F.max("similarity").alias("best"),
        )
    )
    doc_keys = select_id_and_text(documents).select("doc_id", text_hash())
    join_condition = F.expr("doc_id <=> found_id AND text_hash = found_hash")
    return doc_keys.join(scores, join_condition, "left").select(
        "doc_id",
        F.isnotnull("n").alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        F.coalesce("best", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = DEFAULT_MATCHING
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return exclude_documents(
        documents, find_benchmark_overlaps(documents, benchmark, config)
    )
