"""Near-duplicate detection using SimHash and pivot distance tables.

Each distinct fingerprint gets a row of Hamming distances to fixed reference fingerprints (pivots).
By the triangle inequality, the difference between two rows in any coordinate is a lower bound on
the distance between their fingerprints. Pairs whose largest coordinate difference exceeds the
radius are pruned, and exact distances are computed only for the remaining candidates.

A table must fit in one task, and searching it takes nearly quadratic time. Fingerprints are
therefore hashed into buckets of bounded size (the ``cell`` column), each with its own table. Every
pair within the radius shares a bucket because, by the pigeonhole principle, it agrees on at least
one of ``radius + 1`` disjoint bands of bits. Oversized buckets are split recursively on the bits
that still vary within them.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pixelloom.cluster import materialize_parquet
from pixelloom.errors import InvalidSettingError
from pixelloom.llm.components import connected_components, union_edges
from pixelloom.llm.documents import (
    as_bytes,
    select_id_and_text,
    slice_batches,
    keep_group_representatives,
    text_hash,
)
from pixelloom.llm.groups import salted_left_join, with_group_aggregates
from pixelloom.llm.hashing import from_bits, hash_bits, mix

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MAX_BUCKET_ROWS = 4096
HASH_SEED = 42
PIVOTS = mix(np.arange(1, 33, dtype=np.uint64))

_VOTE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's signed 64-bit SimHash by per-bit majority vote of XXH64 shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        votes += hash_bits(hashes[start : start + _VOTE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int(from_bits(2 * votes > len(hashes)).view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint`` for each input row."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            simhashes = [
                fingerprint(text, shingle_words) for text in as_bytes(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(simhashes)
            )

    texts = select_id_and_text(documents).select("doc_id", text_hash(), "text")
    return texts.mapInArrow(
        fingerprint_batches, "doc_id BIGINT, text_hash BIGINT, fingerprint BIGINT"
    )


def compute_pivot_distances(simhashes: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each fingerprint to each pivot."""
    return np.bitwise_count(simhashes.view(np.uint64)[:, np.newaxis] ^ PIVOTS).astype(
        np.int8
    )


def find_candidate_pairs(
    distances: np.ndarray, bucket_ids: np.ndarray, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs in the same bucket whose pivot distances all differ by at most ``max_bits``.

    Rows are scanned in order of distance to the first pivot, so pairs ruled out by that pivot are
    never generated. Each iteration yields at most one pair per row.
    """
    keys = np.unique(bucket_ids, return_inverse=True)[1] * 256 + distances[:, 0]
    order = np.argsort(keys)
    keys, distances = keys[order], distances[order]
    ends = np.searchsorted(keys, keys + max_bits, "right")
    left, offset = np.arange(len(keys)), 1
    while len(left := left[left + offset < ends[left]]):
        differences = np.abs(
            distances.take(left, axis=0) - distances.take(left + offset, axis=0)
        )
        candidates = left[differences.max(axis=1) <= max_bits]
        yield order[candidates], order[candidates + offset]
        offset += 1


def _find_verified_edges(
    bucket_ids: np.ndarray, simhashes: np.ndarray, max_bits: int
) -> pa.RecordBatch:
    """Return verified edges within complete buckets, reduced to at most one per fingerprint."""
    distinct, nodes = np.unique(simhashes, return_inverse=True)
    roots = np.arange(len(distinct))
    for left, right in find_candidate_pairs(
        compute_pivot_distances(distinct)[nodes], bucket_ids, max_bits
    ):
        is_match = (
            np.bitwise_count((simhashes[left] ^ simhashes[right]).view(np.uint64))
            <= max_bits
        )
        roots = union_edges(roots, nodes[left[is_match]], nodes[right[is_match]])
    has_parent = distinct[roots] != distinct
    return pa.record_batch(
        {"node": distinct[has_parent], "other": distinct[roots[has_parent]]}
    )


def _search_buckets(members: DataFrame, max_bits: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_ids = simhashes = np.empty(0, np.int64)
        for batch in batches:
            bucket_ids = np.append(bucket_ids, batch["cell"].to_numpy())
            simhashes = np.append(simhashes, batch["fingerprint"].to_numpy())
            last_start = np.searchsorted(bucket_ids, bucket_ids[-1])
            yield _find_verified_edges(
                bucket_ids[:last_start], simhashes[:last_start], max_bits
            )
            bucket_ids = bucket_ids[last_start:]
            simhashes = simhashes[last_start:]
        yield _find_verified_edges(bucket_ids, simhashes, max_bits)

    sorted_members = members.repartition("cell").sortWithinPartitions("cell")
    return sorted_members.mapInArrow(search_partition, "node BIGINT, other BIGINT")


def _split_buckets(members: DataFrame, max_bits: int) -> DataFrame:
    """Split each bucket's ``varying`` bits into bands and copy each row to one bucket per band."""
    n_bands = max_bits + 1
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit("varying", bit) == 1
    )

    def hash_band(band: Column) -> Column:
        band_positions = F.filter("places", lambda _, index: index % n_bands == band)
        bits = F.transform(
            band_positions, lambda position: F.getbit("fingerprint", position)
        )
        return F.xxhash64("cell", band, bits)

    bucket_ids = F.transform(F.sequence(F.lit(0), F.lit(max_bits)), hash_band)
    with_positions = members.withColumn("places", positions)
    return with_positions.select(F.explode(bucket_ids).alias("cell"), "fingerprint")


def _cells(distinct: DataFrame, max_bits: int, max_cell_rows: int) -> DataFrame:
    """Return ``cell, fingerprint`` rows such that any pair within ``max_bits`` shares a bucket."""
    members = _split_buckets(
        distinct.selectExpr("fingerprint", "0L AS cell", "-1L AS varying"), max_bits
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    final_buckets = []
    while True:
        members = materialize_parquet(members, "cells")
        stats = members.groupBy("cell").agg(
            varying_bits.alias("varying"), F.count("*").alias("n")
        )
        oversized = stats.filter(
            (F.col("n") > max_cell_rows) & (F.bit_count("varying") > max_bits)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, final_buckets, members)
        flagged = materialize_parquet(
            salted_left_join(members, oversized.drop("n"), "cell", "fingerprint"),
            "cells",
        )
        final_buckets.append(flagged.filter("varying IS NULL").drop("varying"))
        members = _split_buckets(flagged.filter("varying IS NOT NULL"), max_bits)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
    max_cell_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint, component_id, group_size, kept`` for each input row.

    ASCII letters are lowercased and text is split on ASCII whitespace. Fingerprints within Hamming
    distance ``max_bits`` are connected by an edge. ``component_id`` is the smallest id in the
    connected component, and that document is marked ``kept``. ``max_cell_rows`` affects only
    performance, not the result.

    A text shorter than ``shingle_words`` is a single shingle. Null, empty and blank texts have
    fingerprint zero and are matched like any other. Null ids sort last, and different texts with
    the same id are ordered by hash. Duplicate rows count towards ``group_size`` and get the same
    result. Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= max_bits < 64:
        raise InvalidSettingError(
            "shingles need a word, and the radius must be from 0 to 63 bits"
        )
    simhashes = materialize_parquet(
        fingerprints(documents, shingle_words), "fingerprints"
    )
    members = _cells(
        simhashes.select("fingerprint").distinct(), max_bits, max_cell_rows
    )
    roots = connected_components(_search_buckets(members, max_bits)).toDF(
        "fingerprint", "root"
    )
    with_roots = salted_left_join(
        simhashes, roots, "fingerprint", "doc_id", "text_hash"
    )
    with_roots = materialize_parquet(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "components"
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    grouped = with_group_aggregates(
        with_roots,
        ["root"],
        ["doc_id", "text_hash"],
        first=(F.min, sort_key),
        group_size=(F.sum, F.lit(1)),
    )
    return grouped.select(
        *simhashes.columns,
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        (F.col("first") == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group (the smallest id), preserving all columns."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_bits)
    members = groups.filter("group_size > 1").select("doc_id", "text_hash", "kept")
    return keep_group_representatives(
        documents, materialize_parquet(members, "near-copies")
    )
