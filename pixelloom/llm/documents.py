"""Helpers for reading document batches in Spark tasks and filtering documents by key."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelloom.operators.dataset import with_column_once
from pixelloom.operators.joins import KeyBloomFilter

SLICE_BYTES = 1 << 20

_DOCUMENT_KEY = ["doc_id", "text_hash"]


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish documents with duplicate or null ids."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def slice_bounds(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text; an oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        limit = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, "right")))
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches by text size to limit downstream memory use."""
    for batch in batches:
        for row_slice in slice_bounds(batch[column], max_bytes):
            yield batch[row_slice]


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts, replacing malformed UTF-8 (which Spark allows) with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def _with_document_key(documents: DataFrame) -> DataFrame:
    """Prepend ``doc_id, text_hash`` and rename input columns by position to avoid collisions."""
    positional_names = [f"column_{i}" for i in range(len(documents.columns))]
    df = documents.select(F.col("doc_id").cast("bigint"), text_hash(), "*")
    return with_column_once(
        df.toDF(*_DOCUMENT_KEY, *positional_names), "text_hash", F.col("text_hash")
    )


def _join_on_document_key(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_keys = keys.select(
        F.col("doc_id").alias("named_id"), F.col("text_hash").alias("named_hash")
    )
    return df.join(
        join_keys, F.expr("doc_id <=> named_id AND text_hash = named_hash"), how
    )


def exclude_documents(
    documents: DataFrame, excluded_keys: DataFrame, but_once: DataFrame | None = None
) -> DataFrame:
    """Drop documents whose ``doc_id, text_hash`` is in ``excluded_keys``, preserving all columns.

    One row is retained for each excluded key that is also in ``but_once``. A Bloom filter lets
    nearly all non-matching documents bypass the shuffle.
    """
    keyed = _with_document_key(documents)
    bloom_filter = KeyBloomFilter(excluded_keys.select("text_hash"))
    candidates = bloom_filter.matching(keyed)
    retained = bloom_filter.others(keyed).union(
        _join_on_document_key(candidates, excluded_keys, "left_anti")
    )
    if but_once is not None:
        representatives = _join_on_document_key(candidates, but_once, "left_semi")
        retained = retained.unionByName(representatives.dropDuplicates(_DOCUMENT_KEY))
    return retained.drop(*_DOCUMENT_KEY).toDF(*documents.columns)


def keep_group_representatives(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Return ungrouped documents plus one row for each group member flagged as ``kept``."""
    return exclude_documents(documents, members, but_once=members.filter("kept"))
