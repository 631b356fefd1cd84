"""Deduplication for tables with wide rows that are expensive to shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.operators.joins import KeyBloomFilter


def build_duplicate_key_filter(
    df: DataFrame, key_cols: Sequence[str]
) -> KeyBloomFilter:
    """Build a Bloom filter of duplicate keys, scanning only the key columns."""
    return KeyBloomFilter(
        df.groupBy(*key_cols).count().filter("count > 1").select(*key_cols)
    )


def deduplicate_with_counts(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key, with the number of identical input rows in ``n_copies``.

    A key-only scan identifies duplicate keys. Only rows that may have such a key are grouped,
    with map-side aggregation collapsing duplicates first; all other rows skip the shuffle.
    """
    key_cols, n_copies = list(key_cols), F.count("*").alias("n_copies")
    duplicate_filter = build_duplicate_key_filter(df, key_cols)
    value_aggs = [
        F.first(name).alias(name) for name in df.columns if name not in key_cols
    ]
    deduplicated_df = (
        duplicate_filter.matching(df).groupBy(key_cols).agg(*value_aggs, n_copies)
    )
    unique_df = duplicate_filter.others(df).withColumn(
        "n_copies", F.lit(1).cast("bigint")
    )
    return unique_df.unionByName(deduplicated_df)


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming rows with the same key are exact duplicates."""
    return deduplicate_with_counts(df, key_cols).drop("n_copies")
