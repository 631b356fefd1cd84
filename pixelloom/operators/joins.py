"""Join helpers that check row counts before broadcasting and handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelloom.cluster import materialize

MAX_BROADCAST_ROWS = 500_000
SALTS = 1024
# A Bloom filter has at most this many rows of two integers, about 100 MB when broadcast.
FILTER_WORDS = 1 << 22


def is_broadcastable(table: DataFrame) -> bool:
    """Check whether a narrow table is small enough to broadcast. It should be cheap to re-read."""
    return table.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small; otherwise fall back to a shuffle join."""
    return F.broadcast(table) if is_broadcastable(table) else table


def skew_safe_lookup(
    df: DataFrame, table: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``df``, whose join keys may be skewed, to a lookup table with one row per key.

    A small table is broadcast. Otherwise each key is salted into up to ``SALTS`` buckets by hashing
    the ``spread_by`` column. Lookup rows are replicated only for the salts in use, so rare keys add
    no overhead and a small ``df`` does not force a shuffle of a large table. Both inputs are read
    twice and should be cheap to read.
    """
    key = list(key)
    if is_broadcastable(table):
        return df.join(F.broadcast(table), key, "left")
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), SALTS))
    salted_keys = materialize(salted.select(*key, "_salt").distinct())
    replicated = table.join(broadcast_if_small(salted_keys), key)
    return salted.join(replicated, [*key, "_salt"], "left").drop("_salt")


class KeyBloomFilter:
    """A Bloom filter built from a table of keys, used to filter wide rows without a shuffle.

    Each key sets three bits in one 64-bit word, and the nonzero words are broadcast, so the query
    plan is fixed and the size is bounded regardless of key count. More keys only raise the false
    positive rate: about 1 in 100 at 20 million keys, and 1 in 3 at 100 million.
    """

    def __init__(self, keys: DataFrame):
        key_hash = F.xxhash64(*keys.columns)
        word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
        mask = (
            self._bit(key_hash, 40)
            .bitwiseOR(self._bit(key_hash, 46))
            .bitwiseOR(self._bit(key_hash, 52))
        )
        words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._words = F.broadcast(materialize(words))
        self._matches = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )

    @staticmethod
    def _bit(key_hash: Column, shift: int) -> Column:
        bit_index = F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return df.join(self._words, self._matches, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the remaining rows, whose keys are definitely not in the filter."""
        return df.join(self._words, self._matches, "left_anti")


def join_sparse(
    df: DataFrame, table: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Inner- or left-join wide rows to a narrow table that matches only some of them.

    Only rows that pass a Bloom filter enter the join. ``table`` is read twice, and its join key
    must have the same types as in ``df``.
    """
    bloom_filter = KeyBloomFilter(table.select(*key))
    joined = bloom_filter.matching(df).join(table, list(key), how)
    if how == "left":
        return joined.unionByName(bloom_filter.others(df), allowMissingColumns=True)
    return joined
