"""Exact deduplication against historical documents indexed by a minimal perfect hash.

The history's distinct SHA-256 digests are hash-partitioned into small buckets. Each bucket is one
row of a Parquet table, storing a perfect hash function and, per slot, the full digest and the
canonical document's id. A lookup computes the slot and compares the stored digest. On a hit, the
canonical text is fetched by id and compared byte by byte, so neither a digest collision nor a stale
index can remove a document. Texts that are not in the history are grouped within the input.

Duplicates are pre-aggregated within each task before the lookup and compared with the canonical
text in a salted join, so even a text that makes up a third of the corpus causes no task skew.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelloom.cluster import (
    register_exit_cleanup,
    new_scratch_path,
    materialize_parquet,
)
from pixelloom.llm.documents import (
    select_id_and_text,
    keep_group_representatives,
    text_hash,
)
from pixelloom.llm.groups import with_salt, with_group_aggregates
from pixelloom.llm.perfect_hash import PerfectHash, digest_rows
from pixelloom.operators.dataset import with_column_once
from pixelloom.operators.joins import KeyBloomFilter

BUCKET_DIGESTS = 4096

_INDEX = (
    "bucket BIGINT, n_buckets BIGINT, level_sizes ARRAY<BIGINT>, bits BINARY, "
    "digests BINARY, winners ARRAY<BIGINT>"
)
_ASKED = "digest BINARY, salt INT, n_rows BIGINT, doc_id BIGINT, text_hash BIGINT"


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _with_digests(documents: DataFrame) -> DataFrame:
    return select_id_and_text(documents).select(
        "*", text_hash(), _digest(F.col("text")).alias("digest")
    )


def _to_digest_rows(digests: pa.ChunkedArray) -> np.ndarray:
    return digest_rows(b"".join(digests.to_numpy()))


def _build_bucket_index(entries: pa.Table) -> pa.Table:
    digests = _to_digest_rows(entries["digest"])
    perfect_hash = PerfectHash.build(digests)
    slot_order = np.argsort(perfect_hash.slots(digests))
    canonical_ids = entries["winner"].take(slot_order).combine_chunks()
    return pa.table(
        {
            "bucket": entries["bucket"][:1],
            "n_buckets": entries["n_buckets"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": [digests[slot_order].tobytes()],
            "winners": pa.ListArray.from_arrays([0, len(canonical_ids)], canonical_ids),
        }
    )


def _probe_bucket_index(asked: pa.Table, bucket: pa.Table) -> pa.Table:
    found = np.zeros(len(asked), bool)
    canonical_ids = pa.nulls(len(asked), pa.int64())
    if len(asked) and len(bucket):
        digests = _to_digest_rows(asked["digest"])
        stored_digests = _to_digest_rows(bucket["digests"])
        perfect_hash = PerfectHash(
            bucket["level_sizes"][0].as_py(), bucket["bits"][0].as_py()
        )
        slots = perfect_hash.slots(digests)
        found = (slots >= 0) & (stored_digests[slots] == digests).all(axis=1)
        canonical_ids = bucket["winners"][0].values.take(pa.array(slots, mask=~found))
    results = asked.drop_columns("share").append_column("found", pa.array(found))
    return results.append_column("winner", canonical_ids)


class DigestIndex(NamedTuple):
    """Persisted, bucketed index of historical document digests."""

    buckets: DataFrame
    n_buckets: int

    @classmethod
    def write(cls, history: DataFrame, path: str) -> "DigestIndex":
        """Write an index to the new directory ``path``; the largest id per text is canonical."""
        return cls._write(_with_digests(history), path)

    @classmethod
    def _write(cls, digests: DataFrame, path: str) -> "DigestIndex":
        n_buckets = F.lit(digests.count() // BUCKET_DIGESTS + 1).cast("bigint")
        entries = digests.groupBy("digest").agg(F.max("doc_id").alias("winner"))
        bucketed = entries.withColumns(
            {"bucket": F.pmod(F.xxhash64("digest"), n_buckets), "n_buckets": n_buckets}
        )
        buckets = bucketed.groupBy("bucket").applyInArrow(_build_bucket_index, _INDEX)
        buckets.write.option("maxRecordsPerFile", 512).parquet(path)
        return cls.read(digests.sparkSession, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "DigestIndex":
        buckets = spark.read.schema(_INDEX).parquet(path)
        first_row = buckets.select("n_buckets").first()
        return cls(buckets, first_row[0] if first_row else 1)

    def look_up(self, asked: DataFrame, n_queries: int) -> DataFrame:
        """Look up each row's digest and add the ``found`` and ``winner`` columns.

        If there are more queries than slots, each bucket is replicated and its queries are
        partitioned across the replicas.
        """
        n_partitions = self.n_buckets * max(
            1, math.ceil(n_queries / BUCKET_DIGESTS / self.n_buckets)
        )
        partition_ids = F.sequence(
            "bucket", F.lit(n_partitions - 1), F.lit(self.n_buckets)
        )
        replicas = self.buckets.withColumn("share", F.explode(partition_ids))
        queries = asked.withColumn(
            "share", F.pmod(F.xxhash64("digest"), F.lit(n_partitions))
        )
        cogrouped = queries.groupBy("share").cogroup(replicas.groupBy("share"))
        return cogrouped.applyInArrow(
            _probe_bucket_index, f"{_ASKED}, found BOOLEAN, winner BIGINT"
        )


class DedupHistory(NamedTuple):
    """Previously accepted documents and their digest index."""

    documents: DataFrame
    index: DigestIndex


def _lookup_digests(documents: DataFrame, history: DedupHistory | None) -> DataFrame:
    """Return one index lookup per (digest, salt); ``n_rows`` is the count across all salts."""
    spark = documents.sparkSession
    digests = materialize_parquet(_with_digests(documents).drop("text"), "digests")
    if history is None:
        index_path = new_scratch_path(spark, "digest-index")
        index = DigestIndex._write(digests, index_path)
        register_exit_cleanup(spark, index_path)
    else:
        index = history.index
    salted_groups = with_salt(digests, "doc_id").groupBy("digest", "salt")
    queries = salted_groups.agg(
        F.sum(F.count("*")).over(Window.partitionBy("digest")).alias("n_rows"),
        F.max("doc_id").alias("doc_id"),
        F.max("text_hash").alias("text_hash"),
    )
    return materialize_parquet(index.look_up(queries, digests.count()), "lookups")


def _resolve_by_text(
    documents: DataFrame, lookups: DataFrame, history: DedupHistory | None
) -> DataFrame:
    """Verify candidate duplicates by text; a Bloom filter avoids shuffling most other texts."""
    join_keys = ["digest", "salt"]
    bloom_filter = KeyBloomFilter(lookups.select("digest"))

    def filter_candidates(df: DataFrame) -> DataFrame:
        return bloom_filter.matching(
            with_column_once(_with_digests(df), "digest", F.col("digest"))
        )

    candidates = with_salt(filter_candidates(documents), "doc_id").join(
        lookups.select(join_keys), join_keys, "left_semi"
    )
    candidates = materialize_parquet(candidates, "possible-copies")
    hits = lookups.filter("found").select(*join_keys, "winner")
    canonical_keys = hits.select(F.col("digest").alias("wanted"), "winner").distinct()
    is_canonical = (F.col("digest") == F.col("wanted")) & F.col("doc_id").eqNullSafe(
        F.col("winner")
    )
    canonical_texts = (
        (candidates if history is None else filter_candidates(history.documents))
        .join(canonical_keys, is_canonical, "left_semi")
        .groupBy("digest")
        .agg(F.max("text").alias("original"))
    )
    text_matches = F.col("text").eqNullSafe(F.col("original"))
    compared = candidates.join(
        hits.join(canonical_texts, "digest").hint("merge"), join_keys, "left"
    ).select(
        "doc_id",
        "text_hash",
        "digest",
        "winner",
        text_matches.alias("found"),
        F.when(text_matches, "").otherwise(F.col("text")).alias("new_text"),
    )
    return with_group_aggregates(
        materialize_parquet(compared, "checked-copies"),
        ["digest", "found", "new_text"],
        ["doc_id"],
        last_id=(F.max, F.col("doc_id")),
        group_size=(F.sum, F.lit(1)),
    )


def _format_duplicate_groups(groups: DataFrame, has_history: bool) -> DataFrame:
    keep_id = F.when(F.col("found"), F.col("winner")).otherwise(F.col("last_id"))
    seen_before = F.col("found") & F.lit(has_history)
    return groups.select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        (F.col("doc_id").eqNullSafe(keep_id) & ~seen_before).alias("kept"),
        seen_before.alias("seen_before"),
        "digest",
        "text_hash",
    )


def find_exact_duplicate_groups(
    documents: DataFrame, history: DedupHistory | None = None
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, seen_before, digest, text_hash`` per input row.

    A text found in the history is flagged ``seen_before``: none of its rows is kept, and
    ``keep_id`` is the canonical historical id. For other texts, the largest id is kept.
    ``group_size`` counts the input rows with that text. Without a history, the documents are
    indexed first and looked up in their own index, which keeps the largest id for each text.

    Null and empty texts are treated as equal. A null id is kept only if all ids in its group are
    null. Duplicate rows count toward ``group_size`` and get the same result. Other columns are
    ignored. Empty input produces an empty result.
    """
    has_history = history is not None
    lookups = _lookup_digests(documents, history)
    has_match = (F.col("n_rows") > 1) | (F.col("found") & F.lit(has_history))
    unique = lookups.filter(~has_match).withColumns(
        {"last_id": F.col("doc_id"), "group_size": F.col("n_rows")}
    )
    resolved = _resolve_by_text(documents, lookups.filter(has_match), history)
    return _format_duplicate_groups(unique, has_history).union(
        _format_duplicate_groups(resolved, has_history)
    )


def drop_exact_duplicates(
    documents: DataFrame, history: DedupHistory | None = None
) -> DataFrame:
    """Keep exactly one row per distinct text not in the history, preserving all columns."""
    groups = find_exact_duplicate_groups(documents, history)
    members = groups.filter("group_size > 1 OR seen_before").select(
        "doc_id", "text_hash", "kept"
    )
    return keep_group_representatives(documents, materialize_parquet(members, "copies"))
