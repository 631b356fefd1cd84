"""Stable sharding by weighted rendezvous hashing.

Each (key, shard) pair is scored independently, and the key is assigned to the highest-scoring
shard. As a result, adding, removing or reweighting a shard only moves rows to or from that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelloom.errors import InvalidSettingError
from pixelloom.llm.documents import select_id_and_text, text_or_empty
from pixelloom.llm.groups import number_rows

# Size of a record in bytes, excluding its text.
ID_BYTES = 8


def equal_weights(n_shards: int) -> dict[int, float]:
    return dict.fromkeys(range(n_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for each key, distributing keys in proportion to the shard weights.

    The score is ``ln(u) / weight`` for a hash ``u`` between 0 and 1 (Schindelhauer and Schomaker,
    2005). Keys are hashed as strings, so their integer type does not matter. Null is treated as a
    regular key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise InvalidSettingError(
            "there must be a shard, and weights must be positive and finite"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / 2**52
        return F.struct((F.log(uniform) / weight).alias("bid"), shard.alias("shard"))

    scores = F.zip_with(
        F.lit(list(weights)), F.lit([float(w) for w in weights.values()]), score_shard
    )
    return F.array_max(scores)["shard"]


def _record_order() -> list[Column]:
    text = text_or_empty()
    return [
        F.col("doc_id"),
        (F.octet_length(text).cast("bigint") + ID_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ]


def assign_shards(
    documents: DataFrame,
    weights: Mapping[int, float],
    next_weights: Mapping[int, float] | None = None,
) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot, next_shard`` for each input row.

    The shard key is the id. Slots number each shard's rows consecutively from 0, ordered by id,
    size and checksum. ``next_shard`` is the row's shard under ``next_weights``, or null if omitted.
    Text is never shuffled, and no shard has to be sorted by a single task.

    Rows with null or empty text have size ``ID_BYTES``. Rows with a null id share one shard and
    sort first within it. Duplicate rows share a shard and get consecutive slots. Other columns are
    ignored, and empty input produces empty output.
    """
    key = F.col("doc_id")
    records = select_id_and_text(documents).select(_record_order())
    sharded = records.withColumn("shard", shard_for_key(key, weights))
    next_shard = (
        F.lit(None).cast("int")
        if next_weights is None
        else shard_for_key(key, next_weights)
    )
    numbered = number_rows(sharded, "shard", records.columns, "slot")
    return numbered.withColumn("next_shard", next_shard)


def write_shards(documents: DataFrame, path: str, weights: Mapping[int, float]) -> None:
    """Write the documents to ``shard=<n>`` partitions under ``path``, which must not exist.

    Reading a shard's files in filename order yields its rows in slot order. All columns are
    written, but an existing ``shard`` column is overwritten.
    """
    sharded = documents.withColumn("shard", shard_for_key(F.col("doc_id"), weights))
    sort_keys = ["shard", *_record_order()]
    sorted_documents = sharded.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_documents.write.partitionBy("shard").parquet(path)
