import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pixelloom.errors import InvalidSettingError
from pixelloom.llm.sharding import (
    assign_shards,
    equal_weights,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents

N_KEYS = 30_000


def count_shard_transitions(spark, old_weights, new_weights) -> Counter:
    shard_cols = [
        shard_for_key(F.col("id"), weights) for weights in (old_weights, new_weights)
    ]
    return Counter(
        {
            (src, dst): n
            for src, dst, n in spark.range(N_KEYS).groupBy(shard_cols).count().collect()
        }
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {3: 1, 10: 2.5, 7: 6.5}
    shares = {
        shard: n / N_KEYS
        for (shard, _), n in count_shard_transitions(spark, weights, weights).items()
    }
    assert shares == pytest.approx({3: 0.1, 10: 0.25, 7: 0.65}, abs=0.01)


@pytest.mark.parametrize(
    ("shard", "weight", "share"), [(24, 1, 1 / 25), (5, 2, 2 / 25 - 1 / 24)]
)
def test_rebalancing_moves_rows_only_to_new_or_upweighted_shard(
    spark, shard, weight, share
):
    counts = count_shard_transitions(
        spark, equal_weights(24), equal_weights(24) | {shard: weight}
    )
    moved_counts = {pair: n for pair, n in counts.items() if pair[0] != pair[1]}
    assert {dst for _, dst in moved_counts} == {shard}
    assert sum(moved_counts.values()) / N_KEYS == pytest.approx(share, rel=0.15)


def test_slots_are_contiguous_and_match_written_row_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    rows = (
        EDGE_CASE_ROWS + [(100, "hot")] * 150 + [(n, "é" * n) for n in range(101, 400)]
    )
    corpus = documents(session, rows)
    assignments = assign_shards(corpus, equal_weights(3)).orderBy("slot").collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sorted_rows(row[:3] for row in assignments) == sorted_rows(
        (i, len(t) + 8, zlib.crc32(t)) for i, t in encoded
    )
    assert len({(row.doc_id, row.shard) for row in assignments}) == len(
        {doc_id for doc_id, _ in rows}
    )
    assert {row.next_shard for row in assignments} == {None}

    write_shards(corpus, f"{tmp_path}/out", equal_weights(3))
    for shard in range(3):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        written_ids = [
            i for file in files for i in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert written_ids == [row.doc_id for row in shard_rows]


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(InvalidSettingError):
        shard_for_key(F.col("id"), weights)


def test_empty_input_returns_no_rows(spark):
    assert sorted_rows(assign_shards(documents(spark, []), equal_weights(2))) == []
