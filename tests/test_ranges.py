"""Tests that updates rewrite only the affected position range partitions."""

import pytest
from pyspark.sql import functions as F

from pixelloom.plans import maintenance
from pixelloom.sources import tables
from pixelloom.sources.tables import RangePartitionedTable, read_table, small_table
from tests.support.faults import Stopped
from tests.support.odd_data import LARGE_POS

LABELS_SCHEMA = "split STRING, pos BIGINT, label INT"


def test_single_correction_rewrites_only_its_partition(spark, odd, tmp_path):
    def apply_corrections(messages) -> set:
        maintenance.apply_label_corrections(
            odd.examples, messages, odd.class_names, tmp_path
        )
        return set((tmp_path / "examples").rglob("*.parquet"))

    correction = {"split": F.lit("test"), "pos": F.lit(LARGE_POS), "label": F.lit(7)}
    files_before = apply_corrections(odd.label_feed.limit(0))
    files_after = apply_corrections(odd.label_feed.limit(1).withColumns(correction))
    assert (
        files_before & files_after
        and len({file.parent for file in files_before ^ files_after}) == 1
    )
    expected = {
        row[:2]: row.label for row in odd.examples["split", "pos", "label"].collect()
    }
    expected["test", LARGE_POS] = 7
    stored_rows = spark.read.parquet(str(tmp_path / "examples"))[
        "split", "pos", "label"
    ].collect()
    assert sorted(stored_rows) == sorted(
        (*key, label) for key, label in expected.items()
    )


def test_interrupted_partition_move_loses_no_data(spark, tmp_path, monkeypatch):
    old_rows = [("train", n << RangePartitionedTable.range_bits, 0) for n in range(3)]
    new_rows = [("test", 5, 1), *((*row[:2], 1) for row in old_rows[:2])]
    table = RangePartitionedTable(spark, tmp_path, LABELS_SCHEMA)
    original_move = tables.move
    table.commit(small_table(spark, old_rows, LABELS_SCHEMA))

    def move_or_fail(spark, source, target):
        if target.endswith("pos_range=1"):
            raise Stopped(target)
        original_move(spark, source, target)

    monkeypatch.setattr(tables, "_THIS_RUN", "later")
    monkeypatch.setattr(tables, "move", move_or_fail)
    with pytest.raises(Stopped):
        table.replace_ranges(small_table(spark, new_rows, LABELS_SCHEMA))
    assert sorted(read_table(spark, tmp_path, LABELS_SCHEMA).collect()) == [
        *new_rows,
        old_rows[2],
    ]
    monkeypatch.setattr(tables, "move", original_move)
    table.settle()
    stored_df = spark.read.parquet(str(tmp_path))["split", "pos", "label"]
    assert (
        sorted(stored_df.collect()) == [*new_rows, old_rows[2]]
        and table.last_number() == 1
    )
    assert len(list((tmp_path / "_superseded").rglob("*.parquet"))) == 2
