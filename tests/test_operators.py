"""Tests for the ordering, label join, deduplication and lookup operators."""

from itertools import accumulate

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from pixelloom.errors import ImageNumberError
from pixelloom.operators import dataset, joins, ordering
from pixelloom.operators.repeats import deduplicate_with_counts
from pixelloom.schemas import EXAMPLE_KEY, TRAIN, ImageSpec
from pixelloom.sources.tables import small_table


def test_running_offsets_across_full_bigint_range(spark):
    sort_keys = [
        -(2**63),
        -(2**20),
        -1,
        0,
        1,
        2**14 - 1,
        2**14,
        2**40,
        2**40 + 1,
        2**63 - 1,
    ]
    sizes = [3, 0, 5, 1, 1, 0, 7, 2**40, 2, 9]
    rows = [
        (group, sort_key, size)
        for group in "ab"
        for sort_key, size in zip(sort_keys, sizes)
    ]
    df = small_table(spark, rows[::-1], "g STRING, o BIGINT, n BIGINT")
    result = ordering.with_running_offsets(df, ["g"], "o", F.col("n"), "start").orderBy(
        "g", "o"
    )
    assert [row.start for row in result.collect()] == list(
        accumulate(sizes[:-1], initial=0)
    ) * 2


@pytest.mark.parametrize("number", ["3", 0, -1, 39_999, -40_000, 20_000, " -20000 "])
def test_example_at_indexes_by_order_not_by_value(spark, number):
    examples = spark.range(5, 120_005, 3).toDF("pos")
    [row] = ordering.example_at(examples, number).collect()
    assert row.pos == range(5, 120_005, 3)[int(number)]


@pytest.mark.parametrize("number", [10, -11, 20_000, 10**30])
def test_example_at_rejects_out_of_range_index(spark, number):
    with pytest.raises(ImageNumberError, match="out of range for 10 examples"):
        ordering.example_at(spark.range(10).toDF("pos"), number)


def test_first_examples_skips_duplicates_and_rejected_rows(spark):
    df = spark.range(600).select(F.floor(F.col("id") / 10).alias("pos"))
    result = ordering.first_examples(df, 3, among=df.filter("pos = 1 OR pos > 50"))
    assert sorted(map(tuple, result.collect())) == [(1, 0), (51, 1), (52, 2)]


@pytest.mark.parametrize("limit", [1000, 50, -1], ids=["small", "few-keys", "large"])
def test_lookup_preserves_all_rows_for_each_join_strategy(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    monkeypatch.setattr(joins, "SALTS", 4)
    keys = [7] * 200 + [None, 1, 2, 999]
    skewed_df = small_table(spark, enumerate(keys), "id BIGINT, k BIGINT")
    lookup_df = spark.range(100).selectExpr("id AS k", "id * 2 AS v")
    joined_rows = (
        joins.skew_safe_lookup(skewed_df, lookup_df, ["k"], spread_by="id")
        .orderBy("id")
        .collect()
    )
    assert [row.v for row in joined_rows] == [14] * 200 + [None, 2, 4, None]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 200)
    df = spark.range(100_000)
    bloom_filter = joins.KeyBloomFilter(df.filter("id % 100 = 0"))
    assert bloom_filter.others(df).filter("id % 100 = 0").isEmpty()
    n_matching = bloom_filter.matching(df).count()
    assert (
        1000 < n_matching < 3000
        and n_matching + bloom_filter.others(df).count() == 100_000
    )


def test_duplicate_counts_match_for_file_and_in_memory_sources(spark, odd):
    in_memory_df = spark.createDataFrame(odd.examples.toArrow())
    from_files, from_memory = (
        deduplicate_with_counts(df, EXAMPLE_KEY).orderBy(EXAMPLE_KEY).collect()
        for df in (odd.examples, in_memory_df)
    )
    assert from_files == from_memory
    assert sum(row.n_copies for row in from_files) == odd.examples.count()


def test_separate_and_attach_labels_round_trip(odd):
    clean_df = dataset.clean_examples(odd.examples, TRAIN).drop("source_id")
    joined_df = dataset.attach_labels(*dataset.separate_labels(clean_df), strict=True)
    assert sorted(joined_df.select(clean_df.columns).collect()) == sorted(
        clean_df.collect()
    )


def test_strict_label_join_fails_on_unmatched_row(odd):
    with pytest.raises(SparkRuntimeException, match="no_label for example"):
        dataset.attach_labels(
            *dataset.separate_labels(odd.examples), strict=True
        ).collect()


def test_validation_uses_given_image_spec(odd):
    valid_df = dataset.filter_valid_examples(
        odd.examples, TRAIN, ImageSpec(14, 56, n_classes=2)
    )
    assert [row.shape for row in valid_df.collect()] == [[14, 56]]
    assert dataset.filter_valid_examples(
        odd.examples, TRAIN, ImageSpec(14, 56, n_classes=1)
    ).isEmpty()
