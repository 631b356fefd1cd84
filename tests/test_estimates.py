"""Tests that approximate results stay within their error bounds of the exact results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelloom.operators import estimates
from pixelloom.queries import (
    evaluation,
    evaluation_sql,
    exploration,
    prediction_sql,
    shared_sql,
)
from tests.support.sql import run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles_within_rank_error(
    quantiles_df, exact_rows, n_percentiles: int
) -> None:
    groups = defaultdict(list)
    for *group, value in exact_rows:
        groups[tuple(group)].append(value)
    rows = quantiles_df.collect()
    assert len(rows) == n_percentiles * len(groups)
    for *group, pct, n, value in rows:
        values = np.sort(groups[tuple(group)])
        ranks = 1 + np.flatnonzero(np.isclose(values, value, rtol=1e-10, atol=0))
        assert n == len(values)
        assert np.abs(ranks - n * pct / 100).min() <= 1 + 0.01 * n


def test_brightness_quantiles(spark, data_dir):
    statement = (
        f"SELECT split, label, list_sum(pixels)::BIGINT FROM {shared_sql.USABLE}"
    )
    exact = zip(*run_sql(data_dir, statement).to_pydict().values())
    assert_quantiles_within_rank_error(
        exploration.approx_brightness_quantiles(spark, data_dir), exact, 5
    )


def test_confidence_quantiles(spark, data_dir):
    scores = run_sql(data_dir, prediction_sql.SCORE_IMAGES).to_pydict()
    exact = zip(scores["prediction"], scores["confidence"])
    assert_quantiles_within_rank_error(
        evaluation.approx_confidence_quantiles(spark, data_dir), exact, 5
    )


def test_quantiles_for_groups_much_larger_than_sketch(spark):
    df = spark.range(200_000).selectExpr("id % 3 = 0 AS g", "id * 7919 % 100003 AS v")
    exact = ((i % 3 == 0, i * 7919 % 100003) for i in range(200_000))
    assert_quantiles_within_rank_error(
        estimates.approx_quantiles(df, ["g"], "v", [1, 50, 99]), exact, 3
    )


def test_feed_counts(spark, data_dir):
    statement = f"""
        WITH feed AS (SELECT *, {shared_sql.utc("sent_at")}::DATE AS sent_day FROM image_feed)
        SELECT sent_day, count(*), count(DISTINCT (split, pos)),
               (SELECT count(DISTINCT (split, pos)) FROM feed e WHERE e.sent_day <= f.sent_day),
               count(DISTINCT source_id)
        FROM feed f GROUP BY sent_day ORDER BY sent_day"""
    exact = list(zip(*run_sql(data_dir, statement).to_pydict().values()))
    daily_counts = sorted(exploration.approx_feed_counts(spark, data_dir).collect())
    for row, expected in zip(daily_counts, exact, strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_large_feed_counts_are_within_tolerance_and_ignore_duplicates(spark):
    feed_df = spark.range(300_000).selectExpr(
        "'train' AS split",
        "id % 200000 AS pos",
        "CAST(NULL AS BIGINT) AS source_id",
        "timestamp_seconds(id div 100000 * 86400) AS sent_at",
    )
    baseline, with_duplicates = (
        sorted(estimates.approx_feed_counts(df).drop("n_rows").collect())
        for df in (feed_df.coalesce(1), feed_df.union(feed_df).repartition(7))
    )
    assert baseline == with_duplicates
    cumulative_counts = [row.approx_examples_so_far for row in baseline]
    assert cumulative_counts == pytest.approx([100_000, 200_000, 200_000], rel=0.05)
    assert {row.approx_sources for row in baseline} == {0}


def test_sampled_accuracy(spark, data_dir):
    exact = (
        run_sql(data_dir, evaluation_sql.EVALUATE_MODEL).sort_by("split").to_pylist()
    )
    sampled = sorted(evaluation.sampled_accuracy(spark, data_dir).collect())
    for row, expected in zip(sampled, exact, strict=True):
        assert (row.n_examples, row.n_sampled) == (
            expected["n_examples"],
            min(1000, row.n_examples),
        )
        tolerance = 0.06 if row.n_sampled < row.n_examples else 1e-12
        assert row.accuracy == pytest.approx(expected["accuracy"], abs=tolerance)


def test_sampling_depends_only_on_usable_examples(spark, sample):
    unusable_df = spark.range(10**6, 10**6 + 50_000).select(
        F.lit("train").alias("split"), "id"
    )
    mixed_df = sample.examples.unionByName(
        unusable_df.toDF("split", "pos"), allowMissingColumns=True
    )
    baseline, resampled = (
        sorted(estimates.sampled_accuracy(df, sample.model("previous"), 100).collect())
        for df in (sample.examples, mixed_df.repartition(5))
    )
    assert baseline == resampled
    assert [row.n_sampled for row in baseline] == [100, 100]
