"""Tests that each query with a SQL equivalent matches its reference SQL result."""

import pytest

from pixelloom import network
from pixelloom.operators import joins, ordering
from pixelloom.sources import models
from tests.support.sql import QUERIES, SQL_STATEMENTS, assert_matches_sql

# The streaming tests run the streaming queries on edge-case data, including stops and restarts.
BATCH_QUERIES = [name for name in SQL_STATEMENTS if not name.startswith("stream_")]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_generated_tables(spark, sample_dir, name):
    assert_matches_sql(spark, sample_dir, name)


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_sql_on_edge_case_rows(spark, odd_dir, name):
    assert_matches_sql(spark, odd_dir, name)


@pytest.mark.parametrize(
    "name", [name for name in SQL_STATEMENTS if name != "predict_job"]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(spark, empty_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "validate_examples",
        "class_mean_images",
        "upsert_examples",
        "apply_label_corrections",
        "predict_requests",
        "example_at",
        "stream_predict_requests",
        "stream_overdue_labels",
    ],
)
def test_matches_sql_when_tables_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    assert_matches_sql(spark, odd_dir, name)


@pytest.mark.parametrize(
    "name", ["compare_models", "argmax", "hidden_unit_activity", "predict_requests"]
)
def test_matches_sql_when_models_need_multiple_broadcasts(
    spark, odd, odd_dir, monkeypatch, name
):
    sizes = [len(model.parameters) for model in odd.image_models().values()]
    for module in (network, models):
        monkeypatch.setattr(module, "MAX_PARAMETERS", max(*sizes, sum(sizes) * 2 // 3))
    assert_matches_sql(spark, odd_dir, name)


def test_matches_sql_when_row_numbering_spans_many_ranges(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(ordering, "WINDOW_BITS", 3)
    assert_matches_sql(spark, sample_dir, "example_at")


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
