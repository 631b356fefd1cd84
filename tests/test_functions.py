import math
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pixelloom.errors import ImageNumberError
from pixelloom.functions import images, logits, matrices, times
from pixelloom.functions.image_numbers import (
    image_index,
    is_integer,
    parse_image_number,
)
from pixelloom.sources.tables import small_table

few_examples = settings(max_examples=8, deadline=None, database=None)


@pytest.fixture(scope="module")
def x(spark):
    """Return the input column that ``evaluate_column`` populates."""
    return F.col("x")


def evaluate_column(spark, sql_type: str, values: list, column) -> list:
    df = small_table(spark, [(value,) for value in values], f"x {sql_type}").coalesce(1)
    return df.select(column).toArrow()[0].to_pylist()


def test_scale_pixels_divides_by_255(spark, x):
    [scaled] = evaluate_column(
        spark, "ARRAY<SMALLINT>", [list(range(256))], images.scale_pixels(x)
    )
    assert scaled == [value / 255.0 for value in range(256)]


def test_flatten_image_uses_row_major_order(spark, x):
    flat = evaluate_column(
        spark, "ARRAY<ARRAY<INT>>", [[[1, 2, 3], [4, 5, 6]]], images.flatten_image(x)
    )
    assert flat == [[1, 2, 3, 4, 5, 6]]


@few_examples
@given(st.lists(st.lists(st.none() | st.integers(-2, 2), max_size=4), min_size=20))
def test_has_null_detects_nulls_regardless_of_other_elements(spark, x, arrays):
    actual = evaluate_column(spark, "ARRAY<SMALLINT>", arrays, images.has_null(x))
    assert actual == [None in array for array in arrays]


@few_examples
@given(
    st.lists(st.none() | st.lists(st.none() | st.integers(-32768, 32767)), min_size=20)
)
def test_sums_of_ragged_arrays(spark, x, arrays):
    sum_and_checksum = F.array(matrices.pixel_sum(x), matrices.pixel_checksum(x))
    zero_filled = [[value or 0 for value in array or []] for array in arrays]
    expected = [
        [sum(row), sum(i * v for i, v in enumerate(row, 1))] for row in zero_filled
    ]
    assert (
        evaluate_column(spark, "ARRAY<SMALLINT>", arrays, sum_and_checksum) == expected
    )


def test_sums_are_independent_of_chunk_boundaries(spark, x):
    arrays = [[1] * (matrices.PIECE_VALUES // 2), [], [2, 3], None, [4]]
    sums = evaluate_column(spark, "ARRAY<SMALLINT>", arrays, matrices.pixel_sum(x))
    assert sums == [matrices.PIECE_VALUES // 2, 0, 5, 0, 4]


@pytest.mark.parametrize(
    "rows", [[[1.0], [1.0, 2.0, 3.0]], [None], [[1.0, None]], [[1, math.nan]]]
)
def test_to_matrix_rejects_malformed_rows(rows):
    with pytest.raises(ValueError, match="input"):
        matrices.to_matrix(pa.array(rows, pa.list_(pa.float64())), 2)


@few_examples
@given(st.lists(st.floats(-50, 50), min_size=1, max_size=12), st.floats(-1e4, 1e4))
def test_softmax_is_normalized_and_shift_invariant(spark, x, row, shift):
    rows = [row, [logit + shift for logit in row]]
    unshifted, shifted = evaluate_column(
        spark, "ARRAY<DOUBLE>", rows, logits.softmax(x)
    )
    assert unshifted == pytest.approx(np.exp(row) / np.exp(row).sum())
    assert shifted == pytest.approx(unshifted)


def test_large_logits_do_not_overflow_and_ties_resolve_to_lowest_class(spark, x):
    rows = [[1000.0, 1000.0], [1000.0, 0.0]]
    assert evaluate_column(spark, "ARRAY<DOUBLE>", rows, logits.softmax(x)) == [
        [0.5, 0.5],
        [1, 0],
    ]
    assert evaluate_column(spark, "ARRAY<DOUBLE>", rows, logits.argmax(x)) == [0, 0]
    assert evaluate_column(
        spark, "ARRAY<DOUBLE>", rows, logits.label_rank(x, F.lit(1))
    ) == [2, 2]
    losses = evaluate_column(
        spark, "ARRAY<DOUBLE>", rows, logits.cross_entropy(x, F.lit(1))
    )
    assert losses == pytest.approx([math.log(2), 1000])


def test_cross_entropy_is_null_for_invalid_labels(spark, x):
    loss = logits.cross_entropy(F.lit([1.0, 2.0]), x)
    assert evaluate_column(spark, "INT", [-1, 2, None], loss) == [None] * 3


def test_format_prediction_pads_and_rounds_half_to_even(spark, x):
    line = logits.format_prediction(F.lit("Béret"), x, F.lit("100%s"))
    lines = evaluate_column(spark, "DOUBLE", [9.4, 12.5, 13.5, 99.5], line)
    assert lines == [
        f" Prediction: Béret | Confidence: {percent}% | Actual: 100%s"
        for percent in (" 9", "12", "14", "100")
    ]


def test_image_numbers_follow_python_indexing(spark, x):
    texts = ["0", "-0", " +2\n", "-1", "-3", "0" * 30 + "1", "3", "-4", "9" * 30]
    indexes = evaluate_column(spark, "STRING", texts, image_index(x, F.lit(3)))
    assert indexes == [0, 0, 2, 2, 0, 1, None, None, None]
    assert all(evaluate_column(spark, "STRING", texts, is_integer(x)))
    assert list(map(parse_image_number, texts)) == list(map(int, texts))


def test_malformed_image_numbers_are_rejected_in_columns_and_arguments(spark, x):
    texts = [None, "", "1.0", "1_0", "٣", "1\n2", "--1"]
    assert not any(evaluate_column(spark, "STRING", texts, is_integer(x)))
    for text in texts:
        with pytest.raises(ImageNumberError, match="not an integer"):
            parse_image_number(text)


def test_dates_and_durations_ignore_session_time_zone(spark, x):
    timestamps = [
        datetime(2025, 3, 9, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    dates = evaluate_column(spark, "TIMESTAMP", timestamps, times.utc_date(x))
    assert dates == [date(2025, 3, 9), date(1969, 12, 31)]
    shifted = evaluate_column(
        spark, "TIMESTAMP", timestamps, times.add_duration(x, timedelta(hours=24))
    )
    assert shifted == [timestamp + timedelta(hours=24) for timestamp in timestamps]
