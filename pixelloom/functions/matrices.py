"""Conversion between Spark array columns and NumPy matrices for vectorized computation."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelloom.schemas import ModelInput

# Arrow batches are upcast to doubles in chunks small enough to fit in the CPU cache.
PIECE_VALUES = 1 << 18


def chunk_slices(n_rows: int, width: int) -> Iterator[slice]:
    """Yield consecutive row slices of about ``PIECE_VALUES`` values each; always at least one."""
    step = max(1, PIECE_VALUES // max(1, width))
    return (slice(start, start + step) for start in range(0, max(1, n_rows), step))


def to_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """View equal-length arrays as a matrix; reject wrong lengths, nulls and non-finite values."""
    if arrays.null_count or np.any(pc.list_value_length(arrays).to_numpy() != width):
        raise ValueError(f"every input must hold exactly {width} values")
    values = arrays.flatten()
    if values.null_count:
        raise ValueError("an input holds a null value")
    matrix = values.to_numpy().reshape(len(arrays), width)
    if matrix.dtype.kind == "f" and not np.isfinite(matrix).all():
        raise ValueError("an input holds a value that is not finite")
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def scale_matrix(
    matrix: np.ndarray, divisor: float, dtype: type = np.float64
) -> np.ndarray:
    return np.divide(matrix, divisor, dtype=dtype)


def map_chunks(
    matrix: np.ndarray, divisor: float, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Scale ``matrix`` and apply a row-wise function to it, one chunk at a time."""
    results = [
        func(scale_matrix(matrix[chunk], divisor))
        for chunk in chunk_slices(*matrix.shape)
    ]
    return np.concatenate(results)


def apply_matrix_udf(
    source: ModelInput,
    width: int,
    func_factory: Callable[[], Callable[[np.ndarray], np.ndarray]],
) -> Column:
    """An ``ARRAY<DOUBLE>`` column computed from ``source`` one Arrow batch at a time.

    ``prepare`` runs on the executor and returns the function to apply. Null inputs give null.
    """

    @F.arrow_udf("array<double>")
    def apply_to_batch(arrays: pa.Array) -> pa.Array:
        matrix = to_matrix(arrays.drop_null(), width)
        results = to_list_array(map_chunks(matrix, source.divisor, func_factory()))
        if not arrays.null_count:
            return results
        valid_mask = arrays.is_valid().to_numpy(zero_copy_only=False)
        return results.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))

    return apply_to_batch(source.column)


def _row_sums(arrays: pa.Array, dtype: type, by_place: bool) -> pa.Array:
    sums = np.zeros(len(arrays), dtype)
    lengths = pc.list_value_length(arrays).fill_null(0).to_numpy()
    for chunk in chunk_slices(len(arrays), int(lengths.max(initial=0))):
        values = arrays[chunk].flatten().fill_null(0).to_numpy().astype(dtype)
        starts = np.cumsum(lengths[chunk]) - lengths[chunk]
        if by_place:
            values *= np.arange(1, len(values) + 1) - np.repeat(starts, lengths[chunk])
        non_empty = lengths[chunk] > 0
        sums[chunk][non_empty] = np.add.reduceat(values, starts[non_empty])
    return pa.array(sums)


def _sum_column(
    values: Column | str, sql_type: str, dtype: type, by_place: bool
) -> Column:
    """Sum each array with an Arrow UDF, weighting by 1-based position if ``by_place`` is set.

    Spark interprets ``aggregate`` per element, so Arrow is several times faster on full images.
    Null elements count as 0, and a null or empty array sums to 0.
    """

    @F.arrow_udf(sql_type)
    def sum_rows(arrays: pa.Array) -> pa.Array:
        return _row_sums(arrays, dtype, by_place)

    return sum_rows(values)


def pixel_sum(pixels: Column | str) -> Column:
    """Return the sum of an image's raw pixels (its brightness)."""
    return _sum_column(pixels, "bigint", np.int64, by_place=False)


def pixel_checksum(pixels: Column | str) -> Column:
    """Return an order-sensitive checksum: the sum of raw pixels weighted by 1-based position."""
    return _sum_column(pixels, "bigint", np.int64, by_place=True)


def vector_checksum(values: Column | str) -> Column:
    """Return the sum of floating-point values weighted by 1-based position."""
    return _sum_column(values, "double", np.float64, by_place=True)
