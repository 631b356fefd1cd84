"""Row numbering and positional lookups that never sort an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelloom.errors import ImageNumberError
from pixelloom.functions.image_numbers import parse_image_number

# Window partitions in this module hold at most 2 ** WINDOW_BITS rows.
WINDOW_BITS = 14


def with_running_offsets(
    df: DataFrame, group: Sequence[str], order_col: str, size: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the exclusive prefix sum of ``size`` within each group.

    ``order_col`` must be an integer column that is unique within a group; gaps are allowed. Rows
    are bucketed into ranges of that column. A row's offset is its offset within the bucket plus
    the bucket's start offset, which is computed recursively on far fewer rows.
    """
    lower, upper = df.agg(F.min(order_col), F.max(order_col)).first()
    prepared = df.withColumns({"_order": F.col(order_col), "_size": size})
    offsets_df = _with_offsets(prepared, list(group), lower or 0, upper or 0)
    return offsets_df.select(*df.columns, F.col("_offset").alias(name))


def _with_offsets(df: DataFrame, group: list[str], lower: int, upper: int) -> DataFrame:
    def offset_within(partition_cols: list[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("_order")
        return F.sum("_size").over(window) - F.col("_size")

    if (upper - lower) >> WINDOW_BITS == 0:
        return df.withColumn("_offset", offset_within(group))
    bucketed = df.withColumn("_range", F.shiftright("_order", WINDOW_BITS))
    bucket_sizes = bucketed.groupBy(*group, F.col("_range").alias("_order")).agg(
        F.sum("_size").alias("_size")
    )
    starts = _with_offsets(
        bucket_sizes, group, lower >> WINDOW_BITS, upper >> WINDOW_BITS
    ).select(*group, F.col("_order").alias("_range"), F.col("_offset").alias("_start"))
    return (
        bucketed.withColumn("_within", offset_within([*group, "_range"]))
        .join(starts, [*group, "_range"])
        .select(*df.columns, (F.col("_start") + F.col("_within")).alias("_offset"))
    )


def number_rows(
    df: DataFrame, group: Sequence[str], order_col: str, name: str
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by a unique integer column."""
    return with_running_offsets(df, group, order_col, F.lit(1), name)


def example_at(examples: DataFrame, image_number: int | str) -> DataFrame:
    """Return the row at the given index in ``pos`` order; negative indices count from the end.

    The search reads only ``pos``; the image is then fetched using predicate pushdown.
    ``examples`` must have one row per ``pos``.
    """
    index = parse_image_number(image_number)
    offset = index if index >= 0 else ~index
    sort_key = F.col("pos") if index >= 0 else F.bitwise_not("pos")
    positions = examples.select("pos", sort_key.alias("order"))
    if offset >> WINDOW_BITS == 0:
        rows = positions.orderBy("order").offset(offset).take(1)
    elif offset.bit_length() < 64:
        rows = (
            number_rows(positions, [], "order", "steps")
            .filter(F.col("steps") == offset)
            .take(1)
        )
    else:
        rows = []
    if not rows:
        raise ImageNumberError(
            f"image number {index} is out of range for {positions.count()} examples"
        )
    return examples.filter(F.col("pos") == rows[0].pos)


def _lowest_positions(df: DataFrame, count: int) -> list[int]:
    """Return the lowest distinct positions using shuffle-free top-k scans (usually just one)."""
    positions: list[int] = []
    while len(positions) < count:
        remaining = df.filter(F.col("pos") > positions[-1]) if positions else df
        rows = remaining.select("pos").orderBy("pos").take(2 * count)
        positions += sorted({row.pos for row in rows})
        if len(rows) < 2 * count:
            break
    return positions[:count]


def first_examples(
    examples: DataFrame, count: int, among: DataFrame | None = None
) -> DataFrame:
    """Return the first ``count`` distinct rows by ``pos``, with a zero-based index in ``place``.

    ``among`` restricts the candidates to a filtered view of ``examples``. Such a filter usually
    has to read the images, so it is applied to the lowest few positions first, falling back to a
    full table scan only if too few rows match.
    """
    if among is None:
        positions = _lowest_positions(examples, count)
    else:
        is_candidate = F.col("pos").isin(_lowest_positions(examples, 4 * count))
        positions = _lowest_positions(among.filter(is_candidate), count)
        if len(positions) < count:
            positions = _lowest_positions(among, count)
    index = F.array_position(F.lit(positions).cast("array<bigint>"), F.col("pos")) - 1
    selected = examples.filter(F.col("pos").isin(positions)).dropDuplicates(["pos"])
    return selected.withColumn("place", index.cast("int"))
