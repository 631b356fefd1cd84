"""Joins, aggregations and row numbering for heavily skewed groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelloom.cluster import materialize_parquet


def with_salt(df: DataFrame, *salt_cols: str) -> DataFrame:
    """Add a ``salt`` column that hashes ``salt_cols`` modulo the number of shuffle partitions."""
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), F.lit(n_salts)).cast("int")
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, *salt_cols: str
) -> DataFrame:
    """Left-join a lookup table with unique keys, replicating rows only for the salts in use."""
    salted = with_salt(df, *salt_cols)
    replicated = salted.select(join_key, "salt").distinct().join(lookup, join_key)
    return salted.join(replicated, [join_key, "salt"], "left").drop("salt")


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    salt_cols: Sequence[str],
    **aggregates: tuple
) -> DataFrame:
    """Add group-level aggregates to every row, such as ``size=(F.sum, F.lit(1))``.

    Each aggregate is a (function, column) pair whose function can merge its own partial results
    (sum, min or max). Rows are pre-aggregated by salt to spread skewed groups across tasks.
    ``df`` is read twice, and the grouping columns must not contain nulls.
    """
    salted = with_salt(df, *salt_cols)
    salted_key = [*group_cols, "salt"]
    partial_aggs = salted.groupBy(salted_key).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    window = Window.partitionBy(*group_cols)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(final_aggs, salted_key).select(*df.columns, *aggregates)


def number_rows(
    df: DataFrame, group_col: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Assign consecutive 0-based row numbers within each group, even among tied rows.

    Intended for a small number of groups. Rows are sorted in range partitions of about equal size.
    Only per-partition group offsets are broadcast: at most one row per partition plus one per group.
    """
    with_tiebreaker = materialize_parquet(
        df.withColumn("_tie", F.monotonically_increasing_id()), "unsorted"
    )
    sort_key = [group_col, *order_cols, "_tie"]
    partitioned = with_tiebreaker.repartitionByRange(*sort_key).sortWithinPartitions(
        *sort_key
    )
    indexed = partitioned.select(
        *df.columns,
        F.spark_partition_id().alias("_range"),
        F.monotonically_increasing_id().alias("_place"),
    )
    indexed = materialize_parquet(indexed, "sorted")
    partition_stats = indexed.groupBy(group_col, "_range").agg(
        F.count("*").alias("_count"), F.min("_place").alias("_first")
    )
    n_preceding = F.sum("_count").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - F.col("_count")
    offsets = partition_stats.select(
        group_col, "_range", (n_preceding - F.col("_first")).alias("_shift")
    )
    return indexed.join(F.broadcast(offsets), [group_col, "_range"]).select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )
