"""Approximate metrics that use sketches and sampling to trade exactness for much lower cost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelloom.cluster import materialize
from pixelloom.functions.logits import accuracy
from pixelloom.functions.times import utc_date
from pixelloom.network import Network
from pixelloom.operators.dataset import deduplicate_examples, filter_valid_examples
from pixelloom.operators.scoring import score
from pixelloom.schemas import DEFAULT_SPEC, EXAMPLE_KEY, RAW_PIXELS, ImageSpec

# The rank error of a percentile is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2000
# 2 ** SKETCH_BITS registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14
# Each day's sketches are first merged in this many groups, so that no single task merges them all.
SKETCH_GROUPS = 256
# Multiple of the requested sample size to select as candidates before taking the final sample.
OVERSAMPLING_FACTOR = 2


def approx_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate percentile and the exact ``n_examples`` for each group and ``pct``."""
    fractions = [percentile / 100 for percentile in percentiles]
    aggregated = df.groupBy(*group_cols).agg(
        F.count("*").alias("n_examples"),
        F.percentile_approx(value_col, fractions, QUANTILE_ACCURACY).alias("quantiles"),
    )
    exploded = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    ).alias("pct", value_col)
    return aggregated.select(*group_cols, "n_examples", exploded).select(
        *group_cols, "pct", "n_examples", value_col
    )


def _distinct_count(sketch: Column) -> Column:
    """Estimate cardinality. The self-union forces a register-only, order-independent estimate."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_feed_counts(feed: DataFrame) -> DataFrame:
    """Estimate daily distinct examples and sources, and cumulative examples, with HLL sketches."""
    group = F.spark_partition_id() % SKETCH_GROUPS
    daily_sketches = (
        feed.withColumns({"sent_day": utc_date("sent_at"), "group": group})
        .groupBy("sent_day", "group")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(*EXAMPLE_KEY), SKETCH_BITS).alias("examples"),
            F.hll_sketch_agg("source_id", SKETCH_BITS).alias("sources"),
        )
        .groupBy("sent_day")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_union_agg("examples").alias("examples"),
            F.hll_union_agg("sources").alias("sources"),
        )
    )
    cumulative_sketch = F.hll_union_agg("examples").over(Window.orderBy("sent_day"))
    return daily_sketches.withColumn("so_far", cumulative_sketch).select(
        "sent_day",
        "n_rows",
        _distinct_count(F.col("examples")).alias("approx_examples"),
        _distinct_count(F.col("so_far")).alias("approx_examples_so_far"),
        _distinct_count(F.col("sources")).alias("approx_sources"),
    )


def sampled_accuracy(
    examples: DataFrame,
    network: Network,
    sample_size: int = 1000,
    seed: int = 0,
    spec: ImageSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return each split's exact valid example count and the accuracy on a uniform sample of them.

    Each key is hashed to a value in [0, 1), ``lot``, and the lowest values are sampled, so the
    sample is deterministic. One scan counts all valid examples and scores only the candidates below
    a threshold. The threshold is estimated from the keys alone; if it yields too few valid
    candidates, sampling is retried with a higher one.
    """
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(*EXAMPLE_KEY, F.lit(seed)), 11
    ) / float(1 << 53)
    valid_df = filter_valid_examples(examples, spec=spec).withColumn(
        "lot", uniform_hash
    )
    split_sizes = dict(
        examples.groupBy("split").agg(F.approx_count_distinct("pos")).collect()
    )
    target_size = OVERSAMPLING_FACTOR * sample_size
    while True:
        candidates = _score_sample_candidates(
            valid_df, network, {s: target_size / n for s, n in split_sizes.items()}
        )
        counts = candidates.groupBy("split").agg(F.sum("n"), F.count("lot")).collect()
        if all(
            n_candidates >= min(sample_size, n_valid)
            for _, n_valid, n_candidates in counts
        ):
            break
        split_sizes = {split: n_valid for split, n_valid, _ in counts}
        target_size *= OVERSAMPLING_FACTOR
    sample_window = Window.partitionBy("split").orderBy(F.asc_nulls_last("lot"), "pos")
    is_sampled = F.col("lot").isNotNull() & (
        F.row_number().over(sample_window) <= sample_size
    )
    return (
        candidates.withColumn("won", is_sampled)
        .groupBy("split")
        .agg(
            F.sum("n").alias("n_examples"),
            F.count_if("won").alias("n_sampled"),
            accuracy(F.when(F.col("won"), F.col("prediction")), F.col("label")).alias(
                "accuracy"
            ),
        )
    )


def _score_sample_candidates(
    valid_df: DataFrame, network: Network, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one scored row per candidate, plus one row per split counting the other examples."""
    is_candidate = F.lit(False)
    for split, fraction in fractions.items():
        is_candidate |= (F.col("split") == split) & (F.col("lot") < fraction)
    masked = valid_df.withColumn("pixels", F.when(is_candidate, F.col("pixels")))
    detail_cols = ["pos", "lot", "label", "prediction"]
    deduplicated = deduplicate_examples(
        score(masked, network, RAW_PIXELS).select("split", *detail_cols)
    )
    masked_cols = [
        F.when(is_candidate, F.col(name)).alias(name) for name in detail_cols
    ]
    return materialize(
        deduplicated.groupBy("split", *masked_cols).agg(F.count("*").alias("n"))
    )
