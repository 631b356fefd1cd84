"""Classification metrics for model evaluation.

Unless noted otherwise, functions take a scored DataFrame with one row per example. Rows are reduced
with map-side aggregation first, so subsequent windows run only over classes, bins or models.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelloom.functions.logits import accuracy, argmax, cross_entropy, label_rank
from pixelloom.network import Network
from pixelloom.operators.dataset import decode_labels, deduplicate_examples
from pixelloom.operators.scoring import map_model_groups, with_logits_per_model
from pixelloom.schemas import EXAMPLE_KEY, RAW_PIXELS

# Scores are rounded to this many decimal places before ranking; equal values count as ties.
SCORE_DECIMALS = 6


def _n_examples() -> Column:
    return F.count("*").alias("n_examples")


def _n_correct() -> Column:
    return F.count_if(F.col("prediction") == F.col("label")).alias("n_correct")


def evaluate(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_examples``, ``n_correct``, ``accuracy`` and mean ``loss``, overall or by group."""
    return scored.groupBy(*group_cols).agg(
        _n_examples(),
        _n_correct(),
        accuracy(F.col("prediction"), F.col("label")).alias("accuracy"),
        F.avg("loss").alias("loss"),
    )


def summarize_predictions(scored: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``n_examples``, ``n_correct`` and ``mean_confidence`` per group."""
    return scored.groupBy(*group_cols).agg(
        _n_examples(), _n_correct(), F.avg("confidence").alias("mean_confidence")
    )


def expected_class_sizes(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the expected count (summed probabilities) and actual count per group and class."""
    class_probs = F.posexplode_outer("probability").alias("class_index", "probability")
    return (
        scored.select(*group_cols, "label", class_probs)
        .groupBy(*group_cols, "class_index")
        .agg(
            F.sum("probability").alias("n_expected"),
            F.count_if(F.col("label") == F.col("class_index")).alias("n_actual"),
        )
    )


def confusion_matrix(
    scored: DataFrame, n_classes: int, weight: Column | int = 1
) -> DataFrame:
    """Count every (label, prediction) pair, including empty cells, with its share of the label."""
    classes = F.sequence(F.lit(0), F.lit(n_classes - 1))
    empty_cells = scored.sparkSession.range(n_classes).select(
        F.col("id").cast("int").alias("label"),
        F.explode(classes).alias("prediction"),
        F.lit(0).alias("n"),
    )
    cells = (
        scored.select("label", "prediction", F.lit(weight).alias("n"))
        .unionByName(empty_cells)
        .groupBy("label", "prediction")
        .agg(F.sum("n").alias("n_examples"))
    )
    label_total = F.sum("n_examples").over(Window.partitionBy("label"))
    return cells.withColumn("share_of_label", F.try_divide("n_examples", label_total))


def class_metrics(scored: DataFrame, class_names: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and mean loss; null if the denominator is zero."""
    cells = scored.groupBy("label", "prediction").agg(
        _n_examples(), F.sum("loss").alias("loss")
    )
    class_col = F.explode(F.array_distinct(F.array("label", "prediction"))).alias(
        "class"
    )
    actual = F.col("class") == F.col("label")
    predicted = F.col("class") == F.col("prediction")
    totals = (
        cells.select("*", class_col)
        .groupBy("class")
        .agg(
            F.sum(F.when(actual, F.col("n_examples"))).alias("n_actual"),
            F.sum(F.when(predicted, F.col("n_examples"))).alias("n_predicted"),
            F.sum(F.when(actual & predicted, F.col("n_examples"))).alias("n_correct"),
            F.sum(F.when(actual, F.col("loss"))).alias("loss"),
        )
        .withColumnRenamed("class", "label")
    )
    count_cols = ["n_actual", "n_predicted", "n_correct"]
    n_actual, n_predicted, n_correct = map(F.col, count_cols)
    return (
        class_names.join(totals, "label", "left")
        .fillna(0, count_cols)
        .select(
            "label",
            "class_name",
            *count_cols,
            F.try_divide(n_correct, n_predicted).alias("class_precision"),
            F.try_divide(n_correct, n_actual).alias("class_recall"),
            F.try_divide(2 * n_correct, n_actual + n_predicted).alias("f1"),
            F.try_divide("loss", n_actual).alias("mean_loss"),
        )
    )


def top_k_accuracy(scored: DataFrame, n_classes: int) -> DataFrame:
    """Compute how often the label is among the top ``k`` logits, per split and ``k``."""
    rank = label_rank(F.col("logits"), F.col("label")).alias("rank")
    return (
        scored.groupBy("split", rank)
        .count()
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n_classes))))
        .groupBy("split", "k")
        .agg(
            F.sum("count").alias("n_examples"),
            F.sum(
                F.when(F.col("rank") <= F.col("k"), F.col("count")).otherwise(0)
            ).alias("n_hits"),
        )
        .withColumn("accuracy", F.col("n_hits") / F.col("n_examples"))
    )


def confidence_calibration(scored: DataFrame, n_classes: int) -> DataFrame:
    """Compare mean confidence with accuracy in bins of ten percentage points.

    The lowest bin contains chance-level confidence, and the highest includes 100% confidence.
    """
    chance_bin = 100 // n_classes // 10 * 10
    raw_bin = (F.floor(F.col("confidence") / 10) * 10).cast("int")
    bin_start = F.greatest(F.least(raw_bin, F.lit(90)), F.lit(chance_bin)).alias(
        "bin_start"
    )
    weight = F.col("n_examples")
    all_bins = Window.partitionBy()
    gap = F.abs(F.col("mean_confidence") - F.col("percent_correct"))
    return (
        summarize_predictions(scored, bin_start)
        .withColumn("percent_correct", 100 * F.col("n_correct") / weight)
        .withColumn(
            "calibration_error",
            F.sum(gap * weight).over(all_bins) / F.sum(weight).over(all_bins),
        )
    )


def confidence_thresholds(scored: DataFrame) -> DataFrame:
    """Compute coverage and accuracy at each confidence threshold from 0 to 99 percent."""
    binned = scored.select(
        F.least(F.floor("confidence"), F.lit(99)).alias("threshold"),
        F.lit(1).alias("n"),
        (F.col("prediction") == F.col("label")).cast("int").alias("correct"),
    )
    all_thresholds = scored.sparkSession.range(100).select("id", F.lit(0), F.lit(0))
    bin_counts = (
        binned.union(all_thresholds)
        .groupBy("threshold")
        .agg(F.sum("n").alias("n"), F.sum("correct").alias("correct"))
    )
    window = Window.orderBy(F.desc("threshold"))
    n_accepted = F.sum("n").over(window)
    n_correct = F.sum("correct").over(window)
    return bin_counts.select(
        F.col("threshold").cast("int"),
        n_accepted.alias("n_accepted"),
        n_correct.alias("n_correct"),
        F.try_divide(n_accepted, F.sum("n").over(Window.partitionBy())).alias(
            "coverage"
        ),
        F.try_divide(n_correct, n_accepted).alias("accuracy"),
    )


def confident_mistakes(
    scored: DataFrame, class_names: DataFrame, per_class: int = 25
) -> DataFrame:
    """Return the highest-confidence misclassifications for each label.

    Spark applies the rank limit within each task before the shuffle, so a large class does not
    produce a skewed partition.
    """
    by_confidence = Window.partitionBy("label").orderBy(
        F.round("confidence", SCORE_DECIMALS).desc(), "pos"
    )
    errors = (
        scored.filter(F.col("prediction") != F.col("label"))
        .withColumn("place", F.row_number().over(by_confidence))
        .filter(F.col("place") <= per_class)
    )
    decoded = decode_labels(
        errors, class_names, actual_name="label", predicted_name="prediction"
    )
    return decoded.select(
        "label", "place", "pos", "actual_name", "predicted_name", "confidence"
    )


def class_roc_auc(scored: DataFrame, n_classes: int) -> DataFrame:
    """Compute one-vs-rest ROC AUC for each class, giving tied scores half credit.

    To avoid a pairwise join, examples are counted per rounded score (at most 1,000,001 values per
    class), and each positive contributes the number of negatives ranked below it.
    """
    is_positive = F.col("label") == F.col("class_index")
    score_counts = (
        scored.select(
            "label", F.posexplode("probability").alias("class_index", "score")
        )
        .groupBy("class_index", F.round("score", SCORE_DECIMALS).alias("score"))
        .agg(
            F.count_if(is_positive).alias("positive"),
            F.count_if(~is_positive).alias("negative"),
        )
    )
    window = Window.partitionBy("class_index").orderBy("score")
    negatives_below = F.sum("negative").over(window) - F.col("negative") / 2
    totals = (
        score_counts.withColumn("wins", F.col("positive") * negatives_below)
        .groupBy("class_index")
        .agg(
            F.sum("positive").alias("n_positive"),
            F.sum("negative").alias("n_negative"),
            F.sum("wins").alias("wins"),
        )
    )
    n_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return (
        scored.sparkSession.range(n_classes)
        .select(F.col("id").cast("int").alias("class_index"))
        .join(totals, "class_index", "left")
        .fillna(0, ["n_positive", "n_negative"])
        .withColumn("auc", F.try_divide("wins", n_pairs))
        .drop("wins")
    )


def accuracy_by_source(scored: DataFrame) -> DataFrame:
    """Compute accuracy, mean confidence and the most misclassified label per photo station."""
    per_label = scored.groupBy("source_id", "label").agg(
        _n_examples(), _n_correct(), F.sum("confidence").alias("confidence")
    )
    n_errors = F.col("n_examples") - F.col("n_correct")
    error_sort_key = F.when(n_errors > 0, F.struct(n_errors, -F.col("label")))
    return per_label.groupBy("source_id").agg(
        F.sum("n_examples").alias("n_examples"),
        F.sum("n_correct").alias("n_correct"),
        (F.sum("n_correct") / F.sum("n_examples")).alias("accuracy"),
        (F.sum("confidence") / F.sum("n_examples")).alias("mean_confidence"),
        F.max_by("label", error_sort_key).alias("worst_label"),
    )


def evaluate_models(
    df: DataFrame, networks: Mapping[str, Network], *group_cols: str
) -> DataFrame:
    """Run ``evaluate`` per ``model_file``, scanning the valid examples once per model group."""
    return map_model_groups(
        networks, lambda group: _evaluate_group(df, group, *group_cols)
    )


def _evaluate_group(
    df: DataFrame, networks: Mapping[str, Network], *group_cols: str
) -> DataFrame:
    results = F.transform(
        "models",
        lambda model: F.struct(
            argmax(model["logits"]).alias("prediction"),
            cross_entropy(model["logits"], F.col("label")).alias("loss"),
        ),
    )
    scored = with_logits_per_model(df, networks, RAW_PIXELS).withColumn(
        "results", results
    )
    exploded = deduplicate_examples(scored).select(
        *group_cols, "label", F.posexplode("results").alias("model", "result")
    )
    model_file = F.get(F.lit(list(networks)), "model").alias("model_file")
    return evaluate(
        exploded.select(model_file, *group_cols, "label", "result.*"),
        "model_file",
        *group_cols,
    )


def compare_models(df: DataFrame, networks: Mapping[str, Network]) -> DataFrame:
    """Return each model's parameter count, metrics and rank (``place``) on valid examples."""
    param_counts = F.lit([len(network.parameters) for network in networks.values()])
    param_count_by_model = F.map_from_arrays(F.lit(list(networks)), param_counts)
    return evaluate_models(df, networks).select(
        "model_file",
        param_count_by_model[F.col("model_file")].cast("bigint").alias("n_parameters"),
        "n_examples",
        "n_correct",
        "accuracy",
        "loss",
        F.rank().over(Window.orderBy(F.desc("n_correct"))).alias("place"),
    )


def model_disagreements(
    df: DataFrame, current: Network, candidate: Network
) -> DataFrame:
    """Return the valid stored examples where two models disagree, and which one is correct."""
    scored = with_logits_per_model(
        df, {"current": current, "candidate": candidate}, RAW_PIXELS
    )
    old_pred = F.col("current_prediction")
    new_pred = F.col("candidate_prediction")
    compared = scored.select(
        *EXAMPLE_KEY,
        "label",
        argmax(F.col("models")[0]["logits"]).alias("current_prediction"),
        argmax(F.col("models")[1]["logits"]).alias("candidate_prediction"),
    )
    outcome = (
        F.when(new_pred == F.col("label"), "fixed")
        .when(old_pred == F.col("label"), "broken")
        .otherwise("both_wrong")
    )
    return (
        deduplicate_examples(compared)
        .filter(old_pred != new_pred)
        .withColumn("outcome", outcome)
    )
