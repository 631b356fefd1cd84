"""Convert logits to probabilities, predictions, losses and report lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields: predicted class name, confidence as an integer percentage (width 2), actual class name.
REPORT_LINE_FORMAT = " Prediction: %s | Confidence: %2.0f%% | Actual: %s"


def _repeat_like(value: Column, like: Column) -> Column:
    """Repeat ``value`` to the length of ``like`` to avoid recomputing it inside a lambda."""
    return F.array_repeat(value, F.array_size(like))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _shifted_exp(logits: Column) -> Column:
    """Exponentiate each logit after subtracting the maximum, which prevents overflow."""
    max_logits = _repeat_like(F.array_max(logits), logits)
    return F.zip_with(
        logits, max_logits, lambda logit, max_logit: F.exp(logit - max_logit)
    )


def softmax(logits: Column) -> Column:
    """Return probabilities that sum to 1 and are invariant to a constant shift of the logits."""
    exps = _shifted_exp(logits)
    return F.zip_with(
        exps, _repeat_like(_array_sum(exps), logits), lambda x, total: x / total
    )


def argmax(values: Column) -> Column:
    """Return the 0-based index of the maximum value, breaking ties by lowest index."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def confidence(logits: Column) -> Column:
    """Return the highest class probability as a percentage."""
    return 100 / _array_sum(_shifted_exp(logits))


def cross_entropy(logits: Column, label: Column) -> Column:
    """Return the label's negative log-likelihood, unclipped and finite; null for unknown labels."""
    return F.log(_array_sum(_shifted_exp(logits))) + (
        F.array_max(logits) - F.get(logits, label)
    )


def accuracy(prediction: Column, label: Column) -> Column:
    """Aggregate function: return the fraction of rows whose prediction matches the label."""
    return F.avg((prediction == label).cast("double"))


def label_rank(logits: Column, label: Column) -> Column:
    """Return the label's 1-based rank, ordered by logit descending and then by class index."""
    label_logit = F.get(logits, label)
    higher_ranked = F.filter(
        logits, lambda x, k: (x > label_logit) | ((x == label_logit) & (k < label))
    )
    return F.array_size(higher_ranked) + 1


def format_prediction(
    predicted_name: Column, percent: Column, actual_name: Column
) -> Column:
    """Format a report line. ``rint`` rounds half to even, unlike the formatter."""
    return F.format_string(
        REPORT_LINE_FORMAT, predicted_name, F.rint(percent), actual_name
    )
