"""A quality classifier learned from trusted documents and unlabelled text alone.

No document is ever given as a bad example. The corpus is taken for a mixture of good text, which
looks like the trusted documents, and the rest:

1. A first classifier tells trusted documents from the corpus. Where it scores high, the corpus is
   all good, so the ratio of the two shares there estimates the share of good text, the class prior
   (best-bin estimation; Garg et al., 2021). The shares are counted over all distinct texts.
2. The final classifier minimises the non-negative unbiased risk (Kiryo et al., 2017):
   ``prior * loss(trusted as good) + max(0, loss(corpus as bad) - prior * loss(trusted as bad))``.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelloom.cluster import materialize_parquet
from pixelloom.llm.documents import select_id_and_text, text_hash, text_or_empty
from pixelloom.llm.text_features import N_FEATURES, text_features

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000

_SCORE_BINS = 500
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3
_MIN_FEATURE_SCALE = 0.01
# Deviations up to this many spreads count for nothing. Otherwise a family of ordinary documents of
# which none happens to be trusted could be told apart, and would be learned as bad.
_TOLERANCE = 2.0


class QualityModel(NamedTuple):
    """Logistic in how far each feature lies above and below what is usual in trusted text."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """What the weights apply to: damped deviations upwards, downwards, and a constant."""
        deviations = (features - self.centre) / self.spread
        both = np.log1p(
            np.maximum(np.hstack([deviations, -deviations]) - _TOLERANCE, 0)
        )
        return np.hstack([both, np.ones((len(features), 1))])

    def score(self, features: Column) -> Column:
        """The probability of good text, as an expression that the JVM evaluates."""
        logit = F.lit(float(self.weights[-1]))
        up, down = self.weights[:-1].reshape(2, N_FEATURES).tolist()
        for i in range(N_FEATURES):
            deviation = (features[i] - float(self.centre[i])) / float(self.spread[i])
            excess = F.greatest(F.abs(deviation) - _TOLERANCE, F.lit(0.0))
            logit += F.when(deviation > 0, up[i]).otherwise(down[i]) * F.log1p(excess)
        return 1 / (1 + F.exp(-logit))


_N_WEIGHTS = 2 * N_FEATURES + 1
NEUTRAL_MODEL = QualityModel(
    np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(_N_WEIGHTS), 0.5
)

# The mean loss and its gradient for inputs and weights, if all rows are good (1) or bad (-1).
Loss = Callable[[np.ndarray, np.ndarray, int], tuple[float, np.ndarray]]


def logistic_loss(
    inputs: np.ndarray, weights: np.ndarray, sign: int
) -> tuple[float, np.ndarray]:
    losses = np.logaddexp(0, -sign * (inputs @ weights))
    return losses.mean(), sign * np.expm1(-losses) @ inputs / len(inputs)


def sigmoid_loss(
    inputs: np.ndarray, weights: np.ndarray, sign: int
) -> tuple[float, np.ndarray]:
    losses = (1 - np.tanh(sign * (inputs @ weights) / 2)) / 2
    return losses.mean(), sign * (losses * (losses - 1)) @ inputs / len(inputs)


def non_negative_risk(
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    loss: Loss,
    weights: np.ndarray,
) -> tuple[float, np.ndarray]:
    """The risk, and the gradient to descend.

    An estimated loss on bad text below zero is a sign of overfitting. It then counts as zero, and
    the step goes to raising it again.
    """
    as_good, good_gradient = loss(trusted, weights, 1)
    as_bad, bad_gradient = loss(trusted, weights, -1)
    all_bad, all_gradient = loss(unlabelled, weights, -1)
    on_bad = all_bad - prior * as_bad
    on_bad_gradient = all_gradient - prior * bad_gradient
    if on_bad < 0:
        return prior * as_good, -on_bad_gradient
    return prior * as_good + on_bad, prior * good_gradient + on_bad_gradient


def _naive_risk(
    trusted: np.ndarray, unlabelled: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """The risk of telling trusted rows from unlabelled ones, and its gradient."""
    as_good = logistic_loss(trusted, weights, 1)
    as_bad = logistic_loss(unlabelled, weights, -1)
    return as_good[0] + as_bad[0], as_good[1] + as_bad[1]


def _minimize_with_adam(
    risk_at: Callable, weights: np.ndarray, decay: float
) -> np.ndarray:
    """Full-batch Adam with a falling rate; the constant's weight does not decay."""
    mean, square = np.zeros((2, _N_WEIGHTS))
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = risk_at(weights)[1] + decay * np.append(weights[:-1], 0)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        direction = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights = (
            weights
            - _LEARNING_RATE * min(1, 4 * (1 - step / _TRAINING_STEPS)) * direction
        )
    return weights


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good text, from two histograms of scores with the lowest bin first.

    Above any score, the corpus's share divided by the trusted share is at least the prior. The
    score with the lowest upper confidence bound on that ratio is chosen.
    """
    margin = sum(
        math.sqrt(math.log(40) / (2 * counts.sum())) for counts in (trusted, unlabelled)
    )
    good, mixed = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in (trusted, unlabelled)
    )
    good, mixed = good[good > 0], mixed[good > 0]
    best = np.argmin((mixed + margin) / good)
    return min(1.0, float(mixed[best] / good[best]))


def _featurize_documents(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Narrow rows of ``doc_id, text_hash, features, trusted``; the texts are not shuffled."""
    rows = select_id_and_text(documents).select(
        "doc_id", text_hash(), text_features(F.col("text")).alias("features")
    )
    ids = trusted_ids.select(
        F.col("doc_id").cast("bigint").alias("trusted_id")
    ).distinct()
    # Rows without an id match nothing, and their hash keeps them from meeting in one task.
    marked = rows.join(
        ids, F.coalesce("doc_id", "text_hash") == F.col("trusted_id"), "left"
    )
    trusted = F.coalesce(F.col("doc_id") == F.col("trusted_id"), F.lit(False))
    return materialize_parquet(
        marked.select(*rows.columns, trusted.alias("trusted")), "text-features"
    )


def _sample_features(rows: DataFrame, n_rows: int, max_rows: int) -> np.ndarray:
    """The features of at most ``max_rows`` rows, drawn by hash whatever the partitioning."""
    drawn = rows.withColumn("draw", F.pmod("text_hash", F.lit(1 << 40)))
    likely = drawn.filter(F.col("draw") < (1.1 * max_rows + 100) / n_rows * (1 << 40))
    features = (
        likely.orderBy("draw").limit(max_rows).select("features").toArrow()["features"]
    )
    return (
        features.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
        .astype(float)
    )


def _score_histograms(rows: DataFrame, model: QualityModel) -> np.ndarray:
    score_bin = F.floor(model.score(F.col("features")) * _SCORE_BINS)
    counted = rows.groupBy(score_bin.alias("bin")).agg(
        F.count_if("trusted"), F.count("*")
    )
    histograms = np.zeros((2, _SCORE_BINS + 1))
    for number, *counts in counted.collect():
        histograms[:, number] = counts
    return histograms


def _fit(measured: DataFrame, max_training_rows: int) -> QualityModel:
    once = [F.first("features").alias("features"), F.max("trusted").alias("trusted")]
    rows = materialize_parquet(
        measured.groupBy("text_hash").agg(*once), "distinct-features"
    )
    n_trusted, n_rows = rows.agg(F.count_if("trusted"), F.count("*")).first()
    if not n_trusted:
        return NEUTRAL_MODEL
    good = _sample_features(rows.filter("trusted"), n_trusted, max_training_rows)
    mixed = _sample_features(rows, n_rows, max_training_rows)
    if not len(good) or not len(mixed):
        return NEUTRAL_MODEL
    usual = {
        "centre": np.median(good, axis=0),
        "spread": good.std(axis=0) + _MIN_FEATURE_SCALE,
    }
    model = NEUTRAL_MODEL._replace(**usual)
    weights = NEUTRAL_MODEL.weights
    samples = model.inputs(good), model.inputs(mixed)
    telling = _minimize_with_adam(
        partial(_naive_risk, *samples), weights, 10 * _WEIGHT_DECAY
    )
    prior = estimate_prior(*_score_histograms(rows, model._replace(weights=telling)))
    # The sigmoid loss withstands an error in the prior but has flat regions, so it comes second.
    for loss in (logistic_loss, sigmoid_loss):
        risk_at = partial(non_negative_risk, *samples, prior, loss)
        weights = _minimize_with_adam(risk_at, weights, _WEIGHT_DECAY)
    return model._replace(weights=weights, prior=prior)


def fit_quality_model(
    documents: DataFrame,
    trusted_ids: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Learn from the documents whose ``doc_id`` is in ``trusted_ids``, with all as unlabelled text.

    The weights are fitted on at most ``max_training_rows`` trusted and as many unlabelled texts;
    the prior is estimated from all texts. Equal texts count once, as trusted if any copy is. A null
    id is never trusted. Without a trusted text the model is ``UNDECIDED`` and scores everything
    0.5.
    """
    return _fit(_featurize_documents(documents, trusted_ids), max_training_rows)


def score_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Fit a model and give every input row's ``doc_id`` and ``score``, reading each text once.

    A score depends on the whole text and on nothing else; a null text scores like an empty one.
    Null ids are carried along and repeated rows give repeated results. Other columns are ignored;
    no rows give no rows.
    """
    rows = _featurize_documents(documents, trusted_ids)
    model = _fit(rows, max_training_rows)
    return rows.select("doc_id", model.score(F.col("features")).alias("score"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """The rows that score at least ``threshold``, with all their columns and without a shuffle."""
    rows = documents.select(
        F.struct("*").alias("row"), text_features(text_or_empty()).alias("features")
    )
    return rows.filter(model.score(F.col("features")) >= threshold).select("row.*")
