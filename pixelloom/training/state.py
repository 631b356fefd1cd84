"""Training checkpoints that let an interrupted run resume with identical results."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pixelloom.errors import InvalidModelError
from pixelloom.sources.tables import AppendTable, small_table
from pixelloom.training.epochs import Learner, Metrics

_PROGRESS_SCHEMA = (
    "number INT, attempt INT, n_train BIGINT, loss DOUBLE, accuracy DOUBLE"
)
_STATES_SCHEMA = f"{_PROGRESS_SCHEMA}, recipe STRING, steps BIGINT, state BINARY"


def _run_signature(learner: Learner) -> str:
    """Return the configuration that must match to resume a run. The epoch count may differ."""
    return f"{learner.network.sizes} {replace(learner.settings, epochs=1)} {learner.holdout}"


class TrainingLog:
    """One checkpoint per completed epoch or batch: weights, Adam moments, steps and metrics."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, _STATES_SCHEMA)

    def last_number(self, before: int | None = None) -> int | None:
        return self._table.last_number(before)

    def save(
        self, number: int, learner: Learner, metrics: Metrics, attempt: int = 1
    ) -> None:
        row = (
            number,
            attempt,
            *metrics,
            _run_signature(learner),
            learner.steps,
            learner.state.tobytes(),
        )
        self._table.commit(
            small_table(self._table.spark, [row], _STATES_SCHEMA), number
        )

    def restore(self, number: int | None, initial: Learner) -> tuple[Learner, int]:
        """Return the learner and attempt at checkpoint ``number``, or ``(initial, 0)`` for None."""
        if number is None:
            return initial, 0
        row = self._table.read([number]).first()
        if row.recipe != _run_signature(initial):
            raise InvalidModelError(
                f"the state at {self._table.path} belongs to other settings: {row.recipe}"
            )
        return (
            initial.with_state(np.frombuffer(row.state, np.float32), row.steps),
            row.attempt,
        )

    def progress(self) -> DataFrame:
        return self._table.read().drop("recipe", "steps", "state")
