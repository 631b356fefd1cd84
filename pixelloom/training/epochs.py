"""Mini-batch training with local updates and model averaging.

Running a Spark job per mini-batch would be dominated by overhead. Instead, in each round (leg),
every shard runs Adam over its own block from the same initial state, and the shards' weights and
moments are averaged, weighted by row count (McMahan et al., 2017). An epoch runs all legs in
sequence, so it uses every example once. With one shard this is standard Adam. Multiple learners can
share a pass, so hyperparameter search and cross-validation need no more scans than a single run.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pixelloom.errors import (
    InvalidModelError,
    InvalidSettingError,
    JobFailedError,
    NoTrainingDataError,
)
from pixelloom.network import Network, compute_batch_totals
from pixelloom.training.adam import adam_update
from pixelloom.training.blocks import Block, TrainingSet


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. If ``n_shards`` is None, it is derived from the data size.

    Averaging across shards reduces update noise, so the default learning rate and batch size are
    larger than the usual 0.001 and 32, which suit ``n_shards=1``.
    """

    hidden_units: tuple[int, ...] = (128,)
    epochs: int = 10
    batch_size: int = 64
    learning_rate: float = 0.004
    seed: int = 0
    n_shards: int | None = None

    def __post_init__(self):
        n_shards = 1 if self.n_shards is None else self.n_shards
        if (
            min(
                self.epochs,
                self.batch_size,
                self.learning_rate,
                n_shards,
                *self.hidden_units,
            )
            <= 0
        ):
            raise InvalidSettingError(
                f"sizes, counts and the rate must be positive: {self}"
            )
        if self.seed < 0:
            raise InvalidSettingError("the seed must not be negative")


DEFAULT_SETTINGS = TrainingSettings()


class Fold(NamedTuple):
    """A cross-validation fold: the examples where ``key % n_folds == remainder``."""

    remainder: int
    n_folds: int

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return keys % self.n_folds == self.remainder


class Metrics(NamedTuple):
    """Mean loss and accuracy over ``n`` examples; both are None when ``n`` is 0."""

    n: int
    loss: float | None
    accuracy: float | None

    @classmethod
    def from_tally(cls, totals: np.ndarray) -> "Metrics":
        n, total_loss, n_correct = totals.tolist()
        return cls(int(n), total_loss / n, n_correct / n) if n else cls(0, None, None)


class Learner(NamedTuple):
    """The model, optimizer state and settings carried between training rounds."""

    network: Network
    moments: np.ndarray
    steps: int
    settings: TrainingSettings
    holdout: Fold | None = None

    @classmethod
    def start_from(
        cls, network: Network, settings: TrainingSettings, holdout: Fold | None = None
    ) -> "Learner":
        parameters = network.parameters.astype(np.float32)
        moments = np.zeros((2, len(parameters)), np.float32)
        return cls(network.with_parameters(parameters), moments, 0, settings, holdout)

    @property
    def model(self) -> Network:
        """The network in float64, the precision used for saving and scoring."""
        return self.network.with_parameters(self.network.parameters.astype(np.float64))

    @property
    def state(self) -> np.ndarray:
        """The parameters and both Adam moments, concatenated into one vector."""
        return np.concatenate([self.network.parameters, *self.moments])

    def with_state(self, state: np.ndarray, steps: int) -> "Learner":
        state_matrix = state.astype(np.float32).reshape(3, -1)
        network = self.network.with_parameters(state_matrix[0])
        return self._replace(network=network, moments=state_matrix[1:], steps=steps)


def init_learner(
    data: TrainingSet, settings: TrainingSettings, holdout: Fold | None = None
) -> Learner:
    """Create a randomly initialized learner whose input and output sizes match the data."""
    layer_sizes = (
        data.encoding.n_inputs,
        *settings.hidden_units,
        data.encoding.n_classes,
    )
    return Learner.start_from(
        Network.random(layer_sizes, settings.seed), settings, holdout
    )


def _train_on_block(
    block: Block, task: tuple[Sequence[Learner], int]
) -> list[np.ndarray]:
    """Train each learner on one block.

    Return the block size followed by two vectors per learner: its state, and its metric totals
    with the step count appended. State and step count are weighted by the training row count.
    """
    learners, epoch = task
    results = [np.array([len(block.keys)])]
    for learner in learners:
        network, moments, steps, settings, holdout = learner
        rng = np.random.default_rng([settings.seed, epoch, block.number])
        order = rng.permutation(len(block.keys))
        if holdout is not None:
            order = order[~holdout.holds(block.keys[order])]
        gradient = np.empty_like(network.parameters)
        logits = np.empty((len(order), network.n_classes), np.float32)
        for start in range(0, len(order), settings.batch_size):
            batch = slice(start, start + settings.batch_size)
            logits[batch] = network.backpropagate(
                *block.take(order[batch], np.float32), gradient
            )
            steps += 1
            adam_update(
                network.parameters, moments, gradient, steps, settings.learning_rate
            )
        totals = np.append(
            compute_batch_totals(logits, block.labels[order]), steps * len(order)
        )
        results += [learner.state * len(order), totals]
    return results


def train_epoch(
    data: TrainingSet, learners: Sequence[Learner], epoch: int
) -> tuple[list[Learner], list[Metrics]]:
    """Train all learners for one epoch. Metrics are accumulated during training."""
    shape = (data.encoding.n_inputs, data.encoding.n_classes)
    if any(
        (learner.network.n_inputs, learner.network.n_classes) != shape
        for learner in learners
    ):
        raise InvalidModelError(
            f"the data has {shape[0]} inputs and {shape[1]} classes"
        )
    learners, epoch_totals, n_seen = list(learners), np.zeros((len(learners), 3)), 0
    for leg in range(data.layout.n_legs):
        sums = data.add_up(_train_on_block, (learners, epoch), leg)
        n_seen += int(sums[0][0]) if sums else 0
        for i, (state_sum, totals) in enumerate(zip(sums[1::2], sums[2::2])):
            n_rows, steps_sum = totals[0], totals[-1]
            if not np.isfinite(state_sum).all():
                raise JobFailedError(f"training diverged in epoch {epoch}")
            if n_rows:
                learners[i] = learners[i].with_state(
                    state_sum / n_rows, int(steps_sum / n_rows)
                )
                epoch_totals[i] += totals[:-1]
    if n_seen != data.n_rows:
        raise JobFailedError(
            f"epoch {epoch} saw {n_seen} of the {data.n_rows} stored examples"
        )
    if not epoch_totals[:, 0].all():
        raise NoTrainingDataError("every usable example is held out")
    return learners, [Metrics.from_tally(totals) for totals in epoch_totals]


def train_learners(
    data: TrainingSet, learners: Sequence[Learner], epochs: int
) -> tuple[list[Learner], list[list[Metrics]]]:
    """Train multiple learners in shared passes and return them with their per-epoch metrics."""
    metrics_by_epoch = []
    for epoch in range(1, epochs + 1):
        learners, metrics = train_epoch(data, learners, epoch)
        metrics_by_epoch.append(metrics)
    return list(learners), [list(history) for history in zip(*metrics_by_epoch)]


def fit(
    data: TrainingSet,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    start: Network | None = None,
) -> tuple[Network, list[Metrics]]:
    """Train a network from random weights or ``start`` and return it with its per-epoch metrics."""
    initial = (
        init_learner(data, settings)
        if start is None
        else Learner.start_from(start, settings)
    )
    [learner], [history] = train_learners(data, [initial], settings.epochs)
    return learner.model, history


def _evaluate_on_block(
    block: Block, models: Sequence[tuple[Network, Fold | None]]
) -> list:
    results = []
    for network, fold in models:
        rows = None if fold is None else np.flatnonzero(fold.holds(block.keys))
        results.append(
            sum(
                compute_batch_totals(network.logits(x), y)
                for x, y in block.in_pieces(rows)
            )
        )
    return results


def measure(
    data: TrainingSet, models: Sequence[tuple[Network, Fold | None]]
) -> list[Metrics]:
    """Compute each network's loss and accuracy on its fold, or on all examples, in one pass."""
    return [
        Metrics.from_tally(totals)
        for totals in data.add_up(_evaluate_on_block, list(models))
    ]
