"""Deterministic full-batch optimizers."""

from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from pixelloom.errors import JobFailedError
from pixelloom.network import LINEAR, Layer, Network, log_softmax, compute_batch_totals
from pixelloom.training.adam import adam_update
from pixelloom.training.blocks import Block, TrainingSet
from pixelloom.training.epochs import Metrics

# The Hessian grows quadratically with the parameter count, so larger layers use L-BFGS instead.
MAX_NEWTON_PARAMETERS = 4096
MAX_REFIT_PASSES = 2000
_LBFGS_HISTORY_SIZE = 50
# Armijo condition: a step must achieve this fraction of the decrease predicted by the gradient.
_SUFFICIENT_DECREASE = 1e-4
# Smaller probabilities contribute negligible curvature, and their squares would be subnormal.
_NEGLIGIBLE_PROBABILITY = 1e-9


def _gradient_on_block(block: Block, network: Network) -> list[np.ndarray]:
    gradient_sum, gradient = np.zeros((2, len(network.parameters)))
    totals = np.zeros(3)
    for inputs, labels in block.in_pieces():
        totals += compute_batch_totals(
            network.backpropagate(inputs, labels, gradient), labels
        )
        gradient_sum += len(labels) * gradient
    return [gradient_sum, totals]


def full_batch_adam(
    data: TrainingSet, network: Network, n_updates: int, learning_rate: float = 0.001
) -> Iterator[tuple[Network, Metrics]]:
    """Yield the network and its metrics on ``data`` after 0 through ``n_updates`` Adam updates."""
    moments = np.zeros((2, len(network.parameters)))
    for step in range(1, n_updates + 2):
        gradient, totals = data.add_up(_gradient_on_block, network)
        metrics = Metrics.from_tally(totals)
        yield network, metrics
        network = network.with_parameters(network.parameters.copy())
        adam_update(
            network.parameters, moments, gradient / metrics.n, step, learning_rate
        )


def _output_gradient_on_block(block: Block, network: Network) -> list[np.ndarray]:
    """Return the metric totals and the output layer's summed gradient."""
    totals = np.zeros(3)
    gradient = np.zeros((network.n_classes, network.sizes[-2] + 1))
    for inputs, labels in block.in_pieces():
        *_, hidden, logits = inputs, *network.outputs(inputs)
        errors = np.exp(log_softmax(logits))
        errors[np.arange(len(labels)), labels] -= 1
        totals += compute_batch_totals(logits, labels)
        gradient += errors.T @ np.column_stack([np.ones(len(labels)), hidden])
    return [totals, gradient.ravel()]


def _output_hessian_on_block(block: Block, network: Network) -> list[np.ndarray]:
    """Return metric totals and the output layer's summed gradient and Hessian (lower triangle)."""
    n_classes = network.n_classes
    width = network.sizes[-2] + 1
    totals = np.zeros(3)
    gradient = np.zeros((n_classes, width))
    hessian = np.zeros((n_classes * width, n_classes * width), np.float32)
    for inputs, labels in block.in_pieces():
        *_, hidden, logits = inputs, *network.outputs(inputs)
        features = np.column_stack([np.ones(len(labels)), hidden])
        probabilities = np.exp(log_softmax(logits))
        totals += compute_batch_totals(logits, labels)
        gradient += (probabilities - np.eye(n_classes)[labels]).T @ features
        probabilities[probabilities < _NEGLIGIBLE_PROBABILITY] = 0
        weighted = np.einsum("nk,nj->nkj", probabilities, features).astype(np.float32)
        weighted = weighted.reshape(len(labels), -1)
        hessian -= weighted.T @ weighted
        for start in range(0, n_classes * width, width):
            class_slice = slice(start, start + width)
            hessian[class_slice, class_slice] += weighted[:, class_slice].T @ features
    return [totals, gradient.ravel(), hessian[np.tri(len(hessian), dtype=bool)]]


class RefitCandidate(NamedTuple):
    """A candidate output layer with its objective value, gradient and optional Hessian."""

    network: Network
    coefficients: np.ndarray
    objective: float
    gradient: np.ndarray
    hessian: np.ndarray | None


def _evaluate_output_layer(
    data: TrainingSet, network: Network, coefficients: np.ndarray, penalty: float
) -> RefitCandidate:
    coef_matrix = coefficients.reshape(network.n_classes, -1)
    output_layer = Layer(coef_matrix[:, 1:], coef_matrix[:, 0], LINEAR)
    candidate = Network.from_layers([*network.layers[:-1], output_layer])
    n_parameters, hessian = len(coefficients), None
    if n_parameters <= MAX_NEWTON_PARAMETERS:
        totals, gradient, lower_triangle = data.add_up(
            _output_hessian_on_block, candidate
        )
        hessian = np.zeros((n_parameters, n_parameters))
        hessian[np.tri(n_parameters, dtype=bool)] = lower_triangle / totals[0]
        hessian += np.tril(hessian, -1).T + 2 * penalty * np.eye(n_parameters)
    else:
        totals, gradient = data.add_up(_output_gradient_on_block, candidate)
    metrics = Metrics.from_tally(totals)
    objective = metrics.loss + penalty * float(coefficients @ coefficients)
    gradient = gradient / metrics.n + 2 * penalty * coefficients
    return RefitCandidate(candidate, coefficients, objective, gradient, hessian)


def _search_direction(
    current: RefitCandidate, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the Newton direction if a Hessian is available, otherwise the L-BFGS direction.

    ``history`` holds recent ``(s, y)`` pairs of parameter and gradient differences.
    """
    if current.hessian is not None:
        return np.linalg.solve(current.hessian, current.gradient)
    direction, alphas = current.gradient.copy(), []
    for s, y in reversed(history):
        alphas.append(s @ direction / (s @ y))
        direction -= alphas[-1] * y
    if history:
        s, y = history[-1]
        direction *= s @ y / (y @ y)
    for (s, y), alpha in zip(history, reversed(alphas)):
        direction += (alpha - y @ direction / (s @ y)) * s
    return direction


def refit_output_layer(
    data: TrainingSet, network: Network, penalty: float = 0.005, tolerance: float = 1e-4
) -> RefitCandidate:
    """Refit the output layer to minimize mean loss plus ``penalty`` times its squared L2 norm.

    The problem is small and convex, but each pass over the data is expensive, so this uses Newton's
    method with backtracking line search: it takes a few passes where first-order methods take
    hundreds. Layers too large for a Hessian fall back to L-BFGS, which reaches the same minimum.
    Optimization stops when no gradient component exceeds ``tolerance`` in absolute value.
    """
    output_layer = network.layers[-1]
    initial_coefficients = np.column_stack(
        [output_layer.bias, output_layer.weights]
    ).ravel()
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    best = _evaluate_output_layer(data, network, initial_coefficients, penalty)
    step_size = 1.0
    if best.objective > np.log(network.n_classes):
        # Restart from zeros: the objective is lower, and saturated logits give no usable curvature.
        best = _evaluate_output_layer(
            data, network, np.zeros_like(initial_coefficients), penalty
        )
    for _ in range(MAX_REFIT_PASSES):
        if np.abs(best.gradient).max() <= tolerance:
            return best
        step = step_size * _search_direction(best, history)
        trial = _evaluate_output_layer(data, network, best.coefficients - step, penalty)
        if trial.objective <= best.objective - _SUFFICIENT_DECREASE * (
            step @ best.gradient
        ):
            history.append((-step, trial.gradient - best.gradient))
            best, step_size = trial, min(1.0, 2 * step_size)
        else:
            step_size /= 2
    raise JobFailedError(f"the refit did not converge within {MAX_REFIT_PASSES} passes")
