"""A dense neural network and the matrix operations that tasks apply to each batch of rows."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

RELU = "relu"
LINEAR = "linear"

# Maximum number of parameters per broadcast, leaving headroom for names and shapes.
MAX_PARAMETERS = 30_000_000


class Layer(NamedTuple):
    """A dense layer. ``weights`` has one row per unit and one column per input."""

    weights: np.ndarray
    bias: np.ndarray
    activation: str


class Network(NamedTuple):
    """A stack of dense layers that outputs logits.

    All weights and biases are views of the flat ``parameters`` vector, so that gradients,
    optimizer moments and averages over shards are plain vector arithmetic.
    """

    sizes: tuple[int, ...]
    activations: tuple[str, ...]
    parameters: np.ndarray

    @classmethod
    def from_layers(cls, layers: Sequence[Layer]) -> "Network":
        sizes = (layers[0].weights.shape[1], *(len(layer.bias) for layer in layers))
        flat_arrays = [
            array.ravel() for layer in layers for array in (layer.weights, layer.bias)
        ]
        return cls(
            sizes,
            tuple(layer.activation for layer in layers),
            np.concatenate(flat_arrays),
        )

    @classmethod
    def random(cls, sizes: Sequence[int], seed: int) -> "Network":
        """Create ReLU hidden layers and a linear output (Glorot-uniform weights, zero biases)."""
        rng = np.random.default_rng(seed)
        layers = []
        for n_inputs, n_units in pairwise(sizes):
            bound = np.sqrt(6 / (n_inputs + n_units))
            weights = rng.uniform(-bound, bound, (n_units, n_inputs))
            layers.append(Layer(weights, np.zeros(n_units), RELU))
        return cls.from_layers([*layers[:-1], layers[-1]._replace(activation=LINEAR)])

    @property
    def n_inputs(self) -> int:
        return self.sizes[0]

    @property
    def n_classes(self) -> int:
        return self.sizes[-1]

    @property
    def layers(self) -> list[Layer]:
        layers, start = [], 0
        for (n_inputs, n_units), activation in zip(
            pairwise(self.sizes), self.activations
        ):
            bias_start = start + n_units * n_inputs
            weights = self.parameters[start:bias_start].reshape(n_units, n_inputs)
            start = bias_start + n_units
            layers.append(Layer(weights, self.parameters[bias_start:start], activation))
        return layers

    @property
    def digest(self) -> str:
        """SHA-256 hash of the layer sizes, activations and parameters."""
        architecture = repr((self.sizes, self.activations)).encode()
        return hashlib.sha256(architecture + self.parameters.tobytes()).hexdigest()

    def with_parameters(self, parameters: np.ndarray) -> "Network":
        return self._replace(parameters=parameters)

    def outputs(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass on a batch and return the output of each layer."""
        outputs = []
        for weights, bias, activation in self.layers:
            inputs = inputs @ weights.T
            inputs += bias
            if activation == RELU:
                np.maximum(inputs, 0, out=inputs)
            outputs.append(inputs)
        return outputs

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.outputs(inputs)[-1]

    def backpropagate(
        self, inputs: np.ndarray, labels: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        """Write the gradient of the batch's mean loss to ``out`` and return the batch's logits."""
        *layer_inputs, logits = inputs, *self.outputs(inputs)
        error = np.exp(log_softmax(logits))
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        layers = self.layers
        gradients = self.with_parameters(out).layers
        for layer_index in reversed(range(len(layers))):
            np.matmul(
                error.T, layer_inputs[layer_index], out=gradients[layer_index].weights
            )
            error.sum(axis=0, out=gradients[layer_index].bias)
            if layer_index > 0:
                error = error @ layers[layer_index].weights
                if layers[layer_index - 1].activation == RELU:
                    error *= layer_inputs[layer_index] > 0
        return logits


def group_by_broadcast_limit(sized_items: Iterable[tuple]) -> Iterator[list]:
    """Given ``(item, parameter count)`` pairs, yield groups of items that fit in one broadcast."""
    group, total = [], 0
    for item, size in sized_items:
        if group and total + size > MAX_PARAMETERS:
            yield group
            group, total = [], 0
        group.append(item)
        total += size
    yield group


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the row-wise log-softmax. Numerically stable for large logits."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def compute_batch_totals(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the row count, total loss and correct prediction count, additive across batches."""
    losses = -log_softmax(logits.astype(np.float64))[np.arange(len(labels)), labels]
    return np.array(
        [len(labels), losses.sum(), np.sum(logits.argmax(axis=1) == labels)]
    )
