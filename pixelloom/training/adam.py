"""The Adam update (Kingma and Ba, 2015) on flat vectors."""

import math

import numpy as np

BETA1 = 0.9
BETA2 = 0.999
EPSILON = 1e-8

# With zero gradients (e.g. a dead unit), momentum decays into subnormal floats, which are very slow
# on CPUs. Flush it to zero at a threshold that is negligible but well above the subnormal range.
_FLUSH_INTERVAL = 128
_FLUSH_THRESHOLD = 1e-20


def adam_update(
    parameters: np.ndarray,
    moments: np.ndarray,
    gradient: np.ndarray,
    step: int,
    rate: float,
) -> None:
    """Apply one Adam update in place. ``step`` is 1-based and ``gradient`` is overwritten.

    ``moments`` holds decayed sums rather than means. The factors that turn them into
    bias-corrected means are scalars and are folded into the step size.
    """
    first_moment, second_moment = moments
    first_moment *= BETA1
    first_moment += gradient
    second_moment *= BETA2
    second_moment += np.square(gradient, out=gradient)
    first_scale = (1 - BETA1) / (1 - BETA1**step)
    second_scale_sqrt = math.sqrt((1 - BETA2) / (1 - BETA2**step))
    update = np.sqrt(second_moment, out=gradient)
    update += EPSILON / second_scale_sqrt
    np.divide(first_moment, update, out=update)
    update *= rate * first_scale / second_scale_sqrt
    parameters -= update
    if step % _FLUSH_INTERVAL == 0:
        first_moment[np.abs(first_moment) < _FLUSH_THRESHOLD] = 0
