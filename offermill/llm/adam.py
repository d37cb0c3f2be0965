"""Adam optimizer (Kingma and Ba, 2015) for small NumPy models."""

from collections.abc import Callable, Sequence

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.99


def minimise(
    params: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update ``params`` in place, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, steps + 1):
        step_size = learning_rate * (1 - (step - 1) / steps) / (1 - _BETA1**step)
        for param, grad, m, v in zip(params, grad_fn(), first_moments, second_moments):
            m += (1 - _BETA1) * (grad - m)
            v += (1 - _BETA2) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v / (1 - _BETA2**step)) + 1e-8)
