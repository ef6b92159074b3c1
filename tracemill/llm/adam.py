"""The Adam optimiser (Kingma and Ba, 2015)."""

import numpy as np

_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.98


class Adam:
    """Adam optimiser that updates a flat vector of `parameters` in place."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        self.steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        # The epsilon terms keep the moments of unused parameters from decaying into slow subnormal numbers.
        update = gradient + 1e-20
        self._mean *= _MOMENTUM
        self._mean += update
        np.square(gradient, out=update)
        update += 1e-16
        self._square *= _SQUARE_MOMENTUM
        self._square += update
        mean_scale, square_scale = (
            (1 - decay) / (1 - decay**self.steps)
            for decay in (_MOMENTUM, _SQUARE_MOMENTUM)
        )
        np.multiply(
            self._mean, learning_rate * mean_scale / square_scale**0.5, out=update
        )
        update /= np.sqrt(self._square)
        self.parameters -= update
