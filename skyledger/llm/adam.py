"""The Adam optimizer (Kingma and Ba, 2015) for a flat weight vector."""

import numpy as np


class Adam:
    """Adam optimizer that updates `weights` in place, so views of the array stay in sync."""

    def __init__(self, weights: np.ndarray, rate: float) -> None:
        self.weights = weights
        self.rate = rate
        self.steps = 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient * gradient - self.square)
        bias_corrected_rate = (
            self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        self.weights -= bias_corrected_rate * self.mean / (np.sqrt(self.square) + 1e-8)
