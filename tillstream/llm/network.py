"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
# Noise on the standardised inputs prevents overfitting when there are only a few hundred labels.
_INPUT_NOISE = 0.5
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 16, 16, 161)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one hidden ReLU layer, and one output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits for a single feature vector or a batch."""
        hidden = np.maximum(
            (features - self.centre) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def train_network(
    features: np.ndarray,
    labels: np.ndarray,
    std: np.ndarray | float = 1,
    hidden_units: int = 32,
    steps: int = 1500,
) -> Network:
    """Fit the weights on a stratified 80% split, and the temperature on the holdout set.

    Each feature is scaled to standard deviation ``std``; a larger value raises its signal-to-noise ratio, so it
    is learnt first. Unless both classes are present, the network predicts a constant: 0 if all labels are 0, else 1.
    """
    n_dims = features.shape[1]
    if len(np.unique(labels)) < 2:
        bias = np.array(np.inf if labels.all() else -np.inf)
        return Network(
            np.zeros(n_dims),
            np.ones(n_dims),
            np.zeros((n_dims, 1)),
            np.zeros(1),
            np.zeros(1),
            bias,
        )
    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    network = _fit_weights(
        features[~is_holdout], labels[~is_holdout], std, hidden_units, steps
    )
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss.

    A log-normal prior around 1 prevents overconfidence on a small, perfectly classified calibration set.
    """
    scaled_logits = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled_logits) - labels * scaled_logits).sum(axis=1)
    return float(_TEMPERATURES[(losses + np.log(_TEMPERATURES) ** 2 / 2).argmin()])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_weights(
    features: np.ndarray,
    labels: np.ndarray,
    std: np.ndarray | float,
    hidden_units: int,
    steps: int,
) -> Network:
    """Minimise log loss with Adam, using a fixed seed and a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(0)
    n_dims = features.shape[1]
    centre = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-6) / std
    inputs = (features - centre) / scale
    weights = [
        rng.normal(0, n_dims**-0.5, (n_dims, hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, hidden_units**-0.5, hidden_units),
        np.zeros(()),
    ]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = inputs[batch_indices] + rng.normal(
            0, _INPUT_NOISE, (_BATCH_ROWS, n_dims)
        )
        hidden = np.maximum(batch @ weights[0] + weights[1], 0)
        logit_grad = (
            _sigmoid(hidden @ weights[2] + weights[3]) - labels[batch_indices]
        ) / _BATCH_ROWS
        hidden_grad = np.outer(logit_grad, weights[2]) * (hidden > 0)
        grads = (
            batch.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(),
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            regularised_grad = grad + _WEIGHT_DECAY * weight
            first_moment += 0.1 * (regularised_grad - first_moment)
            second_moment += 0.001 * (regularised_grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            weight -= _LEARNING_RATE * (1 - step / steps) * update
    return Network(centre, scale, *weights)
