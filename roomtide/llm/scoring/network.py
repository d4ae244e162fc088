"""A two-layer MLP for binary classification, calibrated by temperature scaling (Guo et al. 2017)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 2000
_BATCH_SIZE = 128
_LEARNING_RATE = 5e-3
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.2, 20, 201)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class MlpClassifier(NamedTuple):
    """A binary classifier with standardized inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        hidden = (
            features - self.centre
        ) / self.scale @ self.hidden_weights + self.hidden_bias
        return hidden.clip(min=0) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def _train_layers(inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Train both layers with Adam on the log loss. On empty input, the returned layers always predict 0.5."""
    rng = np.random.default_rng(0)
    num_features = inputs.shape[1]
    params = [
        rng.normal(0, 0.3 * num_features**-0.5, (num_features, _HIDDEN_UNITS)),
        *map(np.zeros, (_HIDDEN_UNITS, _HIDDEN_UNITS, 1)),
    ]
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, _TRAINING_STEPS + 1 if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden = (inputs[batch_indices] @ params[0] + params[1]).clip(min=0)
        logit_grads = (
            _sigmoid(hidden @ params[2] + params[3]) - labels[batch_indices]
        ) / _BATCH_SIZE
        hidden_grads = np.outer(logit_grads, params[2]) * (hidden > 0)
        gradients = (
            inputs[batch_indices].T @ hidden_grads,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads,
            logit_grads.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            gradient = gradient + _WEIGHT_DECAY * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return params


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature with the lowest log loss, or 1 for empty input.

    Labels are smoothed with one pseudo-count per class (Platt 1999) to avoid overconfidence on a small,
    perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    losses = [
        np.sum(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def fit_mlp(features: np.ndarray, labels: np.ndarray) -> MlpClassifier:
    """Train the classifier, holding out every fifth row to calibrate the temperature."""
    calibration_mask = (
        np.arange(len(labels)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    )
    inputs = features[~calibration_mask]
    scaling_inputs = inputs if len(inputs) else np.zeros((1, features.shape[1]))
    mean, scale = np.array(
        [
            (column.mean(dtype=float), column.std(dtype=float) + 1e-3)
            for column in scaling_inputs.T
        ]
    ).T
    inputs -= mean
    inputs /= scale
    network = MlpClassifier(
        mean, scale, *_train_layers(inputs, labels[~calibration_mask])
    )
    temperature = fit_temperature(
        network.logits(features[calibration_mask]), labels[calibration_mask]
    )
    return network._replace(temperature=temperature)
