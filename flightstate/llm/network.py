"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 48
TRAINING_STEPS = 800
BATCH_SIZE = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
CALIBRATION_FOLD = 5
TEMPERATURES = np.geomspace(0.1, 20, 120)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class for each row."""
        hidden = np.maximum(
            (features - self.centre) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    feature_scales: np.ndarray | float = 1.0,
    seed: int = 0,
) -> Network:
    """Train a network on shuffled rows, fitting the temperature with a preliminary model on a 20% holdout set.

    `feature_scales` is the target standard deviation of each feature after standardisation. The network favours
    features with larger scales. If either class is missing, the model predicts the smoothed positive rate for every
    input, which is 0.5 for an empty training set.
    """
    num_positives = labels.sum()
    num_features = features.shape[1]
    if num_positives in (0, len(labels)):
        log_odds = np.log([(num_positives + 1) / (len(labels) - num_positives + 1)])
        return Network(
            np.zeros(num_features),
            np.ones(num_features),
            np.zeros((num_features, 1)),
            np.zeros(1),
            np.zeros(1),
            log_odds,
        )
    is_holdout = np.arange(len(labels)) % CALIBRATION_FOLD == 0
    calibration_model = _train(
        features[~is_holdout], labels[~is_holdout], feature_scales, seed
    )
    temperature = fit_temperature(
        calibration_model.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(
        _train(features, labels, feature_scales, seed), temperature=temperature
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss. Labels are smoothed to avoid overconfidence on small samples."""
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    scaled_logits = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _train(
    features: np.ndarray,
    labels: np.ndarray,
    feature_scales: np.ndarray | float,
    seed: int,
) -> Network:
    """Minimise log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    centre = features.mean(axis=0)
    scale = (features.std(axis=0) + 1e-3) / feature_scales
    inputs = (features - centre) / scale
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS))
    output_weights = rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS)
    hidden_bias = np.zeros(HIDDEN_UNITS)
    output_bias = np.zeros(1)
    parameters = hidden_weights, hidden_bias, output_weights, output_bias
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        hidden = np.maximum(inputs[batch_indices] @ hidden_weights + hidden_bias, 0)
        errors = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / BATCH_SIZE
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        gradients = (
            inputs[batch_indices].T @ hidden_errors + WEIGHT_DECAY * hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + WEIGHT_DECAY * output_weights,
            errors.sum(keepdims=True),
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, scale, *parameters)
