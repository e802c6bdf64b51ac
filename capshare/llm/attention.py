"""A multiple instance learning network that learns instance importance from bag-level labels.

Implements the gated attention of Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). A
single layer encodes each instance. Gated attention weights the encodings, with weights summing to 1 within a bag. The
bag's score is a logistic function of the weighted sum of its encodings. Instances are rows of bytes, and bags are the
lists of a ragged array of instances. Bags must not be empty.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from capshare.llm.arrays import ragged_indices, owners, prefix_sums
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Large bags are sampled in inverse proportion to their size. A mini-batch stops adding bags at the instance limit.
_LARGE_BAG, _INSTANCES_PER_STEP = 256, 4_096


class TrainingConfig(NamedTuple):
    """Layer sizes and Adam settings: ``steps`` updates with batch size ``bags`` and a decaying learning ``rate``."""

    encoding_size: int = 32
    gate_size: int = 16
    steps: int = 1_500
    bags: int = 64
    rate: float = 0.01
    decay: float = 3e-4
    seed: int = 0


class AttentionNetwork(NamedTuple):
    """Weights of the encoder, the two gate branches, the attention vector (``focus``) and the output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    scorer: np.ndarray
    scorer_bias: np.ndarray

    def encode(self, instances: np.ndarray) -> np.ndarray:
        return np.tanh(instances @ self.encoder + self.encoder_bias)

    def attend(self, encodings: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each instance's attention weight, using a softmax within its bag."""
        logits = np.multiply(*self._gate_halves(encodings)) @ self.focus
        bag_idx = owners(bounds)
        weights = np.exp(logits - np.maximum.reduceat(logits, bounds[:-1])[bag_idx])
        return weights / np.add.reduceat(weights, bounds[:-1])[bag_idx]

    def chances(self, representations: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each pooled bag, or for each encoding as a single-instance bag."""
        return _sigmoid(representations @ self.scorer + self.scorer_bias)

    def score(self, encodings: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self.chances(_pool(encodings, self.attend(encodings, bounds), bounds))

    def gradient(
        self, instances: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> AttentionNetwork:
        """Return the gradient of the bags' mean log loss with respect to each parameter."""
        encodings = self.encode(instances)
        bag_idx = owners(bounds)
        weights, (content, gate) = self.attend(encodings, bounds), self._gate_halves(
            encodings
        )
        pooled = _pool(encodings, weights, bounds)
        errors = (self.chances(pooled) - labels) / len(labels)

        weighted_errors = weights * errors[bag_idx]
        d_logits = weighted_errors * (
            encodings @ self.scorer - (pooled @ self.scorer)[bag_idx]
        )
        d_gated = np.outer(d_logits, self.focus) * gate
        d_content = d_gated * (1 - content**2)
        d_gate = d_gated * content * (1 - gate)
        d_encodings = (
            np.outer(weighted_errors, self.scorer)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_preactivations = d_encodings * (1 - encodings**2)
        return AttentionNetwork(
            encoder=instances.T @ d_preactivations,
            encoder_bias=d_preactivations.sum(axis=0),
            content=encodings.T @ d_content,
            gate=encodings.T @ d_gate,
            focus=d_logits @ (content * gate),
            scorer=errors @ pooled,
            scorer_bias=errors.sum(keepdims=True),
        )

    def _gate_halves(self, encodings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.tanh(encodings @ self.content), _sigmoid(encodings @ self.gate)


def fit_network(
    instances: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> AttentionNetwork:
    """Fit a network to bags with binary labels. If either class is missing, it predicts the smoothed label mean."""
    rng = np.random.default_rng(config.seed)
    labels = labels.astype(np.float32)
    network = _init_network(
        instances.shape[1], (labels.sum() + 1) / (len(labels) + 2), config, rng
    )
    if len(np.unique(labels)) < 2:
        return network

    # Train on centred and scaled instances, then fold the normalization into the encoder.
    mean = instances.mean(axis=0).astype(np.float32)
    scale = 64
    sizes = np.diff(bounds)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    bag_weights = np.minimum(_LARGE_BAG / sizes, 1)
    for step, batch in enumerate(
        rng.choice(
            len(labels), (config.steps, config.bags), p=bag_weights / bag_weights.sum()
        ),
        1,
    ):
        batch = batch[prefix_sums(sizes[batch])[:-1] < _INSTANCES_PER_STEP]
        bag_idx, offsets = ragged_indices(sizes[batch])
        inputs = (instances[bounds[batch][bag_idx] + offsets] - mean) / scale
        grads = network.gradient(inputs, prefix_sums(sizes[batch]), labels[batch])
        step_size = (
            config.rate
            * (1 - (step - 1) / config.steps)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments
        ):
            grad += config.decay * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    encoder = network.encoder.astype(float) / scale
    return network._replace(
        encoder=encoder, encoder_bias=network.encoder_bias - mean @ encoder
    )


def _init_network(
    n_features: int, prior: float, config: TrainingConfig, rng: np.random.Generator
) -> AttentionNetwork:
    def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, 0.5 / math.sqrt(fan_in), (fan_in, fan_out)).astype(
            np.float32
        )

    return AttentionNetwork(
        encoder=init_weights(n_features, config.encoding_size),
        encoder_bias=np.zeros(config.encoding_size, np.float32),
        content=init_weights(config.encoding_size, config.gate_size),
        gate=init_weights(config.encoding_size, config.gate_size),
        focus=np.zeros(config.gate_size, np.float32),
        scorer=np.zeros(config.encoding_size, np.float32),
        scorer_bias=np.array([math.log(prior / (1 - prior))], np.float32),
    )


def _pool(encodings: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.add.reduceat(encodings * weights[:, None], bounds[:-1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
