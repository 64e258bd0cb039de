"""A multiple instance learning classifier with gated attention pooling.

Based on Ilse et al., "Attention-based Deep Multiple Instance Learning", 2018. A passage ``x`` is
encoded as ``h = tanh(x E + e)``, with attention weight ``softmax((tanh(h V) * sigmoid(h U)) w)``
within its bag. The bag's score is a logistic function of the attention-weighted sum of ``h``.
"""

from typing import NamedTuple

import numpy as np

from waybill.llm.arrays import offsets_to_segment_ids
from waybill.llm.passages import N_FEATURES, Bags

_HIDDEN, _ATTENTION = 32, 16
_STEPS, _BATCH = 1200, 32
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 1e-4


class NetworkWeights(NamedTuple):
    """Network weights, or their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs: ``pooled`` and ``scores`` are per bag, the rest per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def forward(network: NetworkWeights, bags: Bags) -> Activations:
    """Run the forward pass. Every bag must be non-empty."""
    bag_starts = bags.offsets[:-1]
    bag_ids = offsets_to_segment_ids(bags.offsets)
    encoded = np.tanh(bags.features @ network.encoder + network.encoder_bias)
    content = np.tanh(encoded @ network.content)
    gate = _sigmoid(encoded @ network.gate)
    attn_logits = (content * gate) @ network.attention
    attention = np.exp(
        attn_logits - np.maximum.reduceat(attn_logits, bag_starts)[bag_ids]
    )
    attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    scores = _sigmoid(pooled @ network.output + network.output_bias)
    return Activations(encoded, content, gate, attention, pooled, scores)


def compute_gradients(
    network: NetworkWeights, bags: Bags, labels: np.ndarray
) -> NetworkWeights:
    """Compute the gradients of the mean log loss by backpropagation."""
    encoded, content, gate, attention, pooled, scores = forward(network, bags)
    bag_ids = offsets_to_segment_ids(bags.offsets)
    d_logit = (scores - labels) / len(labels)
    d_attn_logits = (
        attention * d_logit[bag_ids] * ((encoded - pooled[bag_ids]) @ network.output)
    )
    d_gated = np.outer(d_attn_logits, network.attention)
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = np.outer(attention * d_logit[bag_ids], network.output)
    d_encoded += d_content @ network.content.T + d_gate @ network.gate.T
    d_encoded *= 1 - encoded**2
    return NetworkWeights(
        encoder=bags.features.T @ d_encoded,
        encoder_bias=d_encoded.sum(axis=0),
        content=encoded.T @ d_content,
        gate=encoded.T @ d_gate,
        attention=d_attn_logits @ (content * gate),
        output=d_logit @ pooled,
        output_bias=d_logit.sum(keepdims=True),
    )


def fit(bags: Bags, labels: np.ndarray, seed: int) -> NetworkWeights:
    """Train with Adam on mini-batches. If ``labels`` is empty, the network scores every bag 0.5."""
    rng = np.random.default_rng(seed)
    network = NetworkWeights(
        encoder=rng.normal(0, 0.1, (N_FEATURES, _HIDDEN)),
        encoder_bias=np.zeros(_HIDDEN),
        content=rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _ATTENTION)),
        gate=rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _ATTENTION)),
        attention=rng.normal(0, _ATTENTION**-0.5, _ATTENTION),
        output=np.zeros(_HIDDEN),
        output_bias=np.zeros(1),
    )
    if not len(labels):
        return network
    # Centre the features for faster convergence; the shift is folded into the bias afterwards.
    feature_mean = bags.features.mean(axis=0, dtype=np.float64)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH)
        features, offsets = bags.take(batch_idx)
        grads = compute_gradients(
            network, Bags(features - feature_mean, offsets), labels[batch_idx]
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad += _WEIGHT_DECAY * weights
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= lr * m / (np.sqrt(v) + 1e-8)
    return network._replace(
        encoder_bias=network.encoder_bias - feature_mean @ network.encoder
    )
