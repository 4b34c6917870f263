"""A gated-attention network over bags of passages, trained on bag-level labels.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (ICML 2018):

    embedding h = tanh(x E + b)                            for each passage x
    attention a = softmax(w . (tanh(h V) * sigmoid(h U)))  over the passages of a bag
    score     p = sigmoid(c . sum(a h) + d)
"""

from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import bounds_to_row_indices
from orderloom.llm.passages import Bags

_EMBEDDING_DIM = 32
_ATTENTION_DIM = 16
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
# Avoid scaling features that are nearly constant in the sample up to unit variance.
_MIN_SCALE = 0.1


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    @classmethod
    def initial(cls, num_features: int, rng: np.random.Generator) -> "Weights":
        """Initialize random weights with a zero output head, so every bag initially scores 0.5."""

        def sample_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return cls(
            encoder=sample_weights(num_features, _EMBEDDING_DIM),
            encoder_bias=np.zeros(_EMBEDDING_DIM),
            content=sample_weights(_EMBEDDING_DIM, _ATTENTION_DIM),
            gate=sample_weights(_EMBEDDING_DIM, _ATTENTION_DIM),
            attention=sample_weights(_ATTENTION_DIM),
            head=np.zeros(_EMBEDDING_DIM),
            head_bias=np.zeros(1),
        )


class Activations(NamedTuple):
    inputs: np.ndarray
    codes: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: Weights

    def forward(self, bags: Bags) -> Activations:
        weights = self.weights
        starts = bags.bounds[:-1]
        bag_ids = bounds_to_row_indices(bags.bounds)
        inputs = (bags.features - self.centre) / self.scale
        embeddings = np.tanh(inputs @ weights.encoder + weights.encoder_bias)
        content = np.tanh(embeddings @ weights.content)
        gate = _sigmoid(embeddings @ weights.gate)
        attn_logits = (content * gate) @ weights.attention
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[bag_ids]
        )
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(embeddings * attention[:, None], starts)
        scores = _sigmoid(pooled @ weights.head + weights.head_bias)
        return Activations(inputs, embeddings, content, gate, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> Weights:
        """Backpropagate the mean cross-entropy loss. `d_x` is the gradient with respect to the pre-activation of x."""
        weights = self.weights
        acts = self.forward(bags)
        bag_ids = bounds_to_row_indices(bags.bounds)
        d_score = (acts.scores - labels) / len(labels)
        d_attn_logits = (
            acts.attention
            * d_score[bag_ids]
            * ((acts.codes - acts.pooled[bag_ids]) @ weights.head)
        )
        d_gated = np.outer(d_attn_logits, weights.attention)
        d_content = d_gated * acts.gate * (1 - acts.content**2)
        d_gate = d_gated * acts.content * acts.gate * (1 - acts.gate)
        pooling_grad = np.outer(acts.attention * d_score[bag_ids], weights.head)
        d_embedding = (
            pooling_grad + d_content @ weights.content.T + d_gate @ weights.gate.T
        ) * (1 - acts.codes**2)
        return Weights(
            encoder=acts.inputs.T @ d_embedding,
            encoder_bias=d_embedding.sum(axis=0),
            content=acts.codes.T @ d_content,
            gate=acts.codes.T @ d_gate,
            attention=d_attn_logits @ (acts.content * acts.gate),
            head=d_score @ acts.pooled,
            head_bias=d_score.sum(keepdims=True),
        )


def train_network(
    bags: Bags, labels: np.ndarray, steps: int, seed: int
) -> AttentionNetwork:
    """Train with Adam on random mini-batches, decaying the learning rate to zero. Empty input skips training."""
    rng = np.random.default_rng(seed)
    num_features = bags.features.shape[1]
    weights = Weights.initial(num_features, rng)
    if not len(labels):
        return AttentionNetwork(np.zeros(num_features), np.ones(num_features), weights)
    scale = np.maximum(bags.features.std(axis=0, dtype=np.float64), _MIN_SCALE)
    network = AttentionNetwork(
        bags.features.mean(axis=0, dtype=np.float64), scale, weights
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        gradients = network.gradients(bags.take(batch_indices), labels[batch_indices])
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            gradient += _WEIGHT_DECAY * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (second_moment**0.5 + 1e-8)
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
