"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, 2018)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from larder.llm.arrays import sizes_to_offsets, parent_indices
from larder.llm.passages import LEXICON_SIZE, PassageBags

Weights = dict[str, np.ndarray]

_HIDDEN, _ATTENTION = 32, 16
# Number of hidden units that also sum learned word embeddings, to detect single predictive words.
_LEXICAL_DIM = 4
_STEPS, _BAGS_PER_STEP = 600, 48
_LEARNING_RATE, _WEIGHT_PENALTY = 0.01, 2e-4


@dataclass(frozen=True)
class AttentionNetwork:
    """Bag classifier that encodes passages and scores their attention-weighted mean."""

    weights: Weights

    @classmethod
    def untrained(cls, n_features: int, seed: int) -> AttentionNetwork:
        """Initialise a network that predicts 0.5 for every bag."""
        rng = np.random.default_rng(seed)
        weights = {
            "encode": rng.normal(0, 0.1, (n_features, _HIDDEN)),
            "encode_bias": np.zeros(_HIDDEN),
            "lexicon": np.zeros((_LEXICAL_DIM, LEXICON_SIZE)),
            "content": rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _ATTENTION)),
            "gate": rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _ATTENTION)),
            "attend": rng.normal(0, _ATTENTION**-0.5, _ATTENTION),
            "score": np.zeros(_HIDDEN),
            "score_bias": np.zeros(1),
        }
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    @classmethod
    def fit(cls, bags: PassageBags, labels: np.ndarray, seed: int) -> AttentionNetwork:
        """Train with Adam on random mini-batches to minimise the bag-level log loss."""
        network = cls.untrained(bags.features.shape[1], seed)
        if not len(labels):
            return network
        rng = np.random.default_rng(seed)
        first_moment, second_moment = (
            {name: 0.0 for name in network.weights} for _ in range(2)
        )
        for step in range(1, _STEPS + 1):
            batch = rng.integers(len(labels), size=_BAGS_PER_STEP)
            learning_rate = _LEARNING_RATE * min(1.0, 2 * (1 - step / _STEPS))
            for name, grad in network.gradients(
                bags.take(batch), labels[batch]
            ).items():
                # L1 regularisation keeps the lexicon sparse; all other weights use L2.
                weight = network.weights[name]
                grad = grad + _WEIGHT_PENALTY * (
                    np.sign(weight) if name == "lexicon" else weight
                )
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
                second_moment[name] = 0.99 * second_moment[name] + 0.01 * grad**2
                denominator = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-8
                weight -= (
                    learning_rate * first_moment[name] / (1 - 0.9**step) / denominator
                )
        return network

    def predict(self, bags: PassageBags) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each passage's attention weight."""
        return self._forward(bags)[:2]

    def gradients(self, bags: PassageBags, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean log loss with respect to each weight."""
        scores, _, backward = self._forward(bags)
        return backward((scores - labels) / len(labels))

    def _forward(
        self, bags: PassageBags
    ) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], Weights]]:
        w = self.weights
        bag_starts = sizes_to_offsets(bags.sizes)[:-1]
        bag_idx = parent_indices(bags.sizes)
        encoded = bags.features @ w["encode"] + w["encode_bias"]
        encoded[:, :_LEXICAL_DIM] += w["lexicon"].take(bags.words, axis=1).sum(axis=2).T
        hidden = np.tanh(encoded)
        content = np.tanh(hidden @ w["content"])
        gate = _sigmoid(hidden @ w["gate"])
        energy = (content * gate) @ w["attend"]
        attention = np.exp(energy - np.maximum.reduceat(energy, bag_starts)[bag_idx])
        attention /= np.add.reduceat(attention, bag_starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * hidden, bag_starts)

        def backward(d_logit: np.ndarray) -> Weights:
            weighted_d_logit = attention * d_logit[bag_idx]
            d_energy = weighted_d_logit * ((hidden - pooled[bag_idx]) @ w["score"])
            d_gated = np.outer(d_energy, w["attend"])
            d_content = d_gated * gate * (1 - content**2)
            d_gate = d_gated * content * gate * (1 - gate)
            d_hidden_attention = d_content @ w["content"].T + d_gate @ w["gate"].T
            d_encoded = (
                np.outer(weighted_d_logit, w["score"]) + d_hidden_attention
            ) * (1 - hidden**2)
            passage_idx, word_pos = np.nonzero(bags.words)
            word_ids = bags.words[passage_idx, word_pos]
            d_words = d_encoded[passage_idx, :_LEXICAL_DIM].T
            return {
                "encode": bags.features.T @ d_encoded,
                "encode_bias": d_encoded.sum(axis=0),
                "lexicon": np.float32(
                    [np.bincount(word_ids, d, LEXICON_SIZE) for d in d_words]
                ),
                "content": hidden.T @ d_content,
                "gate": hidden.T @ d_gate,
                "attend": d_energy @ (content * gate),
                "score": d_logit @ pooled,
                "score_bias": d_logit.sum(keepdims=True),
            }

        return _sigmoid(pooled @ w["score"] + w["score_bias"]), attention, backward


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
