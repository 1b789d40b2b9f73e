"""Online logistic mixing of bit predictions, with an adaptive probability map (Mahoney, 2005).

Logits are expressed in favour of the observed bit. The mixer and the adaptive probability map (APM)
treat both bit values symmetrically, so the two probabilities sum to 1. Both stages are updated only
from digits that have already been scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from larder.llm.arrays import sizes_to_offsets
from larder.llm.bit_predictors import DIGIT_BITS, N_GATES, LOGIT_UNIT, PREDICTORS

# Each digit has one input per predictor and bit. This matrix sums the inputs for each bit.
_PER_BIT = np.tile(np.eye(DIGIT_BITS, dtype=np.float32), (len(PREDICTORS), 1))
_STEP_DIGITS = 160
_LEARNING_RATE, _LARGEST_CHANGE = 0.002, 0.05
_WEIGHT_UPDATE_SCALE = np.ascontiguousarray(_LEARNING_RATE * LOGIT_UNIT * _PER_BIT.T)
# The APM has one bin per integer logit from -12 to 12. _MAP_INERTIA is the prior's pseudocount.
_MAX_LOGIT, _MAP_INERTIA = 12, 256
_MAP_WEIGHT = 0.25


@dataclass(frozen=True)
class Mixer:
    """Initial mixing weights for every text, with one weight per gate, predictor and bit."""

    weights: np.ndarray

    @classmethod
    def even(cls) -> Mixer:
        """Create a mixer that weights all predictors equally."""
        return cls(np.full((N_GATES, len(_PER_BIT)), 1 / len(PREDICTORS), np.float32))

    def read(
        self, logits: np.ndarray, gates: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and final weights, given its size in digits.

        Texts are processed together as a vectorized batch. Each updates its own copy of the
        weights and the APM after every 160 digits.
        """
        order = np.argsort(-sizes)
        starts = sizes_to_offsets(sizes)[order, None]
        sizes = sizes[order]
        weights = np.repeat(self.weights[None], len(sizes), axis=0)
        apm_counts = np.tile(_initial_counts(), (len(sizes), 1))
        bits = np.zeros(len(sizes))
        for offset in range(0, sizes[0], _STEP_DIGITS):
            n = np.count_nonzero(sizes > offset)
            indices = starts[:n] + np.arange(offset, offset + _STEP_DIGITS)
            inputs = logits.take(indices, axis=0, mode="clip").astype(np.float32)
            padded_texts = np.flatnonzero(sizes[:n] < offset + _STEP_DIGITS)
            for text_idx in padded_texts:
                inputs[text_idx, sizes[text_idx] - offset :] = 0
            probs = _mix_and_update(
                inputs, gates.take(indices, mode="clip"), weights[:n], apm_counts[:n]
            )
            for text_idx in padded_texts:
                probs[text_idx, (sizes[text_idx] - offset) * DIGIT_BITS :] = 1
            bits[:n] -= np.log2(probs).sum(axis=1)
        return bits[order.argsort()], weights[order.argsort()]


def _mix_and_update(
    inputs: np.ndarray, gates: np.ndarray, weights: np.ndarray, apm_counts: np.ndarray
) -> np.ndarray:
    """Return each observed bit's probability, updating ``weights`` and ``apm_counts`` in place."""
    text_idx = np.arange(len(inputs))[:, None]
    n_inputs = len(_PER_BIT)
    terms = weights.reshape(-1, n_inputs).take(
        text_idx * N_GATES + gates, axis=0, mode="wrap"
    )
    terms *= inputs
    terms_by_digit = terms.reshape(-1, n_inputs)
    logit = (terms_by_digit @ (LOGIT_UNIT * _PER_BIT)).reshape(len(inputs), -1)
    np.clip(logit, -_MAX_LOGIT, _MAX_LOGIT, out=logit)
    error = 1 / (1 + np.exp(logit))

    np.matmul(error.reshape(-1, DIGIT_BITS), _WEIGHT_UPDATE_SCALE, out=terms_by_digit)
    terms *= inputs
    gate_mask = (gates[:, None] == np.arange(N_GATES, dtype=np.uint8)[:, None]).astype(
        np.float32
    )
    weights += np.clip(gate_mask @ terms, -_LARGEST_CHANGE, _LARGEST_CHANGE)

    bins = (
        np.rint(logit) + np.float32(text_idx * apm_counts.shape[1] + _MAX_LOGIT)
    ).astype(np.intp)
    apm_probs = apm_counts / (apm_counts + apm_counts[:, ::-1])
    apm_counts += np.bincount(bins.ravel(), minlength=apm_counts.size).reshape(
        apm_counts.shape
    )
    zero_error_probs = np.float32(1 - _MAP_WEIGHT + _MAP_WEIGHT * apm_probs)
    return zero_error_probs.take(bins, mode="wrap") - (1 - _MAP_WEIGHT) * error


def _initial_counts() -> np.ndarray:
    """Return pseudocounts that initialize the APM to match the mixer's probabilities."""
    return _MAP_INERTIA / (1 + np.exp(-np.arange(-_MAX_LOGIT, _MAX_LOGIT + 1)))
