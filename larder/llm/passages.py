"""Split texts into passages and extract a fixed-length feature vector for each passage."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from larder.llm.arrays import (
    sizes_to_offsets,
    binary_buffers,
    combine_hashes,
    parent_indices,
    ranges,
)
from larder.llm.text import Words, extend_window_hashes

PASSAGE_WORDS = 64
LEXICON_SIZE = 2**15

# Number of buckets per feature group. Each group assigns every word to one bucket.
_FEATURE_GROUP_SIZES = {
    "spelling": 128,
    "last_byte": 64,
    "length": 16,
    "shape": 64,
    "shape_pair": 64,
    "seen_in_passage": 2,
    "phrase_seen_in_text": 2,
}
N_FEATURES = sum(_FEATURE_GROUP_SIZES.values()) + 1

_CHARACTER_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"-()",
    bytes(range(128, 256)),
)


@dataclass(frozen=True)
class PassageBags:
    """Concatenated passages for a batch of texts, with the passage count per text in ``sizes``.

    Each passage has one row in ``features`` and one in ``words``. Words are hashed to lexicon ids,
    with 0 reserved for padding.
    """

    features: np.ndarray
    words: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> PassageBags:
        """Return the bags at ``indices``, with features cast to float32."""
        rows = ranges(sizes_to_offsets(self.sizes)[indices], self.sizes[indices])
        return PassageBags(
            self.features[rows].astype(np.float32),
            self.words[rows],
            self.sizes[indices],
        )


def extract_passage_features(texts: pa.Array) -> PassageBags:
    """Split each full text evenly into passages of at most 64 words and extract their features.

    A feature vector holds the square roots of the relative bucket frequencies in each feature
    group, followed by the passage's shortfall from half the maximum length. A text without words
    produces one empty passage.
    """
    words = Words.of(texts)
    sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_idx = parent_indices(words.counts)
    passage_idx = (
        sizes_to_offsets(sizes)[text_idx]
        + ranges(0, words.counts) * sizes[text_idx] // words.counts[text_idx]
    )
    n_passages = int(sizes.sum())
    n_words = np.bincount(passage_idx, minlength=n_passages)
    lengths = n_words.astype(np.float32)[:, None]
    buckets_by_group = _feature_buckets(words, text_idx, passage_idx)
    columns = []
    for group, buckets in buckets_by_group.items():
        width = _FEATURE_GROUP_SIZES[group]
        flat_idx = passage_idx * width + (buckets & (width - 1)).astype(np.int64)
        counts = np.bincount(flat_idx, minlength=n_passages * width).reshape(-1, width)
        columns.append(np.sqrt(counts.astype(np.float32) / np.maximum(lengths, 1)))
    columns.append(np.maximum(1 - 2 * lengths / PASSAGE_WORDS, 0))
    word_ids = np.zeros((n_passages, PASSAGE_WORDS), np.uint16)
    word_ids[passage_idx, ranges(0, n_words)] = (
        buckets_by_group["spelling"] % (LEXICON_SIZE - 1) + 1
    )
    return PassageBags(np.hstack(columns), word_ids, sizes)


def _feature_buckets(
    words: Words, text_idx: np.ndarray, passage_idx: np.ndarray
) -> dict[str, np.ndarray]:
    data, offsets = binary_buffers(words.distinct)
    class_bits = np.full(256, 1 << len(_CHARACTER_CLASSES), np.uint64)
    for bit, chars in enumerate(_CHARACTER_CLASSES):
        class_bits[list(chars)] = 1 << bit
    shapes = np.bitwise_or.reduceat(class_bits[data], offsets[:-1]).take(words.codes)
    hashes = words.hashes()
    return {
        "spelling": hashes,
        "last_byte": data[offsets[1:] - 1].take(words.codes) % 61,
        "length": np.minimum(np.diff(offsets), _FEATURE_GROUP_SIZES["length"] - 1).take(
            words.codes
        ),
        "shape": shapes,
        "shape_pair": combine_hashes(
            shapes, np.roll(shapes, 1) * (np.diff(text_idx, prepend=-1) == 0)
        ),
        "seen_in_passage": _seen_before(hashes, passage_idx),
        "phrase_seen_in_text": _seen_before(
            extend_window_hashes(hashes, 1, 3), text_idx
        )
        & (ranges(3, words.counts) <= words.counts[text_idx]),
    }


def _seen_before(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return 1 where a hash has already occurred in the same group, and 0 elsewhere.

    Relies on Arrow assigning dictionary codes in order of first occurrence.
    """
    codes = (
        pa.array(combine_hashes(hashes, group_ids.view(np.uint64)))
        .dictionary_encode()
        .indices
    )
    running_max = np.maximum.accumulate(codes.to_numpy())
    return (np.diff(running_max, prepend=-1) == 0).view(np.uint8)
