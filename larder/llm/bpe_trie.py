"""Batch byte-pair encoding of words by depth-first traversal of their trie.

Every prefix of a valid byte-pair encoding is itself valid, and a token sequence is valid if and
only if each adjacent pair is (Berglund and van der Merwe, 2023). A trie node therefore only needs
the last token of its prefix: the unique token that ends at the node and is compatible with the last
token of the ancestor where it starts.

Words are represented as symbols: the byte value, plus 256 for the last byte of a word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    binary_buffers,
    ranges,
    run_starts,
)

WORD_END = 256

_ROOT = _NO_TOKEN = -1
_BYTES_PER_BRANCH = 512
_MIN_BRANCHES = 16
_CACHE_BITS = 19


@dataclass(frozen=True)
class WordTrie:
    """A trie stored as each node's depth and symbol, in depth-first order. Leaves are words.

    It is split into branches of similar size, each starting from the root, so that they can be
    traversed in lockstep. ``branches`` holds the first node of each.
    """

    depths: np.ndarray
    symbols: np.ndarray
    branches: np.ndarray

    @classmethod
    def of(cls, sorted_words: pa.Array) -> WordTrie:
        """Build a trie of sorted, distinct, non-empty words; adjacent words share prefix nodes."""
        data, offsets = binary_buffers(sorted_words)
        symbols = data.astype(np.int16)
        symbols[offsets[1:] - 1] += WORD_END
        first_words = run_starts(offsets[:-1] // _BYTES_PER_BRANCH)
        prefix_lengths = np.zeros(len(sorted_words), np.int64)
        matching = np.delete(np.arange(len(sorted_words)), first_words)
        while len(matching):
            depth = prefix_lengths[matching[0]]
            matching = matching[
                symbols[offsets[matching] + depth]
                == symbols[offsets[matching - 1] + depth]
            ]
            prefix_lengths[matching] += 1
        suffix_lengths = np.diff(offsets) - prefix_lengths
        nodes = symbols[ranges(offsets[:-1] + prefix_lengths, suffix_lengths)]
        return cls(
            ranges(prefix_lengths + 1, suffix_lengths),
            nodes,
            sizes_to_offsets(suffix_lengths)[first_words],
        )


class MergeTable:
    """A vocabulary's ranked merges, and the tokens that can appear in a valid encoding."""

    def __init__(
        self, symbol_ids: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        """``merges`` holds (left, right, merged) token ids in rank order."""
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._origins = dict.fromkeys(symbol_ids, (-1, _NO_TOKEN, _NO_TOKEN))
        token_strings = {token: chr(symbol) for symbol, token in enumerate(symbol_ids)}
        for rank, (left, right, token) in enumerate(merges):
            if token in self._origins or not {left, right} <= self._origins.keys():
                raise ValueError(
                    "Every merge must make a new token out of earlier ones"
                )
            self._origins[token] = (rank, left, right)
            if (
                left in token_strings
                and right in token_strings
                and self.stay_apart(left, right, rank)
            ):
                token_strings[token] = token_strings[left] + token_strings[right]
        self.tokens = {text: token for token, text in token_strings.items()}

    def stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether two adjacent tokens can form without a merge crossing their boundary."""
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            # Undo the later merge. When ranks tie, the left merge is applied first.
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


class TrieEncoder:
    """Encodes words by propagating state from the root of their trie to its leaves.

    A node's *stem* is the longest suffix of its path that is a prefix of some token, as in an
    Aho-Corasick automaton. Tokens that are suffixes of the stem are candidates for its last token.
    """

    def __init__(self, merges: MergeTable) -> None:
        self._tokens = merges.tokens
        self._lengths = np.zeros(max(self._tokens.values()) + 1, np.int32)
        self._lengths[list(self._tokens.values())] = list(map(len, self._tokens))
        self._stems = [
            "",
            *{text[: end + 1] for text in self._tokens for end in range(len(text))},
        ]
        self._stem_numbers = {stem: index for index, stem in enumerate(self._stems)}
        self._next_stem = _VectorizedCache(self._extend_stem)
        self._candidate = _VectorizedCache(self._longest_ending)
        self._may_follow = _VectorizedCache(
            lambda previous, token: previous == _NO_TOKEN
            or merges.stay_apart(previous, token)
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode distinct, non-empty words as little-endian 32-bit token ids."""
        order = pc.sort_indices(words).to_numpy()
        trie = WordTrie.of(words.take(order))
        last_token, token_start, n_tokens = self._walk(trie)
        node = np.empty(len(words), np.int64)
        node[order] = np.flatnonzero(trie.symbols >= WORD_END)
        offsets = sizes_to_offsets(n_tokens[node])
        ids = np.empty(offsets[-1], "<u4")
        position = offsets[1:] - 1
        while len(node):
            ids[position] = last_token[node]
            node = token_start[node]
            node, position = node[node != _ROOT], position[node != _ROOT] - 1
        return to_binary_array(ids, offsets)

    def _walk(self, trie: WordTrie) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's last token, the ancestor just before that token, and its token count.

        Each iteration advances every branch by one node in depth-first order. ``paths`` holds a
        stack per branch, with its current node at each depth. The root is stored last.
        """
        n_nodes = len(trie.depths)
        stem, last_token, token_start, n_tokens = states = np.zeros(
            (4, n_nodes + 1), np.int32
        )
        last_token[_ROOT] = _NO_TOKEN
        stack_offsets = sizes_to_offsets(
            np.maximum.reduceat(trie.depths, trie.branches) + 1
        )
        paths = np.full(stack_offsets[-1], _ROOT)
        node = trie.branches
        end = np.append(trie.branches, n_nodes)[1:]
        stack_bases = stack_offsets[:-1]
        while len(node) > _MIN_BRANCHES:
            top = stack_bases + trie.depths[node]
            paths[top] = node
            stem[node] = self._next_stem(stem[paths[top - 1]], trie.symbols[node])
            pending = node
            length = np.zeros(len(node), np.int32)
            while len(pending):
                token = self._candidate(stem[pending], length)
                length = self._lengths[token]
                start = paths[top - length]
                last_token[pending], token_start[pending] = token, start
                rejected = self._may_follow(last_token[start], token) == 0
                pending = pending[rejected]
                top = top[rejected]
                length = length[rejected]
            n_tokens[node] = n_tokens[token_start[node]] + 1
            has_next = node + 1 < end
            node = node[has_next] + 1
            end = end[has_next]
            stack_bases = stack_bases[has_next]
        for nodes, base in zip(map(range, node, end), stack_bases):
            self._walk_alone(trie, nodes, memoryview(paths[base:]), states)
        return last_token, token_start, n_tokens

    def _walk_alone(
        self, trie: WordTrie, nodes: range, path: memoryview, states: np.ndarray
    ) -> None:
        """Finish one branch (e.g. a very long word) in a scalar loop to avoid NumPy overhead."""
        stem, last_token, token_start, n_tokens = map(memoryview, states)
        depths, symbols, lengths = map(
            memoryview, (trie.depths, trie.symbols, self._lengths)
        )
        for node in nodes:
            depth, length = depths[node], 0
            path[depth] = node
            stem[node] = self._next_stem.one(stem[path[depth - 1]], symbols[node])
            while True:
                token = self._candidate.one(stem[node], length)
                length = lengths[token]
                start = path[depth - length]
                if self._may_follow.one(last_token[start], token):
                    break
            last_token[node], token_start[node], n_tokens[node] = (
                token,
                start,
                n_tokens[start] + 1,
            )

    def _extend_stem(self, stem: int, symbol: int) -> int:
        text = self._stems[stem] + chr(symbol)
        while text not in self._stem_numbers:
            text = text[1:]
        return self._stem_numbers[text]

    def _longest_ending(self, stem: int, rejected_length: int) -> int:
        """Return the stem's longest suffix token, shorter than ``rejected_length`` if nonzero."""
        text = (
            self._stems[stem][1 - rejected_length :]
            if rejected_length
            else self._stems[stem]
        )
        while text not in self._tokens:
            text = text[1:]
        return self._tokens[text]


class _VectorizedCache:
    """Applies a function of two integers to arrays, memoizing results in a fixed-size table."""

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self.one = lru_cache(maxsize=2**14)(function)
        self._entries = np.full((2**_CACHE_BITS, 2), np.iinfo(np.int64).min)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        slots = keys * 0x2545F4914F6CDD1D >> 64 - _CACHE_BITS
        cached_keys, results = self._entries.take(slots, axis=0).T
        if len(misses := np.flatnonzero(cached_keys != keys)):
            missing_keys = keys[misses].tolist()
            computed = {key: self.one(*divmod(key, 2**32)) for key in set(missing_keys)}
            results[misses] = [computed[key] for key in missing_keys]
            self._entries[slots[misses]] = np.column_stack(
                [keys[misses], results[misses]]
            )
        return results
