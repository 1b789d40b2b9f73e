"""Context models that predict the bits of a text.

A text is modelled as its tokens, each followed by a space, and each byte is encoded as one to three
4-bit *digits*. A predictor's context and the byte's preceding digits identify a *slot*, which holds
a count for each value of the next digit. A digit's four bits are predicted sequentially from sums
of those counts. Contexts span word boundaries, but never text boundaries.

A count's *key* is a 60-bit hash of its slot, followed by the digit. Only observed keys are stored,
so there are as many slots as the corpus has contexts.

Keys are much larger than the text, so data is stored and transferred as *phrases*: a context and
the digits that follow it (its *tail*), such as a word's digits given the previous word. No two
contexts share a slot, and no phrase is a prefix of another.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    binary_buffers,
    combine_hashes,
    parent_indices,
    ranges,
    release_unused_memory,
    run_starts,
)
from larder.llm.text import Words, block_slices

PREDICTORS = (
    "last 2 bytes",
    "last 4 bytes",
    "word so far",
    "previous word and word so far",
)
DIGIT_BITS = 4
LOGIT_UNIT = 0.1
# A first digit's gate is its byte's position in the word, capped at 5. Later digits get one each.
N_GATES = 8
# A key and the logits of its digit's four bits, packed as four int8 values in a uint32.
ENTRY_DTYPE = np.dtype([("key", "<u8"), ("logits", "<u4")])
NO_WORDS = pa.array([], pa.string())

# The most frequent bytes in lowercase Latin-script prose get the shorter codes.
_ONE_DIGIT = b" etaoinshrdlcu"
_TWO_DIGITS = b"mwfgypb,.vk\xc3jqzx-'"
_SLOT_SIZE = 2**DIGIT_BITS
# After a context with high fan-out, each of a word's leading bytes is a separate phrase.
# A context is a 60-bit value, followed by a 4-bit count of the word's digits before the phrase.
_HEAD_BYTES, _PLACE_BITS = 3, 4
_AFTER_TWO, _AFTER_FOUR, _AT_WORD_START = np.uint64([1, 2, 3]) << 32 + _PLACE_BITS
# Few phrases share a longer prefix than this, so one iteration per digit stops paying off here.
_FOLLOWED_DIGITS = 24


@dataclass(frozen=True)
class PhraseCounts:
    """Parallel arrays of contexts, the digits that follow them (one per byte), and counts."""

    contexts: np.ndarray
    tails: pa.Array
    counts: np.ndarray

    @classmethod
    def joined(cls, *parts: PhraseCounts) -> PhraseCounts:
        """Concatenate the phrases of all parts."""
        return cls(
            np.concatenate([part.contexts for part in parts]),
            pa.concat_arrays([part.tails for part in parts]),
            np.concatenate([part.counts for part in parts]),
        )

    def take(self, indices: np.ndarray) -> PhraseCounts:
        """Return the phrases at the given indices."""
        return PhraseCounts(
            self.contexts[indices], self.tails.take(indices), self.counts[indices]
        )

    def sizes(self) -> np.ndarray:
        """Return the number of digits in each phrase."""
        return _lengths(self.tails)

    def first_slots(self) -> np.ndarray:
        """Return the slot of each phrase's first digit, which depends only on the context."""
        return _digit_keys(self.contexts, np.uint64(0)) >> DIGIT_BITS

    def keys(self) -> np.ndarray:
        """Return the keys of all digits as a flat array."""
        digits, offsets = binary_buffers(self.tails)
        sizes = np.diff(offsets)
        start_positions = self.contexts % 2**_PLACE_BITS
        hashes = _prefix_hashes(digits, ranges(start_positions.astype(np.int64), sizes))
        return _digit_keys(
            (self.contexts - hashes[offsets[:-1]]).repeat(sizes) + hashes, digits
        )

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct keys, their counts, and each digit's index into them."""
        keys, inverse = np.unique(self.keys(), return_inverse=True)
        return keys, np.bincount(inverse, self.counts.repeat(self.sizes())), inverse

    def merged(self) -> PhraseCounts:
        """Sum duplicate phrases' counts, clustering by context and prefix to compress well."""
        tails = self.tails.dictionary_encode()
        order = _prefix_sort_keys(tails.dictionary).argsort()
        contexts, codes = _factorize(self.contexts)
        codes = codes.astype(np.int64) << 32 | order.argsort()[tails.indices.to_numpy()]
        codes, inverse = _factorize_sorted(codes)
        merged_tails = tails.dictionary.take(order[codes.astype(np.uint32)])
        return PhraseCounts(
            contexts[codes >> 32], merged_tails, np.bincount(inverse, self.counts)
        )

    def logits(self, reference: PhraseCounts, leave_out: int) -> np.ndarray:
        """Return all digits' logits, flattened, given ``reference`` counts for complete contexts.

        The query phrases (``self``) and reference phrases are traversed in lockstep, one digit at a
        time. A reference phrase is pruned when no query shares its prefix. A query is resolved once
        no reference phrase shares its prefix, or only an identical one does.
        """
        (digits, offsets), (ref_digits, ref_offsets) = binary_buffers(
            self.tails
        ), binary_buffers(reference.tails)
        logits = np.zeros(len(digits), "<u4")
        sizes = self.sizes()
        nodes, slots = _factorize(self.contexts)
        ref_slots = (
            pc.index_in(reference.contexts, pa.array(nodes)).fill_null(-1).to_numpy()
        )
        active = np.arange(len(sizes))
        ref_active = np.flatnonzero(ref_slots >= 0)
        ref_slots = ref_slots[ref_active]
        counts = reference.counts.astype(float)
        for depth in range(_FOLLOWED_DIGITS):
            if not len(active) or not len(ref_active):
                return logits
            positions = offsets[active] + depth
            n_keys = len(nodes) << DIGIT_BITS
            keys = slots << DIGIT_BITS | digits[positions]
            ref_keys = (
                ref_slots << DIGIT_BITS | ref_digits[depth:][ref_offsets[ref_active]]
            )
            nodes, node_index = _build_dense_index(keys, n_keys)
            totals = np.bincount(ref_keys, counts[ref_active], n_keys)
            slots = node_index[keys]
            ref_slots = node_index[ref_keys]
            logits[positions] = _compute_digit_logits(nodes, totals, leave_out)[slots]

            # Both arrays end in a sentinel element for reference phrases that diverged (slot -1).
            candidates = np.zeros(len(nodes) + 1, np.int64)
            is_active = np.zeros(len(nodes) + 1, bool)
            candidates[ref_slots], totals = ref_active, totals[nodes]
            stays_active = (totals > 0)[slots] & (sizes[active] > depth + 1)
            matches = np.flatnonzero(
                stays_active & (totals == counts[candidates[:-1]])[slots]
            )
            tails = self.tails.take(active[matches]), reference.tails.take(
                candidates[slots[matches]]
            )
            matches = matches[np.asarray(pc.equal(*tails))]
            match_logits = (
                _log_odds(totals[slots[matches]], 0, leave_out)
                .repeat(DIGIT_BITS)
                .view("<u4")
            )
            n_remaining = sizes[active[matches]] - (depth + 1)
            (
                logits[ranges(positions[matches] + 1, n_remaining)],
                stays_active[matches],
            ) = (match_logits.repeat(n_remaining), False)

            retained = np.flatnonzero(stays_active)
            active, slots = active[retained], slots[retained]
            is_active[slots] = True
            ref_retained = np.flatnonzero(is_active[ref_slots])
            node_index = is_active.cumsum() - 1
            nodes = nodes[is_active[:-1]]
            slots = node_index[slots]
            ref_active = ref_active[ref_retained]
            ref_slots = node_index[ref_slots[ref_retained]]

        queries = replace(self.take(active), counts=np.zeros(len(active)))
        keys, totals, key_indices = PhraseCounts.joined(
            queries, reference.take(ref_active)
        ).tally()
        n_remaining = sizes[active] - _FOLLOWED_DIGITS
        key_indices = key_indices[
            ranges(sizes_to_offsets(queries.sizes())[1:] - n_remaining, n_remaining)
        ]
        key_logits = build_logit_table(keys, totals, leave_out)["logits"]
        logits[ranges(offsets[active] + _FOLLOWED_DIGITS, n_remaining)] = key_logits[
            key_indices
        ]
        return logits


class PhraseIndex:
    """The ``phrases`` of a batch of texts for all predictors, with indices to rebuild the texts.

    Words that follow a frequent word are split into more phrases; keys and counts are unaffected.

    Attributes:
        phrases: The phrases, with their counts in the texts.
        spaced: The distinct words, each with a trailing space.
        sizes: The number of digits in each of those words.
        word: The index into ``spaced`` of each distinct word, then of each distinct bigram's
            second word.
        in_words: The flattened indices of the phrases that make up each entry of ``word``.
        pairs: Each token's index into the distinct bigrams.
        last_bytes: The digits of the last byte of each distinct byte 5-gram.
        in_grams: That byte's phrase indices for the 2-byte and 4-byte contexts.
        grams: Each byte's index into the distinct 5-grams.
        byte_bounds: The offsets of the texts in ``grams``.
    """

    def __init__(self, tokens: Words, frequent_words: pa.Array = NO_WORDS) -> None:
        words = tokens.distinct.cast(pa.binary())
        n_words = len(tokens.distinct)
        spaced_words = pc.binary_join_element_wise(words, b"", b" ")
        ngrams, counts, self.grams, self.byte_bounds = _count_byte_5grams(
            tokens, spaced_words
        )
        release_unused_memory()
        last_bytes = (ngrams >> 32).astype(np.uint8)
        order4_contexts = _AFTER_FOUR | (ngrams & 0xFFFFFFFF) << _PLACE_BITS
        order2_contexts = _AFTER_TWO | (ngrams >> 16 & 0xFFFF) << _PLACE_BITS
        order4 = PhraseCounts(order4_contexts, _CODES.take(last_bytes), counts)
        order2, order2_indices = _factorize_byte_phrases(
            order2_contexts, last_bytes, counts
        )

        bigrams = np.roll(tokens.codes, 1) * np.int64(n_words) + tokens.codes
        bigrams, self.pairs = _factorize_sorted(bigrams)
        counts = np.concatenate(
            [np.bincount(tokens.codes, None, n_words), np.bincount(self.pairs)]
        )
        is_frequent = np.asarray(pc.is_in(words, frequent_words.cast(pa.binary())))
        self.spaced = spaced_words
        self.last_bytes = order4.tails
        suffixes, heads = self._spell_out(bigrams, counts, is_frequent)
        release_unused_memory()

        self.phrases = PhraseCounts.joined(suffixes, heads, order2, order4)
        offsets = sizes_to_offsets(
            [len(part.counts) for part in (suffixes, heads, order2, order4)]
        )
        self.in_grams = offsets[2] + order2_indices, np.arange(*offsets[3:])

    def _spell_out(
        self, bigrams: np.ndarray, counts: np.ndarray, is_frequent: np.ndarray
    ) -> tuple[PhraseCounts, PhraseCounts]:
        """Build the suffix and leading-byte phrases of each distinct unigram, then each bigram."""
        n_words = len(self.spaced)
        previous_ids = (bigrams // n_words).astype(np.int32)
        word_ids = np.concatenate(
            [np.arange(n_words), bigrams % n_words], dtype=np.int32
        )
        is_split = np.concatenate([np.ones(n_words, bool), is_frequent[previous_ids]])
        head_sizes = np.minimum(_lengths(self.spaced) - 1, _HEAD_BYTES)
        encoded, suffixes, head_bytes, prefix_hashes, word_contexts = _encode_words(
            self.spaced, head_sizes
        )
        contexts = np.concatenate(
            [np.full(n_words, _AT_WORD_START), word_contexts[previous_ids]]
        )

        split_indices = np.flatnonzero(is_split)
        starts = sizes_to_offsets(head_sizes + 1)[word_ids[split_indices]]
        n_heads = head_sizes[word_ids[split_indices]]
        positions = ranges(starts, n_heads)
        parents = split_indices.repeat(n_heads)
        heads, head_indices = _factorize_byte_phrases(
            contexts[parents] + prefix_hashes[positions],
            head_bytes[positions],
            counts[parents],
        )
        self.word, self.sizes = word_ids, _lengths(encoded)
        self.in_words = np.arange(len(word_ids), dtype=np.int32).repeat(
            head_sizes[word_ids] * is_split + 1
        )
        self.in_words[parents + np.arange(len(parents))] = len(word_ids) + head_indices
        contexts[split_indices] += prefix_hashes[starts + n_heads]
        tails = pa.concat_arrays([encoded, suffixes]).take(
            word_ids + np.int32(n_words) * is_split
        )
        return PhraseCounts(contexts, tails, counts), heads


def count_digits(tokens: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and counts of all the tokens' digits for every predictor."""
    return PhraseIndex(tokens).phrases.tally()[:2]


def find_missing_contexts(
    phrases: PhraseCounts, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase indices and sorted 32-bit hashes of contexts missing from ``table``."""
    slots = phrases.first_slots()
    missing = np.flatnonzero(
        pc.invert(pc.is_in(slots, pa.array(table["key"] >> DIGIT_BITS)))
    )
    packed = np.sort(slots[missing] << 32 | missing.astype(np.uint64))
    return packed.astype(np.uint32), packed >> 32


def build_logit_table(
    keys: np.ndarray, counts: np.ndarray, leave_out: int = 0
) -> np.ndarray:
    """Build an ``ENTRY_DTYPE`` table from sorted distinct keys that cover complete slots.

    ``leave_out=1`` gives leave-one-out predictions for a text that is included in the counts.
    """
    # Most slots have only one observed digit, whose four bits then have the same logit.
    logits = _log_odds(counts, 0, leave_out).repeat(DIGIT_BITS).reshape(-1, DIGIT_BITS)
    sizes = np.diff(run_starts(keys >> DIGIT_BITS), append=len(keys))
    shared = np.flatnonzero((sizes > 1).repeat(sizes))
    prefixes = keys[shared]
    child_counts = counts[shared]
    for bit in reversed(range(DIGIT_BITS)):
        totals = run_totals(prefixes := prefixes >> 1, counts[shared])
        logits[shared, bit], child_counts = (
            _log_odds(child_counts, totals - child_counts, leave_out),
            totals,
        )
    table = np.empty(len(keys), ENTRY_DTYPE)
    table["key"], table["logits"] = keys, logits.view("<u4").ravel()
    return table


def run_totals(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the counts over each run of equal keys, repeating the total for every element."""
    starts = run_starts(keys)
    return np.add.reduceat(counts, starts).repeat(np.diff(starts, append=len(keys)))


def lookup_logits(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up keys in a sorted table of complete slots, returning logits and a slot-found mask.

    A digit unseen in its slot shares its leading bits with an adjacent table entry. It takes that
    entry's logits for those bits, the negated logit at the first differing bit, and zero after it.
    """
    if not len(table):
        return np.zeros(len(keys), "<u4"), np.zeros(len(keys), bool)
    table_keys = table["key"]
    upper = np.searchsorted(table_keys, keys).clip(max=len(table_keys) - 1)
    nearest = upper - (table_keys[upper - 1] ^ keys < table_keys[upper] ^ keys)
    diff_bits = table_keys[nearest] ^ keys
    has_slot = diff_bits < _SLOT_SIZE
    logits = table["logits"][nearest] * has_slot
    unseen = np.flatnonzero(has_slot & (diff_bits > 0))
    prefix_diffs = diff_bits[unseen, None].astype(np.uint8) >> np.uint8(
        range(DIGIT_BITS)[::-1]
    )
    signs = (prefix_diffs == 0).astype(np.int8) - (prefix_diffs == 1)
    logits.view(np.int8).reshape(-1, DIGIT_BITS)[unseen] *= signs
    return logits, has_slot


class Predictions:
    """Every predictor's logits for each digit in a batch of texts.

    ``extra_logits`` yields chunks of logits for the phrases that :func:`find_missing_contexts`
    returns. If it is omitted, those logits are zero. ``sizes`` holds each text's number of digits.
    """

    def __init__(
        self,
        tokens: Words,
        logit_table: np.ndarray,
        extra_logits: Iterable[np.ndarray] = (),
        frequent_words: pa.Array = NO_WORDS,
    ) -> None:
        index = PhraseIndex(tokens, frequent_words)
        release_unused_memory()
        sizes = index.sizes
        self._gates = to_binary_array(_gates(index.spaced), sizes_to_offsets(sizes))
        phrase_logits, positions = _phrase_logits(
            index.phrases, logit_table, extra_logits
        )
        del index.phrases
        release_unused_memory()
        ngram_logits = [
            _take_flattened(phrase_logits, positions[ids], "<u4")
            for ids in index.in_grams
        ]
        ngram_offsets = sizes_to_offsets(_lengths(index.last_bytes))
        self._of_grams = to_binary_array(
            np.stack(ngram_logits, axis=1).view("<u8"), ngram_offsets
        )
        word_logits = _take_flattened(phrase_logits, positions[index.in_words], "<u4")
        self._of_words = to_binary_array(
            word_logits, sizes_to_offsets(sizes[index.word])
        )

        self._grams = index.grams
        self._byte_bounds = index.byte_bounds
        self._words = tokens.codes
        self._pairs = index.pairs + len(sizes)
        self._token_bounds = sizes_to_offsets(tokens.counts)
        self.sizes = np.add.reduceat(sizes[tokens.codes], self._token_bounds[:-1])

    def of(self, text_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the selected texts' logits (one row per digit), gates, and digit counts."""

        def gather(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            return _take_flattened(
                to_binary_array(values, offsets), text_indices, values.dtype
            )

        words = gather(self._words, self._token_bounds)
        bigrams = gather(self._pairs, self._token_bounds)
        ngrams = gather(self._grams, self._byte_bounds)
        gates = _take_flattened(self._gates, words, "u1")
        logits = np.empty((len(gates), len(PREDICTORS)), "<u4")
        logits.view("<u8")[:, 0] = _take_flattened(self._of_grams, ngrams, "<u8")
        logits[:, 2] = _take_flattened(self._of_words, words, "<u4")
        logits[:, 3] = _take_flattened(self._of_words, bigrams, "<u4")
        return logits.view(np.int8), gates, self.sizes[text_indices]


def _phrase_logits(
    phrases: PhraseCounts, table: np.ndarray, extra_logits: Iterable[np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Return the logits grouped by phrase, and each phrase's index into them."""
    (missing, _), sizes = find_missing_contexts(phrases, table), phrases.sizes()
    present = np.delete(np.arange(len(sizes)), missing)
    keys, inverse = np.unique(phrases.take(present).keys(), return_inverse=True)
    order = np.concatenate([present, missing], dtype=np.int32)
    release_unused_memory()
    logits = np.zeros(sizes.sum(), "<u4")
    positions = np.empty_like(order)
    offset = 0
    for chunk in chain([lookup_logits(table, keys)[0][inverse]], extra_logits):
        logits[offset : offset + len(chunk)] = chunk
        offset += len(chunk)
    positions[order] = np.arange(len(order), dtype=np.int32)
    return to_binary_array(logits, sizes_to_offsets(sizes[order])), positions


def _compute_digit_logits(
    keys: np.ndarray, counts: np.ndarray, leave_out: int
) -> np.ndarray:
    """Compute logits for digits given as indices into a dense table of 16 counts per slot."""
    logits = np.empty((len(keys), DIGIT_BITS), np.int8)
    for bit in reversed(range(DIGIT_BITS)):
        logits[:, bit] = _log_odds(counts[keys], counts[keys ^ 1], leave_out)
        keys = keys >> 1
        counts = counts[::2] + counts[1::2]
    return logits.view("<u4").ravel()


def _log_odds(
    counts: np.ndarray, other_counts: np.ndarray | int, leave_out: int
) -> np.ndarray:
    odds = (np.maximum(counts - leave_out, 0) + 0.4) / (other_counts + 0.4)
    return np.rint(np.log(odds) / LOGIT_UNIT).clip(-127, 127).astype(np.int8)


def _count_byte_5grams(tokens: Words, spaced_words: pa.Array) -> tuple[np.ndarray, ...]:
    """Return distinct 5-grams, counts, the index of the one ending at each byte, and text offsets.

    Each 5-gram takes eight bytes, so they are materialized for only a few texts at a time.
    """
    data, offsets = binary_buffers(spaced_words.take(tokens.codes))
    offsets = offsets[sizes_to_offsets(tokens.counts)]
    texts = to_binary_array(data, offsets)
    indices = np.empty(len(data), np.int32)
    block_ngrams = []
    blocks = block_slices(texts)
    index_views = [
        indices[offsets[block.start] : offsets[block.stop]] for block in blocks
    ]
    for block, block_indices in zip(blocks, index_views):
        ngrams, block_indices[:] = _factorize(_pack_byte_5grams(texts[block]))
        block_ngrams.append(ngrams)
    ngrams, codes = _factorize(np.concatenate(block_ngrams))
    counts = np.zeros(len(ngrams), np.int64)
    for global_codes, block_indices in zip(
        np.split(codes, np.cumsum(list(map(len, block_ngrams)))), index_views
    ):
        counts[global_codes] += np.bincount(block_indices)
        block_indices[:] = global_codes.take(block_indices)
    return ngrams, counts, indices, offsets


def _pack_byte_5grams(texts: pa.Array) -> np.ndarray:
    """Pack the 5-gram ending at each byte, little-endian. Texts are left-padded with spaces."""
    padded, offsets = binary_buffers(pc.binary_join_element_wise(b" " * 7, texts, b""))
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    return np.delete(windows, (offsets[1:-1, None] - np.arange(1, 8)).ravel()) >> 24


def _encode_words(
    spaced_words: pa.Array, head_sizes: np.ndarray
) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Encode words as digits, both whole and split after their first ``head_sizes`` bytes.

    Returns each word's digits, its suffix's digits, the bytes up to and including the split point,
    the hash of the word prefix before each of those bytes, and each word's context for the next.
    """
    data, offsets = binary_buffers(spaced_words)
    (digits, starts), head_positions = _bytes_to_digits(data), ranges(
        offsets[:-1], head_sizes + 1
    )
    suffix_starts = starts[offsets[:-1] + head_sizes]
    space_starts = starts[offsets[1:] - 1]
    starts, offsets = starts[head_positions], starts[offsets]
    hashes = _prefix_hashes(digits, ranges(0, np.diff(offsets)))
    segments = to_binary_array(
        digits, np.append(np.stack([offsets[:-1], suffix_starts], axis=1), len(digits))
    )
    return (
        to_binary_array(digits, offsets),
        segments[1::2],
        data[head_positions],
        hashes[starts] - hashes[offsets[:-1]].repeat(head_sizes + 1),
        combine_hashes(hashes[space_starts] - hashes[offsets[:-1]], np.uint64(1))
        << _PLACE_BITS,
    )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _factorize_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and inverse indices. Values must be non-negative."""
    n_bits = len(values).bit_length()
    if values.max(initial=0) >> 63 - n_bits:
        return np.unique(values, return_inverse=True)
    # Sorting values with their indices packed into the low bits is faster than argsort.
    packed = np.sort(values << n_bits | np.arange(len(values)))
    starts = run_starts(packed >> n_bits)
    inverse = np.empty(len(values), np.int32)
    inverse[packed & 2**n_bits - 1] = parent_indices(
        np.diff(starts, append=len(values))
    )
    return packed[starts] >> n_bits, inverse


def _factorize_byte_phrases(
    contexts: np.ndarray, byte_values: np.ndarray, counts: np.ndarray
) -> tuple[PhraseCounts, np.ndarray]:
    """Return the distinct single-byte phrases, and each input byte's index into them."""
    contexts, codes = _factorize(contexts)
    codes, inverse = _factorize(codes.astype(np.int64) << 8 | byte_values)
    tails = _CODES.take(codes.astype(np.uint8))
    return (
        PhraseCounts(contexts[codes >> 8], tails, np.bincount(inverse, counts)),
        inverse,
    )


def _build_dense_index(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct values and the index (or -1) of each integer below ``limit``."""
    is_present = np.zeros(limit, bool)
    indices = np.full(limit, -1)
    is_present[values] = True
    distinct = np.flatnonzero(is_present)
    indices[distinct] = np.arange(len(distinct))
    return distinct, indices


def _take_flattened(
    binaries: pa.Array, indices: np.ndarray, dtype: np.dtype | str
) -> np.ndarray:
    selected = binaries.take(indices)
    return np.frombuffer(
        selected.buffers()[2], np.uint8, selected.total_values_length
    ).view(dtype)


def _prefix_sort_keys(tails: pa.Array) -> np.ndarray:
    """Pack the first eight bytes of each tail, zero-padded, into an order-preserving integer."""
    data, offsets = binary_buffers(tails)
    windows = np.ndarray(len(data), ">u8", np.pad(data, (0, 8)), strides=(1,))
    padding_bits = (8 * (8 - np.diff(offsets)).clip(0)).astype(np.uint64)
    return windows[offsets[:-1]] >> padding_bits << padding_bits


def _lengths(binaries: pa.Array) -> np.ndarray:
    return pc.binary_length(binaries).to_numpy()


def _bytes_to_digits(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode bytes as digits, returning the flat digit array and each byte's offset in it."""
    padded = _PADDED_CODES.take(data).view(np.uint8)
    return padded.compress(padded < _SLOT_SIZE), sizes_to_offsets(
        _CODE_SIZES.take(data)
    )


def _gates(words: pa.Array) -> np.ndarray:
    data, offsets = binary_buffers(words)
    gates = np.tile(
        np.uint8([N_GATES - 3, N_GATES - 1, N_GATES - 2, 0]), (len(data), 1)
    )
    for position in range(N_GATES - 3):
        gates[offsets[:-1][np.diff(offsets) > position] + position, 0] = position
    return gates.compress(_PADDED_CODES.take(data).view(np.uint8) < _SLOT_SIZE)


def _prefix_hashes(digits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of the (position, digit) hashes.

    Each hash is a 60-bit value followed by 0b0001, so a sum's low bits count its digits.
    """
    hashes = combine_hashes(positions.view(np.uint64) + 1, digits) << _PLACE_BITS | 1
    return np.cumsum(hashes) - hashes


def _digit_keys(slots: np.ndarray, digits: np.ndarray) -> np.ndarray:
    return combine_hashes(slots, np.uint64(0)) << DIGIT_BITS | digits


def _build_byte_codes() -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's code length and its digits' indices into a context's 16-counter slots.

    Of the 16 first digits, 14 encode a byte. The other two lead to 32 second digits, of which 18
    encode a byte and the rest lead to the remaining 224 bytes, so the prefix code is complete.
    """
    codes = []
    rare_bytes = [byte for byte in range(256) if byte not in _ONE_DIGIT + _TWO_DIGITS]
    for byte in range(256):
        if byte in _ONE_DIGIT:
            codes.append([_ONE_DIGIT.index(byte)])
            continue
        if byte in _TWO_DIGITS:
            second, third = _TWO_DIGITS.index(byte), []
        else:
            second = len(_TWO_DIGITS) + rare_bytes.index(byte) // _SLOT_SIZE
            third = [3 * _SLOT_SIZE + rare_bytes.index(byte)]
        codes.append(
            [len(_ONE_DIGIT) + second // _SLOT_SIZE, _SLOT_SIZE + second, *third]
        )
    return np.uint8(list(map(len, codes))), np.uint32(
        [(code + [0, 0])[:3] for code in codes]
    )


_CODE_SIZES, _CODE_COUNTERS = _build_byte_codes()
_CODES = pa.array(
    [bytes(list(code[:n] % _SLOT_SIZE)) for code, n in zip(_CODE_COUNTERS, _CODE_SIZES)]
)
_PADDED_CODES = np.frombuffer(
    b"".join(c.ljust(4, b"\xff") for c in _CODES.to_pylist()), "<u4"
)
