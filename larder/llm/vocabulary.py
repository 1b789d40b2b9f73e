"""Vocabulary loading and pre-tokenization for byte-pair encoding with an end-of-word suffix."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from larder.llm.arrays import to_binary_array, to_list_array, binary_buffers
from larder.llm.bpe_trie import MergeTable

DEFAULT_FILE = "word_bpe_49k.json"

# Normalizer and splitter configs that a supported tokenizer file must declare.
_NORMALIZER_CONFIG = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_SPLITTER_CONFIG = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Byte-level vocabularies map these bytes to the same code points, and the rest to U+0100 onwards.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Printable Latin characters, except the apostrophe and dotted capital I, which are special cases.
_PLAIN_CHUNK = r"^[!-&(-~\x{A1}-\x{12F}\x{131}-\x{17F}]+$"
_OTHER, _LETTER, _NUMBER = range(3)


@dataclass(frozen=True)
class Vocabulary:
    """The token strings, merges and special token IDs that tasks need from a tokenizer file."""

    spellings: pa.Array
    merges: MergeTable
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

        Raises ValueError unless it lowercases, drops whitespace and uses an end-of-word suffix.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        word_suffix = model.get("end_of_word_suffix")
        splitters = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            not word_suffix
            or config["normalizer"] != _NORMALIZER_CONFIG
            or splitters[:-1] != [_SPLITTER_CONFIG]
        ):
            raise ValueError(
                f"{path} is not a lower-casing, byte-level BPE with word ends"
            )
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id = model["vocab"] | special_ids
        remapped_code_points = iter(range(0x100, 0x200))
        byte_chars = [
            chr(byte if byte in _PRINTABLE else next(remapped_code_points))
            for byte in range(256)
        ]
        symbol_ids = [
            token_to_id[char + suffix]
            for suffix in ("", word_suffix)
            for char in byte_chars
        ]
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in model["merges"]
        ]
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        return cls(tokens, MergeTable(symbol_ids, merges), special_ids)


class PreTokenizer:
    """Splits chunks (text between ASCII spaces) into special tokens and normalised words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._specials = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self._specials)) or '(?!)'})"
        )
        latin_chars = map(chr, range(0x180))
        char_classes = [
            _LETTER if c.isalpha() else _NUMBER if c.isnumeric() else _OTHER
            for c in latin_chars
        ]
        self._kinds = np.array(char_classes, np.int8)
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        config = {
            "normalizer": _NORMALIZER_CONFIG,
            "pre_tokenizer": _SPLITTER_CONFIG,
            "model": empty_model,
        }
        self._rules = Tokenizer.from_str(json.dumps(config))

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words, using a vectorised fast path for plain Latin chunks."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_CHUNK)
        for special_token in self._specials:
            is_plain = pc.and_not(is_plain, pc.match_substring(chunks, special_token))
        plain_indices = pc.indices_nonzero(is_plain)
        fallback_indices = pc.indices_nonzero(pc.invert(is_plain))
        fallback_chunks = chunks.take(fallback_indices).cast(pa.binary()).to_pylist()
        fallback_words = [
            self._split_one(chunk.decode(errors="replace")) for chunk in fallback_chunks
        ]
        word_arrays = [
            self._split_plain(chunks.take(plain_indices)),
            pa.array(fallback_words, pa.list_(pa.string())),
        ]
        return pa.concat_arrays(word_arrays).take(
            np.argsort(np.append(plain_indices, fallback_indices), kind="stable")
        )

    def _split_plain(self, chunks: pa.Array) -> pa.ListArray:
        """Split plain chunks into letter runs, single digits and other runs, as the regex would."""
        data, chunk_offsets = binary_buffers(pc.utf8_lower(chunks))
        char_classes = self._kinds[data]
        lead_indices = np.flatnonzero(data >= 0xC0)
        code_points = (data[lead_indices].astype(np.int32) & 0x1F) << 6 | data[
            lead_indices + 1
        ] & 0x3F
        char_classes[lead_indices] = char_classes[lead_indices + 1] = self._kinds[
            code_points
        ]
        is_boundary = np.append(
            (char_classes != np.roll(char_classes, 1)) | (char_classes == _NUMBER), True
        )
        is_boundary[chunk_offsets], is_boundary[lead_indices + 1] = True, False
        word_offsets = np.flatnonzero(is_boundary)
        return to_list_array(
            to_binary_array(data, word_offsets).view(pa.string()),
            np.searchsorted(word_offsets, chunk_offsets),
        )

    def _split_one(self, chunk: str) -> list[str]:
        """Split one chunk using the Unicode tables of the reference ``tokenizers`` library."""
        words = []
        for index, part in enumerate(self._special.split(chunk)):
            if index % 2:
                words.append(part)
            else:
                normalized = self._rules.normalizer.normalize_str(part)
                words += [
                    word
                    for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                ]
        return words
