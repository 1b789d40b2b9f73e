"""Word tokenization and helpers for splitting text batches into size-bounded blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, col, lit, replace, split

from larder.llm.arrays import sizes_to_offsets, combine_hashes, run_starts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 2**20

# Fixed per-row overhead, so that blocks of empty texts are also bounded in size.
_ROW_BYTES = 256


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect."""
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def split_words(text: Column) -> Column:
    """Return an array of the ``WORD_PATTERN`` matches. A plain split is faster than the regex."""
    for whitespace in "\t\n\x0b\x0c\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return consecutive slices of about ``block_bytes`` each. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // block_bytes).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split each batch into blocks with about ``block_bytes`` of data in ``column``."""
    for batch in batches:
        yield from (
            batch[block_slice]
            for block_slice in block_slices(batch[column], block_bytes)
        )


def split_words_arrow(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace and encode the words. A null text has no words."""
        word_lists = split_words_arrow(texts)
        encoded = word_lists.flatten().dictionary_encode()
        counts = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, deterministic across tasks."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64).take(
            self.codes
        )


def extend_window_hashes(hashes: np.ndarray, width: int, new_width: int) -> np.ndarray:
    """Extend the sliding-window hash at each position from ``width`` to ``new_width`` words.

    Windows that run past the end of their text get meaningless values.
    """
    while width < new_width:
        step = min(width, new_width - width)
        hashes = combine_hashes(hashes, np.roll(hashes, -step))
        width = width + step
    return hashes
