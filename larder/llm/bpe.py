"""Byte-pair encoding and decoding of DataFrames, without a shuffle.

Each task collects the distinct words in several megabytes of text and encodes them together in a
trie; see :mod:`larder.llm.bpe_trie`. Token ids are stored in the format training jobs read: a
binary column of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    binary_buffers,
    release_unused_memory,
)
from larder.llm.bpe_trie import TrieEncoder
from larder.llm.text import Words, select_id_and_text, iter_blocks
from larder.llm.vocabulary import Vocabulary, PreTokenizer

ID_BYTES = 4

_TEXT_BYTES_PER_TRIE = 2**23
_ENCODED_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, token_ids BINARY"


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    No special tokens are added, but any that appear literally in a text map to their ids. Null or
    empty text yields no tokens. Rows are encoded independently, so duplicates are preserved and
    ``doc_id`` may be null. Other columns are ignored.
    """
    return select_id_and_text(documents).mapInArrow(
        partial(_encode_partition, vocabulary), _ENCODED_SCHEMA
    )


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``token_ids`` and the ``decoded`` text.

    The text is the tokens' vocabulary strings joined with spaces, including special tokens.
    Unknown ids are skipped, and null ``token_ids`` decode to an empty string.
    """
    return encoded.select(col("doc_id").cast("long"), "token_ids").mapInArrow(
        partial(_decode_partition, vocabulary.spellings),
        "doc_id BIGINT, token_ids BINARY, decoded STRING",
    )


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the :func:`encode_texts` and :func:`decode_tokens` columns in one Python worker."""
    return select_id_and_text(documents).mapInArrow(
        lambda batches: _decode_partition(
            vocabulary.spellings, _encode_partition(vocabulary, batches)
        ),
        f"{_ENCODED_SCHEMA}, decoded STRING",
    )


def _encode_partition(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pre_tokenizer = PreTokenizer(vocabulary)
    encoder = TrieEncoder(vocabulary.merges)
    for batch in iter_blocks(batches, _TEXT_BYTES_PER_TRIE):
        yield from _encode_batch(batch, pre_tokenizer, encoder, vocabulary.special_ids)
        release_unused_memory()


def _encode_batch(
    batch: pa.RecordBatch,
    pre_tokenizer: PreTokenizer,
    encoder: TrieEncoder,
    special_ids: dict[str, int],
) -> Iterator[pa.RecordBatch]:
    """Pre-tokenize in blocks that fit the CPU cache, then encode all their words in one trie."""
    blocks = list(iter_blocks([batch]))
    block_chunks = [Words.of(block["text"]) for block in blocks]
    block_words = [pre_tokenizer.split(chunks.distinct) for chunks in block_chunks]
    words = pa.concat_arrays(
        [word_lists.flatten() for word_lists in block_words]
    ).dictionary_encode()
    word_ids = encoder.encode(words.dictionary)
    codes = words.indices
    for special_token, token_id in special_ids.items():
        is_special = pc.equal(words.dictionary, special_token)
        word_ids = pc.if_else(
            is_special, token_id.to_bytes(ID_BYTES, "little"), word_ids
        )
    for block, chunks, word_lists in zip(blocks, block_chunks, block_words):
        sizes = word_lists.value_lengths().to_numpy()
        chunk_ids = _concat_binaries(word_ids, codes[: sizes.sum()], sizes)
        codes = codes[sizes.sum() :]
        token_ids = _concat_binaries(chunk_ids, chunks.codes, chunks.counts)
        n_tokens = pc.binary_length(token_ids).to_numpy().astype(np.int64) // ID_BYTES
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "n_tokens": n_tokens, "token_ids": token_ids}
        )


def _decode_partition(
    token_strings: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_lookup = pa.concat_arrays([token_strings, pa.nulls(1, pa.string())])
    for block in iter_blocks(batches, column="token_ids"):
        data, offsets = binary_buffers(block["token_ids"])
        tokens = token_lookup.take(np.minimum(data.view("<u4"), len(token_strings)))
        valid_offsets = sizes_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        token_lists = to_list_array(
            tokens.drop_null(), valid_offsets[offsets // ID_BYTES]
        )
        yield block.append_column("decoded", pc.binary_join(token_lists, " "))


def _concat_binaries(
    binaries: pa.Array, indices: pa.Array | np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Take the values at ``indices`` and concatenate consecutive groups of the given sizes."""
    data, offsets = binary_buffers(binaries.take(indices))
    return to_binary_array(data, offsets[sizes_to_offsets(sizes)])
