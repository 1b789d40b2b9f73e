"""Test trie-based BPE encoding against the tokenizers library and a reference implementation."""

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from larder.llm.bpe import decode_tokens, encode_and_decode, encode_texts
from larder.llm.bpe_trie import WORD_END, MergeTable, TrieEncoder, WordTrie
from larder.llm.queries import tokenize_documents
from larder.llm.vocabulary import Vocabulary
from larder.sources.tables import read_table
from larder.workspace import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    collect_records,
    make_documents_df_with_ids,
)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def reference_bpe_encode(word, merges):
    ids = [*word[:-1], word[-1] + WORD_END]
    for left, right, token in merges:
        for pos in range(len(ids)):
            if ids[pos : pos + 2] == [left, right]:
                ids[pos : pos + 2] = [token]
    return ids


def test_trie_shares_nodes_for_common_prefixes():
    trie = WordTrie.of(pa.array(["ab", "abc", "abd", "b"]))
    assert trie.depths.tolist() == [1, 2, 2, 3, 3, 1]
    assert bytes((trie.symbols % WORD_END).tolist()) == b"abbcdb"


@pytest.mark.parametrize("seed", range(10))
def test_encoder_matches_reference_for_random_merge_tables(seed):
    rng, inner_tokens, merges = random.Random(seed), [97, 98], {}
    word_end_tokens = [97 + WORD_END, 98 + WORD_END]
    for token in range(512, 542):
        pair = rng.choice(inner_tokens), rng.choice(inner_tokens + word_end_tokens)
        if merges.setdefault(pair, token) == token:
            (word_end_tokens if pair[1] in word_end_tokens else inner_tokens).append(
                token
            )
    merges = [(*pair, token) for pair, token in merges.items()]
    all_words = [
        bytes(word) for n in range(1, 11) for word in itertools.product(b"ab", repeat=n)
    ]
    actual = TrieEncoder(MergeTable(range(512), merges)).encode(pa.array(all_words))
    assert actual.to_pylist() == [
        pack_token_ids(reference_bpe_encode(word, merges)) for word in all_words
    ]


def test_encoding_and_decoding_match_tokenizers_library(
    spark, vocabulary, library_tokenizer
):
    rng = random.Random(0)
    characters = [
        *map(chr, range(0x500)),
        *map(chr, rng.sample(range(0xE000, 0x20000), 500)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "It's THEY'RE we'll !'s ''d 3½ 2024 a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
        generate_prose(30_000, 1),
        "".join(rng.choices("acgt", k=100_000)),
        " ".join(f"{c} a{c}b {c}{c}. 1{c}" for c in characters),
        *[
            "".join(rng.choices(characters[:0x180] + [*"eth' "] * 40, k=80))
            for _ in range(100)
        ],
    ]
    actual = collect_by_doc_id(
        encode_and_decode(make_documents_df(spark, texts), vocabulary)
    )
    for doc_id, text in enumerate(texts):
        ids = library_tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (actual[doc_id]["n_tokens"], actual[doc_id]["token_ids"]) == (
            len(ids),
            pack_token_ids(ids),
        )
        assert actual[doc_id]["decoded"] == library_tokenizer.decode(
            ids, skip_special_tokens=False
        )


def test_decoding_skips_unknown_ids_and_treats_null_as_empty(spark, vocabulary):
    rows = [(1, pack_token_ids([0, 2**32 - 1, 49407])), (2, None)]
    encoded_df = create_small_dataframe(spark, rows, "doc_id INT, token_ids BINARY")
    actual = collect_by_doc_id(decode_tokens(encoded_df, vocabulary))
    assert (actual[1]["decoded"], actual[2]["decoded"]) == ("! <|endoftext|>", "")


def test_handles_duplicate_null_rows_and_empty_input(spark, vocabulary):
    docs_df = make_documents_df_with_ids(spark, [(None, None)] * 2).withColumn(
        "token_ids", lit(3)
    )
    expected_row = {"doc_id": None, "n_tokens": 0, "token_ids": b""}
    assert collect_records(encode_texts(docs_df, vocabulary)) == [expected_row] * 2
    assert (
        collect_records(encode_and_decode(make_documents_df(spark, []), vocabulary))
        == []
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_query_returns_digests_for_every_document(spark, data_dir, library_tokenizer):
    actual = collect_by_doc_id(tokenize_documents(spark, data_dir))
    for doc_id, row in collect_by_doc_id(
        read_table(spark, data_dir, "documents")
    ).items():
        ids = library_tokenizer.encode(row["text"], add_special_tokens=False).ids
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False)
        assert (
            actual[doc_id]["ids_sha256"]
            == hashlib.sha256(pack_token_ids(ids)).hexdigest()
        )
        assert (
            actual[doc_id]["decoded_sha256"]
            == hashlib.sha256(decoded.encode()).hexdigest()
        )
