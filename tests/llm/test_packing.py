"""Test that packing places every token once, leaves no gaps and uses few sequences."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from larder.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from larder.llm.packing_plan import plan_sequences
from larder.llm.queries import pack_documents
from larder.sources.tables import read_table
from larder.workspace import create_small_dataframe
from tests.llm.corpus import collect_by_doc_id, collect_records

ENCODED_DOCUMENT_SCHEMA = "doc_id BIGINT, token_ids BINARY"


def count_tokens_per_sequence(pieces):
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == token_counts[piece["sequence_id"]]
        token_counts[piece["sequence_id"]] += piece["length"]
    return token_counts


@pytest.mark.parametrize("seed", range(20))
def test_plan_assigns_every_piece_exactly_once(seed):
    rng = random.Random(seed)
    lengths = rng.sample(range(1, 101), rng.randint(1, 40))
    histogram = {length: rng.choice([1, 2, 7, 10**12]) for length in lengths}
    assigned_counts = Counter()
    for pattern in plan_sequences(histogram, 100):
        assert sum(pattern.lengths) <= 100 and pattern.sequences > 0
        for length in pattern.lengths:
            assigned_counts[length] += pattern.sequences
    assert assigned_counts == histogram


def test_exact_fit_uses_fewer_sequences_than_best_fit_decreasing():
    # Best-fit decreasing needs 11 sequences for these pieces.
    patterns = plan_sequences({51: 6, 27: 6, 26: 6, 23: 12}, 100)
    assert sum(pattern.sequences for pattern in patterns) == 9


def test_falls_back_to_best_fit_without_exact_fit():
    assert sorted(plan_sequences({70: 1, 60: 1, 25: 1}, 100)) == [
        ((60,), 1),
        ((70, 25), 1),
    ]


def test_documents_round_trip_through_packing(spark):
    sizes = [0, 1, 14, 15, 16, 31, 32, 5_000, *[4] * 300]
    doc_tokens = [
        list(range(1_000 * n + 1, 1_000 * n + 1 + size)) for n, size in enumerate(sizes)
    ]
    rows = [(n, np.array(ids, "<u4").tobytes()) for n, ids in enumerate(doc_tokens)]
    packed_df = pack_pieces(
        split_into_pieces(
            create_small_dataframe(spark, rows, ENCODED_DOCUMENT_SCHEMA), 16
        ),
        16,
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(assemble_sequences(packed_df))
    }
    pieces = collect_records(packed_df)
    restored = [[] for _ in sizes]
    for piece in sorted(pieces, key=lambda piece: piece["piece"]):
        tokens = np.frombuffer(sequences[piece["sequence_id"]]["token_ids"], "<u4")
        assert piece["start"] == len(restored[piece["doc_id"]]) == 16 * piece["piece"]
        restored[piece["doc_id"]] += tokens[piece["offset"] :][
            : piece["length"]
        ].tolist()
    assert restored == [[*ids, 0] for ids in doc_tokens]
    assert max(count_tokens_per_sequence(pieces).values()) == 16


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    pieces_df = split_into_pieces(
        create_small_dataframe(spark, [(None, None)] * 5, ENCODED_DOCUMENT_SCHEMA), 2
    )
    pieces_df = pieces_df.withColumns(
        {name: lit("x") for name in ("offset", "rank", "row", "slice")}
    )
    actual = collect_records(pack_pieces(pieces_df, 2))
    assert sorted(count_tokens_per_sequence(actual).values()) == [1, 2, 2]
    assert {(piece["rank"], piece["row"]) for piece in actual} == {("x", "x")}


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert (
        collect_records(
            pack_pieces(
                split_into_pieces(
                    create_small_dataframe(spark, [], ENCODED_DOCUMENT_SCHEMA)
                )
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="no length from 1 to 2"):
        pack_pieces(
            split_into_pieces(
                create_small_dataframe(spark, [(1, bytes(12))], ENCODED_DOCUMENT_SCHEMA)
            ),
            2,
        )


def test_query_uses_near_optimal_sequence_count(spark, data_dir, library_tokenizer):
    pieces = collect_records(pack_documents(spark, data_dir))
    doc_tokens = {
        doc_id: [
            *library_tokenizer.encode(row["text"], add_special_tokens=False).ids,
            0,
        ]
        for doc_id, row in collect_by_doc_id(
            read_table(spark, data_dir, "documents")
        ).items()
    }
    for piece in pieces:
        expected_ids = doc_tokens[piece["doc_id"]][piece["start"] :][:2048]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    token_counts = count_tokens_per_sequence(pieces)
    assert (
        token_counts.total() == sum(map(len, doc_tokens.values()))
        and max(token_counts.values()) == 2048
    )
    assert len(token_counts) <= math.ceil(token_counts.total() / 2048) + 1
