"""Pack encoded documents into fixed-capacity training sequences with little padding."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    nvl,
    sort_array,
    struct,
    when,
)

from larder.llm.bpe import ID_BYTES
from larder.llm.packing_plan import PackingPattern, plan_sequences
from larder.operators.sliced_window import aggregate_preceding, apply_sliced_window
from larder.workspace import create_small_dataframe, stage_as_parquet

DEFAULT_SEQUENCE_LENGTH = 2048

_SLOT_SCHEMA = """slot_length BIGINT, first_rank BIGINT, end_rank BIGINT, per_sequence BIGINT,
    first_sequence BIGINT, first_offset BIGINT"""


def split_into_pieces(
    encoded: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH, eos_id: int = 0
) -> DataFrame:
    """Append ``eos_id`` to each row's ``token_ids`` and split rows that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and the piece's ``token_ids``.
    Null or empty token ids produce one piece with only the EOS token. Other columns are ignored.
    """
    eos = lit(eos_id.to_bytes(ID_BYTES, "little"))
    with_eos = encoded.select(
        "doc_id", concat(nvl("token_ids", lit(b"")), eos).alias("ids")
    )
    step = capacity * ID_BYTES
    split_expr = (
        f"transform(sequence(1, length(ids), {step}), at -> substring(ids, at, {step}))"
    )
    return with_eos.selectExpr(
        "doc_id", f"posexplode({split_expr}) AS (piece, token_ids)"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(token_ids) DIV {ID_BYTES} AS length",
        "token_ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows of ``doc_id``, ``piece``, ``length``.

    A single packing plan is built from the length histogram of the whole corpus. Pieces are then
    ranked within each length, with frequent lengths spread across tasks, and joined to the slot for
    their rank. The result does not depend on partitioning.

    Duplicate rows are packed separately, and ids may be null. A length that is null or outside 1 to
    ``capacity`` raises ``ValueError``. Existing columns with the output names are overwritten, and
    all others are preserved.
    """
    pieces = stage_as_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = list(_iter_slots(plan_sequences(histogram, capacity)))
    ranked = apply_sliced_window(
        pieces.select("length", "doc_id", "piece", struct("*").alias("row")),
        ["length"],
        ["doc_id", "piece"],
        rank=aggregate_preceding(F.sum, lit(1)),
    ).fillna(0, "rank")
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    plan = broadcast(create_small_dataframe(pieces.sparkSession, slots, _SLOT_SCHEMA))
    return ranked.join(plan, join_condition).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * slot_length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``token_ids`` and list its pieces' ``doc_ids`` and ``offsets``."""
    return (
        packed.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
                "parts"
            )
        )
        .selectExpr(
            "sequence_id",
            "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _iter_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a slot for each run of equal lengths in a pattern, with its range of piece ranks."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, run in groupby(pattern.lengths):
            per_sequence = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * pattern.sequences
            yield length, first_rank, next_rank[
                length
            ], per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += pattern.sequences
