"""Corpus-wide predictor counts, sharded according to corpus size.

Texts are processed in blocks. A block sends each shard one compressed row of distinct phrases and
receives one row of logits, so even a very frequent phrase is sent only once per block. Lookups run
in a few sequential waves, and only one wave's requests and responses are on disk at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from larder.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    binary_buffers,
    release_unused_memory,
    run_starts,
)
from larder.llm.bit_predictors import (
    DIGIT_BITS,
    ENTRY_DTYPE,
    PhraseIndex,
    PhraseCounts,
    Predictions,
    find_missing_contexts,
    run_totals,
)
from larder.llm.budget import min_count_for_budget
from larder.llm.text import Words, iter_blocks
from larder.llm.unigrams import tokens_of
from larder.workspace import (
    stage_temporarily,
    get_shuffle_partitions,
    create_small_dataframe,
    stage_as_parquet,
    stage_and_clean_shuffles,
)

_BLOCK_BYTES = 2**21
_PACKED_BYTES = _TEXT_BYTES_PER_SHARD = 2**23
# Every wave scans all counts, so the number of waves must not grow with the corpus.
_MAX_WAVES, _MIN_WAVE_BYTES = 4, 2**26
_BLOCK_SCHEMA = "block BIGINT, turn BIGINT, size BIGINT, rows BINARY"
_PHRASE_SCHEMA = "n_phrases BIGINT, contexts BINARY, tails BINARY, counts BINARY"
# Flag bit marking the last digit of each phrase in the serialized tails.
_LAST_DIGIT = 2**DIGIT_BITS


def assign_block_ids(texts: DataFrame) -> DataFrame:
    """Add a ``block`` id column and stage the result so that ids are stable across passes."""

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        for block_id, rows in enumerate(iter_blocks(batches, _BLOCK_BYTES), first_id):
            yield rows.append_column("block", pa.repeat(block_id, len(rows)))

    schema = texts.withColumn("block", lit(None).cast("long")).schema
    return stage_as_parquet(texts.mapInArrow(add_block_ids, schema), "blocks")


@dataclass(frozen=True)
class BlockTable:
    """A staged table with one compressed row per block of texts, and their total size in bytes."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    @contextmanager
    def of(cls, texts: DataFrame) -> Iterator[BlockTable]:
        """Pack rows with a ``text`` column into blocks, staged to keep them stable across passes."""

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for index, rows in enumerate(iter_blocks(batches, _PACKED_BYTES)):
                row = (
                    partition_id << 32 | index,
                    partition_id + index,
                    rows.nbytes,
                    _serialize_block(rows),
                )
                yield pa.record_batch(
                    [[value] for value in row], ["block", "turn", "size", "rows"]
                )

        with stage_temporarily(texts.mapInArrow(pack_blocks, _BLOCK_SCHEMA)) as rows:
            yield cls(rows, rows.agg(F.sum("size")).first()[0] or 0)

    @classmethod
    def single(cls, spark: SparkSession, rows: pa.RecordBatch) -> BlockTable:
        """Create a single-block table from a small batch of rows."""
        return cls(
            create_small_dataframe(
                spark, [(0, 0, rows.nbytes, _serialize_block(rows))], _BLOCK_SCHEMA
            ),
            rows.nbytes,
        )

    def waves(self) -> list[DataFrame]:
        """Split the blocks into waves of roughly equal size."""
        n_waves = min(_MAX_WAVES, self.n_bytes // _MIN_WAVE_BYTES + 1)
        return [
            self.rows.filter(col("turn") % n_waves == wave) for wave in range(n_waves)
        ]


@dataclass(frozen=True)
class ContextCounts:
    """Counts of distinct phrases. All phrases of a context are in the same row of ``table``.

    Each row holds the contexts of one shard and ``magnitude`` (their mean phrase count, rounded
    down to a power of two). Phrases following a ``frequent`` word are distributed across shards by
    their leading bytes.
    """

    table: DataFrame
    n_shards: int
    frequent: pa.Array

    @classmethod
    def of(cls, blocks: BlockTable, frequent_words: pa.Array) -> ContextCounts:
        """Count phrase occurrences across all texts."""

        def aggregate_shard(partial_counts: pa.Table) -> pa.Table:
            release_unused_memory()
            phrases = _deserialize_phrases(partial_counts).merged()
            totals = run_totals(phrases.contexts, phrases.counts)
            exponents = (
                np.frexp(totals // run_totals(phrases.contexts, np.ones(len(totals))))[
                    1
                ]
                - 1
            )
            order = exponents.astype(np.uint8).argsort(kind="stable")
            phrases = phrases.take(order)
            magnitudes = np.int64(1) << exponents[order]
            n_digits = np.add.reduceat(
                phrases.sizes(), run_starts(magnitudes), dtype=np.int64
            )
            shard = pa.repeat(partial_counts["shard"][0], len(n_digits))
            columns = _serialize_phrases(phrases, "magnitude", magnitudes)
            return pa.table({"shard": shard, "n_digits": n_digits, **columns})

        spark = blocks.rows.sparkSession
        n_shards = max(
            get_shuffle_partitions(spark), blocks.n_bytes // _TEXT_BYTES_PER_SHARD + 1
        )
        partial_counts = _repartition_by_key(
            _shard_phrases(blocks.rows, n_shards, frequent_words), "shard"
        )
        schema = f"shard BIGINT, n_digits BIGINT, magnitude BIGINT, {_PHRASE_SCHEMA}"
        totals = partial_counts.groupBy("shard").applyInArrow(aggregate_shard, schema)
        return cls(
            stage_and_clean_shuffles(totals, "contexts"), n_shards, frequent_words
        )

    def split(self, max_entries: int) -> tuple[PhraseCounts, ContextCounts]:
        """Split into the most common whole contexts (up to ``max_entries`` digits) and the rest."""
        histogram = self.table.groupBy("magnitude").sum("n_digits").collect()
        is_common = col("magnitude") >= min_count_for_budget(histogram, max_entries)
        rare_counts = ContextCounts(
            self.table.filter(~is_common), self.n_shards, self.frequent
        )
        return _deserialize_phrases(self.table.filter(is_common).toArrow()), rare_counts

    def read(
        self,
        blocks: BlockTable,
        common_logits: np.ndarray,
        process_block: Callable[[pa.Table, Words, Predictions], pa.Table],
        schema: str,
        leave_out: int = 0,
    ) -> DataFrame:
        """Apply ``process_block`` to each block's rows, tokens and predictions; stage the results.

        Contexts are looked up in ``common_logits`` first, falling back to these counts.
        """
        broadcast_logits = blocks.rows.sparkSession.sparkContext.broadcast(
            common_logits
        )
        frequent_words = self.frequent

        def lookup_logits(requests: pa.Table, shard_counts: pa.Table) -> pa.Table:
            return _lookup_shard_logits(requests, shard_counts, leave_out)

        def predict(block: pa.Table, responses: pa.Table) -> pa.Table:
            rows, tokens = _deserialize_block(block["rows"][0])
            shard_order = responses["shard"].to_numpy().argsort()
            shard_logits = (
                _decompress_lists(responses["logits"][i : i + 1], "<u4")
                for i in shard_order
            )
            return process_block(
                rows,
                tokens,
                Predictions(
                    tokens, broadcast_logits.value, shard_logits, frequent_words
                ),
            )

        results = []
        counts_by_shard = _repartition_by_key(self.table, "shard").groupBy("shard")
        for wave in blocks.waves():
            requests = _repartition_by_key(
                _shard_phrases(wave, self.n_shards, frequent_words, broadcast_logits),
                "shard",
            )
            cogrouped = requests.groupBy("shard").cogroup(counts_by_shard)
            responses = cogrouped.applyInArrow(
                lookup_logits, "shard BIGINT, block BIGINT, logits BINARY"
            )
            texts, responses = (
                _repartition_by_key(df, "block").groupBy("block")
                for df in (wave, responses)
            )
            result = texts.cogroup(responses).applyInArrow(predict, schema)
            results.append(stage_and_clean_shuffles(result, "wave"))
        broadcast_logits.unpersist()
        return reduce(DataFrame.union, results)


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` with an explicit partition count.

    The work per compressed byte is high, so the shuffle must not be coalesced into a few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), key)


def _serialize_block(rows: pa.RecordBatch) -> bytes:
    """Serialize rows with ``tokens`` in place of ``text``, so later passes skip tokenization."""
    tokens = tokens_of(rows["text"])
    sink = pa.BufferOutputStream()
    words = pa.DictionaryArray.from_arrays(tokens.codes, tokens.distinct)
    token_lists = to_list_array(words, sizes_to_offsets(tokens.counts))
    rows = rows.drop_columns("text").append_column("tokens", token_lists)
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_block(block: pa.BinaryScalar) -> tuple[pa.Table, Words]:
    release_unused_memory()
    options = pa.ipc.IpcReadOptions(use_threads=False)
    rows = pa.ipc.open_stream(block.as_py(), options=options).read_all()
    (token_lists,) = rows["tokens"].chunks
    words = token_lists.values
    counts = token_lists.value_lengths().to_numpy().astype(np.int64)
    return rows, Words(words.dictionary, words.indices.to_numpy(), counts)


def _shard_phrases(
    blocks: DataFrame,
    n_shards: int,
    frequent_words: pa.Array,
    common_logits: Broadcast[np.ndarray] | None = None,
) -> DataFrame:
    """Split each block's phrase counts by shard.

    If ``common_logits`` is given, emit only the phrases it does not cover, as lookup requests with
    zero counts.
    """

    def shard_block(block: pa.BinaryScalar) -> dict[str, np.ndarray | pa.Array]:
        phrases = PhraseIndex(_deserialize_block(block)[1], frequent_words).phrases
        indices, hashes = find_missing_contexts(
            phrases, common_logits.value if common_logits else np.empty(0, ENTRY_DTYPE)
        )
        if common_logits:
            phrases.counts[:] = 0
        return _serialize_phrases(
            phrases.take(indices), "shard", (hashes * n_shards >> 32).astype(np.int64)
        )

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block in zip(batch["block"], batch["rows"]):
                columns = shard_block(block)
                yield pa.record_batch(
                    {"block": pa.repeat(block_id, len(columns["shard"])), **columns}
                )

    return blocks["block", "rows"].mapInArrow(
        shard_batches, f"block BIGINT, shard BIGINT, {_PHRASE_SCHEMA}"
    )


def _lookup_shard_logits(
    requests: pa.Table, shard_counts: pa.Table, leave_out: int
) -> pa.Table:
    """Return per-digit logits for the phrases that each block requests from a shard."""
    request_keys = requests.select(["shard", "block"])
    if not len(requests):
        return request_keys.append_column("logits", pa.array([], pa.binary()))
    release_unused_memory()
    phrases = _deserialize_phrases(requests)
    logits = phrases.logits(_deserialize_phrases(shard_counts), leave_out)
    block_offsets = sizes_to_offsets(phrases.sizes())[
        sizes_to_offsets(requests["n_phrases"].to_numpy())
    ]
    return request_keys.append_column("logits", _compress_lists(logits, block_offsets))


def _serialize_phrases(
    phrases: PhraseCounts, name: str, keys: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Build key column ``name`` and the ``_PHRASE_SCHEMA`` columns, one row per run of equal keys."""
    offsets = np.append(run_starts(keys), len(keys))
    digits, tail_offsets = binary_buffers(phrases.tails)
    flagged_digits = digits.copy()
    flagged_digits[tail_offsets[1:] - 1] |= _LAST_DIGIT
    return {
        name: keys[offsets[:-1]],
        "n_phrases": np.diff(offsets),
        "contexts": _compress_lists(phrases.contexts, offsets),
        "tails": _compress_lists(flagged_digits, tail_offsets[offsets]),
        "counts": _compress_lists(phrases.counts.astype("<i8"), offsets),
    }


def _deserialize_phrases(rows: pa.Table) -> PhraseCounts:
    flagged_digits = _decompress_lists(rows["tails"], "u1")
    offsets = np.append(0, np.flatnonzero(flagged_digits >= _LAST_DIGIT) + 1)
    tails = to_binary_array(flagged_digits & _LAST_DIGIT - 1, offsets)
    return PhraseCounts(
        _decompress_lists(rows["contexts"], "<u8"),
        tails,
        _decompress_lists(rows["counts"], "<i8"),
    )


def _compress_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each list's buffer and prefix it with its uncompressed size as four bytes."""
    codec = pa.Codec("zstd", 3)
    chunks = (values[start:end] for start, end in pairwise(offsets))
    compressed = [
        chunk.nbytes.to_bytes(4) + codec.compress(chunk, asbytes=True)
        for chunk in chunks
    ]
    return pa.array(compressed, pa.binary())


def _decompress_lists(compressed: pa.ChunkedArray, kind: str) -> np.ndarray:
    """Decompress the lists and concatenate them into one array of dtype ``kind``."""
    codec = pa.Codec("zstd")
    chunks = [
        codec.decompress(blob[4:], int.from_bytes(blob[:4]))
        for blob in compressed.to_pylist()
    ]
    return np.frombuffer(b"".join(chunks), kind)
