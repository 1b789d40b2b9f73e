"""Substring deduplication: remove passages that already occur in an earlier document.

Every full window starts as a candidate and is represented by a short substring, its *probe*. The
initial probe is the seed-length n-gram with the minimum hash, so identical windows have identical
probes and adjacent windows usually share one (winnowing; Schleimer, Wilkerson and Aiken, 2003).
Each level keeps only the probes found in more than one document and doubles their length, until no
candidates remain or the probe spans the whole window. This pruning has no false negatives, and text
without duplicates shuffles only about one row per twenty words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list

from larder.functions.sql_text import quote_identifier
from larder.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    binary_buffers,
    combine_hashes,
    parent_indices,
    ranges,
    run_starts,
)
from larder.llm.text import Words, block_slices, iter_blocks, extend_window_hashes

# A run of consecutive windows is one BIGINT: first start in the high 32 bits, last in the low 32.
_PROBE_SCHEMA = """doc_id BIGINT, probe BIGINT, parent INT, is_settled BOOLEAN, run BIGINT,
    more_runs ARRAY<BIGINT>"""
_RESULT_SCHEMA = """text STRING, n_words BIGINT, n_removed BIGINT,
    removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"""
_RESULT_COLUMNS = ("text", "n_words", "n_removed", "removed_spans")


def remove_repeated_passages(
    documents: DataFrame, window_size: int = 50, seed_size: int = 13
) -> DataFrame:
    """Remove from ``text`` every window that also occurs in a document with a smaller ``doc_id``.

    A window is ``window_size`` consecutive words of the original input, without normalization.
    Windows are compared by 96-bit hashes. Each word is removed with its trailing whitespace; all
    other text is preserved. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``
    (zero-based word positions, end exclusive). ``seed_size`` (in words) affects only performance.

    Every row is returned. Null, empty and short texts are unchanged. Rows with a null id are also
    unchanged and never cause removals from other rows. Repetition within a document is preserved,
    and duplicate rows get identical results; rows that share an id must have the same text. Other
    columns are passed through unless their names clash with the added columns.
    """
    if not 1 <= seed_size <= window_size:
        raise ValueError("The seed must have from one word to as many as the window")
    probe_lengths = [seed_size]
    while probe_lengths[-1] < window_size:
        probe_lengths.append(min(2 * probe_lengths[-1], window_size))

    passthrough_cols = documents.drop("doc_id", *_RESULT_COLUMNS).columns
    aliases = [f"other{index}" for index in range(len(passthrough_cols))]
    input_df = documents.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        *map(quote_identifier, passthrough_cols),
    ).toDF("doc_id", "text", *aliases)
    # Every level joins the same rows and columns, so Spark shuffles the texts only once.
    partitioned_df = input_df.filter("doc_id IS NOT NULL").repartition("doc_id")
    candidate_docs = input_df.filter("doc_id IS NOT NULL").drop(*aliases)
    for level in range(1, len(probe_lengths) + 1):
        probes = candidate_docs.mapInArrow(
            partial(_generate_probes, probe_lengths[:level], window_size), _PROBE_SCHEMA
        )
        candidate_windows = _find_candidate_windows(
            probes, spare_first=level == len(probe_lengths)
        )
        candidate_docs = partitioned_df.join(candidate_windows, "doc_id")

    @arrow_udf(_RESULT_SCHEMA)
    def remove_windows_udf(texts: pa.Array, windows: pa.Array) -> pa.Array:
        blocks = block_slices(texts)
        return pa.concat_arrays(
            [
                _remove_windows(texts[block], windows[block], window_size)
                for block in blocks
            ]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter.
    result_df = (
        input_df.filter("doc_id IS NULL")
        .unionByName(
            partitioned_df.join(candidate_windows, "doc_id", "left"),
            allowMissingColumns=True,
        )
        .withColumn(
            "outcome", remove_windows_udf.asNondeterministic()("text", "windows")
        )
        .select("doc_id", *aliases, "outcome.*")
        .toDF("doc_id", *passthrough_cols, *_RESULT_COLUMNS)
    )
    return result_df.select(
        *map(quote_identifier, documents.drop(*_RESULT_COLUMNS[1:]).columns),
        *_RESULT_COLUMNS[1:],
    )


def _find_candidate_windows(probes: DataFrame, spare_first: bool) -> DataFrame:
    """Collect, per document, the runs of windows whose probe also occurs in another document.

    If ``spare_first`` is true, the other document must have a smaller ``doc_id``.
    """
    window_spec = Window.partitionBy("probe", "parent")
    is_duplicate = col("is_settled") | (
        F.min("doc_id").over(window_spec) < col("doc_id")
    )
    if not spare_first:
        is_duplicate |= F.max("doc_id").over(window_spec) > col("doc_id")
    return (
        probes.withColumn("is_repeated", is_duplicate)
        .filter("is_repeated")
        .selectExpr(
            "doc_id", "explode(nvl(array_append(more_runs, run), array(run))) AS run"
        )
        .groupBy("doc_id")
        .agg(collect_list("run").alias("windows"))
    )


def _generate_probes(
    probe_lengths: Sequence[int], window_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and probe of length ``probe_lengths[-1]``, with its windows."""
    for block in iter_blocks(batches):
        words = Words.of(block["text"])
        n_windows = np.maximum(words.counts - window_size + 1, 0)
        if len(probe_lengths) == 1:
            row_idx = parent_indices(n_windows)
            start = ranges(0, n_windows)
        else:
            row_idx, start = _window_starts(block["windows"], n_windows)
        positions = sizes_to_offsets(words.counts)[row_idx] + start
        probe, parent = _probe_hashes(
            words.hashes(), positions, probe_lengths, window_size
        )
        run_offsets = run_starts(row_idx, probe, start - np.arange(len(start)))
        doc_id = block["doc_id"].to_numpy()[row_idx[run_offsets]]
        probe, is_known_duplicate = _resolve_block_duplicates(
            probe[run_offsets], doc_id, probe_lengths[-1] == window_size
        )
        packed_runs = start[run_offsets] << 32 | start[np.roll(run_offsets, -1) - 1]
        first_idx, more_runs = _group_runs_by_key(probe, packed_runs)
        yield pa.record_batch(
            {
                "doc_id": doc_id[first_idx],
                "probe": probe[first_idx].view(np.int64),
                "parent": parent[run_offsets[first_idx]].astype(np.int32),
                "is_settled": is_known_duplicate[first_idx],
                "run": packed_runs[first_idx],
                "more_runs": more_runs,
            }
        )


def _probe_hashes(
    word_hashes: np.ndarray,
    positions: np.ndarray,
    probe_lengths: Sequence[int],
    window_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each window's probe and of the parent n-gram it was extended from."""
    hashes = extend_window_hashes(word_hashes, 1, probe_lengths[0])
    offset = (
        _sliding_argmin(hashes, window_size - probe_lengths[0] + 1)[positions]
        - positions
    )
    parent = word_hashes[positions + offset]
    for length, next_length in zip(probe_lengths, probe_lengths[1:]):
        parent = hashes[positions + offset]
        hashes = extend_window_hashes(hashes, length, next_length)
        # Extend the probe to the right if it still fits in the window, otherwise to the left.
        left_offset = np.maximum(offset + length - next_length, 0)
        offset = np.where(offset + next_length <= window_size, offset, left_offset)
    return hashes[positions + offset], parent


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``window_size`` hashes."""
    minima = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint32)


def _resolve_block_duplicates(
    probe: np.ndarray, doc_id: np.ndarray, spare_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return shuffle keys and a mask of the probes duplicated across documents in this block.

    Only the smallest ``doc_id`` per probe needs to be compared with other blocks. The remaining
    keys are salted with their ``doc_id``, so a passage shared by most documents causes no skew.
    """
    unique_probes, inverse = np.unique(probe, return_inverse=True)
    min_doc_id = np.full(len(unique_probes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, inverse, doc_id)
    is_later_doc = doc_id > min_doc_id[inverse]
    salted_keys = np.where(
        is_later_doc, combine_hashes(probe, doc_id.view(np.uint64)), probe
    )
    return salted_keys, (
        is_later_doc if spare_first else np.bincount(inverse, is_later_doc)[inverse] > 0
    )


def _group_runs_by_key(
    keys: np.ndarray, runs: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each key's first index and the runs of its other occurrences (null if none)."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    first_idx = run_starts(np.maximum.accumulate(codes))
    duplicate_idx = np.delete(np.arange(len(keys)), first_idx)
    sizes = np.bincount(codes[duplicate_idx], minlength=len(first_idx))
    grouped_runs = to_list_array(
        runs[duplicate_idx[np.argsort(codes[duplicate_idx])]], sizes_to_offsets(sizes)
    )
    return first_idx, pc.if_else(sizes > 0, grouped_runs, None)


def _window_starts(
    windows: pa.ListArray, n_windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack each row's runs into the row index and starting word position of every window."""
    row_idx = parent_indices(windows.value_lengths().fill_null(0).to_numpy())
    first_start, last_start = np.divmod(windows.flatten().to_numpy(), 2**32)
    run_lengths = np.maximum(
        np.minimum(last_start + 1, n_windows[row_idx]) - first_start, 0
    )
    return np.repeat(row_idx, run_lengths), ranges(first_start, run_lengths)


def _remove_windows(
    texts: pa.Array, windows: pa.ListArray, window_size: int
) -> pa.StructArray:
    data, text_offsets = binary_buffers(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_boundary = np.append(True, is_space)
    follows_boundary[text_offsets] = True
    word_starts = np.append(
        np.flatnonzero(follows_boundary[:-1] & ~is_space), len(data)
    )
    word_offsets = np.searchsorted(word_starts, text_offsets)
    n_words = np.diff(word_offsets)

    row_idx, start = _window_starts(windows, n_words - window_size + 1)
    row_idx, start = np.divmod(np.sort(row_idx << 32 | start), 2**32)
    span_starts = run_starts(
        row_idx, np.cumsum(np.diff(start, prepend=0) > window_size)
    )
    row_idx = row_idx[span_starts]
    end = start[np.roll(span_starts, -1) - 1] + window_size
    start = start[span_starts]

    byte_starts = word_starts[word_offsets[row_idx] + start]
    byte_lengths = (
        np.minimum(word_starts[word_offsets[row_idx] + end], text_offsets[row_idx + 1])
        - byte_starts
    )
    span_offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
    remaining_bytes = np.delete(data, ranges(byte_starts, byte_lengths))
    deduped_texts = to_binary_array(
        remaining_bytes, text_offsets - sizes_to_offsets(byte_lengths)[span_offsets]
    ).view(pa.string())
    fields = [
        pc.if_else(texts.is_valid(), deduped_texts, None),
        n_words,
        np.diff(sizes_to_offsets(end - start)[span_offsets]),
        to_list_array(
            pa.StructArray.from_arrays([start, end], ["start", "end"]), span_offsets
        ),
    ]
    return pa.StructArray.from_arrays(fields, _RESULT_COLUMNS)
