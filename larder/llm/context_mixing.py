"""Score texts by their code length in bits under a context-mixing language model.

Fitting counts the corpus, then scans it again to train the mixer. Scoring broadcasts the common
contexts and joins against the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, xxhash64

from larder.llm.arrays import sizes_to_offsets, run_starts
from larder.llm.bit_predictors import (
    ENTRY_DTYPE,
    PREDICTORS,
    Predictions,
    build_logit_table,
)
from larder.llm.context_counts import BlockTable, ContextCounts
from larder.llm.mixer import Mixer
from larder.llm.text import Words, select_id_and_text, iter_blocks
from larder.llm.unigrams import PARTIAL_SCORE_SCHEMA, WordCounts, tokens_of
from larder.workspace import stage_and_clean_shuffles

_COUNT_BLOCK_BYTES = 2**24
_TEXTS_ABREAST, _DIGITS_ABREAST = 32, 2**21
# Weights are summed as integer multiples of this unit, so the sum is order-independent.
_WEIGHT_UNIT = 2**-16
# Skew threshold: the phrases following a word with this count could fill a tenth of a shard.
_FREQUENT_COUNT = 2**17


@dataclass(frozen=True)
class ContextMixingModel:
    """Frozen predictor logits, the initial mixer used for each text, and the unigram baseline.

    ``logits`` covers the common contexts, and ``rare`` holds the counts for all others.
    """

    logits: np.ndarray
    rare: ContextCounts
    mixer: Mixer
    baseline: WordCounts

    @property
    def rare_logits(self) -> DataFrame:
        """The count table used to compute logits for contexts missing from ``logits``."""
        return self.rare.table


def fit_context_mixing(
    documents: DataFrame,
    slot_bits: int = 17,
    warm_up_passages: int = 128,
    max_common_words: int = 250_000,
) -> ContextMixingModel:
    """Fit a model on ``text`` by counting tokens, and bits under each predictor's context.

    Counts cover all rows, are independent of partitioning, and are kept separately per context.
    Only the most common are broadcast: ``2**slot_bits`` entries times the number of predictors, and
    ``max_common_words`` words. The rest stay in tables, so neither limit affects scores.

    The mixer learns online within each text that it scores. Its initial weights are the
    length-weighted average of its final weights on each full training text. That training is
    warm-started on ``warm_up_passages`` distinct passages of up to 2,048 characters, sampled by
    hash from all texts.

    A null text is treated as empty, and duplicate rows are counted each time. With empty input,
    every bit starts at probability 0.5.
    """
    texts = documents.select(col("text").cast("string"))
    word_counts = texts.mapInArrow(_count_words, "word STRING, n BIGINT")
    baseline = WordCounts.of(word_counts, max_common_words)

    frequent_words = baseline.common.words.filter(
        baseline.common.counts >= _FREQUENT_COUNT
    )
    passages = _sample_passages(texts, warm_up_passages)
    with BlockTable.of(texts) as blocks:
        counts = ContextCounts.of(blocks, frequent_words)
        common_counts, rare_counts = counts.split(len(PREDICTORS) << slot_bits)
        keys, totals, _ = common_counts.tally()
        leave_one_out_logits = build_logit_table(keys, totals, leave_out=1)
        mixer = _train_mixer(
            _warm_up_mixer(passages, counts), blocks, leave_one_out_logits, rare_counts
        )
    return ContextMixingModel(
        build_logit_table(keys, totals), rare_counts, mixer, baseline
    )


def score_by_context_mixing(
    documents: DataFrame, model: ContextMixingModel
) -> DataFrame:
    """Score the full ``text`` of each row. The output columns are ``doc_id`` and:

    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``;
    - ``base_score``, the unigram log10 probability with additive smoothing of 0.1;
    - ``score``, the context-mixing log10 probability, also expressed as ``bits_per_byte``.

    A score depends only on the model and the text. For a null or empty text, only the end-of-text
    marker is scored. Rows are scored independently, so duplicates are preserved and ids may be
    null. Other columns are ignored.
    """
    mixer = model.mixer
    common_words = model.baseline.common

    def score_block(
        block: pa.Table, tokens: Words, predictions: Predictions
    ) -> pa.Table:
        bits = _compute_code_lengths(predictions, mixer)
        token_sizes = (pc.binary_length(tokens.distinct).to_numpy() + 1)[tokens.codes]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "score": -math.log10(2) * bits,
                "bits_per_byte": bits
                / np.add.reduceat(token_sizes, sizes_to_offsets(tokens.counts)[:-1]),
                **common_words.score(tokens),
            }
        )

    schema = (
        f"doc_id BIGINT, score DOUBLE, bits_per_byte DOUBLE, {PARTIAL_SCORE_SCHEMA}"
    )
    with BlockTable.of(select_id_and_text(documents)) as blocks:
        scores = model.rare.read(blocks, model.logits, score_block, schema)
    return model.baseline.finish(scores).select(
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def code_lengths(tokens: Words, logits: np.ndarray, mixer: Mixer) -> np.ndarray:
    """Return each text's code length in bits, using a logit table that holds all slots."""
    return _compute_code_lengths(Predictions(tokens, logits), mixer)


def _compute_code_lengths(predictions: Predictions, mixer: Mixer) -> np.ndarray:
    bits = np.empty(len(predictions.sizes))
    for text_indices in _batch_by_length(predictions.sizes):
        bits[text_indices], _ = mixer.read(*predictions.of(text_indices))
    return bits


def _batch_by_length(sizes: np.ndarray) -> list[np.ndarray]:
    """Group text indices into batches with similar digit counts."""
    order = np.argsort(sizes)
    size_buckets = sizes_to_offsets(sizes[order])[1:] // _DIGITS_ABREAST
    return np.split(
        order, run_starts(np.arange(len(order)) // _TEXTS_ABREAST, size_buckets)[1:]
    )


def _warm_up_mixer(passages: pa.Array, counts: ContextCounts) -> Mixer:
    """Train a mixer on the concatenated passages, starting from equal weights."""

    def train_block(_: pa.Table, tokens: Words, predictions: Predictions) -> pa.Table:
        logits, gates, sizes = predictions.of(np.arange(len(tokens.counts)))
        _, weights = initial_mixer.read(logits, gates, sizes.sum(keepdims=True))
        return pa.table({"weights": [weights.ravel()]})

    initial_mixer = Mixer.even()
    if not len(passages):
        return initial_mixer
    block = BlockTable.single(
        counts.table.sparkSession, pa.record_batch({"text": passages})
    )
    trained = counts.read(
        block,
        np.empty(0, ENTRY_DTYPE),
        train_block,
        "weights ARRAY<FLOAT>",
        leave_out=1,
    )
    return Mixer(
        np.float32(trained.first().weights).reshape(initial_mixer.weights.shape)
    )


def _train_mixer(
    mixer: Mixer,
    blocks: BlockTable,
    leave_one_out_logits: np.ndarray,
    rare_counts: ContextCounts,
) -> Mixer:
    """Train the mixer on each text and average the final weights, weighted by digit count."""

    def train_block(_: pa.Table, tokens: Words, predictions: Predictions) -> pa.Table:
        sums, n_digits = np.zeros((2, mixer.weights.size), np.int64)
        for text_indices in _batch_by_length(predictions.sizes):
            inputs, gates, sizes = predictions.of(text_indices)
            _, weights = mixer.read(inputs, gates, sizes)
            sums += sizes @ np.rint(weights / _WEIGHT_UNIT).astype(np.int64).reshape(
                len(text_indices), -1
            )
            n_digits += sizes.sum()
        return pa.table(
            {"place": np.arange(len(sums)), "total": sums, "n_digits": n_digits}
        )

    schema = "place BIGINT, total BIGINT, n_digits BIGINT"
    partial_sums = rare_counts.read(
        blocks, leave_one_out_logits, train_block, schema, leave_out=1
    )
    mean = F.sum(col("total").cast("decimal(38, 0)")) / F.sum("n_digits")
    if not (
        means := sorted(
            partial_sums.groupBy("place").agg(mean.cast("double")).collect()
        )
    ):
        return mixer
    return Mixer(_WEIGHT_UNIT * np.float32(means)[:, 1].reshape(mixer.weights.shape))


def _sample_passages(texts: DataFrame, count: int, length: int = 2048) -> pa.Array:
    """Sample up to ``count`` distinct passages, at most one per text, at hash-derived offsets."""
    start = f"int(pmod(xxhash64(text), greatest(length(text) - {length - 1}, 1))) + 1"
    passages = texts.selectExpr(
        f"substring(text, {start}, {length}) AS passage"
    ).distinct()
    sampled = (
        passages.withColumn("draw", xxhash64("passage")).orderBy("draw").limit(count)
    )
    # Aggregate to a list so that an executor merges the sample. Collecting rows would send every
    # task's top rows to the driver.
    aggregated = sampled.agg(collect_list(struct("draw", "passage")).alias("passages"))
    (sample_rows,) = stage_and_clean_shuffles(aggregated, "passages").first()
    return pa.array([passage for _, passage in sorted(sample_rows)], pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, _COUNT_BLOCK_BYTES):
        tokens = tokens_of(block["text"])
        yield pa.record_batch({"word": tokens.distinct, "n": np.bincount(tokens.codes)})
