"""Tokenization and a unigram baseline for language model scores.

A text's tokens are its ASCII-lowercased words, followed by an empty end-of-text token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from larder.llm.arrays import to_list_array, sizes_to_offsets
from larder.llm.budget import min_count_for_budget, floor_power_of_two
from larder.llm.text import Words, block_slices
from larder.workspace import stage_as_parquet, stage_and_clean_shuffles

SMOOTHING = 0.1
PARTIAL_SCORE_SCHEMA = (
    "n_tokens BIGINT, n_common BIGINT, common_score DOUBLE, rare_words ARRAY<STRING>"
)


def tokens_of(texts: pa.Array) -> Words:
    """Tokenize one or more texts, in blocks that fit in the CPU cache."""
    blocks = [
        Words.of(pc.ascii_lower(texts[block_slice]))
        for block_slice in block_slices(texts)
    ]
    merged = pa.concat_arrays(
        [pa.array([""]), *[b.distinct for b in blocks]]
    ).dictionary_encode()
    code_maps = np.split(
        merged.indices.to_numpy()[1:], np.cumsum([len(b.distinct) for b in blocks])
    )
    codes = [
        np.insert(code_map.take(b.codes), b.counts.cumsum(), 0)
        for b, code_map in zip(blocks, code_maps)
    ]
    counts = np.concatenate([b.counts + 1 for b in blocks])
    return Words(merged.dictionary, np.concatenate(codes), counts)


@dataclass(frozen=True)
class CommonWords:
    """A size-bounded lookup of the most frequent words and their counts, sent to every task."""

    words: pa.Array
    counts: np.ndarray

    def score(self, tokens: Words) -> dict[str, np.ndarray | pa.Array]:
        """Score the common words and collect the rest, as ``PARTIAL_SCORE_SCHEMA`` columns."""
        vocab_idx = pc.index_in(tokens.distinct, self.words).fill_null(-1).to_numpy()
        log_counts = np.append(np.log10(self.counts + SMOOTHING), 0)[vocab_idx]
        offsets = sizes_to_offsets(tokens.counts)
        rare_idx = np.flatnonzero((vocab_idx < 0)[tokens.codes])
        rare_offsets = np.searchsorted(rare_idx, offsets)
        return {
            "n_tokens": tokens.counts,
            "n_common": tokens.counts - np.diff(rare_offsets),
            "common_score": np.add.reduceat(log_counts[tokens.codes], offsets[:-1]),
            "rare_words": to_list_array(
                tokens.distinct.take(tokens.codes[rare_idx]), rare_offsets
            ),
        }


@dataclass(frozen=True)
class WordCounts:
    """Exact token counts. Only rare tokens stay in a DataFrame, so joining it has no hot keys."""

    common: CommonWords
    rare: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, partial_counts: DataFrame, max_common_words: int) -> WordCounts:
        """Aggregate partial counts (``word``, ``n``) and split them into common and rare words."""
        totals = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        counts = stage_and_clean_shuffles(totals, "word-counts")
        histogram = (
            counts.groupBy(floor_power_of_two("n"))
            .agg(count("*"), F.sum("n"))
            .collect()
        )
        min_count = min_count_for_budget(
            (row[:2] for row in histogram), max_common_words
        )
        common = counts.filter(col("n") >= min_count).toArrow()
        return cls(
            CommonWords(common["word"].combine_chunks(), common["n"].to_numpy()),
            counts.filter(col("n") < min_count),
            n_tokens=sum(token_count for _, _, token_count in histogram),
            n_distinct=sum(distinct_count for _, distinct_count, _ in histogram),
        )

    def finish(self, partial_scores: DataFrame) -> DataFrame:
        """Join the rare word counts and add ``n_known``, ``train_tokens`` and ``base_score``."""
        staged_df = stage_as_parquet(
            partial_scores.withColumn("row", monotonically_increasing_id()), "scores"
        )
        rare_scores = (
            staged_df.select("row", explode("rare_words").alias("word"))
            .join(self.rare, "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(col("n") + SMOOTHING)).alias("rare_score"),
            )
        )
        smoothed_total = self.n_tokens + SMOOTHING * (self.n_distinct + 1)
        n_known = col("n_common") + col("n_rare")
        base_score = (
            col("common_score")
            + col("rare_score")
            + (col("n_tokens") - n_known) * log10(lit(SMOOTHING))
            - col("n_tokens") * log10(lit(smoothed_total))
        )
        train_tokens = lit(self.n_tokens).cast("long")
        score_cols = {
            "n_known": n_known,
            "train_tokens": train_tokens,
            "base_score": base_score,
        }
        joined_df = staged_df.join(rare_scores, "row", "left").fillna(
            0, ["n_rare", "rare_score"]
        )
        return joined_df.withColumns(score_cols)
