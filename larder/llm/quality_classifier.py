"""A quality classifier that learns passage attention weights from document-level labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from larder.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    binary_buffers,
    release_unused_memory,
)
from larder.llm.attention import AttentionNetwork
from larder.llm.passages import (
    N_FEATURES,
    PASSAGE_WORDS,
    PassageBags,
    extract_passage_features,
)
from larder.llm.text import block_slices, select_id_and_text, iter_blocks
from larder.workspace import checkpoint_rows, create_small_dataframe

DEFAULT_SCORE_THRESHOLD = 0.7

_FEATURE_SCHEMA = (
    "draw BIGINT, quality FLOAT, size BIGINT, features BINARY, words BINARY"
)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_passages: int = 50_000,
    seed: int = 0,
) -> AttentionNetwork:
    """Train a classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    The training sample is limited to ``max_documents`` full documents and ``max_passages`` total
    passages, selected in order of hashed document id. Only their passage vectors are collected to
    the driver, at about 800 bytes each.

    Null ids and labels other than 0 and 1 are ignored. Rows are deduplicated, and conflicting
    labels resolve to 0. With no labelled documents, the network scores every text 0.5.
    """
    texts = select_id_and_text(documents)
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), col("quality").cast("float"))
        .filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "quality")
        .agg(F.min("text").alias("text"))
        .mapInArrow(_extract_features, _FEATURE_SCHEMA)
    )
    network = AttentionNetwork.fit(
        *_collect_training_sample(checkpoint_rows(sample), max_passages), seed
    )
    release_unused_memory()
    return network


def classify_quality(
    documents: DataFrame,
    network: AttentionNetwork,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Add ``score``, ``predicted`` and ``attention`` to every row, without a shuffle.

    ``score`` is the probability of label 1, based only on the passages of the full ``text``.
    ``predicted`` is 1 if the score is at least ``threshold``. ``attention`` holds passage weights.

    A null or empty text is scored as one empty passage. Rows are scored independently, so
    duplicates are preserved and ids may be null. Existing columns with the output names are
    overwritten.
    """

    @arrow_udf("score DOUBLE, attention ARRAY<FLOAT>")
    def predict_quality(texts: pa.Array) -> pa.Array:
        predictions = []
        for block in block_slices(texts):
            bags = extract_passage_features(texts[block])
            scores, attention = network.predict(bags)
            fields = [
                scores.astype(np.float64),
                to_list_array(attention, sizes_to_offsets(bags.sizes)),
            ]
            predictions.append(
                pa.StructArray.from_arrays(fields, ["score", "attention"])
            )
        return pa.concat_arrays(predictions)

    prediction = predict_quality(col("text").cast("string"))
    return documents.withColumns(
        {
            "score": prediction["score"],
            "predicted": (prediction["score"] >= threshold).cast("int"),
            "attention": prediction["attention"],
        }
    )


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        bags = extract_passage_features(block["text"])
        offsets = sizes_to_offsets(bags.sizes)
        yield pa.record_batch(
            {
                "draw": block["draw"],
                "quality": block["quality"],
                "size": bags.sizes,
                "features": to_binary_array(
                    bags.features.astype(np.float16), offsets * N_FEATURES
                ),
                "words": to_binary_array(bags.words, offsets * PASSAGE_WORDS),
            }
        )


def _collect_training_sample(
    sample: DataFrame, passage_budget: int
) -> tuple[PassageBags, np.ndarray]:
    """Collect the bags and labels of documents that fit in ``passage_budget``, in ``draw`` order."""
    selected_keys = []
    for sample_key, size in sorted(sample.select("draw", "size").collect()):
        if size <= passage_budget:
            selected_keys.append([sample_key])
            passage_budget -= size
    keys_df = create_small_dataframe(sample.sparkSession, selected_keys, "draw BIGINT")
    table = (
        sample.join(broadcast(keys_df), "draw", "left_semi").toArrow().sort_by("draw")
    )
    features, words = (
        binary_buffers(table[name].combine_chunks())[0]
        for name in ("features", "words")
    )
    bags = PassageBags(
        features.view(np.float16).reshape(-1, N_FEATURES),
        words.view(np.uint16).reshape(-1, PASSAGE_WORDS),
        table["size"].to_numpy(),
    )
    return bags, table["quality"].to_numpy()
