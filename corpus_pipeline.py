"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the ``documents`` schema. This module belongs to :mod:`larder.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, struct

from larder.functions.sql_text import quote_identifier
from larder.llm.bpe import encode_texts
from larder.llm.near_dedup import drop_near_duplicates
from larder.llm.packing import split_into_pieces, pack_pieces
from larder.llm.quality_classifier import classify_quality, fit_quality_classifier
from larder.llm.quality_rules import apply_quality_rules
from larder.llm.substring_dedup import remove_repeated_passages
from larder.llm.vocabulary import Vocabulary
from larder.sources.tables import read_table
from larder.workspace import stage_as_parquet


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return _unnest_metadata(
        apply_quality_rules(_nest_metadata(docs)).filter("kept"), like=docs
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier. With no labels, all are dropped.

    Trains on the labelled subset of the raw table, since the rules leave few negative examples.
    """
    raw_df = read_table(spark, sf_dir, "documents")
    labels_df = read_table(spark, sf_dir, "labels")
    classified_df = classify_quality(
        _nest_metadata(docs), fit_quality_classifier(raw_df, labels_df)
    )
    return _unnest_metadata(classified_df.filter("predicted = 1"), like=docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages found in an earlier document, dropping documents this empties."""
    deduped_df = remove_repeated_passages(_nest_metadata(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = expr("if(n_removed = 0, facts.n_chars, length(text))")
    metadata = col("facts").withField("n_chars", n_chars)
    return _unnest_metadata(deduped_df.withColumn("facts", metadata), like=docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids, their checksum, and its position in a 2,048-token sequence."""
    pieces_df = split_into_pieces(encode_texts(docs, Vocabulary.load()))
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("token_ids")))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", remove_duplicate_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so operator outputs cannot overwrite them."""
    metadata = struct(*map(quote_identifier, docs.drop("text").columns))
    return docs.select("doc_id", "text", metadata.alias("facts"))


def _unnest_metadata(df: DataFrame, like: DataFrame) -> DataFrame:
    return df.select("text", "facts.*").select(*map(quote_identifier, like.columns))
