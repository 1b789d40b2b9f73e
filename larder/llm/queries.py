"""Queries that apply each operator to a full table with production parameters.

As in :mod:`larder.plans`, each function takes ``(spark, data_dir)``. Models are trained on all but
one fold of the documents, leaving the rows flagged ``held_out`` for evaluation. Large output values
are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, regexp_extract_all, sha2

from larder.llm.bpe import encode_and_decode, encode_texts
from larder.llm.chat_threads import format_chat_threads
from larder.llm.context_mixing import fit_context_mixing, score_by_context_mixing
from larder.llm.language_id import fit_language_models, identify_languages
from larder.llm.near_dedup import find_near_duplicates
from larder.llm.packing import split_into_pieces, pack_pieces
from larder.llm.quality_classifier import classify_quality, fit_quality_classifier
from larder.llm.quality_rules import apply_quality_rules
from larder.llm.substring_dedup import remove_repeated_passages
from larder.llm.text import WORD_PATTERN, select_id_and_text
from larder.llm.vector_search import nearest_neighbours
from larder.llm.vocabulary import Vocabulary
from larder.sources.tables import read_table


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the context-mixing and unigram models.

    Both models are trained on nine of ten folds.
    """
    texts = _read_texts(spark, data_dir)
    held_out = _in_fold(0, of=10)
    scores = score_by_context_mixing(texts, fit_context_mixing(texts.filter(~held_out)))
    return scores.select("doc_id", held_out, *scores.columns[1:])


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol, line and repetition counts, and whether it passes."""
    return apply_quality_rules(_read_texts(spark, data_dir)).drop("text")


def predict_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on three of four folds."""
    texts = _read_texts(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_quality_classifier(
        texts, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classify_quality(texts, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labelled texts of two of three folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    models = fit_language_models(documents.filter(~held_out))
    return identify_languages(documents, models).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_and_decode(_read_texts(spark, data_dir), Vocabulary.load()).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    chunks = split_into_pieces(
        encode_texts(_read_texts(spark, data_dir), Vocabulary.load())
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of removed duplicate words and a digest of those remaining."""
    remaining_text = concat_ws(" ", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours, by inner product, of every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by 80% similarity of their word pairs."""
    return find_near_duplicates(_read_texts(spark, data_dir), shingle_words=2)


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation's reply threads in chat format, with quoted text removed."""
    return format_chat_threads(read_table(spark, data_dir, "conversations"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_id_and_text(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")
