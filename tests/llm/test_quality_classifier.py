"""Tests for the attention classifier: gradients, attention weights and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from larder.llm.attention import AttentionNetwork
from larder.llm.passages import PassageBags, extract_passage_features
from larder.llm.quality_classifier import classify_quality, fit_quality_classifier
from larder.llm.queries import predict_quality
from larder.sources.tables import read_table
from larder.workspace import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    collect_records,
    make_documents_df_with_ids,
    words,
)

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def generate_corrupted_prose(seed, corrupted_index, passages=6):
    """Generate synthetic prose with the passage at ``corrupted_index`` corrupted."""
    tokens = words(generate_prose(64 * passages, seed))
    return " ".join(
        w.upper() + "$$$" if i // 64 == corrupted_index else w
        for i, w in enumerate(tokens)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = AttentionNetwork.untrained(5, seed=0).weights
    network = AttentionNetwork(
        {name: rng.normal(0, 0.3, w.shape) for name, w in initial_weights.items()}
    )
    bags = PassageBags(
        rng.normal(size=(7, 5)), rng.integers(3, size=(7, 4)), np.array([1, 4, 2])
    )
    labels = np.array([1, 0, 1])

    def compute_perturbed_loss(weight, delta):
        weight.flat[1 % weight.size] += delta
        scores, _ = network.predict(bags)
        weight.flat[1 % weight.size] -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(bags, labels).items():
        loss_plus, loss_minus = (
            compute_perturbed_loss(network.weights[name], delta)
            for delta in (1e-6, -1e-6)
        )
        assert gradient.flat[1 % gradient.size] == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, abs=1e-7
        ), name


def test_passage_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, generate_prose(200, 1), "a b a b", "a b"]
    per_text_features = [
        extract_passage_features(pa.array([text], pa.string())).features
        for text in texts
    ]
    assert np.array_equal(
        extract_passage_features(pa.array(texts)).features, np.vstack(per_text_features)
    )


def test_attention_locates_corrupted_passage_from_document_labels(spark):
    texts = [
        generate_prose(384, n) if n % 2 else generate_corrupted_prose(n, n % 5)
        for n in range(120)
    ]
    labels_df = create_small_dataframe(
        spark, [(n, n % 2) for n in range(120)], LABEL_SCHEMA
    )
    network = fit_quality_classifier(make_documents_df(spark, texts), labels_df)
    held_out_texts = [
        generate_corrupted_prose(500, 39, passages=40),
        generate_prose(64 * 40, 501),
    ]
    predictions = collect_by_doc_id(
        classify_quality(make_documents_df(spark, held_out_texts), network)
    )
    assert (predictions[0]["predicted"], predictions[1]["predicted"]) == (0, 1)
    assert np.argmax(predictions[0]["attention"]) == 39


def test_learns_single_discriminative_word():
    texts = [generate_prose(100, n) + " spam" * (n % 2) for n in range(400)]
    bags = extract_passage_features(pa.array(texts))
    labels = np.float32([1, 0] * 200)
    network = AttentionNetwork.fit(bags.take(np.arange(300)), labels[:300], seed=0)
    assert np.array_equal(network.predict(bags)[0][300:] >= 0.7, labels[300:])


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    documents = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(30_000, 1)]),
        (3, "one"),
        (None, "one"),
    ]
    documents = make_documents_df_with_ids(spark, documents).withColumns(
        {"score": lit("x"), "quality": lit(5)}
    )
    label_rows = [(0, 0), (3, 1), (3, 0), (4, None), (None, 1), (8, 1), (99, 1)]
    labels_df = create_small_dataframe(spark, label_rows, LABEL_SCHEMA)
    predictions = collect_records(
        classify_quality(
            documents, fit_quality_classifier(documents, labels_df, max_passages=10)
        )
    )
    assert len(predictions) == 11 and all(0 <= row["score"] <= 1 for row in predictions)
    # The only positive example is excluded by the max_passages limit.
    assert {row["predicted"] for row in predictions} == {0}


def test_score_is_one_half_without_labels(spark):
    network = fit_quality_classifier(
        make_documents_df(spark, []), create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert (
        collect_records(classify_quality(make_documents_df(spark, []), network)) == []
    )
    assert (
        classify_quality(make_documents_df(spark, ["one"]), network).first().score
        == 0.5
    )


def test_held_out_accuracy(spark, data_dir):
    labels_df = read_table(spark, data_dir, "labels")
    rows = collect_records(
        predict_quality(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row["predicted"] == label for row in rows if row["quality"] == label]
            )
            > 0.9
        )
