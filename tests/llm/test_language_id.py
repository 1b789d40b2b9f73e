"""Test prediction by partial matching (PPM) against a textbook reference and on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from larder.llm.language_id import fit_language_models, identify_languages
from larder.llm.queries import predict_languages
from larder.sources.tables import read_table
from larder.workspace import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    collect_records,
    make_documents_df_with_ids,
)

LABELLED_TEXT_SCHEMA = "lang STRING, text STRING"
TEXTS = [generate_prose(300, 1), generate_prose(200, 2), "ÉCOLE école"]


def iter_byte_contexts(text, order=3):
    padded = b"\xff" * order + (text or "").encode()
    for pos in range(order, len(padded)):
        yield [padded[pos - n : pos] for n in range(order, -1, -1)], padded[pos]


def reference_code_length_bits(text, training_texts):
    counts_by_context = defaultdict(Counter)
    for contexts, byte in (
        event for doc in training_texts for event in iter_byte_contexts(doc)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    bits = 0
    for contexts, byte in iter_byte_contexts(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            excluded |= counts.keys()
            if byte in counts:
                break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training(spark):
    rows = [(lang, text) for lang in ("bb", "aa") for text in TEXTS]
    return create_small_dataframe(
        spark,
        [*rows, ("zz", "zzz zz z"), (None, "q"), ("cc", None)],
        LABELLED_TEXT_SCHEMA,
    )


@pytest.fixture(scope="module")
def models(training):
    return fit_language_models(training)


def test_code_lengths_match_reference(models):
    texts = [*EDGE_CASE_TEXTS, generate_prose(100, 3)]
    expected = [reference_code_length_bits(text, TEXTS) for text in texts]
    assert list(models.trees) == ["aa", "bb", "zz"]
    assert models.code_lengths(pa.array(texts))[:, 0] == pytest.approx(expected)


def test_pruned_tree_respects_node_limit_and_stays_normalized(training):
    tree = fit_language_models(training, order=5, max_nodes=900).trees["aa"]
    assert 50 < len(tree.nodes) <= 300
    for context in (b" the ", b"\xff" * 5, b"???ba", b"?????"):
        ngrams = np.arange(256) + (int.from_bytes(context) << 8)
        assert np.exp2(-tree.code_lengths(ngrams, 5)).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_nodes", [0, 300])
def test_scores_match_reference_when_most_nodes_are_joined(spark, max_nodes):
    training_texts = {"aa": generate_prose(300, 1), "bb": generate_prose(300, 2)}
    models = fit_language_models(
        create_small_dataframe(spark, [*training_texts.items()], LABELLED_TEXT_SCHEMA),
        3,
        max_nodes,
    )
    texts = [
        None,
        "",
        "one",
        "one",
        "ÉCOLE",
        *[generate_prose(4, seed) for seed in range(3, 13)],
    ]
    docs_df = make_documents_df_with_ids(
        spark, [(None, text) for text in texts]
    ).withColumn("score", lit("x"))
    actual = collect_records(identify_languages(docs_df, models))
    assert Counter(row["text"] for row in actual) == Counter(texts)
    for row in actual:
        likelihoods = {
            lang: 2 ** -reference_code_length_bits(row["text"], [text])
            for lang, text in training_texts.items()
        }
        best_lang = max(likelihoods, key=likelihoods.get)
        language, score = (
            (best_lang, likelihoods[best_lang] / sum(likelihoods.values()))
            if row["text"]
            else ("und", 0)
        )
        assert [*row.values()] == [None, row["text"], pytest.approx(score), language]
    assert sum(len(tree.nodes) for tree in models.trees.values()) <= max_nodes
    assert identify_languages(make_documents_df(spark, [None]), models).first()[2:] == (
        "und",
        0,
    )


def test_handles_edge_cases_ties_and_column_name_collisions(spark, models):
    texts = [None, "", "12 + 3 🙂", "zzzz zz", "zzzz zz", generate_prose(30_000, 4)]
    docs_df = make_documents_df_with_ids(
        spark, [(None, text) for text in texts]
    ).withColumn("score", lit("x"))
    actual = collect_records(identify_languages(docs_df, models))
    assert [row["lang_pred"] for row in actual] == [
        "und",
        "und",
        "und",
        "zz",
        "zz",
        "aa",
    ]
    assert [row["score"] for row in actual] == pytest.approx([0, 0, 0, 1, 1, 0.5])


def test_handles_empty_input(spark, models):
    assert (
        collect_records(identify_languages(make_documents_df(spark, []), models)) == []
    )
    empty_models = fit_language_models(
        create_small_dataframe(spark, [], LABELLED_TEXT_SCHEMA)
    )
    assert identify_languages(make_documents_df(spark, ["one"]), empty_models).first()[
        2:
    ] == ("und", 0)


def test_held_out_accuracy(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    joined_df = predict_languages(spark, data_dir).join(docs_df, "doc_id")
    assert (
        joined_df.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        > 0.97
    )
