"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from larder.llm.queries import deduplicate_passages
from larder.llm.substring_dedup import remove_repeated_passages
from larder.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    collect_records,
    make_documents_df_with_ids,
    words,
)
from tests.support import settings


def reference_substring_dedup(texts, window):
    """Yield each text's remaining words after deduplication; ``texts`` must be ordered by ID."""
    seen_windows = set()
    for tokens in map(words, texts):
        windows = [
            tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)
        ]
        removed_positions = {
            i + offset
            for i, w in enumerate(windows)
            if w in seen_windows
            for offset in range(window)
        }
        seen_windows.update(windows)
        yield [word for i, word in enumerate(tokens) if i not in removed_positions]


@pytest.mark.parametrize("window, seed_words", [(11, 1), (10, 3), (9, 9)])
def test_matches_reference_on_highly_repetitive_text(spark, window, seed_words):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    df = make_documents_df_with_ids(spark, rng.sample(list(enumerate(texts, -40)), 80))
    results = collect_by_doc_id(remove_repeated_passages(df, window, seed_words))
    assert [words(results[n]["text"]) for n in range(-40, 40)] == [
        *reference_substring_dedup(texts, window)
    ]


def test_removes_only_duplicates_of_at_least_50_words(spark):
    shared_words = words(generate_prose(80, 1))
    long_text = generate_prose(30_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(shared_words + shared_words),
        "Before\n" + "\t".join(shared_words[5:55]) + "  after\n it",
        "First " + " ".join(shared_words[5:54]) + " last",
        " ".join(shared_words).upper(),
        "same " * 60,
        long_text,
        long_text + " more",
    ]
    results = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, texts))
    )
    changed_texts = {
        n: row["text"] for n, row in results.items() if row["text"] != texts[n]
    }
    assert changed_texts == {9: "Before\nafter\n it", 12: "", 14: "more"}
    assert results[9]["removed_spans"] == [{"start": 1, "end": 51}]
    for n, text in enumerate(texts):
        assert results[n]["n_words"] == len(words(text))
        assert results[n]["n_removed"] == len(words(text)) - len(
            words(results[n]["text"])
        )


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    df = make_documents_df_with_ids(
        spark, [(doc_id, generate_prose(60, 3)) for doc_id in (None, 1, 1, 2, 2)]
    )
    df = df.withColumns({name: lit("x") for name in ("n_words", "windows", "others")})
    result_df = remove_repeated_passages(df).orderBy("doc_id")
    assert [
        tuple(row)
        for row in result_df.select("doc_id", "n_removed", "others").collect()
    ] == [
        (None, 0, "x"),
        *[(1, 0, "x")] * 2,
        *[(2, 60, "x")] * 2,
    ]


def test_filtering_result_does_not_evaluate_udf_twice(spark):
    changed_df = remove_repeated_passages(make_documents_df(spark, ["one"])).filter(
        "n_removed > 0"
    )
    plan = changed_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_handles_empty_input(spark):
    assert collect_records(remove_repeated_passages(make_documents_df(spark, []))) == []


def test_query_matches_reference_and_shuffles_texts_once(spark, data_dir):
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    texts = dict(sorted(documents_df.collect()))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = deduplicate_passages(spark, data_dir)
        actual_hashes = {row.doc_id: row.kept_sha256 for row in result_df.collect()}
    for doc_id, expected_words in zip(
        texts, reference_substring_dedup(texts.values(), 50), strict=True
    ):
        assert (
            actual_hashes[doc_id]
            == hashlib.sha256(" ".join(expected_words).encode()).hexdigest()
        )
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )
