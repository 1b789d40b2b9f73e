"""Tests for the quality rules against a pure-Python reference implementation."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from larder.llm.quality_rules import QualityRule, apply_quality_rules
from larder.llm.queries import evaluate_quality_rules
from larder.llm.queries_sql import TEXT_COUNTS_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    collect_records,
    make_documents_df_with_ids,
    words,
)
from tests.support import assert_rows_equal, run_duckdb_sql


def reference_quality_counts(text):
    tokens = words(text)
    windows = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, w in enumerate(windows)
        if window_counts[w] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def test_counts_match_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "".join(rng.choices(["a ", "b ", "a\n", "<\r\n"], k=n))
            for n in range(0, 300, 3)
        ],
        generate_prose(30_000, 1) + " " + generate_prose(40, 1),
    ]
    results = collect_by_doc_id(apply_quality_rules(make_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert reference_quality_counts(text).items() <= results[doc_id].items()
        assert not (results[doc_id]["base_failed"] and results[doc_id]["kept"])


def test_base_threshold_boundaries(spark):
    def make_text(n_unique, n_repeated):
        phrase = [f"twice{n}" for n in range(n_repeated)]
        return " ".join([*phrase, *[f"once{n}" for n in range(n_unique)], *phrase])

    texts = [make_text(19, 0), make_text(20, 0), make_text(70, 15), make_text(69, 15)]
    results = collect_by_doc_id(
        apply_quality_rules(make_documents_df(spark, texts), rules=[])
    )
    assert [results[n]["kept"] for n in range(4)] == [False, True, True, False]


def test_each_defect_violates_only_its_own_rule(spark):
    clean_text = generate_prose(200, 2)
    # Each text is deliberately corrupted to violate one rule.
    corrupted_by_rule = {
        "symbols": clean_text.replace("a ", "a### ").replace("r ", "r$$$ "),
        "letters": " ".join(f"{word} {n}" for n, word in enumerate(words(clean_text))),
        "stop_words": " ".join(word for word in words(clean_text) if len(word) > 4),
        "word_length": clean_text + " " + "z" * 3_000,
        "duplicate_lines": clean_text + "\nHome" * 20,
        "bullet_lines": "- " + clean_text.replace("\n", "\n• "),
        "cut_off_lines": clean_text.replace("\n", "...\n"),
    }
    results = collect_by_doc_id(
        apply_quality_rules(
            make_documents_df(spark, [*corrupted_by_rule.values(), clean_text])
        )
    )
    assert [results[n]["broken_rules"] for n in range(8)] == [
        *[[name] for name in corrupted_by_rule],
        [],
    ]
    assert [n for n in results if results[n]["kept"]] == [7]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    df = make_documents_df_with_ids(spark, [(None, generate_prose(30, 3))] * 2)
    df = df.withColumns({"N_WORDS": lit("x"), "kept": lit(7), "words": lit(1)})
    result_df = apply_quality_rules(
        df, rules=[QualityRule("short", "n_words", most=29)]
    )
    expected = {"n_words": 30, "kept": False, "broken_rules": ["short"], "words": 1}
    assert collect_records(result_df.select(*expected)) == [expected] * 2


def test_handles_empty_input(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).isEmpty()


def test_query_matches_sql_without_shuffles_or_python_udfs(spark, data_dir):
    result_df = evaluate_quality_rules(spark, data_dir)
    expected = run_duckdb_sql(TEXT_COUNTS_SQL, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert_rows_equal(result_df.select(expected.column_names), expected)
