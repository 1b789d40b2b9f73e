"""Test the context-mixing model's probabilities, and the unigram baseline against naive counts."""

import math
import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from larder import workspace
from larder.llm import context_counts, context_mixing
from larder.llm.bit_predictors import (
    PREDICTORS,
    PhraseIndex,
    PhraseCounts,
    Predictions,
    _build_byte_codes,
    _factorize_sorted,
    count_digits,
    build_logit_table,
    lookup_logits,
)
from larder.llm.context_mixing import (
    _sample_passages,
    code_lengths,
    fit_context_mixing,
    score_by_context_mixing,
)
from larder.llm.mixer import Mixer
from larder.llm.queries import score_documents
from larder.llm.queries_sql import UNIGRAM_SCORES_SQL
from larder.llm.text import Words
from larder.llm.unigrams import tokens_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    tokenize_lowercase,
    generate_prose,
    collect_records,
    make_documents_df_with_ids,
)
from tests.support import assert_rows_equal, run_duckdb_sql

BASELINE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
PHRASES = ["red apples grow", "blue rivers flow", "old stones rest", "young birds sing"]
CONTEXT_EXTRACTORS = {
    "last 2 bytes": lambda prefix: prefix[-2:],
    "last 4 bytes": lambda prefix: prefix[-4:],
    "word so far": lambda prefix: prefix.split(b" ")[-1],
    "previous word and word so far": lambda prefix: tuple(prefix.split(b" ")[-2:]),
}


def phrases(count, seed):
    return " ".join(random.Random(seed).choices(PHRASES, k=count))


def iter_bit_contexts(text, context_of):
    """Yield (byte context, preceding bits of the byte's code, bit) for each bit of ``text``."""
    sizes, counters = _build_byte_codes()
    padded = " ".join(["   ", *tokenize_lowercase(text), " "]).encode()
    for pos, byte in enumerate(padded[4:], 4):
        code = "".join(
            f"{counter % 16:04b}" for counter in counters[byte, : sizes[byte]]
        )
        yield from (
            (context_of(padded[:pos]), code[:n], int(bit)) for n, bit in enumerate(code)
        )


@pytest.fixture(scope="module")
def training(spark):
    return make_documents_df(
        spark, [*[phrases(50, n) for n in range(40)], *EDGE_CASE_TEXTS]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_context_mixing(training, slot_bits=13)


@pytest.mark.parametrize(
    "prefix",
    [b"", b"red app", " ".join(tokenize_lowercase(generate_prose(60, 1))).encode()],
)
def test_next_byte_probabilities_sum_to_one(model, prefix):
    texts = [prefix, *[prefix + bytes([byte]) for byte in range(256)]]
    word_lists = pa.array([[*text.split(b" "), b""] for text in texts])
    words = word_lists.flatten().dictionary_encode()
    tokens = Words(
        words.dictionary,
        words.indices.to_numpy(),
        word_lists.value_lengths().to_numpy(),
    )
    predictions = Predictions(tokens, model.logits)
    bits = []
    for text_index in range(len(texts)):
        logits, gates, sizes = predictions.of(np.array([text_index]))
        # Exclude the last two digits, which encode the trailing space and the end-of-text marker.
        bits += model.mixer.read(logits, gates, sizes - 2)[0].tolist()
    assert np.exp2(bits[0] - np.array(bits[1:])).sum() == pytest.approx(1, abs=2e-3)


@pytest.mark.parametrize("predictor", CONTEXT_EXTRACTORS)
def test_logits_match_reference_counts(training, model, predictor):
    iter_events = partial(iter_bit_contexts, context_of=CONTEXT_EXTRACTORS[predictor])
    counts = Counter(
        event for row in collect_records(training) for event in iter_events(row["text"])
    )
    texts = [
        phrases(20, 99),
        *EDGE_CASE_TEXTS,
        "a b red rivers singe",
        generate_prose(100, 1),
    ]
    expected = [
        round(
            10
            * math.log(
                (counts[*context, bit] + 0.4) / (counts[*context, 1 - bit] + 0.4)
            )
        )
        for text in texts
        for *context, bit in iter_events(text)
    ]
    logits, _, _ = Predictions(tokens_of(pa.array(texts)), model.logits).of(
        np.arange(len(texts))
    )
    assert (
        logits.reshape(-1, 4, 4)[:, PREDICTORS.index(predictor)].ravel().tolist()
        == expected
    )


def test_mixer_adapts_online(model):
    unseen_tokens = tokens_of(
        pa.array(["qzx wvk jjy " * 32 * repeats for repeats in (1, 9, 10)])
    )
    bits_1x, bits_9x, bits_10x = code_lengths(unseen_tokens, model.logits, model.mixer)
    assert bits_10x - bits_9x < bits_1x


def test_bits_per_byte_increases_from_in_domain_to_shuffled_to_unknown_words(
    spark, model
):
    held_out = phrases(60, 99)
    shuffled = " ".join(random.Random(0).sample(held_out.split(), 180))
    docs_df = make_documents_df(spark, [held_out, shuffled, generate_prose(180, 1)])
    actual = collect_by_doc_id(score_by_context_mixing(docs_df, model))
    in_domain_bpb, shuffled_bpb, unknown_bpb = (
        actual[n]["bits_per_byte"] for n in range(3)
    )
    assert 3 * in_domain_bpb < shuffled_bpb < unknown_bpb
    assert actual[0]["score"] == pytest.approx(
        -in_domain_bpb * (len(held_out) + 2) * math.log10(2)
    )


def test_model_is_independent_of_partitioning(training, model):
    repartitioned_model = fit_context_mixing(training.repartition(3), slot_bits=13)
    assert np.array_equal(repartitioned_model.logits, model.logits)
    assert np.array_equal(repartitioned_model.mixer.weights, model.mixer.weights)


def test_scores_are_unchanged_when_most_contexts_are_joined(spark, training, model):
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, phrases(60, 99), generate_prose(200, 1), "red rivers singe"],
    )
    join_model = fit_context_mixing(training, slot_bits=4)
    actual, expected = (
        collect_by_doc_id(score_by_context_mixing(docs_df, m))
        for m in (join_model, model)
    )
    for doc_id, row in expected.items():
        assert actual[doc_id]["score"] == pytest.approx(row["score"])
    assert 0 < len(np.unique(join_model.logits["key"] >> 4)) <= 64
    assert model.rare_logits.isEmpty()


def test_scores_are_independent_of_block_and_wave_size(training, model, monkeypatch):
    long_words = [
        f"abcdefgh{suffix} rivers{suffix}" for suffix in ("", "i", "ijé", "ijè", "\x00")
    ]
    docs_df = make_documents_df(
        training.sparkSession, [*EDGE_CASE_TEXTS, *long_words, phrases(300, 99)]
    )
    expected = score_by_context_mixing(docs_df, model).toArrow()
    monkeypatch.setattr(context_counts, "_PACKED_BYTES", 2_000)
    monkeypatch.setattr(context_counts, "_MIN_WAVE_BYTES", 4_000)
    monkeypatch.setattr(context_mixing, "_FREQUENT_COUNT", 400)
    batched_model = fit_context_mixing(training, slot_bits=4)
    assert len(batched_model.rare.frequent) == 12
    assert_rows_equal(score_by_context_mixing(docs_df, batched_model), expected)


@pytest.mark.parametrize("leave_out", [0, 1])
@pytest.mark.parametrize(
    "stem", ["", "e" * 22, "e" * 23, "e" * 24, "жé" * 300], ids=len
)
def test_phrase_logits_match_full_table_lookup(stem, leave_out):
    training_texts = [
        generate_prose(500, 1),
        *EDGE_CASE_TEXTS,
        *[f"red {stem}{suffix}" for suffix in ("", "a", "a", "ab", "é")],
    ]
    unseen_texts = [
        generate_prose(500, 2),
        *[f"red {stem}{suffix}" for suffix in ("abc", "è", "\x00")],
    ]
    tokens = tokens_of(pa.array(training_texts))
    frequent_words = pa.array(["red"])
    texts = training_texts[::2] if leave_out else training_texts + unseen_texts
    query_phrases = PhraseIndex(tokens_of(pa.array(texts)), frequent_words).phrases
    expected, _ = lookup_logits(
        build_logit_table(*count_digits(tokens), leave_out), query_phrases.keys()
    )
    assert np.array_equal(
        query_phrases.logits(PhraseIndex(tokens, frequent_words).phrases, leave_out),
        expected,
    )


def test_shard_lookup_builds_keys_only_for_queried_phrases(monkeypatch):
    def to_single_shard(phrase_counts):
        columns = context_counts._serialize_phrases(
            phrase_counts, "shard", np.zeros(len(phrase_counts.counts), int)
        )
        return pa.table({"block": [0], **columns})

    def spy_on_keys(phrase_counts):
        key_counts.append(phrase_counts.sizes().sum())
        return original_keys(phrase_counts)

    query_phrases, training_phrases = (
        PhraseIndex(tokens_of(pa.array([generate_prose(n, n)]))).phrases
        for n in (5, 20_000)
    )
    key_counts, original_keys = [], PhraseCounts.keys
    monkeypatch.setattr(PhraseCounts, "keys", spy_on_keys)
    result = context_counts._lookup_shard_logits(
        to_single_shard(query_phrases), to_single_shard(training_phrases), 0
    )
    assert sum(key_counts) <= len(
        context_counts._decompress_lists(result["logits"], "<u4")
    )


def test_deserializing_block_does_not_retokenize(monkeypatch):
    texts = pa.array([*EDGE_CASE_TEXTS, generate_prose(100, 1)])
    block = context_counts._serialize_block(pa.record_batch({"text": texts}))
    expected = tokens_of(texts)
    monkeypatch.setattr(
        context_counts, "tokens_of", lambda _: pytest.fail("split again")
    )
    _, actual = context_counts._deserialize_block(pa.scalar(block))
    assert actual.distinct.take(actual.codes) == expected.distinct.take(expected.codes)
    assert np.array_equal(actual.counts, expected.counts)


@pytest.mark.parametrize("largest", [9, 2**60 - 1, 2**60, 2**63 - 1])
def test_factorize_sorted_handles_small_and_large_codes(largest):
    uniques, indices = _factorize_sorted(np.array([largest, 0, 5, largest, 0]))
    assert (uniques.tolist(), indices.tolist()) == ([0, 5, largest], [2, 0, 1, 2, 0])


def test_model_disk_usage_is_under_twice_corpus_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    texts = [generate_prose(1_000, seed) for seed in range(50)]
    fit_context_mixing(make_documents_df(spark, texts), slot_bits=4)
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < stored_bytes < 2 * sum(map(len, texts))


def test_mixer_trains_on_full_text_of_every_document(spark):
    texts = [phrases(400, 1), generate_prose(700, 2), "red apples", "red apples", None]
    tokens = tokens_of(pa.array(texts))
    leave_one_out_predictions = Predictions(
        tokens, build_logit_table(*count_digits(tokens), leave_out=1)
    )
    per_doc_inputs = [
        leave_one_out_predictions.of(np.array([i])) for i in range(len(texts))
    ]
    weights = [Mixer.even().read(*inputs)[1][0] for inputs in per_doc_inputs]
    expected = np.average(
        weights, axis=0, weights=[sizes[0] for _, _, sizes in per_doc_inputs]
    )
    trained_mixer = fit_context_mixing(
        make_documents_df(spark, texts), warm_up_passages=0
    ).mixer
    assert trained_mixer.weights == pytest.approx(expected, abs=1e-4)


def test_warm_up_sample_is_deduplicated(spark):
    texts = [generate_prose(20, seed) for seed in range(4)]
    assert sorted(
        _sample_passages(make_documents_df(spark, texts * 10), 4).to_pylist()
    ) == sorted(texts)


def test_edge_case_rows_are_scored_independently(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_prose(20_000, 2), "two words"]
    docs_df = make_documents_df_with_ids(
        spark, [*enumerate(texts), (None, "one"), (3, "one")]
    )
    actual = collect_records(
        score_by_context_mixing(docs_df.withColumn("score", lit("x")), model)
    )
    scores = {row["doc_id"]: row["score"] for row in actual}
    assert len(actual) == 12 and all(-math.inf < score < 0 for score in scores.values())
    assert [scores[n] for n in (0, 0, 3, 4)] == pytest.approx(
        [scores[n] for n in (1, 2, None, 9)]
    )


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, ["one"])
    empty_model = fit_context_mixing(empty_df, slot_bits=4)
    # Three letters, a space and the end marker are five common bytes, each four bits at p = 0.5.
    expected_row = (0, 2, 0, 0, 0.0, math.log10(2**-20), 4.0)
    assert_rows_equal(
        score_by_context_mixing(single_doc_df, empty_model), [expected_row]
    )
    assert collect_records(score_by_context_mixing(empty_df, empty_model)) == []


def test_unigram_scores_match_reference_when_most_words_are_joined(spark):
    training_texts = [*EDGE_CASE_TEXTS, generate_prose(3_000, 1)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(30_000, 2)]),
        (None, "One new"),
        (None, "One new"),
    ]
    counts = Counter(
        token for text in training_texts for token in [*tokenize_lowercase(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        frequencies = [counts[token] for token in [*tokenize_lowercase(text), None]]
        score = sum(math.log10((n + 0.1) / smoothed_total) for n in frequencies)
        expected.append(
            (
                doc_id,
                len(frequencies),
                sum(map(bool, frequencies)),
                counts.total(),
                score,
            )
        )
    docs_df = make_documents_df_with_ids(spark, rows).withColumn("word", lit(1))
    model = fit_context_mixing(
        make_documents_df(spark, training_texts), slot_bits=4, max_common_words=5
    )
    assert_rows_equal(
        score_by_context_mixing(docs_df, model).select(BASELINE_COLUMNS), expected
    )


def test_query_matches_sql_and_compresses_held_out_text(spark, data_dir):
    actual = score_documents(spark, data_dir).toArrow()
    expected = run_duckdb_sql(UNIGRAM_SCORES_SQL, data_dir)
    assert_rows_equal(actual.select(expected.column_names), expected)
    assert np.median(actual.filter(actual["held_out"])["bits_per_byte"]) < 3
