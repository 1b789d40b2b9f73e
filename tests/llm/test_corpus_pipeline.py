"""Test the corpus pipeline end to end, with one synthetic case targeting each stage."""

import numpy as np

import corpus_pipeline
from larder.workspace import create_small_dataframe, stage_as_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_prose,
    collect_records,
    words,
)

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, kept INT"
)
LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def write_tables(spark, output_dir, texts, labels):
    rows = [(n, text, None, "made up", len(text or ""), 7) for n, text in texts.items()]
    create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(2).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_small_dataframe(spark, labels, LABEL_SCHEMA).write.parquet(
        f"{output_dir}/labels.parquet"
    )


def test_each_stage_removes_only_targeted_content(spark, tmp_path, library_tokenizer):
    def generate_low_quality_text(seed):
        """Generate deliberately degraded text that no rule-based filter catches."""
        return " ".join(
            w.upper() + "!!" if len(w) > 4 else w
            for w in words(generate_prose(150, seed))
        )

    clean_texts = {n: generate_prose(200, n) for n in range(30)}
    duplicate_span = " ".join(words(clean_texts[1])[:60])
    texts = {
        **clean_texts,
        **{n: generate_low_quality_text(n) for n in range(30, 40)},
        40: clean_texts[0] + " more",
        41: f"{generate_prose(100, 41)} {duplicate_span}",
        42: duplicate_span,
        **dict(enumerate(EDGE_CASE_TEXTS, 43)),
    }
    write_tables(spark, tmp_path, texts, [(n, int(n < 30)) for n in range(5, 38)])
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == create_small_dataframe(spark, [], DOCUMENT_SCHEMA).dtypes
        )
        docs_df = stage_as_parquet(stage(spark, docs_df, str(tmp_path)), name)
        outputs.append(collect_by_doc_id(docs_df))
    assert [sorted(output) for output in outputs] == [
        list(range(43)),
        [*clean_texts, 40, 41, 42],
        [*clean_texts, 41, 42],
        [*clean_texts, 41],
        [*clean_texts, 41],
    ]
    for doc_id, text in {**clean_texts, 41: generate_prose(100, 41) + " "}.items():
        assert list(outputs[3][doc_id].values()) == [
            doc_id,
            text,
            None,
            "made up",
            len(text),
            7,
        ]
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(outputs[4][doc_id]["token_ids"], "<u4").tolist() == [
            *ids,
            0,
        ]


def test_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, {}, [])
    assert collect_records(corpus_pipeline.run(spark, str(tmp_path))) == []
