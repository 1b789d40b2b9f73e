"""Tests that shuffling operators return the same rows when tasks fail mid-run and are retried."""

import pytest
from pyspark.sql.functions import length, lit

from larder.llm.context_mixing import fit_context_mixing, score_by_context_mixing
from larder.llm.near_dedup import find_near_duplicates
from larder.llm.packing import pack_pieces
from larder.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import make_documents_df, generate_prose
from tests.support import assert_rows_equal, fail_first_task_attempts

OPERATORS = {
    "scores": lambda df: score_by_context_mixing(
        df, fit_context_mixing(df, slot_bits=8)
    ),
    "near duplicates": find_near_duplicates,
    "passages": remove_repeated_passages,
    "packing": lambda df: pack_pieces(
        df.withColumns({"piece": lit(0), "length": length("text")})
    ),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retries_do_not_change_results(spark, operator):
    df = make_documents_df(
        spark, [generate_prose(100 + n, seed=n % 4) for n in range(12)]
    )
    assert_rows_equal(operator(fail_first_task_attempts(df)), operator(df))
