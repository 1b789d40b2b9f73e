"""Tests for the mart refresh, its audit trail and edit merging."""

import json
import re

import pytest
from larder.jobs.merge import merge_edits
from larder.jobs.run import Run
from larder.operators.mart import diff_marts, add_lineage_columns
from larder.sources.tables import ParquetTable
from larder.spec import NUTRITION
from larder.workspace import create_small_dataframe
from tests.support import (
    EDIT_SCHEMA,
    BASE_TIMESTAMP,
    assert_rows_equal,
    timestamp_at,
    make_product_row,
    make_products_df,
    write_table,
)

RUN = Run("first", BASE_TIMESTAMP)


@pytest.fixture
def tables(spark, tmp_path):
    return [
        ParquetTable(spark, str(tmp_path), name) for name in ("source", "mart", "log")
    ]


def test_runs_have_unique_ids_and_require_time_zone():
    first_id = Run.start().run_id
    second_id = Run.start().run_id
    assert first_id != second_id and re.fullmatch(r"\d{8}T\d{6}Z-[0-9a-f]{8}", first_id)
    with pytest.raises(ValueError, match="time zone"):
        Run("local", BASE_TIMESTAMP.replace(tzinfo=None))


def test_diff_marts_compares_rows_per_code_as_multisets(spark):
    unchanged_rows = [make_product_row("same", None), make_product_row("same", fat=2)]
    old_rows = [
        *unchanged_rows,
        make_product_row("doubled"),
        make_product_row(None),
        make_product_row("mix"),
        *[make_product_row("mix", fat=2)] * 2,
    ]
    new_rows = [
        *unchanged_rows,
        *[make_product_row("doubled")] * 2,
        make_product_row(""),
        *[make_product_row("mix")] * 2,
        make_product_row("mix", fat=2),
    ]
    assert_rows_equal(
        diff_marts(
            make_products_df(spark, old_rows),
            make_products_df(spark, new_rows),
            NUTRITION,
        ),
        [
            ("doubled", "changed", 1, 2),
            (None, "removed", 1, 0),
            ("", "added", 0, 1),
            ("mix", "changed", 3, 3),
        ],
    )


def test_merge_edits_applies_latest_edit_per_code_and_is_idempotent(spark, tmp_path):
    codes = ["kept", "kept", None, "", "updated", "updated", "deleted", "spoiled"]
    mart_df = add_lineage_columns(
        make_products_df(spark, list(map(make_product_row, codes))),
        "source",
        BASE_TIMESTAMP,
    )
    mart = write_table(mart_df, tmp_path, "mart")
    edits = [
        (1, timestamp_at(20), False, *make_product_row(" updated ", fat=2)),
        (2, timestamp_at(20), False, *make_product_row("updated", fat=3)),
        (3, timestamp_at(10), False, *make_product_row("updated", fat=4)),
        (4, timestamp_at(10), True, *make_product_row("deleted")),
        (5, timestamp_at(10), False, *make_product_row("spoiled", fat=101)),
        *[(6, timestamp_at(10), False, *make_product_row("new"))] * 2,
        (7, timestamp_at(10), True, *make_product_row("unknown")),
        (8, timestamp_at(10), True, *make_product_row("  ")),
        (9, timestamp_at(10), False, *make_product_row(None)),
    ]
    edits_table = write_table(
        create_small_dataframe(spark, edits, EDIT_SCHEMA), tmp_path, "edits"
    )
    expected = [
        *[(*make_product_row(code), "source", BASE_TIMESTAMP) for code in codes[:4]],
        (*make_product_row("updated", fat=3), "edits", timestamp_at(20)),
        (*make_product_row("new"), "edits", timestamp_at(10)),
    ]
    for _ in range(2):
        merge_edits(edits_table, mart)
        assert_rows_equal(mart.read(), expected)
