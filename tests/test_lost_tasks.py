"""Tests that jobs return complete, exact results when tasks fail midway and Spark retries them."""

from dataclasses import dataclass

import pytest
from larder.operators import usage
from larder.sources.tables import ParquetTable
from tests.support import (
    assert_rows_equal,
    make_product_row,
    make_products_df,
    make_reading_row,
    make_readings_df,
    write_table,
    fail_first_task_attempts,
)


@dataclass(frozen=True)
class FlakyTable(ParquetTable):
    def read(self):
        return fail_first_task_attempts(super().read())


@pytest.fixture
def source(spark, tmp_path):
    df = make_products_df(
        spark, [make_product_row(fat=fat) for fat in (1, 3, 90, 101)] * 50
    )
    write_table(df.repartition(2), tmp_path, "source")
    return FlakyTable(spark, str(tmp_path), "source")


def test_task_retries_preserve_samples_for_pod_spanning_window_slices(spark):
    df = make_readings_df(
        spark, [make_reading_row(second, second**2) for second in range(200)]
    ).coalesce(2)
    assert_rows_equal(usage.samples(fail_first_task_attempts(df)), usage.samples(df))
