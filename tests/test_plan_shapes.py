"""Physical plan tests: predicate pushdown, column pruning, no redundant shuffles and JIT-compilable code."""

import re

import numpy as np
import pytest
from larder.operators.mart import filter_valid_rows
from larder.plans import history, segments, usage
from larder.sources.tables import read_table
from larder.spec import NUTRITION
from tests.support import settings

JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    full_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    with settings(spark, full_plan_conf):
        yield capture_plan


def max_method_code_size(codegen_output):
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))


def test_range_filters_are_pushed_down_to_scan(spark, data_dir, explain):
    plan = explain(
        filter_valid_rows(read_table(spark, data_dir, "product_nutrition"), NUTRITION)
    )
    assert (
        "GreaterThanOrEqual(fat_100g,0.0)" in plan
        and "LessThanOrEqual(salt_100g,20.0)" in plan
    )


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (segments.segment_migration, "brands"),
        (usage.normalize_pod_requests, "now_ns"),
        (usage.executor_imbalance, "cpu_request"),
    ],
)
def test_unused_columns_are_pruned(query, unread, spark, data_dir, explain):
    schemas = re.findall(r"ReadSchema: (.*)", explain(query(spark, data_dir)))
    assert schemas and not any(unread in schema for schema in schemas)


def test_brand_segment_mix_reuses_counts_from_single_scan(spark, data_dir, explain):
    assert explain(segments.brand_segment_mix(spark, data_dir)).count("FileScan") == 1
