"""Tests that the skew-safe window and join match native Spark and spread hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, spark_partition_id, struct

from larder.operators.history import match_clusters
from larder.operators.lookup import lookup_join
from larder.operators.sliced_window import (
    aggregate_preceding,
    aggregate_following,
    aggregate_partition,
    lag_struct,
    apply_sliced_window,
)
from larder.operators.usage import with_baselines
from larder.spec import DatasetSpec
from tests.support import (
    assert_rows_equal,
    make_reading_row,
    make_readings_df,
    settings,
    collect_tuples,
)

ROW_COUNT = 6000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half the rows share one key and some keys and values are null."""
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 101 != 1 THEN string(id % 997) END AS key",
        "id * id AS position",
        "nullif(pmod(hash(id), 7), 0) AS amount",
    )


@pytest.fixture
def plain_shuffles(spark):
    """Disable AQE and auto-broadcast so Spark does not coalesce or skip shuffles on small tables."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


def max_partition_size(df):
    sizes = df.groupBy(spark_partition_id()).count()
    return max(size for _, size in collect_tuples(sizes))


@pytest.mark.parametrize("reducers", ["1", "8", "40"])
@pytest.mark.parametrize("subset", ["true", "key != 'hot'", "false"])
def test_sliced_window_matches_native_window(spark, rows, reducers, subset):
    rows, amount = rows.filter(subset), col("amount")
    with settings(spark, {"spark.sql.shuffle.partitions": reducers}):
        actual = apply_sliced_window(
            rows,
            ["key"],
            ["position"],
            before=lag_struct("amount", "position"),
            sum_before=aggregate_preceding(F.sum, amount),
            least_after=aggregate_following(F.min, amount),
            total=aggregate_partition(F.sum, amount),
        )
    asc_window = Window.partitionBy("key").orderBy("position")
    desc_window = Window.partitionBy("key").orderBy(desc("position"))
    expected = rows.select(
        "*",
        lag(struct("amount", "position")).over(asc_window),
        F.sum(amount).over(asc_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min(amount).over(desc_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum(amount).over(Window.partitionBy("key")),
    )
    assert_rows_equal(actual.drop("slice").collect(), expected.collect())


def test_sliced_window_spreads_hot_key_across_partitions(rows, plain_shuffles):
    result = apply_sliced_window(
        rows, ["key"], ["position"], before=lag_struct("position")
    )
    assert max_partition_size(result) < ROW_COUNT / 3


def test_with_baselines_spreads_duplicate_readings_across_partitions(
    spark, plain_shuffles
):
    result = with_baselines(
        make_readings_df(
            spark, [make_reading_row(0, 0)] + [make_reading_row(1, 1)] * ROW_COUNT
        )
    )
    assert max_partition_size(result) < ROW_COUNT / 3
    assert result.filter("now_ns > baseline.now_ns").count() == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join_and_avoids_skew(rows, plain_shuffles, how):
    lookup_df = rows.filter("key > '5'").groupBy("key").agg(count("*").alias("size"))
    joined_df = lookup_join(rows, lookup_df, ["key"], how)
    assert_rows_equal(joined_df, rows.join(lookup_df, "key", how))
    assert max_partition_size(joined_df) < ROW_COUNT / 3


def test_match_clusters_handles_large_cluster_counts(spark, plain_shuffles):
    size = 700
    history_df = spark.range(2 * size, numPartitions=8).selectExpr(
        f"if(id < {size}, 'first', 'second') AS run_id",
        "'mart' AS source_table",
        "timestamp_seconds(0) AS created_at",
        f"int(id % {size}) AS cluster_id",
        "1L AS cluster_count",
        f"double(if(id < {size}, id, {2 * size - 1} - id + 0.25)) AS avg_x",
    )
    matches = match_clusters(history_df, DatasetSpec(("name",), ("x",), {"x": (0, 1)}))
    assert_rows_equal(
        matches, [("second", i, "first", size - 1 - i, 0.25, 0) for i in range(size)]
    )
