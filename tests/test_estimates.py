"""Tests for quantile sketch error bounds and principal component analysis (PCA)."""

import numpy as np
import pandas as pd
import pytest
from larder.operators.statistics import approx_quantiles, with_principal_components
from larder.plans import features, usage, usage_sql
from larder.workspace import create_small_dataframe
from tests import brute_force
from tests.support import FEATURES, INF, NAN, assert_rows_equal, run_duckdb_sql


def test_feature_quantiles(spark, data_dir):
    source = brute_force.read_pandas_table(data_dir, "product_nutrition")
    rows = features.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * 7
    for row in rows:
        values = source[row.feature][np.isfinite(source[row.feature])]
        assert row.finite_values == len(values)
        assert brute_force.within_rank_error(
            values, row.estimate, row.per_mille / 1000, 0.0005
        )


def test_quantiles_stay_within_error_bound_when_merging_many_sketches(spark):
    df = spark.range(600_000, numPartitions=40).selectExpr("double(id) AS x")
    for row in approx_quantiles(df, ["x"], [1, 500, 999]).collect():
        assert abs(row.estimate / 600_000 - row.per_mille / 1000) <= 0.0005


def test_quantile_is_null_for_feature_without_finite_values(spark):
    df = create_small_dataframe(
        spark, [(None, 2.0), (NAN, INF), (-INF, None)], "x DOUBLE, y DOUBLE"
    )
    assert_rows_equal(
        approx_quantiles(df, ["x", "y"], [500]),
        [("x", 500, 0, None), ("y", 500, 1, 2.0)],
    )


def test_usage_percentiles(spark, data_dir):
    samples = run_duckdb_sql(usage_sql.POD_SAMPLES, data_dir).to_pandas()
    samples = samples.dropna(subset=["cpu_pct", "memory_pct"])
    groups = dict(
        list(samples.groupby([samples.polled_at.dt.tz_convert("UTC").dt.date, "role"]))
    )
    rows = usage.approx_usage_percentiles(spark, data_dir).collect()
    assert len(rows) == 3 * len(groups)
    for row in rows:
        group = groups[row.usage_date, row.role]
        assert row.samples == len(group)
        for name in ("cpu_pct", "memory_pct"):
            assert brute_force.within_rank_error(
                group[name], row[name], row.per_cent / 100, 0.002
            )


def test_product_pca_projection_matches_numpy_svd(spark, data_dir):
    mart = brute_force.read_pandas_table(data_dir, "dm_product_nutrition")
    points = brute_force.standardize(mart[FEATURES])
    axes = np.linalg.svd(points, full_matrices=False).Vh[:2]
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes])
    expected = list(zip(mart.product_code, *(axes @ points.T).tolist()))
    assert_rows_equal(features.map_products_2d(spark, data_dir), expected)


def test_constant_feature_does_not_affect_principal_components(spark):
    df = create_small_dataframe(
        spark,
        [(x, -2 * x, 0.1) for x in (1.0, 2.0, 3.0)],
        "x DOUBLE, y DOUBLE, c DOUBLE",
    )
    projected_df = with_principal_components(df, ["x", "y", "c"]).select(
        "x", "pc1", "pc2"
    )
    assert_rows_equal(
        projected_df, [(1.0, -(2**0.5), 0.0), (2.0, 0.0, 0.0), (3.0, 2**0.5, 0.0)]
    )
