"""Tests that per-group k-means recovers synthetic clusters in single-task and distributed modes."""

import numpy as np
import pytest

from larder.operators.group_kmeans import cluster_groups
from larder.operators.kmeans import KMeansSettings
from larder.workspace import create_small_dataframe
from tests import brute_force
from tests.support import assert_rows_equal

SCHEMA = "brand STRING, x DOUBLE, y DOUBLE"
THREE_CLUSTER_SETTINGS = KMeansSettings(k=3)


@pytest.mark.parametrize(
    ("task_rows", "broadcasts"),
    [(100_000, True), (22, True), (22, False)],
    ids=["in_tasks", "across_tasks", "across_tasks_by_shuffle"],
    indirect=["broadcasts"],
)
def test_recovers_synthetic_clusters(spark, task_rows, broadcasts):
    rng = np.random.default_rng(5)
    true_clusters = [
        ("hot", rng.normal((0, 0), 1, (2000, 2))),
        ("hot", rng.normal((50, 0), 1, (1000, 2))),
        ("hot", rng.normal((0, 50), 1, (500, 2))),
        ("two points", np.full((12, 2), 1.0)),
        ("two points", np.full((8, 2), 7.0)),
        ("copies", np.full((30, 2), 3.0)),
    ]
    excluded_groups = [
        ("small", rng.normal(size=(19, 2))),
        (None, np.ones((40, 2))),
        ("", np.ones((40, 2))),
    ]
    rows = [
        (brand, *point)
        for brand, points in true_clusters + excluded_groups
        for point in points.tolist()
    ]

    result_df = cluster_groups(
        create_small_dataframe(spark, rows, SCHEMA),
        "brand",
        ["x", "y"],
        THREE_CLUSTER_SETTINGS,
        20,
        task_rows,
    )

    group_sizes = {"hot": 3500, "two points": 20, "copies": 30}
    expected = [
        (brand, group_sizes[brand], len(p), *p.mean(axis=0).tolist())
        for brand, p in true_clusters
    ]
    assert_rows_equal(result_df.drop("cluster_id"), expected)
    assert (
        result_df.select("brand", "cluster_id")
        .where("cluster_id < 3")
        .distinct()
        .count()
        == 6
    )


def test_large_group_without_cluster_structure_converges_on_all_rows(spark):
    values = np.random.default_rng(6).exponential(size=(6000, 2))
    df = create_small_dataframe(
        spark, [("hot", *point) for point in values.tolist()], SCHEMA
    )

    result = cluster_groups(
        df, "brand", ["x", "y"], THREE_CLUSTER_SETTINGS, 20, task_rows=1000
    ).toPandas()

    standardize = brute_force.fit_standardizer(values)
    points = standardize(values)
    centroids = standardize(result[["avg_x", "avg_y"]])
    cost = brute_force.wcss_from_profile(points, centroids, result.cluster_count)
    assert result.cluster_count.sum() == 6000
    assert 0.98 * cost <= brute_force.cost(points, centroids)
    assert cost <= 1.2 * brute_force.best_kmeans_cost(points, 3)


def test_single_task_and_distributed_modes_find_same_rare_cluster(spark):
    df = spark.range(0, 120_000, 1, 4).selectExpr(
        "'hot' AS brand",
        "id % 2 * 50 + id % 97 / 97 AS x",
        "if(id % 10000 = 0, 20D, 0D) AS y",
    )
    distributed_result, single_task_result = (
        cluster_groups(
            df, "brand", ["x", "y"], THREE_CLUSTER_SETTINGS, 20, task_rows
        ).toArrow()
        for task_rows in (100_000, 200_000)
    )
    assert_rows_equal(distributed_result, single_task_result)
    assert sorted(distributed_result["cluster_count"].to_pylist()) == [
        12,
        59_988,
        60_000,
    ]
