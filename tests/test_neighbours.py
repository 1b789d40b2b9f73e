"""Tests that nearest-neighbour search is exact and cell sizes stay bounded on edge-case data."""

import numpy as np
import pyarrow as pa
import pytest

from larder.operators import neighbours
from larder.operators.neighbours import find_nearest_neighbours, find_similar_items
from larder.operators.tiling import Tiling
from larder.plans.features import similar_products
from larder.spec import NUTRITION
from larder.workspace import checkpoint_rows, create_small_dataframe
from tests import brute_force
from tests.support import (
    FEATURES,
    assert_rows_equal,
    make_product_row,
    make_products_df,
    collect_tuples,
)


def generate_edge_case_points():
    """Generate duplicates of one point (a third of the data), a grid, a line, a Gaussian cluster and outliers."""
    rng = np.random.default_rng(3)
    return np.vstack(
        [
            np.zeros((700, 3)),
            rng.integers(0, 6, (600, 3)),
            np.column_stack([np.zeros((300, 2)), rng.exponential(0.01, 300)]),
            rng.normal(20, 1, (500, 3)),
            rng.normal(0, 1000, (4, 3)),
        ]
    )


@pytest.mark.parametrize("broadcasts", [True, False], indirect=True)
def test_search_across_many_cells_matches_brute_force(spark, broadcasts):
    points = generate_edge_case_points()
    ids = [f"{index * 7919 % 10007:05d}" for index in range(len(points))]
    rows = [(item_id, *point) for item_id, point in zip(ids, points.tolist())]
    items_df = create_small_dataframe(
        spark, rows, "item STRING, x DOUBLE, y DOUBLE, z DOUBLE"
    )
    actual = find_nearest_neighbours(
        items_df, "item", ["x", "y", "z"], count=5, cell_points=100
    )
    assert_rows_equal(actual, brute_force.neighbours(ids, points, 5))


@pytest.mark.parametrize("count", [1, 5, 20])
def test_search_across_many_bounding_boxes_matches_brute_force(spark, count):
    points = generate_edge_case_points()
    ids = [f"{index * 7919 % 10007:05d}" for index in range(len(points))]
    rows = [(item_id, *point) for item_id, point in zip(ids, points.tolist())]
    items_df = create_small_dataframe(
        spark, rows, "item STRING, x DOUBLE, y DOUBLE, z DOUBLE"
    )
    actual = find_nearest_neighbours(
        items_df, "item", ["x", "y", "z"], count, cell_points=1000
    )
    assert_rows_equal(actual, brute_force.neighbours(ids, points, count))


def test_cell_search_prunes_most_candidate_pairs(monkeypatch):
    points = np.random.default_rng(0).random((10_000, 2)).tolist()
    items = {
        "id": [str(n) for n in range(len(points))],
        "point": points,
        "cell": [0] * len(points),
    }
    radius_columns = [
        pa.array([radius] * len(points), pa.float64()) for radius in (None, 0.05)
    ]
    comparison_counts = []
    original_distance_fn = neighbours._rough_squares

    def count_comparisons(queries, candidates):
        comparison_counts.append(len(queries) * len(candidates))
        return original_distance_fn(queries, candidates)

    monkeypatch.setattr(neighbours, "_rough_squares", count_comparisons)
    result_batches = neighbours._search_cell_batches(
        5, (pa.record_batch({**items, "radius": radii}) for radii in radius_columns)
    )
    assert sum(map(len, result_batches)) == 5 * len(points)
    assert sum(comparison_counts) < len(points) ** 2 / 10


def test_skew_at_max_value_does_not_increase_tiling_depth(spark):
    dense_points = [([100.0, n / 1000],) for n in range(200)]
    outliers = [([float(n), 0.0],) for n in range(12)]
    df = checkpoint_rows(
        create_small_dataframe(spark, dense_points + outliers, "point ARRAY<DOUBLE>")
    )
    assert len(Tiling.of(df, dimensions=2, cell_points=100).levels) == 2


def test_cell_sizes_do_not_exceed_limit(spark):
    points = np.unique(generate_edge_case_points(), axis=0)
    df = checkpoint_rows(
        create_small_dataframe(
            spark, [(p,) for p in points.tolist()], "point ARRAY<DOUBLE>"
        )
    )
    cell_counts = (
        Tiling.of(df, dimensions=3, cell_points=100)
        .with_cell(df)
        .groupBy("cell")
        .count()
    )
    sizes = [size for _, size in collect_tuples(cell_counts)]
    assert sum(sizes) == len(points) and max(sizes) <= 100


def test_similar_products_matches_brute_force(spark, data_dir):
    mart = brute_force.read_pandas_table(data_dir, "dm_product_nutrition")
    items = mart[mart.product_code.fillna("") != ""].sort_values(FEATURES)
    items = items.drop_duplicates("product_code")
    points = brute_force.fit_standardizer(mart[FEATURES])(items[FEATURES])
    expected = brute_force.neighbours(items.product_code, points, 5)
    actual = collect_tuples(similar_products(spark, data_dir))

    # Tied neighbours may swap ranks because of floating-point rounding in their distances.
    assert_rows_equal(
        *[[(row[0], row[1], row[3]) for row in rows] for rows in (actual, expected)]
    )
    points_by_code = dict(zip(items.product_code, points))
    assert len(
        {
            (code, neighbour_code)
            for code, _, neighbour_code, _ in actual
            if code != neighbour_code
        }
    ) == len(actual)
    for code, _, neighbour_code, distance in actual:
        assert distance == pytest.approx(
            np.linalg.norm(points_by_code[code] - points_by_code[neighbour_code])
        )


def test_similar_items_keeps_min_row_per_code_and_returns_all_pairs_for_small_input(
    spark,
):
    code_fat_pairs = [("a", 9), ("a", 0), ("b", 1), ("c", 5), (None, 0), ("", 0)]
    actual = find_similar_items(
        make_products_df(
            spark, [make_product_row(code, fat=fat) for code, fat in code_fat_pairs]
        ),
        NUTRITION,
    )
    expected = [
        ("a", 1, "b"),
        ("a", 2, "c"),
        ("b", 1, "a"),
        ("b", 2, "c"),
        ("c", 1, "b"),
        ("c", 2, "a"),
    ]
    assert_rows_equal(actual.drop("distance"), expected)
