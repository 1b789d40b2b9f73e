"""Tests for scaling, cluster assignment, scoring, model persistence and sampling on small datasets."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.errors import TrainingDataError
from larder.operators.comparison import adjusted_rand_index
from larder.operators.kmeans import (
    KMeansSettings,
    describe_clusters,
    fit_models,
    refine_model,
)
from larder.operators.model import Scaler, SegmentModel, fit_scaler
from larder.operators.sampling import sample_rows
from larder.operators.segments import find_outliers
from larder.sources import models
from larder.sources.tables import ParquetTable
from larder.workspace import create_small_dataframe
from tests.support import (
    BASE_TIMESTAMP,
    NAN,
    assert_rows_equal,
    settings,
    collect_tuples,
)


def make_1d_model(*centres):
    return SegmentModel(
        Scaler(("x",), (0.0,), (1.0,)), tuple((float(c),) for c in centres)
    )


def make_1d_points_df(spark, *values):
    return create_small_dataframe(spark, [(value,) for value in values], "x DOUBLE")


def test_scaler_uses_sample_stddev_and_scales_constant_features_to_zero(spark):
    df = create_small_dataframe(
        spark, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "x DOUBLE, c DOUBLE"
    )
    scaler, count = fit_scaler(df, ["x", "c"])
    assert count == 3
    assert_rows_equal(
        scaler.transform(df).select(scaler.columns),
        [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)],
    )
    assert fit_scaler(df.limit(1), ["x"])[0].stds == (0.0,)
    constant_df = spark.range(1000, numPartitions=7).selectExpr("0.1D AS c")
    assert fit_scaler(constant_df, ["c"])[0].stds == (0.0,)


def test_fit_scaler_rejects_missing_values(spark):
    with pytest.raises(TrainingDataError, match="2 of 3 rows"):
        fit_scaler(make_1d_points_df(spark, 1, None, NAN), ["x"])


def test_assign_breaks_ties_by_lowest_cluster_id(spark):
    assigned_df = (
        make_1d_model(2, 0, 2).assign(make_1d_points_df(spark, 1, 2, -3)).drop("z_x")
    )
    assert_rows_equal(assigned_df, [(1.0, 0, 1.0), (2.0, 0, 0.0), (-3.0, 1, 3.0)])


@pytest.mark.parametrize("k", [4, 40], ids=["generated_code", "numpy"])
def test_assign_selects_nearest_centre_ignoring_missing_features(spark, k):
    rng = np.random.default_rng(k)
    values = rng.normal(size=(300, 3))
    centres = rng.normal(size=(k, 3))
    values[::7, 1] = NAN
    scaler = Scaler(("x", "y", "z"), (0.0,) * 3, (1.0,) * 3)
    model = SegmentModel(scaler, tuple(map(tuple, centres.tolist())))
    df = create_small_dataframe(spark, values.tolist(), "x DOUBLE, y DOUBLE, z DOUBLE")
    distances = np.sqrt(np.nansum((values[:, None] - centres) ** 2, axis=2))
    expected = zip(
        values[:, 0], distances.argmin(axis=1).tolist(), distances.min(axis=1)
    )
    assert_rows_equal(
        model.assign(df).select("x", "cluster_id", "distance"), list(expected)
    )


def test_fewer_distinct_points_than_k_yields_one_cluster_per_point(spark):
    df = make_1d_points_df(spark, *[1, 2, 7] * 4)
    for model in fit_models(df, ["x"], [KMeansSettings(k=4), KMeansSettings(k=5)]):
        assert sorted(cluster.means[0] for cluster in describe_clusters(df, model)) == [
            1,
            2,
            7,
        ]


def test_refine_model_preserves_cluster_ids_and_empty_cluster_centres(spark):
    model, iterations = refine_model(
        make_1d_points_df(spark, 0, 2, 10, 12), make_1d_model(9, 999, 3)
    )
    assert (model, iterations) == (make_1d_model(11, 999, 1), 2)


def test_equidistant_points_are_not_outliers(spark):
    df = make_1d_points_df(spark, *[0.1] * 999, *[50] * 30, 59, 200).repartition(7)
    assert_rows_equal(
        find_outliers(make_1d_model(0, 50, 199).assign(df), ["x"]).select("x"),
        [(59.0,)],
    )


def test_adjusted_rand_index_is_invariant_to_label_permutation():
    assert adjusted_rand_index(np.array([[0, 5], [7, 0]])) == 1
    assert adjusted_rand_index(np.array([[9, 0], [0, 0]])) == 1
    assert adjusted_rand_index(np.array([[1, 1], [1, 1]])) == -0.5


def test_save_model_round_trips_exactly_and_overwrites_previous_model(spark, tmp_path):
    model = SegmentModel(
        Scaler(("b", "a"), (0.1, 1 / 3), (0.0, 1e-300)), ((0.1 + 0.2, -7.0),)
    )
    for model_to_save in (make_1d_model(1, 2), model):
        models.save_model(spark, model_to_save, f"{tmp_path}/model")
    assert models.load_model(spark, f"{tmp_path}/model") == model


def test_save_model_to_directory_fails_and_preserves_contents(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(Exception, match="directory"):
        models.save_model(spark, make_1d_model(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "kept"


def test_register_model_retains_previous_versions(spark, tmp_path):
    registry = ParquetTable(spark, str(tmp_path), "models")
    first = make_1d_model(1)
    second = make_1d_model(2, 3)
    assert [
        models.register_model(registry, model, BASE_TIMESTAMP)
        for model in (first, second)
    ] == [1, 2]
    assert [*models.iter_model_batches(registry.read(), ["x"], size=1)] == [
        {2: second},
        {1: first},
    ]
    assert models.load_latest_model(registry.read(), ["x"]) == second
    with pytest.raises(ValueError, match="don't fit"):
        models.load_latest_model(registry.read(), ["x", "y"])


def test_sampling_is_independent_of_file_splits(spark, tmp_path):
    path = f"{tmp_path}/rows"
    df = spark.range(40_000, numPartitions=2).selectExpr("if(id % 2 = 0, -1, id) AS x")
    df.write.option("parquet.block.size", 20_000).parquet(path)

    def collect_sample(seed):
        return sorted(collect_tuples(sample_rows(spark.read.parquet(path), 0.25, seed)))

    sampled_rows = collect_sample(42)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert collect_sample(42) == sampled_rows
    assert collect_sample(43) != sampled_rows
    assert sampled_rows.count((-1,)) == pytest.approx(5000, abs=300)
    assert len(sampled_rows) == pytest.approx(10_000, abs=430)


def test_files_with_same_name_are_sampled_independently_regardless_of_table_path(
    spark, tmp_path
):
    samples = []
    for table in ("here", "else where"):
        for folder in range(30):
            (path := tmp_path / table / f"folder={folder}").mkdir(parents=True)
            pq.write_table(pa.table({"x": range(10)}), path / "data.parquet")
        samples.append(
            sorted(
                collect_tuples(
                    sample_rows(spark.read.parquet(str(path.parent)), 0.25, 42)
                )
            )
        )
    assert samples[0] == samples[1] and {x for x, _ in samples[0]} == set(range(10))


def test_sampling_handles_boundary_and_out_of_range_fractions(spark):
    df = spark.range(1000)
    assert sample_rows(df, 1, 42) is df and sample_rows(df, 1.5, 42) is df
    assert sample_rows(df, 0, 42).isEmpty()
    assert sample_rows(df, 0.5, 42).count() == pytest.approx(500, abs=80)
    with pytest.raises(ValueError, match="negative"):
        sample_rows(df, -0.1, 42)
