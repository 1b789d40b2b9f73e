"""Tests for the clustering job, its restartable pipeline and the CLI."""

import csv
import json

import pytest
from pyspark.ml import PipelineModel

from larder import cli
from larder.operators.kmeans import KMeansSettings
from larder.operators.model import Scaler, SegmentModel
from larder.operators.sample_lines import SAMPLE_FIELDS
from larder.operators.segments import compute_cluster_profile
from larder.sources.models import load_model, register_model
from larder.sources.tables import ParquetTable, read_table
from tests.support import (
    EXPORT_HEADER,
    FEATURES,
    BASE_TIMESTAMP,
    assert_rows_equal,
    make_product_row,
    make_products_df,
    make_reading_row,
    make_readings_df,
    write_table,
)

TWO_CLUSTER_SETTINGS = KMeansSettings(k=2)
LOW_AND_HIGH_FAT_PRODUCTS = [make_product_row(fat=fat) for fat in (1, 2, 3, 90, 92)]


@pytest.fixture
def history(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path), "history")


@pytest.fixture
def export(tmp_path):
    lines = [
        "\t".join(map(str, row))
        for row in [*LOW_AND_HIGH_FAT_PRODUCTS, make_product_row(salt=25)]
    ]
    path = tmp_path / "export.tsv"
    path.write_text("\n".join([EXPORT_HEADER, *lines]))
    return str(path)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_pipeline_commands_run_individually(spark, tmp_path, export, capsys):
    folder_args = ["--folder", str(tmp_path)]
    run_args = [*folder_args, "--output-dir", str(tmp_path), "--run-id", "by-hand"]
    cli.main(["load", export, *folder_args])
    cli.main(["refresh", *run_args, "--quarantine-table", "rejects"])
    cli.main(["cluster", *run_args, "--k", "2"])
    assert "rows_read=6, rows_written=6" in capsys.readouterr().out

    cli.main(["status", *folder_args])
    assert capsys.readouterr().out.count("by-hand") == 3
    assert read_table(spark, str(tmp_path), "rejects").count() == 1
    with pytest.raises(SystemExit, match="already in 'dm_refresh_log'"):
        cli.main(["refresh", *run_args])


def test_choose_and_assign_commands(spark, tmp_path):
    write_table(
        make_products_df(spark, LOW_AND_HIGH_FAT_PRODUCTS),
        tmp_path,
        "dm_product_nutrition",
    )
    path_args = [f"{tmp_path}/model", "--folder", str(tmp_path)]
    cli.main(["choose", *path_args, "--k", "3", "2"])
    cli.main(["assign", *path_args])
    assignments_df = read_table(spark, str(tmp_path), "dm_product_segments")
    assert_rows_equal(
        assignments_df.groupBy("cluster_id").count().select("count"), [(3,), (2,)]
    )


def test_commands_support_custom_dataset_spec(spark, tmp_path):
    # The columns are named after SQL keywords on purpose.
    (tmp_path / "spec.toml").write_text(
        'text_columns = ["select"]\nfeatures = ["from"]\nranges.from = [0, 100]'
    )
    (tmp_path / "in.csv").write_text("select;from\na;1\nb;2,5\nc;90\nd;101")
    common_args = ["--folder", str(tmp_path), "--spec", f"{tmp_path}/spec.toml"]
    run_args = ["--separator", ";", "--output-dir", str(tmp_path), "--k", "2"]
    cli.main(["run", f"{tmp_path}/in.csv", *common_args, *run_args])
    clusters_df = read_table(spark, str(tmp_path), "dm_kmeans_clusters")
    assert_rows_equal(
        clusters_df.select("cluster_count", "avg_from"), [(2, 1.75), (1, 90.0)]
    )

    edit_exprs = ["id AS edit_id", "now() AS edited_at", "false AS is_deleted"]
    write_table(
        spark.range(1).selectExpr(*edit_exprs, "'a' AS `select`", "7 AS `from`"),
        tmp_path,
        "edits",
    )
    cli.main(["history", *common_args, "--edits-table", "edits"])
    assert read_table(spark, str(tmp_path), "dm_product_history").count() == 4
    cli.main(["merge", *common_args, "--edits-table", "edits"])
    mart_df = read_table(spark, str(tmp_path), "dm_product_nutrition")
    assert_rows_equal(
        mart_df.select("select", "from"), [("a", 7.0), ("b", 2.5), ("c", 90.0)]
    )


def test_usage_command(spark, tmp_path):
    write_table(
        make_readings_df(spark, [make_reading_row(0, 0), make_reading_row(2, 1)]),
        tmp_path,
        "counters",
    )
    cli.main(
        [
            "usage",
            f"{tmp_path}/samples",
            "--folder",
            str(tmp_path),
            "--readings-table",
            "counters",
        ]
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), "app_usage"),
        [("app", 1, 50.0, 50.0, 50.0, 50.0)],
    )


def test_monitor_command_resumes_and_usage_command_summarises_its_output(
    spark, tmp_path
):
    input_dir = f"{tmp_path}/in"
    samples_dir = tmp_path / "samples"
    folder_args = ["--folder", str(tmp_path)]
    readings_df = make_readings_df(
        spark, [make_reading_row(0, 0), make_reading_row(2, 1), make_reading_row(4, 3)]
    )
    for batch_filter in ("reading_id < 2", "reading_id = 2"):
        readings_df.filter(batch_filter).write.parquet(input_dir, mode="append")
        cli.main(
            [
                "monitor",
                input_dir,
                str(samples_dir),
                *folder_args,
                "--state-dir",
                f"{tmp_path}/state",
            ]
        )
    cli.main(["usage", str(samples_dir), *folder_args, "--report-table", "again"])
    for report_table in ("app_usage", "again"):
        assert_rows_equal(
            read_table(spark, str(tmp_path), report_table),
            [("app", 2, 75.0, 100.0, 50.0, 50.0)],
        )
    file_contents = {path.read_text() for path in samples_dir.glob("*/part-*")}
    expected_line = (
        "2025-03-01T00:00:02+0000,app,a,executor,500.0,512.0,1000,1024,50.0,50.0"
    )
    assert f"{','.join(SAMPLE_FIELDS)}\n{expected_line}\n" in file_contents


def test_export_command(spark, tmp_path):
    mart = write_table(
        make_products_df(spark, LOW_AND_HIGH_FAT_PRODUCTS),
        tmp_path,
        "dm_product_nutrition",
    )
    model = SegmentModel.of(Scaler(tuple(FEATURES), (0.0,) * 6, (1.0,) * 6), [[0] * 6])
    register_model(
        ParquetTable(spark, str(tmp_path), "kmeans_models"), model, BASE_TIMESTAMP
    )
    cli.main(["export", f"{tmp_path}/models", "--folder", str(tmp_path)])
    assignments_df = PipelineModel.load(f"{tmp_path}/models/model-1").transform(
        mart.read()
    )
    assert_rows_equal(assignments_df.select("cluster_id"), [(0,)] * 5)
