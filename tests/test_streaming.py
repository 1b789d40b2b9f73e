"""Tests that streaming jobs produce exactly-once output across restarts and failures after a batch write."""

import os
import time
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from larder.operators.mart import add_lineage_columns
from larder.operators.model import Scaler, SegmentModel
from larder.operators.usage import READING_SCHEMA
from larder.sources import filesystem
from larder.sources.tables import ParquetTable, stream_parquet
from larder.spec import NUTRITION
from larder.streaming import pod_memory
from larder.streaming.alerts import raise_memory_alerts, read_alerts
from larder.streaming.mart import MergeOnReadMart, apply_edit_stream
from larder.streaming.replay import replay_rows
from larder.streaming.segments import (
    StreamingKMeansState,
    load_latest_centres,
    train_streaming_kmeans,
    publish_profile,
)
from larder.streaming.sinks import (
    PartitionedTable,
    append_batch,
    foreach_batch,
    read_batches,
)
from larder.streaming.usage import (
    maintain_usage_windows,
    monitor_usage,
    read_samples,
    read_windows,
)
from larder.workspace import create_small_dataframe
from tests.support import (
    EDIT_SCHEMA,
    BASE_TIMESTAMP,
    PRODUCT_SCHEMA,
    assert_rows_equal,
    timestamp_at,
    make_product_row,
    make_products_df,
    make_reading_row,
    count_rows_read,
    settings,
    write_table,
)

# Uses fat as the only scaled feature, with one low-fat and one high-fat centre.
FAT_SEGMENT_MODEL = SegmentModel(
    Scaler(NUTRITION.features, (0.0,) * 6, (0.0, 1.0, 0.0, 0.0, 0.0, 0.0)),
    ((0.0,) * 6, (0.0, 80.0, 0.0, 0.0, 0.0, 0.0)),
)


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


def run_once(job):
    run_available_now(job())


@pytest.fixture
def run_twice(monkeypatch):
    """Return a runner that fails a job after its batch is written, then restarts it to replay the batch."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, process):
        def process_and_fail(batch_df, batch_id):
            process(batch_df, batch_id)
            raise OSError("lost")

        return original_foreach_batch(writer, process_and_fail)

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
            run_available_now(job())
        run_available_now(job())

    return run


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the input directory and returns a stream reading from it."""

    def append_rows(rows, schema):
        create_small_dataframe(spark, rows, schema).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        return stream_parquet(spark, f"{tmp_path}/inbox", schema)

    return append_rows


@pytest.fixture
def feed_readings(tmp_path, deliver, run_twice):
    """Return a function that runs a job on batches of readings and returns the output path."""

    def run_batches(job, *batches, run=run_twice):
        for batch_index, batch in enumerate(batches):
            rows_with_ids = [
                (100 * batch_index + row_index, *row)
                for row_index, row in enumerate(batch)
            ]
            run(
                partial(
                    job,
                    deliver(rows_with_ids, READING_SCHEMA),
                    f"{tmp_path}/out",
                    str(tmp_path),
                )
            )
        return f"{tmp_path}/out"

    return run_batches


def test_replay_delivers_rows_exactly_once_in_order(spark, tmp_path):
    batches = []

    def record_batch(batch_df, _):
        assert batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "900"
        batches.append(sorted(row.id for row in batch_df.collect()))

    with settings(spark, {"spark.sql.shuffle.partitions": "900"}):
        job = partial(foreach_batch, state_dir=str(tmp_path), process=record_batch)
        replay_rows(
            spark.range(100).repartition(3), str(tmp_path), job, "id", deliveries=4
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "900"
    assert len(batches) == 4 and sum(batches, []) == list(range(100))


def test_two_streams_append_to_one_table_without_overwriting_each_other(
    spark, tmp_path, deliver
):
    stream = deliver([(7,)], "x INT")
    write_batch = partial(append_batch, f"{tmp_path}/table")
    for name in ("first", "second"):
        run_available_now(foreach_batch(stream, f"{tmp_path}/{name}", write_batch))
    assert_rows_equal(read_batches(spark, f"{tmp_path}/table", "x INT"), [(7,), (7,)])


def test_merge_interrupted_during_publish_completes_on_retry(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(spark, f"{tmp_path}/table", "id BIGINT", "part")
    initial_df = spark.range(4).selectExpr("id", "id DIV 2 AS part")
    table.merge(initial_df, initial_df.union, f"{tmp_path}/staging", 0)
    new_df = spark.range(9, 10).selectExpr("id", "0L AS part")
    merge = partial(table.merge, new_df, new_df.union, f"{tmp_path}/staging", 1)
    original_move_into = filesystem.move_into

    def fail_on_move_into_table(spark, paths, target_dir):
        if target_dir == table.path:
            raise OSError("lost")
        original_move_into(spark, paths, target_dir)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(filesystem, "move_into", fail_on_move_into_table)
        merge()
    merge()
    assert_rows_equal(table.read(), [(0, 0), (1, 0), (9, 0), (2, 1), (3, 1)])


def test_baselines_persist_across_batches_and_late_readings_are_dropped(
    spark, feed_readings
):
    path = feed_readings(
        monitor_usage,
        [
            make_reading_row(0, 0),
            make_reading_row(10, 5),
            make_reading_row(0, 0, pod="quiet"),
        ],
        [
            make_reading_row(5, 1),
            make_reading_row(10, 5),
            make_reading_row(20, 6),
            make_reading_row(15, 0),
            make_reading_row(30, 0),
        ],
        [make_reading_row(40, 2), make_reading_row(40, 4, pod="quiet")],
    )
    samples = read_samples(spark, path).select("reading_id", "cpu_millicores")
    assert_rows_equal(samples, [(1, 500.0), (102, 100.0), (200, 200.0), (201, 100.0)])


@pytest.mark.parametrize(
    ("options", "samples"),
    [
        ({}, 1),
        ({"forget_after": timedelta(hours=1)}, 1),
        ({"forget_after": timedelta(0)}, 0),
    ],
)
def test_pod_state_ttl_is_opt_in_and_ignores_event_time_of_other_pods(
    spark, feed_readings, options, samples
):
    batches = [make_reading_row(0, 0), make_reading_row(40 * 86_400, pod="ahead")], [
        make_reading_row(10, 1)
    ]
    path = feed_readings(partial(monitor_usage, **options), *batches, run=run_once)
    assert read_samples(spark, path).count() == samples


def test_batch_writes_state_only_for_its_pods_and_snapshots_retain_inactive_pods(
    spark, tmp_path, feed_readings, monkeypatch
):
    monkeypatch.setattr(pod_memory, "BATCHES_PER_SNAPSHOT", 2)
    batches = [
        [make_reading_row(0, 0), make_reading_row(0, 0, pod="quiet")],
        [make_reading_row(1, 1)],
        [make_reading_row(2, None)],
        [make_reading_row(3, 2)],
        [make_reading_row(4, 4)],
        [make_reading_row(5, 1, pod="quiet")],
    ]
    path = feed_readings(monitor_usage, *batches, run=run_once)
    rates = read_samples(spark, path).select("cpu_millicores")
    assert_rows_equal(rates, [(1000.0,), (500.0,), (2000.0,), (200.0,)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/pods/5").select("pod"), [("quiet",)]
    )


def test_readings_batch_is_scanned_once(spark, feed_readings):
    batch = [make_reading_row(second, pod=str(second % 3)) for second in range(5_000)]
    rows_read = count_rows_read(
        spark, lambda: feed_readings(monitor_usage, batch, run=run_once)
    )
    assert 5_000 <= rows_read < 6_000


def test_late_sample_rewrites_only_its_hourly_partition(spark, feed_readings):
    files_by_run = []

    def run_and_record_files(job):
        run_once(job)
        files_by_run.append(set(read_windows(spark, job.args[1]).inputFiles()))

    first_batch = [
        make_reading_row(0, pod="slow"),
        make_reading_row(0),
        make_reading_row(1),
        make_reading_row(4_000),
        make_reading_row(8_000),
    ]
    feed_readings(
        maintain_usage_windows,
        first_batch,
        [make_reading_row(2, pod="slow")],
        run=run_and_record_files,
    )
    assert (
        len(files_by_run[0]),
        len(files_by_run[1]),
        len(files_by_run[0] & files_by_run[1]),
    ) == (3, 3, 2)


def test_windows_count_each_sample_once_regardless_of_lateness(spark, feed_readings):
    path = feed_readings(
        maintain_usage_windows,
        [
            make_reading_row(0, 0),
            make_reading_row(100, 100),
            make_reading_row(90_000, 100),
            make_reading_row(0, 0, pod="slow"),
        ],
        [
            make_reading_row(299, 0, pod="slow", memory_mib=1024),
            make_reading_row(300, 0, pod="slow", cpu_request="0"),
        ],
    )
    assert_rows_equal(
        read_windows(spark, path).drop("app"),
        [
            (timestamp_at(0), 2, 50.0, 75.0, 1024.0),
            (timestamp_at(300), 1, None, 50.0, 512.0),
            (timestamp_at(90_000), 1, 0.0, 50.0, 512.0),
        ],
    )


def test_alert_fires_again_only_after_memory_drops_below_reset_threshold(
    spark, feed_readings
):
    def make_memory_readings(second_pct_pairs):
        return [
            make_reading_row(second, memory_mib=pct, memory_request="100Mi")
            for second, pct in second_pct_pairs
        ]

    path = feed_readings(
        raise_memory_alerts,
        make_memory_readings([(0, 89), (1, 90), (2, 95), (3, 80)]),
        make_memory_readings([(3, 10), (2, 10), (4, 99), (5, 79), (6, 85)]),
        make_memory_readings([(7, 91), (8, 10), (9, 92)]),
    )
    alerts = read_alerts(spark, path).select("polled_at", "memory_pct")
    assert_rows_equal(
        alerts,
        [(timestamp_at(1), 90.0), (timestamp_at(7), 91.0), (timestamp_at(9), 92.0)],
    )


@pytest.mark.parametrize("fold_every", [2, 256])
def test_late_edit_does_not_undo_delete_and_only_compaction_rewrites_mart(
    spark, tmp_path, deliver, run_twice, fold_every
):
    products_df = make_products_df(
        spark,
        [
            make_product_row("gone"),
            make_product_row("kept"),
            make_product_row("edited"),
            make_product_row(None),
        ],
    )
    table = write_table(
        add_lineage_columns(products_df, "source", BASE_TIMESTAMP), tmp_path, "mart"
    )
    mart = MergeOnReadMart(table, f"{tmp_path}/winners", fold_every)
    batches = [
        [
            (1, timestamp_at(20), True, *make_product_row("gone")),
            (2, timestamp_at(20), False, *make_product_row("edited", fat=2)),
        ],
        [
            (3, timestamp_at(10), False, *make_product_row("gone")),
            (4, timestamp_at(30), False, *make_product_row("new", fat=3)),
        ],
        [
            (5, timestamp_at(10), False, *make_product_row("edited", fat=9)),
            (6, timestamp_at(10), False, *make_product_row(None)),
        ],
    ]
    for batch in batches:
        run_twice(
            partial(apply_edit_stream, deliver(batch, EDIT_SCHEMA), mart, str(tmp_path))
        )
    expected = [("kept", 1.0), ("edited", 2.0), ("new", 3.0), (None, 1.0)]
    assert_rows_equal(mart.read().select("product_code", "fat_100g"), expected)
    assert bool(table.superseded()) == (fold_every <= len(batches))
    assert spark.read.parquet(mart.edits_path).count() <= 5


def test_profile_is_updated_after_each_batch(spark, tmp_path, deliver, run_twice):
    profile = ParquetTable(spark, str(tmp_path), "profile")
    expected_by_batch = {
        (1, 3, None): [(0, 2, 2.0)],
        (5, 90, 101): [(0, 3, 3.0), (1, 1, 90.0)],
    }
    for fat_values, expected in expected_by_batch.items():
        stream = deliver(
            [make_product_row(fat=fat) for fat in fat_values], PRODUCT_SCHEMA
        )
        run_twice(
            partial(publish_profile, stream, FAT_SEGMENT_MODEL, profile, str(tmp_path))
        )
        assert_rows_equal(
            profile.read().select("cluster_id", "cluster_count", "avg_fat_100g"),
            expected,
        )


def test_centres_are_exponentially_weighted_means_of_assigned_rows(
    spark, tmp_path, deliver, run_twice
):
    initial_state = StreamingKMeansState.starting_from(FAT_SEGMENT_MODEL, weight=4.0)
    for fat_values in [(6, 10, None), (10, 10)]:
        stream = deliver(
            [make_product_row(fat=fat) for fat in fat_values], PRODUCT_SCHEMA
        )
        run_twice(
            partial(
                train_streaming_kmeans,
                stream,
                initial_state,
                str(tmp_path),
                decay=0.5,
                max_pull=1,
            )
        )
    final_state = load_latest_centres(spark, initial_state, str(tmp_path))
    assert [centre[1] for centre in final_state.model.centres] == [7.0, 80.0]
    assert (final_state.weights, final_state.rows_seen) == ((4.0, 1.0), (4, 0))


def test_centre_update_is_capped_for_large_batch(spark, tmp_path, deliver):
    initial_state = StreamingKMeansState.starting_from(FAT_SEGMENT_MODEL, weight=1.0)
    run_available_now(
        train_streaming_kmeans(
            deliver([make_product_row(fat=20)] * 100, PRODUCT_SCHEMA),
            initial_state,
            str(tmp_path),
        )
    )
    assert (
        load_latest_centres(spark, initial_state, str(tmp_path)).model.centres[0][1]
        == 5.0
    )
