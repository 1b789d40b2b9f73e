"""Tests for utilisation metrics and sample files, using cases small enough to verify by hand."""

import pytest

from larder.jobs.usage import report_collected_usage, report_usage
from larder.operators import capacity, usage
from larder.operators.sample_lines import SAMPLE_FIELDS, audit_sample_files
from larder.sources.sample_files import (
    append_sample_files,
    read_sample_files,
    read_valid_collector_samples,
)
from tests.support import (
    make_archive_df,
    assert_rows_equal,
    timestamp_at,
    make_reading_row,
    make_readings_df,
    count_rows_read,
    write_table,
)


def test_percentages_are_ratios_of_sums_and_counter_reset_sets_new_baseline(
    spark, tmp_path
):
    pod_a_rows = [
        make_reading_row(second, cpu) for second, cpu in enumerate([0, 0.5, 0.1, 1.3])
    ]
    pod_b_rows = [
        make_reading_row(second, cpu, pod="b", cpu_request="500m")
        for second, cpu in enumerate([0, 0.4, 0.5, 0.8])
    ]
    readings_df = make_readings_df(spark, pod_a_rows + pod_b_rows)
    polls_df = usage.aggregate_polls(usage.samples(readings_df))
    assert_rows_equal(
        polls_df.select("polled_at", "samples", "cpu_millicores", "cpu_pct"),
        [
            (timestamp_at(1), 2, 900.0, 60.0),
            (timestamp_at(2), 1, 100.0, 20.0),
            (timestamp_at(3), 2, 1500.0, 100.0),
        ],
    )
    assert_rows_equal(
        report_usage(readings_df, str(tmp_path)), [("app", 3, 60.0, 100.0, 50.0, 50.0)]
    )


def test_report_usage_is_idempotent_and_appends_new_samples(spark, tmp_path):
    for start in (0, 0, 100):
        report_usage(
            make_readings_df(
                spark, [make_reading_row(start), make_reading_row(start + 1)]
            ),
            str(tmp_path),
        )
    assert_rows_equal(
        read_sample_files(spark, str(tmp_path)).select("polled_at"),
        [(timestamp_at(1),), (timestamp_at(101),)],
    )


def test_skips_malformed_line_with_thousands_of_concatenated_records(spark, tmp_path):
    # This line is synthetic test data.
    valid_line = "2025-02-01T09:30:00+0300,app,a,executor,300,100,1000,400,,"
    (tmp_path / "a.csv").write_text(
        "\n".join([",".join(SAMPLE_FIELDS), valid_line * 3_000, valid_line])
    )
    assert read_valid_collector_samples(spark, str(tmp_path)).count() == 1


@pytest.mark.parametrize(
    ("report", "scans"), [(usage.samples, 2), (usage.audit_readings, 3)]
)
def test_readings_scan_count_without_pod_skew(spark, tmp_path, report, scans):
    readings_df = make_readings_df(
        spark, [make_reading_row(n, pod=str(n % 100)) for n in range(2_000)]
    )
    table_df = write_table(readings_df, tmp_path, "readings").read()
    assert count_rows_read(spark, lambda: report(table_df).collect()) == scans * 2_000


def test_audit_accounts_for_every_reading(spark):
    readings_df = make_readings_df(
        spark,
        [
            make_reading_row(0, 0),
            make_reading_row(4000, 3),
            make_reading_row(2000, 1),
            make_reading_row(4000, 3),
            make_reading_row(4001, None),
            make_reading_row(4002, 9, role=""),
            make_reading_row(4003, 4, clock=3999),
            make_reading_row(4004, 0),
        ],
    )
    assert_rows_equal(
        usage.samples(readings_df).select("reading_id", "cpu_millicores"),
        [(2, 0.5), (1, 1.0)],
    )
    assert_rows_equal(usage.audit_readings(readings_df), [("app", 8, 2, 1, 2, 1, 2, 1)])


def test_runs_end_at_gaps_of_more_than_ten_minutes(spark):
    readings_df = make_readings_df(
        spark,
        [make_reading_row(second) for second in (0, 1, 601, 1201, 1802, 9000, 9001)],
    )
    runs_df = usage.summarize_app_runs(
        usage.aggregate_polls(usage.samples(readings_df))
    )
    assert_rows_equal(
        runs_df.select("run_no", "started_at", "ended_at", "polls"),
        [
            (1, timestamp_at(1), timestamp_at(1201), 3),
            (2, timestamp_at(1802), timestamp_at(1802), 1),
            (3, timestamp_at(9000), timestamp_at(9001), 2),
        ],
    )


def test_overload_episodes_span_periods_and_end_at_gaps_or_non_overloaded_samples(
    spark,
):
    cores_by_interval_end = {
        590: 2,
        1190: 3,
        1790: 2,
        1801: 2,
        1802: 1,
        1803: 2,
        1804: 2,
        1805: 2,
        1806: 1,
    }
    cores_by_interval_end |= {1807: 2, 1808: 2, 2409: 2, 2410: 2}
    rows = [make_reading_row(0, 0)]
    clock = 0
    cpu_counter = 0
    for second, cores in cores_by_interval_end.items():
        clock, cpu_counter = second, cpu_counter + cores * (second - clock)
        rows.append(make_reading_row(clock, cpu_counter))
    assert_rows_equal(
        capacity.overload_episodes(make_readings_df(spark, rows)).drop("app", "pod"),
        [
            (1, timestamp_at(590), timestamp_at(1801), 4, 300.0),
            (6, timestamp_at(1803), timestamp_at(1805), 3, 200.0),
        ],
    )


def test_sample_files_round_trip_app_names_with_special_characters(spark, tmp_path):
    apps = [
        "plain",
        "",
        " padded ",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "#",
    ]
    rows = [
        make_reading_row(second, second, app=app, cpu_request="?")
        for app in apps
        for second in (0, 3)
    ]
    samples_df = usage.samples(make_readings_df(spark, rows))
    append_sample_files(samples_df, str(tmp_path))
    assert_rows_equal(
        read_sample_files(spark, str(tmp_path)), samples_df.drop("reading_id")
    )

    csv_text = "".join(path.read_text() for path in tmp_path.glob("*.csv"))
    assert csv_text.startswith(",".join(SAMPLE_FIELDS) + "\n")
    assert (
        "\n2025-03-01T00:00:03+0000,plain,a,executor,1000.0,512.0,,1024,,50.0\n"
        in csv_text
    )


def test_skips_malformed_lines_in_collector_files(spark, tmp_path):
    # Both the valid and malformed lines are synthetic test data.
    valid_line = "2025-02-01T09:30:00+0300,app,a,executor,300,100,1000,400,,junk"
    same_poll_line = '2025-02-01T06:30:00+0000,app,"b,,600,100,500,400,1,'
    malformed_lines = [
        "",
        valid_line[:-5],
        valid_line + ",",
        valid_line[:30] + valid_line,
        valid_line.replace("02-01", "02-30"),
        valid_line.replace("+0300", "Z"),
        valid_line.replace(",app,", ",,"),
        valid_line.replace(",300,", ",NaN,"),
        valid_line.replace(",400,", ",,"),
    ]
    unallocated_line = "2025-02-01T09:31:00+0300,app,a,executor,300,100,0,400,,"
    header = ",".join(SAMPLE_FIELDS)
    lines_by_file = {
        "a.csv": [header, valid_line, *malformed_lines],
        "b.csv": [header, same_poll_line, unallocated_line],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    assert read_valid_collector_samples(spark, str(tmp_path)).count() == 3
    assert_rows_equal(
        report_collected_usage(spark, str(tmp_path)),
        [("app", 1, 60.0, 60.0, 25.0, 25.0)],
    )

    audit_df = audit_sample_files(make_archive_df(spark, lines_by_file)).drop(
        "first_poll", "last_poll"
    )
    assert_rows_equal(
        audit_df, [("a.csv", 1, 1, 2, 2, 1, 2, 1), ("b.csv", 0, 0, 0, 0, 0, 0, 2)]
    )


def test_recommended_requests_round_up_to_step_size_to_meet_targets(spark):
    busy_rows = [
        make_reading_row(second, 0.61 * second, memory_mib=400 + second)
        for second in (0, 10, 20)
    ]
    idle_rows = [
        make_reading_row(second, app="idle", memory_mib=0, memory_request="1G")
        for second in (0, 10)
    ]
    sizing_df = capacity.request_sizing(make_readings_df(spark, busy_rows + idle_rows))
    assert_rows_equal(
        capacity.recommend_requests(sizing_df).drop("role"),
        [
            ("app", 2, "825m", "544Mi", -175, -480),
            ("idle", 1, "25m", "32Mi", -975, None),
        ],
    )
