"""Tests for the requested and used capacity reports against hand-computed results."""

from datetime import date

import pytest

from larder.operators.usage import READING_SCHEMA
from larder.plans import usage
from tests.support import assert_rows_equal, timestamp_at, make_reading_row


@pytest.fixture
def report(run_on):
    def run_report(query, rows):
        rows_with_ids = [(reading_id, *row) for reading_id, row in enumerate(rows)]
        return run_on(query, pod_readings=(rows_with_ids, READING_SCHEMA))

    return run_report


def test_sample_is_fully_attributed_to_its_utc_day_unless_it_spans_a_gap(report):
    rows = [
        make_reading_row(-110, 0),
        make_reading_row(-100, 5),
        make_reading_row(500, 65, cpu_request="2"),
        make_reading_row(1101, 70),
        make_reading_row(1102, 71, memory_request="1G"),
    ]
    assert_rows_equal(
        report(usage.daily_resource_use, rows),
        [
            ("app", date(2025, 2, 28), 1, 5.0, 10.0, 5_120.0, 10_240.0),
            ("app", date(2025, 3, 1), 1, 60.0, 1_200.0, 307_200.0, 614_400.0),
        ],
    )


def test_imbalance_requires_two_executors_and_nonzero_usage(report):
    counters = {"a": (0, 3, 4, 4, 9), "b": (0, 1, 2, 2)}
    rows = [
        make_reading_row(*reading, pod=pod)
        for pod in counters
        for reading in enumerate(counters[pod])
    ]
    rows += [
        make_reading_row(second, 9 * second, pod="c", role="driver")
        for second in range(5)
    ]
    rows.append(make_reading_row(4, 10, clock=4.5))
    assert_rows_equal(report(usage.executor_imbalance, rows), [("app", 2, 1.25, 1.5)])


def test_peak_capacity_uses_earliest_peak_minute_and_counts_each_pod_once(report):
    rows = [
        make_reading_row(59, cpu_request="2"),
        make_reading_row(60, cpu_request="1", memory_request="2Gi"),
        make_reading_row(119, None, role=None, cpu_request="3"),
        make_reading_row(90, app="other", cpu_request="?"),
        make_reading_row(120, cpu_request="3"),
    ]
    expected = [(date(2025, 3, 1), timestamp_at(60), 2, 2, 3000, 3072)]
    assert_rows_equal(report(usage.peak_requested_capacity, rows), expected)


def test_pod_sizing_uses_discrete_p95_and_latest_requests(report):
    def make_increasing_readings(app, num_samples):
        """Build readings where the n-th sample uses n cores."""
        return [
            make_reading_row(n, n * (n + 1) / 2, app=app)
            for n in range(num_samples + 1)
        ]

    latest_reading = make_reading_row(
        21, 231, app="21", memory_mib=600, cpu_request="?"
    )
    assert_rows_equal(
        report(
            usage.size_pod_requests,
            [
                latest_reading,
                *make_increasing_readings("20", 20),
                *make_increasing_readings("21", 20),
            ],
        ),
        [
            ("20", "executor", 20, 10_500.0, 19_000.0, 512.0, 1000, 1024),
            ("21", "executor", 21, 11_000.0, 20_000.0, 600.0, None, 1024),
        ],
    )
