"""Tests for run and version history reports, using hand-computed expected values."""

from larder.plans import history
from tests.support import (
    PRODUCT_SCHEMA,
    assert_rows_equal,
    timestamp_at,
    make_product_row,
)

CLUSTER_SCHEMA = """run_id STRING, cluster_id INT, created_at TIMESTAMP, source_table STRING, k INT,
    silhouette DOUBLE, cluster_count BIGINT, rows_for_training BIGINT, rows_from_mart BIGINT"""


def make_refresh_row(run_id, second, mart="m", rows_read=10, rows_kept=8):
    return (
        run_id,
        "source",
        mart,
        rows_read,
        rows_kept,
        rows_read - rows_kept,
        timestamp_at(second),
    )


def make_cluster_row(
    run_id, cluster_id=0, second=0, mart="m", k=2, silhouette=0.5, count=4, total_rows=8
):
    return (
        run_id,
        cluster_id,
        timestamp_at(second),
        mart,
        k,
        silhouette,
        count,
        total_rows,
        total_rows,
    )


def test_row_counts_include_duplicate_and_null_rows(run_on):
    actual = run_on(
        history.verify_row_counts,
        product_nutrition=(
            [make_product_row(), make_product_row(), (None,) * 9],
            PRODUCT_SCHEMA,
        ),
        dm_product_nutrition=([make_product_row()], PRODUCT_SCHEMA),
        dm_kmeans_clusters=([], CLUSTER_SCHEMA),
    )
    assert_rows_equal(actual, [(3, 1, 0)])


def test_latest_cluster_results_interleave_tied_runs_and_truncate_at_row_limit(run_on):
    rows = [
        *[make_cluster_row("a", n, 5, silhouette=0.12345) for n in (0, 1)],
        *[make_cluster_row("b", n, 5, silhouette=-0.12345) for n in (0, 1)],
        *[make_cluster_row("old", n) for n in range(9)],
    ]
    actual = run_on(
        history.latest_cluster_results, dm_kmeans_clusters=(rows, CLUSTER_SCHEMA)
    )
    latest_rows = [
        ("b", 0, 4, -0.1235),
        ("a", 0, 4, 0.1235),
        ("b", 1, 4, -0.1235),
        ("a", 1, 4, 0.1235),
    ]
    expected = latest_rows + [("old", n, 4, 0.5) for n in range(6)]
    assert_rows_equal(actual, [(rank, *row) for rank, row in enumerate(expected, 1)])


def test_best_cluster_runs_count_each_run_once_and_break_ties_by_latest_run_and_smallest_k(
    run_on,
):
    rows = [
        make_cluster_row("z", second=1, silhouette=0.75),
        make_cluster_row("a", second=2, silhouette=0.75),
        make_cluster_row("b", second=2, silhouette=0.75),
        make_cluster_row("poor", 1, silhouette=-0.25),
        make_cluster_row("poor", 2, silhouette=0.99),
        make_cluster_row("three", k=3, silhouette=0.75),
    ]
    actual = run_on(
        history.best_cluster_runs, dm_kmeans_clusters=(rows, CLUSTER_SCHEMA)
    )
    assert_rows_equal(
        actual,
        [("m", 2, 4, 0.5, "b", 0.75, True), ("m", 3, 1, 0.75, "three", 0.75, False)],
    )


def test_audit_distinguishes_empty_clusters_from_broken_runs(run_on):
    cluster_ids = {"whole": (0, 1), "half": (0,), "beyond": (0, 2), "negative": (-1, 0)}
    rows = [
        make_cluster_row(run_id, n)
        for run_id in cluster_ids
        for n in cluster_ids[run_id]
    ] + [make_cluster_row("one", count=8)]
    assert_rows_equal(
        run_on(
            history.audit_cluster_history, dm_kmeans_clusters=(rows, CLUSTER_SCHEMA)
        ),
        [
            ("whole", 2, 8, 2, 8, "complete"),
            ("one", 2, 8, 1, 8, "empty_clusters"),
            ("half", 2, 8, 1, 4, "broken"),
            ("beyond", 2, 8, 2, 8, "broken"),
            ("negative", 2, 8, 2, 8, "broken"),
        ],
    )
