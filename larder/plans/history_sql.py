"""DuckDB reference SQL for the queries in :mod:`larder.plans.history`."""

from larder.plans.shared_sql import per_feature

_RUNS = """(
    SELECT * FROM dm_kmeans_clusters
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY cluster_id) = 1)"""

TABLE_ROW_COUNTS = """
SELECT (SELECT count(*) FROM product_nutrition) AS source_rows,
       (SELECT count(*) FROM dm_product_nutrition) AS mart_rows,
       (SELECT count(*) FROM dm_kmeans_clusters) AS cluster_rows"""

LATEST_REFRESHES = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, run_id DESC) AS INT) AS place,
       run_id, rows_in_source, rows_in_mart, dropped_rows
FROM dm_refresh_log
QUALIFY place <= 3"""

LATEST_CLUSTERS = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, cluster_id, run_id DESC) AS INT) AS place,
       run_id, cluster_id, cluster_count, round(silhouette, 4) AS silhouette
FROM dm_kmeans_clusters
QUALIFY place <= 10"""

REFRESH_TREND = """
SELECT run_id, mart_table, created_at, lag(run_id) OVER mart AS previous_run_id,
       rows_in_source - lag(rows_in_source) OVER mart AS source_change,
       rows_in_mart - lag(rows_in_mart) OVER mart AS mart_change,
       dropped_rows / nullif(rows_in_source, 0) AS drop_share,
       lag(drop_share) OVER mart AS previous_drop_share
FROM dm_refresh_log
WINDOW mart AS (PARTITION BY mart_table ORDER BY created_at, run_id)"""

BEST_RUNS = f"""
SELECT source_table, k, count(*) AS runs, avg(silhouette) AS mean_silhouette,
       last(run_id ORDER BY silhouette, created_at, run_id) AS best_run_id,
       max(silhouette) AS best_silhouette,
       row_number() OVER (PARTITION BY source_table ORDER BY best_silhouette DESC, k) = 1
           AS is_best_k
FROM {_RUNS}
GROUP BY source_table, k"""

RUN_AUDIT = """
SELECT run_id, k, rows_for_training, cluster_rows, counted_rows,
       CASE WHEN counted_rows != rows_for_training OR NOT list_has_all(range(k), ids) THEN 'broken'
            WHEN cluster_rows < k THEN 'empty_clusters' ELSE 'complete' END AS status
FROM (SELECT run_id, arg_min(k, cluster_id) AS k,
             arg_min(rows_for_training, cluster_id) AS rows_for_training, count(*) AS cluster_rows,
             CAST(sum(cluster_count) AS BIGINT) AS counted_rows, list(cluster_id) AS ids
      FROM dm_kmeans_clusters
      GROUP BY run_id)"""

RUN_LINEAGE = f"""
SELECT run.run_id, refresh.run_id AS refresh_run_id,
       (epoch_us(run.created_at) - epoch_us(refresh.created_at)) // 1000000 AS age_seconds,
       refresh.rows_in_mart = run.rows_from_mart AS rows_match,
       (SELECT min(created_at) FROM dm_refresh_log AS newer
        WHERE newer.mart_table = run.source_table AND newer.created_at > run.created_at)
           AS stale_since
FROM {_RUNS} AS run
LEFT JOIN dm_refresh_log AS refresh
       ON refresh.mart_table = run.source_table AND refresh.created_at <= run.created_at
QUALIFY row_number() OVER (PARTITION BY run.run_id
                           ORDER BY refresh.created_at DESC, refresh.run_id DESC) = 1"""

_PROFILE_DISTANCE = per_feature(
    "pow(this.avg_{name} / ({high} - {low}) - earlier.avg_{name} / ({high} - {low}), 2)",
    " + ",
)

CLUSTER_MATCHES = f"""
WITH sequence AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY source_table ORDER BY created_at, run_id)
                       AS previous_run_id
    FROM {_RUNS})
SELECT this.run_id, this.cluster_id, previous_run_id, earlier.cluster_id AS previous_cluster_id,
       sqrt({_PROFILE_DISTANCE}) AS distance,
       this.cluster_count - earlier.cluster_count AS count_change
FROM dm_kmeans_clusters AS this
JOIN sequence USING (run_id)
LEFT JOIN dm_kmeans_clusters AS earlier
       ON earlier.run_id = previous_run_id AND isfinite({_PROFILE_DISTANCE})
WHERE previous_run_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY this.run_id, this.cluster_id
                           ORDER BY distance, earlier.cluster_id) = 1"""
