"""DuckDB reference SQL for the backfills in :mod:`larder.plans.streams`.

The streamed mart query omits ``refreshed_at`` because it is each micro-batch's processing time.
"""

from larder.plans.exports_sql import LOADED_PRODUCTS
from larder.plans.segments_sql import build_assignment_query
from larder.plans.shared_sql import FEATURE_MEANS, IS_VALID, VALID_SOURCE_ROWS
from larder.plans.usage_sql import (
    ALLOCATED_READINGS,
    IS_USABLE,
    SAMPLE_COLUMNS,
    build_samples_query,
    build_app_summary_query,
)

STREAMED_MART = f"""
SELECT *, 'export_lines' AS source_table FROM ({LOADED_PRODUCTS}) WHERE {IS_VALID}"""

SOURCE_SEGMENT_PROFILE = f"""
SELECT cluster_id, count(*) AS cluster_count, {FEATURE_MEANS}
FROM {build_assignment_query(VALID_SOURCE_ROWS)}
GROUP BY cluster_id"""

_IN_ORDER_READINGS = f"""(
    SELECT * FROM {ALLOCATED_READINGS}
    WHERE {IS_USABLE}
    QUALIFY polled_at = max(polled_at) OVER (PARTITION BY app, pod ORDER BY reading_id))"""

LIVE_SAMPLES = f"SELECT {SAMPLE_COLUMNS} FROM {build_samples_query(_IN_ORDER_READINGS, 'reading_id')}"

LIVE_APP_USAGE = build_app_summary_query(
    f"(SELECT * FROM ({LIVE_SAMPLES}) WHERE app != '' AND app || pod || role NOT LIKE '%,%')"
)

USAGE_WINDOWS = f"""
SELECT app, to_timestamp(epoch_us(polled_at) // 300000000 * 300) AS window_start,
       count(*) AS samples,
       100 * sum(cpu_millicores) / nullif(sum(cpu_alloc_millicores), 0) AS cpu_pct,
       100 * sum(memory_mib) / nullif(sum(memory_alloc_mib), 0) AS memory_pct,
       max(memory_mib) AS peak_pod_memory_mib
FROM ({LIVE_SAMPLES})
WHERE cpu_alloc_millicores IS NOT NULL AND memory_alloc_mib IS NOT NULL
GROUP BY app, window_start"""

_PRECEDING_ROWS_WINDOW = """OVER (PARTITION BY app, pod ORDER BY reading_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

MEMORY_ALERTS = f"""
WITH accepted AS (
    SELECT reading_id, app, pod, polled_at,
           100 * (memory_bytes / 1048576) / memory_alloc_mib AS memory_pct
    FROM {ALLOCATED_READINGS}
    WHERE memory_bytes IS NOT NULL AND memory_alloc_mib != 0
    QUALIFY (polled_at <= max(polled_at) {_PRECEDING_ROWS_WINDOW}) IS NOT TRUE)
SELECT * FROM accepted
QUALIFY memory_pct >= 90
    AND coalesce(arg_max(memory_pct, reading_id) FILTER (memory_pct >= 90 OR memory_pct < 80)
                 {_PRECEDING_ROWS_WINDOW}, 0) < 80"""
