"""DuckDB reference SQL for the queries in :mod:`larder.plans.usage`."""

IS_USABLE = "coalesce(cpu_usage_ns IS NOT NULL AND memory_bytes IS NOT NULL AND role != '', false)"

ALLOCATED_READINGS = r"""(
    SELECT *,
           CASE WHEN coalesce(cpu_request, '') = '' THEN 1000
                WHEN regexp_full_match(cpu_request, '[0-9]+(\.[0-9]+)?m?')
                THEN TRY_CAST(round(TRY_CAST(rtrim(cpu_request, 'm') AS DECIMAL(34, 12))
                                    * if(cpu_request LIKE '%m', 1, 1000)) AS BIGINT)
           END AS cpu_alloc_millicores,
           CASE WHEN coalesce(memory_request, '') = '' THEN 1024
                WHEN regexp_full_match(memory_request, '[0-9]+(\.[0-9]+)?([KMGT]i)?')
                THEN TRY_CAST(round(TRY_CAST(rtrim(memory_request, 'KMGTi') AS DOUBLE)
                                    * pow(1024, CASE right(memory_request, 2)
                                                WHEN 'Ki' THEN -1 WHEN 'Mi' THEN 0 WHEN 'Gi' THEN 1
                                                WHEN 'Ti' THEN 2 ELSE -2 END)) AS BIGINT)
           END AS memory_alloc_mib
    FROM pod_readings)"""


def _rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL for a ratio rounded half up, using integers to avoid floating-point error."""
    dividend = f"{10**decimals}::HUGEINT * {numerator}"
    divisor = f"nullif(1::HUGEINT * {denominator}, 0)"
    return f"((2 * {dividend} + {divisor}) // (2 * {divisor})) / {10**decimals}"


def build_samples_query(usable_readings_sql: str, order_by: str) -> str:
    """Build a subquery deriving samples from consecutive readings, ordered by ``order_by``."""
    cpu_pct = _rounded_ratio("100000 * cpu_ns", "elapsed_ns * cpu_alloc_millicores", 2)
    memory_pct = _rounded_ratio("100 * memory_bytes", "1048576 * memory_alloc_mib", 2)
    return f"""(
        SELECT *, {_rounded_ratio("1000 * cpu_ns", "elapsed_ns", 3)} AS cpu_millicores,
               {_rounded_ratio("memory_bytes", "1048576", 3)} AS memory_mib,
               {cpu_pct} AS cpu_pct, {memory_pct} AS memory_pct
        FROM (SELECT *, now_ns - lag(now_ns) OVER pod AS elapsed_ns,
                     cpu_usage_ns - lag(cpu_usage_ns) OVER pod AS cpu_ns
              FROM {usable_readings_sql}
              WINDOW pod AS (PARTITION BY app, pod ORDER BY {order_by}))
        WHERE elapsed_ns > 0 AND cpu_ns >= 0)"""


def _build_polls_query(samples_sql: str) -> str:
    return f"""(
        SELECT *, 100 * cpu_millicores / cpu_alloc_millicores AS cpu_pct,
               100 * memory_mib / memory_alloc_mib AS memory_pct
        FROM (SELECT app, polled_at, count(*) AS samples, sum(cpu_millicores) AS cpu_millicores,
                     sum(memory_mib) AS memory_mib,
                     sum(cpu_alloc_millicores) AS cpu_alloc_millicores,
                     sum(memory_alloc_mib) AS memory_alloc_mib
              FROM {samples_sql}
              WHERE cpu_alloc_millicores IS NOT NULL AND memory_alloc_mib IS NOT NULL
              GROUP BY app, polled_at)
        WHERE cpu_alloc_millicores != 0 AND memory_alloc_mib != 0)"""


SAMPLE_COLUMNS = """reading_id, polled_at, app, pod, role, cpu_millicores, memory_mib,
                    cpu_alloc_millicores, memory_alloc_mib, cpu_pct, memory_pct"""

_TIME_ORDER = "polled_at, now_ns, reading_id"
_SAMPLES = build_samples_query(
    f"(SELECT * FROM {ALLOCATED_READINGS} WHERE {IS_USABLE})", _TIME_ORDER
)
_APP_SUMMARY = "app, count(*) AS polls, " + ", ".join(
    f"round({statistic}({resource}_pct)::DECIMAL(38, 8), 2)::DOUBLE AS {resource}_{statistic}_pct"
    for resource in ("cpu", "memory")
    for statistic in ("avg", "max")
)

POD_REQUESTS = f"""
SELECT reading_id, cpu_alloc_millicores, memory_alloc_mib FROM {ALLOCATED_READINGS}"""

POD_SAMPLES = f"SELECT {SAMPLE_COLUMNS} FROM {_SAMPLES}"

APP_POLLS = f"""
SELECT * REPLACE (CAST(cpu_alloc_millicores AS BIGINT) AS cpu_alloc_millicores,
                  CAST(memory_alloc_mib AS BIGINT) AS memory_alloc_mib)
FROM {_build_polls_query(_SAMPLES)}"""


def build_app_summary_query(samples_sql: str) -> str:
    """Build a query for each app's average and peak utilisation from a samples subquery."""
    return f"SELECT {_APP_SUMMARY} FROM {_build_polls_query(samples_sql)} GROUP BY app"


APP_USAGE = build_app_summary_query(_SAMPLES)

_ARCHIVED_LINES = r"""(
    SELECT file_name, try_strptime(fields[1], '%Y-%m-%dT%H:%M:%S%z') AS polled_at, fields[2] AS app,
           TRY_CAST(fields[5] AS DOUBLE) AS cpu_millicores,
           TRY_CAST(fields[6] AS DOUBLE) AS memory_mib,
           TRY_CAST(fields[7] AS DOUBLE) AS cpu_alloc_millicores,
           TRY_CAST(fields[8] AS DOUBLE) AS memory_alloc_mib,
           CASE WHEN line_no = 1 THEN 'header'
                WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
                WHEN len(fields) < 10 THEN 'short'
                WHEN len(fields) > 10 THEN 'long'
                WHEN polled_at IS NULL
                  OR NOT regexp_full_match(fields[1], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d{4}')
                THEN 'bad_time'
                WHEN app = '' THEN 'no_app'
                WHEN isfinite(cpu_millicores + memory_mib + cpu_alloc_millicores + memory_alloc_mib)
                THEN 'usable'
                ELSE 'bad_amount' END AS kind
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM usage_lines))"""

_ARCHIVED_SAMPLES = f"(SELECT * FROM {_ARCHIVED_LINES} WHERE kind = 'usable')"

SAMPLE_FILE_AUDIT = f"""
SELECT file_name,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'short') AS short_lines,
       count(*) FILTER (kind = 'long') AS long_lines,
       count(*) FILTER (kind = 'bad_time') AS bad_time_lines,
       count(*) FILTER (kind = 'no_app') AS no_app_lines,
       count(*) FILTER (kind = 'bad_amount') AS bad_amount_lines,
       count(*) FILTER (kind = 'usable') AS usable_lines,
       min(polled_at) FILTER (kind = 'usable') AS first_poll,
       max(polled_at) FILTER (kind = 'usable') AS last_poll
FROM {_ARCHIVED_LINES}
GROUP BY file_name"""

ARCHIVED_APP_USAGE = (
    f"SELECT {_APP_SUMMARY} FROM {_build_polls_query(_ARCHIVED_SAMPLES)} GROUP BY app"
)

APP_RUN_USAGE = f"""
WITH flagged AS (
    SELECT *, coalesce(epoch(polled_at) - epoch(lag(polled_at) OVER app) > 600, true) AS starts_run
    FROM {_build_polls_query(_SAMPLES)}
    WINDOW app AS (PARTITION BY app ORDER BY polled_at))
SELECT app, run_no, min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS polls,
       avg(cpu_pct) AS cpu_avg_pct, max(cpu_pct) AS cpu_max_pct,
       avg(memory_pct) AS memory_avg_pct, max(memory_pct) AS memory_max_pct
FROM (SELECT *, sum(starts_run::INT) OVER (PARTITION BY app ORDER BY polled_at)::INT AS run_no
      FROM flagged)
GROUP BY app, run_no"""

READING_AUDIT = f"""
WITH compared AS (
    SELECT app, {IS_USABLE} AS usable, now_ns - lag(now_ns) OVER in_time AS elapsed_ns,
           cpu_usage_ns - lag(cpu_usage_ns) OVER in_time AS cpu_ns,
           polled_at < max(polled_at) OVER in_arrival AS is_late
    FROM pod_readings
    WINDOW in_time AS (PARTITION BY app, pod, {IS_USABLE} ORDER BY {_TIME_ORDER}),
           in_arrival AS (PARTITION BY app, pod, {IS_USABLE} ORDER BY reading_id))
SELECT app, count(*) AS readings, count(*) FILTER (NOT usable) AS unusable,
       count(*) FILTER (usable AND elapsed_ns IS NULL) AS first_readings,
       count(*) FILTER (usable AND elapsed_ns <= 0) AS no_elapsed,
       count(*) FILTER (usable AND elapsed_ns > 0 AND cpu_ns < 0) AS counter_resets,
       count(*) FILTER (usable AND elapsed_ns > 0 AND cpu_ns >= 0) AS samples,
       count(*) FILTER (usable AND is_late) AS late
FROM compared
GROUP BY app"""

REQUEST_SIZING = f"""
SELECT app, role, count(*) AS samples, avg(cpu_millicores) AS cpu_mean_millicores,
       list_sort(list(cpu_millicores))[(95 * count(*) + 99) // 100] AS cpu_p95_millicores,
       max(memory_mib) AS memory_peak_mib,
       last(cpu_alloc_millicores ORDER BY {_TIME_ORDER}) AS cpu_alloc_millicores,
       last(memory_alloc_mib ORDER BY {_TIME_ORDER}) AS memory_alloc_mib
FROM {_SAMPLES}
GROUP BY app, role"""

RECOMMENDED_REQUESTS = f"""
SELECT app, role, samples, cpu || 'm' AS cpu_request, memory || 'Mi' AS memory_request,
       cpu - cpu_alloc_millicores AS cpu_change_millicores,
       memory - memory_alloc_mib AS memory_change_mib
FROM (SELECT *, 25 * greatest(ceil(round(cpu_mean_millicores / 0.75 / 25, 8)), 1)::BIGINT AS cpu,
             32 * greatest(ceil(round(memory_peak_mib / 0.8 / 32, 8)), 1)::BIGINT AS memory
      FROM ({REQUEST_SIZING}))"""

DAILY_USE = f"""
SELECT app, CAST(make_timestamp(epoch_us(polled_at)) AS DATE) AS usage_date, count(*) AS samples,
       sum(cpu_ns) / 1e9 AS core_seconds_used,
       sum(elapsed_ns / 1e9 * cpu_alloc_millicores) / 1000 AS core_seconds_requested,
       sum(elapsed_ns / 1e9 * memory_bytes / 1048576) AS mib_seconds_used,
       sum(elapsed_ns / 1e9 * memory_alloc_mib) AS mib_seconds_requested
FROM {_SAMPLES}
WHERE cpu_alloc_millicores IS NOT NULL AND memory_alloc_mib IS NOT NULL AND elapsed_ns <= 600e9
GROUP BY app, usage_date"""

OVERLOAD_EPISODES = f"""
WITH flagged AS (
    SELECT *, (cpu_pct > 100 AND lag(cpu_pct) OVER pod > 100
               AND epoch(polled_at) - epoch(lag(polled_at) OVER pod) <= 600) IS NOT TRUE AS breaks
    FROM {_SAMPLES}
    WINDOW pod AS (PARTITION BY app, pod ORDER BY {_TIME_ORDER}))
SELECT first(reading_id ORDER BY {_TIME_ORDER}) AS first_reading_id, app, pod,
       min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS samples,
       max(cpu_pct) AS peak_cpu_pct
FROM (SELECT *, sum(breaks::INT) OVER (PARTITION BY app, pod ORDER BY {_TIME_ORDER}) AS episode
      FROM flagged)
WHERE cpu_pct > 100
GROUP BY app, pod, episode
HAVING count(*) >= 3"""

EXECUTOR_IMBALANCE = f"""
SELECT app, count(*) AS polls, avg(imbalance) AS mean_imbalance, max(imbalance) AS max_imbalance
FROM (SELECT app, max(cpu_millicores) / avg(cpu_millicores) AS imbalance
      FROM {_SAMPLES}
      WHERE role = 'executor'
      GROUP BY app, polled_at
      HAVING count(DISTINCT pod) >= 2 AND sum(cpu_millicores) > 0)
GROUP BY app"""

DAILY_PEAK_REQUESTS = f"""
WITH live AS (
    SELECT epoch_us(polled_at) // 60000000 AS minute_no, app, pod,
           max(coalesce(cpu_alloc_millicores, 0)) AS cpu,
           max(coalesce(memory_alloc_mib, 0)) AS memory
    FROM {ALLOCATED_READINGS}
    GROUP BY ALL)
SELECT CAST(make_timestamp(minute_no * 60000000) AS DATE) AS usage_date,
       to_timestamp(minute_no * 60) AS peak_minute, count(DISTINCT app) AS apps, count(*) AS pods,
       CAST(sum(cpu) AS BIGINT) AS cpu_alloc_millicores,
       CAST(sum(memory) AS BIGINT) AS memory_alloc_mib
FROM live
GROUP BY minute_no
QUALIFY row_number() OVER (PARTITION BY minute_no // 1440 ORDER BY sum(cpu) DESC, minute_no) = 1"""
