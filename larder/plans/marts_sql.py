"""DuckDB reference SQL for the queries in :mod:`larder.plans.marts`.

The two mart refresh queries omit ``refreshed_at`` because it depends on when the job runs.
"""

from larder.plans.shared_sql import (
    FEATURES,
    IS_VALID,
    SOURCE_ROWS,
    TRIMMED_TEXT,
    VALID_SOURCE_ROWS,
    per_feature,
)

PRODUCT_MART = f"SELECT *, 'product_nutrition' AS source_table FROM {VALID_SOURCE_ROWS}"

LINE_ITEM_MART = """
SELECT CAST(l_orderkey AS VARCHAR) AS l_orderkey, trim(l_returnflag, ' ') AS l_returnflag,
       trim(l_linestatus, ' ') AS l_linestatus, l_quantity, l_extendedprice, l_discount, l_tax,
       'lineitem' AS source_table
FROM lineitem
WHERE l_quantity BETWEEN 1 AND 45 AND l_extendedprice BETWEEN 1000 AND 100000
  AND l_discount BETWEEN 0 AND 0.08 AND l_tax BETWEEN 0 AND 0.08"""

_REJECTION_REASONS = per_feature(
    """'{name}:' || CASE WHEN {name} IS NULL OR isnan({name}) THEN 'missing'
                         WHEN {name} < {low} THEN 'below' WHEN {name} > {high} THEN 'above' END"""
)

QUARANTINED_ROWS = f"""
SELECT *, concat_ws(',', {_REJECTION_REASONS}) AS reasons FROM {SOURCE_ROWS} WHERE NOT {IS_VALID}"""

_REFRESH_COUNTS = f"""count(*) AS rows_in_source, count(*) FILTER ({IS_VALID}) AS rows_in_mart,
                      count(*) FILTER (NOT {IS_VALID}) AS dropped_rows"""

LOG_AFTER_REFRESH = f"""
SELECT * FROM dm_refresh_log
UNION ALL
SELECT 'refresh-1', 'product_nutrition', 'dm_product_nutrition', {_REFRESH_COUNTS},
       TIMESTAMPTZ '2025-03-15 00:00:00+00'
FROM product_nutrition
HAVING 'refresh-1' NOT IN (SELECT run_id FROM dm_refresh_log)"""

DATABASE_REFRESH_COUNTS = f"""
SELECT unnest(['db-1', 'db-2']) AS run_id, *, rows_in_mart AS mart_rows_now
FROM (SELECT {_REFRESH_COUNTS} FROM product_nutrition)"""

_ROW_LISTS = f"""SELECT product_code, count(*) AS size,
                        list_sort(list((product_name, brands, {FEATURES}))) AS content"""

REFRESH_DIFFERENCES = f"""
WITH stored AS ({_ROW_LISTS} FROM dm_product_nutrition GROUP BY product_code),
upcoming AS ({_ROW_LISTS} FROM {VALID_SOURCE_ROWS} GROUP BY product_code)
SELECT coalesce(stored.product_code, upcoming.product_code) AS product_code,
       CASE WHEN stored.size IS NULL THEN 'added' WHEN upcoming.size IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       coalesce(stored.size, 0) AS old_rows, coalesce(upcoming.size, 0) AS new_rows
FROM stored FULL JOIN upcoming ON stored.product_code IS NOT DISTINCT FROM upcoming.product_code
WHERE stored.content IS DISTINCT FROM upcoming.content"""

EDITED_MART = f"""
WITH winners AS (
    SELECT *
    FROM (SELECT {TRIMMED_TEXT}, {FEATURES}, edit_id, edited_at, is_deleted FROM product_edits)
    WHERE product_code != ''
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT * FROM dm_product_nutrition ANTI JOIN winners USING (product_code)
UNION ALL
SELECT product_code, product_name, brands, {FEATURES}, 'product_edits', edited_at
FROM winners
WHERE NOT is_deleted AND {IS_VALID}"""

PRODUCT_VERSIONS = f"""
WITH changes AS (
    SELECT *
    FROM (SELECT {TRIMMED_TEXT}, {FEATURES}, edit_id, edited_at, is_deleted FROM product_edits)
    WHERE product_code != ''
    QUALIFY row_number() OVER (PARTITION BY product_code, edited_at ORDER BY edit_id DESC) = 1)
SELECT product_code, product_name, brands, {FEATURES}, refreshed_at AS valid_from,
       (SELECT min(edited_at) FROM changes WHERE product_code = mart.product_code) AS valid_to
FROM dm_product_nutrition AS mart
UNION ALL
SELECT product_code, product_name, brands, {FEATURES}, edited_at,
       lead(edited_at) OVER (PARTITION BY product_code ORDER BY edited_at)
FROM changes
QUALIFY NOT is_deleted AND {IS_VALID}"""
