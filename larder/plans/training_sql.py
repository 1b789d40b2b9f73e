"""DuckDB reference SQL for the restart recovery check in :mod:`larder.plans.training`."""

from larder.plans.exports_sql import LOADED_PRODUCTS
from larder.plans.shared_sql import IS_VALID

ROW_COUNTS_AFTER_RESTART = f"""
SELECT count(*) AS source_rows, count(*) FILTER ({IS_VALID}) AS mart_rows, 1::BIGINT AS log_rows,
       mart_rows AS logged_mart_rows, 1::BIGINT AS history_runs, mart_rows AS clustered_rows
FROM ({LOADED_PRODUCTS})"""
