"""DuckDB reference SQL for the queries in :mod:`larder.plans.features`."""

from itertools import combinations

from larder.plans.shared_sql import FEATURES, VALID_SOURCE_ROWS, per_feature
from larder.spec import NUTRITION

FEATURE_SUMMARY = per_feature(
    """
SELECT '{name}' AS feature, count(*) AS row_count, count(*) FILTER ({name} = 0) AS zero_rows,
       min({name}) AS min_value, max({name}) AS max_value, avg({name}) AS mean_value,
       if(count(*) = 1, 0, stddev_samp({name})) AS std_value, median({name}) AS median_value
FROM dm_product_nutrition""",
    " UNION ALL ",
)

FEATURE_CORRELATIONS = " UNION ALL ".join(f"""
SELECT '{first}' AS feature_a, '{second}' AS feature_b,
       if(min({first}) < max({first}) AND min({second}) < max({second}),
          corr({first}, {second}), NULL) AS correlation
FROM dm_product_nutrition""" for first, second in combinations(NUTRITION.features, 2))

_DRIFTS = per_feature(
    """
SELECT '{name}' AS feature, avg({name}) FILTER (is_old) AS old_mean,
       avg({name}) FILTER (NOT is_old) AS new_mean,
       (new_mean - old_mean) / nullif(stddev_samp({name}) FILTER (is_old), 0) AS mean_shift,
       max(abs(old_share - new_share)) AS max_cdf_gap
FROM (SELECT *,
             sum(is_old::INT) OVER up_to / nullif(sum(is_old::INT) OVER (), 0) AS old_share,
             sum(1 - is_old::INT) OVER up_to / nullif(sum(1 - is_old::INT) OVER (), 0) AS new_share
      FROM both_sides
      WINDOW up_to AS (ORDER BY {name}))""",
    " UNION ALL ",
)

FEATURE_DRIFT = f"""
WITH both_sides AS (
    SELECT {FEATURES}, true AS is_old FROM dm_product_nutrition
    UNION ALL
    SELECT {FEATURES}, false FROM {VALID_SOURCE_ROWS})
{_DRIFTS}"""

_Z_SCORES = per_feature("""if(min({name}) OVER () = max({name}) OVER (), 0,
          ({name} - avg({name}) OVER ()) / stddev_samp({name}) OVER ()) AS z_{name}""")

STANDARDIZED_FEATURES = f"SELECT product_code, {_Z_SCORES} FROM dm_product_nutrition"
