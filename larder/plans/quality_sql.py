"""DuckDB reference SQL for the queries in :mod:`larder.plans.quality`."""

from larder.plans.shared_sql import FEATURES, IS_VALID, SOURCE_ROWS, per_feature

_INVALID_FEATURE_COUNT = per_feature(
    "(({name} BETWEEN {low} AND {high}) IS NOT TRUE)::INT", " + "
)

DROP_REASONS = per_feature(
    f"""
SELECT '{{name}}' AS feature,
       count(*) FILTER ({{name}} IS NULL) AS null_rows,
       count(*) FILTER (isnan({{name}})) AS nan_rows,
       count(*) FILTER ({{name}} < {{low}}) AS below_rows,
       count(*) FILTER ({{name}} > {{high}} AND NOT isnan({{name}})) AS above_rows,
       count(*) FILTER ({{name}} BETWEEN {{low}} AND {{high}}) AS ok_rows,
       count(*) FILTER (({{name}} BETWEEN {{low}} AND {{high}}) IS NOT TRUE AND {_INVALID_FEATURE_COUNT} = 1)
           AS sole_cause_rows
FROM product_nutrition""",
    " UNION ALL ",
)

_IS_INCOMPLETE = f"({per_feature('{name} IS NULL OR isnan({name})', ' OR ')})"

BRAND_QUALITY = f"""
SELECT brands, count(*) AS source_rows,
       count(*) FILTER ({_IS_INCOMPLETE}) AS incomplete_rows,
       count(*) FILTER (NOT {_IS_INCOMPLETE} AND NOT {IS_VALID}) AS out_of_range_rows,
       count(*) FILTER ({IS_VALID}) AS valid_rows,
       (incomplete_rows + out_of_range_rows) / source_rows AS drop_share
FROM {SOURCE_ROWS}
GROUP BY brands"""

DUPLICATE_CODES = f"""
SELECT product_code, count(*) AS source_rows, count(DISTINCT ({FEATURES})) AS versions,
       count(*) FILTER ({IS_VALID}) AS valid_rows
FROM {SOURCE_ROWS}
WHERE product_code != ''
GROUP BY product_code
HAVING count(*) > 1"""

RANGE_SPEC_OUTCOMES = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM product_nutrition),
cells AS (
    SELECT row_no, unnest([{per_feature("'{name}'")}]) AS feature, unnest([{FEATURES}]) AS number
    FROM numbered),
failures AS (
    SELECT spec_name, count(DISTINCT row_no) AS failed
    FROM range_specs JOIN cells USING (feature)
    WHERE (number BETWEEN min_value AND max_value) IS NOT TRUE OR isnan(number) OR isnan(max_value)
    GROUP BY spec_name),
specs AS (
    SELECT spec_name, string_agg(feature, ', ' ORDER BY feature)
               FILTER (feature NOT IN ({per_feature("'{name}'")})) AS missing_columns
    FROM range_specs
    GROUP BY spec_name)
SELECT spec_name, missing_columns,
       if(missing_columns IS NULL, (SELECT count(*) FROM numbered) - coalesce(failed, 0), NULL)
           AS rows_kept,
       if(missing_columns IS NULL, coalesce(failed, 0), NULL) AS rows_dropped
FROM specs LEFT JOIN failures USING (spec_name)"""

IMPLAUSIBLE_PRODUCTS = """
SELECT product_code, product_name, brands,
       sugars_100g > carbohydrates_100g AS sugars_exceed_carbohydrates,
       fat_100g + carbohydrates_100g + proteins_100g + salt_100g AS total_grams,
       total_grams > 100.000001 AS exceeds_100_grams
FROM dm_product_nutrition
WHERE sugars_exceed_carbohydrates OR exceeds_100_grams"""
