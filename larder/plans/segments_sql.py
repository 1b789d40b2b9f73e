"""DuckDB reference SQL for the queries in :mod:`larder.plans.segments`."""

from larder.plans.exports_sql import LOADED_PRODUCTS
from larder.plans.shared_sql import FEATURE_MEANS, IS_VALID, SOURCE_ROWS, per_feature

_LATEST_MODEL_ID = "(SELECT max(model_id) FROM kmeans_models)"
_PREVIOUS_MODEL_ID = (
    f"(SELECT max(model_id) FROM kmeans_models WHERE model_id < {_LATEST_MODEL_ID})"
)
_ALL_MODEL_IDS = "unnest((SELECT list(model_id) FROM kmeans_models))"

_SCALED_FEATURES = per_feature(
    """CASE WHEN {name} IS NULL OR isnan({name}) THEN NULL WHEN feature_stds[{index}] = 0 THEN 0
            ELSE ({name} - feature_means[{index}]) / feature_stds[{index}] END"""
)
_SQUARED_DISTANCE = per_feature(
    "coalesce(pow(z[{index}] - centre[{index}], 2), 0)", " + "
)


def build_assignment_query(source_sql: str, model_id: str = _LATEST_MODEL_ID) -> str:
    """Build a subquery adding the model, scaled features ``z``, cluster and distance to each row."""
    with_model = f"(SELECT *, {model_id} AS model_id FROM {source_sql})"
    scaled = f"(SELECT *, [{_SCALED_FEATURES}] AS z FROM {with_model} JOIN kmeans_models USING (model_id))"
    with_distances = f"(SELECT *, [{_SQUARED_DISTANCE} FOR centre IN centres] AS squares FROM {scaled})"
    return f"""(
        SELECT *, CAST(list_position(squares, list_min(squares)) - 1 AS INT) AS cluster_id,
               sqrt(list_min(squares)) AS distance
        FROM {with_distances})"""


_ASSIGNED_MART = build_assignment_query("dm_product_nutrition")
_TEXT_COLUMNS = "product_code, product_name, brands"

ASSIGNMENTS = f"SELECT {_TEXT_COLUMNS}, cluster_id, distance FROM {_ASSIGNED_MART}"

SEGMENT_PROFILE = f"""
SELECT cluster_id, count(*) AS cluster_count, {FEATURE_MEANS} FROM {_ASSIGNED_MART} GROUP BY cluster_id"""

_NUMBERED_MART = "(SELECT row_number() OVER () AS row_no, * FROM dm_product_nutrition)"

_SILHOUETTES = f"""(
    WITH members AS MATERIALIZED (SELECT * FROM {build_assignment_query(_NUMBERED_MART, _ALL_MODEL_IDS)}),
    clusters AS (
        SELECT model_id, cluster_id AS other_id, count(*) AS size,
               [{per_feature("avg(z[{index}])")}] AS mean, avg(list_dot_product(z, z)) AS mean_norm
        FROM members
        GROUP BY ALL),
    measured AS (
        SELECT *, list_dot_product(z, z) + mean_norm - 2 * list_dot_product(z, mean) AS mean_square
        FROM members JOIN clusters USING (model_id))
    SELECT model_id, product_code, cluster_id, distance,
           max(mean_square * size / nullif(size - 1, 0)) FILTER (other_id = cluster_id) AS a,
           min(mean_square) FILTER (other_id != cluster_id) AS b,
           first(other_id ORDER BY mean_square, other_id) FILTER (other_id != cluster_id)
               AS neighbour_cluster_id,
           CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
                ELSE (b - a) / greatest(a, b) END AS silhouette
    FROM measured
    GROUP BY model_id, row_no, product_code, cluster_id, distance)"""

MODEL_SCORES = f"""
SELECT model_id, CAST(count(DISTINCT cluster_id) AS INT) AS clusters_used,
       coalesce(sum(distance * distance), 0) AS cost, avg(silhouette) AS silhouette
FROM kmeans_models LEFT JOIN {_SILHOUETTES} USING (model_id)
GROUP BY model_id"""

PRODUCT_SILHOUETTES = f"""
SELECT product_code, cluster_id, neighbour_cluster_id, silhouette
FROM {_SILHOUETTES}
WHERE model_id = {_LATEST_MODEL_ID}"""

BRAND_SEGMENT_MIX = f"""
SELECT brands, cluster_id, count(*) AS products,
       products / sum(products) OVER (PARTITION BY brands) AS brand_share,
       brand_share / (sum(products) OVER (PARTITION BY cluster_id) / sum(products) OVER ()) AS lift
FROM {_ASSIGNED_MART}
GROUP BY brands, cluster_id"""

SEGMENT_EXEMPLARS = f"""
SELECT cluster_id,
       CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY distance, {_TEXT_COLUMNS}) AS INT) AS place,
       {_TEXT_COLUMNS}, distance
FROM {_ASSIGNED_MART}
QUALIFY place <= 10"""

SEGMENT_OUTLIERS = f"""
SELECT {_TEXT_COLUMNS}, cluster_id, distance,
       avg(distance) OVER segment + 3 * stddev_samp(distance) OVER segment AS threshold
FROM {_ASSIGNED_MART}
WINDOW segment AS (PARTITION BY cluster_id)
QUALIFY distance > threshold AND distance > min(distance) OVER segment"""

_PREVIOUS_MODEL_ASSIGNMENTS = f"""(
    SELECT {per_feature("{name}")}, cluster_id AS old_cluster_id
    FROM {build_assignment_query("dm_product_nutrition", _PREVIOUS_MODEL_ID)})"""

SEGMENT_MIGRATION = f"""
SELECT old_cluster_id, cluster_id AS new_cluster_id, count(*) AS products,
       products / sum(products) OVER (PARTITION BY old_cluster_id) AS share_of_old
FROM {build_assignment_query(_PREVIOUS_MODEL_ASSIGNMENTS)}
GROUP BY old_cluster_id, cluster_id"""

_NEW_PRODUCTS = f"""(
    SELECT * FROM ({LOADED_PRODUCTS}) ANTI JOIN dm_product_nutrition USING (product_code)
    WHERE product_code != '' AND {IS_VALID})"""

NEW_PRODUCT_SEGMENTS = f"SELECT {_TEXT_COLUMNS}, cluster_id, distance FROM {build_assignment_query(_NEW_PRODUCTS)}"

_SINGLE_MISSING_FEATURE_ROWS = per_feature(
    """
    SELECT *, '{name}' AS feature, {index} AS gap, {low} AS low, {high} AS high FROM nearly_valid
    WHERE {name} IS NULL OR isnan({name})""",
    " UNION ALL ",
)

IMPUTED_VALUES = f"""
WITH nearly_valid AS (
    SELECT * FROM {SOURCE_ROWS}
    WHERE {per_feature("(({name} BETWEEN {low} AND {high}) IS NOT TRUE)::INT", " + ")} = 1)
SELECT product_code, feature, cluster_id,
       least(greatest(centres[cluster_id + 1][gap] * feature_stds[gap] + feature_means[gap], low),
             high) AS estimate
FROM {build_assignment_query(f"({_SINGLE_MISSING_FEATURE_ROWS})")}"""
