"""Default table names. See the README for their schemas."""

EXPORT_LINES = "export_lines"
SOURCE = "product_nutrition"
MART = "dm_product_nutrition"
QUARANTINE = "dm_product_quarantine"
EDITS = "product_edits"
PRODUCT_HISTORY = "dm_product_history"
RANGE_SPECS = "range_specs"
REFRESH_LOG = "dm_refresh_log"
MODELS = "kmeans_models"
CLUSTER_HISTORY = "dm_kmeans_clusters"
SOURCE_CLUSTER_HISTORY = "kmeans_clusters"
ASSIGNMENTS = "dm_product_segments"
SEGMENT_PROFILE = "dm_segment_profile"
POD_READINGS = "pod_readings"
USAGE_LINES = "usage_lines"
APP_USAGE = "app_usage"
LINE_ITEM_SOURCE = "lineitem"
LINE_ITEM_MART = "dm_lineitem"
