"""Transformations from source rows to mart rows. Only ``diff_marts`` requires a shuffle."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from larder.functions.numbers import parse_double
from larder.functions.sql_text import quote_identifier
from larder.functions.text import trim_spaces
from larder.functions.validity import is_valid
from larder.operators.columns import require_columns
from larder.spec import DatasetSpec


def build_mart_schema(spec: DatasetSpec) -> str:
    """Return the mart schema for ``spec`` as a DDL string."""
    text_fields = [f"{quote_identifier(name)} STRING" for name in spec.text_columns]
    feature_fields = [f"{quote_identifier(name)} DOUBLE" for name in spec.features]
    return ", ".join(
        [*text_fields, *feature_fields, "source_table STRING", "refreshed_at TIMESTAMP"]
    )


def cast_features_to_double(df: DataFrame, spec: DatasetSpec) -> list[Column]:
    """Return expressions that convert the numeric or string feature columns to doubles."""
    dtypes = dict(df.dtypes)
    return [
        (
            parse_double(name).alias(name)
            if dtypes[name] == "string"
            else expr(
                f"CAST({quote_identifier(name)} AS DOUBLE) AS {quote_identifier(name)}"
            )
        )
        for name in spec.features
    ]


def conform_to_spec(
    source_df: DataFrame,
    spec: DatasetSpec,
    input_name: str = "source",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Select the spec's trimmed text columns and numeric features, then the ``keep`` columns."""
    require_columns(source_df, [*spec.columns, *keep], input_name)
    trimmed_columns = [trim_spaces(name).alias(name) for name in spec.text_columns]
    return source_df.select(
        *trimmed_columns, *cast_features_to_double(source_df, spec), *keep
    )


def filter_valid_rows(
    source_df: DataFrame, spec: DatasetSpec, input_name: str = "source"
) -> DataFrame:
    """Return the conformed rows that are complete and in range, without clamping or imputing."""
    return conform_to_spec(source_df, spec, input_name).filter(is_valid(spec))


def prepare_training_data(
    mart_df: DataFrame, spec: DatasetSpec, input_name: str = "mart"
) -> DataFrame:
    """Select the training columns: the labels and the features as doubles, without the key."""
    require_columns(mart_df, [*spec.labels, *spec.features], input_name)
    return mart_df.select(*spec.labels, *cast_features_to_double(mart_df, spec))


def add_lineage_columns(
    df: DataFrame, source_table: str, refreshed_at: datetime | Column
) -> DataFrame:
    """Add the source table name and the refresh timestamp to each row."""
    return df.withColumns(
        {"source_table": lit(source_table), "refreshed_at": lit(refreshed_at)}
    )


def diff_marts(old_df: DataFrame, new_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return one row per key that was 'added', 'removed' or 'changed' between two marts.

    Keys are not unique, so each side is a multiset. Counting each distinct row on both sides
    gives an exact comparison and avoids the fan-out of joining on duplicate keys.
    """
    columns = [quote_identifier(name) for name in spec.columns]
    combined_df = old_df.selectExpr(*columns, "true AS is_old").union(
        new_df.selectExpr(*columns, "false")
    )
    return (
        combined_df.groupBy(*spec.columns)
        .agg(expr("count_if(is_old) AS in_old"), expr("count_if(NOT is_old) AS in_new"))
        .groupBy(spec.key)
        .agg(
            expr("sum(in_old) AS old_rows"),
            expr("sum(in_new) AS new_rows"),
            expr("bool_or(in_old != in_new) AS differs"),
        )
        .filter("differs")
        .selectExpr(
            quote_identifier(spec.key),
            """CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
                    ELSE 'changed' END AS change_kind""",
            "old_rows",
            "new_rows",
        )
    )
