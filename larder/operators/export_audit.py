"""Data quality reports to review before loading archived export files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from larder.functions.numbers import parse_decimal_comma
from larder.functions.sql_text import quote_identifier
from larder.functions.validity import is_valid
from larder.operators.columns import add_missing_feature_rows, require_columns
from larder.operators.ingest import typed_columns
from larder.spec import DatasetSpec


def audit_files(parsed_lines: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Count blank lines, data lines and valid rows per file.

    Also counts lines with too few or too many fields, and rows that exceed a text length limit.
    """
    fields_df = parsed_lines.selectExpr(
        "struct(file_name, is_blank, is_data, surplus_fields) AS _line", "fields.*"
    )
    length_checks = [
        f"length({quote_identifier(name)}) > {max_length}"
        for name, max_length in spec.text_widths.items()
    ]
    exceeds_max_length = " OR ".join(length_checks) or "false"
    return (
        fields_df.select("_line", *typed_columns(fields_df, spec))
        .groupBy("_line.file_name")
        .agg(
            expr("count_if(_line.is_blank) AS blank_lines"),
            expr("count_if(_line.is_data) AS data_lines"),
            expr("count_if(_line.is_data AND _line.surplus_fields < 0) AS short_lines"),
            expr("count_if(_line.is_data AND _line.surplus_fields > 0) AS long_lines"),
            expr(
                f"count_if(_line.is_data AND ({exceeds_max_length})) AS too_wide_rows"
            ),
            count_if(col("_line.is_data") & is_valid(spec)).alias("valid_rows"),
        )
    )


def audit_numbers(fields_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Count null, well-formed, repaired (decimal comma) and unparseable values per feature.

    Also reports the most frequent unparseable value, as the first issue to raise with the supplier.
    """
    require_columns(fields_df, map(spec.file_field, spec.features), "export")
    rename_exprs = [
        f"{quote_identifier(spec.file_field(name))} AS {quote_identifier(name)}"
        for name in spec.features
    ]
    parse_statuses = ["absent", "plain", "repaired", "unreadable"]
    counts = (
        fields_df.selectExpr(*rename_exprs)
        .unpivot([], list(spec.features), "feature", "text")
        .withColumn("value", parse_decimal_comma("text"))
        .selectExpr(
            "feature",
            """CASE WHEN text IS NULL THEN 'absent' WHEN value IS NULL THEN 'unreadable'
                    WHEN contains(text, ',') THEN 'repaired' ELSE 'plain' END AS kind""",
            "if(value IS NULL, text, NULL) AS unreadable_text",
        )
        .groupBy("feature", "kind", "unreadable_text")
        .agg(expr("count(*) AS fields"))
        .groupBy("feature")
        .agg(
            *[
                expr(f"sum(fields) FILTER (WHERE kind = '{status}') AS {status}")
                for status in parse_statuses
            ],
            expr("""min_by(unreadable_text, struct(-fields, unreadable_text))
                   FILTER (WHERE kind = 'unreadable') AS commonest_unreadable"""),
        )
    )
    return add_missing_feature_rows(counts, spec.features).fillna(0, parse_statuses)
