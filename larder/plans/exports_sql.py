"""DuckDB reference SQL for the queries in :mod:`larder.plans.exports`."""

from larder.plans.shared_sql import FEATURES, IS_VALID, per_feature

_SPLIT_LINES = r"""(
    SELECT file_name, line_no, trim(line_text, ' ' || chr(9)) = '' AS is_blank,
           [nullif(CASE WHEN field LIKE '"%' THEN trim(field, '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || chr(9), '("[^"]*"|[^\t]*)\t', 1)] AS fields
    FROM export_lines)"""

_LINES = f"""(
    SELECT *, line_no > 1 AND NOT is_blank AS is_data,
           first(fields) OVER (PARTITION BY file_name ORDER BY line_no) AS header
    FROM {_SPLIT_LINES})"""

_FIELD = "fields[list_position(header, '{field}')]"
_TEXT = rf"lower(regexp_replace(replace({_FIELD}, ',', '.'), '^[\x00- ]+|[\x00- ]+$', '', 'g'))"
_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?"
_HEXADECIMAL = r"([+-]?)0x([\da-f]*)\.?([\da-f]*)p([+-]?\d+)[df]?"
_SIGN, _WHOLE, _FRACTION, _POWER = (
    f"regexp_extract({_TEXT}, '{_HEXADECIMAL}', {group})" for group in (1, 2, 3, 4)
)
_NUMBER = f"""CASE
    WHEN regexp_full_match({_TEXT}, '{_DECIMAL}') THEN CAST(rtrim({_TEXT}, 'df') AS DOUBLE)
    WHEN regexp_full_match({_TEXT}, 'nan|[+-]?inf(inity)?') THEN CAST({_TEXT} AS DOUBLE)
    WHEN regexp_full_match({_TEXT}, '{_HEXADECIMAL}')
    THEN CAST({_SIGN} || '1' AS DOUBLE) * TRY_CAST('0x' || {_WHOLE} || {_FRACTION} AS UBIGINT)
         * pow(2, CAST({_POWER} AS DOUBLE) - 4 * length({_FRACTION})) END"""

_TYPED_LINES = f"""(
    SELECT *, trim({_FIELD.format(field="code")}, ' ') AS product_code,
           trim({_FIELD.format(field="product_name")}, ' ') AS product_name,
           trim({_FIELD.format(field="brands")}, ' ') AS brands,
           {per_feature(_NUMBER + " AS {name}")}
    FROM {_LINES})"""

LOADED_PRODUCTS = f"""
SELECT product_code, product_name, brands, {FEATURES} FROM {_TYPED_LINES} WHERE is_data"""

EXPORT_FILE_AUDIT = f"""
SELECT file_name,
       count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND len(fields) < len(header)) AS short_lines,
       count(*) FILTER (is_data AND len(fields) > len(header)) AS long_lines,
       count(*) FILTER (is_data AND (length(product_code) > 64 OR length(product_name) > 255
                                     OR length(brands) > 255)) AS too_wide_rows,
       count(*) FILTER (is_data AND {IS_VALID}) AS valid_rows
FROM {_TYPED_LINES}
GROUP BY file_name"""

_NUMBER_COUNTS = per_feature(
    f"""
SELECT '{{name}}' AS feature,
       count(*) FILTER (field IS NULL) AS absent,
       count(number) FILTER (field NOT LIKE '%,%') AS plain,
       count(number) FILTER (field LIKE '%,%') AS repaired,
       count(field) FILTER (number IS NULL) AS unreadable,
       first(field ORDER BY uses DESC, field) FILTER (field IS NOT NULL AND number IS NULL)
           AS commonest_unreadable
FROM (SELECT {_FIELD} AS field, {{name}} AS number, count(*) OVER (PARTITION BY field) AS uses
      FROM data_lines)""",
    " UNION ALL ",
)

NUMBER_PARSING_AUDIT = f"""
WITH data_lines AS (SELECT * FROM {_TYPED_LINES} WHERE is_data) {_NUMBER_COUNTS}"""
