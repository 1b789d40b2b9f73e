"""Test data builders and assertion helpers."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext

from larder.operators.usage import READING_SCHEMA
from larder.sources.tables import ParquetTable
from larder.spec import NUTRITION
from larder.workspace import create_small_dataframe

NAN = math.nan
INF = math.inf
BASE_TIMESTAMP = datetime(2025, 3, 1, tzinfo=UTC)

FEATURES = list(NUTRITION.features)
PRODUCT_SCHEMA = (
    "product_code STRING, product_name STRING, brands STRING, "
    + ", ".join(f"{feature} DOUBLE" for feature in FEATURES)
)
EDIT_SCHEMA = (
    f"edit_id BIGINT, edited_at TIMESTAMP, is_deleted BOOLEAN, {PRODUCT_SCHEMA}"
)
EXPORT_HEADER = "\t".join(map(NUTRITION.file_field, NUTRITION.columns))


def timestamp_at(seconds):
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def make_product_row(
    code="1",
    name="Oats",
    brand="Acme",
    energy=100,
    fat=1,
    carbs=20,
    sugars=5,
    proteins=3,
    salt=1,
):
    values = (energy, fat, carbs, sugars, proteins, salt)
    return (
        code,
        name,
        brand,
        *[None if value is None else float(value) for value in values],
    )


def make_products_df(spark, rows):
    return create_small_dataframe(spark, rows, PRODUCT_SCHEMA)


def make_reading_row(
    second,
    cpu_seconds=0,
    *,
    pod="a",
    app="app",
    role="executor",
    memory_mib=512,
    cpu_request="1",
    memory_request="1Gi",
    clock=None,
):
    """Build a reading row without an ID; :func:`make_readings_df` assigns IDs in arrival order."""
    now_ns = 1_740_000_000_000_000_001 + round(
        (second if clock is None else clock) * 10**9
    )
    cpu_ns = None if cpu_seconds is None else round(cpu_seconds * 10**9)
    memory_bytes = None if memory_mib is None else round(memory_mib * 2**20)
    return (
        timestamp_at(second),
        app,
        pod,
        role,
        now_ns,
        cpu_ns,
        memory_bytes,
        cpu_request,
        memory_request,
    )


def make_readings_df(spark, rows):
    return create_small_dataframe(
        spark,
        [(reading_id, *row) for reading_id, row in enumerate(rows)],
        READING_SCHEMA,
    )


def make_archive_df(spark, files):
    """Build a line archive DataFrame from a ``{file name: lines}`` mapping."""
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "file_name STRING, line_no BIGINT, line_text STRING"
    )


def write_table(df, data_dir, name):
    table = ParquetTable(df.sparkSession, str(data_dir), name)
    table.replace(df)
    return table


def fail_first_task_attempts(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def count_rows_read(spark, action):
    """Run ``action()`` and return the number of rows read from files, per Spark's task metrics."""

    def get_stage_iterator():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList([], False, False, no_quantiles, [])
            .iterator()
        )

    previous_stages = get_stage_iterator()
    last_stage_id = (
        previous_stages.next().stageId() if previous_stages.hasNext() else -1
    )
    action()
    stages_newest_first = get_stage_iterator()
    total = 0
    while (
        stages_newest_first.hasNext()
        and (stage := stages_newest_first.next()).stageId() > last_stage_id
    ):
        total += stage.inputRecords()
    return total


@contextmanager
def settings(spark, overrides):
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_duckdb_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet files in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as tuples with UTC timestamps, preserving row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert rows match in any order; floats may differ by ``tolerance``, and NaN equals NaN."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def _sort_key(row):
    """Build a sort key with exact values first, so small float differences don't affect order."""
    row = [value.timestamp() if isinstance(value, datetime) else value for value in row]
    inexact_mask = [_is_float(value) and math.isfinite(value) for value in row]
    exact_keys = [
        "" if is_inexact else repr(value)
        for value, is_inexact in zip(row, inexact_mask)
    ]
    return exact_keys, [
        round(value, 7) for value, is_inexact in zip(row, inexact_mask) if is_inexact
    ]


def _is_float(value):
    return isinstance(value, float)


def _values_match(actual, expected, tolerance):
    if _is_float(actual) and _is_float(expected):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected
