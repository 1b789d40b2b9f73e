"""Shared pytest fixtures."""

import multiprocessing
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.operators import lookup
from tests.session import create_local_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("session"))


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a function that runs a query on tables passed as ``name=(rows, schema)``."""

    def run_query(query, **tables):
        for name, (rows, schema) in tables.items():
            arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
            records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, arrow_schema),
                tmp_path / f"{name}.parquet",
            )
        return query(spark, str(tmp_path))

    return run_query


@pytest.fixture
def broadcasts(request, spark, monkeypatch):
    """Disable broadcast joins when parametrized with a falsy value."""
    conf_overrides = {}
    if not request.param:
        monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
        conf_overrides["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    with settings(spark, conf_overrides):
        yield
