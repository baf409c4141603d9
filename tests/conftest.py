"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import arrow_table
from trendspark.scratch import CHECKPOINT_DIR
from trendspark.session import build_session, temporary_settings
from trendspark.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # Results are defined in UTC and must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    with build_session("tests", "local[*]", 8, settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so joins are planned as they are for large tables."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(spark, data_root, tmp_path_factory) -> str:
    """Return a directory of the smallest sample tables, each with edge-case rows appended."""
    output_dir = str(tmp_path_factory.mktemp("sample"))
    for name in SCHEMAS:
        edge_cases = arrow_table(name, EDGE_CASE_ROWS[name])
        sample = pq.read_table(
            table_path(str(data_root / "sf0.001"), name), schema=edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), table_path(output_dir, name)
        )
    return output_dir
