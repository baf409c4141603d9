"""Helpers for building small tables and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendspark.sources.tables import SCHEMAS, table_path

START = datetime(2024, 2, 28)
IN_INDIA = {"coordinates": [77.5, 28.5]}

_BASE_MTIME_SECONDS = 1_700_000_000


def timestamp_at(**offset: float) -> datetime:
    """Return the naive UTC timestamp at the given offset from 2024-02-28 00:00."""
    return START + timedelta(**offset)


def make_tweet(text: str, **fields) -> str:
    """Build a synthetic feed line that matches the default subscription if ``text`` contains '#'."""
    return json.dumps({"text": text, "lang": "en", "coordinates": IN_INDIA} | fields)


def number_lines(lines: Iterable, start: int = 1) -> list[tuple]:
    return list(enumerate(lines, start))


def arrow_table(schema: str, data: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples; ``schema`` is a table name in ``SCHEMAS`` or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, data: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, data))


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    for name, data in tables.items():
        pq.write_table(arrow_table(name, data), table_path(str(folder), name))
    return str(folder)


def add_input_file(folder: Path, content: pa.Table | Sequence[str]) -> str:
    """Add a Parquet or text file to ``folder``, with a later mtime than the files added before it."""
    folder.mkdir(exist_ok=True)
    file_index = len(list(folder.iterdir()))
    path = folder / f"file-{file_index}"
    if isinstance(content, pa.Table):
        pq.write_table(content, path)
    else:
        path.write_bytes("".join(f"{line}\n" for line in content).encode())
    os.utime(path, (_BASE_MTIME_SECONDS + file_index,) * 2)
    return str(folder)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows(result: DataFrame | list[tuple], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal as multisets, with a small tolerance for floats."""
    actual_rows = sorted(
        result if isinstance(result, list) else rows(result), key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    unmatched = actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :]
    assert (
        not unmatched
    ), f"{len(actual_rows)} rows for {len(expected_rows)}, such as {unmatched[:5]}"


def plan_metrics(df: DataFrame, *metric_names: str) -> list[int]:
    """Execute ``df`` and return the named metrics from every physical plan node that has them."""
    df.collect()
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        metrics, node_name = node.metrics(), node.nodeName()
        values += [
            metrics.apply(name).value()
            for name in metric_names
            if metrics.contains(name)
        ]
        if node_name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
    return values


def completed_task_counts(spark, job_group: str) -> list[int]:
    """Return the number of completed tasks for each stage that ran in a job group."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, sorted({stage for job in jobs for stage in job.stageIds})
    )
    return [
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            if name in sql:
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    actual = df.toArrow()
    assert expected.num_rows, "the tables give this SQL nothing to compare"
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert field.type.id == expected_field.type.id, f"{field} != {expected_field}"
    assert_rows(rows(actual), rows(expected))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
        for value in row
    ]
