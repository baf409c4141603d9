"""Schemas and readers for tables stored as ``<name>.parquet`` files or folders under one root."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendspark.sources.filesystem import Location

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "rating_csv": "line_id bigint, file_no bigint, line string",
    "movies": "movie_id bigint, title string, genres string",
    "hero_graph": "line_id bigint, line string",
    "hero_names": "line_id bigint, line string",
    "book_lines": "line_id bigint, book_id bigint, line string",
    "tweet_feed": "line_id bigint, received_at timestamp, line string",
    "connection_lines": "line_id bigint, connection_no bigint, received_at timestamp, line string",
    "tweet_files": "line_id bigint, file_no bigint, tweet string",
    "tweet_topic": (
        "topic string, partition_no bigint, offset_no bigint, sent_at timestamp, payload binary"
    ),
    "feed_filters": (
        "filter_id bigint, lang string, track string, "
        "locations array<struct<west: double, south: double, east: double, north: double>>"
    ),
}

_ROW_GROUP_BYTES = 128 << 20
_WORTH_SPREADING_BYTES = 4 << 20
_BATCH_BYTES_PER_CORE = 4 * _ROW_GROUP_BYTES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the schema of the named table."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the first file under ``path`` starts with the Parquet magic bytes."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    return any(
        has_magic
        for (has_magic,) in lines.selectExpr("startswith(value, 'PAR1')").take(1)
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set ``spread`` when rows are expensive to process, to repartition a file that might otherwise
    be handled by a single task.
    """
    path = table_path(data_dir, name)
    df = read_parquet(spark, path, name)
    return _repartition_single_file(df, path) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table in place as a stream, in batches of a few row groups per core."""
    path = table_path(data_dir, name)
    df = stream_parquet(
        spark, path, SCHEMAS[name], maxBytesPerTrigger=_batch_bytes(spark)
    )
    return _repartition_single_file(df, path) if spread else df


def batch_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the number of batches in the table at the batch size used by ``stream_table``."""
    total_bytes = Location(spark, table_path(data_dir, name)).total_size()
    return max(1, math.ceil(total_bytes / _batch_bytes(spark)))


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Stream from a Parquet folder, or read a single Parquet file as a one-batch stream."""
    if Location(spark, path).is_file():
        # The streaming file source accepts only directories and glob patterns.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def _batch_bytes(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _repartition_single_file(lines: DataFrame, path: str) -> DataFrame:
    """Repartition only if the table is a single file that may be one row group (one task)."""
    table = Location(lines.sparkSession, path)
    if table.is_file() and _WORTH_SPREADING_BYTES < table.size() < _ROW_GROUP_BYTES:
        return lines.repartition(
            lines.sparkSession.sparkContext.defaultParallelism, "line_id"
        )
    return lines
