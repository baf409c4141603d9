"""Text sources for files, file streams and sockets. Each returns a single ``line`` column."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trendspark.functions.text import first_csv_field
from trendspark.sources.numbering import with_source_split

LINE_SCHEMA = "line string"

# The CSV parser fails on lines with too many fields. Lines never contain a carriage return, so
# using it for the delimiter and quote keeps them intact. The first field is extracted afterwards.
_WHOLE_LINE_CSV = {"header": False, "sep": "\r\r", "quote": "\r", "escape": "\r"}


def read_lines(spark: SparkSession, path: str, first_field: bool = False) -> DataFrame:
    """Read whole lines, or only the first CSV field of each line if ``first_field`` is set."""
    return _load_lines(spark.read.option("path", path), first_field)


def watch_lines(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    first_field: bool = False,
) -> DataFrame:
    """Stream lines from files arriving in ``folder`` or its subfolders, oldest file first."""
    reader = spark.readStream.option("path", folder)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_lines(reader, first_field)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP server. The socket source cannot replay data after a restart."""
    stream_df = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .load()
    )
    return stream_df.select(F.col("value").alias("line"))


def watch_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream JSON Lines files, using each file's arrival time as ``received_at``.

    Text files have no line numbers, so jobs assign line IDs per batch using ``with_line_ids``.
    """
    return with_source_split(watch_lines(spark, folder, files_per_batch))


def read_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header row. Schema inference requires an extra pass over the data."""
    return spark.read.csv(path, header=True, inferSchema=True)


def _load_lines(
    reader: DataFrameReader | DataStreamReader, first_field: bool
) -> DataFrame:
    reader = reader.schema(LINE_SCHEMA).option("recursiveFileLookup", True)
    if not first_field:
        return reader.load(format="text")
    lines_df = reader.load(format="csv", **_WHOLE_LINE_CSV)
    return lines_df.select(first_csv_field(F.col("line")).alias("line"))
