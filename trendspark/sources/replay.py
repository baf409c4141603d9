"""Export stored rows in their source file formats so file-based jobs can replay historical data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.text import replace_line_breaks
from trendspark.operators.ranking import ROW_BITS
from trendspark.session import get_shuffle_partitions
from trendspark.sources.filesystem import Location
from trendspark.sources.tables import stream_parquet

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def export_lines(rows: DataFrame, column: str, folder: str) -> str:
    """Write the non-null values of a column as text files, and return the folder."""
    line = replace_line_breaks(F.col(column), "\n")
    # Readers strip a file's leading BOM, so add an extra one if the first line starts with a BOM.
    is_first_line = F.monotonically_increasing_id() % (1 << ROW_BITS) == 0
    bom = F.when(
        is_first_line & F.col(column).startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    rows.filter(F.col(column).isNotNull()).select(
        F.concat_ws("", bom, line)
    ).write.text(folder)
    return folder


def export_csv(rows: DataFrame, header: Sequence[str], folder: str) -> str:
    """Write rows as CSV files that each start with the given header, and return the folder."""
    rows.toDF(*header).write.csv(folder, header=True)
    return folder


class Replay:
    """Stages files and moves them into the ``watched`` folder one batch at a time.

    A batch may be written by many tasks but is released with a single rename, so a stream sees it
    atomically regardless of size. Batches are released in ascending ``batch_no`` order.
    """

    def __init__(
        self, rows: DataFrame, folder: str, file_format: str = "parquet"
    ) -> None:
        root = Location(rows.sparkSession, folder)
        self._held = root / "held"
        self._watched = root / "watched"
        self._schema = rows.drop("batch_no").schema
        rows.write.save(self._held.path, file_format, partitionBy="batch_no")
        self._watched.make_folder()
        self._waiting = sorted(
            self._held.names(), key=lambda name: -int(name.partition("=")[2])
        )
        self.watched = self._watched.path

    @classmethod
    def by_file(cls, rows: DataFrame, file_column: str, folder: str) -> "Replay":
        """Create a replay with one batch per value of the integer column ``file_column``."""
        return cls(_rebalance_by_file(rows, file_column, "*"), folder)

    @classmethod
    def of_lines(
        cls, rows: DataFrame, column: str, file_column: str, folder: str
    ) -> "Replay":
        """Create a text replay of the non-null values of ``column``, batched by ``file_column``."""
        non_null_rows = rows.filter(F.col(column).isNotNull())
        line = replace_line_breaks(F.col(column), "\n").alias("line")
        return cls(_rebalance_by_file(non_null_rows, file_column, line), folder, "text")

    @classmethod
    def in_order(
        cls, rows: DataFrame, order_by: Sequence[str], folder: str, batches: int
    ) -> "Replay":
        """Create a replay of about ``batches`` batches, range-partitioned by ``order_by``."""
        files_per_batch = max(1, get_shuffle_partitions(rows.sparkSession) // 2)
        partitioned = rows.repartitionByRange(batches * files_per_batch, *order_by)
        batch_no = F.expr(f"spark_partition_id() div {files_per_batch}")
        return cls(partitioned.withColumn("batch_no", batch_no), folder)

    def stream(self) -> DataFrame:
        """Return the released rows as a stream. Only supported for Parquet replays."""
        spark = self._held.spark
        return stream_parquet(
            spark, self.watched, self._schema, recursiveFileLookup=True
        )

    def release_next(self) -> None:
        """Move the next staged batch, if any, into the watched folder."""
        if self._waiting:
            name = self._waiting.pop()
            (self._held / name).rename(self._watched / name)


def _rebalance_by_file(
    rows: DataFrame, file_column: str, content: Column | str
) -> DataFrame:
    """Rebalance by file. Unlike repartitioning, this splits files over the advisory size."""
    return rows.select(content, F.col(file_column).alias("batch_no")).hint(
        "rebalance", "batch_no"
    )
