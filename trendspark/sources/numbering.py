"""Assign line numbers to raw text files, independent of Spark's input splits."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendspark.operators.grouping import aggregate
from trendspark.operators.skew import broadcast_if_small
from trendspark.scratch import materialize, scratch_scope
from trendspark.sources.batch_tables import AppendTable

# The low 36 bits of a streaming line ID hold the position in the batch; the rest hold the batch ID.
_LINE_BITS = 36
_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def with_source_split(lines: DataFrame) -> DataFrame:
    """Add ``file``, ``split`` and ``received_at`` metadata to a batch or streaming text scan."""
    return lines.selectExpr(
        "line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "_metadata.file_modification_time AS received_at",
    )


def number_lines(lines: DataFrame, file_order: Column) -> DataFrame:
    """Add a per-file ``line_no`` and a global ``line_id``, both starting at 1.

    The input must have the columns from ``with_source_split`` and must not have been shuffled.
    Rows are materialized with their position in their split, so only one row per split has to be
    sorted to compute the cumulative offsets.
    """
    indexed = materialize(lines.withColumn("place", F.monotonically_increasing_id()))
    splits = aggregate(
        indexed.withColumn("file_order", file_order),
        ["file_order", "file", "split"],
        last_place="max(place)",
        lines="count(*)",
    )
    file_running_total = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split")
    )
    global_running_total = F.sum("lines").over(
        Window.orderBy("file_order", "file", "split")
    )
    offsets = splits.select(
        "file",
        "split",
        (file_running_total - F.col("last_place")).alias("line_no"),
        (global_running_total - F.col("last_place")).alias("line_id"),
    )
    number_columns = {
        name: F.col(name) + F.col("place") for name in ("line_no", "line_id")
    }
    with_offsets = indexed.join(
        broadcast_if_small(materialize(offsets)), ["file", "split"]
    )
    return with_offsets.withColumns(number_columns).drop("place", "split")


def with_line_ids(batch: DataFrame, batch_id: int) -> DataFrame:
    """Add ``line_id`` to a batch of raw lines, unless the column already exists.

    IDs are unique across the stream and ordered by batch ID, file arrival time and position in the
    file. A replayed batch gets the same IDs.
    """
    if "line_id" in batch.columns:
        return batch
    numbered = number_lines(batch, F.col("received_at")).drop("file", "line_no")
    overflow_error = F.raise_error(
        "too many lines in one batch; limit the files per batch"
    )
    local_id = F.when(F.col("line_id") < 1 << _LINE_BITS, F.col("line_id")).otherwise(
        overflow_error
    )
    return numbered.withColumn("line_id", local_id + (batch_id << _LINE_BITS))


class LineStore:
    """Append-only store of lines loaded from raw files, with stable line numbers.

    Each load writes its lines and its file manifest in a single commit, so it is safe to retry
    after a failure.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "file string, file_no bigint, line_no bigint, line_id bigint, received_at timestamp, "
            "line string, shelf string"
        )
        self._table = AppendTable(spark, path, schema, partition_by=["shelf"])

    def load(self, path: str, file_no: Column | None = None) -> None:
        """Load the files under ``path``, skipping file paths that are already in the store.

        ``file_no`` is an expression over the ``file`` path column that must give each file a unique
        number greater than any stored. By default, files are numbered by arrival time, then path.
        """
        spark = self._table.spark
        batch_id = self._table.next_batch_id()
        manifest = self._table.read(before=batch_id).filter("shelf = 'files'")
        listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        new_files = listing.selectExpr("path", "_metadata.file_path AS file").join(
            manifest, "file", "anti"
        )
        # Safe to collect: this is no larger than the file listing Spark builds to plan the scan.
        paths = [
            _GLOB_CHARACTERS.sub(r"\\\g<0>", row.path)
            for row in new_files.select("path").collect()
        ]
        if not paths:
            return

        max_file_no, max_line_id = manifest.agg(
            F.max("file_no"), F.zeroifnull(F.max("line_id"))
        ).first()
        file_order = F.col("received_at") if file_no is None else file_no
        with scratch_scope():
            lines = with_source_split(spark.read.schema("line string").text(paths))
            lines = number_lines(lines, file_order).withColumn(
                "line_id", F.col("line_id") + max_line_id
            )
            if file_no is None:
                file_no = F.row_number().over(Window.orderBy("line_id")) + (
                    max_file_no or 0
                )
            files = aggregate(lines, ["file"], line_id="max(line_id)")
            files = materialize(files.withColumn("file_no", file_no))
            _validate_file_numbers(files, max_file_no)

            lines = lines.join(broadcast_if_small(files.drop("line_id")), "file").drop(
                "file"
            )
            combined = lines.withColumn("shelf", F.lit("lines")).unionByName(
                files.withColumn("shelf", F.lit("files")), allowMissingColumns=True
            )
            self._table.commit(combined, batch_id)

    def read(self) -> DataFrame:
        """Return each ``line`` with ``file_no``, ``line_no``, ``line_id`` and ``received_at``."""
        return self._table.read().filter("shelf = 'lines'").drop("file", "shelf")


def _validate_file_numbers(files: DataFrame, max_file_no: int | None) -> None:
    valid_files = (
        files if max_file_no is None else files.filter(F.col("file_no") > max_file_no)
    )
    if valid_files.agg(F.count_distinct("file_no")).first()[0] != files.count():
        raise ValueError(
            "each new file needs a number of its own, above those already stored"
        )
