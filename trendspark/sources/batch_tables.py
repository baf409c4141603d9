"""Output tables with exactly-once writes, keyed by batch ID.

Each batch is written to a hidden staging folder and then renamed to ``batch_id=<n>``. Commits are
therefore atomic and idempotent: readers never see a partial batch, and replaying a committed batch
adds no rows. Like Spark's streaming checkpoints, this requires a file system with atomic renames.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendspark.sources.filesystem import Location

_BATCH_PREFIX = "batch_id="


class BatchTable:
    """A table with one folder per batch. Skipped or deleted batches leave gaps in the IDs."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **write_options: object,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._root = Location(spark, path)
        self._file_format = file_format
        self._partition_by = list(partition_by) or None
        self._write_options = write_options

    def create(self) -> str:
        """Create the table's root folder so a stream can watch it before the first commit."""
        self._root.make_folder()
        return self.path

    def next_batch_id(self) -> int:
        """Return the highest committed batch ID plus one, or 0 if there are no batches."""
        return max(self.batch_ids(), default=-1) + 1

    def batch_ids(self) -> list[int]:
        """Return the IDs of the existing batch folders in ascending order."""
        folder_names = (
            name for name in self._root.names() if name.startswith(_BATCH_PREFIX)
        )
        return sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in folder_names)

    def folder(self, batch_id: int) -> Location:
        """Return the location a batch is committed to."""
        return self._root / f"{_BATCH_PREFIX}{batch_id}"

    def commit(self, rows: DataFrame, batch_id: int) -> bool:
        """Commit a batch and return True, or return False if it is already committed."""
        target_folder = self.folder(batch_id)
        if target_folder.exists():
            # Upstream stateful operators only update their state when their output is consumed.
            rows.write.format("noop").mode("append").save()
            return False
        staging = self._root / f"_staging-{uuid.uuid4().hex}"
        self._conform(rows).write.save(
            staging.path,
            self._file_format,
            partitionBy=self._partition_by,
            **self._write_options,
        )
        staging.rename(target_folder)
        return True

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the batches with the given IDs."""
        return self.read_folders([self.folder(batch_id) for batch_id in batch_ids])

    def read_folders(self, folders: Sequence[Location]) -> DataFrame:
        """Read the given batch or partition folders."""
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self._scan(folders).select(*self.schema.names)

    def _scan(self, folders: Sequence[Location]) -> DataFrame:
        """Load the table's columns, plus ``batch_id`` if the folders contain any files."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.load([folder.path for folder in folders], self._file_format)

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema."""
        casts = (
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self.schema
        )
        return rows.selectExpr(*casts)


class AppendTable(BatchTable):
    """An append-only table that retains all batches, with contiguous IDs starting at 0.

    Small batches produce many folders, so the latest batch is found by binary search. Reads use a
    single glob pattern, letting Spark list the root folder once and the batch files in parallel.
    """

    def next_batch_id(self) -> int:
        return self._first_missing(0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ID ``before``."""
        if before == 0 or not self.folder(0).exists():
            return self.read_folders([])
        df = self._scan([self._root / f"{_BATCH_PREFIX}*"])
        if before is not None and "batch_id" in df.columns:
            df = df.filter(df["batch_id"] < before)
        return df.select(*self.schema.names)

    def _first_missing(self, start: int) -> int:
        def is_missing(batch_id: int) -> bool:
            return not self.folder(batch_id).exists()

        stride = 1
        while not is_missing(start + stride - 1):
            start, stride = start + stride, 2 * stride
        return start + bisect_left(
            range(start, start + stride - 1), True, key=is_missing
        )


class SnapshotTable(BatchTable):
    """A table where each batch is a full snapshot that replaces the previous one.

    The latest ``versions_kept`` versions are retained for in-flight queries. Older folders are
    deleted only if this instance wrote them; folders from earlier runs are preserved.
    """

    versions_kept = 10

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, schema)
        self._written: set[int] = set()

    def commit(self, rows: DataFrame, batch_id: int) -> bool:
        if not super().commit(rows, batch_id):
            return False
        self._written.add(batch_id)
        retained_versions = range(
            max(0, batch_id + 1 - self.versions_kept), batch_id + 1
        )
        retained_ids = {
            part for version in retained_versions for part in self._parts(version + 1)
        }
        for expired_id in self._written - retained_ids:
            self.folder(expired_id).remove()
        self._written &= retained_ids
        return True

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ID ``before``."""
        return self.read_batches(
            self._parts(self.next_batch_id() if before is None else before)
        )

    def _parts(self, batch_count: int) -> list[int]:
        """Return the IDs of the batches that make up the table after ``batch_count`` commits."""
        return [batch_count - 1] if batch_count else []


class MergeTable(SnapshotTable):
    """A merge-on-read table where each batch writes only its changes, one row per key.

    ``merge`` reduces rows to one per key and must also accept its own output. It is applied on
    read and during compaction: every 16th batch is compacted with the previous 15, every 256th with
    the previous 255, and so on. The number of folders to read and the write amplification both
    grow logarithmically with the number of batches.
    """

    fan_in = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, schema)
        self._merge = merge

    def commit(self, rows: DataFrame, batch_id: int) -> bool:
        active_ids = self._parts(batch_id + 1)
        ids_to_compact = [
            part for part in self._parts(batch_id) if part not in active_ids
        ]
        if ids_to_compact:
            rows = self._merge(
                self._conform(rows).unionByName(self.read_batches(ids_to_compact))
            )
        return super().commit(rows, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        batch_ids = self._parts(self.next_batch_id() if before is None else before)
        df = self.read_batches(batch_ids)
        return self._merge(df) if len(batch_ids) > 1 else df

    def read_unmerged(self, before: int | None = None) -> DataFrame:
        """Read unmerged rows, which may have duplicate keys, for callers that aggregate anyway."""
        return super().read(before)

    def _parts(self, batch_count: int) -> list[int]:
        batch_ids, span = [], 1
        while batch_count:
            while batch_count % (span * self.fan_in) == 0:
                span *= self.fan_in
            batch_ids.append(batch_count - 1)
            batch_count -= span
        return batch_ids


class LogTable(AppendTable):
    """An append-only table optimized for reading many small batches, such as alerts.

    All batch folders are retained, so a streaming reader sees each row once. Each run of
    ``run_length`` batches is also copied to a hidden, self-compacting table. Reads union that
    table with the subsequent batches, avoiding listing or opening the older folders.
    """

    run_length = 16

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, schema)
        self._runs = MergeTable(
            spark, (self._root / "_compacted").path, schema, _rebalance
        )

    def next_batch_id(self) -> int:
        return self._first_missing(self._runs.next_batch_id() * self.run_length)

    def commit(self, rows: DataFrame, batch_id: int) -> bool:
        committed = super().commit(rows, batch_id)
        complete_runs, remainder = divmod(batch_id + 1, self.run_length)
        if not remainder:
            for run_id in range(self._runs.next_batch_id(), complete_runs):
                batch_ids = range(
                    run_id * self.run_length, (run_id + 1) * self.run_length
                )
                self._runs.commit(_rebalance(self.read_batches(batch_ids)), run_id)
        return committed

    def read(self, before: int | None = None) -> DataFrame:
        run_count = self._runs.next_batch_id()
        tail_start = run_count * self.run_length
        end = self._first_missing(tail_start) if before is None else before
        if not 0 < tail_start <= end:
            return super().read(end)
        return self._runs.read_unmerged(run_count).union(
            self.read_batches(range(tail_start, end))
        )


def _rebalance(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance")
