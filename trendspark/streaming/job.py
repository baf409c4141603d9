"""Base class and helpers for starting, checkpointing and running streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendspark.scratch import scratch_scope
from trendspark.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    get_shuffle_partitions,
    temporary_settings,
)
from trendspark.sources.batch_tables import BatchTable
from trendspark.sources.filesystem import Location

# Keep state on executor disks rather than on the heap, and checkpoint only the changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On local disk, the default checkpoint file manager spawns several processes per file rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# The checkpoint fixes the state partition count, and a query may start before executors register.
_MIN_COUNT_PARTITIONS = 8


class StreamJob(ABC):
    """Base class for a streaming query and the tables it maintains.

    Spark replays the last batch after a failure. Jobs commit to batch tables and read their own
    output as of the previous batch, so a replay neither loses nor duplicates data.
    """

    output_mode = "append"
    rereads_batch = False
    keeps_counts = False

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run on the streaming DataFrame."""
        return stream

    def prepare(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Apply operations unsupported on streams to each batch, before it is cached."""
        return batch

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Commit one batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last committed batch."""

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        interval: str | None = None,
        available_now: bool = False,
        show_rows: int = 0,
        after_batch: Callable[[], None] = lambda: None,
    ) -> StreamingQuery:
        """Start or resume the job.

        Batches are triggered back to back, or every ``interval`` if set. With ``available_now``,
        the query stops after processing all available input. ``show_rows`` is the number of result
        rows to print after each batch.
        """
        self._check_pairing(Location(stream.sparkSession, checkpoint))

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                batch = self.prepare(batch, batch_id)
                if self.rereads_batch:
                    batch.persist()
                try:
                    self.write_batch(batch, batch_id)
                finally:
                    batch.unpersist()
            if show_rows:
                self.preview().show(show_rows, truncate=False)
            after_batch()

        writer = self.transform(stream).writeStream.outputMode(self.output_mode)
        writer = writer.foreachBatch(process_batch)
        with (
            _with_state_partition_per_core(stream.sparkSession)
            if self.keeps_counts
            else nullcontext()
        ):
            return _start_query(stream, writer, checkpoint, interval, available_now)

    def catch_up(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream, checkpoint, available_now=True).awaitTermination()
        return self.result()

    def replay(
        self, stream: DataFrame, checkpoint: str, release_next: Callable[[], None]
    ) -> DataFrame:
        """Process each batch supplied by ``release_next`` in turn, stop, and return the result."""
        release_next()
        query = self.start(stream, checkpoint, after_batch=release_next)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return self.result()

    def preview(self) -> DataFrame:
        """Return the result in display order."""
        return self.result()

    def _check_pairing(self, checkpoint: Location) -> None:
        """Reject a new checkpoint with existing output, as new batches would look like replays."""
        if (checkpoint / "offsets").exists():
            return
        for table in vars(self).values():
            if isinstance(table, BatchTable) and table.next_batch_id():
                raise ValueError(
                    f"{table.path} holds batches unknown to {checkpoint.path}"
                )


def print_counts(
    counts: DataFrame,
    checkpoint: str,
    interval: str | None = None,
    available_now: bool = False,
    show_rows: int = 20,
) -> StreamingQuery:
    """Print the first rows of a streaming aggregate after each batch, without truncating values.

    No output is persisted.
    """
    writer = counts.writeStream.format("console").options(
        numRows=show_rows, truncate=False
    )
    with _with_state_partition_per_core(counts.sparkSession):
        return _start_query(
            counts, writer.outputMode("complete"), checkpoint, interval, available_now
        )


def await_any_termination(*queries: StreamingQuery) -> None:
    """Wait for any query to terminate, then stop the others. Query failures are propagated."""
    try:
        while not any(query.awaitTermination(timeout=1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def _with_state_partition_per_core(spark: SparkSession) -> AbstractContextManager:
    """Cap shuffle partitions so aggregations started in this context update state in one task wave.

    Each state partition costs a task, a commit and a report to the driver per batch, regardless of
    batch size. A partition count tuned for full tables would add that overhead to every batch.
    """
    max_partitions = max(spark.sparkContext.defaultParallelism, _MIN_COUNT_PARTITIONS)
    return temporary_settings(
        spark,
        {SHUFFLE_PARTITIONS: str(min(get_shuffle_partitions(spark), max_partitions))},
    )


def _start_query(
    stream: DataFrame,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None,
    available_now: bool,
) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    spark = stream.sparkSession
    on_local_disk = Location(spark, checkpoint).is_local()
    with default_settings(
        spark, _STATE_SETTINGS | (_LOCAL_DISK_SETTINGS if on_local_disk else {})
    ):
        return writer.option("checkpointLocation", checkpoint).start()
