"""Spooling of socket lines to files, so that streaming jobs can resume after a restart."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendspark.sources.batch_tables import AppendTable
from trendspark.sources.lines import LINE_SCHEMA, watch_lines


class LineSpool:
    """A staging directory between a non-replayable source and downstream jobs.

    Socket offsets restart at zero on every connection, so checkpoints cannot be reused across
    connections. Jobs read from the spool instead, and can resume without losing spooled lines.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = AppendTable(spark, folder, LINE_SCHEMA, "text")

    def record(
        self, stream_df: DataFrame, interval: str = "2 seconds"
    ) -> StreamingQuery:
        """Start appending a stream of ``line`` after the lines of earlier connections."""
        batch_id_offset = self._files.next_batch_id()

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._files.commit(batch_df, batch_id_offset + batch_id)

        writer = stream_df.writeStream.foreachBatch(append_batch).trigger(
            processingTime=interval
        )
        checkpoint_path = f"{self._files.path}/_connections/{uuid.uuid4().hex}"
        return writer.option("checkpointLocation", checkpoint_path).start()

    def lines(self, first_field: bool = False) -> DataFrame:
        """Return a replayable stream of the lines from all past and future connections."""
        return watch_lines(
            self._files.spark, self._files.create(), first_field=first_field
        )
