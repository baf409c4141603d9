"""Route late-arriving broker records to a separate output partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.analytics.topic_audit import PARTITION_KEY
from trendspark.operators.sequence import with_preceding_aggregates
from trendspark.sources.batch_tables import AppendTable, SnapshotTable
from trendspark.sources.tables import SCHEMAS
from trendspark.streaming.job import StreamJob


class LateRecordSplit(StreamJob):
    """Consumes records in offset order and writes late and on-time records to separate folders.

    A record's lag is the maximum ``sent_at`` at earlier offsets in its partition minus its own.
    The only state kept between batches is that high-water mark: one row per partition.
    """

    rereads_batch = True

    def __init__(
        self, spark: SparkSession, output: str, tolerance_minutes: int = 10
    ) -> None:
        self.records = AppendTable(
            spark,
            f"{output}/records",
            f"{SCHEMAS['tweet_topic']}, lag_ms bigint, arrival string",
            partition_by=["arrival"],
        )
        self.marks = SnapshotTable(
            spark,
            f"{output}/marks",
            "topic string, partition_no bigint, offset_no bigint, sent_at timestamp",
        )
        self.tolerance_us = tolerance_minutes * 60_000_000

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        high_water_marks = self.marks.read(before=batch_id).withColumn(
            "is_mark", F.lit(True)
        )
        combined = batch.unionByName(high_water_marks, allowMissingColumns=True)
        with_lag = (
            with_preceding_aggregates(
                combined, PARTITION_KEY, ["offset_no"], maxima=["sent_at"]
            )
            .filter("is_mark IS NULL")
            .withColumn(
                "lag_us", F.unix_micros("sent_at_before") - F.unix_micros("sent_at")
            )
        )
        is_late = F.col("lag_us") > self.tolerance_us
        lateness_columns = {
            "arrival": F.when(is_late, "late").otherwise("on_time"),
            "lag_ms": F.when(is_late, F.expr("lag_us div 1000")),
        }
        self.records.commit(with_lag.withColumns(lateness_columns), batch_id)

        max_aggs = [F.max(name).alias(name) for name in ("offset_no", "sent_at")]
        self.marks.commit(combined.groupBy(*PARTITION_KEY).agg(*max_aggs), batch_id)

    def result(self) -> DataFrame:
        """Return the late records with their lag."""
        late_records = self.records.read().filter("arrival = 'late'")
        return late_records.select(*PARTITION_KEY, "offset_no", "sent_at", "lag_ms")

    def on_time(self) -> DataFrame:
        return (
            self.records.read().filter("arrival = 'on_time'").drop("lag_ms", "arrival")
        )
