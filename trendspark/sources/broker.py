"""Broker topics backed by Kafka or emulated with a folder of Parquet files.

Both return records with the ``tweet_topic`` table schema, plus ``key`` and ``headers``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.sources.batch_tables import AppendTable
from trendspark.sources.tables import SCHEMAS, stream_parquet

TWEET_TOPIC = "india-tweets"
HASHTAG_TOPIC = "hashtags"

RECORD_SCHEMA = f"{SCHEMAS['tweet_topic']}, key binary, headers array<struct<key: string, value: binary>>"

# The number of IDs that monotonically_increasing_id reserves for each partition.
_OFFSETS_PER_BATCH = 1 << 33

_KAFKA_COLUMNS = {
    "partition": "partition_no",
    "offset": "offset_no",
    "timestamp": "sent_at",
    "value": "payload",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    Spark's Kafka sink has at-least-once semantics, so a batch replayed after a failure is sent
    again. Replayed records have the same keys and headers, which consumers can use to deduplicate.
    """

    spark: SparkSession
    brokers: str
    name: str
    records_per_batch: int | None = None

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options. An existing checkpoint overrides ``startingOffsets``."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Allow a skewed Kafka partition to be split across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return options

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {"kafka.bootstrap.servers": self.brokers, "topic": self.name}

    def stream(self) -> DataFrame:
        """Stream the topic's records, starting from the earliest offsets."""
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self.read_options())
        )

    def read(self) -> DataFrame:
        """Read the topic's current records as a batch DataFrame."""
        return from_kafka(self.spark.read.load(format="kafka", **self.read_options()))

    def publish(self, records_df: DataFrame, batch_id: int) -> None:
        """Publish records with a binary ``payload`` and optional ``key`` and ``headers``."""
        to_kafka(records_df).write.save(format="kafka", **self.write_options())


class StoredTopic(AppendTable):
    """A file-backed topic with the ``KafkaTopic`` interface and exactly-once batch writes."""

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        super().__init__(spark, folder, RECORD_SCHEMA)
        self.name = name

    def stream(self) -> DataFrame:
        """Stream the topic's records, starting from the earliest offsets."""
        return stream_parquet(
            self.spark, self.create(), RECORD_SCHEMA, recursiveFileLookup=True
        )

    def publish(self, records_df: DataFrame, batch_id: int) -> None:
        """Write records with one topic partition per task. Offsets have gaps between batches."""
        row_index = F.monotonically_increasing_id() % _OFFSETS_PER_BATCH
        metadata_cols = {
            "topic": F.lit(self.name),
            "partition_no": F.spark_partition_id(),
            "offset_no": batch_id * _OFFSETS_PER_BATCH + row_index,
            "sent_at": F.current_timestamp(),
        }
        self.commit(records_df.withColumns(metadata_cols).to(self.schema), batch_id)


Topic = KafkaTopic | StoredTopic


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Rename and cast Kafka source columns to match ``RECORD_SCHEMA``."""
    records_df = kafka_df.withColumnsRenamed(_KAFKA_COLUMNS).drop("timestampType")
    return records_df.withColumn("partition_no", F.col("partition_no").cast("bigint"))


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Rename ``payload`` to ``value``, as required by Spark's Kafka sink."""
    return records_df.withColumnRenamed("payload", "value")
