"""Jobs that ingest the raw feed from a table or ``watch_feed`` and forward or store it.

Each job parses a line only once and writes rejected lines to ``<output>/rejects``.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.analytics.feed import REJECT_SCHEMA, parse_feed, rejects, tweets
from trendspark.analytics.subscriptions import Subscription
from trendspark.operators.grouping import latest_by_key
from trendspark.sources.batch_tables import AppendTable, LogTable, MergeTable
from trendspark.sources.broker import Topic
from trendspark.sources.lines import watch_lines
from trendspark.sources.numbering import with_line_ids
from trendspark.streaming.job import StreamJob

TWEETS_PER_FILE = 100_000

_TWEET_SCHEMA = (
    "tweet_id bigint, posted_at timestamp, author_id bigint, followers bigint, lang string, "
    "text string, longitude double, latitude double"
)
_latest_per_tweet = latest_by_key(
    ["tweet_id"], by=["deleted", "received_at", "line_id"]
)


class FeedRelay(StreamJob):
    """Base class for jobs that forward the text of tweets matching a subscription."""

    rereads_batch = True

    def __init__(
        self, spark: SparkSession, output: str, subscription: Subscription
    ) -> None:
        self.rejects = LogTable(spark, f"{output}/rejects", REJECT_SCHEMA)
        self.subscription = subscription

    def prepare(self, batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = parse_feed(with_line_ids(batch, batch_id))
        is_rejected = F.col("text").isNull()
        filtered = parsed.filter(is_rejected | self.subscription.matches())
        rejected_line = F.when(is_rejected, F.col("line")).alias("line")
        return filtered.select("line_id", "text", "reason", rejected_line)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.rejects.commit(rejects(batch), batch_id)
        self.relay(tweets(batch), batch_id)

    @abstractmethod
    def relay(self, tweets: DataFrame, batch_id: int) -> None:
        """Write one batch of ``line_id`` and ``text`` rows to the sink."""


class FeedToTopic(FeedRelay):
    """Publishes each matching tweet's text as one UTF-8 record, keyed by ``line_id``."""

    def __init__(
        self, topic: Topic, output: str, subscription: Subscription = Subscription()
    ) -> None:
        super().__init__(topic.spark, output, subscription)
        self.topic = topic

    def relay(self, tweets: DataFrame, batch_id: int) -> None:
        records = tweets.selectExpr(
            "binary(string(line_id)) AS key", "binary(text) AS payload"
        )
        self.topic.publish(records, batch_id)

    def result(self) -> DataFrame:
        return self.topic.read().selectExpr(
            "try_cast(string(key) AS bigint) AS line_id", "topic", "payload AS value"
        )


class FeedToFiles(FeedRelay):
    """Writes each matching tweet's text, newline-terminated, to files under ``<output>/tweets``.

    Each tweet is written as one record, so a multiline tweet is never split across files.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        subscription: Subscription = Subscription(),
        tweets_per_file: int = TWEETS_PER_FILE,
    ) -> None:
        super().__init__(spark, output, subscription)
        self.files = AppendTable(
            spark,
            f"{output}/tweets",
            "tweet string",
            "text",
            maxRecordsPerFile=tweets_per_file,
        )

    def relay(self, tweets: DataFrame, batch_id: int) -> None:
        self.files.commit(tweets.select(F.col("text").alias("tweet")), batch_id)

    def result(self) -> DataFrame:
        return self.files.read()

    def landed_lines(self) -> DataFrame:
        """Return the output files as a stream of ``line`` rows for downstream jobs."""
        return watch_lines(self.files.spark, self.files.create())


class TweetTable(StreamJob):
    """Maintains a typed table with the latest record of each tweet that has not been deleted.

    Delete notices are stored as tombstones, which take precedence over earlier and later records.
    """

    rereads_batch = True

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.rejects = LogTable(spark, f"{output}/rejects", REJECT_SCHEMA)
        schema = (
            f"{_TWEET_SCHEMA}, deleted boolean, received_at timestamp, line_id bigint"
        )
        self.table = MergeTable(spark, f"{output}/tweets", schema, _latest_per_tweet)

    def prepare(self, batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = parse_feed(with_line_ids(batch, batch_id)).withColumns(
            {
                "tweet_id": F.when(F.col("text").isNotNull(), F.col("tweet_id")),
                "posted_at": F.timestamp_millis("posted_ms"),
                "deleted": F.lit(False),
            }
        )
        is_rejected = F.col("tweet_id").isNull() & F.col("deleted_id").isNull()
        return parsed.select(
            *self.table.schema.names,
            "deleted_id",
            F.when(is_rejected, F.coalesce("reason", F.lit("no_id"))).alias("reason"),
            F.when(is_rejected, F.col("line")).alias("line"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.rejects.commit(batch.filter("reason IS NOT NULL"), batch_id)
        tombstones = batch.selectExpr("deleted_id AS tweet_id", "true AS deleted")
        changes = batch.unionByName(tombstones, allowMissingColumns=True)
        valid_changes = changes.filter("tweet_id IS NOT NULL").select(
            *self.table.schema.names
        )
        self.table.commit(_latest_per_tweet(valid_changes), batch_id)

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .filter("NOT deleted")
            .drop("deleted", "received_at", "line_id")
        )
