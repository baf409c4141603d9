"""Sessionization and retweet matching over a stream of parsed tweets, with no limit on lateness."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendspark.operators.grouping import aggregate
from trendspark.operators.skew import lookup_join
from trendspark.scratch import materialize
from trendspark.sources.batch_tables import MergeTable
from trendspark.streaming.deduplication import deduplicate_stream
from trendspark.streaming.job import StreamJob

_MINUTE_MS = 60_000


class AuthorSessions(StreamJob):
    """Groups each author's tweets into sessions, split on gaps longer than ``gap_minutes``.

    Each batch writes sessions for its own new tweets. Merging combines them with stored sessions
    that overlap or fall within the gap, which also lets a late tweet bridge two sessions.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str, gap_minutes: int = 30) -> None:
        schema = (
            "author_id bigint, started_ms bigint, ended_ms bigint, tweet_count bigint"
        )
        self.sessions = MergeTable(
            spark, f"{output}/sessions", schema, self._join_touching
        )
        self.gap_ms = gap_minutes * _MINUTE_MS

    def transform(self, stream: DataFrame) -> DataFrame:
        dedup_keys = ["author_id", "tweet_id", "posted_ms"]
        return deduplicate_stream(stream.dropna(subset=dedup_keys), dedup_keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        intervals = batch.selectExpr(
            "author_id",
            "posted_ms AS started_ms",
            "posted_ms AS ended_ms",
            "1L AS tweet_count",
        )
        self.sessions.commit(self._join_touching(intervals), batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read().select(
            "author_id",
            F.timestamp_millis("started_ms").alias("started_at"),
            F.timestamp_millis("ended_ms").alias("ended_at"),
            "tweet_count",
        )

    def _join_touching(self, intervals: DataFrame) -> DataFrame:
        session_aggs = [
            F.min("started_ms").alias("started_ms"),
            F.max("ended_ms").alias("ended_ms"),
            F.sum("tweet_count").alias("tweet_count"),
        ]
        # Intervals that start in the same gap-sized time bucket share a session. Pre-aggregating
        # them limits even the most active author to one row per bucket in the window below.
        buckets = intervals.groupBy(
            "author_id", F.expr(f"started_ms div {self.gap_ms}")
        ).agg(*session_aggs)
        window = Window.partitionBy("author_id").orderBy("started_ms")
        previous_end = F.max("ended_ms").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = buckets.withColumn(
            "opens", F.col("started_ms") - previous_end > self.gap_ms
        )
        sessionized = flagged.withColumn("session", F.count_if("opens").over(window))
        return (
            sessionized.groupBy("author_id", "session")
            .agg(*session_aggs)
            .drop("session")
        )


class RetweetMatches(StreamJob):
    """Matches tweets to retweets posted within ``within_minutes``, as soon as both have arrived.

    A stream-stream join would keep all retweets of a viral tweet in one state partition
    indefinitely. Instead, both sides are stored as IDs and timestamps, sorted by event-time bucket
    (``slot``). A match spans at most two adjacent buckets, so a batch reads only its own and
    adjacent buckets, however old the referenced tweets are, and joins only rows that share its IDs.
    """

    listed_slots_limit = 2000

    def __init__(
        self, spark: SparkSession, output: str, within_minutes: int = 60
    ) -> None:
        self.sightings = MergeTable(
            spark,
            f"{output}/sightings",
            "slot bigint, tweet_id bigint, retweet_id bigint, posted_ms bigint, seen_in bigint",
            _merge_first_seen,
        )
        self.matches = MergeTable(
            spark,
            f"{output}/matches",
            "tweet_id bigint, retweet_id bigint, delay_ms bigint",
            lambda rows: rows.distinct(),
        )
        self.within_ms = within_minutes * _MINUTE_MS

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.dropna(subset=["tweet_id", "posted_ms"]).selectExpr(
            f"posted_ms div {max(self.within_ms, 1)} AS slot",
            "coalesce(original_id, tweet_id) AS tweet_id",
            "IF(original_id IS NULL, NULL, tweet_id) AS retweet_id",
            "posted_ms",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.sightings.commit(
            batch.distinct().withColumn("seen_in", F.lit(batch_id)), batch_id
        )
        candidates = materialize(self.involved_in(batch_id))
        originals = candidates.filter("retweet_id IS NULL").selectExpr(
            "tweet_id", "posted_ms AS original_ms", "seen_in AS original_seen_in"
        )
        matches = (
            lookup_join(
                candidates.filter("retweet_id IS NOT NULL"), originals, "tweet_id"
            )
            .withColumn("delay_ms", F.col("posted_ms") - F.col("original_ms"))
            .filter(F.col("delay_ms").between(0, self.within_ms))
            .groupBy("tweet_id", "retweet_id", "delay_ms")
            .agg(F.min(F.greatest("seen_in", "original_seen_in")).alias("completed_in"))
        )
        self.matches.commit(matches.filter(F.col("completed_in") == batch_id), batch_id)

    def involved_in(self, batch_id: int) -> DataFrame:
        """Return a committed batch's events plus earlier events they could match or duplicate."""
        new_events = self.sightings.read_batches([batch_id]).filter(
            F.col("seen_in") == batch_id
        )
        if not batch_id:
            return new_events
        prior_events = self.sightings.read_unmerged(before=batch_id)
        buckets = new_events.select(
            F.explode(F.expr("sequence(slot - 1, slot + 1)"))
        ).distinct()
        bucket_ids = [bucket for (bucket,) in buckets.take(self.listed_slots_limit + 1)]
        if len(bucket_ids) <= self.listed_slots_limit:
            prior_events = prior_events.filter(F.col("slot").isin(bucket_ids))

        is_original = F.col("retweet_id").isNull()
        retweets = prior_events.filter(~is_original)
        tweet_ids = materialize(new_events.select("tweet_id").distinct())
        originals = lookup_join(
            prior_events.filter(is_original), tweet_ids, "tweet_id", "left_semi"
        )
        pending_retweets = lookup_join(
            retweets, new_events.filter(is_original), "tweet_id", "left_semi"
        )
        duplicates = lookup_join(
            retweets, new_events.filter(~is_original), "retweet_id", "left_semi"
        )
        return reduce(
            DataFrame.unionByName, [new_events, originals, pending_retweets, duplicates]
        )

    def result(self) -> DataFrame:
        return self.matches.read()


def _merge_first_seen(rows: DataFrame) -> DataFrame:
    event_keys = ["slot", "tweet_id", "retweet_id", "posted_ms"]
    return aggregate(rows, event_keys, seen_in="min(seen_in)").orderBy(*event_keys)
