"""Streaming jobs for running hashtag counts and leaderboards.

Unless noted otherwise, each job expects a stream of tag occurrences (``tweet_word``), as produced
by ``extract_text_tags`` and ``extract_record_tags`` from a socket, a watched directory or a topic.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.analytics.hashtags import (
    COUNT_SCHEMA,
    count_tags,
    tag_ranking_order,
    extract_text_tags,
    top_tags,
)
from trendspark.functions.text import line_pieces
from trendspark.operators.grouping import latest_by_key, sum_by_key
from trendspark.operators.ranking import top_k
from trendspark.sources.batch_tables import MergeTable, SnapshotTable
from trendspark.sources.broker import Topic
from trendspark.sources.numbering import with_line_ids
from trendspark.streaming.deduplication import deduplicate_stream
from trendspark.streaming.job import StreamJob

TAGS_PER_TASK = 1 << 18


class RunningTagCount(StreamJob):
    """Base class for jobs where every batch holds the cumulative ``count`` of each tag."""

    output_mode = "complete"
    keeps_counts = True

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_tags(stream_df)


class HashtagTrend(RunningTagCount):
    """Writes a snapshot of all tag counts, in descending order, after every batch."""

    rereads_batch = True

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.counts = SnapshotTable(spark, f"{output}/counts", COUNT_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Coalesce: every task reading the batch reports state store metrics, even with few tags.
        num_partitions = max(1, math.ceil(batch_df.count() / TAGS_PER_TASK))
        self.counts.commit(
            batch_df.coalesce(num_partitions).orderBy(tag_ranking_order()), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    def preview(self) -> DataFrame:
        return self.result().orderBy(tag_ranking_order())


class TrendBoard(RunningTagCount):
    """Refreshes the leaderboard of top tags after every batch."""

    def __init__(self, spark: SparkSession, output: str, size: int = 20) -> None:
        self.board = SnapshotTable(
            spark, f"{output}/board", f"place int, {COUNT_SCHEMA}"
        )
        self.size = size

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.board.commit(top_tags(batch_df, self.size), batch_id)

    def result(self) -> DataFrame:
        return self.board.read()


class TrendPublisher(RunningTagCount):
    """Publishes the complete counts after every batch, as records like ``{#tag, 3}``.

    The ``set_no`` header identifies a record's set, and ``set_size`` gives the number of records
    in that set so consumers can check that it is complete.
    """

    rereads_batch = True

    def __init__(self, topic: Topic) -> None:
        self.topic = topic

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        headers_sql = f"map('set_no', binary('{batch_id}'), 'set_size', binary('{batch_df.count()}'))"
        records = batch_df.selectExpr(
            "binary(tweet_word) AS key",
            "binary(concat('{', tweet_word, ', ', count, '}')) AS payload",
            f"map_entries({headers_sql}) AS headers",
        )
        self.topic.publish(records, batch_id)

    def result(self) -> DataFrame:
        return get_latest_complete_set(self.topic.read())


def get_latest_complete_set(records: DataFrame) -> DataFrame:
    """Return ``topic`` and text ``value`` for the latest complete set from ``TrendPublisher``."""
    parsed_records = records.selectExpr(
        "topic",
        "string(payload) AS value",
        "bigint(string(map_from_entries(headers)['set_no'])) AS set_no",
        "bigint(string(map_from_entries(headers)['set_size'])) AS set_size",
    ).distinct()
    complete_sets = (
        parsed_records.groupBy("set_no", "set_size").count().filter("count = set_size")
    )
    latest_set_no = complete_sets.agg(F.max("set_no")).scalar()
    return parsed_records.filter(F.col("set_no") == latest_set_no).select(
        "topic", "value"
    )


class BoardHistory(StreamJob):
    """Stores the leaderboard as of each input file.

    Expects ``file_no`` and ``tweet``, one file per batch. If a later batch contains more lines with
    the same ``file_no``, that file's leaderboard is replaced.
    """

    output_mode = "complete"
    keeps_counts = True

    def __init__(self, spark: SparkSession, output: str, size: int = 20) -> None:
        schema = f"file_no bigint, place int, {COUNT_SCHEMA}, version bigint"
        merge_fn = latest_by_key(["file_no", "place"], by=["version"])
        self.boards = MergeTable(spark, f"{output}/boards", schema, merge_fn)
        self.size = size

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Non-hashtag tokens are grouped under a null key. Every tweet is padded with one such
        # token, so the null row tracks the latest file number.
        tag = F.when(F.col("piece").contains("#"), F.lower("piece")).alias("tweet_word")
        tagged_tweet = F.when(F.col("tweet").contains("#"), F.col("tweet"))
        padded_tokens = F.array_append(line_pieces(tagged_tweet), "")
        tokens = stream_df.withColumn("piece", F.explode_outer(padded_tokens))
        return tokens.groupBy(tag).agg(
            F.count("*").alias("count"), F.max("file_no").alias("last")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        nulls_first_order = [F.col("tweet_word").isNotNull(), *tag_ranking_order()]
        top_rows = top_k(batch_df, nulls_first_order, self.size + 1)
        board = top_rows.selectExpr("*", "max(last) OVER () AS file_no").filter(
            "place > 1"
        )
        versioned_board = board.withColumns(
            {"place": F.col("place") - 1, "version": F.lit(batch_id)}
        )
        self.boards.commit(versioned_board, batch_id)

    def result(self) -> DataFrame:
        return self.boards.read().drop("version")

    def preview(self) -> DataFrame:
        return self.result().orderBy(F.desc("file_no"), "place")


class DeduplicatedTrend(StreamJob):
    """Deduplicates tweets by ID and counts tags separately for originals and retweets.

    Expects parsed tweets in arrival order. The state store holds only the IDs seen so far. Each
    batch contains the incoming tweets plus a marker row, flagged ``is_debut``, for each new ID.
    """

    output_mode = "update"
    rereads_batch = True

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = "tweet_word string, original_count bigint, retweet_count bigint"
        self.counts = SnapshotTable(spark, f"{output}/counts", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        tags = F.filter(line_pieces(F.col("text")), lambda token: token.contains("#"))
        tweets_with_id = stream_df.filter(F.col("tweet_id").isNotNull())
        position_columns = (
            ["line_id"] if "line_id" in stream_df.columns else ["file", "split"]
        )
        tweets = tweets_with_id.select(
            *("tweet_id", "received_at", *position_columns),
            F.col("original_id").isNotNull().alias("is_retweet"),
            F.array_join(tags, " ").alias("tags"),
        )
        new_ids = deduplicate_stream(tweets_with_id, ["tweet_id"]).withColumn(
            "is_debut", F.lit(True)
        )
        return tweets.unionByName(new_ids, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        tweets = with_line_ids(batch_df.filter("is_debut IS NULL"), batch_id)
        earliest_record = F.min(
            F.struct("received_at", "line_id", "is_retweet", "tags")
        ).alias("first")
        deduplicated_tweets = tweets.groupBy("tweet_id").agg(earliest_record)
        new_tweets = deduplicated_tweets.join(
            batch_df.filter("is_debut"), "tweet_id", "left_semi"
        )
        increments = extract_text_tags(new_tweets.select("first.*"), "tags").selectExpr(
            "tweet_word",
            "bigint(NOT is_retweet) AS original_count",
            "bigint(is_retweet) AS retweet_count",
        )
        totals = sum_by_key("tweet_word")(
            increments.unionByName(self.counts.read(before=batch_id))
        )
        self.counts.commit(totals, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()

    def preview(self) -> DataFrame:
        return self.result().orderBy(F.desc("original_count"), "tweet_word")
