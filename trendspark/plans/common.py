"""I/O and streaming helpers shared by several reports."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.analytics.feed import parse_feed, prefilter_hashtag_lines, tweets
from trendspark.scratch import new_folder, temporary_folder
from trendspark.sources.broker import TWEET_TOPIC
from trendspark.sources.replay import Replay
from trendspark.sources.tables import batch_count, read_table, stream_table
from trendspark.streaming.job import StreamJob


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and parse every line into typed fields."""
    return parse_feed(read_table(spark, data_dir, "tweet_feed", spread=True))


def read_tagged_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the feed's tweets, prefiltering to drop most of those without a hashtag."""
    lines_df = read_table(spark, data_dir, "tweet_feed", spread=True)
    return tweets(parse_feed(prefilter_hashtag_lines(lines_df)))


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed lines as a stream."""
    return stream_table(spark, data_dir, "tweet_feed", spread=True)


def stream_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's tweets as a stream, parsed into typed fields."""
    return tweets(parse_feed(stream_feed(spark, data_dir)))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tweet topic's records, filtering out other topics."""
    return read_table(spark, data_dir, "tweet_topic").filter(
        F.col("topic") == TWEET_TOPIC
    )


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tweet topic's records as a stream."""
    return stream_table(spark, data_dir, "tweet_topic").filter(
        F.col("topic") == TWEET_TOPIC
    )


def run_stream(
    job_factory: Callable[[SparkSession, str], StreamJob], stream: DataFrame
) -> DataFrame:
    """Run a streaming job over all available input, with a new output directory and checkpoint."""
    spark = stream.sparkSession
    return catch_up(job_factory(spark, new_folder(spark, "output")), stream)


@contextmanager
def replay_table(
    spark: SparkSession, data_dir: str, name: str, order: list[str]
) -> Iterator[Replay]:
    """Yield a replay of a table in the given order, in two or more batches based on its size."""
    df = read_table(spark, data_dir, name)
    num_batches = batch_count(spark, data_dir, name)
    with temporary_folder(spark, "replay") as replay_dir:
        yield Replay.in_order(df, order, replay_dir, max(2, num_batches))


def run_replay(
    job_factory: Callable[[SparkSession, str], StreamJob],
    replay: Replay,
    stream: DataFrame,
) -> DataFrame:
    """Run a job like ``run_stream``, on a stream that reads the batches released by ``replay``."""
    spark = stream.sparkSession
    job = job_factory(spark, new_folder(spark, "output"))
    with temporary_folder(spark, "checkpoint") as checkpoint_dir:
        return job.replay(stream, checkpoint_dir, replay.release_next)


def catch_up(job: StreamJob, stream: DataFrame) -> DataFrame:
    """Run a configured job over all available input, keeping its output but not its checkpoint."""
    with temporary_folder(stream.sparkSession, "checkpoint") as checkpoint_dir:
        return job.catch_up(stream, checkpoint_dir)


def store(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write a report's table to a new directory as Parquet and read it back."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
