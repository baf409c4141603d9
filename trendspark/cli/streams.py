"""Streaming subcommands that read a folder, socket or topic and resume from their checkpoint."""

from argparse import Namespace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendspark.analytics.feed import parse_feed, tweets
from trendspark.analytics.hashtags import (
    count_tags,
    tag_ranking_order,
    extract_record_tags,
    extract_text_tags,
)
from trendspark.analytics.words import count_words
from trendspark.cli.options import (
    broker_topic,
    feed_source,
    line_source,
    option,
    schedule_options,
    subscription_from_args,
    topic_from_args,
    tweet_filter,
)
from trendspark.sources.broker import HASHTAG_TOPIC
from trendspark.sources.lines import socket_lines, watch_feed, watch_lines
from trendspark.sources.tables import SCHEMAS, read_parquet, stream_parquet
from trendspark.streaming import archive, engagement, ingest, trends, windows
from trendspark.streaming.genres import GenreHistogram
from trendspark.streaming.handover import TrendHandover
from trendspark.streaming.heavy_hitters import HeavyHitters
from trendspark.streaming.job import StreamJob, await_any_termination, print_counts
from trendspark.streaming.late_records import LateRecordSplit
from trendspark.streaming.milestones import MilestoneAlerts
from trendspark.streaming.spool import LineSpool
from trendspark.streaming.words import RunningWordCount, WordCountUpsert

TOPIC_INTERVAL = "180 seconds"


def word_count_stream(spark: SparkSession, args: Namespace) -> None:
    """Maintain running word counts from a watched folder or a socket."""
    lines, upstream_queries = _lines(spark, args)
    if args.output:
        _run_stream(
            RunningWordCount(spark, args.output), lines, args, *upstream_queries
        )
    else:
        _run_console_stream(count_words(lines), args, *upstream_queries)


def hashtag_trend(spark: SparkSession, args: Namespace) -> None:
    """Maintain running hashtag counts, in descending order, from a watched folder or a socket."""
    lines, upstream_queries = _lines(spark, args)
    _run_trend_stream(extract_text_tags(lines, "line"), args, *upstream_queries)


def topic_trend(spark: SparkSession, args: Namespace) -> None:
    """Maintain running hashtag counts, in descending order, from a topic's earliest offset."""
    _run_trend_stream(_read_topic_tags(spark, args), args)


def publish_trend(spark: SparkSession, args: Namespace) -> None:
    """Publish a topic's running hashtag counts to a second topic."""
    target_topic = topic_from_args(spark, args, args.to_topic)
    _run_stream(
        trends.TrendPublisher(target_topic), _read_topic_tags(spark, args), args
    )


def trend_handover(spark: SparkSession, args: Namespace) -> None:
    """Backfill hashtag counts from a folder's existing files in one batch, then stream new files."""
    job = TrendHandover(spark, args.output)
    _run_stream(job, job.new_lines(args.folder), args)


def feed_to_topic(spark: SparkSession, args: Namespace) -> None:
    """Filter the feed and publish each tweet's text as a record."""
    job = ingest.FeedToTopic(
        topic_from_args(spark, args), args.output, subscription_from_args(args)
    )
    _run_stream(job, _read_feed(spark, args), args)


def feed_to_files(spark: SparkSession, args: Namespace) -> None:
    """Filter the feed and write tweet text to rolling text files."""
    job = ingest.FeedToFiles(
        spark, args.output, subscription_from_args(args), args.tweets_per_file
    )
    _run_stream(job, _read_feed(spark, args), args)


def trend_board(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline from the feed through a topic to the hashtag leaderboard."""
    topic = topic_from_args(spark, args)
    relay = ingest.FeedToTopic(topic, args.output, subscription_from_args(args))
    upstream_queries = [
        relay.start(
            _read_feed(spark, args), f"{args.checkpoint}/relay", available_now=args.once
        )
    ]
    if args.once:
        await_any_termination(upstream_queries.pop())
    _run_stream(
        trends.TrendBoard(spark, args.output),
        extract_record_tags(topic.stream()),
        args,
        *upstream_queries,
    )


def tweet_table(spark: SparkSession, args: Namespace) -> None:
    """Maintain a typed tweet table from the feed, applying delete notices."""
    _run_stream(ingest.TweetTable(spark, args.output), _read_feed(spark, args), args)


def author_sessions(spark: SparkSession, args: Namespace) -> None:
    """Sessionize the feed's tweets by author."""
    _run_stream(
        engagement.AuthorSessions(spark, args.output), _read_tweets(spark, args), args
    )


def retweet_matches(spark: SparkSession, args: Namespace) -> None:
    """Join the feed's tweets to their retweets posted within one hour."""
    _run_stream(
        engagement.RetweetMatches(spark, args.output), _read_tweets(spark, args), args
    )


def deduplicated_trend(spark: SparkSession, args: Namespace) -> None:
    """Count the feed's hashtags, deduplicating redeliveries and counting retweets separately."""
    _run_stream(
        trends.DeduplicatedTrend(spark, args.output), _read_tweets(spark, args), args
    )


def window_counts(spark: SparkSession, args: Namespace) -> None:
    """Count a topic's hashtags in 180-second tumbling windows by send time."""
    _run_stream(
        windows.WindowCounts(spark, args.output), _read_topic_tags(spark, args), args
    )


def sliding_boards(spark: SparkSession, args: Namespace) -> None:
    """Maintain a topic's top 10 hashtags over a one-hour window that slides every 15 minutes."""
    _run_stream(
        windows.SlidingBoards(spark, args.output), _read_topic_tags(spark, args), args
    )


def heavy_hitters(spark: SparkSession, args: Namespace) -> None:
    """Track a topic's most frequent hashtags with a fixed number of counters."""
    _run_stream(HeavyHitters(spark, args.output), _read_topic_tags(spark, args), args)


def late_records(spark: SparkSession, args: Namespace) -> None:
    """Route topic records that arrive more than ten minutes out of order to a separate output."""
    _run_stream(
        LateRecordSplit(spark, args.output), topic_from_args(spark, args).stream(), args
    )


def archive_topics(spark: SparkSession, args: Namespace) -> None:
    """Archive records from a comma-separated list of topics, partitioned by topic and day."""
    streams = (
        topic_from_args(spark, args, name).stream() for name in args.topic.split(",")
    )
    job = archive.TopicArchive(spark, args.output, args.file_bytes, args.compact_every)
    _run_stream(job, reduce(DataFrame.unionByName, streams), args)
    job.compact()


def board_history(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the hashtag leaderboard after each numbered tweet file."""
    _run_stream(
        trends.BoardHistory(spark, args.output), _read_numbered_files(spark, args), args
    )


def milestones(spark: SparkSession, args: Namespace) -> None:
    """Emit an alert when a hashtag's count in numbered tweet files reaches a power of ten."""
    tags = extract_text_tags(_read_numbered_files(spark, args), "tweet")
    _run_stream(MilestoneAlerts(spark, args.output), tags, args)


def word_upsert(spark: SparkSession, args: Namespace) -> None:
    """Maintain a word count table from numbered tweet files, upserting only changed counts."""
    _run_stream(
        WordCountUpsert(spark, args.output), _read_numbered_files(spark, args), args
    )


def genre_histogram(spark: SparkSession, args: Namespace) -> None:
    """Maintain a running histogram of incoming ratings per genre."""
    job = GenreHistogram(read_parquet(spark, args.movies, "movies"), args.output)
    _run_stream(job, stream_parquet(spark, args.ratings, SCHEMAS["ratings"]), args)


def _lines(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, list[StreamingQuery]]:
    """Return the line stream and any upstream queries that must keep running to populate it."""
    if args.folder:
        return (
            watch_lines(spark, args.folder, args.files_per_batch, args.first_field),
            [],
        )
    if args.once:
        raise SystemExit(
            "--once needs --folder, since a socket has no end to catch up with"
        )
    spool = LineSpool(spark, f"{args.checkpoint}/spool")
    return spool.lines(args.first_field), [
        spool.record(socket_lines(spark, *args.socket))
    ]


def _read_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return watch_feed(spark, args.feed, args.files_per_batch)


def _read_tweets(spark: SparkSession, args: Namespace) -> DataFrame:
    return tweets(parse_feed(_read_feed(spark, args)))


def _read_topic_tags(spark: SparkSession, args: Namespace) -> DataFrame:
    return extract_record_tags(topic_from_args(spark, args).stream())


def _read_numbered_files(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_parquet(
        spark, args.files, SCHEMAS["tweet_files"], maxFilesPerTrigger=1
    )


def _run_stream(
    job: StreamJob,
    stream: DataFrame,
    args: Namespace,
    *upstream_queries: StreamingQuery,
) -> None:
    await_any_termination(
        job.start(stream, args.checkpoint, args.interval, args.once, args.rows),
        *upstream_queries,
    )


def _run_console_stream(
    counts: DataFrame, args: Namespace, *upstream_queries: StreamingQuery
) -> None:
    query = print_counts(counts, args.checkpoint, args.interval, args.once, args.rows)
    await_any_termination(query, *upstream_queries)


def _run_trend_stream(
    tags: DataFrame, args: Namespace, *upstream_queries: StreamingQuery
) -> None:
    if args.output:
        _run_stream(
            trends.HashtagTrend(tags.sparkSession, args.output),
            tags,
            args,
            *upstream_queries,
        )
    else:
        _run_console_stream(
            count_tags(tags).orderBy(tag_ranking_order()), args, *upstream_queries
        )


_output_option = option(
    "--output", required=True, help="folder for the tables that the job maintains"
)
_optional_output_option = option(
    "--output", help="folder for the counts, else they are printed only"
)
_feed_options = [feed_source, schedule_options(default_rows=0), _output_option]
_topic_options = [
    broker_topic,
    schedule_options(TOPIC_INTERVAL, default_rows=0),
    _output_option,
]
_numbered_file_options = [
    option(
        "--files",
        required=True,
        help="folder of parquet files of line_id, file_no and tweet",
    ),
    schedule_options(default_rows=0),
    _output_option,
]

COMMANDS = {
    word_count_stream: [line_source, schedule_options(), _optional_output_option],
    hashtag_trend: [line_source, schedule_options(), _optional_output_option],
    topic_trend: [
        broker_topic,
        schedule_options(TOPIC_INTERVAL),
        _optional_output_option,
    ],
    publish_trend: [
        broker_topic,
        option(
            "--to-topic",
            default=HASHTAG_TOPIC,
            help="topic of counts (default %(default)s)",
        ),
        schedule_options(TOPIC_INTERVAL, default_rows=0),
    ],
    trend_handover: [
        option("--folder", required=True, help="folder in which text files land"),
        schedule_options(),
        _output_option,
    ],
    feed_to_topic: [*_feed_options, tweet_filter, broker_topic],
    feed_to_files: [
        *_feed_options,
        tweet_filter,
        option(
            "--tweets-per-file",
            type=int,
            default=ingest.TWEETS_PER_FILE,
            metavar="N",
            help="most tweets in a file (default %(default)s)",
        ),
    ],
    trend_board: [
        feed_source,
        schedule_options(),
        _output_option,
        tweet_filter,
        broker_topic,
    ],
    tweet_table: _feed_options,
    author_sessions: _feed_options,
    retweet_matches: _feed_options,
    deduplicated_trend: _feed_options,
    window_counts: _topic_options,
    sliding_boards: _topic_options,
    heavy_hitters: [broker_topic, schedule_options(TOPIC_INTERVAL), _output_option],
    late_records: _topic_options,
    archive_topics: [
        *_topic_options,
        option(
            "--file-bytes",
            type=int,
            default=archive.FILE_BYTES,
            metavar="N",
            help="size to aim for in compacted files (default %(default)s)",
        ),
        option(
            "--compact-every",
            type=int,
            default=archive.COMPACT_EVERY,
            metavar="N",
            help="batches between compactions (default %(default)s)",
        ),
    ],
    board_history: _numbered_file_options,
    milestones: _numbered_file_options,
    word_upsert: _numbered_file_options,
    genre_histogram: [
        option(
            "--ratings",
            required=True,
            help="folder in which parquet files of ratings land",
        ),
        option("--movies", required=True, help="the movie catalog, as parquet"),
        schedule_options(),
        _output_option,
    ],
}
