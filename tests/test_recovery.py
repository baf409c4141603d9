"""Tests that streaming jobs recover from a mid-batch failure without data loss or duplicates."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.support import assert_matches_sql, add_input_file
from trendspark.analytics.feed import parse_feed, tweets
from trendspark.analytics.hashtags import extract_record_tags, extract_text_tags
from trendspark.plans import feed, hashtags, ratings, words
from trendspark.sources.batch_tables import BatchTable, LogTable, MergeTable
from trendspark.sources.broker import HASHTAG_TOPIC, TWEET_TOPIC, StoredTopic
from trendspark.sources.tables import SCHEMAS, read_table, stream_parquet, table_path
from trendspark.streaming import engagement, ingest, trends, windows
from trendspark.streaming.archive import TopicArchive
from trendspark.streaming.genres import GenreHistogram
from trendspark.streaming.late_records import LateRecordSplit
from trendspark.streaming.milestones import MilestoneAlerts
from trendspark.streaming.words import RunningWordCount, WordCountUpsert

NUM_BATCHES = 3


class RecoveryCase(NamedTuple):
    make_job: Callable
    table: str
    sql: str
    prepare: Callable[[DataFrame], DataFrame] = lambda stream: stream
    order: tuple[str, ...] = ()


def topic_tags(records):
    return extract_record_tags(records.filter(records.topic == TWEET_TOPIC))


def file_tags(lines):
    return extract_text_tags(lines, "tweet")


def feed_tweets(lines):
    return tweets(parse_feed(lines))


def topic_relay(spark, output):
    return ingest.FeedToTopic(
        StoredTopic(spark, f"{output}/topic", TWEET_TOPIC), output
    )


def archive(spark, output):
    return TopicArchive(spark, output, compact_every=1)


def publisher(spark, output):
    return trends.TrendPublisher(StoredTopic(spark, output, HASHTAG_TOPIC))


CASES = [
    RecoveryCase(RunningWordCount, "book_lines", words.WORD_COUNT_STREAM_SQL),
    RecoveryCase(WordCountUpsert, "tweet_files", words.WORD_COUNT_UPSERT_STREAM_SQL),
    RecoveryCase(
        trends.HashtagTrend, "tweet_topic", hashtags.HASHTAG_TREND_TOPIC_SQL, topic_tags
    ),
    RecoveryCase(
        publisher, "tweet_topic", hashtags.HASHTAG_TREND_PUBLISH_SQL, topic_tags
    ),
    RecoveryCase(
        windows.WindowCounts,
        "tweet_topic",
        hashtags.HASHTAG_WINDOW_STREAM_SQL,
        topic_tags,
    ),
    RecoveryCase(
        windows.SlidingBoards,
        "tweet_topic",
        hashtags.HASHTAG_SLIDING_TOP_STREAM_SQL,
        topic_tags,
    ),
    RecoveryCase(
        LateRecordSplit,
        "tweet_topic",
        feed.TOPIC_LATE_RECORDS_STREAM_SQL,
        order=("offset_no",),
    ),
    RecoveryCase(archive, "tweet_topic", feed.TOPIC_ARCHIVE_STREAM_SQL),
    RecoveryCase(topic_relay, "tweet_feed", feed.FEED_TO_TOPIC_SQL),
    RecoveryCase(ingest.FeedToFiles, "tweet_feed", feed.FEED_TO_ROLLING_FILES_SQL),
    RecoveryCase(ingest.TweetTable, "tweet_feed", feed.TWEET_TABLE_MERGE_STREAM_SQL),
    RecoveryCase(
        engagement.AuthorSessions,
        "tweet_feed",
        feed.AUTHOR_SESSIONS_STREAM_SQL,
        feed_tweets,
    ),
    RecoveryCase(
        engagement.RetweetMatches,
        "tweet_feed",
        feed.RETWEET_MATCH_STREAM_SQL,
        feed_tweets,
    ),
    RecoveryCase(
        trends.DeduplicatedTrend,
        "tweet_feed",
        hashtags.HASHTAG_TREND_DEDUP_STREAM_SQL,
        feed_tweets,
        order=("received_at", "line_id"),
    ),
    RecoveryCase(
        MilestoneAlerts,
        "tweet_files",
        hashtags.HASHTAG_MILESTONE_STREAM_SQL,
        file_tags,
        order=("file_no", "line_id"),
    ),
]


@pytest.fixture
def fail_once(monkeypatch):
    """Inject one failure after the first table commits batch 1, before it is checkpointed."""
    original_commit = BatchTable.commit
    failed_tables = []

    def commit_then_fail(table, df, batch_id):
        committed = original_commit(table, df, batch_id)
        if batch_id == 1 and not failed_tables:
            failed_tables.append(table)
            raise OSError("staged failure")
        return committed

    monkeypatch.setattr(BatchTable, "commit", commit_then_fail)
    monkeypatch.setattr(MergeTable, "fan_in", 2)
    monkeypatch.setattr(LogTable, "run_length", 2)


def split_table(table, sort_cols):
    """Split into batches sorted by ``sort_cols``, if any, or round-robin so rows arrive days late."""
    if not sort_cols:
        return [table[start::NUM_BATCHES] for start in range(NUM_BATCHES)]
    sorted_table = table.sort_by([(column, "ascending") for column in sort_cols])
    batch_size = -(-len(table) // NUM_BATCHES)
    return [sorted_table.slice(i * batch_size, batch_size) for i in range(NUM_BATCHES)]


def run_with_failure(spark, base_dir, case, batches):
    for batch in batches:
        input_dir = add_input_file(base_dir / "input", batch)

    def run_job():
        stream = stream_parquet(
            spark, input_dir, SCHEMAS[case.table], maxFilesPerTrigger=1
        )
        job = case.make_job(spark, str(base_dir / "output"))
        job.catch_up(case.prepare(stream), str(base_dir / "checkpoint"))
        return job

    with pytest.raises(StreamingQueryException, match="staged failure"):
        run_job()
    return run_job()


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.make_job.__name__)
def test_job_resumes_after_failure(spark, sample_dir, tmp_path, fail_once, case):
    batches = split_table(pq.read_table(table_path(sample_dir, case.table)), case.order)
    job = run_with_failure(spark, tmp_path, case, batches)
    assert_matches_sql(job.result(), case.sql, sample_dir)
    if isinstance(job, ingest.FeedRelay):
        assert_matches_sql(job.rejects.read(), feed.FEED_REJECTS_SQL, sample_dir)


def test_genre_histogram_resumes_after_failure(spark, sample_dir, tmp_path, fail_once):
    movies_df = read_table(spark, sample_dir, "movies")
    sql = ratings.GENRE_HISTOGRAM_STREAM_SQL
    case = RecoveryCase(
        lambda _, output: GenreHistogram(movies_df, output), "ratings", sql
    )
    batches = split_table(pq.read_table(table_path(sample_dir, "ratings")), ())
    assert_matches_sql(
        run_with_failure(spark, tmp_path, case, batches).result(), sql, sample_dir
    )


def test_board_history_writes_each_snapshot_exactly_once(
    spark, sample_dir, tmp_path, fail_once
):
    path = table_path(sample_dir, "tweet_files")
    file_numbers = sorted(set(pq.read_table(path)["file_no"].to_pylist()))
    files = [
        pq.read_table(path, filters=[("file_no", "=", file_no)])
        for file_no in file_numbers
    ]
    first_file_halves = [files[0][::2], files[0][1::2]]
    case = RecoveryCase(
        trends.BoardHistory, "tweet_files", hashtags.HASHTAG_TREND_SNAPSHOTS_SQL
    )
    job = run_with_failure(spark, tmp_path, case, [*first_file_halves, *files[1:]])
    assert_matches_sql(job.result(), case.sql, sample_dir)
