"""Ingestion of the tweet feed, and reports on the feed and the broker topics."""

from pyspark.sql import DataFrame, SparkSession

from trendspark.analytics import feed
from trendspark.analytics.feed_schema import profile_schema
from trendspark.analytics.subscriptions import route_tweets
from trendspark.analytics.threads import rebuild_threads
from trendspark.analytics.topic_audit import PARTITION_KEY, audit_partitions
from trendspark.plans.common import (
    catch_up,
    read_feed,
    replay_table,
    run_replay,
    run_stream,
    store,
    stream_feed,
    stream_tweets,
)
from trendspark.plans.shared_sql import FEED_TABLES, PAYLOAD_TEXT
from trendspark.scratch import new_folder, tidy
from trendspark.sources.broker import TWEET_TOPIC, StoredTopic
from trendspark.sources.tables import read_table, stream_table
from trendspark.streaming.archive import TopicArchive
from trendspark.streaming.engagement import AuthorSessions, RetweetMatches
from trendspark.streaming.ingest import FeedToFiles, FeedToTopic, TweetTable
from trendspark.streaming.late_records import LateRecordSplit


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed lines that have no tweet text, recording the rejection reason."""
    return store(feed.rejects(read_feed(spark, data_dir)), "quarantine")


FEED_REJECTS_SQL = rf"""
WITH {FEED_TABLES}
SELECT line_id,
    CASE
        WHEN line IS NULL OR regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN NOT json_exists(doc, '$.text') THEN 'no_text'
        ELSE 'text_not_string'
    END AS reason,
    line
FROM parsed WHERE text IS NULL
"""


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed by language, keyword and location, and publish tweet text to a topic."""
    topic = StoredTopic(spark, new_folder(spark, "topic"), TWEET_TOPIC)
    return catch_up(
        FeedToTopic(topic, new_folder(spark, "output")), stream_feed(spark, data_dir)
    )


FEED_TO_TOPIC_SQL = f"""
WITH {FEED_TABLES}
SELECT line_id, '{TWEET_TOPIC}' AS topic, encode(text) AS value FROM followed
"""


def feed_to_rolling_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tweet text from the filtered feed to rolling text files and read the lines back."""
    return run_stream(FeedToFiles, stream_feed(spark, data_dir))


FEED_TO_ROLLING_FILES_SQL = rf"""
WITH {FEED_TABLES}
SELECT unnest(regexp_split_to_array(regexp_replace(text, '\r$', ''), '\r\n|[\r\n]')) AS tweet
FROM followed
"""


def feed_filter_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each tweet to every matching subscription, partitioning the output by subscription."""
    filters = read_table(spark, data_dir, "feed_filters")
    routed_tweets = route_tweets(feed.tweets(read_feed(spark, data_dir)), filters)
    return store(routed_tweets, "subscriptions", "filter_id").select(
        "filter_id", "line_id"
    )


FEED_FILTER_ROUTING_SQL = f"""
WITH {FEED_TABLES}
SELECT filter_id, line_id
FROM tweets JOIN feed_filters AS wanted
    ON (wanted.lang IS NULL OR wanted.lang = tweets.lang) AND contains(text, coalesce(track, ''))
WHERE coalesce(len(locations), 0) = 0 OR list_bool_or([
    longitude BETWEEN box.west AND box.east AND latitude BETWEEN box.south AND box.north
    FOR box IN locations
])
"""


@tidy
def feed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed's schema: its fields, their JSON types and their frequencies."""
    return profile_schema(read_table(spark, data_dir, "tweet_feed", spread=True))


@tidy
def feed_withheld_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of tweets received and tweets withheld according to limit notices."""
    return feed.withheld_tweets(
        read_table(spark, data_dir, "connection_lines", spread=True)
    )


FEED_WITHHELD_TWEETS_SQL = """
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) THEN line END AS doc,
        try_cast(doc ->> '$.limit.track' AS BIGINT) AS number,
        CASE WHEN json_type(doc, '$.limit.track') IN ('BIGINT', 'UBIGINT')
            AND number BETWEEN 0 AND 999999999999 THEN number END AS track
    FROM connection_lines
),
added AS (
    SELECT *, greatest(0, track - coalesce(max(track) OVER (
        PARTITION BY connection_no ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)) AS withheld
    FROM parsed
)
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
    count(track) AS notice_count,
    count(*) FILTER (json_type(doc, '$.text') = 'VARCHAR') AS tweet_count,
    sum(withheld)::BIGINT AS withheld_count,
    withheld_count / nullif(withheld_count + tweet_count, 0) AS withheld_share
FROM added GROUP BY hour_start
"""


def feed_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of tweets, redeliveries, notices and other lines, and max latency."""
    return feed.hourly_feed_health(read_feed(spark, data_dir))


FEED_HOURLY_HEALTH_SQL = f"""
WITH {FEED_TABLES},
marked AS (
    SELECT received_at, posted_ms, text IS NOT NULL AS is_tweet,
        tweet_id IS NOT NULL AND row_number() OVER (
            PARTITION BY text IS NULL, tweet_id ORDER BY received_at, line_id
        ) > 1 AS is_repeat,
        coalesce('OBJECT' IN (json_type(doc, '$.delete'), json_type(doc, '$.limit')), false)
            AS is_notice
    FROM parsed
)
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
    count(*) FILTER (is_tweet) AS tweet_count,
    count(*) FILTER (is_tweet AND is_repeat) AS redelivered_count,
    count(*) FILTER (NOT is_tweet AND is_notice) AS notice_count,
    count(*) FILTER (NOT is_tweet AND NOT is_notice) AS other_count,
    max(epoch_us(received_at) // 1000 - posted_ms) FILTER (is_tweet) AS max_delay_ms
FROM marked GROUP BY hour_start
"""


def feed_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of tweet arrival latency, with the cumulative share for each bucket."""
    return feed.latency_histogram(read_feed(spark, data_dir))


FEED_DELAY_PROFILE_SQL = f"""
WITH {FEED_TABLES},
delays AS (SELECT epoch_us(received_at) // 1000 - posted_ms AS delay_ms FROM tweets),
waits AS (
    SELECT list_min([1::BIGINT << n FOR n IN range(50) IF 1000::BIGINT << n >= delay_ms]) AS wait
    FROM delays WHERE delay_ms IS NOT NULL
)
SELECT wait AS within_seconds, count(*) AS tweet_count,
    sum(count(*)) OVER (ORDER BY wait) / sum(count(*)) OVER () AS share_arrived
FROM waits GROUP BY wait
"""


def tweet_most_mentioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 mentioned accounts by distinct author count, excluding retweets."""
    return feed.most_mentioned(read_feed(spark, data_dir))


TWEET_MOST_MENTIONED_SQL = rf"""
WITH {FEED_TABLES},
mentions AS (
    SELECT author_id, tweet_id, lower(unnest(regexp_extract_all(text, '\B@(\w+)', 1))) AS account
    FROM tweets WHERE original_id IS NULL AND tweet_id IS NOT NULL AND author_id IS NOT NULL
),
counts AS (
    SELECT account, count(DISTINCT author_id) AS author_count, count(*) AS tweet_count
    FROM (SELECT DISTINCT * FROM mentions) GROUP BY account
)
SELECT row_number() OVER (ORDER BY author_count DESC, account)::INT AS place, *
FROM counts QUALIFY place <= 100
"""


def tweet_most_retweeted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 tweets by number of retweets in the feed."""
    return feed.most_retweeted(read_feed(spark, data_dir))


TWEET_MOST_RETWEETED_SQL = f"""
WITH {FEED_TABLES},
counts AS (
    SELECT original_id, count(DISTINCT tweet_id) AS retweet_count,
        count(DISTINCT author_id) AS retweeter_count
    FROM tweets WHERE tweet_id IS NOT NULL AND original_id IS NOT NULL GROUP BY original_id
)
SELECT row_number() OVER (ORDER BY retweet_count DESC, original_id)::INT AS place,
    original_id AS tweet_id, retweet_count, retweeter_count,
    EXISTS (SELECT 1 FROM tweets WHERE tweets.tweet_id = counts.original_id) AS captured
FROM counts QUALIFY place <= 100
"""


@tidy
def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild conversation threads by following each tweet's reply link back to its root."""
    return rebuild_threads(feed.tweets(read_feed(spark, data_dir)))


REPLY_THREADS_SQL = f"""
WITH RECURSIVE {FEED_TABLES},
links AS MATERIALIZED (
    SELECT tweet_id, first(reply_to_id ORDER BY line_id) AS parent
    FROM tweets WHERE tweet_id IS NOT NULL GROUP BY tweet_id
),
threads AS (
    SELECT tweet_id, tweet_id AS root_id, 0 AS depth
    FROM links WHERE parent IS NULL OR parent NOT IN (SELECT tweet_id FROM links)
    UNION ALL
    SELECT links.tweet_id, root_id, depth + 1 FROM links JOIN threads ON parent = threads.tweet_id
)
SELECT tweet_id, root_id, depth,
    nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM links LEFT JOIN threads USING (tweet_id)
"""


def tweet_table_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tweets from the feed into a typed table and apply delete notices."""
    return run_stream(TweetTable, stream_feed(spark, data_dir))


TWEET_TABLE_MERGE_STREAM_SQL = f"""
WITH {FEED_TABLES}
SELECT tweet_id, make_timestamp(posted_ms * 1000) AS posted_at, author_id, followers, lang, text,
    longitude, latitude
FROM tweets ANTI JOIN (SELECT deleted_id AS tweet_id FROM parsed) USING (tweet_id)
WHERE tweet_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at DESC, line_id DESC) = 1
"""


def author_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each author's tweets into sessions separated by more than 30 minutes of inactivity."""
    return run_stream(AuthorSessions, stream_tweets(spark, data_dir))


AUTHOR_SESSIONS_STREAM_SQL = f"""
WITH {FEED_TABLES},
posts AS (
    SELECT DISTINCT author_id, tweet_id, posted_ms FROM tweets
    WHERE author_id IS NOT NULL AND tweet_id IS NOT NULL AND posted_ms IS NOT NULL
),
paused AS (
    SELECT *, posted_ms - lag(posted_ms) OVER (PARTITION BY author_id ORDER BY posted_ms) AS pause
    FROM posts
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > 1800000) OVER (PARTITION BY author_id ORDER BY posted_ms) AS n
    FROM paused
)
SELECT author_id, make_timestamp(min(posted_ms) * 1000) AS started_at,
    make_timestamp(max(posted_ms) * 1000) AS ended_at, count(*) AS tweet_count
FROM numbered GROUP BY author_id, n
"""


def retweet_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming tweets to their retweets posted within one hour of the original."""
    return run_stream(RetweetMatches, stream_tweets(spark, data_dir))


RETWEET_MATCH_STREAM_SQL = f"""
WITH {FEED_TABLES}
SELECT DISTINCT original.tweet_id, retweet.tweet_id AS retweet_id,
    retweet.posted_ms - original.posted_ms AS delay_ms
FROM tweets AS original JOIN tweets AS retweet ON retweet.original_id = original.tweet_id
WHERE original.original_id IS NULL AND retweet_id IS NOT NULL AND delay_ms BETWEEN 0 AND 3600000
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for offset gaps, null or invalid payloads, and duplicates."""
    return audit_partitions(read_table(spark, data_dir, "tweet_topic"))


TOPIC_OFFSET_AUDIT_SQL = """
WITH marked AS (
    SELECT *,
        offset_no - lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no)
            AS step,
        row_number() OVER (PARTITION BY topic, partition_no, sent_at, payload) AS sending
    FROM tweet_topic
)
SELECT topic, partition_no, count(*) AS record_count,
    min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    count(*) FILTER (step > 1) AS gap_count, coalesce(max(step) - 1, 0) AS longest_gap,
    count(*) - count(payload) AS null_count,
    count(payload) - count(try(decode(payload))) AS invalid_count,
    count(payload) FILTER (sending > 1) AS resent_count
FROM marked GROUP BY topic, partition_no
"""


def topic_late_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split out late records more than 10 minutes behind their topic partition's max event time."""
    with replay_table(
        spark, data_dir, "tweet_topic", ["offset_no", *PARTITION_KEY]
    ) as replay:
        return run_replay(LateRecordSplit, replay, replay.stream())


TOPIC_LATE_RECORDS_STREAM_SQL = """
WITH lagged AS (
    SELECT *, max(epoch_us(sent_at)) OVER (PARTITION BY topic, partition_no ORDER BY offset_no)
        - epoch_us(sent_at) AS lag_us
    FROM tweet_topic
)
SELECT topic, partition_no, offset_no, make_timestamp(epoch_us(sent_at)) AS sent_at,
    lag_us // 1000 AS lag_ms
FROM lagged WHERE lag_us > 600000000
"""


def topic_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every broker record by topic and day, compact the archive, and read it back."""
    archive = TopicArchive(spark, new_folder(spark, "archive"))
    catch_up(archive, stream_table(spark, data_dir, "tweet_topic"))
    archive.compact()
    return archive.result()


TOPIC_ARCHIVE_STREAM_SQL = f"""
SELECT topic, partition_no, offset_no, make_timestamp(epoch_us(sent_at))::DATE AS day,
    make_timestamp(epoch_us(sent_at)) AS sent_at, payload, {PAYLOAD_TEXT} AS text
FROM tweet_topic
"""
