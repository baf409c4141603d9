"""Hashtag trends, reports and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.analytics import hashtags
from trendspark.analytics.feed import parse_feed, tweets
from trendspark.analytics.hashtags import extract_record_tags, extract_text_tags
from trendspark.models.embeddings import train_embeddings
from trendspark.models.forecast import forecast_last_day
from trendspark.models.related_tags import with_related_tags
from trendspark.models.suggestion import RECORD_KEY, TagSuggester, split_at_last_day
from trendspark.plans.common import (
    catch_up,
    read_records,
    read_tagged_tweets,
    replay_table,
    run_replay,
    run_stream,
    store,
    stream_feed,
    stream_records,
)
from trendspark.plans.shared_sql import FEED_TABLES, PAYLOAD_TEXT, first_fields_cte
from trendspark.scratch import new_folder, temporary_folder, tidy
from trendspark.sources.broker import HASHTAG_TOPIC, TWEET_TOPIC, StoredTopic
from trendspark.sources.lines import read_lines, watch_lines
from trendspark.sources.replay import Replay, export_lines
from trendspark.sources.tables import read_table
from trendspark.streaming import trends
from trendspark.streaming.handover import TrendHandover
from trendspark.streaming.heavy_hitters import HeavyHitters
from trendspark.streaming.ingest import FeedToFiles, FeedToTopic
from trendspark.streaming.milestones import MilestoneAlerts
from trendspark.streaming.windows import SlidingBoards, WindowCounts


def _tags_cte(table: str, text: str, separator: str = r"[ \r\n]") -> str:
    return f"""
tags AS (
    SELECT *, lower(piece) AS tweet_word
    FROM (SELECT *, unnest(regexp_split_to_array({text}, '{separator}')) AS piece FROM {table})
    WHERE contains(piece, '#')
)"""


_RECORD_TAGS = f"""
records AS (
    SELECT partition_no, offset_no, make_timestamp(epoch_us(sent_at)) AS sent_at,
        {PAYLOAD_TEXT} AS text
    FROM tweet_topic WHERE topic = '{TWEET_TOPIC}'
),
{_tags_cte("records", "text", " ")}"""
_FILE_TAGS = _tags_cte("tweet_files", "tweet")
_FEED_TAGS = f"{FEED_TABLES}, {_tags_cte('tweets', 'text')}"
_COUNTS = "SELECT tweet_word, count(*) AS count FROM tags GROUP BY tweet_word"


def _trend_over_files(
    spark: SparkSession, data_dir: str, first_field: bool
) -> DataFrame:
    """Compute running hashtag counts over tweet text files, exactly one file per micro-batch."""
    tweet_files = read_table(spark, data_dir, "tweet_files")
    with temporary_folder(spark, "files") as temp_dir:
        replay = Replay.of_lines(tweet_files, "tweet", "file_no", temp_dir)
        lines = watch_lines(spark, replay.watched, first_field=first_field)
        return run_replay(trends.HashtagTrend, replay, extract_text_tags(lines, "line"))


def hashtag_trend_socket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the filtered feed as text lines and compute running hashtag counts over them.

    This plan uses a file source; the ``hashtag-trend`` command can read from a socket instead.
    """
    with temporary_folder(spark, "relay") as temp_dir:
        ingest_job = FeedToFiles(spark, temp_dir)
        catch_up(ingest_job, stream_feed(spark, data_dir))
        return run_stream(
            trends.HashtagTrend, extract_text_tags(ingest_job.landed_lines(), "line")
        )


HASHTAG_TREND_SOCKET_SQL = (
    f"WITH {FEED_TABLES}, {_tags_cte('followed', 'text')} {_COUNTS}"
)


def hashtag_trend_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running hashtag counts over a directory of tweet files, one file per micro-batch."""
    return _trend_over_files(spark, data_dir, first_field=False)


HASHTAG_TREND_FOLDER_SQL = f"WITH {_FILE_TAGS} {_COUNTS}"


def hashtag_trend_first_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tweet files as single-column CSV, counting only hashtags in the first field."""
    return _trend_over_files(spark, data_dir, first_field=True)


HASHTAG_TREND_FIRST_FIELD_SQL = f"""
WITH {first_fields_cte("tweet_files", "tweet")}, {_tags_cte("fields", "field")} {_COUNTS}
"""


def hashtag_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags in the tweet files in one batch, to validate or rebuild running counts."""
    tweet_files = read_table(spark, data_dir, "tweet_files")
    lines = read_lines(
        spark, export_lines(tweet_files, "tweet", new_folder(spark, "files"))
    )
    return hashtags.count_tags(extract_text_tags(lines, "line")).orderBy(
        hashtags.tag_ranking_order()
    )


HASHTAG_COUNT_FILES_SQL = HASHTAG_TREND_FOLDER_SQL


def hashtag_trend_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running hashtag counts over the tweet topic, starting from the earliest offset."""
    return run_stream(
        trends.HashtagTrend, extract_record_tags(stream_records(spark, data_dir))
    )


HASHTAG_TREND_TOPIC_SQL = f"WITH {_RECORD_TAGS} {_COUNTS}"


def feed_to_trend_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the raw feed through a topic to the top 20 hashtags."""
    with temporary_folder(spark, "relay") as temp_dir:
        topic = StoredTopic(spark, f"{temp_dir}/topic", TWEET_TOPIC)
        catch_up(FeedToTopic(topic, temp_dir), stream_feed(spark, data_dir))
        return run_stream(trends.TrendBoard, extract_record_tags(topic.stream()))


FEED_TO_TREND_BOARD_SQL = f"""
WITH {FEED_TABLES}, {_tags_cte("followed", "text", " ")}
SELECT row_number() OVER (ORDER BY count DESC, tweet_word)::INT AS place, *
FROM ({_COUNTS}) QUALIFY place <= 20
"""


def hashtag_trend_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish running hashtag counts to an output topic and return the latest complete snapshot."""
    topic = StoredTopic(spark, new_folder(spark, "topic"), HASHTAG_TOPIC)
    return catch_up(
        trends.TrendPublisher(topic),
        extract_record_tags(stream_records(spark, data_dir)),
    )


HASHTAG_TREND_PUBLISH_SQL = f"""
SELECT '{HASHTAG_TOPIC}' AS topic, '{{' || tweet_word || ', ' || count || '}}' AS value
FROM ({HASHTAG_TREND_TOPIC_SQL})
"""


def hashtag_backfill_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill counts from all but the last tweet file in one batch, then stream the last file."""
    tweet_files = read_table(spark, data_dir, "tweet_files")
    is_last_file = F.col("file_no") == F.lit(
        tweet_files.agg(F.max("file_no")).first()[0]
    )
    job = TrendHandover(spark, new_folder(spark, "output"))

    with temporary_folder(spark, "files") as temp_dir:
        export_lines(tweet_files.filter(~is_last_file), "tweet", f"{temp_dir}/earlier")
        stream = job.new_lines(temp_dir)
        export_lines(tweet_files.filter(is_last_file), "tweet", f"{temp_dir}/later")
        return catch_up(job, stream)


HASHTAG_BACKFILL_HANDOVER_SQL = f"""
WITH {_FILE_TAGS}
SELECT tweet_word,
    count(*) FILTER (file_no < (SELECT max(file_no) FROM tweet_files)) AS history_count,
    count(*) FILTER (file_no = (SELECT max(file_no) FROM tweet_files)) AS live_count,
    count(*) AS count
FROM tags GROUP BY tweet_word
"""


def hashtag_trend_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the top 20 hashtags after each input file is processed."""
    tweet_files = read_table(spark, data_dir, "tweet_files").drop("line_id")
    with temporary_folder(spark, "files") as temp_dir:
        replay = Replay.by_file(tweet_files, "file_no", temp_dir)
        return run_replay(trends.BoardHistory, replay, replay.stream())


HASHTAG_TREND_SNAPSHOTS_SQL = f"""
WITH {_FILE_TAGS}
SELECT landed.file_no,
    row_number() OVER (
        PARTITION BY landed.file_no ORDER BY count(*) DESC, tweet_word
    )::INT AS place,
    tweet_word, count(*) AS count
FROM (SELECT DISTINCT file_no FROM tweet_files) AS landed
JOIN tags ON tags.file_no <= landed.file_no
GROUP BY landed.file_no, tweet_word QUALIFY place <= 20
"""


def hashtag_milestone_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time a hashtag's running count reaches 10, 100, 1,000 and so on."""
    with replay_table(spark, data_dir, "tweet_files", ["file_no", "line_id"]) as replay:
        return run_replay(
            MilestoneAlerts, replay, extract_text_tags(replay.stream(), "tweet")
        )


HASHTAG_MILESTONE_STREAM_SQL = f"""
WITH {_FILE_TAGS}
SELECT tweet_word,
    row_number() OVER (PARTITION BY tweet_word ORDER BY file_no, line_id) AS milestone,
    file_no, line_id
FROM tags QUALIFY regexp_full_match(milestone::VARCHAR, '10+')
"""


def hashtag_trend_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running hashtag counts over deduplicated tweets, counting retweets separately."""
    with replay_table(
        spark, data_dir, "tweet_feed", ["received_at", "line_id"]
    ) as replay:
        return run_replay(
            trends.DeduplicatedTrend, replay, tweets(parse_feed(replay.stream()))
        )


HASHTAG_TREND_DEDUP_STREAM_SQL = f"""
WITH {FEED_TABLES},
debuts AS (
    SELECT * FROM tweets WHERE tweet_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at, line_id) = 1
),
{_tags_cte("debuts", "text")}
SELECT tweet_word, count(*) - count(original_id) AS original_count,
    count(original_id) AS retweet_count
FROM tags GROUP BY tweet_word
"""


def hashtag_heavy_hitters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the topic's most frequent hashtags without storing a count for every tag."""
    return run_stream(
        HeavyHitters, extract_record_tags(stream_records(spark, data_dir))
    )


def hashtag_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags per 180-second tumbling window, updating past windows with late records."""
    return run_stream(
        WindowCounts, extract_record_tags(stream_records(spark, data_dir))
    )


HASHTAG_WINDOW_STREAM_SQL = f"""
WITH {_RECORD_TAGS}
SELECT time_bucket(INTERVAL 180 SECOND, sent_at) AS window_start, tweet_word, count(*) AS count
FROM tags GROUP BY ALL
"""


def hashtag_sliding_top_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hashtags per one-hour window, sliding every 15 minutes."""
    return run_stream(
        SlidingBoards, extract_record_tags(stream_records(spark, data_dir))
    )


HASHTAG_SLIDING_TOP_STREAM_SQL = f"""
WITH {_RECORD_TAGS},
placed AS (
    SELECT tweet_word, time_bucket(INTERVAL 15 MINUTE, sent_at)
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM tags
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, tweet_word)::INT AS place,
    tweet_word, count(*) AS count
FROM placed GROUP BY window_start, tweet_word QUALIFY place <= 10
"""


def hashtag_daily_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 hashtags with their rank on the previous day."""
    return hashtags.daily_top_tags(read_records(spark, data_dir))


HASHTAG_DAILY_TOP_SQL = f"""
WITH {_RECORD_TAGS},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, tweet_word) AS place
    FROM (SELECT sent_at::DATE AS day, tweet_word, count(*) AS count FROM tags GROUP BY ALL)
)
SELECT today.day, today.place::INT AS place, today.tweet_word, today.count,
    eve.place AS previous_place
FROM placed AS today
LEFT JOIN placed AS eve ON eve.day = today.day - 1 AND eve.tweet_word = today.tweet_word
WHERE today.place <= 10
"""


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a hashtag's count spikes above its trailing 24-hour baseline."""
    return hashtags.detect_bursts(read_records(spark, data_dir))


HASHTAG_BURSTS_SQL = f"""
WITH {_RECORD_TAGS},
hourly AS (
    SELECT date_trunc('hour', sent_at) AS hour_start, tweet_word, count(*) AS count
    FROM tags GROUP BY ALL
)
SELECT *,
    sum(count) OVER (
        PARTITION BY tweet_word ORDER BY hour_start RANGE INTERVAL 24 HOUR PRECEDING
    )::BIGINT - count AS prior_count
FROM hourly QUALIFY count >= 5 AND 4 * count >= prior_count
"""


def hashtag_life_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each hashtag's lifecycle by its first, peak, median and last hour of use."""
    return hashtags.tag_lifecycles(read_records(spark, data_dir))


HASHTAG_LIFE_CYCLE_SQL = f"""
WITH {_RECORD_TAGS},
uses AS (
    SELECT tweet_word, date_trunc('hour', sent_at) AS hour,
        count(*) OVER (PARTITION BY tweet_word, hour) AS in_hour
    FROM tags
)
SELECT tweet_word, count(*) AS total_count, count(DISTINCT hour) AS active_hours,
    min(hour) AS first_hour, first(hour ORDER BY in_hour DESC, hour) AS peak_hour,
    max(in_hour) AS peak_count, quantile_disc(hour, 0.5) AS halfway_hour, max(hour) AS last_hour
FROM uses GROUP BY tweet_word HAVING count(*) >= 10
"""


@tidy
def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtag co-occurrences within tweets and compute each pair's Jaccard similarity."""
    return hashtags.tag_cooccurrences(read_records(spark, data_dir))


HASHTAG_PAIRS_SQL = f"""
WITH {_RECORD_TAGS},
held AS (
    SELECT *, count(*) OVER (PARTITION BY tweet_word) AS holders
    FROM (SELECT DISTINCT partition_no, offset_no, tweet_word FROM tags)
)
SELECT a.tweet_word AS tag_a, b.tweet_word AS tag_b, count(*) AS record_count,
    count(*) / (min(a.holders + b.holders) - count(*)) AS overlap
FROM held AS a JOIN held AS b USING (partition_no, offset_no)
WHERE a.tweet_word < b.tweet_word GROUP BY tag_a, tag_b HAVING count(*) >= 2
"""


def hashtag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags with punctuation stripped and return each one's most common spelling."""
    lines = read_table(spark, data_dir, "tweet_files", spread=True)
    return hashtags.most_common_spellings(lines, "tweet")


HASHTAG_SPELLINGS_SQL = r"""
WITH spellings AS (
    SELECT spelling, count(*) AS uses
    FROM (SELECT unnest(regexp_extract_all(tweet, '#[\pL\pM\pN_]+')) AS spelling FROM tweet_files)
    GROUP BY spelling
)
SELECT lower(spelling) AS tag, sum(uses)::BIGINT AS count, count(*) AS spelling_count,
    first(spelling ORDER BY uses DESC, spelling) AS usual_spelling
FROM spellings GROUP BY tag
"""


def hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's reach: distinct tweets, distinct authors and their total followers."""
    return hashtags.reach(read_tagged_tweets(spark, data_dir))


HASHTAG_REACH_SQL = f"""
WITH {_FEED_TAGS},
marked AS (
    SELECT *, author_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY tweet_word, author_id ORDER BY followers DESC
    ) AS peak
    FROM tags
)
SELECT tweet_word, count(DISTINCT tweet_id) AS tweet_count,
    count(DISTINCT author_id) AS author_count,
    coalesce(sum(followers) FILTER (peak), 0)::BIGINT AS followers,
    make_timestamp(epoch_us(min(received_at))) AS first_seen
FROM marked GROUP BY tweet_word
"""


def hashtag_local_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hashtags in each one-degree latitude/longitude grid cell."""
    return hashtags.top_tags_by_cell(read_tagged_tweets(spark, data_dir))


HASHTAG_LOCAL_TOP_SQL = f"""
WITH {_FEED_TAGS},
cells AS (
    SELECT floor(longitude)::INT AS west, floor(latitude)::INT AS south, tweet_word
    FROM tags WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
)
SELECT west, south,
    row_number() OVER (PARTITION BY west, south ORDER BY count(*) DESC, tweet_word)::INT AS place,
    tweet_word, count(*) AS count
FROM cells GROUP BY west, south, tweet_word QUALIFY place <= 3
"""


def hashtag_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hashtag's cumulative distinct author count by day."""
    sketches = hashtags.audience_sketches(read_tagged_tweets(spark, data_dir))
    return hashtags.audience_growth(store(sketches, "audience"))


@tidy
def hashtag_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier days and suggest three hashtags for each tweet from the last day."""
    train_records, test_records = split_at_last_day(read_records(spark, data_dir))
    return TagSuggester.fit(train_records).suggest(test_records, RECORD_KEY)


@tidy
def hashtag_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's hourly volume from prior days, for hashtags with enough history."""
    return forecast_last_day(read_records(spark, data_dir))


@tidy
def hashtag_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train hashtag embeddings and find related tags that never co-occur."""
    lines = read_table(spark, data_dir, "tweet_files", spread=True)
    return with_related_tags(train_embeddings(lines), lines)
