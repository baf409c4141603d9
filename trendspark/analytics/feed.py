"""Parsing, validation and reports for the raw JSON tweet feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.json_fields import JsonColumn
from trendspark.functions.text import extract_mentions
from trendspark.functions.times import HOUR_SECONDS, floor_divide, period_start
from trendspark.operators.grouping import aggregate
from trendspark.operators.ranking import top_k
from trendspark.operators.sequence import with_preceding_aggregates
from trendspark.scratch import materialize

REJECT_SCHEMA = "line_id bigint, reason string, line string"

_COORDINATES_PATH = ".coordinates.coordinates"
_MAX_TRACK_COUNT = 10**12 - 1


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` of a batch or streaming DataFrame into typed columns.

    Malformed lines never raise: ``reason`` holds the rejection reason and is null for tweets.
    Missing and mistyped fields are null. Each line is parsed once, and unselected fields are pruned.
    """
    json = JsonColumn("_json")
    text = json.string(".text")
    reason = (
        F.when(text.isNotNull(), F.lit(None))
        .when(F.col("line").isNull() | ~F.col("line").rlike(r"[^ \t\r\n]"), "blank")
        .when(~json.is_valid(), "bad_json")
        .when(~json.is_object(), "not_object")
        .when(~json.has(".text"), "no_text")
        .otherwise("text_not_string")
    )
    raw_timestamp = json.string(".timestamp_ms")
    longitude = json.number(f"{_COORDINATES_PATH}[0]")
    latitude = json.number(f"{_COORDINATES_PATH}[1]")
    is_pair = ~json.has(f"{_COORDINATES_PATH}[2]")
    fields = {
        "reason": reason,
        "text": text,
        "tweet_id": json.integer(".id"),
        "posted_ms": F.when(
            raw_timestamp.rlike(r"\A[0-9]{1,13}\z"), raw_timestamp.try_cast("bigint")
        ),
        "lang": json.string(".lang"),
        "author_id": json.integer(".user.id"),
        "followers": json.integer(".user.followers_count"),
        "longitude": F.when(latitude.isNotNull() & is_pair, longitude),
        "latitude": F.when(longitude.isNotNull() & is_pair, latitude),
        "reply_to_id": json.integer(".in_reply_to_status_id"),
        "original_id": json.integer(".retweeted_status.id"),
        "deleted_id": json.integer(".delete.status.id"),
        "has_notice": json.is_object(".delete") | json.is_object(".limit"),
    }
    return json.parse(lines, "line").withColumns(fields).drop(json.name)


def prefilter_hashtag_lines(lines: DataFrame) -> DataFrame:
    """Keep raw lines with a literal or escaped '#', so hashtag jobs can skip parsing the rest."""
    return lines.filter(F.col("line").contains("#") | F.col("line").contains(r"\u0023"))


def tweets(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that are JSON objects with a string ``text``."""
    return parsed.filter(F.col("text").isNotNull())


def rejects(parsed: DataFrame) -> DataFrame:
    """Return the non-tweet lines unchanged, with their rejection reason."""
    return parsed.filter(F.col("text").isNull()).select("line_id", "reason", "line")


def hourly_feed_health(parsed: DataFrame) -> DataFrame:
    """Return tweet, redelivery, notice and other line counts and max delay per UTC arrival hour."""
    is_tweet = F.col("text").isNotNull()
    delay_ms = F.unix_millis("received_at") - F.col("posted_ms")
    hourly_by_id = parsed.groupBy(
        period_start(F.col("received_at"), HOUR_SECONDS).alias("hour_start"),
        F.when(is_tweet, F.col("tweet_id")).alias("tweet_id"),
    ).agg(
        F.count_if(is_tweet).alias("tweets"),
        F.count_if(~is_tweet & F.col("has_notice")).alias("notices"),
        F.count("*").alias("lines"),
        F.max(F.when(is_tweet, delay_ms)).alias("delay"),
    )
    # Pre-aggregation leaves at most one row per id and hour, regardless of redeliveries.
    is_first_hour = F.col("hour_start") == F.min("hour_start").over(
        Window.partitionBy("tweet_id")
    )
    duplicate_count = F.col("tweets") - is_first_hour.cast("int")
    redeliveries = F.when(F.col("tweet_id").isNotNull(), duplicate_count).otherwise(0)
    return (
        hourly_by_id.withColumn("repeats", redeliveries)
        .groupBy("hour_start")
        .agg(
            F.sum("tweets").alias("tweet_count"),
            F.sum("repeats").alias("redelivered_count"),
            F.sum("notices").alias("notice_count"),
            F.expr("sum(lines - tweets - notices)").alias("other_count"),
            F.max("delay").alias("max_delay_ms"),
        )
    )


def withheld_tweets(lines: DataFrame) -> DataFrame:
    """Count limit notices, delivered tweets and withheld tweets per UTC arrival hour.

    A notice reports the cumulative withheld count for its ``connection_no``. Only the increase over
    the connection's previous maximum counts, so duplicate and out-of-order notices add nothing.
    """
    json = JsonColumn("_json")
    track = json.integer(".limit.track")
    classified = materialize(
        json.parse(lines, "line").select(
            "connection_no",
            "line_id",
            period_start(F.col("received_at"), HOUR_SECONDS).alias("hour_start"),
            F.when(track.between(0, _MAX_TRACK_COUNT), track).alias("track"),
            json.string(".text").isNotNull().alias("is_tweet"),
        )
    )
    notices = with_preceding_aggregates(
        classified.dropna(), ["connection_no"], ["line_id"], maxima=["track"]
    )
    hourly_counts = aggregate(
        notices.unionByName(
            classified.filter("track IS NULL"), allowMissingColumns=True
        ),
        ["hour_start"],
        notice_count="count(track)",
        tweet_count="count_if(is_tweet)",
        withheld_count="sum(greatest(track - zeroifnull(track_before), 0))",
    )
    share = F.try_divide(
        "withheld_count", F.col("withheld_count") + F.col("tweet_count")
    )
    return hourly_counts.withColumn("withheld_share", share)


def latency_histogram(parsed: DataFrame) -> DataFrame:
    """Count tweets by posting-to-arrival latency in seconds, using power-of-two buckets.

    ``share_arrived`` is cumulative: the share of tweets a job would see if it waited that long.
    """
    delay_ms = F.unix_millis("received_at") - F.col("posted_ms")
    # The bit length of n - 1 is the exponent of the smallest power of two >= n.
    whole_seconds = floor_divide(delay_ms - 1, 1000)
    exponent = F.when(whole_seconds <= 0, 0).otherwise(F.length(F.bin(whole_seconds)))
    buckets = tweets(parsed).select(
        F.pow(2, exponent).cast("bigint").alias("within_seconds")
    )
    counts = aggregate(buckets, ["within_seconds"], tweet_count="count(*)").dropna()
    # There is at most one row per power of two, so these unpartitioned windows stay small.
    cumulative_window = Window.orderBy("within_seconds")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("tweet_count").over(cumulative_window) / F.sum("tweet_count").over(
        total_window
    )
    return counts.withColumn("share_arrived", share)


def most_mentioned(parsed: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` mentioned accounts by distinct authors, so no author can inflate a rank.

    Retweets, redeliveries and tweets without an id or author are excluded.
    """
    originals = tweets(parsed).filter(F.col("original_id").isNull())
    mentions = originals.withColumn(
        "account", F.explode(extract_mentions(F.col("text")))
    )
    distinct_mentions = mentions.select(
        F.lower("account").alias("account"), "author_id", "tweet_id"
    ).distinct()
    counts = aggregate(
        distinct_mentions.dropna(),
        ["account"],
        author_count="count(DISTINCT author_id)",
        tweet_count="count(*)",
    )
    return top_k(counts, [F.desc("author_count"), "account"], k)


def most_retweeted(parsed: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` tweets by distinct retweets, flagging those present in the feed."""
    tweets_with_id = tweets(parsed).filter(F.col("tweet_id").isNotNull())
    unpivoted = tweets_with_id.selectExpr("""stack(3,
            tweet_id, 'seen', 0L,
            original_id, 'retweet', tweet_id,
            original_id, 'retweeter', author_id
        ) AS (tweet_id, kind, detail)""")
    counts = (
        unpivoted.dropna()
        .distinct()
        .groupBy("tweet_id")
        .agg(
            F.count_if(F.col("kind") == "retweet").alias("retweet_count"),
            F.count_if(F.col("kind") == "retweeter").alias("retweeter_count"),
            F.bool_or(F.col("kind") == "seen").alias("captured"),
        )
    )
    return top_k(
        counts.filter("retweet_count > 0"), [F.desc("retweet_count"), "tweet_id"], k
    )
