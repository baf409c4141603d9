"""Forecasting of hourly hashtag counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.analytics.hashtags import count_tags, extract_record_tags
from trendspark.functions.evaluation import nested_literal
from trendspark.functions.times import DAY_SECONDS, HOUR_SECONDS, floor_divide
from trendspark.scratch import materialize_measured

_HOURS = 24


def forecast_last_day(
    records: DataFrame, min_count: int = 10, half_life_days: int = 7
) -> DataFrame:
    """Return forecast and actual hourly counts for the last day with tags, fitted on earlier days.

    Counts are log1p-transformed to dampen spikes. Each tag's recency-weighted mean daily volume is
    distributed using the hourly profile of all tags with at least ``min_count`` past occurrences.
    """
    seconds = F.unix_seconds("sent_at")
    day = floor_divide(seconds, DAY_SECONDS).alias("day")
    hour = (
        F.pmod(floor_divide(seconds, HOUR_SECONDS), F.lit(_HOURS))
        .cast("int")
        .alias("hour")
    )
    hourly, metrics = materialize_measured(
        count_tags(extract_record_tags(records), day, hour),
        target=F.zeroifnull(F.max("day")),
    )
    target_day = metrics["target"]
    history = hourly.filter(F.col("day") < target_day)
    actual = hourly.filter(F.col("day") == target_day)

    last_history_day = history.agg(F.zeroifnull(F.max("day"))).first()[0]
    decay_weight = F.pow(0.5, (last_history_day - F.col("day")) / half_life_days)
    weighted_days = history.select("day").distinct().agg(F.sum(decay_weight)).scalar()
    volume = F.sum(decay_weight * F.log1p("count")).alias("volume")
    tag_totals = history.groupBy("tweet_word").agg(F.sum("count").alias("uses"), volume)
    frequent_tags = tag_totals.filter(F.col("uses") >= min_count)
    hourly_shares = _hourly_profile(
        history.join(frequent_tags, "tweet_word", "left_semi"), volume
    )

    tag_hours = frequent_tags.select(
        "*", F.posexplode(hourly_shares).alias("hour", "share")
    )
    hour_start = (
        F.lit(target_day * DAY_SECONDS).cast("bigint") + F.col("hour") * HOUR_SECONDS
    )
    return tag_hours.join(actual, ["tweet_word", "hour"], "left").select(
        "tweet_word",
        F.timestamp_seconds(hour_start).alias("hour_start"),
        F.zeroifnull("count").alias("actual_count"),
        F.expm1(F.col("volume") / weighted_days * F.col("share")).alias(
            "forecast_count"
        ),
    )


def _hourly_profile(hourly: DataFrame, volume: Column) -> Column:
    """Return an array column with each hour's share of the daily volume."""
    by_hour = dict(hourly.groupBy("hour").agg(volume).collect())
    total = sum(by_hour.values()) or 1.0
    return nested_literal(
        [by_hour.get(hour, 0.0) / total for hour in range(_HOURS)], "array<double>"
    )
