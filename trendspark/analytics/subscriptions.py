"""Filter tweets by language, keyword and location, for one subscription or a subscription table."""

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trendspark.functions.evaluation import nested_literal, select_once
from trendspark.operators.skew import fits_broadcast, salted_join
from trendspark.scratch import materialize

MAX_INLINE_CONDITIONS = 500

_KEYWORD_CHARACTERS_PER_CONDITION = 100
_KEY_LENGTH = 3
_KEY_HASH_BUCKETS = 1 << 20
_BAND_DEGREES = 5


class BoundingBox(NamedTuple):
    """A bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float


# Default bounding box for the trend jobs.
INDIA = BoundingBox(west=68.116667, south=8.066667, east=97.416667, north=37.1)


@dataclass(frozen=True)
class Subscription:
    """Tweet filters combined with AND. ``None``, an empty keyword or no boxes disables a filter."""

    lang: str | None = "en"
    keyword: str | None = "#"
    boxes: tuple[BoundingBox, ...] = (INDIA,)

    def matches(self) -> Column:
        """Build the filter predicate for a batch or streaming DataFrame of parsed tweets."""
        conditions = []
        if self.lang is not None:
            conditions.append(F.col("lang") == self.lang)
        if self.keyword:
            conditions.append(F.col("text").contains(self.keyword))
        if self.boxes:
            conditions.append(reduce(or_, map(_in_bounding_box, self.boxes)))
        return reduce(and_, conditions, F.lit(True))


def route_tweets(
    tweets: DataFrame, filters: DataFrame, inline_limit: int = MAX_INLINE_CONDITIONS
) -> DataFrame:
    """Return ``filter_id``, ``line_id`` and ``text`` for each matching subscription and tweet.

    With at most ``inline_limit`` conditions in total, the subscriptions are inlined as a literal to
    avoid a shuffle. Above that, an equi-join pairs tweets with candidate subscriptions, and
    shuffles only if the subscriptions are too large to broadcast.
    """
    box_count = F.zeroifnull(F.array_size("locations"))
    keyword_cost = F.zeroifnull(F.length("track")) / _KEYWORD_CHARACTERS_PER_CONDITION
    condition_count = filters.agg(F.sum(1 + box_count + keyword_cost)).first()[0] or 0
    tweets = select_once(tweets, "line_id", "text", "lang", "longitude", "latitude")
    return (_route_inline if condition_count <= inline_limit else _route_by_join)(
        tweets, filters
    )


def _route_inline(tweets: DataFrame, filters: DataFrame) -> DataFrame:
    subscriptions = [row.asDict(recursive=True) for row in filters.collect()]
    matched_ids = F.filter(
        nested_literal(subscriptions, ArrayType(filters.schema)), _matches_subscription
    ).filter_id
    return tweets.select(F.explode(matched_ids).alias("filter_id"), "line_id", "text")


def _route_by_join(tweets: DataFrame, filters: DataFrame) -> DataFrame:
    keyed = filters.select(
        F.struct("*").alias("wanted"), F.explode(_subscription_join_keys()).alias("key")
    )
    subscriptions = materialize(keyed)
    if fits_broadcast(subscriptions):
        candidates = tweets.withColumn("key", F.explode(_tweet_join_keys())).join(
            F.broadcast(subscriptions), "key"
        )
    else:
        tweets = materialize(tweets)
        tweet_keys = materialize(candidate_join_keys(tweets, subscriptions))
        candidates = salted_join(tweet_keys, subscriptions, "key").join(
            tweets, "line_id"
        )
    return candidates.filter(_matches_subscription(F.col("wanted"))).select(
        "wanted.filter_id", "line_id", "text"
    )


def candidate_join_keys(tweets: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the tweet ``line_id`` and ``key`` pairs that share a hash bucket with a ``wanted`` key.

    The bucket count is fixed, so the occupied buckets can be broadcast at any key cardinality.
    """
    bucket = F.pmod(F.hash("key"), F.lit(_KEY_HASH_BUCKETS)).alias("slot")
    tweet_keys = tweets.select(
        "line_id", F.explode(_tweet_join_keys()).alias("key")
    ).select("*", bucket)
    return tweet_keys.join(
        F.broadcast(wanted.select(bucket).distinct()), "slot", "semi"
    ).drop("slot")


def _in_bounding_box(box: BoundingBox | Column) -> Column:
    in_longitude_range = F.col("longitude").between(box.west, box.east)
    return in_longitude_range & F.col("latitude").between(box.south, box.north)


def _matches_subscription(wanted: Column) -> Column:
    """Build a predicate that matches a tweet against the subscription struct ``wanted``."""

    def contains_point(box: Column) -> Column:
        # Spark orders NaN above every number, so a NaN upper bound would act as unbounded.
        return _in_bounding_box(box) & ~F.isnan(box.east) & ~F.isnan(box.north)

    matches_language = wanted.lang.isNull() | (wanted.lang == F.col("lang"))
    matches_keyword = wanted.track.isNull() | F.col("text").contains(wanted.track)
    no_location_filter = F.zeroifnull(F.array_size(wanted.locations)) == 0
    return (
        matches_language
        & matches_keyword
        & (no_location_filter | F.exists(wanted.locations, contains_point))
    )


def _subscription_join_keys() -> Column:
    """Build join keys from the most selective condition; a matching tweet shares exactly one."""
    bands = F.transform(
        "locations",
        lambda box: F.sequence(_longitude_band(box.west), _longitude_band(box.east)),
    )
    bands = F.array_distinct(F.flatten(F.array_compact(bands)))
    keyword_prefix = F.substring("track", 1, _KEY_LENGTH)
    return (
        F.when(F.col("track") != "", F.array(_join_key("text", keyword_prefix)))
        .when(
            F.size("locations") > 0,
            F.transform(bands, lambda band: _join_key("band", band)),
        )
        .when(F.col("lang").isNotNull(), F.array(_join_key("lang", F.col("lang"))))
        .otherwise(F.array(F.lit("all")))
    )


def _tweet_join_keys() -> Column:
    """Build every join key that a tweet could share with a matching subscription."""
    ngrams = [
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        for length in range(1, _KEY_LENGTH + 1)
    ]
    text_keys = F.transform(
        F.array_distinct(F.concat(*ngrams)), lambda ngram: _join_key("text", ngram)
    )
    other_keys = [
        _join_key("band", _longitude_band(F.col("longitude"))),
        _join_key("lang", F.col("lang")),
        F.lit("all"),
    ]
    return F.concat(text_keys, F.array_compact(F.array(other_keys)))


def _longitude_band(longitude: Column) -> Column:
    clamped = (
        F.when(longitude > 180, 180).when(longitude < -180, -180).otherwise(longitude)
    )
    return F.floor(clamped / _BAND_DEGREES)


def _join_key(key_type: str, value: Column) -> Column:
    return F.concat(F.lit(f"{key_type}:"), value.cast("string"))
