"""Hashtag counts and reports.

A tag is any space-separated token that contains '#', lowercased with its punctuation preserved.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.analytics.words import SKETCH_BITS
from trendspark.functions.evaluation import evaluate_once, select_once
from trendspark.functions.text import (
    context_words,
    decode_utf8,
    distinct_tags,
    extract_hashtags,
    line_pieces,
    space_pieces,
)
from trendspark.functions.times import DAY_SECONDS, HOUR_SECONDS, period_start, utc_day
from trendspark.operators.grouping import aggregate
from trendspark.operators.pairs import count_repeated_pairs
from trendspark.operators.ranking import top_k, top_k_per_group
from trendspark.operators.skew import lookup_join
from trendspark.scratch import materialize, materialize_measured

COUNT_SCHEMA = "tweet_word string, count bigint"
MAX_TAGS_PER_PASSAGE = 32


def extract_text_tags(
    df: DataFrame, column: str, tokenizer: Callable[[Column], Column] = line_pieces
) -> DataFrame:
    """Return one row per tag occurrence, replacing the text column with ``tweet_word``."""
    tagged = df.filter(F.col(column).contains("#"))
    tokens = tagged.withColumn("_piece", F.explode_outer(tokenizer(F.col(column))))
    tags = tokens.filter(F.col("_piece").contains("#")).withColumn(
        "tweet_word", F.lower("_piece")
    )
    return tags.drop("_piece", column)


def extract_record_tags(records: DataFrame) -> DataFrame:
    """Extract tags from broker records. Each record is one text, so line breaks do not split it."""
    texts = records.withColumn("payload", decode_utf8(F.col("payload")))
    return extract_text_tags(texts, "payload", space_pieces)


def extract_tag_contexts(df: DataFrame, column: str, radius: int = 32) -> DataFrame:
    """Return each tag occurrence with the distinct ``words`` within ``radius`` tokens of it."""
    tokens = _tokenize_tagged_texts(df, column, line_pieces).select(
        "pieces", F.posexplode("pieces").alias("index", "piece")
    )
    num_preceding = F.least("index", F.lit(radius))
    context = F.slice(
        "pieces", F.col("index") + 1 - num_preceding, num_preceding + 1 + radius
    )
    tags = tokens.filter(F.col("piece").contains("#")).select(
        F.lower("piece").alias("tweet_word"), evaluate_once(context).alias("around")
    )
    return tags.select("tweet_word", context_words(F.col("around")).alias("words"))


def extract_tagged_passages(
    df: DataFrame, column: str, tokenizer: Callable[[Column], Column] = line_pieces
) -> DataFrame:
    """Split tagged texts into passages and return each one's distinct ``tags`` and other ``words``.

    A text of any length is one passage unless it has more than ``MAX_TAGS_PER_PASSAGE`` tags, in
    which case it is split into chunks of up to that many tags. Every word belongs to a passage, and
    pairing words with their passage's tags is linear rather than quadratic in the text length.
    """
    tag_positions = (
        "filter(sequence(1, size(pieces)), place -> contains(pieces[place - 1], '#'))"
    )
    split_positions = f"filter({tag_positions}, (place, n) -> n > 0 AND n % {MAX_TAGS_PER_PASSAGE} = 0)"
    bounds = F.expr(f"concat(array(1), {split_positions}, array(size(pieces) + 1))")
    with_bounds = _tokenize_tagged_texts(df, column, tokenizer).withColumn(
        "bounds", evaluate_once(bounds)
    )
    passages = with_bounds.selectExpr("""explode(transform(
            sequence(1, size(bounds) - 1),
            n -> slice(pieces, bounds[n - 1], bounds[n] - bounds[n - 1])
        )) AS passage""")
    passage = F.col("passage")
    return passages.select(distinct_tags(passage), context_words(passage)).toDF(
        "tags", "words"
    )


def _tokenize_tagged_texts(
    df: DataFrame, column: str, tokenizer: Callable[[Column], Column]
) -> DataFrame:
    tagged = df.filter(F.col(column).contains("#"))
    return tagged.select(evaluate_once(tokenizer(F.col(column))).alias("pieces"))


def count_tags(tags: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count occurrences of each tag in a batch or streaming DataFrame, optionally per group."""
    return tags.groupBy(*group_cols, "tweet_word").count()


def tag_ranking_order() -> list[Column]:
    """Return the sort order for all tag rankings: count descending, ties broken by code point."""
    return [F.desc("count"), F.asc("tweet_word")]


def top_tags(counts: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent tags, with their rank in ``place``."""
    return top_k(counts, tag_ranking_order(), k)


def daily_top_tags(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` tags per UTC day, with their rank among all tags on the previous day.

    The previous rank is computed by counting higher-ranked tags, which avoids sorting a full day.
    """
    counts = materialize(
        count_tags(extract_record_tags(records), utc_day(F.col("sent_at")).alias("day"))
    )
    daily_top = top_k_per_group(counts, ["day"], tag_ranking_order(), k)
    previous_counts = counts.withColumn("day", F.date_add("day", 1))
    daily_top = materialize(
        daily_top.join(
            previous_counts.toDF("day", "tweet_word", "earlier"),
            ["day", "tweet_word"],
            "left",
        )
    )

    comparisons = lookup_join(
        previous_counts.toDF("day", "rival", "rival_count"), daily_top, "day"
    )
    previous_ranks = (
        comparisons.filter(
            "rival_count > earlier OR (rival_count = earlier AND rival <= tweet_word)"
        )
        .groupBy("day", "place")
        .agg(F.count("*").alias("previous_place"))
    )
    return daily_top.drop("earlier").join(previous_ranks, ["day", "place"], "left")


def detect_bursts(records: DataFrame, min_count: int = 5, factor: int = 6) -> DataFrame:
    """Find hours where a tag's count is at least ``factor`` times its trailing 24-hour mean."""
    hour = period_start(F.col("sent_at"), HOUR_SECONDS).alias("hour_start")
    tag_window = Window.partitionBy("tweet_word").orderBy(F.unix_seconds("hour_start"))
    prior_count = F.zeroifnull(
        F.sum("count").over(tag_window.rangeBetween(-DAY_SECONDS, -1))
    )
    hourly_counts = count_tags(extract_record_tags(records), hour).withColumn(
        "prior_count", prior_count
    )
    count = F.col("count")
    return hourly_counts.filter(
        (count >= min_count) & (24 * count >= factor * F.col("prior_count"))
    )


def tag_lifecycles(records: DataFrame, min_count: int = 10) -> DataFrame:
    """Return the first, peak, halfway and last hour of each tag used at least ``min_count`` times.

    ``halfway_hour`` is the hour in which the cumulative count reaches half the total. A short-lived
    trend has it near the peak and has few ``active_hours``. Each window partition holds one row per
    hour, so popular tags do not cause skew.
    """
    hour = period_start(F.col("sent_at"), HOUR_SECONDS).alias("hour")
    tag_window = Window.partitionBy("tweet_word")
    reached_half = 2 * F.sum("count").over(tag_window.orderBy("hour")) >= F.sum(
        "count"
    ).over(tag_window)
    lifecycles = aggregate(
        count_tags(extract_record_tags(records), hour).withColumn(
            "past_half", reached_half
        ),
        ["tweet_word"],
        total_count="sum(count)",
        active_hours="count(*)",
        first_hour="min(hour)",
        peak_hour="min(struct(-count, hour)).hour",
        peak_count="max(count)",
        halfway_hour="min(hour) FILTER (WHERE past_half)",
        last_hour="max(hour)",
    )
    return lifecycles.filter(F.col("total_count") >= min_count)


def tag_cooccurrences(records: DataFrame) -> DataFrame:
    """Return tag pairs that co-occur in two or more records, with their Jaccard ``overlap``."""
    tags = distinct_tags(space_pieces(decode_utf8(F.col("payload"))))
    tag_sets, metrics = materialize_measured(
        records.groupBy(tags.alias("items")).agg(F.count("*").alias("copies")),
        largest=F.max(F.size("items")),
    )
    record_counts = materialize(
        tag_sets.select(F.explode("items").alias("tag"), "copies")
        .groupBy("tag")
        .agg(F.sum("copies").alias("records"))
        .filter("records >= 2")
    )
    pairs = count_repeated_pairs(tag_sets, metrics["largest"] or 0)
    pairs = lookup_join(pairs, record_counts.toDF("a", "with_a"), "a", weight="with_a")
    pairs = lookup_join(pairs, record_counts.toDF("b", "with_b"), "b", weight="with_b")
    return pairs.selectExpr(
        "a AS tag_a",
        "b AS tag_b",
        "together AS record_count",
        "together / (with_a + with_b - together) AS overlap",
    )


def most_common_spellings(lines: DataFrame, column: str) -> DataFrame:
    """Count tags without surrounding punctuation and select each one's most common spelling."""
    tagged = lines.filter(F.col(column).contains("#"))
    occurrences = tagged.select(
        F.explode_outer(extract_hashtags(F.col(column))).alias("spelling")
    )
    spellings = occurrences.dropna().groupBy("spelling").count()
    return spellings.groupBy(F.lower("spelling").alias("tag")).agg(
        F.sum("count").alias("count"),
        F.count("*").alias("spelling_count"),
        F.min(F.struct(-F.col("count"), "spelling")).spelling.alias("usual_spelling"),
    )


def reach(tweets: DataFrame) -> DataFrame:
    """Return distinct tweet and author counts, total followers and first arrival time per tag."""
    tags = extract_text_tags(tweets, "text")
    tweet_keys = ["tweet_word", "tweet_id"]
    author_keys = ["tweet_word", "author_id"]
    deduplicated = tags.groupingSets(
        [tweet_keys, author_keys], "tweet_word", "tweet_id", "author_id"
    ).agg(
        F.max("followers").alias("followers"), F.min("received_at").alias("first_seen")
    )
    author_followers = F.zeroifnull(
        F.when(F.col("author_id").isNotNull(), F.col("followers"))
    )
    return deduplicated.groupBy("tweet_word").agg(
        F.count("tweet_id").alias("tweet_count"),
        F.count("author_id").alias("author_count"),
        F.try_sum(author_followers).alias("followers"),
        F.min("first_seen").alias("first_seen"),
    )


def top_tags_by_cell(tweets: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` tags per one-degree cell, keyed by its ``west`` and ``south`` edges."""
    projected = select_once(tweets, "longitude", "latitude", "text")
    geotagged = projected.filter(
        "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"
    )
    cells = geotagged.selectExpr(
        "int(floor(longitude)) AS west", "int(floor(latitude)) AS south", "text"
    )
    counts = count_tags(extract_text_tags(cells, "text"), "west", "south")
    return top_k_per_group(counts, ["west", "south"], tag_ranking_order(), k)


def audience_sketches(tweets: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``authors`` per tag and UTC arrival day."""
    tags = extract_text_tags(tweets.filter(F.col("author_id").isNotNull()), "text")
    return tags.groupBy("tweet_word", utc_day(F.col("received_at")).alias("day")).agg(
        F.hll_sketch_agg("author_id", SKETCH_BITS).alias("authors")
    )


def audience_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct authors per tag, merging sketches across runs."""
    daily = sketches.groupBy("tweet_word", "day").agg(
        F.hll_union_agg("authors").alias("authors")
    )
    cumulative_sketch = F.hll_union_agg("authors").over(
        Window.partitionBy("tweet_word").orderBy("day")
    )
    return daily.select(
        "tweet_word",
        "day",
        F.hll_sketch_estimate("authors").alias("day_authors"),
        F.hll_sketch_estimate(cumulative_sketch).alias("authors_so_far"),
    )
