"""Histograms and summaries of movie ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.times import epoch_day
from trendspark.operators.grouping import aggregate
from trendspark.operators.ranking import top_k_per_group
from trendspark.operators.skew import lookup_join
from trendspark.scratch import materialize

RATING_SCALE = [half_steps / 2 for half_steps in range(1, 11)]
ACTIVITY_PERCENTILES = (25, 50, 75, 90, 95, 99)


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, breaking ties by highest rating.

    Rows with nulls or a rating outside ``RATING_SCALE`` are dropped.
    """
    valid_ratings = ratings.dropna().filter(F.col("rating").isin(RATING_SCALE))
    # Pack the timestamp and rating into one number, since a struct would force a sort aggregation.
    # Decimals are slow, so use them only for extreme timestamps that would overflow a bigint.
    fits_bigint = "abs(rated_at >> 57) < 2"
    half_steps = "tinyint(rating * 2)"
    latest = aggregate(
        valid_ratings,
        ["user_id", "movie_id"],
        packed=f"max(IF({fits_bigint}, rated_at, NULL) * 16 + {half_steps})",
        absurd=f"max(CAST(IF({fits_bigint}, NULL, rated_at) AS DECIMAL(19)) * 16 + {half_steps})",
        rated_at="max(rated_at)",
    )
    rating_expr = (
        f"IF({fits_bigint}, pmod(packed, 16), bigint(pmod(absurd, 16))) / 2 AS rating"
    )
    return latest.selectExpr("user_id", "movie_id", rating_expr, "rated_at")


def movie_genres(movies: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per movie and distinct non-empty ``genre``."""
    genres = F.array_remove(F.array_distinct(F.split("genres", r"\|")), "")
    return movies.withColumn("genre", F.explode(genres)).drop("genres")


def histogram(ratings: DataFrame) -> DataFrame:
    """Count rows per rating value, sorted by rating ascending with nulls first."""
    grouped = ratings.groupBy(F.col("rating").try_cast("double").alias("rating"))
    return grouped.agg(F.count("*").alias("rating_count")).orderBy("rating")


def monthly_histogram(ratings: DataFrame) -> DataFrame:
    """Count rows per UTC month and rating value, with their share of the monthly total."""
    month = F.trunc(epoch_day(F.col("rated_at")), "month").alias("month")
    counts = ratings.groupBy(month, "rating").agg(F.count("*").alias("rating_count"))
    month_total = F.sum("rating_count").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("rating_count") / month_total)


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts, defined by the UTC month of their first rating."""
    month = F.trunc(epoch_day(F.col("rated_at")), "month").alias("month")
    # Ten-digit epoch seconds span under 4,000 months, which bounds the arrays and the output size.
    user_months = ratings.select("user_id", month).dropna()
    users = aggregate(user_months.distinct(), ["user_id"], months="collect_list(month)")
    activity = users.selectExpr(
        "array_min(months) AS cohort_month", "explode(months) AS month"
    )
    cohorts = aggregate(
        activity.groupBy("cohort_month", "month").count(),
        ["cohort_month"],
        active="map_from_entries(collect_list(struct(month, count)))",
        last_month="max(month)",
    )
    span_expr = "int(months_between(max(last_month) OVER (), cohort_month))"
    cohort_periods = cohorts.withColumn("span", F.expr(span_expr)).selectExpr(
        "*", "explode(sequence(0, span)) AS months_since"
    )
    return cohort_periods.selectExpr(
        "cohort_month",
        "months_since",
        "active[cohort_month] AS cohort_size",
        "zeroifnull(active[add_months(cohort_month, months_since)]) AS active_users",
        "active_users / cohort_size AS retention",
    )


def movie_summaries(latest_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute count, mean, exact median and sample stddev from each movie's ten-bin histogram."""
    bins = latest_ratings.groupBy("movie_id", "rating").agg(F.count("*").alias("n"))
    moments = bins.groupBy("movie_id").agg(
        F.sum("n").alias("n"),
        F.expr("sum(n * rating)").alias("total"),
        F.expr("sum(n * rating * rating)").alias("squares"),
        F.percentile("rating", 0.5, F.col("n")).alias("median_rating"),
    )
    variance_expr = "greatest(squares * n - total * total, 0) / n / (n - 1)"
    return movies.join(moments, "movie_id", "full").selectExpr(
        "movie_id",
        "title",
        "coalesce(n, 0) AS rating_count",
        "total / n AS mean_rating",
        "median_rating",
        f"IF(n > 1, sqrt({variance_expr}), NULL) AS rating_stddev",
    )


def top_movies_by_genre(
    latest_ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = 10
) -> DataFrame:
    """Return the top ``k`` movies per genre by mean rating, requiring ``min_ratings`` ratings."""
    means = latest_ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"), F.avg("rating").alias("mean_rating")
    )
    eligible = movie_genres(movies).join(
        means.filter(F.col("rating_count") >= min_ratings), "movie_id"
    )
    order = [F.desc("mean_rating"), F.desc("rating_count"), "movie_id"]
    return top_k_per_group(eligible, ["genre"], order, k)


def user_profiles(latest_ratings: DataFrame) -> DataFrame:
    """Summarize each user's ratings, alongside the all-user mean for the same movies."""
    latest_ratings = materialize(latest_ratings)
    movie_means = materialize(
        latest_ratings.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    )
    count_structs = ", ".join(
        f"struct(count_if(rating = {value}D) AS uses, {value}D AS rating)"
        for value in RATING_SCALE
    )
    return (
        lookup_join(latest_ratings, movie_means, "movie_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rating_count"),
            F.avg("rating").alias("mean_rating"),
            F.expr(f"greatest({count_structs}).rating").alias("usual_rating"),
            F.avg("movie_mean").alias("crowd_mean"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def detect_surges(
    ratings: DataFrame, min_count: int = 10, factor: int = 10
) -> DataFrame:
    """Find days when a movie's rating count reached ``factor`` times its prior 30-day daily mean.

    ``single_movie_users`` counts that day's raters who never rated another movie. Both windows run
    over daily aggregates to limit skew: a hot movie or user key has at most one row per day.
    """
    dated = ratings.withColumn("day", epoch_day(F.col("rated_at")))
    dated = dated.dropna(subset=["movie_id", "day"])
    trailing_window = (
        Window.partitionBy("movie_id").orderBy(F.unix_date("day")).rangeBetween(-30, -1)
    )
    daily_count = F.col("rating_count")
    surges = (
        dated.groupBy("movie_id", "day")
        .agg(F.count("*").alias("rating_count"))
        .withColumn(
            "prior_count", F.zeroifnull(F.sum(daily_count).over(trailing_window))
        )
        .filter(
            (daily_count >= min_count)
            & (30 * daily_count >= factor * F.col("prior_count"))
        )
    )

    user_window = Window.partitionBy("user_id")
    single_movie_users = (
        dated.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "day")
        .agg(F.min("movie_id").alias("movie_id"), F.max("movie_id").alias("last_movie"))
        .withColumn(
            "single",
            F.min("movie_id").over(user_window)
            == F.max("last_movie").over(user_window),
        )
        .filter("single")
        .groupBy("movie_id", "day")
        .agg(F.count("*").alias("single_movie_users"))
    )
    return surges.join(single_movie_users, ["movie_id", "day"], "left").fillna(
        {"single_movie_users": 0}
    )


def activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = ACTIVITY_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of rating counts per user and per movie, within 0.01% rank error."""
    ids = ratings.selectExpr(
        "stack(2, 'user', user_id, 'movie', movie_id) AS (subject, id)"
    )
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        ids.dropna()
        .groupBy("subject", "id")
        .count()
        .groupBy("subject")
        .agg(
            F.count("*").alias("id_count"),
            F.percentile_approx("count", fractions, 10_000).alias("counts"),
        )
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "counts"))
    exploded = summaries.select("*", by_percentile.alias("percentile", "rating_count"))
    return exploded.select("subject", "percentile", "id_count", "rating_count")
