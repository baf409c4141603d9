"""Movie affinity analysis: item-item cosine similarity and frequent itemset mining."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.analytics.ratings import RATING_SCALE
from trendspark.operators.gram import column_products
from trendspark.operators.pairs import both_ways
from trendspark.operators.ranking import top_k_per_group, with_index
from trendspark.operators.skew import lookup_join
from trendspark.scratch import Scratch, materialize, materialize_measured


def pairwise_cosine_similarity(ratings: DataFrame, min_shared: int) -> DataFrame:
    """Compute the cosine similarity of movie pairs with at least ``min_shared`` users in common.

    ``ratings`` must contain one positive ``rating`` per user and movie.
    """
    ratings, metrics = materialize_measured(
        ratings.select("user_id", "movie_id", "rating"),
        rows=F.count("*"),
        on_scale=F.every(F.col("rating").isin(RATING_SCALE)),
    )
    norms = ratings.groupBy("movie_id").agg(
        F.count("*").alias("raters"), F.expr("sqrt(sum(rating * rating))").alias("norm")
    )
    eligible = norms.filter(F.col("raters") >= min_shared).drop("raters")
    movies, movie_count = with_index(eligible, ["movie_id"], "column")

    # Ratings are replicated across matrix blocks, so encode them as single-byte half-step counts.
    half_steps = "tinyint(rating * 2)" if metrics["on_scale"] else "rating * 2"
    entries = lookup_join(ratings, movies, "movie_id").selectExpr(
        "user_id AS row", "column", f"{half_steps} AS value"
    )
    pairs = column_products(entries, movie_count, metrics["rows"], min_shared)
    pairs = pairs.join(movies.toDF("movie_id", "norm_a", "a"), "a")
    pairs = pairs.join(movies.toDF("similar_id", "norm_b", "b"), "b")
    scored = pairs.selectExpr(
        "movie_id",
        "similar_id",
        "shared AS shared_users",
        "product / 4 / (norm_a * norm_b) AS similarity",
    )
    return both_ways(scored, "movie_id", "similar_id")


def similar_movies(
    latest_ratings: DataFrame, k: int = 10, min_shared: int = 5
) -> DataFrame:
    """Return the ``k`` most similar movies for each movie, by cosine similarity of ratings."""
    order = [F.round("similarity", 9).desc(), "similar_id"]
    return top_k_per_group(
        pairwise_cosine_similarity(latest_ratings, min_shared), ["movie_id"], order, k
    )


def frequent_movie_sets(
    latest_ratings: DataFrame,
    min_rating: float = 4.0,
    min_users: int = 5,
    support_divisor: int = 200,
) -> DataFrame:
    """Find frequent itemsets of two or more movies liked by the same users.

    An itemset must be liked by at least ``min_users`` users and by at least ``1 / support_divisor``
    of the users who like any movie.

    Itemsets grow by one movie per iteration. Each intermediate row holds a frequent ``prefix``, its
    candidate extensions and the number of users sharing exactly that combination. Support is
    computed as a sum, so no task has to collect all the users who like a movie.
    """
    likes = materialize(
        latest_ratings.filter(F.col("rating") >= min_rating).select(
            "user_id", "movie_id"
        )
    )
    user_count = likes.select("user_id").distinct().count()
    min_support = max(min_users, -(-user_count // support_divisor))
    frequent_movies = (
        likes.groupBy("movie_id").count().filter(F.col("count") >= min_support)
    )

    # Keeping only frequent movies caps basket size at support_divisor * mean likes per user.
    baskets = (
        lookup_join(likes, materialize(frequent_movies), "movie_id", "left_semi")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("movie_id")).alias("later"))
        .filter("size(later) > 1")
        .groupBy("later")
        .agg(F.count("*").alias("users"))
        .withColumn("prefix", F.lit(None).cast("string"))
    )

    scratch, itemset_dfs, set_size = Scratch(), [], 1
    while True:
        set_size += 1
        extended = _extend_prefixes(scratch.write(baskets))
        scratch.keep_last()
        extensions, metrics = materialize_measured(
            extended.select("prefix", "users", F.explode("later").alias("movie_id"))
            .groupBy("prefix", "movie_id")
            .agg(F.sum("users").alias("user_count"))
            .filter(F.col("user_count") >= min_support)
            .groupBy("prefix")
            .agg(F.collect_list(F.struct("movie_id", "user_count")).alias("options")),
            widest=F.max(F.size("options")),
        )
        itemset_dfs.append(
            extensions.select("prefix", F.inline("options")).select(
                F.concat_ws(",", "prefix", "movie_id").alias("movie_ids"),
                F.lit(set_size).alias("set_size"),
                "user_count",
            )
        )
        if (metrics["widest"] or 0) < 2:
            scratch.keep_last(0)
            return reduce(DataFrame.unionByName, itemset_dfs)
        baskets = (
            lookup_join(extended, extensions.filter("size(options) > 1"), "prefix")
            .withColumn(
                "later", F.sort_array(F.array_intersect("options.movie_id", "later"))
            )
            .filter("size(later) > 1")
            .drop("options")
        )


def _extend_prefixes(baskets: DataFrame) -> DataFrame:
    """Extend ``prefix`` with each movie in ``later`` except the last, keeping the remaining suffix."""
    exploded = baskets.select("*", F.posexplode("later").alias("index", "movie_id"))
    return exploded.filter("index + 1 < size(later)").selectExpr(
        "concat_ws(',', prefix, movie_id) AS prefix",
        "slice(later, index + 2, size(later)) AS later",
        "users",
    )
