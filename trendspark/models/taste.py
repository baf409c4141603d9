"""User segmentation by rated genres.

Profiles and centroids are sparse tables with one row per genre, so the number of genres is
unbounded. MLlib's k-means finds initial clusters on a fixed-width sketch, and exact k-means
iterations refine them.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.analytics.ratings import movie_genres
from trendspark.operators.grouping import aggregate
from trendspark.operators.ranking import with_index
from trendspark.operators.skew import lookup_join
from trendspark.scratch import Scratch, materialize

# The sketch is lossless for up to this many genres.
SKETCH_WIDTH = 128

_CONVERGENCE_TOLERANCE = 0.02


def genre_profiles(ratings: DataFrame, movies: DataFrame, min_movies: int) -> DataFrame:
    """Return each active user's ``movie_count`` and their ``share`` of each rated ``genre``."""
    catalog = movie_genres(movies)
    genres = materialize(
        catalog.groupBy("movie_id").agg(F.collect_list("genre").alias("genres"))
    )
    user_movies = materialize(ratings.select("user_id", "movie_id").dropna().distinct())
    user_genres = lookup_join(user_movies, genres, "movie_id").select(
        "user_id", F.posexplode("genres").alias("index", "genre")
    )
    genre_counts = aggregate(
        user_genres, ["user_id", "genre"], n="count(*)", movies="count_if(index = 0)"
    )
    genre_counts = materialize(genre_counts)
    user_totals = aggregate(
        genre_counts, ["user_id"], movie_count="sum(movies)", total="sum(n)"
    )
    active = genre_counts.join(
        user_totals.filter(F.col("movie_count") >= min_movies), "user_id"
    )
    return active.selectExpr("user_id", "movie_count", "genre", "n / total AS share")


def taste_clusters(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 8,
    min_movies: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return each active user's k-means ``cluster_id`` and ``distance`` to its centroid.

    At most 2% of users are closer to another cluster's centroid.
    """
    profiles = materialize(genre_profiles(ratings, movies, min_movies))
    if profiles.isEmpty():
        return profiles.selectExpr(
            "user_id", "movie_count", "0 AS cluster_id", "0D AS distance"
        )

    scratch = Scratch()
    assignments = _cluster_sketches(profiles, k, seed)
    while True:
        user_distances, metrics = scratch.write_measured(
            _squared_distances(profiles, assignments, k, scratch),
            unsettled=F.expr(
                "avg(int(squares[cluster_id] > array_min(squares) + 1e-12))"
            ),
        )
        scratch.keep_last()
        if metrics["unsettled"] <= _CONVERGENCE_TOLERANCE:
            return user_distances.selectExpr(
                "user_id",
                "movie_count",
                "cluster_id",
                "sqrt(squares[cluster_id]) AS distance",
            )
        nearest_cluster_sql = (
            "int(array_position(squares, array_min(squares)) - 1) AS cluster_id"
        )
        assignments = user_distances.selectExpr("user_id", nearest_cluster_sql)


def _cluster_sketches(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Assign each user a ``cluster_id`` by running k-means on count sketches of the profiles."""
    users_per_genre = profiles.groupBy("genre").count()
    genres, num_genres = with_index(users_per_genre, [F.desc("count"), "genre"], "slot")
    width = min(num_genres, SKETCH_WIDTH)
    signed_share_sql = "IF(xxhash64(genre) < 0, -share, share)"
    slot_sums_sql = ", ".join(
        f"sum(IF(slot % {width} = {slot}, signed, 0D))" for slot in range(width)
    )
    signed_profiles = lookup_join(profiles, genres, "genre", weight="count").withColumn(
        "signed", F.expr(signed_share_sql)
    )
    sketches = materialize(
        aggregate(signed_profiles, ["user_id"], sketch=f"array({slot_sums_sql})")
    )

    features = sketches.withColumn("features", array_to_vector("sketch"))
    model = KMeans(
        k=k, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster_id"
    ).fit(features)
    return materialize(model.transform(features).select("user_id", "cluster_id"))


def _squared_distances(
    profiles: DataFrame, assignments: DataFrame, k: int, scratch: Scratch
) -> DataFrame:
    """Compute each user's squared distance to every centroid as ``squares``.

    The distance to an empty cluster is null.
    """
    cluster_sizes = dict(assignments.groupBy("cluster_id").count().collect())
    mean_exprs = {
        f"mean_{c}": f"sum(IF(cluster_id = {c}, share, 0D)) / {n}"
        for c, n in cluster_sizes.items()
    }
    centroids, metrics = scratch.write_measured(
        aggregate(profiles.join(assignments, "user_id"), ["genre"], **mean_exprs),
        **{f"norm_{c}": F.expr(f"sum(pow(mean_{c}, 2))") for c in cluster_sizes},
        **{f"genres_{c}": F.expr(f"count_if(mean_{c} > 0)") for c in cluster_sizes},
    )

    def build_squared_distance_sql(c: int) -> str:
        unrated_term = f"greatest({metrics[f'norm_{c}']}D - sum(pow(mean_{c}, 2)), 0D)"
        has_all_genres = f"count_if(mean_{c} > 0) = {metrics[f'genres_{c}']}"
        return (
            f"sum(pow(share - mean_{c}, 2)) + IF({has_all_genres}, 0D, {unrated_term})"
        )

    distances_sql = ", ".join(
        build_squared_distance_sql(c) if c in cluster_sizes else "NULL"
        for c in range(k)
    )
    with_centroids = lookup_join(profiles, centroids, "genre")
    user_distances = aggregate(
        with_centroids, ["user_id", "movie_count"], squares=f"array({distances_sql})"
    )
    return user_distances.join(assignments, "user_id")
