"""Movie rating prediction from user and movie biases."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.analytics.ratings import RATING_SCALE
from trendspark.operators.grouping import aggregate
from trendspark.operators.skew import broadcast_if_small, lookup_join
from trendspark.scratch import materialize


def hold_out_latest(
    ratings: DataFrame, min_ratings: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into training and holdout sets.

    The holdout set contains the latest rating of each user with at least ``min_ratings`` ratings.
    """
    ratings = materialize(ratings)
    user_stats = aggregate(
        ratings,
        ["user_id"],
        ratings="count(*)",
        last="max(struct(rated_at, movie_id, rating))",
    )
    active_users = user_stats.filter(F.col("ratings") >= min_ratings)
    held_out = materialize(
        active_users.select("user_id", "last.movie_id", "last.rating")
    )
    training = ratings.join(
        broadcast_if_small(held_out), ["user_id", "movie_id"], "left_anti"
    )
    return materialize(training.drop("rated_at")), held_out


@dataclass(frozen=True)
class BiasModel:
    """Baseline predictor: rating = global mean + movie bias + user bias."""

    mean: float
    movie_biases: DataFrame
    user_biases: DataFrame

    @classmethod
    def fit(
        cls, training: DataFrame, shrinkage: float = 2.0, iterations: int = 2
    ) -> "BiasModel":
        """Fit a ridge regression by alternating least squares, one aggregation per half-step."""
        mean = training.agg(F.avg("rating")).first()[0] or 0.0

        def solve_biases(df: DataFrame, key: str) -> DataFrame:
            bias = F.sum(F.col("rating") - mean - F.col("bias")) / (
                F.count("*") + shrinkage
            )
            return materialize(df.groupBy(key).agg(bias.alias("bias")))

        movie_biases = solve_biases(training.withColumn("bias", F.lit(0.0)), "movie_id")
        user_biases = solve_biases(
            lookup_join(training, movie_biases, "movie_id"), "user_id"
        )
        for _ in range(iterations - 1):
            movie_biases = solve_biases(
                lookup_join(training, user_biases, "user_id"), "movie_id"
            )
            user_biases = solve_biases(
                lookup_join(training, movie_biases, "movie_id"), "user_id"
            )
        return cls(mean, movie_biases, user_biases)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, using zero bias for unseen users and movies."""
        with_biases = lookup_join(
            pairs, self.movie_biases.toDF("movie_id", "quality"), "movie_id", "left"
        )
        with_biases = lookup_join(
            with_biases,
            self.user_biases.toDF("user_id", "generosity"),
            "user_id",
            "left",
        )
        raw_prediction = (
            self.mean + F.zeroifnull("quality") + F.zeroifnull("generosity")
        )
        clamped = F.least(
            F.greatest(raw_prediction, F.lit(RATING_SCALE[0])), F.lit(RATING_SCALE[-1])
        )
        return with_biases.select(*pairs.columns, clamped.alias("predicted_rating"))
