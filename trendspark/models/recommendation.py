"""Movie recommendations from a latent factor model.

The factors are the top singular vectors of the user-movie interaction matrix, normalized to
downweight active users and popular movies. Projecting a user's rated movies onto the factors gives
a score for every movie (Cremonesi, Koren and Turrin, 2010).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.evaluation import nested_literal
from trendspark.operators.grouping import aggregate
from trendspark.operators.low_rank import top_singular_vectors, multiply
from trendspark.operators.skew import lookup_join
from trendspark.operators.vector_search import find_top_matches
from trendspark.scratch import materialize, materialize_measured


def recommend(
    training: DataFrame,
    k: int = 10,
    factors: int = 12,
    shrinkage: int = 25,
    prior: int = 10,
) -> DataFrame:
    """Return each user's top ``k`` movies among all those they have not rated.

    ``shrinkage`` limits the influence of rarely rated movies on the factors. ``prior`` is a
    pseudo-count of average-taste ratings added to every user, so cold-start users get popular
    movies. ``score`` is non-negative, and ties are broken by ascending movie id.
    """
    movies, metrics = materialize_measured(
        aggregate(training, ["movie_id"], raters="count(*)"), ratings=F.sum("raters")
    )
    users = aggregate(
        training, ["user_id"], rated="count(*)", barred="collect_list(movie_id)"
    )
    users = materialize(users.dropna(subset="user_id"))
    movie_scale = f"sqrt(raters + {shrinkage})"
    user_scale = f"sqrt(rated + {prior})"
    # Each user's entries stay colocated, so they are summed into one vector before any shuffle.
    entries = users.select("user_id", "rated", F.explode("barred").alias("movie_id"))
    matrix = materialize(
        lookup_join(entries, movies, "movie_id", weight="raters").selectExpr(
            "user_id", "movie_id", f"1 / {movie_scale} / {user_scale} AS weight"
        )
    )
    movie_factors = top_singular_vectors(
        matrix, "movie_id", "user_id", factors, 3, spare=factors
    )
    user_factors = _damp_weak_factors(
        multiply(matrix, movie_factors, "movie_id", "user_id", factors), factors
    )

    def build_vector_sql(scale: str, bias_term: str) -> str:
        return f"array_append(transform(vector, value -> value * {scale}), {bias_term}) AS vector"

    popularity = f"raters / {metrics['ratings'] or 1}"
    items = movie_factors.join(movies, "movie_id").selectExpr(
        "movie_id AS item", "0 AS cell", build_vector_sql(movie_scale, popularity)
    )
    queries = user_factors.join(users, "user_id").selectExpr(
        "user_id AS query",
        "0 AS cell",
        build_vector_sql(user_scale, f"{prior}D"),
        f"{k} AS wanted",
        "barred",
    )
    top_matches = find_top_matches(materialize(queries), materialize(items))
    recommendations = top_matches.toDF("user_id", "place", "movie_id", "score")
    return recommendations.withColumn("score", F.greatest("score", F.lit(0.0)))


def _damp_weak_factors(user_factors: DataFrame, factors: int) -> DataFrame:
    """Shrink factors whose energy is near the noise floor, estimated from the weakest factor."""
    energies_sql = ", ".join(
        f"zeroifnull(sum(pow(vector[{index}], 2)))" for index in range(factors)
    )
    materialized, metrics = materialize_measured(
        user_factors, energies=F.expr(f"array({energies_sql})")
    )
    noise_floor = min(metrics["energies"])
    weights = [
        1 - (noise_floor / energy) ** 2 if energy else 0
        for energy in metrics["energies"]
    ]
    damped = F.zip_with(
        "vector",
        nested_literal(weights, "array<double>"),
        lambda value, weight: value * weight,
    )
    return materialized.withColumn("vector", damped)
