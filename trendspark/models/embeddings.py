"""Hashtag embeddings learned from word co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.analytics.hashtags import extract_tag_contexts
from trendspark.functions.evaluation import evaluate_once
from trendspark.functions.vectors import dot
from trendspark.operators.grouping import aggregate
from trendspark.operators.low_rank import top_singular_vectors
from trendspark.operators.skew import lookup_join
from trendspark.scratch import materialize, materialize_measured

# Smoothing added to a tag's context word count before scaling, so rare tags cannot skew the SVD.
_RARE_TAG_WORDS = 200


def train_embeddings(
    tweets: DataFrame, dimensions: int = 32, refinements: int = 2
) -> DataFrame:
    """Return the count (``uses``) and unit-length ``vector`` of each tag in the ``tweet`` column.

    The vectors come from a truncated SVD of the tag-by-word positive pointwise mutual information
    (PPMI) matrix. A tag gets the zero vector if no word co-occurs with it more often than expected
    by chance.
    """
    contexts = materialize(extract_tag_contexts(tweets, "tweet"))
    weights = _ppmi_weights(contexts)
    singular_vectors = top_singular_vectors(
        weights, "tweet_word", "word", dimensions, refinements
    )

    tags = aggregate(contexts, ["tweet_word"], uses="count(*)")
    tags = tags.join(singular_vectors, "tweet_word", "left")
    vector = F.coalesce("vector", F.array_repeat(F.lit(0.0), dimensions))
    with_norm = tags.withColumn("norm", evaluate_once(F.sqrt(dot(vector, vector))))
    normalized = F.transform(
        vector, lambda value: F.zeroifnull(F.try_divide(value, F.col("norm")))
    )
    return materialize(
        with_norm.select("tweet_word", "uses", normalized.alias("vector"))
    )


def _ppmi_weights(contexts: DataFrame) -> DataFrame:
    """Compute PPMI for each tag-word pair, down-weighting rare pairs and frequent tags."""
    cooccurrences = contexts.select("tweet_word", F.explode("words").alias("word"))
    pairs, metrics = materialize_measured(
        cooccurrences.groupBy("tweet_word", "word").count(),
        total=F.zeroifnull(F.sum("count")),
    )
    tag_totals = materialize(aggregate(pairs, ["tweet_word"], per_tag="sum(count)"))
    word_totals = materialize(aggregate(pairs, ["word"], per_word="sum(count)"))
    pmi = f"ln(count / per_tag / per_word * {metrics['total']}D)"
    confidence = f"ln(1 + count) * ln(1 + per_word) / sqrt(per_tag + {_RARE_TAG_WORDS})"
    pairs = lookup_join(
        lookup_join(pairs, tag_totals, "tweet_word"),
        word_totals,
        "word",
        weight="per_word",
    )
    weights = pairs.selectExpr("tweet_word", "word", f"{pmi} * {confidence} AS weight")
    return materialize(weights.filter("weight > 0"))
