"""Nearest-neighbor search for hashtags that have similar vectors but never co-occur."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.evaluation import evaluate_once
from trendspark.functions.text import distinct_tags, line_pieces
from trendspark.operators.grouping import aggregate
from trendspark.operators.ranking import top_k_per_group
from trendspark.operators.skew import lookup_join
from trendspark.operators.vector_search import find_top_matches, nearby_cells
from trendspark.scratch import materialize

_INITIAL_CANDIDATE_FACTOR = 3
_CANDIDATE_GROWTH_FACTOR = 32


def with_related_tags(
    vectors: DataFrame, lines: DataFrame, k: int = 5, min_uses: int = 1
) -> DataFrame:
    """Add up to ``k`` ``related_tags``, nearest first, and their cosine ``similarities``.

    A related tag has at least ``min_uses`` uses and never co-occurs with the query tag in
    ``lines``. Tags with a zero vector have no related tags. The search probes the cells near each
    tag, which grow with the number of tags. It retries with more candidates for tags that have too
    few matches left after co-occurring neighbors are excluded.
    """
    nonzero_vectors = vectors.filter("exists(vector, value -> value != 0)")
    indexed = materialize(
        nonzero_vectors.withColumn("cells", nearby_cells(nonzero_vectors, "tweet_word"))
    )
    items = indexed.filter(F.col("uses") >= min_uses).selectExpr(
        "tweet_word AS item", "vector", "cells"
    )
    queries = indexed.selectExpr("tweet_word AS query", "vector", "cells[0] AS cell")
    memberships = _explode_tag_sets(lines)
    results = []
    num_candidates = _INITIAL_CANDIDATE_FACTOR * k
    while not results or not queries.isEmpty():
        neighbors = materialize(
            find_top_matches(queries.withColumn("wanted", F.lit(num_candidates)), items)
        )
        candidates = neighbors.filter("query != item").drop("place")
        eligible = candidates.join(
            _filter_cooccurring_pairs(candidates, vectors, memberships),
            ["query", "item"],
            "anti",
        )
        top_matches = materialize(
            top_k_per_group(eligible, ["query"], [F.desc("score"), "item"], k)
        )
        has_more = neighbors.filter(f"place = {num_candidates}")
        has_enough = top_matches.filter(f"place = {k}")
        needs_retry = has_more.join(has_enough, "query", "anti")
        queries = materialize(queries.join(needs_retry, "query", "semi"))
        results.append(top_matches.join(queries, "query", "anti"))
        num_candidates *= _CANDIDATE_GROWTH_FACTOR

    neighbor_lists = aggregate(
        reduce(DataFrame.unionByName, results).withColumnRenamed("query", "tweet_word"),
        ["tweet_word"],
        near="sort_array(collect_list(struct(place, item, score)))",
    )
    return vectors.join(neighbor_lists, "tweet_word", "left").selectExpr(
        *vectors.columns,
        "coalesce(near.item, array()) AS related_tags",
        "coalesce(near.score, array()) AS similarities",
    )


def _explode_tag_sets(lines: DataFrame) -> DataFrame:
    """Return ``(set_id, tag)`` rows for the distinct tag sets of lines with two or more tags."""
    tags = evaluate_once(distinct_tags(line_pieces(F.col("tweet")))).alias("tags")
    tag_sets = (
        lines.filter(F.col("tweet").contains("#")).select(tags).filter("size(tags) > 1")
    )
    keyed_sets = tag_sets.distinct().withColumn(
        "set_id", F.unhex(F.md5(F.to_json("tags")))
    )
    return materialize(keyed_sets.select("set_id", F.explode("tags").alias("tag")))


def _filter_cooccurring_pairs(
    pairs: DataFrame, vectors: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return the pairs that co-occur in a line, probing the tag sets of the less frequent tag."""
    for tag_col in ("query", "item"):
        pairs = lookup_join(
            pairs,
            vectors.select("tweet_word", "uses").toDF(tag_col, f"{tag_col}_uses"),
            tag_col,
        )
    probes = materialize(
        pairs.selectExpr(
            "query",
            "item",
            "IF(query_uses < item_uses, query, item) AS tag",
            "IF(query_uses < item_uses, item, query) AS partner",
        )
    )
    candidate_sets = lookup_join(memberships, probes, "tag")
    cooccurring = candidate_sets.join(
        memberships.toDF("set_id", "partner"), ["set_id", "partner"], "left_semi"
    )
    return cooccurring.select("query", "item").distinct()
