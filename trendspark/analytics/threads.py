"""Rebuild conversation threads from reply links."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.operators.skew import lookup_join
from trendspark.scratch import materialize, materialize_measured


def rebuild_threads(tweets: DataFrame) -> DataFrame:
    """Compute each tweet's ``root_id``, ``depth`` and ``thread_size``.

    All three are null if the tweet's parent chain contains a cycle. Roots are found by pointer
    jumping: each iteration points every unresolved tweet at its ancestor's ancestor, doubling the
    distance covered, so a chain of n replies takes O(log n) iterations over a shrinking set of rows.
    """
    edges = materialize(
        tweets.filter(F.col("tweet_id").isNotNull())
        .groupBy("tweet_id")
        .agg(F.min_by("reply_to_id", "line_id").alias("ancestor"))
    )
    root_exprs = ["tweet_id", "tweet_id AS ancestor", "0L AS depth", "true AS rooted"]
    roots = edges.filter("ancestor IS NULL").selectExpr(*root_exprs)

    parents = edges.selectExpr(
        "tweet_id AS ancestor", "ancestor IS NULL AS parent_opens"
    )
    replies = lookup_join(
        edges.filter("ancestor IS NOT NULL"), parents, "ancestor", "left"
    ).selectExpr(
        "tweet_id",
        "IF(parent_opens IS NULL, tweet_id, ancestor) AS ancestor",
        "IF(parent_opens IS NULL, 0L, 1L) AS depth",
        "coalesce(parent_opens, true) AS rooted",
    )
    resolved, cyclic = _resolve_roots(replies)

    members = resolved.unionByName(roots).selectExpr(
        "tweet_id", "ancestor AS root_id", "int(depth) AS depth"
    )
    reply_counts = (
        resolved.filter("depth > 0").groupBy(F.col("ancestor").alias("root_id")).count()
    )
    threads = lookup_join(members, materialize(reply_counts), "root_id", "left").select(
        "tweet_id", "root_id", "depth", (F.zeroifnull("count") + 1).alias("thread_size")
    )
    return threads.unionByName(cyclic.select("tweet_id"), allowMissingColumns=True)


def _resolve_roots(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split replies into those that resolve to a root and those that lead to a cycle."""
    resolved_dfs = []
    while True:
        replies, metrics = materialize_measured(
            replies, rooted=F.count_if("rooted"), open=F.count_if(~F.col("rooted"))
        )
        unresolved = replies.filter("NOT rooted")
        all_replies = reduce(DataFrame.unionByName, resolved_dfs, replies)
        resolved_dfs.append(replies.filter("rooted"))
        # Each iteration resolves part of every pending chain, so no progress means only cycles remain.
        if not metrics["open"] or not metrics["rooted"]:
            return reduce(DataFrame.unionByName, resolved_dfs), unresolved
        ancestors = all_replies.toDF(
            "ancestor", "next_ancestor", "next_depth", "next_rooted"
        )
        replies = lookup_join(unresolved, ancestors, "ancestor").selectExpr(
            "tweet_id",
            "next_ancestor AS ancestor",
            "depth + next_depth AS depth",
            "next_rooted AS rooted",
        )
