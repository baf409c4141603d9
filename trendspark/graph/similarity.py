"""Exact Jaccard similarity join on heroes' friend sets, using prefix filtering."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.graph.network import Graph
from trendspark.operators.grouping import aggregate
from trendspark.operators.pairs import tiled_pairs
from trendspark.operators.sequence import with_row_index
from trendspark.operators.skew import lookup_join
from trendspark.scratch import materialize, materialize_measured

# Signatures shared by more heroes than this are worth extending before generating pairs.
FREQUENT_SIGNATURE_THRESHOLD = 16

# Generating this many pairs costs about as much as one row of an extended signature.
_PAIRS_PER_ROW = 4
_PAIR_COLUMNS = ["node", "size", "other", "other_size"]


def find_similar_neighbourhoods(
    graph: Graph, min_percent: int = 60, min_friends: int = 5
) -> DataFrame:
    """Return all hero pairs whose friend sets have Jaccard similarity of at least ``min_percent``.

    With each hero's friends sorted by ascending degree, two similar lists must share an entry in
    their prefixes. Hubs sort last, so they only generate candidates for heroes with few other
    friends. Candidates are then verified against their full adjacency lists.
    """
    candidates = candidate_pairs(graph, min_percent, min_friends)
    overlaps = aggregate(
        _shard_overlaps(graph, candidates), _PAIR_COLUMNS, shared_friends="sum(overlap)"
    )
    similar_pairs = materialize(
        overlaps.filter(_meets_jaccard_threshold("shared_friends", min_percent))
    )
    return graph.named(
        graph.named(similar_pairs, "node", "one"), "other", "two"
    ).selectExpr(
        "least(one, two) AS hero_a",
        "greatest(one, two) AS hero_b",
        "shared_friends",
        "shared_friends / (size + other_size - shared_friends) AS similarity",
    )


def candidate_pairs(graph: Graph, min_percent: int, min_friends: int) -> DataFrame:
    """Materialize the pairs that share a signature and pass the positional filter.

    The higher-degree node comes first in each pair. A signature is a hash of the first friends two
    heroes might share. It starts as a single list entry, and frequent signatures are extended for
    as long as that lowers the estimated cost.
    """
    # Any two similar sets share at least this many friends, which bounds the signature length.
    max_length = math.ceil(2 * min_percent * min_friends / (100 + min_percent))
    min_other_size = f"greatest({min_friends}, ceil({min_percent} * size / 100))"
    max_unmatched = (
        f"size - ceil({min_percent} * (size + {min_other_size}) / {100 + min_percent})"
    )

    edges = graph.links().selectExpr(
        "friend AS node", "node AS friend", "friends AS fame"
    )
    eligible = graph.nodes.filter(F.col("friends") >= min_friends)
    prefixes = lookup_join(
        edges, eligible.selectExpr("node", "friends AS size"), "node", weight="size"
    )
    prefixes = materialize(
        with_row_index(prefixes, ["node"], ["fame", "friend"], "index")
        .selectExpr("node", "size", "index", "friend", f"{max_unmatched} AS spare")
        .filter(f"index < spare + {max_length}")
    )
    signatures = prefixes.filter("index <= spare").selectExpr(
        "node", "size", "spare", "index AS skipped", "xxhash64(friend) AS signature"
    )
    members = _extend_signatures(signatures, prefixes, max_length).withColumn(
        "member", F.expr("struct(size, node, size - skipped AS rest)")
    )
    pairs = tiled_pairs(members, ["signature"], "member", F.col("count")).selectExpr(
        "b.*", "a.node AS other", "a.size AS other_size", "a.rest AS other_rest"
    )
    candidates = pairs.filter(
        _meets_jaccard_threshold("least(rest, other_rest)", min_percent)
    )
    return materialize(candidates.select(*_PAIR_COLUMNS).distinct())


def _extend_signatures(
    signatures: DataFrame, prefixes: DataFrame, max_length: int
) -> DataFrame:
    """Extend frequent signatures and return shared-signature rows with their hero ``count``."""
    infrequent_parts, (current, cost) = [], _count_shared_signatures(signatures)
    for length in range(1, max_length):
        if cost["crowded_pairs"] <= _PAIRS_PER_ROW * cost["longer_rows"]:
            break
        next_positions = current.filter(
            F.col("count") > FREQUENT_SIGNATURE_THRESHOLD
        ).selectExpr(
            "node",
            "signature",
            f"explode(sequence(skipped + {length}, spare + {length})) AS index",
        )
        extended, extended_cost = _count_shared_signatures(
            next_positions.join(prefixes, ["node", "index"]).selectExpr(
                *("node", "size", "spare"),
                f"index - {length} AS skipped",
                "xxhash64(signature, friend) AS signature",
            )
        )
        if extended_cost["pairs"] >= cost["crowded_pairs"]:
            break
        infrequent_parts.append(
            current.filter(F.col("count") <= FREQUENT_SIGNATURE_THRESHOLD)
        )
        current, cost = extended, extended_cost
    return reduce(DataFrame.unionByName, infrequent_parts, current)


def _count_shared_signatures(signatures: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize rows with shared signatures and measure the cost of pairing or extending them."""
    counts = materialize(signatures.groupBy("signature").count().filter("count > 1"))
    return materialize_measured(
        lookup_join(signatures, counts, "signature", weight="count"),
        pairs=F.expr("zeroifnull(sum((count - 1) / 2))"),
        crowded_pairs=F.expr(
            f"zeroifnull(sum(IF(count > {FREQUENT_SIGNATURE_THRESHOLD}, (count - 1) / 2, 0)))"
        ),
        longer_rows=F.expr(
            f"zeroifnull(sum(IF(count > {FREQUENT_SIGNATURE_THRESHOLD}, spare - skipped + 1, 0)))"
        ),
    )


def _meets_jaccard_threshold(overlap_expr: str, min_percent: int) -> str:
    """Return a SQL predicate that checks the Jaccard threshold in exact integer arithmetic."""
    return (
        f"{100 + min_percent} * {overlap_expr} >= {min_percent} * (size + other_size)"
    )


def _shard_overlaps(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Count mutual friends per shard of the larger set, each joined to one shard of the smaller."""
    shards = F.explode(F.sequence(F.lit(0), graph.shard_count(F.col("size")) - 1))
    other_shard = F.col("shard") % graph.shard_count(F.col("other_size"))
    shard_pairs = pairs.withColumn("shard", shards).select(
        *_PAIR_COLUMNS,
        F.concat_ws("/", "node", "shard").alias("my_shard"),
        F.concat_ws("/", "other", other_shard).alias("their_shard"),
    )
    adjacency = graph.circles.selectExpr(
        "concat_ws('/', node, shard)", "array_remove(members, node)"
    )
    shard_pairs = lookup_join(
        shard_pairs, adjacency.toDF("my_shard", "mine"), "my_shard"
    )
    shard_pairs = lookup_join(
        shard_pairs, adjacency.toDF("their_shard", "theirs"), "their_shard"
    )
    return shard_pairs.withColumn(
        "overlap", F.size(F.array_intersect("mine", "theirs"))
    )
