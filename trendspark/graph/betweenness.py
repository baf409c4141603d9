"""Approximate betweenness centrality from a uniform sample of shortest paths.

Uses the estimator of Riondato and Kornaropoulos (2016). Paths are found with the balanced
bidirectional BFS of Borassi and Natale (2019), which visits only a small fraction of a small-world
graph for each pair.
"""

import math
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.graph.messaging import MessagePasser, messaging
from trendspark.graph.network import Graph
from trendspark.graph.traversal import with_component_sizes
from trendspark.operators.grouping import aggregate
from trendspark.operators.ranking import with_index
from trendspark.operators.sequence import with_row_index
from trendspark.operators.skew import lookup_join
from trendspark.scratch import Scratch, materialize, materialize_measured

# Hundreds of searches traverse a hub at once, so they perform best on a graph with small shards.
SEARCH_SHARD_SIZE = 256

# A frontier with at most this many edges is expanded even if the opposite one is cheaper.
_SMALL_FRONTIER_THRESHOLD = 64
_MAX_CONCURRENT_SEARCHES = 1 << 14


def path_shares(
    graph: Graph,
    error: float = 0.05,
    sum_error: float = 0.1,
    risk: float = 0.001,
    seed: int = 0,
) -> DataFrame:
    """Estimate each hero's normalized ``betweenness`` centrality.

    Only connected, non-adjacent pairs have intermediate nodes. These pairs are counted exactly and
    are the only ones sampled, so a hero on no shortest path scores exactly 0. Sampling continues
    until, with failure probability ``risk``, every estimate is within ``error`` and the variance of
    the observed path lengths bounds the relative error of the estimates' sum by ``sum_error``.
    """
    nodes = with_component_sizes(graph)
    endpoints = nodes.selectExpr(
        "node", "friends", "label", "size - 1 - friends AS strangers"
    )
    endpoints, _ = with_index(
        endpoints.filter("strangers > 0"), ["label", "node"], "seat"
    )
    component_offsets, totals = materialize_measured(
        aggregate(
            endpoints, ["label"], first="min(seat)", strangers="sum(double(strangers))"
        ),
        stranger_pairs=F.expr("coalesce(sum(strangers), 0D)"),
    )
    if not totals["stranger_pairs"]:
        return graph.nodes.select("hero_id", F.lit(0.0).alias("betweenness"))

    samples, length_counts = [], Counter()
    min_samples = required_samples = (
        math.log2(graph.node_count) + 1 + math.log(1 / risk)
    ) / (2 * error**2)
    while length_counts.total() < required_samples:
        # Oversample slightly, since the number of sampled pairs is itself random.
        batch_size = min(
            1.05 * (required_samples - length_counts.total()) + 100,
            _MAX_CONCURRENT_SEARCHES,
        )
        rate = batch_size / totals["stranger_pairs"]
        salt = f"{seed}, {len(samples)}"
        pairs = _sample_non_adjacent_pairs(
            graph, endpoints, component_offsets.drop("strangers"), rate, salt
        )
        samples.append(_sample_shortest_paths(graph, pairs.join(endpoints, "seat")))
        length_counts.update(
            dict(samples[-1].groupBy(F.size("route") - 2).count().collect())
        )
        required_samples = max(
            min_samples, _required_sample_size(length_counts, sum_error, risk)
        )

    paths = reduce(DataFrame.unionByName, samples)
    intermediate_nodes = paths.selectExpr(
        "explode(slice(route, 2, size(route) - 2)) AS node"
    )
    visits = aggregate(intermediate_nodes, ["node"], visits="count(*)")
    other_pairs = (graph.node_count - 1) * (graph.node_count - 2)
    visit_weight = totals["stranger_pairs"] / (other_pairs * length_counts.total())
    score = F.least(F.zeroifnull("visits") * visit_weight, F.lit(1.0))
    return graph.nodes.join(visits, "node", "left").select(
        "hero_id", score.alias("betweenness")
    )


def _required_sample_size(
    length_counts: Counter, relative_error: float, risk: float
) -> float:
    """Return the sample size for ``relative_error`` on the mean length (empirical Bernstein bound)."""
    mean = sum(length_counts.elements()) / length_counts.total()
    variance = (
        sum((length - mean) ** 2 for length in length_counts.elements())
        / length_counts.total()
    )
    margin = relative_error * mean / (1 + relative_error)
    log_risk = math.log(3 / risk)
    variance_term = math.sqrt(2 * variance * log_risk)
    range_term = 3 * max(length_counts) * log_risk
    return (
        (variance_term + math.sqrt(variance_term**2 + 4 * margin * range_term))
        / (2 * margin)
    ) ** 2


def _sample_non_adjacent_pairs(
    graph: Graph,
    endpoints: DataFrame,
    component_offsets: DataFrame,
    rate: float,
    salt: str,
) -> DataFrame:
    """Sample connected, non-adjacent pairs at ``rate``, as two rows each: ``pair``, ``side``, ``seat``.

    A component's nodes have consecutive indices (``seat``) starting at ``first``. A node's n-th
    non-neighbor is at offset n, plus one for each skipped index of the node itself or a neighbor.
    """
    num_draws = (
        f"floor(strangers * {rate}D + {_deterministic_uniform_sql(f'node, {salt}')})"
    )
    sources = endpoints.filter(f"{num_draws} > 0").selectExpr(
        "*", f"explode(sequence(1, {num_draws})) AS draw"
    )
    sources = materialize(
        lookup_join(sources, component_offsets, "label").selectExpr(
            *("node", "seat", f"xxhash64(node, draw, {salt}) AS pair"),
            f"first + pmod(xxhash64(draw, node, {salt}, 1), strangers) AS along",
        )
    )
    # Safe to broadcast: there is one source per sampled pair, regardless of graph size.
    adjacency = graph.circles.join(F.broadcast(sources), "node", "left_semi")
    node_indices = endpoints.selectExpr("node AS member", "seat AS taken")
    excluded = lookup_join(
        adjacency.selectExpr("node", "explode(members) AS member"),
        node_indices,
        "member",
    )
    ranked = with_row_index(materialize(excluded), ["node"], ["taken"], "rank")
    pairs = aggregate(
        ranked.join(F.broadcast(sources), "node"),
        ["pair", "seat", "along"],
        in_the_way="count_if(taken - rank <= along)",
    )
    return pairs.selectExpr(
        "pair", "posexplode(array(seat, along + in_the_way)) AS (side, seat)"
    )


def _sample_shortest_paths(graph: Graph, endpoints: DataFrame) -> DataFrame:
    """Sample one shortest path (``route``) uniformly for each pair and materialize the result.

    Each search state row is a ``node`` that one ``side`` of a ``pair`` reached ``age`` steps ago.
    ``paths`` counts the shortest paths to it and ``route`` holds one of them. ``side`` is null
    where the two frontiers intersect.
    """
    state = endpoints.selectExpr(
        "pair",
        "side",
        "node",
        "friends",
        "0 AS age",
        "1D AS paths",
        "array_repeat(0L, 0) AS route",
    )
    scratch, intersections = Scratch(), []
    with messaging(graph, rows_per_node=_MAX_CONCURRENT_SEARCHES) as message_passer:
        while True:
            state, metrics = scratch.write_measured(state, rows=F.count("*"))
            intersections.append(state.filter("side IS NULL"))
            if not metrics["rows"]:
                break
            state = graph.joined(_expand_frontiers(message_passer, state)).drop(
                "hero_id"
            )

    sort_key = f"struct(size(route), {_weighted_sample_key_sql('pair, node')})"
    paths = aggregate(
        reduce(DataFrame.unionByName, intersections),
        ["pair"],
        route=f"min_by(route, {sort_key})",
    )
    paths = scratch.write(paths)
    scratch.keep_last()
    return paths


def _expand_frontiers(message_passer: MessagePasser, state: DataFrame) -> DataFrame:
    """Expand the cheaper frontier by one hop for each pair whose frontiers have not intersected."""
    frontier_stats = aggregate(
        state,
        ["pair"],
        met="bool_or(side IS NULL)",
        links_0="sum(IF(side = 0 AND age = 0, friends, 0))",
        links_1="sum(IF(side = 1 AND age = 0, friends, 0))",
    )
    max_edges = f"greatest(least(links_0, links_1), {_SMALL_FRONTIER_THRESHOLD})"
    should_expand = f"IF(side = 0, links_0, links_1) <= {max_edges}"
    # Safe to broadcast: there is one stats row per sampled pair, regardless of graph size.
    active_state = state.join(
        F.broadcast(frontier_stats.filter("NOT met")), "pair"
    ).selectExpr(
        "pair",
        "side",
        "node",
        "paths",
        "route",
        f"{should_expand} AS moves",
        f"age + int({should_expand}) AS age",
    )
    messages = message_passer.send(
        active_state, active="moves AND age = 1"
    ).withColumns(
        {
            "route": F.expr("IF(own, route, concat(route, array(sender)))"),
            "rank": F.expr(
                f"IF(own, -1D, {_weighted_sample_key_sql('pair, node, sender')})"
            ),
        }
    )
    side_aggs = {}
    for side in (0, 1):
        path_count = f"IF(side = {side}, paths, NULL)"
        side_aggs[f"paths_{side}"] = (
            f"coalesce(max(IF(own, {path_count}, NULL)), sum({path_count}))"
        )
        side_aggs[f"route_{side}"] = f"min_by(route, IF(side = {side}, rank, NULL))"
    visited = aggregate(
        messages, ["pair", "node"], age="max(IF(own, age, 0))", **side_aggs
    )
    return visited.filter("age < 2").selectExpr(
        "pair",
        "CASE WHEN paths_1 IS NULL THEN 0 WHEN paths_0 IS NULL THEN 1 END AS side",
        "node",
        "age",
        "coalesce(paths_0 * paths_1, paths_0, paths_1) AS paths",
        "coalesce(concat(route_0, array(node), reverse(route_1)), route_0, route_1) AS route",
    )


def _weighted_sample_key_sql(columns: str) -> str:
    """Return SQL for an exponential key; the group minimum samples a row weighted by ``paths``."""
    return f"-log1p(-{_deterministic_uniform_sql(columns)}) / paths"


def _deterministic_uniform_sql(columns: str) -> str:
    """Return SQL for a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return f"(shiftrightunsigned(xxhash64({columns}), 11) / pow(2, 53))"
