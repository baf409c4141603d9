"""Graph cohesion: triangle counting, k-core decomposition and community detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.graph.messaging import STEPS_PER_JOB, messaging
from trendspark.graph.network import Graph
from trendspark.operators.grouping import aggregate
from trendspark.operators.skew import lookup_join
from trendspark.scratch import Scratch, materialize

# The h-index of a histogram sorted by descending value: the largest h with at least h values >= h.
_H_INDEX_SQL = """aggregate(
    bins,
    struct(0L AS seen, 0L AS h),
    (so_far, bin) -> struct(
        so_far.seen + bin.votes AS seen,
        greatest(so_far.h, least(bin.value, so_far.seen + bin.votes)) AS h
    )
).h"""


def count_triangles(graph: Graph) -> DataFrame:
    """Compute each hero's degree, triangle count and local clustering coefficient.

    Each edge is oriented toward its higher-degree endpoint. With m edges, out-degree is then at
    most sqrt(2m), hubs have very few outgoing edges, and each triangle is found exactly once by
    intersecting the out-neighbor lists of an edge's endpoints.
    """
    degrees = graph.nodes.selectExpr("node AS friend", "friends AS theirs")
    edges = lookup_join(graph.links(), degrees, "friend", weight="theirs")
    oriented_edges = edges.filter(
        "friends < theirs OR (friends = theirs AND node < friend)"
    )
    out_neighbors = materialize(
        aggregate(oriented_edges, ["node"], higher="collect_list(friend)")
    )

    out_edges = out_neighbors.withColumn("friend", F.explode("higher"))
    wedges = lookup_join(out_edges, out_neighbors.toDF("friend", "beyond"), "friend")
    triangles = wedges.select(
        "node", "friend", F.explode(F.array_intersect("higher", "beyond"))
    )
    triangle_nodes = triangles.select(F.explode(F.array("*")).alias("node"))
    counts = aggregate(triangle_nodes, ["node"], triangles="count(*)")
    return graph.nodes.join(counts, "node", "left").selectExpr(
        "hero_id",
        "friends",
        "coalesce(triangles, 0) AS triangles",
        "IF(triangles IS NULL, 0D, 2D * triangles / friends / (friends - 1)) AS clustering",
    )


def core_numbers(graph: Graph) -> DataFrame:
    """Compute each hero's exact core number.

    Starting from its degree, every node repeatedly takes the h-index of its neighbors' values, which
    converges to the core number (Lü et al., 2016). Each node keeps a histogram of those values, so
    hub rows stay small and only nodes whose value has changed need to send messages.
    """
    scratch = Scratch()
    initial_bins = "array(struct(friends AS value, 0L AS votes)) AS bins"
    state = graph.nodes.selectExpr(
        "node", "friends AS core", "0L AS before", initial_bins
    )
    with messaging(graph) as message_passer:
        while True:
            for _ in range(STEPS_PER_JOB):
                state = _update_core_numbers(
                    message_passer.send(state, active="core != before")
                )
            decreased_count = F.expr("count_if(core < before)")
            state, metrics = scratch.write_measured(state, falling=decreased_count)
            scratch.keep_last()
            if not metrics["falling"]:
                break
    cores = graph.joined(state)
    return cores.selectExpr("hero_id", "friends", "int(core) AS core_number")


def detect_communities(graph: Graph, steps: int = 10) -> DataFrame:
    """Detect communities with synchronous label propagation.

    Each node adopts the most frequent label among itself and its neighbors; ties go to the smallest
    label. Votes are aggregated per node and label first to reduce skew from hubs.
    """
    scratch = Scratch()
    labels = graph.nodes.selectExpr("node", "node AS label")
    with messaging(graph) as message_passer:
        for step in range(1, steps + 1):
            label_counts = aggregate(
                message_passer.send(labels), ["node", "label"], votes="count(*)"
            )
            labels = aggregate(
                label_counts, ["node"], label="min(struct(-votes, label)).label"
            )
            if step % STEPS_PER_JOB == 0 or step == steps:
                labels = scratch.write(labels)
                scratch.keep_last()

    sizes = aggregate(labels, ["label"], first="min(label)", community_size="count(*)")
    communities = materialize(graph.named(sizes, "first", "community_id"))
    members = lookup_join(
        graph.nodes.join(labels, "node"), communities, "label", weight="community_size"
    )
    return members.select("hero_id", "community_id", "community_size")


def _update_core_numbers(messages: DataFrame) -> DataFrame:
    """Move each sender's count from its ``before`` bin to its ``core`` bin and recompute the h-index."""
    bin_deltas = "array(struct(core AS value, 1L AS votes), struct(before AS value, -1L AS votes))"
    bin_entries = messages.selectExpr(
        "node", "own", "core", f"inline(IF(own, bins, {bin_deltas}))"
    )
    # Estimates never increase, so values above the receiver's own can be merged into one bin.
    capped = bin_entries.filter("own OR value > 0").withColumn(
        "value", F.expr("IF(own, least(value, core), value)")
    )
    bin_counts = aggregate(
        capped, ["node", "value"], votes="sum(votes)", held="max(IF(own, core, 0))"
    )
    state = aggregate(
        bin_counts.filter("votes != 0 OR value = held"),
        ["node"],
        before="max(held)",
        bins="sort_array(collect_list(struct(value, votes)), false)",
    )
    is_unchanged = "bins[0].value = before AND bins[0].votes >= before"
    return state.withColumn(
        "core", F.expr(f"IF({is_unchanged}, before, {_H_INDEX_SQL})")
    )
