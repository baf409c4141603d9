"""Centrality measures: PageRank and harmonic closeness."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.graph.messaging import STEPS_PER_JOB, MessagePasser, messaging
from trendspark.graph.network import Graph
from trendspark.graph.traversal import with_component_sizes
from trendspark.operators.grouping import aggregate
from trendspark.operators.ranking import top_k_per_group
from trendspark.scratch import Scratch, materialize

_WORD_BITS = 64
_SKETCH_BITS = 12


def pagerank(graph: Graph, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Compute PageRank scores that sum to 1, each within relative ``tolerance`` of the exact value.

    An undirected graph has a real spectrum, so Chebyshev acceleration applies and needs about a
    third as many passes as power iteration. The degree vector is an eigenvector, which bounds a
    node's error by degree * max(residual / degree) / (1 - damping); this bound is the convergence
    criterion. Isolated nodes only rescale the solution, so the final normalization handles them.
    """
    scratch = Scratch()
    weights = _chebyshev_weights(damping)
    state = graph.nodes.selectExpr("node", "1D AS mass", "1D AS previous")
    with messaging(graph) as message_passer:
        while True:
            for weight in islice(weights, STEPS_PER_JOB):
                state = aggregate(
                    message_passer.send(state.select("node", "mass", "previous")),
                    ["node"],
                    pulled=f"{1 - damping}D + {damping}D * sum(IF(own, 0D, mass / friends))",
                    older="sum(IF(own, previous, 0D))",
                    previous="sum(IF(own, mass, 0D))",
                    degree="nullif(count(*) - 1, 0)",
                ).withColumn("mass", F.expr(f"older + {weight}D * (pulled - older)"))
            state, metrics = scratch.write_measured(
                state,
                residual=F.expr("coalesce(max(abs(pulled - previous) / degree), 0D)"),
                least=F.expr("coalesce(min(pulled / degree), 0D)"),
                total=F.expr(
                    f"coalesce(sum(IF(degree IS NULL, {1 - damping}D, 1D)), 1D)"
                ),
            )
            scratch.keep_last()
            error_bound = metrics["residual"] * damping / (1 - damping)
            if error_bound <= tolerance * (metrics["least"] - error_bound):
                break
    score = (F.col("pulled") / metrics["total"]).alias("score")
    return graph.joined(state).select("hero_id", score)


def closeness(graph: Graph, pivots: int = 256) -> DataFrame:
    """Estimate each hero's harmonic closeness and two-hop neighbor count (``within_two``).

    Direct neighbors are counted exactly and two-hop neighbors with HyperLogLog sketches. Each more
    distant node contributes the mean 1 / distance of the component's random pivots beyond two hops.
    """
    nodes = materialize(with_component_sizes(graph))
    with messaging(graph) as message_passer:
        two_hop_sizes = _estimate_two_hop_sizes(message_passer)
        pivot_stats = _distant_pivot_stats(message_passer, nodes, pivots)
    within_two = F.expr("greatest(friends, least(ball, size - far_count) - 1)")
    node_stats = nodes.join(two_hop_sizes.hint("merge"), "node").join(
        pivot_stats.hint("merge"), "node"
    )
    mean_inverse_distance = "IF(far_count = 0, 1 / 3, far_sum / far_count)"
    return node_stats.withColumn("within_two", within_two).selectExpr(
        "hero_id",
        f"(friends + within_two) / 2 + (size - 1 - within_two) * {mean_inverse_distance} AS closeness",
        "within_two",
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2 / (2 - spectral_radius**2)
    while True:
        # Rounding makes the converging weights identical, so later steps reuse generated code.
        yield round(weight, 2)
        weight = 1 / (1 - spectral_radius**2 * weight / 4)


def _estimate_two_hop_sizes(message_passer: MessagePasser) -> DataFrame:
    """Estimate each node's two-hop neighborhood size (``ball``), including the node itself."""
    members = message_passer.circles.selectExpr("node", "explode(members) AS member")
    sketches = aggregate(
        members, ["node"], circle=f"hll_sketch_agg(member, {_SKETCH_BITS})"
    )
    union_estimate = "hll_sketch_estimate(hll_union_agg(circle))"
    return materialize(
        aggregate(message_passer.send(sketches), ["node"], ball=union_estimate)
    )


def _distant_pivot_stats(
    message_passer: MessagePasser, nodes: DataFrame, pivots: int
) -> DataFrame:
    """For each node, count the pivots three or more hops away and sum their inverse distances.

    Runs a multi-source BFS with one bit per pivot, so all searches advance with a bitwise OR.
    Separate components reuse the same bits.
    """
    bitset_cols = [f"bits_{word}" for word in range(-(-pivots // _WORD_BITS))]
    pivot_nodes = top_k_per_group(
        nodes, ["label"], [F.xxhash64("hero_id"), "node"], pivots
    )
    nodes_with_bits = nodes.join(
        pivot_nodes.selectExpr("node", "place - 1 AS bit"), "node", "left"
    )
    state = nodes_with_bits.selectExpr(
        "node",
        *(
            f"IF(bit div {_WORD_BITS} = {word}, shiftleft(1L, bit % {_WORD_BITS}), 0L) AS {name}"
            for word, name in enumerate(bitset_cols)
        ),
        "int(bit IS NOT NULL) AS gained",
        "int(bit IS NOT NULL) AS seen",
        "0 AS distance",
        "0 AS far_count",
        "0D AS far_sum",
    )
    state_aggs = {
        name: f"max(IF(own, {name}, NULL))" for name in ("seen", "far_count", "far_sum")
    }
    bitset_aggs = {name: f"bit_or({name})" for name in bitset_cols}
    new_pivot_count = F.expr(
        " + ".join(f"bit_count({name})" for name in bitset_cols) + " - seen"
    )

    scratch = Scratch()
    while True:
        for _ in range(STEPS_PER_JOB):
            messages = message_passer.send(state, active="gained > 0")
            state = aggregate(
                messages,
                ["node"],
                **bitset_aggs,
                **state_aggs,
                distance="max(distance) + 1",
            )
            state = state.withColumn("gained", new_pivot_count).selectExpr(
                "node",
                *bitset_cols,
                "gained",
                "seen + gained AS seen",
                "distance",
                "far_count + IF(distance > 2, gained, 0) AS far_count",
                "far_sum + IF(distance > 2, gained / distance, 0) AS far_sum",
            )
        state, metrics = scratch.write_measured(state, moving=F.max("gained"))
        scratch.keep_last()
        if not metrics["moving"]:
            return state.select("node", "far_count", "far_sum")
