"""Shortest paths and connected components."""

from contextlib import ExitStack
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.graph.messaging import STEPS_PER_JOB, messaging
from trendspark.graph.network import Graph
from trendspark.operators.grouping import aggregate
from trendspark.operators.skew import lookup_join
from trendspark.scratch import Scratch, materialize, materialize_measured


def breadth_first_search(graph: Graph, source: int) -> DataFrame:
    """Return every reachable ``node`` with its ``distance`` and smallest predecessor, ``via``.

    An edge spans at most one BFS level, so only the last two levels are carried between jobs rather
    than the full visited set. Once a job has finished with most nodes, they are pruned and the
    search continues on the rest, using only as many tasks as those need.
    """
    source_node = graph.nodes.filter(F.col("node") == source)
    state = source_node.selectExpr(
        "node", "0 AS distance", "bigint(NULL) AS via", "true AS fresh"
    )
    visited_parts = [state]
    with ExitStack() as stack:
        messenger = stack.enter_context(messaging(graph))
        for depth in count(STEPS_PER_JOB, STEPS_PER_JOB):
            for _ in range(STEPS_PER_JOB):
                state = aggregate(
                    messenger.send(state, active="fresh"),
                    ["node"],
                    distance="min(IF(own, distance, distance + 1))",
                    via="IF(bool_or(own), max(IF(own, via, NULL)), min(sender))",
                    fresh="NOT bool_or(own)",
                )
            is_finished = F.col("distance") < depth - 1
            state, metrics = materialize_measured(
                state, frontier=F.count_if("fresh"), passed=F.count_if(is_finished)
            )
            visited_parts.append(
                state.filter(F.col("distance") > depth - STEPS_PER_JOB)
            )
            if not metrics["frontier"]:
                return reduce(DataFrame.unionByName, visited_parts).drop("fresh")
            if metrics["passed"] > graph.node_count / 2:
                graph = graph.without(state.filter(is_finished))
                stack.close()
                messenger = stack.enter_context(messaging(graph))
            state = state.filter(~is_finished)


def separation(graph: Graph) -> DataFrame:
    """Return each hero's ``distance`` from the highest-degree hero and the next hop toward them."""
    distances = graph.named(breadth_first_search(graph, graph.centre), "via", "via_id")
    return graph.joined(distances, "left").select("hero_id", "distance", "via_id")


def components(graph: Graph) -> DataFrame:
    """Return each hero's component, identified by its smallest hero ID, and the component size."""
    labels = component_labels(graph)
    stats = aggregate(labels, ["label"], first="min(node)", component_size="count(*)")
    component_lookup = materialize(graph.named(stats, "first", "component_id"))
    members = lookup_join(
        graph.joined(labels), component_lookup, "label", weight="component_size"
    )
    return members.select("hero_id", "component_id", "component_size")


def with_component_sizes(graph: Graph) -> DataFrame:
    """Return the graph's nodes, each with its component's ``label`` and ``size``."""
    labels = component_labels(graph)
    sizes = materialize(aggregate(labels, ["label"], size="count(*)"))
    return graph.joined(lookup_join(labels, sizes, "label", weight="size"))


def component_labels(graph: Graph, spreading_steps: int = 24) -> DataFrame:
    """Return a materialized table mapping each ``node`` to a ``label`` unique to its component.

    Uses minimum-label propagation, with the centre given the smallest initial label. This converges
    quickly on small-world graphs, but a chain would take one step per edge, so it falls back to
    graph contraction after ``spreading_steps``. Once most nodes have propagated the centre's label,
    they are pruned and propagation continues on the rest, using only as many tasks as those need.
    """
    scratch = Scratch()
    subgraph = graph
    converged_parts = []
    state = graph.nodes.selectExpr(
        "node", f"IF(node = {graph.centre}, -1, node) AS label", "true AS changed"
    )
    is_converged = F.expr("label = -1 AND NOT changed")
    has_changes = True
    with ExitStack() as stack:
        messenger = stack.enter_context(messaging(subgraph))
        for _ in range(0, spreading_steps, STEPS_PER_JOB):
            for _ in range(STEPS_PER_JOB):
                state = aggregate(
                    messenger.send(state, active="changed"),
                    ["node"],
                    changed="min(label) < max(IF(own, label, NULL))",
                    label="min(label)",
                )
            state, metrics = scratch.write_measured(
                state, changes=F.count_if("changed"), settled=F.count_if(is_converged)
            )
            scratch.keep_last()
            has_changes = metrics["changes"] > 0
            if not has_changes:
                break
            if metrics["settled"] > subgraph.node_count / 2:
                converged_parts.append(state.filter(is_converged))
                # Start a new Scratch so keep_last() cannot delete the converged part's table.
                scratch, subgraph, state = (
                    Scratch(),
                    subgraph.without(converged_parts[-1]),
                    state.filter(~is_converged),
                )
                stack.close()
                messenger = stack.enter_context(messaging(subgraph))

    labels = reduce(DataFrame.unionByName, converged_parts, state).select(
        "node", "label"
    )
    if not has_changes:
        return labels
    edges = lookup_join(
        lookup_join(graph.links(), labels, "node"),
        labels.toDF("friend", "other"),
        "friend",
    )
    return materialize(_relabel(labels, "label", _contract_components(edges)))


def _contract_components(edges: DataFrame) -> DataFrame:
    """Materialize a mapping from each ``label`` to a ``target`` shared by all connected labels.

    ``edges`` must include both directions. Each iteration maps every label to the one with the
    smallest hash in its closed neighbourhood, using a new seed. That shrinks any graph by a
    constant factor, so even a long chain takes few iterations.
    """
    mappings = []
    for seed in count():
        edges = materialize(
            edges.filter("label != other").select("label", "other").distinct()
        )
        candidates = edges.selectExpr("label", "explode(array(label, other)) AS option")
        mapping, metrics = materialize_measured(
            aggregate(
                candidates,
                ["label"],
                target=f"min_by(option, xxhash64(option, {seed}))",
            ),
            labels=F.count("*"),
        )
        if not metrics["labels"]:
            break
        mappings.append(mapping)
        edges = _relabel(_relabel(edges, "label", mapping), "other", mapping)

    for previous_mapping in reversed(mappings):
        mapping = materialize(
            _relabel(previous_mapping, "target", mapping).select("label", "target")
        )
    return mapping


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, mapping.toDF(column, "moved_to"), column, "left")
    return joined.withColumn(column, F.coalesce("moved_to", column)).drop("moved_to")
