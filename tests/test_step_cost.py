"""Tests that graph iterations avoid extra stages and broadcasts that grow with the graph."""

import uuid
from dataclasses import replace
from itertools import pairwise

import pytest

from tests.support import assert_rows, completed_task_counts, create_df, rows
from trendspark.graph import betweenness, centrality, cohesion, traversal
from trendspark.graph.messaging import MessagePasser, messaging
from trendspark.graph.network import Graph
from trendspark.scratch import Scratch

PAIR_SCHEMA = "hero_a string, hero_b string"
KITE_EDGES = ["ab", "ac", "ad", "ae", "bc"]
KITE_CORES = [("a", 4, 2), ("b", 2, 2), ("c", 2, 2), ("d", 1, 1), ("e", 1, 1)]
FANS = [f"fan{n}" for n in range(20)]
TAIL_NODES = "abcdefghi"


@pytest.fixture(scope="module")
def comet(spark):
    """Return a graph with hub ``a``, its leaf nodes and a long tail, plus a disconnected pair."""
    edges = [*(("a", leaf) for leaf in FANS), *pairwise(TAIL_NODES), ("y", "z")]
    return Graph.from_pairs(create_df(spark, PAIR_SCHEMA, edges), shard_size=8)


@pytest.fixture
def nodes_in_play(monkeypatch):
    """Record the node count of each successive graph layout used for message passing."""
    node_counts = []
    passers = []
    original_send = MessagePasser.send

    def send_spy(passer, state, **kwargs):
        if not passers or passers[-1] is not passer:
            passers.append(passer)
            node_counts.append(passer.circles.select("node").distinct().count())
        return original_send(passer, state, **kwargs)

    monkeypatch.setattr(MessagePasser, "send", send_spy)
    return node_counts


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_core_number_stages(spark, shard_size):
    graph = Graph.from_pairs(create_df(spark, PAIR_SCHEMA, KITE_EDGES), shard_size)
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert_rows(cohesion.core_numbers(graph), KITE_CORES)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(completed_task_counts(spark, job_group))


def test_hub_that_fits_one_task_adds_no_stages(spark):
    assert (
        0 < count_core_number_stages(spark, 2) == count_core_number_stages(spark, 100)
    )


def test_hub_too_large_for_one_task_is_sharded(spark):
    graph = replace(
        Graph.from_pairs(create_df(spark, PAIR_SCHEMA, KITE_EDGES), 2), max_friends=100
    )
    with messaging(graph) as passer:
        assert rows(passer.hubs) == [(graph.centre, 2)]
    assert_rows(cohesion.core_numbers(graph), KITE_CORES)


def test_closeness_prunes_converged_nodes_when_labeling_tail(comet, nodes_in_play):
    result = centrality.closeness(comet)
    assert nodes_in_play == [31, 5, 31]
    assert "Broadcast" not in get_executed_plan(result)
    hub_closeness = len(FANS) + sum(
        1 / distance for distance in range(1, len(TAIL_NODES))
    )
    assert_rows(
        result.filter("hero_id IN ('a', 'y')"),
        [("a", hub_closeness, 22), ("y", 1.0, 1)],
    )


def test_path_searches_do_not_broadcast_nodes(spark, monkeypatch):
    plans, original_write = [], Scratch.write

    def write_spy(scratch, df):
        if "route" in df.columns and "paths" in df.columns:
            plans.append(get_executed_plan(df))
        return original_write(scratch, df)

    monkeypatch.setattr(Scratch, "write", write_spy)
    result = betweenness.path_shares(
        Graph.from_pairs(create_df(spark, PAIR_SCHEMA, ["ab", "bc"]))
    )
    step_plans = [plan for plan in plans if "InMemoryTableScan" in plan]
    assert step_plans and not any(
        "BroadcastHashJoin [node" in plan for plan in step_plans
    )
    assert_rows(result, [("a", 0.0), ("b", 1.0), ("c", 0.0)])


def test_components_prune_converged_nodes_and_do_not_broadcast_labels(
    comet, nodes_in_play
):
    result = traversal.components(comet)
    assert nodes_in_play == [31, 5]
    assert "BroadcastHashJoin [node" not in get_executed_plan(result)
    main_component = [(hero, "a", 29) for hero in [*FANS, *TAIL_NODES]]
    assert_rows(result, [*main_component, ("y", "y", 2), ("z", "y", 2)])


def test_unconverged_tail_is_contracted_onto_converged_nodes(comet):
    labels_df = traversal.component_labels(comet, spreading_steps=1)
    assert_rows(labels_df.groupBy("label").count().select("count"), [(29,), (2,)])


def test_pagerank_does_not_broadcast_scores_or_heroes(spark):
    result = centrality.pagerank(
        Graph.from_pairs(create_df(spark, PAIR_SCHEMA, ["ab", "bc"]), shard_size=1)
    )
    assert "Broadcast" not in get_executed_plan(result)
    assert dict(rows(result)) == pytest.approx(
        {"a": 19 / 74, "b": 36 / 74, "c": 19 / 74}, rel=1e-3
    )


def test_separation_prunes_visited_nodes_when_traversing_tail(comet, nodes_in_play):
    result = traversal.separation(comet)
    assert nodes_in_play == [31, 6]
    assert "BroadcastHashJoin [node" not in get_executed_plan(result)
    tail = [
        (hero, distance, parent)
        for distance, (parent, hero) in enumerate(pairwise(TAIL_NODES), 1)
    ]
    unreachable = [("y", None, None), ("z", None, None)]
    assert_rows(
        result,
        [("a", 0, None), *((leaf, 1, "a") for leaf in FANS), *tail, *unreachable],
    )
