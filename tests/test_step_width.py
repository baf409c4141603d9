"""Tests that graph algorithms run one task wave per superstep until tasks reach capacity."""

from dataclasses import replace

import pytest

from tests.support import assert_rows, create_df, rows
from trendspark.graph import betweenness, centrality, cohesion, traversal
from trendspark.graph.messaging import MessagePasser, messaging
from trendspark.graph.network import Graph
from trendspark.session import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    temporary_settings,
)


@pytest.fixture(scope="module")
def chain(spark):
    return Graph.from_pairs(
        create_df(spark, "hero_a string, hero_b string", ["ab", "bc"])
    )


@pytest.fixture
def one_wave(spark, chain, monkeypatch):
    """Return a runner that inflates the chain's edge count and checks for one partition per core."""
    cores = spark.sparkContext.defaultParallelism
    partition_counts = set()
    original_send = MessagePasser.send

    def send_spy(*args, **kwargs):
        partition_counts.add(get_shuffle_partitions(spark))
        return original_send(*args, **kwargs)

    def run(algorithm):
        with temporary_settings(spark, {SHUFFLE_PARTITIONS: str(3 * cores)}):
            result = rows(algorithm(replace(chain, link_count=100_000 * cores)))
        assert partition_counts == {cores}
        return result

    monkeypatch.setattr(MessagePasser, "send", send_spy)
    return run


def test_shuffle_partitions_increase_when_tasks_reach_capacity(spark, chain):
    cores = spark.sparkContext.defaultParallelism
    large_graph = replace(chain, link_count=2_000_000 * cores)
    with temporary_settings(spark, {SHUFFLE_PARTITIONS: str(50 * cores)}), messaging(
        large_graph
    ):
        assert get_shuffle_partitions(spark) == 3 * cores


def test_core_numbers_use_one_task_wave_per_superstep(one_wave):
    assert_rows(
        one_wave(cohesion.core_numbers), [("a", 1, 1), ("b", 2, 1), ("c", 1, 1)]
    )


def test_closeness_uses_one_task_wave_per_superstep(one_wave):
    assert_rows(
        one_wave(centrality.closeness), [("a", 1.5, 2), ("b", 2.0, 2), ("c", 1.5, 2)]
    )


def test_betweenness_uses_one_task_wave_per_superstep(one_wave):
    assert_rows(one_wave(betweenness.path_shares), [("a", 0.0), ("b", 1.0), ("c", 0.0)])


def test_components_use_one_task_wave_per_superstep(one_wave):
    assert_rows(one_wave(traversal.components), [(hero, "a", 3) for hero in "abc"])


def test_pagerank_uses_one_task_wave_per_superstep(one_wave):
    expected = {"a": 19 / 74, "b": 36 / 74, "c": 19 / 74}
    assert dict(one_wave(centrality.pagerank)) == pytest.approx(expected, rel=1e-3)


def test_separation_uses_one_task_wave_per_superstep(one_wave):
    assert_rows(
        one_wave(traversal.separation), [("a", 1, "b"), ("b", 0, None), ("c", 1, "b")]
    )
