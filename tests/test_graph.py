"""Compare graph algorithms with brute-force results on a graph whose hubs span several shards."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df, number_lines, plan_metrics, rows
from trendspark.analytics import heroes
from trendspark.graph import (
    betweenness,
    centrality,
    cohesion,
    similarity,
    strangers,
    traversal,
)
from trendspark.graph.network import Graph
from trendspark.graph.pair_score import PairScore
from trendspark.scratch import Scratch


def adjacency_lines():
    rng = random.Random(5)
    communities = [
        [str(10 * community + member) for member in range(8)] for community in range(7)
    ]
    members = [hero for community in communities for hero in community]
    lines = [
        f"{a} {b} "
        for community in communities
        for a, b in combinations(community, 2)
        if rng.random() < 0.8
    ]
    lines += [
        " ".join([hub, *rng.sample(members, 24)]) for hub in ("hub", "Hub", "hüb")
    ]
    lines += [f"fan{n} hub Hub" for n in range(9)]
    lines += [f"{a} {b}" for a, b in pairwise(["0", *(f"chain{n}" for n in range(9))])]
    lines += [f"ring{n} ring{(n + 1) % 6}" for n in range(6)]
    return [
        *lines,
        "fan0 fan1",
        "hub Hub",
        "loner",
        " self  self",
        "x y y",
        "x y y",
        "",
        None,
    ]


@pytest.fixture(scope="module")
def friends():
    adjacency = defaultdict(set)
    for ids in (line.split() for line in adjacency_lines() if line):
        for other in ids:
            adjacency[ids[0]].add(other)
            adjacency[other].add(ids[0])
    return {hero: adjacency[hero] - {hero} for hero in sorted(adjacency)}


def build_graph(spark, lines, **options):
    pairs_df = heroes.listed_pairs(create_df(spark, "hero_graph", number_lines(lines)))
    return Graph.from_pairs(pairs_df, **options)


def random_fan_adjacency(num_fans, hubs):
    """Return adjacency sets that connect each fan to six random hubs and no other nodes."""
    rng = random.Random(6)
    return {
        f"fan{n}": {f"hub{hub}" for hub in rng.sample(range(hubs), 6)}
        for n in range(num_fans)
    }


def build_fan_graph(spark, hubs_by_fan):
    return build_graph(
        spark, [" ".join([fan, *hubs]) for fan, hubs in hubs_by_fan.items()]
    )


def random_adjacency_lines(num_nodes, num_neighbours):
    """Return one adjacency line per node, each listing ``num_neighbours`` random nodes."""
    rng = random.Random(7)
    ids = [f"hero{n}" for n in range(num_nodes)]
    return [" ".join([hero, *rng.sample(ids, num_neighbours)]) for hero in ids]


@pytest.fixture(scope="module")
def graph(spark):
    return build_graph(spark, adjacency_lines(), shard_size=6)


@pytest.fixture(scope="module")
def dense_group_and_chain(spark):
    dense_lines = [
        " ".join(map(str, [a, *(b for b in range(a) if b != a ^ 1)]))
        for a in range(400)
    ]
    return build_graph(
        spark, dense_lines + [f"chain{n} chain{n + 1}" for n in range(7)]
    )


@pytest.fixture(scope="module")
def searches(friends):
    """Run BFS from each node, mapping reachable nodes to (distance, number of shortest paths)."""
    bfs_results = {}
    for source in friends:
        visited, frontier = {}, {source: 1}
        for distance in range(len(friends)):
            visited |= {
                hero: (distance, path_count) for hero, path_count in frontier.items()
            }
            next_frontier = Counter()
            for hero, path_count in frontier.items():
                next_frontier.update(
                    dict.fromkeys(friends[hero] - visited.keys(), path_count)
                )
            frontier = next_frontier
        bfs_results[source] = visited
    return bfs_results


def test_hub_adjacency_lists_are_sharded(graph, friends):
    assert graph.node_count == len(friends)
    assert graph.link_count == sum(map(len, friends.values())) // 2
    assert (
        max(len(members) for (members,) in rows(graph.circles.select("members"))) < 12
    )
    assert graph.max_friends > 30


def test_separation(graph, friends, searches):
    reachable = searches[max(friends, key=lambda hero: len(friends[hero]))]
    expected = [(hero, None, None) for hero in friends if hero not in reachable]
    for hero, (distance, _) in reachable.items():
        predecessors = [
            neighbour
            for neighbour in friends[hero]
            if reachable[neighbour][0] < distance
        ]
        expected.append((hero, distance, min(predecessors, default=None)))
    assert_rows(traversal.separation(graph), expected)


def test_contraction_merges_components_after_partial_label_propagation(graph, searches):
    labels_df = traversal.component_labels(graph, spreading_steps=1)
    components = defaultdict(set)
    for hero, label in rows(
        graph.nodes.join(labels_df, "node").select("hero_id", "label")
    ):
        components[label].add(hero)
    assert set(map(frozenset, components.values())) == set(
        map(frozenset, searches.values())
    )


def test_triangles(graph, friends, no_broadcasts):
    expected = [
        (hero, sum(b in friends[a] for a, b in combinations(neighbours, 2)))
        for hero, neighbours in friends.items()
    ]
    assert_rows(
        cohesion.count_triangles(graph).select("hero_id", "triangles"), expected
    )


def test_core_numbers(graph, friends):
    remaining, core, expected = set(friends), 0, []
    while remaining:
        hero = min(remaining, key=lambda candidate: len(friends[candidate] & remaining))
        core = max(core, len(friends[hero] & remaining))
        expected.append((hero, len(friends[hero]), core))
        remaining.remove(hero)
    assert_rows(cohesion.core_numbers(graph), expected)


def test_pagerank_is_within_tolerance(graph, friends):
    adjacency = np.array(
        [[a in friends[b] or not friends[b] for b in friends] for a in friends]
    )
    coefficients = np.eye(len(friends)) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact = np.linalg.solve(coefficients, np.full(len(friends), 0.15 / len(friends)))
    scores = dict(rows(centrality.pagerank(graph)))
    assert scores == pytest.approx(dict(zip(friends, exact)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_closeness_with_fewer_pivots_than_nodes(graph, searches):
    estimates = rows(centrality.closeness(graph, pivots=48))
    assert sorted(hero for hero, _, _ in estimates) == list(searches)
    for hero, closeness, two_hop_count in estimates:
        distances = [distance for distance, _ in searches[hero].values() if distance]
        assert closeness == pytest.approx(
            sum(1 / distance for distance in distances), rel=0.1
        )
        assert two_hop_count == sum(distance <= 2 for distance in distances)


def test_betweenness(graph, searches):
    exact = dict.fromkeys(searches, 0.0)
    num_other_pairs = (len(searches) - 1) * (len(searches) - 2) / 2
    for a, b in combinations(searches, 2):
        for hero in searches[a].keys() & searches[b].keys() - {a, b}:
            (distance_a, paths_a), (distance_b, paths_b) = (
                searches[a][hero],
                searches[b][hero],
            )
            if distance_a + distance_b == searches[a][b][0]:
                exact[hero] += paths_a * paths_b / searches[a][b][1] / num_other_pairs

    estimates = dict(rows(betweenness.path_shares(graph)))
    assert estimates == pytest.approx(exact, abs=0.03)
    assert sum(estimates.values()) == pytest.approx(sum(exact.values()), rel=0.06)
    assert all(estimates[hero] == 0 for hero in exact if exact[hero] == 0)


@pytest.mark.parametrize("seed", range(3))
def test_betweenness_sum_is_accurate_on_dense_graph(dense_group_and_chain, seed):
    unnormalized_total = 200 + sum(b - a - 1 for a, b in combinations(range(8), 2))
    estimates = dict(rows(betweenness.path_shares(dense_group_and_chain, seed=seed)))
    assert sum(estimates.values()) == pytest.approx(
        unnormalized_total / math.comb(407, 2), rel=0.03
    )


@pytest.mark.parametrize("hub_friends", [None, 7], ids=["few hubs", "many hubs"])
def test_suggestions_count_hubs_as_mutual_friends(graph, friends, hub_friends):
    expected = []
    for hero, neighbours in friends.items():
        candidates = friends.keys() - neighbours - {hero}
        ranked = sorted(
            (-len(neighbours & friends[other]), other) for other in candidates
        )[:5]
        expected += [
            (hero, rank, other, -n)
            for rank, (n, other) in number_lines(ranked)
            if n <= -2
        ]
    assert_rows(strangers.friend_suggestions(graph, hub_friends=hub_friends), expected)


@pytest.mark.parametrize("hub_friends", [7, 99], ids=["many hubs", "no hubs"])
def test_non_adjacent_pair_features_match_brute_force_on_irregular_input(
    graph, friends, hub_friends, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("trendspark.operators.pairs.TILE_SIDE", 4)
    monkeypatch.setattr(strangers, "PAIRS_WORTH_A_TASK", 1)
    node_ids = dict(rows(graph.nodes.select("hero_id", "node")))
    expected = []
    for a, b in combinations(friends, 2):
        degrees = [len(friends[mutual]) for mutual in friends[a] & friends[b]]
        resource_allocation = sum(
            1 / degree for degree in degrees if degree <= hub_friends
        )
        if b not in friends[a] and len(degrees) >= 2 and resource_allocation:
            features = (
                len(degrees),
                resource_allocation,
                len(friends[a]),
                len(friends[b]),
            )
            expected.append((node_ids[a], node_ids[b], *features))
    pairs_df = strangers.NonAdjacentPairs(graph, 2, hub_friends).acquainted()
    columns = ["node", "other", "mutual_friends", "intimacy", "friends", "theirs"]
    assert_rows(pairs_df.select(columns), expected)


@pytest.mark.parametrize("lines", [[], [None, "", " ", "a", "a a", "a b b", "a b b"]])
def test_no_suggestions_without_mutual_friends(spark, lines, no_broadcasts):
    assert_rows(strangers.friend_suggestions(build_graph(spark, lines)), [])


def test_non_adjacent_pairs_are_shuffled_once_regardless_of_mutual_friend_count(
    spark, no_broadcasts
):
    graph = build_graph(spark, random_adjacency_lines(300, 20))
    pairs_df = strangers.NonAdjacentPairs(graph, 2).acquainted()
    assert (
        sum(plan_metrics(pairs_df, "shuffleRecordsWritten"))
        <= pairs_df.count() + 6 * graph.link_count
    )


def test_hub_pairs_do_not_skew_partitions(spark, monkeypatch):
    monkeypatch.setattr(strangers, "PAIRS_WORTH_A_TASK", 1)
    hub_neighbours = " ".join(f"hero{n}" for n in range(700))
    graph = build_graph(
        spark,
        [
            *random_adjacency_lines(2000, 1),
            f"a {hub_neighbours}",
            f"b {hub_neighbours}",
        ],
    )
    pairs_df = (
        strangers.NonAdjacentPairs(graph, 1)
        .acquainted()
        .withColumn("task", F.spark_partition_id())
    )
    hub_pair_counts_df = pairs_df.filter("friends > 100").groupBy("task").count()
    sizes = [size for _, size in rows(hub_pair_counts_df)]
    assert sum(sizes) > 1000 and max(sizes) < sum(sizes) / 8


def test_zero_weight_features_require_no_columns(spark):
    pair_df = create_df(spark, "mutual_friends bigint", [(3,)])
    scores_df = pair_df.selectExpr(
        f"{PairScore().sql()} AS one", f"{PairScore(0.0).sql()} AS none"
    )
    assert_rows(scores_df, [(round(math.log(3), 9), 0.0)])


def test_similar_neighbourhoods_match_brute_force_jaccard(
    graph, friends, no_broadcasts
):
    expected = []
    for a, b in combinations([hero for hero in friends if len(friends[hero]) >= 2], 2):
        intersection_size = len(friends[a] & friends[b])
        union_size = len(friends[a] | friends[b])
        if intersection_size / union_size >= 0.25:
            expected.append((a, b, intersection_size, intersection_size / union_size))
    assert ("Hub", "hub") in [pair[:2] for pair in expected]
    assert_rows(
        similarity.find_similar_neighbourhoods(graph, min_percent=25, min_friends=2),
        expected,
    )


def test_top_k_non_adjacent_pairs_are_ranked_by_score_across_tiles(
    graph, friends, monkeypatch
):
    monkeypatch.setattr(strangers, "TILE_SOURCES", 20)
    monkeypatch.setattr(strangers, "TILE_TARGETS", 25)
    weights = PairScore(0.7, 0.2, -0.9, 0.4)
    expected = []
    for hero, neighbours in friends.items():
        scores = {}
        for other in friends.keys() - neighbours - {hero}:
            if degrees := [
                len(friends[mutual]) for mutual in neighbours & friends[other]
            ]:
                resource_allocation = 0.001 + sum(
                    1 / degree for degree in degrees if degree <= 7
                )
                features = [
                    len(degrees),
                    resource_allocation,
                    *sorted([len(neighbours), len(friends[other])]),
                ]
                scores[other] = round(np.log(features) @ weights, 9)
        ranked = sorted(scores, key=lambda other: (-scores[other], other))[:3]
        expected += [(hero, rank, other) for rank, other in number_lines(ranked)]
    top_pairs_df = strangers.NonAdjacentPairs(graph, min_mutual=1, hub_friends=7).best(
        3, weights
    )
    assert_rows(top_pairs_df.select("hero_id", "place", "suggested_id"), expected)


def test_materialized_pairs_scale_linearly_with_fan_count(spark, monkeypatch):
    original_write = Scratch.write
    max_row_counts = Counter()

    def write_and_record_count(scratch, df):
        stored_df = original_write(scratch, df)
        max_row_counts[num_fans] = max(max_row_counts[num_fans], stored_df.count())
        return stored_df

    monkeypatch.setattr(Scratch, "write", write_and_record_count)
    for num_fans in (1000, 2000):
        suggestions_df = strangers.friend_suggestions(
            build_fan_graph(spark, random_fan_adjacency(num_fans, hubs=20))
        )
        assert suggestions_df.count() == 5 * (num_fans + 20)
    assert max_row_counts[2000] <= 2.2 * max_row_counts[1000] <= 40_000


def test_longer_signatures_limit_candidate_pairs_with_many_hubs(spark):
    hubs_by_fan = random_fan_adjacency(2000, hubs=60)
    graph = build_fan_graph(spark, hubs_by_fan)
    pairs = combinations(sorted(hubs_by_fan), 2)
    similar_pairs = [
        (a, b) for a, b in pairs if len(hubs_by_fan[a] & hubs_by_fan[b]) > 4
    ]
    assert_rows(
        similarity.find_similar_neighbourhoods(graph).select("hero_a", "hero_b"),
        similar_pairs,
    )
    assert similar_pairs and similarity.candidate_pairs(graph, 60, 5).count() < 25_000
