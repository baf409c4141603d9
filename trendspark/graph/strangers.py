"""Find non-adjacent heroes with mutual friends, without self-joining a hub's neighbours."""

import math
from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from trendspark.graph import pair_score
from trendspark.graph.network import Graph
from trendspark.graph.pair_score import PairScore, top_scoring_targets
from trendspark.operators.grouping import aggregate, group_by_tile
from trendspark.operators.pairs import both_ways, tiled_pairs
from trendspark.operators.ranking import top_k_per_group
from trendspark.operators.sequence import with_row_index
from trendspark.operators.skew import lookup_join
from trendspark.scratch import materialize, materialize_measured
from trendspark.session import get_shuffle_partitions, temporary_settings

TILE_SOURCES = 1 << 10
TILE_TARGETS = 1 << 16
PAIRS_WORTH_A_TASK = 1 << 18

# Pairs are small in a shuffle but large in a sort, so only coalesce nearly empty partitions.
_SMALL_TASKS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}

# Pickle the scoring module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(pair_score)


def friend_suggestions(
    graph: Graph, k: int = 5, hub_friends: int | None = None
) -> DataFrame:
    """Return each hero's exact top ``k`` non-neighbours by mutual friend count (minimum two)."""
    return NonAdjacentPairs(graph, 2, hub_friends).best(k, PairScore()).drop("score")


class NonAdjacentPairs:
    """Non-adjacent node pairs with at least ``min_mutual`` ``mutual_friends``.

    Hubs are nodes with a degree above ``hub_friends``. It defaults to sqrt(2m) for m edges, which
    gives at most sqrt(2m) hubs. Each pair of ``node`` and ``other`` also has their degrees,
    ``friends`` and ``theirs``, and ``intimacy``, a resource allocation index: the sum of 1 / degree
    over their non-hub mutual friends.
    """

    def __init__(
        self, graph: Graph, min_mutual: int, hub_friends: int | None = None
    ) -> None:
        self._graph = graph
        self._links = graph.links()
        self._min_mutual = min_mutual
        self._hub_friends = hub_friends or math.isqrt(2 * graph.link_count)

    def acquainted(self) -> DataFrame:
        """Return all pairs ``node < other`` with at least one non-hub mutual friend."""
        # Hot nodes own almost no pairs, so no key needs salting and the pairs are not reshuffled.
        owners = self._followers.withColumn("load", F.lit(1))
        pairs = lookup_join(
            self._through_ordinary(), owners, "node", weight="load"
        ).drop("load")
        max_mutual = F.col("mutual_friends") + F.zeroifnull(F.array_size("hubs"))
        others = self._followers.toDF("other", "theirs", "their_hubs")
        pairs = lookup_join(
            pairs.filter(max_mutual >= self._min_mutual),
            others,
            "other",
            weight="theirs",
        )
        shared_hubs = F.zeroifnull(
            F.array_size(F.array_intersect("hubs", "their_hubs"))
        )
        pairs = pairs.withColumn(
            "mutual_friends", F.col("mutual_friends") + shared_hubs
        )
        return pairs.filter(F.col("mutual_friends") >= self._min_mutual).selectExpr(
            "least(node, other) AS node",
            "greatest(node, other) AS other",
            "mutual_friends",
            "intimacy",
            "IF(node < other, friends, theirs) AS friends",
            "IF(node < other, theirs, friends) AS theirs",
        )

    def contenders(self, k: int, score: PairScore) -> DataFrame:
        """Return the candidate pairs ``node < other`` for ``best``, with all their features."""
        hub_pairs = self._through_hubs(k, score).withColumns(
            {"node": F.least("node", "other"), "other": F.greatest("node", "other")}
        )
        return aggregate(
            self.acquainted().unionByName(hub_pairs),
            ["node", "other"],
            mutual_friends="max(mutual_friends)",
            intimacy="max(intimacy)",
            friends="max(least(friends, theirs))",
            theirs="max(greatest(friends, theirs))",
        )

    def best(self, k: int, score: PairScore) -> DataFrame:
        """Return each hero's exact top ``k`` non-neighbours by ``score``, then by smallest ID."""
        scored_columns = ["node", "other", "mutual_friends", f"{score.sql()} AS score"]
        order = [F.desc("score"), "other"]
        candidates = both_ways(
            self.acquainted().selectExpr(*scored_columns), "node", "other"
        )
        top_pairs = top_k_per_group(candidates, ["node"], order, k)
        if self._graph.max_friends > self._hub_friends:
            # Deduplicate pairs found via both hubs and non-hubs, keeping the full mutual count.
            merged = aggregate(
                top_pairs.drop("place").unionByName(
                    self._through_hubs(k, score).selectExpr(*scored_columns)
                ),
                ["node", "other"],
                score="max(score)",
                mutual_friends="max(mutual_friends)",
            )
            top_pairs = top_k_per_group(merged, ["node"], order, k)
        with temporary_settings(top_pairs.sparkSession, _SMALL_TASKS):
            top_pairs = materialize(top_pairs)
        suggestions = self._graph.named(top_pairs, "other", "suggested_id")
        return self._graph.nodes.join(suggestions, "node").select(
            "hero_id", "place", "suggested_id", "mutual_friends", "score"
        )

    @cached_property
    def _followers(self) -> DataFrame:
        """Each ``node`` with its degree (``friends``) and its sorted adjacent ``hubs``, if any."""
        hub_edges = self._links.filter(F.col("friends") > self._hub_friends)
        hub_edges = hub_edges.selectExpr("friend AS node", "node AS hub")
        hubs = aggregate(hub_edges, ["node"], hubs="sort_array(collect_list(hub))")
        return materialize(
            self._graph.nodes.select("node", "friends").join(hubs, "node", "left")
        )

    @cached_property
    def _width(self) -> int:
        """The number of partitions for counting pairs; at least two, as a join would reshuffle one.

        A task holds each pair three times (partial aggregate, final aggregate and sort), so a large
        graph gets three times the usual number of shuffle partitions.
        """
        non_hubs = self._graph.nodes.filter(F.col("friends") <= self._hub_friends)
        pair_count = non_hubs.selectExpr(
            "zeroifnull(sum(friends * (friends - 1) div 2))"
        ).first()[0]
        num_partitions = max(
            2, math.ceil((pair_count + self._graph.link_count) / PAIRS_WORTH_A_TASK)
        )
        return min(num_partitions, 3 * get_shuffle_partitions(non_hubs.sparkSession))

    @cached_property
    def _busiest(self) -> list[int]:
        """Hot nodes: those with over half an average task's edges, so fewer than two per task."""
        hot_nodes = self._graph.nodes.filter(
            F.col("friends") > self._graph.link_count // self._width
        )
        return [row["node"] for row in hot_nodes.select("node").collect()]

    def _leads(self, node: Column, other: Column) -> Column:
        """Check if ``node``'s partition owns the pair. The owner is its smallest non-hot node."""
        return ((node < other) | other.isin(self._busiest)) & ~node.isin(self._busiest)

    def _through_ordinary(self) -> DataFrame:
        """Return non-adjacent pairs with their ``intimacy`` and non-hub ``mutual_friends`` count.

        Each pair appears once, partitioned by the ``node`` that owns it. Edges are co-partitioned
        to filter out adjacent pairs. Two hot nodes can share too many friends for one task, so
        their pairs are pre-aggregated.
        """
        non_hub_edges = self._links.filter(
            F.col("friends").between(2, self._hub_friends)
        )
        group_keys = ["node", "friends"]
        group_size = F.col("friends")
        owned_pairs = tiled_pairs(
            non_hub_edges, group_keys, "friend", group_size, self._leads, self._width
        )
        owned_pairs = owned_pairs.selectExpr(
            "a", "b", "1L AS mutual_friends", "1 / friends AS intimacy"
        )
        edges_to_hot_nodes = non_hub_edges.filter(F.col("friend").isin(self._busiest))
        hot_pairs = aggregate(
            tiled_pairs(edges_to_hot_nodes, group_keys, "friend", group_size),
            ["a", "b"],
            mutual_friends="count(*)",
            intimacy="sum(1 / friends)",
        )
        edges = self._links.filter(~self._leads(F.col("friend"), F.col("node")))
        # Nodes are never null, but lookup_join would salt, and therefore shuffle, a nullable key.
        edges = edges.selectExpr(
            "nvl(node, 0) AS a", "nvl(friend, 0) AS b", "true AS linked"
        )
        hot_pairs_and_edges = hot_pairs.unionByName(edges, allowMissingColumns=True)
        pairs = aggregate(
            owned_pairs.unionByName(
                hot_pairs_and_edges.repartition(self._width, "a"),
                allowMissingColumns=True,
            ),
            ["a", "b"],
            mutual_friends="sum(mutual_friends)",
            intimacy="sum(intimacy)",
            linked="max(linked)",
        )
        return pairs.filter("linked IS NULL").selectExpr(
            "a AS node", "b AS other", "mutual_friends", "intimacy"
        )

    def _through_hubs(self, k: int, score: PairScore) -> DataFrame:
        """Return a superset of each node's top ``k`` non-neighbours, counting only shared hubs.

        Non-hub mutual friends can only raise a score, so no other pair that shares only hubs can be
        in the top ``k``. Nodes with the same hubs and degree form a group (``crowd``). They score
        identically, so they share one candidate list, long enough to allow for filtering out a
        member and all of its friends.
        """
        hub_neighbours = self._followers.filter(F.size("hubs") >= self._min_mutual)
        hub_neighbours = hub_neighbours.withColumn(
            "kind", F.md5(F.to_json(F.struct("hubs", "friends")))
        )
        groups = aggregate(
            hub_neighbours,
            ["kind", "hubs", "friends"],
            crowd="min(node)",
            size="count(*)",
        )
        groups, metrics = materialize_measured(
            groups.withColumn("wanted", F.col("friends") + 1 + k), crowds=F.count("*")
        )
        joined = lookup_join(
            hub_neighbours,
            groups.select("kind", "crowd", "size"),
            "kind",
            weight="size",
        )
        members = materialize(
            with_row_index(joined.select("crowd", "node"), ["crowd"], ["node"], "rank")
        )

        group_pairs = _top_target_groups(
            groups, metrics["crowds"], score, self._min_mutual
        )
        candidate_keys = (
            _top_k_per_group(group_pairs, "target")
            .withColumn(
                "rank", F.expr("explode(sequence(0, least(size - 1, wanted - place)))")
            )
            .withColumn("seat", F.concat_ws("/", "target", "rank"))
        )
        member_lookup = members.select(F.concat_ws("/", "crowd", "rank"), "node").toDF(
            "seat", "other"
        )
        candidates = _top_k_per_group(
            lookup_join(materialize(candidate_keys), member_lookup, "seat"), "other"
        )
        candidates = materialize(
            candidates.select("crowd", "other", "friends", "theirs", "mutual_friends")
        )
        pairs = lookup_join(members.drop("rank"), candidates, "crowd").drop("crowd")
        return self._unlinked(pairs.filter("node != other")).withColumn(
            "intimacy", F.lit(0.0)
        )

    def _unlinked(self, pairs: DataFrame) -> DataFrame:
        edges = self._links.selectExpr("node", "friend AS other")
        return pairs.join(edges.hint("merge"), ["node", "other"], "left_anti")


def _top_target_groups(
    crowds: DataFrame, count: int, score: PairScore, min_mutual: int
) -> DataFrame:
    """Return each group's top ``target`` groups from every tile, with their ``score``.

    Groups are ranked within each tile, so lower-scoring pairs are never emitted as rows.
    """
    num_blocks, num_shards = (
        max(1, math.ceil(count / size)) for size in (TILE_SOURCES, TILE_TARGETS)
    )
    num_partitions = min(
        4 * num_blocks * num_shards, 8 * get_shuffle_partitions(crowds.sparkSession)
    )

    def assign_tiles(block_expr: str, shard_expr: str) -> GroupedData:
        tiled = crowds.drop("kind").selectExpr(
            "*", f"{block_expr} AS block", f"{shard_expr} AS shard"
        )
        return group_by_tile(tiled, ["block", "shard"], num_partitions)

    sources = assign_tiles(
        f"pmod(hash(crowd), {num_blocks})", f"explode(sequence(0, {num_shards - 1}))"
    )
    targets = assign_tiles(
        f"explode(sequence(0, {num_blocks - 1}))", f"pmod(hash(crowd), {num_shards})"
    )
    group_pairs = sources.cogroup(targets).applyInArrow(
        lambda left, right: top_scoring_targets(left, right, score, min_mutual),
        ", ".join(f"{name} bigint" for name in pair_score.TARGET_COLUMNS),
    )
    return group_pairs.withColumn("intimacy", F.lit(0.0)).withColumn(
        "score", F.expr(score.sql())
    )


def _top_k_per_group(rows: DataFrame, tie_breaker: str) -> DataFrame:
    """Return each group's top ``wanted`` rows by ``score``, with their rank as ``place``."""
    window = Window.partitionBy("crowd").orderBy(F.desc("score"), tie_breaker)
    return rows.withColumn("place", F.row_number().over(window)).filter(
        "place <= wanted"
    )
