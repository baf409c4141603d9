"""Sharded adjacency-list representation of the friendship graph, used by the graph algorithms."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.analytics.heroes import friend_counts
from trendspark.operators.ranking import with_position
from trendspark.operators.skew import lookup_join
from trendspark.scratch import materialize, materialize_measured

SHARD_SIZE = 32_768


@dataclass(frozen=True)
class Graph:
    """An undirected graph backed by materialized DataFrames.

    ``nodes`` has ``hero_id``, ``friends`` (the degree) and an integer ``node`` with the same sort
    order as the hero ID. ``circles`` holds each node's closed neighbourhood (the node and its
    neighbours) as ``node``, ``friends``, ``shard`` and the array ``members``. A hub's neighbourhood
    is hash-partitioned into a power-of-two number of shards, so no single row or task holds all of
    it. ``centre`` is the smallest node whose degree is ``max_friends``.
    """

    nodes: DataFrame
    circles: DataFrame
    shard_size: int
    node_count: int
    link_count: int
    max_friends: int
    centre: int

    @classmethod
    def from_pairs(cls, pairs: DataFrame, shard_size: int = SHARD_SIZE) -> "Graph":
        """Build a graph from distinct ``hero_a <= hero_b`` pairs; a self-pair only adds a node."""
        pairs = materialize(pairs.select("hero_a", "hero_b"))
        nodes = with_position(friend_counts(pairs), ["hero_id"], "node")

        edges = pairs.filter("hero_a != hero_b")
        for side in ("a", "b"):
            id_col = f"hero_{side}"
            degree_col = f"friends_{side}"
            edges = lookup_join(
                edges, nodes.toDF(id_col, degree_col, side), id_col, weight=degree_col
            )
        members = edges.selectExpr(
            "stack(2, a, friends_a, b, b, friends_b, a) AS (node, friends, member)"
        ).unionByName(nodes.selectExpr("node", "friends", "node AS member"))
        shard = F.pmod(F.hash("member"), _shard_count(F.col("friends"), shard_size))
        shards = members.groupBy("node", "friends", shard.alias("shard"))
        return cls._stored(
            nodes, shards.agg(F.collect_list("member").alias("members")), shard_size
        )

    @classmethod
    def _stored(
        cls, nodes: DataFrame, adjacency: DataFrame, shard_size: int
    ) -> "Graph":
        adjacency, metrics = materialize_measured(
            adjacency,
            node_count=F.expr("count_if(array_contains(members, node))"),
            link_count=F.expr(
                "zeroifnull(sum(size(array_remove(members, node)))) div 2"
            ),
            max_friends=F.expr("zeroifnull(max(friends))"),
            centre=F.expr("zeroifnull(min(struct(-friends, node)).node)"),
        )
        return cls(nodes, adjacency, shard_size, **metrics)

    def without(self, finished_nodes: DataFrame) -> "Graph":
        """Return the graph left to traverse after dropping each ``node`` in ``finished_nodes``.

        The remaining nodes keep their full adjacency lists.
        """
        excluded = finished_nodes.select("node").hint("merge")
        nodes, adjacency = (
            df.join(excluded, "node", "anti") for df in (self.nodes, self.circles)
        )
        return self._stored(nodes, adjacency, self.shard_size)

    def shard_count(self, degree: Column) -> Column:
        """Return the number of adjacency-list shards for a node of the given degree."""
        return _shard_count(degree, self.shard_size)

    def links(self) -> DataFrame:
        """Return edges in both directions as ``node``, ``friends`` (its degree) and ``friend``."""
        edges = self.circles.selectExpr("node", "friends", "explode(members) AS friend")
        return edges.filter("friend != node")

    def joined(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Sort-merge join the nodes to ``df`` on ``node``.

        Both sides grow with the graph but compress so well that Spark would otherwise underestimate
        their size and collect one on the driver to broadcast it.
        """
        return self.nodes.join(df.hint("merge"), "node", how)

    def named(self, df: DataFrame, node_col: str, id_col: str) -> DataFrame:
        """Replace a column of node numbers, which may be nullable or skewed, with hero IDs."""
        id_lookup = self.nodes.select(
            F.col("node").alias(node_col), F.col("hero_id").alias(id_col)
        )
        return lookup_join(df, id_lookup, node_col, "left").drop(node_col)


def _shard_count(degree: Column, shard_size: int) -> Column:
    exponent = F.ceil(F.log2(degree / shard_size))
    return F.when(degree <= shard_size, 1).otherwise(F.pow(2, exponent).cast("int"))
