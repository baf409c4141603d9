"""Message passing for iterative graph algorithms: a join sends each node's state to its neighbors."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.graph.network import Graph
from trendspark.session import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    temporary_settings,
)

# Number of steps chained into one Spark job before the state is materialized.
STEPS_PER_JOB = 6

_MIN_EDGES_PER_TASK = 20_000
_MAX_EDGES_PER_TASK = 750_000


@dataclass(frozen=True)
class MessagePasser:
    """Sends messages over cached adjacency lists (``circles``).

    ``hubs`` is set only when the shards of high-degree nodes are distributed across tasks.
    """

    circles: DataFrame
    has_shards: bool
    hubs: DataFrame | None

    def send(self, state: DataFrame, active: str = "true") -> DataFrame:
        """Send each row of ``state`` to its ``node`` and, if ``active``, to the node's neighbors.

        Each message has the receiver (``node``), the ``sender``, the sender's degree (``friends``),
        a self-message flag (``own``), and the remaining columns of ``state``. Callers aggregate by
        receiver, so Spark's map-side partial aggregation prevents skew from hubs.
        """
        payload_cols = [name for name in state.columns if name != "node"]
        join_keys = ["node"]
        contains_self = "array_contains(members, node)" if self.has_shards else "true"
        if self.hubs is not None:
            shard_ids = F.expr("explode(sequence(0, coalesce(shards, 1) - 1))")
            state = state.join(self.hubs, "node", "left").withColumn("shard", shard_ids)
            join_keys.append("shard")
        receivers = (
            f"CASE WHEN {active} THEN members WHEN {contains_self} THEN array(node) END"
        )
        messages = state.join(self.circles, join_keys).selectExpr(
            f"explode({receivers}) AS receiver",
            "node AS sender",
            "friends",
            *payload_cols,
        )
        return messages.selectExpr(
            "receiver AS node",
            "sender",
            "friends",
            "receiver = sender AS own",
            *payload_cols,
        )


@contextmanager
def messaging(graph: Graph, rows_per_node: int = 1) -> Iterator[MessagePasser]:
    """Prepare the graph for message passing. Results must be materialized before the context exits.

    Adjacency lists are partitioned, sorted and cached once, so each step shuffles only its
    messages; a lost partition is recomputed from the stored table. Adaptive query execution would
    change the partitioning between steps, so it is disabled inside the context.

    Distributing a hub's shards across tasks adds a second shuffle to every step, so it is done only
    if the hub, with up to ``rows_per_node`` state rows, would send more than an average task.
    """
    spark = graph.circles.sparkSession
    num_partitions = _tasks_per_step(graph)
    settings = {
        SHUFFLE_PARTITIONS: str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        # Reuse generated code across steps instead of recompiling it for each one.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    partition_keys, hubs = ["node"], None
    has_shards = graph.max_friends > graph.shard_size
    messages_per_task = (2 * graph.link_count + graph.node_count) / num_partitions
    if has_shards and rows_per_node * graph.max_friends > messages_per_task:
        shard_count = graph.shard_count(F.col("friends")).alias("shards")
        hubs = graph.nodes.filter(F.col("friends") > graph.shard_size).select(
            "node", shard_count
        )
        partition_keys.append("shard")

    with temporary_settings(spark, settings):
        adjacency = (
            graph.circles.repartition(num_partitions, *partition_keys)
            .sortWithinPartitions(*partition_keys)
            .persist()
        )
        try:
            yield MessagePasser(adjacency.hint("merge"), has_shards, hubs)
        finally:
            adjacency.unpersist()


def _tasks_per_step(graph: Graph) -> int:
    """Return the task count per step: one per core, adding waves only once tasks hit the edge limit.

    Each task reports metrics for all chained steps regardless of its edge count, and an iterative
    algorithm incurs that overhead on every step.
    """
    spark = graph.circles.sparkSession
    cores = spark.sparkContext.defaultParallelism
    waves = max(1, math.ceil(graph.link_count / (cores * _MAX_EDGES_PER_TASK)))
    max_useful_tasks = max(2, math.ceil(graph.link_count / _MIN_EDGES_PER_TASK))
    return min(get_shuffle_partitions(spark), waves * cores, max_useful_tasks)
