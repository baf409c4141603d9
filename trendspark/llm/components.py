"""Connected components of a graph with 64-bit node IDs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.operators.skew import lookup_join
from trendspark.scratch import Scratch


class UnionFind:
    """Vectorized union-find over the distinct values of an array."""

    def __init__(self, values: np.ndarray) -> None:
        self._values, self._node_of_row = np.unique(values, return_inverse=True)
        self._parents = np.arange(len(self._values))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the components of the values at each pair of indices into the original array."""
        left = self._node_of_row[left_rows]
        right = self._node_of_row[right_rows]
        while len(left):
            left, right = np.split(self._roots(np.concatenate([left, right])), 2)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def stars(self) -> pa.Table:
        """Return each non-root ``node`` with its component's minimum value as the ``label``."""
        labels = self._values[self._roots(np.arange(len(self._values)))]
        is_non_root = labels != self._values
        return pa.table(
            {"node": self._values[is_non_root], "label": labels[is_non_root]}
        )

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        parents = self._parents
        while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
            parents[nodes] = grandparents
        return grandparents


def component_labels(
    links: DataFrame, task_links: int = 1 << 18, seed: int = 0
) -> DataFrame:
    """Compute connected components from edges (node, label) and return a materialized label table.

    All nodes in a component share one ``label``, which is itself a node of that component. A node
    missing from the result is its own label.

    Each iteration contracts every node into the node of its neighbourhood with the lowest hash,
    using a new seed, which shrinks even a path graph by a constant factor. High-degree nodes cause
    no skew, because the minimum is partially aggregated before the shuffle and the joins are
    salted. Once at most ``task_links`` edges remain, they are processed in a single task.
    """
    scratch = Scratch()
    canonical_edges = links.select(
        F.greatest("node", "label").alias("node"),
        F.least("node", "label").alias("label"),
    )
    links, metrics = scratch.write_measured(
        canonical_edges.filter("node != label").distinct(), size=F.count("*")
    )
    if metrics["size"] <= task_links:
        labels = (
            links.coalesce(1)
            .groupBy()
            .applyInArrow(_label_components_locally, "node bigint, label bigint")
        )
    else:
        endpoints = F.array("node", "label")
        candidates = links.select(
            F.explode(endpoints).alias("end"), endpoints.alias("options")
        ).select(F.col("end").alias("node"), F.explode("options").alias("option"))
        min_hash_node = F.min_by("option", F.xxhash64(F.lit(seed), "option"))
        node_mapping = scratch.write(
            candidates.groupBy("node").agg(min_hash_node.alias("label"))
        )
        contracted = relabel(
            relabel(links, "node", node_mapping), "label", node_mapping
        )
        labels = relabel(
            node_mapping, "label", component_labels(contracted, task_links, seed + 1)
        )
    labels = scratch.write(labels)
    scratch.keep_last()
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace nodes in ``column`` using the materialized ``labels``, keeping unmatched nodes."""
    joined = lookup_join(
        df, labels.select("node", "label").toDF(column, "moved_to"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("moved_to", column)).select(*df.columns)


def _label_components_locally(links: pa.Table) -> pa.Table:
    union_find = UnionFind(
        np.concatenate([links["node"].to_numpy(), links["label"].to_numpy()])
    )
    union_find.link(*np.split(np.arange(2 * len(links)), 2))
    return union_find.stars()
