"""Corpus-wide similarity self-join of 64-bit codes by Hamming distance.

Codes that differ in at most k bits match exactly on at least one of any k + 1 disjoint bit blocks.
A trie is therefore built per block, using that block as an exact-match prefix. Each subtree then
only needs a self-join, so subtrees can be distributed across tasks. Oversized subtrees, such as
large clusters of near-duplicates, are split again in the same way on their remaining bits.
"""

import math
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.evaluation import nested_literal
from trendspark.llm.components import UnionFind
from trendspark.llm.hamming_trie import find_near_pairs
from trendspark.operators.skew import lookup_join
from trendspark.scratch import Scratch
from trendspark.session import get_shuffle_partitions

_CODES_PER_BUNDLE = 1 << 18


def build_hamming_edges(
    codes: DataFrame, max_distance: int, max_subtree_size: int = 1 << 14
) -> DataFrame:
    """Build materialized edges (node, label) from a materialized table of distinct ``code`` values.

    Two codes are connected if and only if there is a path between them in which each step differs
    by at most ``max_distance`` bits. Each task reduces its pairs to a spanning forest, so a dense
    cluster produces a few edges per code instead of all pairs. Each subtree holds at most
    ``max(max_subtree_size, 2 ** max_distance)`` codes.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the budget must be from 0 to 63 bits")
    scratch = Scratch()
    final_assignments = []
    num_assignments = 0
    assignments = codes.select(
        "code", F.explode(_initial_block_masks(max_distance + 1)).alias("mask")
    )
    num_pending = codes.count()
    while True:
        num_assignments += num_pending * (max_distance + 1)
        assignments = assignments.withColumn(
            "subtree", F.xxhash64("mask", F.expr("code & mask"))
        )
        subtree_sizes = assignments.groupBy("subtree").count()
        oversized, metrics = scratch.write_measured(
            subtree_sizes.filter(
                F.col("count") > max(max_subtree_size, 2.0**max_distance)
            ),
            codes=F.sum("count"),
        )
        if not (num_pending := metrics["codes"]):
            final_assignments.append(assignments)
            break
        final_assignments.append(
            lookup_join(assignments, oversized, "subtree", "left_anti", weight="count")
        )
        pending = scratch.write(
            lookup_join(assignments, oversized, "subtree", "left_semi", weight="count")
        )
        assignments = pending.select(
            "code", F.explode(_refine_masks(max_distance + 1)).alias("mask")
        )

    num_buckets = max(
        4 * get_shuffle_partitions(codes.sparkSession),
        math.ceil(num_assignments / _CODES_PER_BUNDLE),
    )
    edges = scratch.write(
        reduce(DataFrame.unionByName, final_assignments)
        .select(
            "subtree", "code", F.pmod("subtree", F.lit(num_buckets)).alias("bundle")
        )
        .groupBy("bundle")
        .applyInArrow(
            lambda bucket: _link_near_codes(bucket, max_distance),
            "node bigint, label bigint",
        )
    )
    scratch.keep_last()
    return edges


def _initial_block_masks(num_blocks: int) -> Column:
    """Return bitmasks that partition a 64-bit code into ``num_blocks`` contiguous blocks."""
    boundaries = (1 << 64 * block // num_blocks for block in range(num_blocks + 1))
    masks = np.array([high - low for low, high in pairwise(boundaries)], np.uint64)
    return nested_literal(masks.view(np.int64).tolist(), "array<bigint>")


def _refine_masks(num_blocks: int) -> Column:
    """Split the unset bits of ``mask`` into blocks round-robin and OR each block with ``mask``."""
    return F.expr(f"""transform(sequence(0, {num_blocks - 1}), block -> aggregate(
            filter(
                filter(sequence(0, 63), bit -> getbit(mask, bit) = 0),
                (bit, turn) -> turn % {num_blocks} = block),
            mask,
            (finer, bit) -> finer | shiftleft(1L, bit)))""")


def _link_near_codes(bucket: pa.Table, max_distance: int) -> pa.Table:
    subtrees = bucket["subtree"].to_numpy()
    codes = bucket["code"].to_numpy().view(np.uint64)
    order = np.lexsort((codes, subtrees))
    subtrees, codes = subtrees[order], codes[order]
    subtree_offsets = np.flatnonzero(np.r_[True, subtrees[1:] != subtrees[:-1], True])
    union_find = UnionFind(codes.view(np.int64))
    for left_rows, right_rows in find_near_pairs(codes, subtree_offsets, max_distance):
        union_find.link(left_rows, right_rows)
    return union_find.stars()
