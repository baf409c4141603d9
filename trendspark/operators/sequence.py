"""Ordered computations over groups that are too large for a single window partition.

Each group is split into blocks of consecutive integer positions. Window functions run within each
block, and one summary row per block propagates state across blocks.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 14

_SUPERBLOCK_BITS = 22


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before``: the column's running sum or maximum over the group's preceding rows.

    For a group's first row, the sum is 0 and the maximum is null. Group and order columns must be
    non-null, and the last order column must be an integer position.
    """
    agg_exprs = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    block_keys = [*order_by[:-1], "_block"]
    blocked_df = df.withColumn("_block", F.shiftright(order_by[-1], BLOCK_BITS))

    summaries_df = blocked_df.groupBy(*group_cols, *block_keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in agg_exprs.items())
    )
    cross_block_window = _preceding_rows_window(group_cols, block_keys)
    block_prefixes_df = summaries_df.select(
        *group_cols,
        *block_keys,
        *(
            agg_expr.over(cross_block_window).alias(f"{name}_before")
            for name, agg_expr in agg_exprs.items()
        ),
    )

    in_block_window = _preceding_rows_window([*group_cols, *block_keys], order_by[-1:])
    preceding_cols = {}
    for name, agg_expr in agg_exprs.items():
        in_block_agg = agg_expr.over(in_block_window)
        block_prefix = F.col(f"{name}_before")
        if name in sums:
            preceding_cols[f"{name}_before"] = F.zeroifnull(
                in_block_agg
            ) + F.zeroifnull(block_prefix)
        else:
            preceding_cols[f"{name}_before"] = F.greatest(in_block_agg, block_prefix)
    return (
        blocked_df.join(block_prefixes_df, [*group_cols, *block_keys])
        .withColumns(preceding_cols)
        .drop("_block")
    )


def with_row_index(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based row index per group. Preconditions match ``with_preceding_aggregates``."""
    indexed_df = with_preceding_aggregates(
        df.withColumn("_one", F.lit(1)), group_cols, order_by, sums=["_one"]
    )
    return indexed_df.withColumnRenamed("_one_before", output_col).drop("_one")


def pair_adjacent_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    first_col: str,
    last_col: str,
) -> DataFrame:
    """Return the boundary values for each pair of consecutive rows in a group.

    ``before`` is the earlier row's ``last_col`` and ``after`` is the later row's ``first_col``.
    Neither may be null, and ``position_col`` must be an integer that is unique within the group.
    """
    spans_df = df.select(
        *group_cols,
        F.col(position_col).alias("position"),
        F.col(first_col).alias("first"),
        F.col(last_col).alias("last"),
    )
    pair_dfs = []
    for bits in (BLOCK_BITS, _SUPERBLOCK_BITS):
        blocked_df = spans_df.withColumn("block", F.shiftright("position", bits))
        blocked_df = blocked_df.repartition(*group_cols, "block")
        pair_dfs.append(
            _pair_adjacent_in_partition(blocked_df, group_cols, [*group_cols, "block"])
        )
        spans_df = blocked_df.groupBy(*group_cols, "block").agg(
            F.min_by("first", "position").alias("first"),
            F.max_by("last", "position").alias("last"),
        )
        spans_df = spans_df.withColumnRenamed("block", "position")
    pair_dfs.append(_pair_adjacent_in_partition(spans_df, group_cols, group_cols))
    return reduce(DataFrame.unionByName, pair_dfs)


def _pair_adjacent_in_partition(
    spans_df: DataFrame, group_cols: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    previous_last = F.lag("last").over(
        Window.partitionBy(*partition_by).orderBy("position")
    )
    pairs_df = spans_df.select(
        *group_cols, previous_last.alias("before"), F.col("first").alias("after")
    )
    return pairs_df.filter(F.col("before").isNotNull())


def _preceding_rows_window(partition_by: Sequence[str], order_by: Sequence[str]):
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)
