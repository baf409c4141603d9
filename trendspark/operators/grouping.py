"""Helpers for grouping, aggregating and deduplicating rows by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

Merge = Callable[[DataFrame], DataFrame]


def aggregate(rows: DataFrame, keys: Sequence[str], /, **expressions: str) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates."""
    agg_exprs = [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]
    return rows.groupBy(*keys).agg(*agg_exprs)


def sum_by_key(*keys: str) -> Merge:
    """Return a merge function that sums all non-key columns per key."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in keys]
        return rows.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )

    return merge


def latest_by_key(keys: Sequence[str], by: Sequence[str]) -> Merge:
    """Return a merge function that deduplicates by key, keeping the row with the greatest ``by``."""

    def merge(rows: DataFrame) -> DataFrame:
        value_struct = F.struct(*(name for name in rows.columns if name not in keys))
        latest = rows.groupBy(*keys).agg(
            F.max_by(value_struct, F.struct(*by)).alias("_winner")
        )
        return latest.select(*keys, "_winner.*")

    return merge


def group_by_tile(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> GroupedData:
    """Group one side of a ``cogroup`` whose groups are compute-heavy relative to their size.

    The explicit partition count prevents adaptive query execution from coalescing partitions.
    Re-aliasing the columns avoids ambiguous references when both sides derive from one DataFrame.
    """
    return rows.toDF(*rows.columns).repartition(num_partitions, *keys).groupBy(*keys)
