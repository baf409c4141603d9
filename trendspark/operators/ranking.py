"""Top-k selection and row numbering without sorting a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.evaluation import nested_literal
from trendspark.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
ROW_BITS = 33


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based rank in ``place``. Each task emits at most ``k``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with the group columns and ``place`` first.

    For ``k`` up to 1,000, Spark limits each group to ``k`` rows per task before the shuffle, so a
    very large group costs its reducer no more than a small one.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, rank.alias("place"), *other_cols).filter(
        F.col("place") <= k
    )


def with_position(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Materialize rows with a unique integer ID that increases in sort order but may have gaps."""
    return materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )


def with_index(
    df: DataFrame, order_by: Order, output_col: str
) -> tuple[DataFrame, int]:
    """Return materialized rows with a consecutive 0-based index in sort order, and their count."""
    positioned_df = with_position(df, order_by, output_col)
    partition_id = F.shiftright(output_col, ROW_BITS).cast("int")
    sizes = dict(positioned_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)),
    ]
    offset = nested_literal(offsets, "array<bigint>")[partition_id]
    return (
        positioned_df.withColumn(
            output_col, offset + F.col(output_col) % (1 << ROW_BITS)
        ),
        offsets[-1],
    )
