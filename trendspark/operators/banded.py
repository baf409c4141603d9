"""Single-pass multiplication of vectors by the Gram matrix ``A @ A.T`` of a sparse matrix."""

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.operators.grouping import aggregate, group_by_tile
from trendspark.operators.skew import lookup_join
from trendspark.scratch import Scratch

BAND_ENTRIES = 1 << 20
LONGEST_COLUMN = 1 << 18

_MAX_BAND_ENTRIES = 1 << 22

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class BandedMatrix:
    """A sparse ``(row, column, weight)`` matrix, hash-partitioned by column into bands.

    ``reach`` lists the bands in which each row has entries. Columns too large for one task are
    excluded from the bands. ``rest`` holds their entries, or is ``None`` if there are none.
    """

    entries: DataFrame
    reach: DataFrame
    bands: int
    rest: DataFrame | None

    @classmethod
    def of(cls, matrix: DataFrame, scratch: Scratch) -> "BandedMatrix":
        """Partition a materialized matrix into bands, writing intermediate tables to ``scratch``."""
        column_lengths = aggregate(matrix, ["column"], length="count(*)")
        oversized_columns, metrics = scratch.write_measured(
            column_lengths.filter(F.col("length") > LONGEST_COLUMN),
            entries=F.zeroifnull(F.sum("length")),
        )
        num_entries = matrix.count() - metrics["entries"]
        overflow = None
        if metrics["entries"]:
            overflow = scratch.write(
                lookup_join(matrix, oversized_columns, "column", "left_semi")
            )
            matrix = lookup_join(matrix, oversized_columns, "column", "left_anti")

        # Vectors are replicated across bands, so prefer larger bands once all cores are in use.
        parallelism = matrix.sparkSession.sparkContext.defaultParallelism
        max_bands = max(parallelism, math.ceil(num_entries / _MAX_BAND_ENTRIES))
        num_bands = max(1, min(math.ceil(num_entries / BAND_ENTRIES), max_bands))
        entries = matrix.withColumn(
            "band", F.pmod(F.xxhash64("column"), F.lit(num_bands))
        )
        row_bands = scratch.write(entries.select("row", "band").distinct())
        return cls(entries, row_bands, num_bands, overflow)

    def round_trip(self, vectors: DataFrame) -> DataFrame:
        """Compute ``A @ A.T @ vectors``, returning one partial ``vector`` per ``row`` and band.

        A band holds all entries of its columns, so the intermediate column vectors need no shuffle.
        """
        replicated_vectors = self.reach.join(vectors, "row")
        num_partitions = 2 * self.bands
        schema = f"row {dict(vectors.dtypes)['row']}, vector array<double>"
        return (
            group_by_tile(self.entries, ["band"], num_partitions)
            .cogroup(group_by_tile(replicated_vectors, ["band"], num_partitions))
            .applyInArrow(_multiply_by_gram, schema)
        )


def _multiply_by_gram(entries: pa.Table, vectors: pa.Table) -> pa.Table:
    row_indices = _index_in(entries["row"], vectors["row"].combine_chunks())
    column_indices = _index_in(entries["column"], pc.unique(entries["column"]))
    weights = entries["weight"].to_numpy()
    values = (
        pc.list_flatten(vectors["vector"]).to_numpy().reshape(len(vectors), -1).copy()
    )
    for coordinate in values.T:
        column_sums = np.bincount(
            column_indices, weights * coordinate.copy()[row_indices]
        )
        coordinate[:] = np.bincount(
            row_indices, weights * column_sums[column_indices], len(vectors)
        )
    offsets = np.arange(0, values.size + 1, values.shape[1])
    partial_sums = pa.ListArray.from_arrays(offsets, values.ravel())
    return pa.table([vectors["row"], partial_sums], ["row", "vector"])


def _index_in(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).to_numpy().astype(np.intp)
