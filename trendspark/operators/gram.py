"""Blockwise computation of the Gram matrix ``A.T @ A`` of a sparse matrix."""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.operators import tile_product
from trendspark.operators.grouping import aggregate

_MIN_BLOCKS = 5
_BLOCK_COLUMNS = 4096

_PAIR_SCHEMA = "a bigint, b bigint, shared bigint, product double"
_STRIPE_SCHEMA = "tile bigint, stripe bigint, cells array<int>, shared array<bigint>, products array<double>"
_STRIPE_ARRAY_COLUMNS = ["cells", "shared", "products"]

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(tile_product)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def column_products(
    entries: DataFrame,
    column_count: int,
    entry_count: int,
    min_shared: int = 1,
    entries_per_task: int = 8_000_000,
) -> DataFrame:
    """Compute the ``shared`` row count and dot ``product`` for column pairs ``a < b``.

    ``entries`` has one ``value`` per ``row`` and ``column``, with columns indexed from 0. Columns
    are partitioned into blocks and rows into bands. Each task multiplies two blocks of one band and
    emits only sums, so entry pairs are never materialized as rows. Dense rows are spread across
    blocks and dense columns across bands. Values are shuffled in their input type, so a narrow type
    reduces shuffle size; they are multiplied as doubles.

    Each task handles at most one tile, so its rows need no sorting. They are streamed into a
    fixed-size accumulator, as are the per-band partial sums when they are merged.
    """
    num_blocks = max(_MIN_BLOCKS, math.ceil(column_count / _BLOCK_COLUMNS))
    num_bands = max(1, math.ceil(2 * entry_count / num_blocks / entries_per_task))

    tiles = _tile_rows(entries, num_blocks, num_bands)
    tiling = _Tiling(
        num_blocks, num_bands, math.ceil(column_count / num_blocks), min_shared
    )
    if num_bands == 1:
        return tiling.deal(tiles, "band").mapInArrow(tiling.multiply, _PAIR_SCHEMA)
    stripes = tiling.deal(tiles, "band").mapInArrow(tiling.multiply, _STRIPE_SCHEMA)
    return tiling.deal(stripes, "stripe").mapInArrow(tiling.add_bands, _PAIR_SCHEMA)


def _tile_rows(entries: DataFrame, num_blocks: int, num_bands: int) -> DataFrame:
    """Return each row's left and right slots and values for every ``tile`` where it has a pair.

    A row has at most one entry per column, so the memory needed to collect it is independent of the
    row count. Diagonal tiles send their block only once. Their right arrays are empty rather than
    null, because Spark is slow to transfer null arrays to Python.
    """
    partitioned = entries.dropna(subset=["row", "column"]).repartition("row")
    cell_sql = f"struct(int(column % {num_blocks}) AS block, smallint(column div {num_blocks}) AS slot, value)"
    rows = aggregate(partitioned, ["row"], cells=f"collect_list({cell_sql})")
    row_blocks_sql = "sort_array(array_distinct(cells.block))"
    cells_by_block = F.expr(
        f"transform({row_blocks_sql}, block -> filter(cells, cell -> cell.block = block))"
    )
    # "pieces" is never empty, but a non-outer explode would evaluate it twice more to check that.
    block_pairs = (
        rows.select("row", cells_by_block.alias("pieces"))
        .select("*", F.posexplode_outer("pieces").alias("index", "left"))
        .withColumn("right", F.expr("explode(slice(pieces, index + 1, size(pieces)))"))
        .withColumns({"low": F.expr("left[0].block"), "high": F.expr("right[0].block")})
        .filter("low < high OR size(left) > 1")
    )
    return block_pairs.selectExpr(
        "high * (high + 1L) div 2 + low AS tile",
        f"pmod(xxhash64(row), {num_bands}) AS band",
        "left.slot AS left_slots",
        "left.value AS left_values",
        "IF(low < high, right.slot, array()) AS right_slots",
        "IF(low < high, right.value, array()) AS right_values",
    )


@dataclass(frozen=True)
class _Tiling:
    """Tile layout for ``blocks`` blocks of ``width`` columns.

    Each pair of blocks forms a tile, which is processed by ``bands`` tasks.
    """

    blocks: int
    bands: int
    width: int
    min_shared: int

    def deal(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Repartition by ``tile``, using ``partition_col`` to pick one of the tile's partitions."""
        tile_count = self.blocks * (self.blocks + 1) // 2
        partition_id = F.expr(
            f"int(tile * {self.bands} + {partition_col} % {self.bands})"
        )
        return df.repartitionById(tile_count * self.bands, partition_id)

    def multiply(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Multiply one band of a tile.

        Yields final pairs if there is only one band, otherwise one row of partial sums per stripe.
        """
        first_batch = next(batches, None)
        if first_batch is None:
            return
        tile = first_batch["tile"][0].as_py()
        accumulator = tile_product.TileAccumulator(self.width)
        left_block, right_block = _blocks_of(tile)
        accumulator.add_rows(
            chain([first_batch], batches), same_block=left_block == right_block
        )
        if self.bands == 1:
            yield from self._pairs(tile, accumulator)
            return
        for stripe, *partial_sums in accumulator.stripes(1):
            list_arrays = [
                pa.ListArray.from_arrays([0, len(values)], values)
                for values in partial_sums
            ]
            yield pa.record_batch(
                [[tile], [stripe], *list_arrays],
                ["tile", "stripe", *_STRIPE_ARRAY_COLUMNS],
            )

    def add_bands(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the per-band partial sums for a subset of a tile's stripes and yield the pairs."""
        tile = 0
        accumulator = tile_product.TileAccumulator(self.width)
        for row in chain.from_iterable(batch.to_struct_array() for batch in batches):
            tile = row["tile"].as_py()
            partial_sums = (
                row[name].values.to_numpy() for name in _STRIPE_ARRAY_COLUMNS
            )
            accumulator.add_stripe(row["stripe"].as_py(), *partial_sums)
        yield from self._pairs(tile, accumulator)

    def _pairs(
        self, tile: int, accumulator: tile_product.TileAccumulator
    ) -> Iterator[pa.RecordBatch]:
        left_block, right_block = _blocks_of(tile)
        for sums in accumulator.sums(self.min_shared):
            left_ids = sums.left_slots * self.blocks + left_block
            right_ids = sums.right_slots * self.blocks + right_block
            columns = [
                np.minimum(left_ids, right_ids),
                np.maximum(left_ids, right_ids),
                sums.shared,
                sums.products,
            ]
            yield pa.record_batch(columns, ["a", "b", "shared", "product"])


def _blocks_of(tile: int) -> tuple[int, int]:
    right_block = (math.isqrt(8 * tile + 1) - 1) // 2
    return tile - right_block * (right_block + 1) // 2, right_block
