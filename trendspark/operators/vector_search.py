"""Top-k maximum inner product search using tiled matrix multiplication."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.evaluation import nested_literal
from trendspark.operators.grouping import aggregate, group_by_tile
from trendspark.operators.skew import lookup_join
from trendspark.scratch import materialize
from trendspark.session import get_shuffle_partitions

TILE_QUERIES = 1 << 12
TILE_ITEMS = 1 << 15
REGION_QUERIES = 1 << 18
REGION_ITEMS = 1 << 18

_MAX_TILE_QUERIES = 1 << 15
_ROWS_PER_PRODUCT = 128
_MAX_CENTROIDS = 1 << 16

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_top_matches(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Return the exact top ``wanted`` items for each ``query`` within its ``cell``.

    Both tables have ``cell`` and ``vector`` columns. The result has ``query``, ``place``, ``item``
    and ``score``; ties are broken by ascending item. Large cells are split into tiles of bounded
    size, and each tile emits only its top matches per query. If ``queries`` has a ``barred``
    column, the items it lists are excluded for that query.

    Instead of ``cell``, items may have an array of the distinct ``cells`` they are assigned to,
    using 0-based IDs as returned by ``nearby_cells``.
    """
    types = dict(queries.dtypes + items.dtypes)
    schema = f"query {types['query']}, wanted {types['wanted']}, item {types['item']}, score double"
    search = _search_by_region if "cells" in items.columns else _search_by_cell
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "item")
    )
    ranked_df = (
        search(queries, items, schema)
        .withColumn("place", rank)
        .filter("place <= wanted")
    )
    return ranked_df.select("query", "place", "item", "score")


def nearby_cells(points_df: DataFrame, key: str) -> Column:
    """Return the cells closest to a unit ``vector``, nearest first, for approximate search.

    Of n points, sqrt(n) are sampled as cell centroids. If each item is assigned to its 2 * log2(n)
    nearest cells, a query finds nearly all its neighbours in its own cell. The centroids are
    broadcast, so their number is capped: beyond four billion points, the cells get larger instead.
    """
    num_points = max(points_df.count(), 2)
    sample_df = points_df.orderBy(F.xxhash64(key), key).limit(
        min(math.isqrt(num_points), _MAX_CENTROIDS)
    )
    centroids = points_df.sparkSession.sparkContext.broadcast(
        sample_df.select("vector").toArrow()[0]
    )
    num_nearest = math.ceil(2 * math.log2(num_points))

    @F.arrow_udf("array<bigint>")
    def find_nearest_centroids(vectors: pa.Array) -> pa.Array:
        products = _dot_products(_to_matrix(vectors), _to_matrix(centroids.value))
        nearest = [
            np.argsort(-row, kind="stable")[:num_nearest].copy() for row in products
        ]
        return pa.array(nearest, pa.list_(pa.int64()))

    return find_nearest_centroids("vector")


def _search_by_cell(queries: DataFrame, items: DataFrame, schema: str) -> DataFrame:
    # Items are replicated per query block, so keep blocks small only until the cores are saturated.
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    max_blocks_sql = (
        f"greatest({2 * num_cores}, ceil(count_if(asks) / {_MAX_TILE_QUERIES}))"
    )
    combined_df = queries.selectExpr("cell", "true AS asks").union(
        items.selectExpr("cell", "false")
    )
    split_counts_df = materialize(
        aggregate(
            combined_df,
            ["cell"],
            blocks=f"least(ceil(count_if(asks) / {TILE_QUERIES}), {max_blocks_sql})",
            shards=f"ceil(count_if(NOT asks) / {TILE_ITEMS})",
        ).filter("blocks * shards > 0")
    )
    tiled_queries = lookup_join(queries, split_counts_df, "cell").selectExpr(
        "*",
        "pmod(xxhash64(query), blocks) AS block",
        "explode(sequence(0L, shards - 1)) AS shard",
    )
    if "barred" in queries.columns:
        shard_exclusions_sql = (
            "filter(barred, item -> pmod(xxhash64(item), shards) = shard)"
        )
        tiled_queries = tiled_queries.withColumn("barred", F.expr(shard_exclusions_sql))
    tiled_items = lookup_join(items, split_counts_df, "cell").selectExpr(
        "*",
        "explode(sequence(0L, blocks - 1)) AS block",
        "pmod(xxhash64(item), shards) AS shard",
    )

    tile_keys = ["cell", "block", "shard"]
    num_partitions = 2 * get_shuffle_partitions(queries.sparkSession)
    return (
        group_by_tile(tiled_queries, tile_keys, num_partitions)
        .cogroup(group_by_tile(tiled_items, tile_keys, num_partitions))
        .applyInArrow(_search_tile, schema)
    )


def _search_by_region(queries: DataFrame, items: DataFrame, schema: str) -> DataFrame:
    """Search regions of cells, shuffling each item once per relevant region rather than per cell.

    Each task keeps a region's queries in memory and streams its items. There is one region per core
    until the regions reach capacity, so an item's replication does not grow with its cell count.
    """
    query_counts = dict(queries.groupBy("cell").count().collect())
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    capacity = min(
        max(math.ceil(sum(query_counts.values()) / num_cores), TILE_QUERIES),
        REGION_QUERIES,
    )
    regions_by_cell, num_assigned = [], 0
    for cell in range(max(query_counts, default=0) + 1):
        num_queries = query_counts.get(cell, 0)
        num_blocks = math.ceil(num_queries / capacity)
        regions_by_cell.append(
            [
                (num_assigned + num_queries * block // num_blocks) // capacity
                for block in range(num_blocks)
            ]
        )
        num_assigned += num_queries
    region_lookup = nested_literal(regions_by_cell, "array<array<int>>")

    cell_regions = region_lookup[F.col("cell")]
    region_queries = queries.withColumn(
        "region", cell_regions[F.pmod(F.hash("query"), F.size(cell_regions))]
    )
    in_range_cells = F.filter("cells", lambda cell: cell < len(regions_by_cell))
    target_regions = F.array_distinct(
        F.flatten(F.transform(in_range_cells, lambda cell: region_lookup[cell]))
    )
    region_cells = F.filter(
        "cells",
        lambda cell: F.array_contains(F.get(region_lookup, cell), F.col("region")),
    )
    region_items = items.select("item", "vector", F.col("cells").cast("array<int>"))
    region_items = region_items.withColumn(
        "region", F.explode(target_regions)
    ).withColumn("cells", region_cells)

    combined_df = region_queries.unionByName(region_items, allowMissingColumns=True)
    partitioned_df = combined_df.repartitionById(
        max(1, math.ceil(num_assigned / capacity)), "region"
    )
    return partitioned_df.sortWithinPartitions(F.col("cell").isNull()).mapInArrow(
        _search_region, schema
    )


def _search_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a region's top matches. Query rows must precede item rows, whose ``cell`` is null."""
    queries_by_cell, top_matches = {}, {}
    for chunk in _chunk_batches(batches, REGION_ITEMS):
        queries = chunk.filter(chunk["cell"].is_valid())
        items = chunk.filter(chunk["cell"].is_null())
        for cell, indices in _indices_by_value(queries["cell"]):
            queries_by_cell.setdefault(cell, []).append(queries.take(indices))
        parent_indices = pc.list_parent_indices(
            items["cells"].combine_chunks()
        ).to_numpy()
        for cell, indices in _indices_by_value(pc.list_flatten(items["cells"])):
            for start in range(
                0, len(indices) if cell in queries_by_cell else 0, TILE_ITEMS
            ):
                tile = items.select(["item", "vector"]).take(
                    parent_indices[indices[start:][:TILE_ITEMS]]
                )
                matches = _search_tile(pa.concat_tables(queries_by_cell[cell]), tile)
                top_matches[cell] = (
                    _merge_top_matches(top_matches[cell], matches)
                    if cell in top_matches
                    else matches
                )
    for matches in top_matches.values():
        yield from matches.to_batches()


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``chunk_size`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= chunk_size:
            chunk = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            yield chunk
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _indices_by_value(values: pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with the indices where it occurs."""
    sort_indices = np.argsort(values.to_numpy(), kind="stable")
    distinct, starts = np.unique(values.to_numpy()[sort_indices], return_index=True)
    return zip(distinct.tolist(), np.split(sort_indices, starts[1:]))


def _merge_top_matches(*matches: pa.Table) -> pa.Table:
    """Merge matches from several tiles, keeping the top ``wanted`` items per query."""
    sort_keys = [("query", "ascending"), ("score", "descending"), ("item", "ascending")]
    merged = pa.concat_tables(matches).sort_by(sort_keys)
    query_offsets = pc.index_in(
        merged["query"], merged["query"].combine_chunks()
    ).to_numpy()
    return merged.filter(
        np.arange(len(merged)) - query_offsets < merged["wanted"].to_numpy()
    )


def _search_tile(queries: pa.Table, items: pa.Table) -> pa.Table:
    items = items.sort_by("item")
    top_indices = []
    scores = []
    products = _dot_products(_to_matrix(queries["vector"]), _to_matrix(items["vector"]))
    limits = np.minimum(queries["wanted"].to_numpy(), len(items))
    for row, k, excluded in zip(products, limits, _excluded_indices(queries, items)):
        row[excluded] = -np.inf
        candidate_mask = row >= np.partition(row, -k)[-k]
        candidate_mask[excluded] = False
        candidates = np.flatnonzero(candidate_mask)
        top_indices.append(candidates[np.argsort(-row[candidates], kind="stable")[:k]])
        scores.append(row[top_indices[-1]])
    query_indices = np.repeat(
        np.arange(len(queries)), [len(indices) for indices in top_indices]
    )
    query_rows = queries.select(["query", "wanted"]).take(query_indices)
    matches = query_rows.append_column(
        "item", items["item"].take(np.concatenate(top_indices))
    )
    return matches.append_column("score", [np.concatenate(scores)])


def _excluded_indices(queries: pa.Table, items: pa.Table) -> list[np.ndarray]:
    """Return the indices of the items to exclude for each query."""
    if "barred" not in queries.column_names:
        return [np.empty(0, np.intp)] * len(queries)
    indices = pc.index_in(
        pc.list_flatten(queries["barred"]), items["item"].combine_chunks()
    )
    ends = np.cumsum(pc.list_value_length(queries["barred"]).fill_null(0).to_numpy())
    return [
        part[part >= 0]
        for part in np.split(indices.fill_null(-1).to_numpy(), ends[:-1])
    ]


def _dot_products(left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each left row's dot products with all right rows.

    Results are rounded so that floating-point error does not affect tie-breaking.
    """
    for start in range(0, len(left), _ROWS_PER_PRODUCT):
        yield from np.round(left[start : start + _ROWS_PER_PRODUCT] @ right.T, 12)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)
