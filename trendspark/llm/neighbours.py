"""Nearest neighbours by inner product, searched in tiles of a query block and an index shard.

Rows are dealt to shards and blocks by a hash of their ids, so a crowd of equal vectors is spread
like any others. Shards are searched in waves, each of which multiplies the number seen so far. A
query takes the score of its last place into the next wave as a floor. That narrows its Hamming
radius, and a tile passes on only what reaches it: a few times k rows per query and wave, however
many shards there are.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from trendspark.llm.multi_index import (
    SUBSTRING_BITS,
    MultiIndex,
    top_k_rows,
    inner_products,
    learn_rotation,
)
from trendspark.operators.ranking import top_k_per_group
from trendspark.scratch import Scratch, materialize_measured

_ROUND_GROWTH_FACTOR = 4
_MIN_BLOCK_ROWS = 1 << 10

# From a query, a count and a score below which none is wanted, to the best rows and their scores.
_Search = Callable[[np.ndarray, int, float], tuple[np.ndarray, np.ndarray]]


class VectorTable:
    """The usable rows of a table (vec_id, embedding), stored for several passes.

    A row takes no part if its id or vector is null, or the vector is zero or has a null or
    non-finite component. Of the rows that share an id the least vector stands for it. Vectors
    shorter than the longest count as padded with zeros.
    """

    def __init__(self, embeddings: DataFrame) -> None:
        vector = F.col("embedding")
        finite = F.forall(
            vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
        )
        usable = (
            F.col("vec_id").isNotNull()
            & finite
            & F.exists(vector, lambda value: value != 0)
        )
        self.rows, measured = materialize_measured(
            embeddings.filter(usable)
            .groupBy(F.col("vec_id").cast("bigint").alias("id"))
            .agg(F.min(vector).alias("vector")),
            size=F.count("*"),
            dimensions=F.max(F.size("vector")),
        )
        self.size = measured["size"]
        self.dimensions = measured["dimensions"] or 1


def nearest_neighbours(
    vectors: VectorTable,
    queries: VectorTable,
    k: int = 20,
    substrings: int = 8,
    margin: float = 1.5,
    sample_rows: int = 4096,
    shard_rows: int = 1 << 16,
    block_rows: int = 1 << 14,
    seed: int = 0,
) -> DataFrame:
    """Each query's ``k`` nearest found, as ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

    The greatest inner product, in double precision, comes first and ties go to the smaller id. A
    query is never given its own id, and gets all other rows if there are fewer than ``k``.

    The rotation behind the codes, of 16 bits per substring, is learned from the ``sample_rows``
    vectors with the least hashes of their ids. Every vector is indexed. Greater ``margin`` widens
    the search: at 1.5 a vector that just ties for last place is found about 93 times in 100, and
    nearer ones more often. A task holds about ``shard_rows`` vectors and up to about
    ``block_rows`` queries.
    """
    dimensions = max(vectors.dimensions, queries.dimensions)
    sample = vectors.rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    rotation = learn_rotation(
        _to_matrix(sample, dimensions), SUBSTRING_BITS * substrings, seed
    )

    def by_index(shard: np.ndarray) -> _Search:
        index = MultiIndex(shard, rotation)
        return lambda query, count, floor: index.search(query, count, margin, floor)

    return _search_in_rounds(vectors, queries, k, by_index, shard_rows, block_rows)


def exact_neighbours(
    vectors: VectorTable,
    queries: VectorTable,
    k: int = 20,
    shard_rows: int = 1 << 16,
    block_rows: int = 1 << 14,
) -> DataFrame:
    """What ``nearest_neighbours`` approximates, by brute force, for measuring its ``recall``."""

    def by_scan(shard: np.ndarray) -> _Search:
        rows = np.arange(len(shard))
        return lambda query, count, _: top_k_rows(
            rows, inner_products(shard, query), count
        )

    return _search_in_rounds(vectors, queries, k, by_scan, shard_rows, block_rows)


def recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the exact neighbours that were found; 1 if there are none."""
    pair = ["query_id", "vec_id"]
    compared = exact.join(found.select(*pair, F.lit(1).alias("hit")), pair, "left")
    return compared.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _search_in_rounds(
    vectors: VectorTable,
    queries: VectorTable,
    k: int,
    searcher: Callable[[np.ndarray], _Search],
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    dimensions = max(vectors.dimensions, queries.dimensions)
    shards = max(1, math.ceil(vectors.size / shard_rows))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(block):
            shard = shard.sort_by("id")
            ids = shard["id"].to_numpy()
            best = searcher(_to_matrix(shard, dimensions))
            query_ids = block["id"].to_numpy()
            floors = block["floor"].to_numpy()
            for query_id, query, floor in zip(
                query_ids, _to_matrix(block, dimensions), floors
            ):
                rows, scores = best(query, k + 1, floor)
                wanted = (scores >= floor) & (ids[rows] != query_id)
                found.append(
                    (np.full(wanted.sum(), query_id), ids[rows[wanted]], scores[wanted])
                )
        return pa.table(
            list(map(np.concatenate, zip(*found))), ["query_id", "vec_id", "score"]
        )

    def candidates(wave: range, asking: DataFrame) -> DataFrame:
        blocks = _block_count(queries, len(wave), block_rows)
        shard = _hash_bucket(shards) - wave.start
        indexed = vectors.rows.filter(shard.between(0, len(wave) - 1))
        tiles = len(wave) * blocks
        return (
            _replicate_to_tiles(
                indexed, tiles, first=shard * blocks, step=1, copies=blocks
            )
            .cogroup(
                _replicate_to_tiles(
                    asking,
                    tiles,
                    first=_hash_bucket(blocks),
                    step=blocks,
                    copies=len(wave),
                )
            )
            .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
        )

    def ranked(found: DataFrame) -> DataFrame:
        return top_k_per_group(found, ["query_id"], [F.desc("score"), "vec_id"], k)

    scratch, (first, *later) = Scratch(), _shard_rounds(shards)
    leaders = ranked(
        candidates(first, queries.rows.withColumn("floor", F.lit(-math.inf)))
    )
    for wave in later:
        leaders = scratch.write(leaders)
        scratch.keep_last()
        floors = leaders.filter(F.col("place") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        asking = queries.rows.join(floors.hint("shuffle_hash"), "id", "left")
        found = candidates(wave, asking.fillna(-math.inf, "floor"))
        leaders = ranked(found.unionByName(leaders.drop("place")))
    return leaders.withColumnRenamed("place", "rank")


def _shard_rounds(shards: int) -> Iterator[range]:
    wave = range(1)
    while wave:
        yield wave
        wave = range(wave.stop, min(wave.stop * _ROUND_GROWTH_FACTOR, shards))


def _block_count(queries: VectorTable, shards: int, block_rows: int) -> int:
    """Every block costs a copy of the shards, so blocks are small only to keep all cores busy."""
    cores = queries.rows.sparkSession.sparkContext.defaultParallelism
    for_all_cores = min(cores / shards, queries.size / _MIN_BLOCK_ROWS)
    return math.ceil(max(1, for_all_cores, queries.size / block_rows))


def _hash_bucket(count: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(count))


def _replicate_to_tiles(
    rows: DataFrame, tiles: int, first: Column, step: int, copies: int
) -> GroupedData:
    own_tiles = F.sequence(first, first + step * (copies - 1), F.lit(step))
    dealt = rows.withColumn("tile", F.explode(own_tiles))
    # A tile is much work for its bytes, so adaptive execution must not merge partitions.
    return dealt.repartition(min(4 * tiles, 1 << 16), "tile").groupBy("tile")


def _to_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    lists = table["vector"].combine_chunks()
    values = lists.flatten().cast(pa.float64()).to_numpy()
    if len(values) == len(lists) * dimensions:
        return values.reshape(len(lists), dimensions)
    matrix = np.zeros((len(lists), dimensions))
    matrix[np.arange(dimensions) < lists.value_lengths().to_numpy()[:, None]] = values
    return matrix
