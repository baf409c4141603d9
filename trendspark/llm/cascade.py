"""Bloom filter cascade for exact membership tests over a known universe of keys.

Level 0 holds the member keys. Level 1 holds the false positives of level 0 within the universe,
level 2 holds the member keys that are false positives of level 1, and so on until a level has no
false positives. A key is a member if and only if it passes an odd number of levels. The cascade
uses a few bytes per member, regardless of key length.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm.bloom import build_bloom_filter, probed_slots
from trendspark.scratch import Scratch

# Must match the seed of Spark's xxhash64, which is used to build the levels.
_SEED = 42

# (filter bytes, log2 of the slot count, probes per key)
CascadeLevel = tuple[np.ndarray, int, int]


class BloomCascade:
    """A Bloom filter cascade whose levels are broadcast to the executors."""

    def __init__(self, spark: SparkSession, levels: list[CascadeLevel]) -> None:
        self.levels = levels
        self._shared = spark.sparkContext.broadcast(levels)

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, universe_size: int
    ) -> "BloomCascade":
        """Build a cascade from the distinct ``key`` values in ``members``.

        ``universe`` has a ``keys`` column containing arrays of non-null keys. It is scanned once,
        and only keys that pass level 0 are shuffled. ``universe_size`` sets the false positive rate
        of that level; a rough upper bound is sufficient.
        """
        spark = members.sparkSession
        scratch = Scratch()
        levels = []
        included, num_included = members, members.count()
        excluded = universe.select(F.explode("keys").alias("key"))
        num_excluded = universe_size
        while num_included:
            levels.append(
                _build_level(included, len(levels), num_included, num_excluded)
            )
            false_positives = _filter_by_level(excluded, levels[-1], len(levels) - 1)
            if len(levels) == 1:
                false_positives = false_positives.distinct().join(
                    members, "key", "left_anti"
                )
            excluded, num_excluded = included, num_included
            included, metrics = scratch.write_measured(
                false_positives, size=F.count("*")
            )
            num_included = metrics["size"]
        scratch.keep_last(0)
        return cls(spark, levels)

    def listed_among(self, keys_col: str) -> Column:
        """Filter each array in a column of non-null arrays to its member keys.

        Keys outside the universe may produce false positives.
        """
        broadcast_levels = self._shared

        @F.arrow_udf("array<string>")
        def filter_members(arrays: pa.Array) -> pa.Array:
            flat_keys = arrays.flatten()
            encoded = flat_keys.dictionary_encode()
            is_member = _cascade_contains(broadcast_levels.value, encoded.dictionary)[
                encoded.indices.to_numpy()
            ]
            end_offsets = np.r_[0, np.cumsum(is_member)][
                np.cumsum(arrays.value_lengths().to_numpy())
            ]
            return pa.ListArray.from_arrays(
                np.r_[0, end_offsets], flat_keys.filter(is_member)
            )

        return filter_members(keys_col)


def _level_hash(depth: int) -> Column:
    return F.xxhash64(F.concat(F.lit(f"{depth}:"), "key"))


def _build_level(
    included: DataFrame, depth: int, num_included: int, num_excluded: int
) -> CascadeLevel:
    """Build a Bloom filter sized for at most about ``num_included / 4`` false positives."""
    num_probes = 2 + math.ceil(math.log2(max(1, num_excluded / num_included)))
    slot_bits = max(6, math.ceil(math.log2(num_included * num_probes / math.log(2))))
    entries = included.select(_level_hash(depth).alias("hash"), F.lit(0).alias("lane"))
    return build_bloom_filter(entries, slot_bits, num_probes), slot_bits, num_probes


def _filter_by_level(keys: DataFrame, level: CascadeLevel, depth: int) -> DataFrame:
    broadcast_level = keys.sparkSession.sparkContext.broadcast(level)

    @F.arrow_udf("boolean")
    def passes_level(hashes: pa.Array) -> pa.Array:
        return pa.array(_might_contain(broadcast_level.value, hashes.to_numpy()))

    return keys.filter(passes_level(_level_hash(depth)))


def _might_contain(level: CascadeLevel, hashes: np.ndarray) -> np.ndarray:
    bitset, slot_bits, num_probes = level
    all_bits_set = np.ones(len(hashes), bool)
    for slots in probed_slots(hashes, slot_bits, num_probes):
        all_bits_set &= (bitset[slots >> 3] >> (slots & 7) & 1) == 1
    return all_bits_set


def _cascade_contains(levels: list[CascadeLevel], keys: pa.Array) -> np.ndarray:
    is_member = np.zeros(len(keys), bool)
    candidates = np.arange(len(keys))
    for depth, level in enumerate(levels):
        hashes = np.fromiter(
            _hash_keys(keys.take(candidates), depth), np.uint64, len(candidates)
        )
        candidates = candidates[_might_contain(level, hashes)]
        is_member[candidates] = depth % 2 == 0
    return is_member


def _hash_keys(keys: pa.Array, depth: int) -> Iterator[int]:
    prefix = f"{depth}:".encode()
    for key in keys.cast(pa.binary()).to_pylist():
        yield xxhash.xxh64_intdigest(prefix + key, _SEED)
