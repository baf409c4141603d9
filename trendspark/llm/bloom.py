"""Bloom filters built with Spark and probed with NumPy inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fibonacci hashing constant (2^64 / golden ratio): an odd multiplier that spreads values evenly.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def probed_slots(
    hashes: np.ndarray, slot_bits: int, num_probes: int
) -> Iterator[np.ndarray]:
    """Yield one array per probe, mapping each 64-bit hash to one of ``2 ** slot_bits`` slots."""
    mixed = hashes.view(np.uint64)
    for _ in range(num_probes):
        mixed = mixed * HASH_MULTIPLIER
        mixed ^= mixed >> 32
        yield (mixed * HASH_MULTIPLIER >> (64 - slot_bits)).view(np.int64)


def build_bloom_filter(
    entries: DataFrame, slot_bits: int, num_probes: int, num_lanes: int = 1
) -> np.ndarray:
    """Build a Bloom filter as a byte array, inserting each entry's ``hash`` into its ``lane``.

    The filter must have at least 64 slots. Each slot has one bit per lane, so several filters can
    be interleaved and probed together. Bit ``slot * num_lanes + lane`` is indexed from the least
    significant bit of the first byte. Spark aggregates the bits, so only the filter's 64-bit words
    are collected to the driver.
    """

    def compute_bit_indices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slots in probed_slots(batch["hash"].to_numpy(), slot_bits, num_probes):
                yield pa.record_batch(
                    [slots * num_lanes + batch["lane"].to_numpy()], ["bit"]
                )

    words = (
        entries.select("hash", "lane")
        .mapInArrow(compute_bit_indices, "bit bigint")
        .groupBy(F.shiftright("bit", 6).alias("index"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS word"))
        .toArrow()
    )
    bitset = np.zeros((num_lanes << slot_bits) // 64, "<i8")
    bitset[words["index"].to_numpy()] = words["word"].to_numpy()
    return bitset.view(np.uint8)
