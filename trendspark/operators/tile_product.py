"""Per-task kernel for ``gram.column_products`` that multiplies two blocks of a sparse matrix."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Rows are processed in chunks, left columns in stripes, and product terms in steps. Together these
# sizes bound working memory regardless of row count or density.
_CHUNK_BYTES = 16 << 20
_STRIPE_COLUMNS = 32
_TERMS_PER_STEP = 1 << 17

_WORKING_SCHEMA = pa.schema(
    (f"{side}_{name}", pa.list_(element_type))
    for side in ("left", "right")
    for name, element_type in (("slots", pa.int32()), ("values", pa.float64()))
)


class Block(NamedTuple):
    """Sparse rows in a CSR-like layout: row lengths, column indices (``slots``) and values."""

    sizes: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.Table, side: str) -> "Block":
        """Build a block by flattening the slot and value list columns of the given side."""
        slots, values = (
            rows[f"{side}_{name}"].combine_chunks() for name in ("slots", "values")
        )
        arrays = slots.value_lengths(), slots.flatten(), values.flatten()
        return cls(*(array.to_numpy() for array in arrays))


class PairSums(NamedTuple):
    """Co-occurrence counts and dot products for (left slot, right slot) pairs."""

    left_slots: np.ndarray
    right_slots: np.ndarray
    shared: np.ndarray
    products: np.ndarray


class TileAccumulator:
    """Running sums for one tile. Memory use depends on the block ``width``, not the row count."""

    def __init__(self, width: int) -> None:
        self._width = width
        self._stripes: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def add_rows(self, batches: Iterable[pa.RecordBatch], same_block: bool) -> None:
        """Accumulate products from rows with left and right slot and value lists.

        If ``same_block`` is true, the left lists are used for both sides and only the strict upper
        triangle is kept.
        """
        right_side = "left" if same_block else "right"
        list_cols = [
            "left_slots",
            "left_values",
            f"{right_side}_slots",
            f"{right_side}_values",
        ]
        projected = (
            batch.select(list_cols).rename_columns(_WORKING_SCHEMA.names)
            for batch in batches
        )
        for chunk in _chunk_batches(batch.cast(_WORKING_SCHEMA) for batch in projected):
            self._multiply(
                Block.from_arrow(chunk, "left"), Block.from_arrow(chunk, "right")
            )
        if same_block:
            for stripe_id, (pair_counts, _) in self._stripes.items():
                count_matrix = pair_counts.reshape(_STRIPE_COLUMNS, self._width)
                count_matrix[:] = np.triu(count_matrix, stripe_id * _STRIPE_COLUMNS + 1)

    def add_stripe(
        self,
        stripe_id: int,
        cells: np.ndarray,
        pair_counts: np.ndarray,
        products: np.ndarray,
    ) -> None:
        """Merge a partial result from ``stripes`` computed on other rows of the same two blocks."""
        for totals, partial_sums in zip(
            self._stripe(stripe_id), (pair_counts, products)
        ):
            totals[cells] += partial_sums

    def stripes(
        self, min_shared: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (stripe ID, cell indices, counts, dot products) where count >= ``min_shared``."""
        for stripe_id, (pair_counts, products) in self._stripes.items():
            cells = np.flatnonzero(pair_counts >= min_shared)
            yield stripe_id, cells.astype(np.int32), pair_counts[cells], products[cells]

    def sums(self, min_shared: int) -> Iterator[PairSums]:
        """Yield each stripe's sums for slot pairs that co-occur in at least ``min_shared`` rows."""
        for stripe_id, cells, pair_counts, products in self.stripes(min_shared):
            left_slots, right_slots = np.divmod(cells.astype(np.int64), self._width)
            yield PairSums(
                left_slots + stripe_id * _STRIPE_COLUMNS,
                right_slots,
                pair_counts,
                products,
            )

    def _stripe(self, stripe_id: int) -> tuple[np.ndarray, np.ndarray]:
        if stripe_id not in self._stripes:
            cell_count = _STRIPE_COLUMNS * self._width
            self._stripes[stripe_id] = np.zeros(cell_count, dtype=np.int64), np.zeros(
                cell_count
            )
        return self._stripes[stripe_id]

    def _multiply(self, left: Block, right: Block) -> None:
        left_rows = np.repeat(np.arange(len(left.sizes)), left.sizes)
        right_ends = np.cumsum(right.sizes)
        cell_offsets = (left.slots % _STRIPE_COLUMNS).astype(np.intp) * self._width

        stripe_ids = (left.slots // _STRIPE_COLUMNS).astype(np.int16)
        sort_indices = np.argsort(stripe_ids, kind="stable")
        for stripe_entries in _runs(sort_indices, stripe_ids[sort_indices]):
            pair_counts, products = self._stripe(int(stripe_ids[stripe_entries[0]]))
            cumulative_terms = np.cumsum(right.sizes[left_rows[stripe_entries]])
            for left_indices in _runs(
                stripe_entries, cumulative_terms // _TERMS_PER_STEP
            ):
                repeats = right.sizes[left_rows[left_indices]]
                right_indices = np.repeat(
                    right_ends[left_rows[left_indices]] - np.cumsum(repeats), repeats
                )
                right_indices += np.arange(len(right_indices))
                cells = np.repeat(cell_offsets[left_indices], repeats)
                cells += right.slots[right_indices]
                terms = (
                    np.repeat(left.values[left_indices], repeats)
                    * right.values[right_indices]
                )
                pair_counts += np.bincount(cells, minlength=len(pair_counts))
                products += np.bincount(cells, terms, minlength=len(pair_counts))


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _runs(items: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Split ``items`` into consecutive runs with the same label."""
    return np.split(items, np.flatnonzero(np.diff(labels)) + 1)
