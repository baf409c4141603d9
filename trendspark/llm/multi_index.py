"""Multi-index hashing over one shard of vectors (Norouzi, Punjani and Fleet, CVPR 2012).

Each code is split into m substrings, with one hash table per substring. Two codes that differ in
fewer than m * (r + 1) bits differ in at most r bits of some substring, so probing every table
within Hamming radius r of the query's substring finds all such codes.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np

from trendspark.llm.batches import concat_ranges

SUBSTRING_BITS = 16


def learn_rotation(
    sample: np.ndarray, num_bits: int, seed: int, iterations: int = 30
) -> np.ndarray:
    """Learn a rotation with iterative quantization (Gong and Lazebnik, CVPR 2011).

    Reduces quantization error by alternately taking the signs of the rotated unit vectors and
    solving for the orthogonal map onto them. Vectors are not centred, as that would change angles.
    """
    directions = sample / np.abs(sample).max(axis=1, keepdims=True)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    rotation = _orthogonalize(
        np.random.default_rng(seed).normal(size=(sample.shape[1], num_bits))
    )
    for _ in range(iterations):
        # Add the previous rotation to constrain directions that a small sample does not span.
        rotation = _orthogonalize(
            directions.T @ np.sign(directions @ rotation) + rotation
        )
    return rotation


def _orthogonalize(matrix: np.ndarray) -> np.ndarray:
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right


def binary_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Pack the sign bits of each rotated vector into a row of 16-bit substrings."""
    chunks = np.array_split(vectors, 1 + len(vectors) // 4096)
    return np.vstack(
        [np.packbits(chunk @ rotation > 0, axis=1) for chunk in chunks]
    ).view(np.uint16)


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products row by row, so equal vectors tie exactly regardless of position."""
    return np.einsum("ij,j->i", vectors, query)


def top_k_rows(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` rows and scores, ordered by descending score, then ascending row."""
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


class _SubstringTable:
    """An inverted index from the values of one substring to row indices."""

    def __init__(self, substrings: np.ndarray) -> None:
        self._rows = np.argsort(substrings, kind="stable")
        self._sizes = np.bincount(substrings, minlength=1 << SUBSTRING_BITS).astype(
            np.int32
        )
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._filled = self._sizes > 0

    def rows_in(self, buckets: np.ndarray) -> np.ndarray:
        """Return the row indices in the given buckets."""
        buckets = buckets.compress(self._filled.take(buckets))
        return self._rows.take(
            concat_ranges(self._starts.take(buckets), self._sizes.take(buckets))
        )


class MultiIndex:
    """A vector index with one hash table per substring of the binary codes."""

    def __init__(self, vectors: np.ndarray, rotation: np.ndarray) -> None:
        self._vectors, self._rotation = vectors, rotation
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self._shortest = norms.min()
        self._longest = norms.max()

        self._substrings = binary_codes(vectors, rotation).T.copy()
        self._tables = [_SubstringTable(substrings) for substrings in self._substrings]
        flip_masks = np.arange(1 << SUBSTRING_BITS)
        self._flips = [
            flip_masks[np.bitwise_count(flip_masks) == n]
            for n in range(SUBSTRING_BITS + 1)
        ]

    def probe(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the rows at exactly Hamming distance 0, 1, 2, ... from the query's code.

        Increasing the radius by one only requires widening the probe by one bit in one table.
        Rows found early are deferred until the radius equals their full Hamming distance.
        """
        code = binary_codes(query[None], self._rotation)[0]
        distances = np.full(len(self._vectors), -1, np.int16)
        probes = product(self._flips, zip(self._tables, code.tolist()))
        for radius, (flip_masks, (table, substring)) in enumerate(probes):
            rows = table.rows_in(flip_masks ^ substring)
            rows = rows.compress(distances.take(rows) < 0)
            substring_distances = np.bitwise_count(
                self._substrings.take(rows, axis=1) ^ code[:, None]
            )
            distances[rows] = substring_distances.sum(axis=0, dtype=np.int16)
            yield np.flatnonzero(distances == radius)

    def search(
        self, query: np.ndarray, k: int, margin: float, floor: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and exact inner products within an adaptive Hamming radius.

        The radius grows until it is ``margin`` standard deviations beyond the expected distance of
        any vector that could still beat both the k-th best score and ``floor``, a lower bound from
        other searches. The radius thus adapts to each query, with no cap on the candidate count.
        """
        rows = np.empty(0, np.intp)
        scores = np.empty(0)
        query_norm = np.linalg.norm(query)
        max_radius = (
            self._radius_to_beat(floor / query_norm, margin)
            if math.isfinite(floor)
            else math.inf
        )
        for radius, candidates in enumerate(self.probe(query)):
            if len(candidates):
                candidate_scores = inner_products(
                    self._vectors.take(candidates, axis=0), query
                )
                rows, scores = top_k_rows(
                    np.append(rows, candidates), np.append(scores, candidate_scores), k
                )
                if len(rows) == k:
                    max_radius = self._radius_to_beat(
                        max(scores[-1], floor) / query_norm, margin
                    )
            if radius >= max_radius:
                break
        return rows, scores

    def _radius_to_beat(self, projection: float, margin: float) -> float:
        """Estimate the search radius, given that each bit differs with probability angle / pi."""
        min_cosine = projection / (self._longest if projection > 0 else self._shortest)
        flip_prob = math.acos(min(1, max(-1, min_cosine))) / math.pi
        num_bits = self._rotation.shape[1]
        return num_bits * flip_prob + margin * math.sqrt(
            num_bits * flip_prob * (1 - flip_prob)
        )
