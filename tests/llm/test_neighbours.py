"""Tests for multi-index hashing against brute-force search on synthetic and sample vectors."""

import math

import numpy as np
import pytest

from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import assert_rows, create_df, rows
from trendspark.llm.multi_index import MultiIndex, binary_codes, learn_rotation
from trendspark.llm.neighbours import (
    VectorTable,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from trendspark.llm.reports import embedding_neighbours


def table(spark, vectors):
    schema = "vec_id bigint, embedding array<double>"
    return VectorTable(with_conflicting_columns(create_df(spark, schema, vectors)))


def brute_force_neighbours(matrix, k):
    for query_id in range(0, len(matrix), 20):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        for rank, vec_id in enumerate(ranked_ids[:k], 1):
            yield query_id, rank, vec_id, float(scores[vec_id])


def test_probe_retrieves_all_codes_within_hamming_radius():
    vectors = np.random.default_rng(1).normal(size=(3000, 12))
    rotation = learn_rotation(vectors, 48, seed=0)
    codes = binary_codes(vectors, rotation)
    retrieved = []
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    for radius, candidates in enumerate(
        MultiIndex(vectors, rotation).probe(vectors[0])
    ):
        retrieved += candidates.tolist()
        assert sorted(retrieved) == np.flatnonzero(distances <= radius).tolist()
    assert sorted(retrieved) == list(range(len(vectors)))


def test_learned_rotation_reduces_quantization_error():
    sample = np.random.default_rng(2).normal(size=(500, 32))
    random_rotation, learned_rotation = (
        learn_rotation(sample, 32, 0, iterations) for iterations in (0, 30)
    )
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(32))
    assert (
        np.abs(sample @ learned_rotation).sum()
        > 1.03 * np.abs(sample @ random_rotation).sum()
    )


@pytest.mark.parametrize("shape", ["uneven norms", "clusters", "one crowd"])
def test_recall_across_multiple_shards_and_query_blocks(spark, shape):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(2400, 24))
    if shape == "uneven norms":
        matrix *= rng.lognormal(0, 1, (2400, 1))
    elif shape == "clusters":
        matrix = 0.3 * matrix + matrix[rng.integers(30, size=2400)] + 1
    else:
        matrix[::3] = matrix[0]
    vector_rows = list(enumerate(matrix.tolist()))
    vectors = table(spark, vector_rows)
    queries = table(spark, vector_rows[::20])
    exact_df = exact_neighbours(vectors, queries, 10, shard_rows=700, block_rows=50)
    assert_rows(exact_df, brute_force_neighbours(matrix, 10))
    approximate_df = nearest_neighbours(
        vectors, queries, 10, shard_rows=1300, block_rows=70
    )
    assert recall(approximate_df, exact_df) >= 0.95


def test_score_threshold_stops_search_before_distant_codes():
    vectors = np.random.default_rng(4).normal(size=(3000, 64))
    vectors[1:4] = vectors[0] + 0.1 * vectors[1:4]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = MultiIndex(vectors, learn_rotation(vectors, 128, seed=0))
    assert len(index.search(vectors[0], 20, margin=1.5)[0]) == 20
    assert sorted(index.search(vectors[0], 20, margin=1.5, floor=0.9)[0]) == [
        0,
        1,
        2,
        3,
    ]


def test_search_preserves_ties_and_fills_top_k_from_later_shards(spark):
    matrix = np.array([[1.0, row % 3] for row in range(60)])
    vector_rows = list(enumerate(matrix.tolist()))
    neighbours_df = nearest_neighbours(
        table(spark, vector_rows), table(spark, vector_rows[::20]), 12, shard_rows=8
    )
    assert_rows(neighbours_df, brute_force_neighbours(matrix, 12))


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 1]),
        (2, [2, -1]),
        (4, [-1, 0]),
        (5, [0.5]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    invalid_rows = [*enumerate(invalid_vectors, 10), (None, [9, 9])]
    neighbours_df = nearest_neighbours(
        table(spark, valid_rows + invalid_rows),
        table(spark, valid_rows[:2] + invalid_rows),
    )
    assert_rows(
        neighbours_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 5, 0.5), (0, 4, 4, -1.0)]
    )


def test_empty_tables(spark):
    empty = table(spark, [])
    single_row = table(spark, [(1, [1.0])])
    for vectors, queries in [
        (empty, empty),
        (empty, single_row),
        (single_row, empty),
        (single_row, single_row),
    ]:
        assert rows(nearest_neighbours(vectors, queries)) == []


def test_report_meets_recall_target(spark, data_root):
    sample = sorted(read_sample_rows(data_root, "embeddings", "sf0.1"))
    assert [vec_id for vec_id, _ in sample] == list(range(len(sample)))
    expected = {
        (row[0], row[2])
        for row in brute_force_neighbours(np.array([row[1] for row in sample]), 20)
    }
    actual = rows(embedding_neighbours(spark, str(data_root / "sf0.1")))
    assert len(actual) == len(expected)
    assert len(expected & {(row[0], row[2]) for row in actual}) >= 0.95 * len(expected)
