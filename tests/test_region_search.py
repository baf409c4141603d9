"""Tests that vectors are copied once per task that needs them, regardless of cell or entry count."""

import random

import numpy as np
import pytest

from tests.support import assert_rows, create_df, plan_metrics
from trendspark.operators.banded import BandedMatrix
from trendspark.operators.vector_search import find_top_matches
from trendspark.scratch import Scratch
from trendspark.session import temporary_settings

QUERY_SCHEMA = "query string, cell bigint, wanted int, vector array<double>"
ITEM_SCHEMA = "item string, cells array<bigint>, vector array<double>"


@pytest.fixture
def search(spark):
    """Return queries skewed toward one cell, items in 20 cells each, and brute-force matches."""
    rng = random.Random(3)

    def make_vector():
        return [float(rng.randint(-2, 2)) for _ in range(3)]

    queries = [
        (f"q{n}", max(0, 2 * (n - 24)), 1 + n % 4, make_vector()) for n in range(40)
    ]
    items = [
        (f"{'zé'[n % 2]}{n}", rng.sample(range(35), 20), make_vector())
        for n in range(300)
    ]
    expected = []
    for query, cell, k, query_vector in queries:
        ranked = sorted(
            (-np.dot(query_vector, v), item)
            for item, cells, v in items
            if cell in cells
        )
        expected += [
            (query, n, item, -neg_score)
            for n, (neg_score, item) in enumerate(ranked[:k], 1)
        ]
    return (
        create_df(spark, QUERY_SCHEMA, queries),
        create_df(spark, ITEM_SCHEMA, items),
        expected,
    )


def test_multi_cell_item_is_shuffled_once_per_region(search):
    queries_df, items_df, expected = search
    matches_df = find_top_matches(queries_df, items_df)
    assert max(plan_metrics(matches_df, "shuffleRecordsWritten")) == 40 + 300
    assert_rows(matches_df, expected)


def test_finds_all_matches_with_skewed_cells_and_streamed_items(search, monkeypatch):
    for name, size in {
        "REGION_QUERIES": 7,
        "REGION_ITEMS": 50,
        "TILE_ITEMS": 16,
    }.items():
        monkeypatch.setattr(f"trendspark.operators.vector_search.{name}", size)
    queries_df, items_df, expected = search
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    with temporary_settings(queries_df.sparkSession, small_batch_conf):
        assert_rows(find_top_matches(queries_df, items_df), expected)
    assert find_top_matches(queries_df.limit(0), items_df).isEmpty()
    assert find_top_matches(queries_df, items_df.limit(0)).isEmpty()


def test_band_size_grows_once_band_count_reaches_core_count(spark, monkeypatch):
    monkeypatch.setattr("trendspark.operators.banded.BAND_ENTRIES", 10)
    cores = spark.sparkContext.defaultParallelism
    matrix_df = spark.range(100 * cores).selectExpr(
        "0 AS row", "id AS column", "1D AS weight"
    )
    assert BandedMatrix.of(matrix_df, Scratch()).reach.count() == cores
