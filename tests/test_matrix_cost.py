"""Check that matrix operations compute within tasks and emit only aggregates and top-k rows."""

from itertools import combinations

import numpy as np
import pytest

from tests.support import assert_rows, create_df, plan_metrics, rows
from trendspark.analytics.movie_affinity import pairwise_cosine_similarity
from trendspark.models.recommendation import recommend
from trendspark.operators.gram import column_products
from trendspark.operators.low_rank import top_singular_vectors
from trendspark.operators.vector_search import find_top_matches
from trendspark.scratch import Scratch, materialize
from trendspark.session import temporary_settings


def test_pairs_below_min_cooccurrence_are_never_emitted(spark, monkeypatch):
    entries = [(0, column, 1.0) for column in range(400)]
    entries += [(row, column, 2.0) for row in range(1, 30) for column in range(6)]
    matrix_df = create_df(spark, "row bigint, column bigint, value double", entries)
    expected = [(a, b, 30, 117.0) for a, b in combinations(range(6), 2)]

    result_df = column_products(matrix_df, 400, len(entries), 2, entries_per_task=100)
    assert max(
        plan_metrics(result_df, "numOutputRows", "pythonNumRowsReceived")
    ) <= len(entries)
    assert_rows(result_df, expected)

    monkeypatch.setattr("trendspark.operators.tile_product._CHUNK_BYTES", 200)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        assert_rows(column_products(matrix_df, 400, len(entries), 2), expected)


def test_entries_are_shuffled_once_by_row_and_once_by_tile(spark):
    entries = [(row, column, 1.0) for row in range(20) for column in range(10)]
    matrix_df = create_df(spark, "row bigint, column bigint, value double", entries)
    result_df = column_products(matrix_df, 10, len(entries))
    assert len(plan_metrics(result_df, "shuffleBytesWritten")) == 2
    assert_rows(result_df, [(a, b, 20, 20.0) for a, b in combinations(range(10), 2)])


@pytest.mark.parametrize(
    "entries_per_task", [100, 1], ids=["one band", "several bands"]
)
def test_entries_with_null_row_or_column_are_ignored(spark, entries_per_task):
    entries = [
        (None, 0, 3.0),
        (None, 1, 3.0),
        (1, None, 3.0),
        (2, None, 3.0),
        (3, 1, 3.0),
    ]
    entries += [(1, 0, 0.1), (1, 1, 2.0), (1, 5, -4.0)]
    matrix_df = create_df(spark, "row bigint, column bigint, value double", entries)
    result_df = column_products(matrix_df, 6, len(entries), 1, entries_per_task)
    assert_rows(result_df, [(0, 1, 1, 0.2), (0, 5, 1, -0.4), (1, 5, 1, -8.0)])
    assert_rows(column_products(matrix_df.limit(0), 0, 0), [])


def test_bytes_sent_to_python_per_rating_are_bounded(spark):
    ratings = [(user, movie, 3.5) for user in range(5) for movie in range(200)]
    ratings_df = create_df(
        spark, "user_id bigint, movie_id bigint, rating double", ratings
    )
    pairs_df = pairwise_cosine_similarity(ratings_df, min_shared=5)
    assert max(plan_metrics(pairs_df, "pythonDataSent")) < 50 * len(ratings)


def test_rated_movies_are_filtered_within_vector_search(spark):
    rated_pairs = [(user, (user + n) % 40) for user in range(30) for n in range(25)]
    result_df = recommend(
        create_df(spark, "user_id bigint, movie_id bigint", rated_pairs), k=3, factors=2
    )

    assert plan_metrics(result_df, "pythonNumRowsReceived") == [30 * 3]
    recommended_pairs = {(user, movie) for user, _, movie, _ in rows(result_df)}
    assert len(recommended_pairs) == 30 * 3 and recommended_pairs.isdisjoint(
        rated_pairs
    )


def test_excluded_items_are_skipped_in_every_shard(spark, monkeypatch):
    monkeypatch.setattr("trendspark.operators.vector_search.TILE_ITEMS", 3)
    exclusions = [None, [9, 7, 99], [*range(1, 10)], [*range(10)]]
    query_rows = [(n, 0, [1.0], 2, items) for n, items in enumerate(exclusions)]
    item_rows = [(n, 0, [float(n)]) for n in range(10)]
    vector_schema = "cell int, vector array<double>"
    matches_df = find_top_matches(
        create_df(
            spark,
            f"query int, {vector_schema}, wanted int, barred array<int>",
            query_rows,
        ),
        create_df(spark, f"item int, {vector_schema}", item_rows),
    )
    assert_rows(
        matches_df.drop("score"),
        [(0, 1, 9), (0, 2, 8), (1, 1, 8), (1, 2, 6), (2, 1, 0)],
    )


def assert_matches_dense_decomposition(spark):
    """Compare the top singular vectors with a dense SVD on a rank-3 matrix with a few dense columns."""
    rng = np.random.default_rng(2)
    dense = np.zeros((12, 90))
    dense[:5, :40] = np.outer(rng.random(5), rng.random(40))
    dense[5:, 40:80] = np.outer(rng.random(7), rng.random(40))
    dense[:, 80:] = np.outer(rng.normal(size=12), rng.random(10))
    entries = [
        (f"#{tag}", word, dense[tag, word]) for tag, word in np.argwhere(dense).tolist()
    ]
    matrix_df = materialize(
        create_df(spark, "tag string, word bigint, weight double", entries)
    )

    vectors = dict(rows(top_singular_vectors(matrix_df, "tag", "word", 3, 2, spare=1)))
    actual, expected = (
        np.array([vectors[f"#{n}"] for n in range(12)]),
        np.linalg.svd(dense)[0][:, :3],
    )
    assert actual @ actual.T == pytest.approx(expected @ expected.T, abs=1e-8)


def test_svd_iterations_do_not_materialize_column_vectors(spark, monkeypatch):
    row_counts, original_write = set(), Scratch.write

    def write_and_record_count(scratch, df):
        stored_df = original_write(scratch, df)
        if "vector" in stored_df.columns:
            row_counts.add(stored_df.count())
        return stored_df

    monkeypatch.setattr(Scratch, "write", write_and_record_count)
    assert_matches_dense_decomposition(spark)
    assert row_counts == {12}


@pytest.mark.parametrize("longest", [10, 0], ids=["some columns", "all columns"])
def test_svd_includes_columns_exceeding_band_limit(spark, monkeypatch, longest):
    monkeypatch.setattr("trendspark.operators.banded.BAND_ENTRIES", 200)
    monkeypatch.setattr("trendspark.operators.banded.LONGEST_COLUMN", longest)
    assert_matches_dense_decomposition(spark)
