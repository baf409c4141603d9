"""Tests for rating analytics, using hand-written rows and brute-force results."""

import math
import random
from collections import Counter
from datetime import date
from itertools import combinations, combinations_with_replacement

import pytest

from tests.support import assert_rows, create_df
from trendspark.analytics import movie_affinity, ratings

DAY_SECONDS = 86_400


def test_keeps_latest_rating_across_full_timestamp_range(spark):
    timestamps = [-(2**63), -(2**57) - 1, -(2**57), -1, 0, 2**58 - 1, 2**58, 2**63 - 1]
    data, expected = [], []
    for user, (earlier, later) in enumerate(
        combinations_with_replacement(timestamps, 2)
    ):
        data += [(user, 1, 5.0, earlier), (user, 1, 0.5, later), (user, 1, 3.7, later)]
        expected.append((user, 1, 5.0 if earlier == later else 0.5, later))
    data += [(None, 1, 4.0, 0), (0, 2, math.nan, 0), (0, 3, 4.0, None), (0, 4, 1e9, 0)]
    assert_rows(ratings.get_latest_ratings(create_df(spark, "ratings", data)), expected)


def test_summaries_include_unrated_and_unlisted_movies(spark):
    ratings_df = create_df(
        spark, "ratings", [(1, 1, 1.0, 0), (2, 1, 2.5, 0), (1, 9, 4.0, 0)]
    )
    movies_df = create_df(spark, "movies", [(1, "Rated", None), (2, "Unrated", None)])
    assert_rows(
        ratings.movie_summaries(ratings_df, movies_df),
        [
            (1, "Rated", 2, 1.75, 1.75, 1.5 / math.sqrt(2)),
            (2, "Unrated", 0, None, None, None),
            (9, None, 1, 4.0, 4.0, None),
        ],
    )


def test_surge_baseline_window_is_exactly_thirty_days(spark):
    data = [(None, 1, 1.0, 0)] * 31
    data += [
        (user, 1, None, day * DAY_SECONDS) for user in range(10) for day in (30, 31)
    ]
    data += [(0, 2, 1.0, 99 * DAY_SECONDS), (1, 2, 1.0, -1)]
    assert_rows(
        ratings.detect_surges(create_df(spark, "ratings", data)),
        [(1, date(1970, 1, 1), 31, 0, 0), (1, date(1970, 2, 1), 10, 10, 9)],
    )


@pytest.mark.parametrize("rating", [4.5, 3.7, 100.0])
def test_cosine_similarity_handles_off_scale_ratings_and_null_or_duplicate_keys(
    spark, rating
):
    data = [
        (1, 7, rating),
        (1, 8, 5.0),
        (2, 7, 0.5),
        (2, 8, 2.0),
        (2, 8, 2.0),
        (3, 8, 1.0),
    ]
    data += [(None, 7, 3.0), (None, 8, 3.0), (1, None, 4.0)]
    df = create_df(spark, "user_id bigint, movie_id bigint, rating double", data)
    cosine = (rating * 5 + 2) / math.hypot(rating, 0.5, 3) / math.hypot(5, 2, 2, 1, 3)
    assert_rows(
        movie_affinity.pairwise_cosine_similarity(df, 2),
        [(7, 8, 3, cosine), (8, 7, 3, cosine)],
    )


def test_similar_movies_is_empty_without_ratings(spark):
    assert_rows(movie_affinity.similar_movies(create_df(spark, "ratings", [])), [])


def test_frequent_movie_sets_match_brute_force_counts(spark):
    rng = random.Random(13)
    baskets = [sorted(rng.sample(range(5, 14), rng.randint(1, 7))) for _ in range(40)]
    baskets += [[8, 9, 10, 11, 12]] * 20
    support = Counter(
        ids
        for basket in baskets
        for size in range(2, 8)
        for ids in combinations(basket, size)
    )
    likes = [
        (user, movie, 4.0, 0) for user, basket in enumerate(baskets) for movie in basket
    ]
    below_threshold = [(user, 99, 3.5, 0) for user in range(60)]
    assert_rows(
        movie_affinity.frequent_movie_sets(
            create_df(spark, "ratings", likes + below_threshold)
        ),
        [
            (",".join(map(str, ids)), len(ids), count)
            for ids, count in support.items()
            if count >= 5
        ],
    )
