"""Compare sketch and summary estimates with exact counts."""

import math
import random
from collections import Counter
from datetime import date

import pytest

from tests.support import arrow_table, timestamp_at, create_df, add_input_file, rows
from trendspark.analytics import hashtags, ratings, words
from trendspark.sources.tables import stream_parquet
from trendspark.streaming.heavy_hitters import HeavyHitters


def test_vocabulary_sizes(spark):
    books = [(n, 1, f"w{n} W{n}, w{n + 1}") for n in range(20_000)]
    books += [(n, 2, f"w{n}") for n in range(15_000, 30_000)]
    books += [(0, 3, "Ünï ünï"), (1, 3, None), (2, 4, "..."), (3, 5, None)]
    result = rows(words.vocabulary_sizes(create_df(spark, "book_lines", books)))
    assert {book: total for book, total, _ in result} == {
        1: 60_000,
        2: 15_000,
        3: 2,
        None: 75_002,
    }
    exact = {1: 20_001, 2: 15_000, 3: 1, None: 30_001}
    assert {book: distinct for book, _, distinct in result} == pytest.approx(
        exact, rel=0.03
    )


def test_audience_sketches_merge_across_runs(spark):
    def build_sketches(posts):
        schema = "received_at timestamp, author_id bigint, text string"
        return hashtags.audience_sketches(create_df(spark, schema, posts))

    first_run = [
        (timestamp_at(hours=23), author, "#Big #big") for author in range(6000)
    ]
    second_run = [
        (timestamp_at(hours=author % 2 * 48), author, "#big")
        for author in range(4000, 12_000)
    ]
    second_run += [
        (timestamp_at(), None, "#anonymous"),
        (timestamp_at(), 1, "#small"),
        (timestamp_at(), 1, "#small"),
    ]
    growth = rows(
        hashtags.audience_growth(
            build_sketches(first_run).union(build_sketches(second_run))
        )
    )
    assert {(tag, day): counts for tag, day, *counts in growth} == {
        ("#big", date(2024, 2, 28)): pytest.approx([9000, 9000], rel=0.03),
        ("#big", date(2024, 3, 1)): pytest.approx([4000, 12_000], rel=0.03),
        ("#small", date(2024, 2, 28)): [1, 1],
    }


def test_activity_quantiles_are_within_rank_error(spark):
    rng = random.Random(6)
    data = [
        (int(rng.paretovariate(0.3)), rng.randrange(3000), None, None)
        for _ in range(30_000)
    ]
    data += [(None, 1, 4.0, 0), (1, None, 4.0, 0)] * 3
    counts = {
        subject: sorted(
            Counter(row[index] for row in data if row[index] is not None).values()
        )
        for index, subject in enumerate(["user", "movie"])
    }
    result = rows(ratings.activity_quantiles(create_df(spark, "ratings", data)))
    assert len(result) == 2 * len(ratings.ACTIVITY_PERCENTILES)
    for subject, percentile, id_count, value in result:
        assert id_count == len(counts[subject])
        min_rank = math.floor((percentile / 100 - 0.001) * id_count)
        max_rank = math.ceil((percentile / 100 + 0.001) * id_count)
        assert value in counts[subject][min_rank - 1 : max_rank]


def test_heavy_hitters_stay_within_error_bounds_across_restarts(spark, tmp_path):
    batches = [
        ["#early"] * 500 + ["#steady"] * 150,
        [f"#noise{n % 80}" for n in range(1600)] + ["#steady"] * 150,
        [f"#rare{n}" for n in range(1000)] + ["#steady"] * 150 + ["#late"] * 450,
    ]
    for tags in batches:
        input_dir = add_input_file(
            tmp_path / "input", arrow_table("tweet_word string", zip(tags))
        )
        job = HeavyHitters(spark, str(tmp_path / "output"), counters=49, one_in=20)
        stream_df = stream_parquet(spark, input_dir, "tweet_word string")
        result = rows(job.catch_up(stream_df, str(tmp_path / "checkpoint")))
        assert job.summary.read().count() <= 50

    exact = Counter(tag for tags in batches for tag in tags)
    assert sorted(tag for tag, _, _ in result) == ["#early", "#late", "#steady"]
    for tag, estimate, total in result:
        assert total == exact.total()
        assert exact[tag] - total / 50 <= estimate < exact[tag]
