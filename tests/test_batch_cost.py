"""Tests that per-batch reads, shuffles and rewrites scale with batch size, not accumulated history."""

from datetime import date

import pytest

from tests.support import (
    assert_rows,
    timestamp_at,
    create_df,
    add_input_file,
    rows,
    make_tweet,
)
from trendspark.analytics.feed import parse_feed, tweets
from trendspark.analytics.subscriptions import candidate_join_keys, route_tweets
from trendspark.operators.skew import fits_broadcast
from trendspark.scratch import materialize
from trendspark.session import temporary_settings
from trendspark.sources.filesystem import Location
from trendspark.sources.lines import watch_feed
from trendspark.sources.replay import Replay
from trendspark.streaming.archive import TopicArchive
from trendspark.streaming.engagement import RetweetMatches
from trendspark.streaming.trends import BoardHistory, DeduplicatedTrend
from trendspark.streaming.windows import SlidingBoards

HOUR_MS = 3_600_000
TWEET_SCHEMA = (
    "line_id bigint, text string, lang string, longitude double, latitude double"
)


def process_batches(job, batches, first=0):
    for batch_id, batch_df in enumerate(batches, first):
        job.write_batch(job.transform(batch_df), batch_id)


@pytest.mark.parametrize("listed_slots, involved", [(2000, 3), (0, 4)])
def test_retweet_joins_only_its_original_tweet(spark, tmp_path, listed_slots, involved):
    now_ms = 500 * HOUR_MS
    history = [(n, None, n * HOUR_MS) for n in range(501)]
    history += [(1000 + n, 500, now_ms + n) for n in range(100)]
    new_retweets = [(2000, 0, now_ms + 200), (2001, 500, now_ms + HOUR_MS)]
    job = RetweetMatches(spark, str(tmp_path))
    job.listed_slots_limit = listed_slots
    schema = "tweet_id bigint, original_id bigint, posted_ms bigint"
    process_batches(
        job,
        [
            create_df(spark, schema, batch)
            for batch in (history, new_retweets, new_retweets)
        ],
    )

    assert job.involved_in(1).count() == involved
    assert rows(job.matches.read_batches([1, 2])) == [(500, 2001, HOUR_MS)]


def test_leaderboards_are_unchanged_when_batch_exceeds_listed_panes_limit(
    spark, tmp_path
):
    batches = [
        [(timestamp_at(minutes=20 * n), f"#{n % 3}") for n in range(start, 12, 2)]
        for start in (0, 1)
    ]
    leaderboards = []
    for limit in (2000, 2):
        job = SlidingBoards(spark, str(tmp_path / str(limit)))
        job.listed_panes_limit = limit
        process_batches(
            job,
            [
                create_df(spark, "sent_at timestamp, tweet_word string", batch)
                for batch in batches
            ],
        )
        leaderboards.append(rows(job.result()))
    assert leaderboards[0]
    assert_rows(*leaderboards)


def test_large_file_produces_single_complete_leaderboard(spark, tmp_path):
    lines_df = spark.range(40_000, numPartitions=8).selectExpr(
        "7 file_no", "'#a ' || sha(string(id))"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        replay = Replay.by_file(
            lines_df.toDF("file_no", "tweet"), "file_no", str(tmp_path)
        )
    job = BoardHistory(spark, str(tmp_path / "out"))
    job.replay(replay.stream(), str(tmp_path / "ck"), replay.release_next)
    assert len(list(tmp_path.glob("watched/*/part-*"))) > 2
    assert rows(job.boards.read_unmerged()) == [(7, 1, "#a", 40_000, 0)]


def test_deduplicated_trend_state_store_contains_no_text(spark, tmp_path):
    feed_df = watch_feed(
        spark, add_input_file(tmp_path / "feed", [make_tweet("#a", id=1)])
    )
    job = DeduplicatedTrend(spark, str(tmp_path / "out"))
    job.catch_up(tweets(parse_feed(feed_df)), str(tmp_path / "ck"))
    state_df = spark.read.load(str(tmp_path / "ck"), "statestore")
    assert (
        "tweet_id" in state_df.schema.simpleString()
        and "string" not in state_df.schema.simpleString()
    )


def test_compaction_rewrites_only_day_partitions_with_new_records(
    spark, tmp_path, monkeypatch
):
    def make_batch(offset, *days):
        return create_df(
            spark,
            "tweet_topic",
            [("t", d, offset, timestamp_at(days=d), b"\xff") for d in days],
        )

    def get_file_batch_ids():
        paths = sorted(
            archive.result().inputFiles(), key=lambda path: path.split("day=")[1]
        )
        return [path.split("batch_id=")[1][0] for path in paths]

    archive = TopicArchive(spark, str(tmp_path), compact_every=2)
    process_batches(
        archive, [make_batch(0, 0, 1), make_batch(1, 0, 1), make_batch(2, 0)]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "rename", lambda *_: 1 / 0)
        archive.compact()
    assert archive.result().count() == 5

    archive.compact()
    assert get_file_batch_ids() == ["2", "1"]
    process_batches(archive, [make_batch(3, 0)], first=3)
    assert get_file_batch_ids() == ["3", "1"]
    assert len(list(tmp_path.glob("*/batch_id=*/*/day=*"))) == 4
    assert_rows(
        archive.result().groupBy("day", "text").count(),
        [
            (date(2024, 2, day), "\N{REPLACEMENT CHARACTER}", n)
            for day, n in [(28, 4), (29, 2)]
        ],
    )


@pytest.mark.parametrize(
    "count, column, fits",
    [
        (1000, "md5(string(id % 3))", True),
        (2_400_000, "id % 3", False),
        (1000, "map(1, array(struct(repeat('x', 100000))))", False),
    ],
)
def test_fits_broadcast_does_not_underestimate_compressible_tables(
    spark, count, column, fits
):
    assert (
        fits_broadcast(materialize(spark.range(count).selectExpr(f"{column} AS x")))
        == fits
    )


def test_routing_shuffles_only_subscribed_keys(spark):
    tweets_df = create_df(
        spark, TWEET_SCHEMA, [(1, "a long text about rain", "en", 1.0, 2.0)]
    )
    subscribed_keys_df = create_df(
        spark, "key string", [("text:rai",), ("text:sun",), ("lang:en",)]
    )
    assert_rows(
        candidate_join_keys(tweets_df, subscribed_keys_df),
        [(1, "text:rai"), (1, "lang:en")],
    )


def test_thousands_of_subscriptions_are_routed_without_a_shuffle(spark, capsys):
    tweets_df = create_df(
        spark, TWEET_SCHEMA, [(1, "about 4321! and 77!", "en", None, None)]
    )
    filters_df = create_df(
        spark, "feed_filters", [(n, None, f" {n}!", None) for n in range(5000)]
    )
    routed_df = route_tweets(tweets_df, filters_df)
    assert_rows(routed_df.select("filter_id"), [(77,), (4321,)])
    routed_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
