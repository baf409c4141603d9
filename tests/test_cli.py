"""Tests for the CLI subcommands: argument parsing, console output and persisted results."""

import shlex
import subprocess
import sys
from pathlib import Path

import pytest

from tests.support import (
    arrow_table,
    assert_rows,
    timestamp_at,
    create_df,
    add_input_file,
    rows,
    make_tweet,
)
from trendspark.analytics.rating_exports import RatingStore
from trendspark.cli import build_parser
from trendspark.session import temporary_settings
from trendspark.sources.broker import StoredTopic
from trendspark.streaming.ingest import TweetTable
from trendspark.streaming.trends import HashtagTrend

FEED = [
    make_tweet("#One #two", id=1, timestamp_ms="1000", user={"id": 7}),
    make_tweet(
        "RT #one", id=2, timestamp_ms="3000", user={"id": 7}, retweeted_status={"id": 1}
    ),
    make_tweet("#autre", lang="fr", coordinates={"coordinates": [-2, 48]}),
    "noise",
]


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the last table printed."""

    def run(cmd: str) -> list[list[str]]:
        args = build_parser().parse_args(shlex.split(cmd.replace("@", f"{tmp_path}/")))
        args.run(spark, args)
        output_lines = capsys.readouterr().out.strip().split("\n\n")[-1].splitlines()
        return [
            [cell.strip() for cell in row.split("|")[1:-1]]
            for row in output_lines
            if row[0] == "|"
        ]

    return run


def test_module_entry_point_streams_to_console(tmp_path):
    hashtag = "#a-tag-of-well-over-twenty-characters"
    input_dir = add_input_file(tmp_path / "tweets", [f"#b {hashtag} {hashtag}"])
    command_args = [
        "--folder",
        input_dir,
        "--checkpoint",
        str(tmp_path / "checkpoint"),
        "--once",
    ]
    session_args = ["--master", "local[2]", "--shuffle-partitions", "2"]
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "trendspark",
            *session_args,
            "hashtag-trend",
            *command_args,
        ],
        cwd=Path(__file__).parent.parent,
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    assert result.stdout.index(f"|{hashtag}|2") < result.stdout.index("|#b")


def test_rating_histogram_skips_the_header_of_every_file(command, tmp_path):
    header = "userId,movieId,rating,timestamp"
    add_input_file(tmp_path / "export", [header, "1,2,3.5,9", "1,29,3.5,9"])
    add_input_file(tmp_path / "export", [header, "2,3,,1", "2,4,0.5,2"])
    assert command("rating-histogram @export")[1:] == [
        ["NULL", "1"],
        ["0.5", "1"],
        ["3.5", "2"],
    ]


def test_popular_heroes_drops_unmatched_ids_and_returns_one_row_per_name(
    command, tmp_path
):
    add_input_file(tmp_path / "graph", ["1 2 3 ", "2 1", "1 5", "9 1 2 3 4 5", "3", ""])
    add_input_file(
        tmp_path / "names",
        ['1 "A NAME OF OVER TWENTY LETTERS"', "2", '1 "DUP"', "7 noquote"],
    )
    assert command("popular-heroes @graph @names")[1:] == [
        ["1", "4", "A NAME OF OVER TWENTY LETTERS"],
        ["1", "4", "DUP"],
        ["2", "1", "NULL"],
    ]


def test_word_count_limits_printed_rows_and_writes_full_result(
    spark, command, tmp_path
):
    add_input_file(tmp_path / "book", ["a b, c", "a"])
    assert (
        len(command("word-count @book --first-field --rows 1 --output @counts")[1:])
        == 1
    )
    assert_rows(spark.read.parquet(str(tmp_path / "counts")), [("a", 2), ("b", 1)])


def test_report_runs_by_name(command, sample_dir):
    assert command(f"report hero_most_popular {sample_dir}")[0] == [
        "hero_id",
        "total_friends",
        "hero_name",
    ]


def test_rating_exports_are_loaded_and_merged(command, tmp_path):
    add_input_file(
        tmp_path / "exports",
        arrow_table("rating_csv", [(1, 1, "1,1,2,9"), (2, 1, "1,1")]),
    )
    add_input_file(
        tmp_path / "seed", arrow_table("ratings", [(1, 1, 4.0, 5), (1, 2, 4.0, 5)])
    )
    assert command("load-ratings @exports --store @ledger")[1:] == [
        ["bad_shape", "1"],
        ["ok", "1"],
    ]
    merge_output = command("merge-ratings @exports --store @store --seed @seed")
    assert merge_output[1:] == [["kept", "1"], ["updated", "1"]]


def test_route_feed_partitions_output_by_subscription(spark, command, tmp_path):
    add_input_file(
        tmp_path / "feed",
        arrow_table("tweet_feed", [(n, timestamp_at(), x) for n, x in enumerate(FEED)]),
    )
    add_input_file(
        tmp_path / "filters", arrow_table("feed_filters", [(5, "fr", None, None)])
    )
    command("route-feed @feed @filters --output @out")
    assert rows(spark.read.parquet(f"{tmp_path}/out/subscriptions/filter_id=5")) == [
        (2, "#autre")
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out/rejects")) == [
        (3, "bad_json", "noise")
    ]


def test_load_merge_and_route_accept_raw_files(spark, command, tmp_path):
    add_input_file(
        tmp_path / "exports",
        ["userId,movieId,rating,timestamp", "1,1,2,9", "1,1,3,9", "1,1"],
    )
    for _ in range(2):
        load_output = command("load-ratings @exports --store @ledger")
        assert load_output[1:] == [["bad_shape", "1"], ["header", "1"], ["ok", "2"]]
    command("merge-ratings @exports --store @store")
    assert rows(RatingStore(spark, f"{tmp_path}/store").read()) == [
        (1, 1, 3.0, 9, "inserted")
    ]

    add_input_file(tmp_path / "feed", FEED)
    add_input_file(
        tmp_path / "filters", arrow_table("feed_filters", [(5, "fr", None, None)])
    )
    command("route-feed @feed @filters --output @out")
    assert rows(spark.read.parquet(f"{tmp_path}/out/subscriptions")) == [
        (3, "#autre", 5)
    ]


def test_redelivery_order_is_preserved_within_file(spark, command, tmp_path):
    deliveries = [
        make_tweet(text, id=n) for text in ("#old", "#new") for n in range(100)
    ]
    add_input_file(tmp_path / "feed", deliveries + deliveries[-1:] * 3)
    add_input_file(tmp_path / "feed", deliveries[-1:])
    feed_args = "--feed @feed --files-per-batch 1 --once"
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        command(f"tweet-table {feed_args} --output @table --checkpoint @ck1")
        command(
            f"feed-to-topic {feed_args} --output @relay --checkpoint @ck2 --topic-store @ --topic t"
        )
        trend_output = command(
            f"deduplicated-trend {feed_args} --output @trend --checkpoint @ck3 --rows 5"
        )

    assert trend_output[1:] == [["#old", "100", "0"]]
    assert (
        rows(TweetTable(spark, f"{tmp_path}/table").result().select("text"))
        == [("#new",)] * 100
    )
    keys_df = (
        StoredTopic(spark, f"{tmp_path}/t", "t")
        .read()
        .selectExpr("bigint(string(key))")
    )
    assert_rows(keys_df, zip([*range(1, 204), 2**36 + 1]))


def test_hashtag_trend_reads_one_file_per_batch_and_skips_processed_files(
    spark, command, tmp_path
):
    cmd = "hashtag-trend --folder @tweets --checkpoint @checkpoint --output @out --once"
    add_input_file(tmp_path / "tweets", ["a #Foo b #foo", "plain"])
    add_input_file(tmp_path / "tweets", ["#bar, #foo"])
    assert command(cmd)[1:] == [["#foo", "3"], ["#bar,", "1"]]
    add_input_file(tmp_path / "tweets", ["#BAR x", ""])
    assert command(cmd)[1:] == [["#foo", "3"], ["#bar", "1"], ["#bar,", "1"]]
    assert HashtagTrend(spark, f"{tmp_path}/out").counts.next_batch_id() == 3


@pytest.mark.parametrize("listed_files", [10, 0], ids=["short backlog", "long backlog"])
def test_handover_does_not_double_count_files(
    command, tmp_path, monkeypatch, listed_files
):
    monkeypatch.setattr(
        "trendspark.streaming.handover.Backlog.listed_files_limit", listed_files
    )
    cmd = "trend-handover --folder '@my tweets' --checkpoint @checkpoint --output @out --once"
    add_input_file(tmp_path / "my tweets", ["#a #a #b"])
    command(cmd)
    add_input_file(tmp_path / "my tweets", ["#a"])
    assert command(cmd)[1:] == [["#a", "2", "1", "3"], ["#b", "1", "0", "1"]]


def test_rolling_files_do_not_split_tweets_or_modify_existing_files(command, tmp_path):
    def read_output_files():
        return {
            path: path.read_bytes() for path in tmp_path.glob("out/tweets/*/part-*")
        }

    cmd = "feed-to-files --feed @feed --output @out --checkpoint @ck --tweets-per-file 2 --once"
    add_input_file(tmp_path / "feed", [make_tweet("#é\nsecond line")] * 5 + ["noise"])
    command(cmd)
    first_run_files, tweet_bytes = read_output_files(), "#é\nsecond line\n".encode()
    assert sorted(first_run_files.values()) == [
        tweet_bytes,
        tweet_bytes * 2,
        tweet_bytes * 2,
    ]

    add_input_file(tmp_path / "feed", [make_tweet("#later")])
    command(cmd)
    assert [
        content for _, content in read_output_files().items() ^ first_run_files.items()
    ] == [b"#later\n"]


def test_feed_to_topic_applies_filter_arguments(spark, command, tmp_path):
    add_input_file(tmp_path / "feed", FEED)
    command(
        "feed-to-topic --feed @feed --output @out --checkpoint @ck --once --topic-store @topics"
        " --topic french --lang fr --keyword autre --box -5 42 8 51"
    )
    records_df = StoredTopic(spark, f"{tmp_path}/topics/french", "french").read()
    assert rows(records_df.select("topic", "payload")) == [("french", b"#autre")]


def test_trend_board_resumes_both_stages_from_checkpoint(command, tmp_path):
    cmd = "trend-board --feed @feed --topic-store @topics --output @out --checkpoint @ck --once"
    add_input_file(tmp_path / "feed", FEED)
    assert command(cmd)[1:] == [["1", "#one", "2"], ["2", "#two", "1"]]
    add_input_file(tmp_path / "feed", [make_tweet("#two #two")])
    assert command(cmd)[1:] == [["1", "#two", "3"], ["2", "#one", "2"]]


@pytest.mark.parametrize(
    ("line", "last_cells"),
    [
        ("word-count-stream --folder @text --output @out", ["a", "2"]),
        ("topic-trend --topic-store @topics --output @out", ["#a", "2"]),
        ("publish-trend --topic-store @topics", ["hashtags", "{#a, 2}"]),
        ("window-counts --topic-store @topics --output @out", ["#a", "2"]),
        ("sliding-boards --topic-store @topics --output @out", ["1", "#a", "2"]),
        ("heavy-hitters --topic-store @topics --output @out", ["#a", "2", "2"]),
        ("late-records --topic-store @topics --output @out", ["sent_at", "lag_ms"]),
        (
            "archive-topics --topic-store @topics --topic x,india-tweets --output @out",
            ["#a #A"],
        ),
        ("tweet-table --feed @feed --output @out", ["77.5", "28.5"]),
        ("author-sessions --feed @feed --output @out", ["2"]),
        ("retweet-matches --feed @feed --output @out", ["1", "2", "2000"]),
        ("deduplicated-trend --feed @feed --output @out", ["#two", "1", "0"]),
        ("board-history --files @files --output @out", ["4", "1", "#a", "10"]),
        ("milestones --files @files --output @out", ["#a", "10", "4", "1"]),
        ("word-upsert --files @files --output @out", ["#a", "10", "4", "4"]),
        (
            "genre-histogram --ratings @ratings --movies @movies --output @out",
            ["X", "4.0", "1"],
        ),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "prints",
)
def test_streaming_command(spark, command, tmp_path, line, last_cells):
    add_input_file(tmp_path / "text", ["a a"])
    add_input_file(tmp_path / "feed", FEED)
    add_input_file(
        tmp_path / "files", arrow_table("tweet_files", [(1, 4, " ".join(["#a"] * 10))])
    )
    add_input_file(tmp_path / "ratings", arrow_table("ratings", [(1, 1, 4.0, 5)]))
    add_input_file(tmp_path / "movies", arrow_table("movies", [(1, "Title", "X")]))
    topic = StoredTopic(spark, f"{tmp_path}/topics/india-tweets", "india-tweets")
    topic.publish(create_df(spark, "payload binary", [(b"#a #A",)]), 0)
    output = command(f"{line} --checkpoint @ck --once --rows 20")
    assert output[-1][-len(last_cells) :] == last_cells


def test_topic_poll_interval_defaults_to_three_minutes_and_is_configurable():
    argv = ["topic-trend", "--brokers", "broker.example:9092", "--checkpoint", "folder"]
    assert build_parser().parse_args(argv).interval == "180 seconds"
    assert (
        build_parser().parse_args([*argv, "--interval", "5 seconds"]).interval
        == "5 seconds"
    )


def test_socket_argument_requires_host_and_port():
    argv = ["word-count-stream", "--checkpoint", "folder", "--socket"]
    assert build_parser().parse_args([*argv, "lines.example:99"]).socket == (
        "lines.example",
        99,
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args([*argv, "lines.example"])
