"""Tests for tweet feed parsing, filtering and thread reconstruction. All input is synthetic."""

import json
import math
import random

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    create_df,
    number_lines,
    rows,
    make_tweet,
)
from trendspark.analytics.feed import parse_feed, rejects, tweets
from trendspark.analytics.subscriptions import (
    INDIA,
    BoundingBox,
    Subscription,
    route_tweets,
)
from trendspark.analytics.threads import rebuild_threads
from trendspark.plans.common import read_feed
from trendspark.plans.feed import FEED_FILTER_ROUTING_SQL
from trendspark.session import LAST_JSON_KEY_WINS
from trendspark.sources.tables import read_table

REJECTED_LINES = {
    "blank": [None, "", " \t\r\n"],
    "bad_json": [
        "not json",
        '{"text": "a"',
        '{"text": "a"} x',
        '{"text": "a"}{"text": "b"}',
        '{"text": "a"},{"text": "b"}',
        '{"text": "a"}]',
        '{"text": "a",}',
        "{'text': 'a'}",
        '{"text": "raw\ttab"}',
        '{"text": "a", "n": NaN}',
        '{"text": "a", "n": 01}',
        '{"text": "a", "text": "b"',
        '{"text": "a", "text": "b"}] x',
        '{"text": "a", "text": NaN}',
        '{"text": "a", "text": \'b\'}',
        " ",
    ],
    "not_object": ["[1]", "[]", '"text"', "5", "true", "null", '[{"text": "a"}]'],
    "no_text": [
        "{}",
        '{"Text": "a"}',
        '{"limit": {"track": 5}}',
        '{"user": {"text": "a"}}',
    ],
    "text_not_string": [
        '{"text": null}',
        '{"text": 5}',
        '{"text": true}',
        '{"text": ["a"]}',
        '{"text": {"a": 1}}',
        '{"text": "a", "text": 1}',
    ],
}


@pytest.fixture(params=["true", "false"], ids=["repeats allowed", "repeats forbidden"])
def session(spark, request):
    """Return an isolated session for each value of the duplicate JSON key setting."""
    isolated_session = spark.newSession()
    isolated_session.conf.set(LAST_JSON_KEY_WINS, request.param)
    return isolated_session


def parse_lines(spark, lines):
    return parse_feed(
        create_df(
            spark,
            "tweet_feed",
            [(n, timestamp_at(), line) for n, line in number_lines(lines)],
        )
    )


def collect_column(df, col_name):
    return [value for (value,) in rows(df.orderBy("line_id").select(col_name))]


def point_fields(longitude, latitude):
    return {"coordinates": {"coordinates": [longitude, latitude]}}


def test_rejected_lines_have_expected_reason(session):
    expected = [
        (reason, line) for reason, lines in REJECTED_LINES.items() for line in lines
    ]
    rejected_df = rejects(parse_lines(session, [line for _, line in expected]))
    assert_rows(rejected_df.select("reason", "line"), expected)


def test_parsed_text_matches_json_loads(session):
    lines = [
        '{"text": ""}',
        ' \t{"text" : "padded"}\r',
        '{"text": "x", "text": "last"}',
        '{"text": 1, "user": {"id": 1, "id": 2}, "text": "last"}',
        r'{"text": "a\nb \"c\" \\ \/ é 😀 \u0000"}',
        '{"text": "нет 😀"}',
        json.dumps({"text": "long " * 200_000}),
    ]
    expected = [json.loads(line)["text"] for line in lines]
    assert collect_column(tweets(parse_lines(session, lines)), "text") == expected


def test_parsing_duplicate_keys_leaves_session_config_unchanged(session):
    original_conf = session.conf.getAll
    assert collect_column(
        parse_lines(session, ['{"text": "x", "text": "last"}']), "text"
    ) == ["last"]
    assert session.conf.getAll == original_conf


def test_rejects_line_exceeding_parser_limits(session):
    line_expr = """concat('{"text": "x", "text": "', repeat('a', 20000001 + id), '"}') AS line"""
    lines_df = session.range(1).selectExpr(
        "id AS line_id", "now() AS received_at", line_expr
    )
    assert collect_column(parse_feed(lines_df), "reason") == ["bad_json"]


def test_invalid_field_values_parse_as_null(spark):
    ids = [2**63 - 1, -(2**63), 2**63, "7", 7.0, True, None, [7]]
    assert collect_column(
        parse_lines(spark, [make_tweet("", id=value) for value in ids]), "tweet_id"
    ) == [
        *ids[:2],
        *[None] * 6,
    ]
    timestamps = ["0", "0000000000012", 5, "", "-1", "1\n", "١", "12345678901234"]
    lines = [make_tweet("", timestamp_ms=value) for value in timestamps]
    assert collect_column(parse_lines(spark, lines), "posted_ms") == [
        0,
        12,
        *[None] * 6,
    ]


def test_coordinates_require_exactly_two_numbers(spark):
    points = [
        [1, 2.5],
        [1e300, 0],
        [1],
        [1, 2, None],
        [1, "2"],
        [1, None],
        [1, True],
        {"0": 1},
    ]
    lines = [make_tweet("", coordinates={"coordinates": point}) for point in points]
    assert collect_column(parse_lines(spark, lines), "longitude") == [
        1.0,
        1e300,
        *[None] * 6,
    ]


@pytest.mark.parametrize(
    ("subscription", "expected"),
    [
        (Subscription(), [1, 2]),
        (Subscription(lang=None), [1, 2, 3]),
        (Subscription(keyword=""), [1, 2, 4]),
        (Subscription(boxes=(INDIA, BoundingBox(0, 0, 1, 1))), [1, 2, 5]),
        (Subscription(None, None, ()), [1, 2, 3, 4, 5, 6]),
    ],
)
def test_subscription_requires_all_conditions_to_match(spark, subscription, expected):
    lines = [
        make_tweet("#inside"),
        make_tweet("on the #edge", **point_fields(INDIA.east, INDIA.south)),
        make_tweet("#language", lang="EN"),
        make_tweet("no keyword"),
        make_tweet("#elsewhere", **point_fields(0, 0)),
        make_tweet("#nowhere", coordinates=None),
    ]
    assert (
        collect_column(
            parse_lines(spark, lines).filter(subscription.matches()), "line_id"
        )
        == expected
    )


def test_join_based_routing_matches_sql(spark, sample_dir):
    filters_df = read_table(spark, sample_dir, "feed_filters")
    routed_df = route_tweets(
        tweets(read_feed(spark, sample_dir)), filters_df, inline_limit=0
    )
    assert_matches_sql(routed_df.drop("text"), FEED_FILTER_ROUTING_SQL, sample_dir)


def test_bounding_box_with_nan_edge_matches_nothing(spark):
    boxes = [INDIA._asdict() | {edge: math.nan} for edge in BoundingBox._fields]
    filters_df = create_df(
        spark, "feed_filters", [(1, None, None, boxes), (2, None, None, None)]
    )
    assert rows(
        route_tweets(tweets(parse_lines(spark, [make_tweet("a")])), filters_df)
    ) == [(2, 1, "a")]


def test_threads_match_naive_parent_traversal(spark, no_broadcasts):
    rng = random.Random(1)
    parents = {n: n - 1 for n in range(1, 70)}
    parents |= {n: 1 for n in range(70, 170)}
    parents |= {n: rng.choice([None, rng.randrange(170, 260)]) for n in range(170, 250)}
    parents |= {300: 301, 301: 302, 302: 300, 303: 302, 304: 304}

    def find_root_and_depth(tweet_id):
        for depth in range(len(parents)):
            if parents[tweet_id] not in parents:
                return tweet_id, depth
            tweet_id = parents[tweet_id]
        return None, None

    roots_and_depths = {tweet_id: find_root_and_depth(tweet_id) for tweet_id in parents}
    roots = [root for root, _ in roots_and_depths.values()]
    edges = [(0, *edge) for edge in parents.items()] + [(1, 5, None), (2, None, 5)]
    threads_df = rebuild_threads(
        create_df(spark, "line_id long, tweet_id long, reply_to_id long", edges)
    )
    expected = [
        (n, root, depth, root and roots.count(root))
        for n, (root, depth) in roots_and_depths.items()
    ]
    assert_rows(threads_df, expected)
