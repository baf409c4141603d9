"""Report tests on small synthetic datasets with hand-computed expected results."""

import json
from datetime import date, timezone

import pytest

from tests.support import (
    assert_rows,
    timestamp_at,
    number_lines,
    rows,
    make_tweet,
    write_tables,
)
from trendspark.plans.catalog import REPORTS


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: REPORTS[name](spark, write_tables(tmp_path, **tables))


def feed(*timed_lines):
    """Build feed rows from ``(arrival offset in seconds, line)`` pairs."""
    return [
        (n, timestamp_at(seconds=seconds), line)
        for n, (seconds, line) in number_lines(timed_lines)
    ]


def make_user_tweet(
    text, tweet_id=None, author_id=None, second=None, followers=None, **fields
):
    if second is not None:
        posted_at = timestamp_at(seconds=second).replace(tzinfo=timezone.utc)
        fields["timestamp_ms"] = str(round(1000 * posted_at.timestamp()))
    return make_tweet(
        text,
        id=tweet_id,
        user={"id": author_id, "followers_count": followers},
        **fields,
    )


def test_hourly_health(report):
    lines = feed(
        (10, make_user_tweet("a", 1, second=4)),
        (20, make_user_tweet("a", 1, second=4)),
        (30, make_user_tweet("no id")),
        (40, '{"limit": {}}'),
        (50, '{"delete": 1}'),
        (3600, make_user_tweet("a", 1, second=3601)),
        (7200, None),
    )
    assert_rows(
        report("feed_hourly_health", tweet_feed=lines),
        [
            (timestamp_at(), 3, 1, 1, 1, 16_000),
            (timestamp_at(hours=1), 1, 1, 0, 0, -1000),
        ]
        + [(timestamp_at(hours=2), 0, 0, 0, 1, None)],
    )


def test_delay_profile(report):
    lines = feed(
        *((delay, make_user_tweet("a", second=0)) for delay in (-3, 1, 1.001, 2, 5)),
        (9, make_user_tweet("a")),
    )
    result = report("feed_delay_profile", tweet_feed=lines)
    assert_rows(result, [(1, 2, 0.4), (2, 2, 0.8), (8, 1, 1.0)])


def test_most_mentioned(report):
    posts = [
        make_user_tweet("@Bo @bo @al", 1, 7),
        make_user_tweet("@al", 2, 7),
        make_user_tweet("@al", 3, 7),
        make_user_tweet("hi @BO", 4, 8),
    ]
    posts += [
        posts[0],
        make_user_tweet("me@al.test", 5, 9),
        make_user_tweet("@al", 6, 9, retweeted_status={"id": 2}),
    ]
    result = report("tweet_most_mentioned", tweet_feed=feed(*enumerate(posts)))
    assert_rows(result, [(1, "bo", 2, 2), (2, "al", 1, 3)])


def test_most_retweeted(report):
    retweets = [
        (11, 7, 2),
        (11, 7, 2),
        (12, 7, 2),
        (13, None, 1),
        (None, 8, 1),
        (14, 8, 3),
    ]
    posts = [
        make_user_tweet("RT", tweet_id, author_id, retweeted_status={"id": original_id})
        for tweet_id, author_id, original_id in retweets
    ]
    result = report(
        "tweet_most_retweeted",
        tweet_feed=feed(*enumerate([*posts, make_user_tweet("a", 1)])),
    )
    assert_rows(result, [(1, 2, 2, 1, False), (2, 1, 1, 0, True), (3, 3, 1, 1, False)])


def test_schema_profile(report):
    nested_json = (
        '{"a": [1, 2.5, null, [true]], "d": {"e": {"f": {"g": {"h": {"i": "x"}}}}}}'
    )
    lines = feed(
        *number_lines(
            [nested_json, '{"a": 1, "\\u0061": "x", "d.e": {}}', "[1]", "{", None]
        )
    )
    seen_in_both, seen_in_first, seen_in_second = [
        (timestamp_at(seconds=a), timestamp_at(seconds=b))
        for a, b in [(1, 2), (1, 1), (2, 2)]
    ]
    singleton_fields = [
        ("$.a", "array"),
        ("$.a[]", "null"),
        ("$.a[]", "array"),
        ("$.a[][]", "boolean"),
    ]
    singleton_fields += [
        (path, "object") for path in ("$.d", "$.d.e.f", "$.d.e.f.g", "$.d.e.f.g.h")
    ]
    assert_rows(
        report("feed_schema_profile", tweet_feed=lines),
        [
            ("$", "object", 2, 2, 1.0, *seen_in_both),
            ("$.d.e", "object", 2, 2, 1.0, *seen_in_both),
            ("$.a", "string", 1, 1, 0.5, *seen_in_second),
            ("$.a[]", "number", 2, 1, 0.5, *seen_in_first),
            ("$.d.e.f.g.h.i", "string", 1, 1, 0.5, *seen_in_first),
            *((*field, 1, 1, 0.5, *seen_in_first) for field in singleton_fields),
        ],
    )


def test_withheld_tweets(report):
    notices = [(1, 0, 5), (2, 0, 1), (1, 1, 4), (1, 1, 9), (1, 2, "12")]
    lines = [
        (connection_no, timestamp_at(hours=hour), json.dumps({"limit": {"track": n}}))
        for connection_no, hour, n in notices
    ]
    lines += [(1, timestamp_at(), make_user_tweet("a"))] * 2
    result = report(
        "feed_withheld_tweets",
        connection_lines=[(n, *x) for n, x in number_lines(lines)],
    )
    assert_rows(
        result,
        [
            (timestamp_at(), 2, 2, 6, 0.75),
            (timestamp_at(hours=1), 2, 0, 4, 1.0),
            (timestamp_at(hours=2), 0, 0, 0, None),
        ],
    )


def test_cohort_retention(report):
    user_days = [(1, 0), (1, 5), (1, 60), (2, 30), (3, 31), (None, 99), (4, -1)]
    ratings = [(user, None, None, day * 86_400) for user, day in user_days]
    january = date(1970, 1, 1)
    february = date(1970, 2, 1)
    assert_rows(
        report("rating_cohort_retention", ratings=ratings),
        [(january, 0, 2, 2, 1.0), (january, 1, 2, 0, 0.0), (january, 2, 2, 1, 0.5)]
        + [(february, 0, 1, 1, 1.0), (february, 1, 1, 0, 0.0)],
    )


def test_life_cycle(report):
    hourly_payloads = [
        (0, b"#a"),
        (1, b"#A " * 4),
        (5, b"#a " * 4),
        (9, b"#a #a"),
        (9, b"#rare " * 9),
    ]
    records = [
        ("india-tweets", 0, n, timestamp_at(hours=h, minutes=5), x)
        for n, (h, x) in number_lines(hourly_payloads)
    ]
    assert rows(report("hashtag_life_cycle", tweet_topic=records)) == [
        (
            "#a",
            11,
            4,
            timestamp_at(),
            timestamp_at(hours=1),
            4,
            timestamp_at(hours=5),
            timestamp_at(hours=9),
        )
    ]


def test_reach(report):
    lines = feed(
        (5, make_user_tweet("#a #A", 1, 7, followers=10)),
        (3, make_user_tweet("#a", 1, 7, followers=30)),
        (6, make_user_tweet("#a #b", 2, 8)),
        (7, make_user_tweet("#a", followers=99)),
    )
    assert_rows(
        report("hashtag_reach", tweet_feed=lines),
        [
            ("#a", 2, 2, 30, timestamp_at(seconds=3)),
            ("#b", 1, 1, 0, timestamp_at(seconds=6)),
        ],
    )


def test_local_top(report):
    geotagged = [
        ("#d #c #b", [-0.1, 2.9]),
        ("#D #a", [-1, 2]),
        ("#a", [0, 2]),
        ("#far", [181, 2]),
    ]
    posts = [
        make_tweet(text, coordinates={"coordinates": point})
        for text, point in geotagged
    ]
    assert_rows(
        report("hashtag_local_top", tweet_feed=feed(*enumerate(posts))),
        [
            (-1, 2, 1, "#d", 2),
            (-1, 2, 2, "#a", 1),
            (-1, 2, 3, "#b", 1),
            (0, 2, 1, "#a", 1),
        ],
    )


def test_graph_audit(report):
    graph = ["1 2 1", "2 1 3", "2 1"]
    names = ['1 "A"', '1 "A"', '2 "B"', '3 ""', '4 "D"']
    assert_rows(
        report(
            "hero_graph_audit",
            hero_graph=number_lines(graph),
            hero_names=number_lines(names),
        ),
        [
            ("1", "self_link"),
            ("1", "many_names"),
            ("2", "repeated_friend"),
            ("2", "one_way"),
        ]
        + [("3", "no_line"), ("3", "no_name"), ("4", "unused_name")],
    )


def test_communities(report):
    bridged_cliques = [
        "a b c d",
        "b c d",
        "c d",
        "w x y z",
        "x y z",
        "y z",
        "d z",
        "solo",
    ]
    assert_rows(
        report("hero_communities", hero_graph=number_lines(bridged_cliques)),
        [
            (hero, community[0], len(community))
            for community in ("abcd", "wxyz", ["solo"])
            for hero in community
        ],
    )


def test_offset_audit(report):
    records = [(3, 0, b"a"), (4, 0, b"a"), (5, 1, b"a"), (7, 1, None), (8, 1, None)]
    records += [(12, 2, b"\xc3")]
    topic_rows = [
        ("t", 0, offset, timestamp_at(seconds=second), value)
        for offset, second, value in records
    ]
    assert_rows(
        report(
            "topic_offset_audit",
            tweet_topic=[*topic_rows, ("u", 0, 4, timestamp_at(), b"")],
        ),
        [("t", 0, 6, 3, 12, 2, 3, 2, 1, 1), ("u", 0, 1, 4, 4, 0, 0, 0, 0, 0)],
    )
