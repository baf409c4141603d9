"""Edge-case rows for every table. All rows, including the corrupted ones, are synthetic test data."""

import json
import math

from tests.support import timestamp_at, number_lines, make_tweet

_FIRST_ID = 10**9
_NOON_MS = 1_709_121_600_000


def _make_tweet(text: str, tweet_id: int, offset_minutes: float, **fields) -> str:
    timestamp_ms = str(_NOON_MS + round(offset_minutes * 60_000))
    defaults = {
        "id": tweet_id,
        "timestamp_ms": timestamp_ms,
        "user": {"id": 5, "followers_count": 7},
    }
    return make_tweet(text, **(defaults | fields))


_TEXTS = [
    None,
    "",
    " ",
    "a #Foo b #foo! #foo",
    "x#y ##  #",
    "#Ünï\t#tab #comma,#more",
    "first #line\nsecond #line\r\nthird\r",
    " ".join(["#flood"] * 120),
    " ".join(f"#many{i}" for i in range(50)),
    " ".join(f"#many{i}" for i in range(40, 80)),
    "#😀 #～ #_under",
]

_FEED_LINES = [
    None,
    " \t",
    "Rate limit exceeded",
    '{"text": "cut off',
    '{"text": "a #b"} trailing',
    '["text"]',
    "null",
    '{"text": null}',
    '{"text": 5}',
    '{"Text": "#case"}',
    '{"limit": {"track": 3}}',
    '{"delete": "soon"}',
    json.dumps({"delete": {"status": {"id": 12}}}),
    make_tweet("#ids of other types", id="11", user={"id": 1.5}, timestamp_ms=_NOON_MS),
    make_tweet("#huge id", id=2**63, timestamp_ms="12345678901234"),
    make_tweet("#edge", coordinates={"coordinates": [97.416667, 37.1]}),
    make_tweet("#whole degrees", coordinates={"coordinates": [77, 28]}),
    make_tweet("#strings", coordinates={"coordinates": ["77.5", "28.5"]}),
    make_tweet("#three", coordinates={"coordinates": [77.5, 28.5, 1]}),
    make_tweet("#negative", coordinates={"coordinates": [-0.1, -90]}),
    make_tweet("#upper", lang="EN"),
    make_tweet("#escaped").replace("#", r"\u0023"),
    _make_tweet("#original", 11, 0),
    _make_tweet("#original #edited", 11, 0, user={"id": 5, "followers_count": 9}),
    _make_tweet("#deleted before it came", 12, 30),
    _make_tweet("#new session", 13, 60.001),
    _make_tweet("RT #original", 14, 60, retweeted_status={"id": 11}),
    _make_tweet("RT #original", 15, -1, retweeted_status={"id": 11}),
    _make_tweet("RT #unseen", 16, 200, retweeted_status={"id": 99}),
    _make_tweet("answers itself", 21, 300, in_reply_to_status_id=21),
    _make_tweet("loop", 22, 301, in_reply_to_status_id=23),
    _make_tweet("loop", 23, 302, in_reply_to_status_id=22),
    _make_tweet("answers the loop", 24, 303, in_reply_to_status_id=23),
    _make_tweet("answers a stranger", 25, 304, in_reply_to_status_id=98),
    *(_make_tweet(text, 100 + i, 400) for i, text in enumerate(_TEXTS)),
]

_LIMIT_NOTICES = [
    json.dumps({"limit": {"track": track}})
    for track in (5, 5, 2, "9", 9.0, -1, None, 10**12, 8)
]

_RECORDS = [
    *(
        (timestamp_at(hours=30), text and text.encode())
        for text in _TEXTS
        if text != ""
    ),
    (timestamp_at(hours=30), b""),
    (timestamp_at(hours=30), "#cut é".encode()[:-1]),
    (timestamp_at(hours=30, minutes=-10), b"#punctual #pair"),
    (timestamp_at(hours=30, minutes=-10), b"#punctual #pair"),
    (timestamp_at(hours=30, minutes=-10, microseconds=-1), b"#late"),
    (timestamp_at(days=-20_000, seconds=1), b"#before1970"),
]

_EXPORT_LINES = [
    None,
    "   ",
    "userId,movieId,rating,timestamp",
    " userId,movieId,rating,timestamp",
    "900001,900001,1.5,50",
    " 900001 , 900002 , 04.50 , 100 ",
    "900001,900002,2,100",
    "900001,900003,5.0,1",
    "900009,900001,0.5,0",
    "1,2,3,5,4",
    "1234567890123456789,2,3,4",
    "١,2,3,4",
    "1,2,3.,4",
    "1,2,5.5,4",
    "1,2,3,12345678901",
]

EDGE_CASE_ROWS = {
    "ratings": [
        (None, None, None, None),
        (900001, None, 4.0, 5),
        (900001, 900001, math.nan, 99),
        (900001, 900001, 3.7, 99),
        (900001, 900001, 2.0, 50),
        (900001, 900001, 3.0, 50),
        (900001, 900001, 3.0, 50),
        (900001, 900003, 1.0, 2**62),
        (900001, 900004, 1.0, -5),
        *(
            (user, movie, 4.5, 10**9)
            for user in range(900010, 900022)
            for movie in (1, 2, 900005)
        ),
        *((user, 900005, 0.5, 10**9) for user in range(900030, 900033)),
    ],
    "rating_csv": [
        (line_id, 99, line) for line_id, line in number_lines(_EXPORT_LINES, _FIRST_ID)
    ],
    "movies": [
        (900001, None, None),
        (900003, '"Quoted", A', "||"),
        (900005, "Twice", "X|X| Y"),
    ],
    "hero_graph": number_lines(
        [
            None,
            "",
            " ",
            " x y",
            "x  y y x ",
            "x  y y x ",
            "lonely",
            "é x",
            "10 9",
            "tab\tbed x",
        ],
        _FIRST_ID,
    ),
    "hero_names": number_lines(
        [
            None,
            "",
            'x "One"',
            'x "One"',
            ' y  " Two " more "',
            "é no quote",
            'z "Open',
            'x ""',
        ],
        _FIRST_ID,
    ),
    "book_lines": [
        *((line_id, 9000, text) for line_id, text in number_lines(_TEXTS, _FIRST_ID)),
        *((_FIRST_ID + (step << 35), 9000, "Über—ÜBER, 42") for step in range(1, 5)),
        (_FIRST_ID + 100, 9001, '"a, b" c, d'),
        (_FIRST_ID + 101, 9001, '"a, b" , c'),
        (_FIRST_ID + 102, 9001, '"never closed, really'),
        (_FIRST_ID + 103, 9001, ", leading comma"),
        (_FIRST_ID + 104, 9002, "..."),
    ],
    "tweet_feed": [
        (line_id, timestamp_at(hours=13, minutes=7 * (line_id % 20)), line)
        for line_id, line in number_lines(_FEED_LINES, _FIRST_ID)
    ],
    "connection_lines": [
        (line_id, -1, timestamp_at(minutes=9 * (line_id % 20)), line)
        for line_id, line in number_lines([*_LIMIT_NOTICES, *_FEED_LINES], _FIRST_ID)
    ],
    "tweet_files": [
        *((line_id, 90, text) for line_id, text in number_lines(_TEXTS, _FIRST_ID)),
        (2 * _FIRST_ID, 100, None),
    ],
    "tweet_topic": [
        ("india-tweets", 9, i**9, *record) for i, record in enumerate(_RECORDS)
    ],
    "feed_filters": [
        (901, None, None, None),
        (902, "", "", []),
        (903, None, "%", [None]),
        (904, None, "😀", None),
        (
            905,
            None,
            None,
            [dict(west=-math.inf, south=-90.0, east=0.0, north=-90.0)] * 2,
        ),
    ],
}
