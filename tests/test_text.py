"""Tests for tokenizers, word counts and hashtag counts on hand-written text."""

import random
from datetime import date

from pyspark.sql import functions as F

from tests.support import assert_rows, timestamp_at, create_df, rows
from trendspark.analytics import hashtags, words
from trendspark.functions import text, times

POSTS = ["a #Foo b #foo!", "no tag", "x#y ##  #", None, ""]


def lines(spark, values):
    return create_df(spark, "line string", [(value,) for value in values])


def records(spark, timestamped_texts):
    data = [
        ("t", 0, n, sent_at, body.encode())
        for n, (sent_at, body) in enumerate(timestamped_texts)
    ]
    return create_df(spark, "tweet_topic", data)


def test_count_words_keeps_empty_tokens_and_skips_null_lines(spark):
    singletons = ["a", "#Foo", "b", "#foo!", "no", "tag", "x#y", "##", "#"]
    assert_rows(
        words.count_words(lines(spark, POSTS)),
        [("", 2), *((word, 1) for word in singletons)],
    )


def test_crlf_cr_and_lf_each_count_as_one_line_break(spark):
    counts = words.count_words(lines(spark, ["a\r\nb\rc\n\na\tb"]))
    assert_rows(counts, [("a", 1), ("b", 1), ("c", 1), ("", 1), ("a\tb", 1)])


def test_ascii_words_split_on_accents_and_keep_empty_boundary_tokens(spark):
    counts = words.count_ascii_words(lines(spark, ["Café caF_1", "?!", ""]), "line")
    assert_rows(counts, [("caf", 1), ("caf_1", 1), ("", 3)])


def test_any_token_containing_hash_sign_is_a_tag(spark):
    counts = hashtags.count_tags(
        hashtags.extract_text_tags(lines(spark, POSTS), "line")
    )
    assert_rows(counts, [("#foo", 1), ("#foo!", 1), ("x#y", 1), ("##", 1), ("#", 1)])


def test_splitting_on_punctuation_yields_no_tags(spark):
    assert hashtags.extract_text_tags(
        lines(spark, POSTS), "line", text.nonword_pieces
    ).isEmpty()


def test_record_tags_preserve_line_breaks(spark):
    tags = hashtags.extract_record_tags(records(spark, [(timestamp_at(), "#A\nb c")]))
    assert_rows(tags.select("tweet_word"), [("#a\nb",)])


def test_passages_do_not_truncate_long_text(spark):
    tokens = ["#First", *["a"] * 63, *["b"] * 64, "C!", "#last"]
    passages = hashtags.extract_tagged_passages(
        lines(spark, [" ".join(tokens), None]), "line"
    )
    assert_rows(passages, [(["#first", "#last"], ["a", "b", "c"])])


def test_drop_last_character_removes_whole_code_point(spark):
    truncated = text.drop_last_character(F.col("line"))
    result = lines(spark, ["abc", "a", "", None, "é😀"]).select(truncated)
    assert rows(result) == [("ab",), ("",), ("",), (None,), ("é",)]


def test_invalid_bytes_are_replaced_as_unicode_recommends(spark):
    # Synthetic corruption: random mixes of ASCII with lead and continuation bytes of every kind.
    alphabet = (
        b"a #\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xdf\xe0\xe4\xed\xef\xf0\xf1\xf4\xf5\xff"
    )
    rng = random.Random(0)
    payloads = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(5000)]
    df = create_df(spark, "payload binary", [(payload,) for payload in payloads])
    decoded = rows(df.select("payload", text.decode_utf8(F.col("payload"))))
    assert [row for row in decoded if row[1] != row[0].decode(errors="replace")] == []


def test_periods_and_days_round_down_before_epoch(spark):
    timestamp = F.timestamp_micros(F.lit(-1))
    result = spark.range(1).select(
        F.unix_seconds(times.period_start(timestamp, 180)), times.utc_day(timestamp)
    )
    assert rows(result) == [(-180, date(1969, 12, 31))]


def test_previous_rank_includes_tags_outside_top_k(spark):
    posts = [
        (timestamp_at(), "#a #a #b #c"),
        (timestamp_at(days=1), "#c #c #a"),
        (timestamp_at(days=3), "#c"),
    ]
    assert_rows(
        hashtags.daily_top_tags(records(spark, posts), k=1),
        [
            (date(2024, 2, 28), 1, "#a", 2, None),
            (date(2024, 2, 29), 1, "#c", 2, 3),
            (date(2024, 3, 2), 1, "#c", 1, None),
        ],
    )


def test_burst_baseline_is_exactly_the_preceding_24_hours(spark):
    posts = [
        (timestamp_at(), "#a " * 21),
        (timestamp_at(hours=24), "#a " * 5),
        (timestamp_at(hours=25), "#a " * 5),
    ]
    assert_rows(
        hashtags.detect_bursts(records(spark, posts)),
        [(timestamp_at(), "#a", 21, 0), (timestamp_at(hours=25), "#a", 5, 5)],
    )


def test_bigrams_span_blank_lines_but_not_books(spark):
    books = [(1, 1, "A b"), (2, 1, "..."), (3, 1, None), (1 << 40, 1, "c"), (4, 2, "d")]
    bigrams = words.count_bigrams(create_df(spark, "book_lines", books), min_count=1)
    assert_rows(bigrams, [("a", "b", 1, 2.0), ("b", "c", 1, 2.0)])
