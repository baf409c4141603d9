"""Tag suggestion aggregates all votes without materializing one row per vote."""

import random
from collections import Counter

from tests.support import assert_rows, create_df, plan_metrics
from trendspark.models.suggestion import TagSuggester


def make_suggester(spark, priors, weights):
    votes = [
        (word, tag, priors[tag], weight) for (word, tag), weight in weights.items()
    ]
    return TagSuggester(
        create_df(
            spark, "word string, tweet_word string, prior double, weight double", votes
        ),
        create_df(spark, "tweet_word string, prior double", priors.items()),
    )


def test_common_word_does_not_cause_text_tag_cartesian_product(spark):
    priors = {f"#{n}": 1 / 400 for n in range(400)}
    model = make_suggester(
        spark, priors, {("common", f"#{n}"): n / 400 for n in range(400)}
    )
    texts = create_df(
        spark, "id int, text string", [(n, "common") for n in range(1000)]
    )
    result = model.suggest(texts, ["id"])

    assert (
        max(plan_metrics(result, "numOutputRows", "pythonNumRowsReceived"))
        < 400 * 1000 / 2
    )
    assert_rows(
        result, [(n, rank, f"#{400 - rank}") for n in range(1000) for rank in (1, 2, 3)]
    )


def test_votes_sum_exactly_across_shards(spark, monkeypatch):
    monkeypatch.setattr("trendspark.models.vote_tally.TILE_VOTES", 50)
    rng = random.Random(1)
    words = [f"w{n}" for n in range(20)]
    priors = {
        f"#{letter}{n}": rng.randint(1, 4) / 64 for letter in "zé" for n in range(15)
    }
    weights = {
        (w, tag): rng.randint(1, 4) / 8
        for w in words
        for tag in rng.sample([*priors], 8)
    }
    texts = [rng.sample([*words, "unknown"], n % 7) for n in range(60)]

    expected = []
    for n, text in enumerate(texts):
        scores = Counter(priors)
        for word in text:
            scores.update({tag: weights.get((word, tag), 0) for tag in priors})
        ranked = sorted((-score, tag) for tag, score in scores.items())
        expected += [(n, rank, tag) for rank, (_, tag) in enumerate(ranked[:3], 1)]
    df = create_df(spark, "id int, text string", enumerate(map(" ".join, texts)))
    assert_rows(make_suggester(spark, priors, weights).suggest(df, ["id"]), expected)


def test_votes_are_not_shuffled_to_blocks_row_by_row(spark, monkeypatch):
    monkeypatch.setattr("trendspark.models.vote_tally.TILE_WORDS", 50)
    priors = {f"#{n}": 1 / 5000 for n in range(5000)}
    weights = {
        (word, f"#{n}"): n / 5000 for word in ("some", "words") for n in range(5000)
    }
    texts = create_df(
        spark, "id int, text string", [(n, "some words") for n in range(100)]
    )
    result = make_suggester(spark, priors, weights).suggest(texts, ["id"])

    assert sum(plan_metrics(result, "shuffleRecordsWritten")) < 2 * len(weights)
    assert_rows(
        result, [(n, rank, f"#{5000 - rank}") for n in range(100) for rank in (1, 2, 3)]
    )
