"""Check that the models recover known structure in synthetic data, evaluated on held-out rows."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from tests.support import assert_rows, timestamp_at, create_df, number_lines, rows
from trendspark.analytics.hashtags import extract_tag_contexts, extract_tagged_passages
from trendspark.analytics.heroes import listed_pairs
from trendspark.analytics.ratings import get_latest_ratings
from trendspark.graph.network import Graph
from trendspark.models.embeddings import train_embeddings
from trendspark.models.forecast import forecast_last_day
from trendspark.models.link_prediction import LinkModel
from trendspark.models.rating_prediction import BiasModel, hold_out_latest
from trendspark.models.recommendation import recommend
from trendspark.models.related_tags import with_related_tags
from trendspark.models.suggestion import RECORD_KEY, TagSuggester, split_at_last_day
from trendspark.models.taste import taste_clusters
from trendspark.models.topics import fit_topic_mixtures
from trendspark.scratch import materialize

NUM_TOPICS = 4
NUM_MOVIES = 80
HEAVY_USER_ID = 1000


def random_topic_text(rng, topic, num_words):
    """Generate text that mixes topic-specific words with words common to all topics."""
    vocabulary = [f"s{topic}w{n}" for n in range(12)] + [f"common{n}" for n in range(6)]
    return " ".join(rng.choices(vocabulary, k=num_words))


def records(spark, timestamped_texts):
    data = [
        ("t", 0, n, sent_at, text and text.encode())
        for n, (sent_at, text) in enumerate(timestamped_texts)
    ]
    return create_df(spark, "tweet_topic", data)


@pytest.fixture(scope="module")
def rating_rows():
    """Generate ratings within each user's preferred genre from movie quality plus user bias."""
    rng = random.Random(7)
    movie_quality = [rng.uniform(2, 4) for _ in range(NUM_MOVIES)]
    data = []
    for user in range(200):
        user_bias = rng.uniform(-1, 1)
        for timestamp, movie in enumerate(
            rng.sample(range(user % NUM_TOPICS, NUM_MOVIES, NUM_TOPICS), 12)
        ):
            rating = round(2 * rng.gauss(movie_quality[movie] + user_bias, 0.2)) / 2
            data.append((user, movie, min(max(rating, 0.5), 5.0), timestamp))
    data += [(HEAVY_USER_ID, movie, 3.0, 0) for movie in range(3, NUM_MOVIES)]
    data += [
        (HEAVY_USER_ID, 999, 5.0, 9),
        (1001, 0, 4.0, 0),
        (1002, 0, 3.7, 0),
        (None, 0, 4.0, 0),
    ]
    return data + data[:20] + [(0, None, None, None), (0, 0, math.nan, 99)]


@pytest.fixture(scope="module")
def split(spark, rating_rows):
    return hold_out_latest(get_latest_ratings(create_df(spark, "ratings", rating_rows)))


def test_bias_model_beats_movie_mean_baseline(split):
    train_df, test_df = split
    means = dict(rows(train_df.groupBy("movie_id").avg("rating")))
    predictions = rows(BiasModel.fit(train_df).predict(test_df))
    assert sorted(row[0] for row in predictions) == [*range(200), HEAVY_USER_ID]
    assert not {row[:2] for row in predictions} & {row[:2] for row in rows(train_df)}
    assert all(0.5 <= prediction <= 5 for *_, prediction in predictions)

    model_error = sum(
        (prediction - rating) ** 2 for *_, rating, prediction in predictions
    )
    baseline_error = sum(
        (means.get(movie, 3) - rating) ** 2 for _, movie, rating, _ in predictions
    )
    assert model_error < 0.4 * baseline_error


def test_recommendations_include_held_out_movies(split):
    train_df, test_df = split
    recommendations = defaultdict(list)
    for user, rank, movie, score in sorted(rows(recommend(train_df))):
        assert rank == len(recommendations[user]) + 1
        assert (
            0
            <= score
            <= min(
                (previous_score for _, previous_score in recommendations[user]),
                default=math.inf,
            )
        )
        recommendations[user].append((movie, score))

    recommended_pairs = {
        (user, movie) for user in recommendations for movie, _ in recommendations[user]
    }
    expected_counts = dict.fromkeys([*range(200), 1001], 10) | {HEAVY_USER_ID: 3}
    assert Counter(user for user, _ in recommended_pairs) == expected_counts
    assert not recommended_pairs & {row[:2] for row in rows(train_df)}
    assert len(recommended_pairs & {row[:2] for row in rows(test_df)}) >= 190


def test_taste_clusters_group_users_by_genre(spark, rating_rows):
    catalog = [
        (movie, None, f"g{movie % NUM_TOPICS}|" * 2) for movie in range(NUM_MOVIES)
    ]
    movies_df = create_df(spark, "movies", [*catalog, (999, None, None)])
    result = rows(
        taste_clusters(
            create_df(spark, "ratings", rating_rows), movies_df, k=NUM_TOPICS
        )
    )
    clusters = {user: cluster for user, _, cluster, _ in result}
    assert sorted(clusters) == [*range(200), HEAVY_USER_ID]
    assert (
        len({(user % NUM_TOPICS, clusters[user]) for user in range(200)}) == NUM_TOPICS
    )
    assert set(clusters.values()) == set(range(NUM_TOPICS))

    rated_pairs = {
        row[:2]
        for row in rating_rows
        if row[0] in clusters and row[1] in range(NUM_MOVIES)
    }
    counts = defaultdict(lambda: np.zeros(NUM_TOPICS))
    for user, movie in rated_pairs:
        counts[user][movie % NUM_TOPICS] += 1
    profiles = {user: counts[user] / counts[user].sum() for user in clusters}
    for user, movie_count, cluster, distance in result:
        centroid = np.mean(
            [profiles[member] for member in clusters if clusters[member] == cluster],
            axis=0,
        )
        assert movie_count == counts[user].sum()
        assert distance == pytest.approx(np.linalg.norm(profiles[user] - centroid))


def test_taste_clusters_support_high_genre_cardinality(spark, monkeypatch):
    monkeypatch.setattr("trendspark.models.taste.SKETCH_WIDTH", 2)
    rng = random.Random(13)
    genres = {movie: [movie % 3, 3 + movie] for movie in range(5000)}
    movies_by_user = {
        user: rng.sample(range(user % 3, 5000, 3), 150) for user in range(150)
    }
    movies_df = create_df(
        spark, "movies", [(n, None, "g{}|g{}".format(*genres[n])) for n in genres]
    )
    ratings = [
        (user, movie, 3.0, 0)
        for user in movies_by_user
        for movie in movies_by_user[user]
    ]
    result = sorted(
        rows(taste_clusters(create_df(spark, "ratings", ratings), movies_df, k=3))
    )

    user_genres = [
        [genre for movie in movie_ids for genre in genres[movie]]
        for movie_ids in movies_by_user.values()
    ]
    profiles = np.array(
        [np.bincount(genre_ids, minlength=5003) / 300 for genre_ids in user_genres]
    )
    clusters, distances = np.array([row[2:] for row in result]).T
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in set(clusters)]
    )
    assert np.count_nonzero(profiles.any(axis=0)) > 4096
    assert distances == pytest.approx(
        np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    )


def test_tagged_passages_cover_every_word_of_long_text(spark):
    words, tags = [f"w{n}" for n in range(500)], [f"#t{n}" for n in range(100)]
    interleaved = [token for pair in zip(words, tags) for token in pair]
    single_tag_df, multi_tag_df = (
        create_df(spark, "text string", [(" ".join(x),)])
        for x in ([*words, "#tag"], interleaved)
    )
    assert rows(extract_tagged_passages(single_tag_df, "text")) == [(["#tag"], words)]
    assert rows(extract_tag_contexts(single_tag_df, "text")) == [("#tag", words[-32:])]

    passages = rows(extract_tagged_passages(multi_tag_df, "text"))
    assert [len(passage_tags) for passage_tags, _ in passages] == [32, 32, 32, 4]
    assert [word for _, passage_words in passages for word in passage_words] == words[
        :100
    ]


def test_small_but_significant_lift_gets_positive_weight(spark):
    texts = ["rain #wet"] * 60 + ["rain #news"] * 10_000 + ["sun #news"] * 10_000
    weights_df = TagSuggester.fit(create_df(spark, "text string", zip(texts))).votes
    ((word, weight),) = rows(
        weights_df.filter("tweet_word = '#wet'").select("word", "weight")
    )
    assert word == "rain" and 0 < weight < 0.005


def test_suggested_tags_match_text_topic(spark):
    rng = random.Random(8)
    texts = [
        (timestamp_at(days=n // 150), f"{random_topic_text(rng, n % 10, 6)} #T{n % 10}")
        for n in range(400)
    ]
    texts += [
        (timestamp_at(days=2), "#alone"),
        (timestamp_at(days=3), "RT @a: #t1"),
        (timestamp_at(days=3), None),
    ]
    train_df, test_df = split_at_last_day(records(spark, texts))
    result = rows(TagSuggester.fit(train_df).suggest(test_df, RECORD_KEY))

    assert sorted(row[1:3] for row in result) == list(
        product(range(300, 401), (1, 2, 3))
    )
    assert len({(offset, tag) for _, offset, _, tag in result}) == len(result)
    assert "#alone" not in {tag for *_, tag in result}
    assert (
        sum(tag == f"#t{offset % 10}" for _, offset, rank, tag in result if rank == 1)
        >= 95
    )


def test_existing_tags_do_not_affect_suggestions(spark):
    train_df = create_df(spark, "text string", [("rain #wet",), ("sun #dry",)] * 5)
    test_df = create_df(
        spark, "id int, text string", [(1, "rain #dry #dry"), (2, "Sun! #wet")]
    )
    suggestions_df = TagSuggester.fit(train_df).suggest(test_df, ["id"], k=3)
    assert_rows(
        suggestions_df, [(1, 1, "#wet"), (1, 2, "#dry"), (2, 1, "#dry"), (2, 2, "#wet")]
    )


def test_forecast_beats_seasonal_naive_baseline_without_target_leakage(spark):
    rng = np.random.default_rng(9)
    seasonality = 1 + np.sin(np.arange(24) / 24 * 2 * np.pi)
    counts = rng.poisson(np.outer(np.arange(1, 13) / 2, seasonality), (4, 12, 24))
    texts = [
        (timestamp_at(days=day, hours=hour), f"#t{tag} " * counts[day, tag, hour])
        for day, tag, hour in np.argwhere(counts).tolist()
    ] + [
        (timestamp_at(), "#rare " * 9),
        (timestamp_at(days=4), "no tag"),
        (timestamp_at(days=4), None),
    ]
    result = rows(forecast_last_day(records(spark, texts)))

    assert len(result) == 12 * 24
    squared_log_error = 0.0
    for tag, hour_start, actual, forecast in result:
        assert actual == counts[3, int(tag[2:]), hour_start.hour] and forecast >= 0
        squared_log_error += (math.log1p(forecast) - math.log1p(actual)) ** 2
    assert (
        squared_log_error
        < 0.8 * ((np.log1p(counts[2]) - np.log1p(counts[3])) ** 2).sum()
    )

    spike_forecast_df = forecast_last_day(
        records(spark, [*texts, (timestamp_at(days=3), "#t0 " * 500)])
    )
    assert_rows(
        spike_forecast_df.drop("actual_count"), [(*row[:2], row[3]) for row in result]
    )


def test_dominant_topic_matches_book_subject(spark):
    rng = random.Random(10)
    lines = [(n, n % 24, random_topic_text(rng, n % 3, 40)) for n in range(120)]
    books_df = create_df(
        spark, "book_lines", [*lines, (200, 0, None), (201, 99, "...")]
    )
    mixtures = defaultdict(list)
    for book, topic, proportion, label in rows(fit_topic_mixtures(books_df, topics=6)):
        mixtures[book].append((proportion, topic, label))

    assert sorted(mixtures) == list(range(24))
    for book, mixture in mixtures.items():
        assert sum(proportion for proportion, _, _ in mixture) == pytest.approx(1)
        assert all(word.startswith(f"s{book % 3}") for word in max(mixture)[2].split())


def test_topics_are_deterministic_and_capped_at_book_count(spark):
    lines = [(1, 1, "tide wave wave"), (2, 2, "dune sand"), (3, 2, ""), (4, 3, "Peak")]
    mixtures = rows(
        fit_topic_mixtures(create_df(spark, "book_lines", lines), label_words=1)
    )
    assert len(mixtures) == 3 * 3
    dominant_topics = [
        (book, label) for book, _, proportion, label in mixtures if proportion > 0.9
    ]
    assert sorted(dominant_topics) == [(1, "wave"), (2, "dune"), (3, "peak")]
    assert_rows(
        fit_topic_mixtures(create_df(spark, "book_lines", lines[::-1]), label_words=1),
        mixtures,
    )


@pytest.mark.parametrize(
    "texts",
    [
        ["sea ship wave", "sea ship wave wave", "sand dune"],
        ["the same", "the same"],
        [
            " ".join(f"{c}{n}" for n in [*range(size)] * 2)
            for c, size in zip("ab", [2100] * 2)
        ]
        + [" ".join(f"rare{n}" for n in range(500))],
    ],
    ids=["common words", "equal books", "large vocabulary"],
)
def test_every_nonempty_book_has_topic_mixture(spark, monkeypatch, texts):
    monkeypatch.setattr("trendspark.models.topics.PART_WORDS", 1000)
    books_df = create_df(
        spark, "book_lines", [(n, n, text) for n, text in enumerate(texts)]
    )
    mixtures = defaultdict(dict)
    for book, topic, proportion, _ in rows(fit_topic_mixtures(books_df, iterations=1)):
        mixtures[book][topic] = proportion
    assert [sum(mixtures[n].values()) for n in range(len(texts))] == pytest.approx(
        [1] * len(texts)
    )
    first_book_topic, last_book_topic = (
        max(mixtures[n], key=mixtures[n].get) for n in (0, len(texts) - 1)
    )
    assert (first_book_topic == last_book_topic) == (texts[0] == texts[-1])


def test_related_tag_search_has_high_recall(spark, monkeypatch):
    monkeypatch.setattr("trendspark.operators.vector_search.TILE_ITEMS", 500)
    monkeypatch.setattr("trendspark.operators.vector_search.TILE_QUERIES", 40)
    vectors = np.random.default_rng(14).normal(size=(3000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = np.argsort(-vectors @ vectors.T, axis=1)
    data = [(f"#{n}", 1, vector) for n, vector in enumerate(vectors.tolist())]
    vectors_df = materialize(
        create_df(spark, "tweet_word string, uses int, vector array<double>", data)
    )
    tweets_df = create_df(
        spark, "tweet string", [(f"#0 #{n}",) for n in nearest[0, 1:21]]
    )
    related_by_tag = dict(
        rows(
            with_related_tags(vectors_df, tweets_df).select(
                "tweet_word", "related_tags"
            )
        )
    )

    assert {len(related) for related in related_by_tag.values()} == {5}
    assert not {f"#{n}" for n in nearest[0, :21]} & set(related_by_tag["#0"])
    hits = [
        f"#{other}" in related_by_tag[f"#{n}"]
        for n in range(3000)
        for other in nearest[n, 1:6]
    ]
    assert np.mean(hits) >= 0.9


def test_related_tags_share_topic_but_never_cooccur(spark):
    rng = random.Random(11)
    tags = [f"#{topic}-{n}" for topic in range(NUM_TOPICS) for n in range(6)]
    texts = [f"{random_topic_text(rng, int(tag[1]), 8)} {tag}" for tag in tags * 10]
    texts += ["#0-0 #0-1 s0w0", "#1-rare s1w0 s1w1", "#wordless", "", None]
    tweets_df = create_df(spark, "tweet string", zip(texts))
    vectors_df = train_embeddings(tweets_df, dimensions=NUM_TOPICS)
    *result, no_context_row = sorted(
        rows(with_related_tags(vectors_df, tweets_df, k=3, min_uses=5))
    )

    assert no_context_row == ("#wordless", 1, [0.0] * NUM_TOPICS, [], [])
    assert [row[0] for row in result] == sorted([*tags, "#1-rare"])
    vectors_by_tag = {tag: np.array(vector) for tag, _, vector, _, _ in result}
    for tag, _, vector, related, similarities in result:
        assert np.linalg.norm(vector) == pytest.approx(1)
        assert [other[1] for other in related] == [tag[1]] * 3
        assert "#1-rare" not in related
        assert similarities == pytest.approx(
            [vectors_by_tag[other] @ vector for other in related]
        )
        assert all({tag, other} != {"#0-0", "#0-1"} for other in related)


def test_link_model_predicts_held_out_edges(spark):
    rng = random.Random(12)
    communities = [
        range(10 * community, 10 * community + 10) for community in range(20)
    ]
    edges = [
        (f"h{a}", f"h{b}")
        for community in communities
        for a, b in combinations(community, 2)
    ]
    held_out = set(rng.sample(edges, 40))
    lines = [" ".join(edge) for edge in edges if edge not in held_out]
    cross_community_edges = [
        map(rng.choice, rng.sample(communities, 2)) for _ in range(300)
    ]
    lines += [f"h{a} h{b}" for a, b in cross_community_edges]
    lines += [
        " ".join([hub, *(f"h{n}" for n in range(0, 200, 2))])
        for hub in ("hub", "other")
    ]
    pairs_df = listed_pairs(
        create_df(spark, "hero_graph", number_lines([*lines, "loner", None]))
    )

    result = rows(LinkModel.fit(pairs_df).predict(Graph.from_pairs(pairs_df), k=3))
    probabilities = {
        (hero, friend): probability for hero, _, friend, _, probability in result
    }
    assert not probabilities.keys() & set(edges) - held_out
    assert held_out <= probabilities.keys()
    false_positive_probs = [
        probabilities[pair]
        for pair in probabilities
        if {pair, pair[::-1]}.isdisjoint(held_out)
    ]
    assert (
        np.mean(false_positive_probs) < 0.2
        and np.mean([probabilities[edge] for edge in held_out]) > 0.5
    )
