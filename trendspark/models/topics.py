"""Topic modeling for a book collection with probabilistic latent semantic analysis (PLSA).

With random initialization, expectation maximization (EM) tends to merge topics, and does so
differently in each run. It is instead initialized from the top singular vectors of word
co-occurrence, with one anchor word per vector (Arora et al., 2013). The model is a table with one
row per word, updated by joins and aggregations, so the vocabulary size is unbounded.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F

from trendspark.analytics.words import tokenize_books
from trendspark.functions.evaluation import nested_literal
from trendspark.functions.vectors import dot, matvec, vector_sum_sql
from trendspark.operators.grouping import aggregate
from trendspark.operators.low_rank import top_singular_vectors
from trendspark.operators.ranking import top_k_per_group
from trendspark.operators.skew import lookup_join
from trendspark.scratch import Scratch, materialize

# Books with more distinct words are split by hash into parts, whose topic shares are averaged.
PART_WORDS = 1 << 16

_SCHEMA = "book_id bigint, topic_id int, share double, topic_words string"

_SHARE_UPDATES = 30
_SMOOTHING = 0.001

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_topic_mixtures(
    books: DataFrame, topics: int = 12, iterations: int = 4, label_words: int = 8
) -> DataFrame:
    """Return each book's ``share`` of every topic, with the topic's most probable words.

    The full vocabulary is used, and the shares of every non-empty book sum to 1. Fewer topics than
    requested are returned if the term-document matrix has rank below ``topics``.
    """
    term_weights = _weighted_words(books)
    if term_weights.isEmpty():
        return books.sparkSession.createDataFrame([], _SCHEMA)

    scratch = Scratch()
    counts, topics = _initialize_from_anchors(term_weights, topics)
    model = _normalize_topic_weights(counts, topics, scratch)
    for _ in range(iterations):
        expected = _parts(term_weights, model).applyInArrow(
            _word_topic_counts, "word string, vector array<double>"
        )
        counts = aggregate(expected, ["word"], vector=vector_sum_sql(topics))
        model = _normalize_topic_weights(counts, topics, scratch)

    book_topics = _parts(term_weights, model).applyInArrow(
        _book_topic_counts, "book_id bigint, vector array<double>"
    )
    mixtures = aggregate(
        book_topics, ["book_id"], vector=vector_sum_sql(topics)
    ).select("book_id", F.posexplode("vector").alias("topic_id", "weight"))
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("book_id"))
    labelled = lookup_join(
        mixtures.withColumn("share", share),
        _build_topic_labels(model, label_words),
        "topic_id",
    )
    return labelled.select("book_id", "topic_id", "share", "topic_words")


def _weighted_words(books: DataFrame) -> DataFrame:
    """Return each book's words with their TF-IDF ``weight`` and hash-assigned ``part``.

    Term frequency is log-scaled so that a word repeated heavily in one book cannot form its own
    topic. Inverse document frequency is smoothed so that it is never 0.
    """
    counts = materialize(tokenize_books(books).groupBy("book_id", "word").count())
    doc_frequencies = materialize(aggregate(counts, ["word"], books="count(*)"))
    vocab_sizes = materialize(aggregate(counts, ["book_id"], words="count(*)"))
    term_stats = lookup_join(counts, doc_frequencies, "word", weight="books")
    term_stats = lookup_join(term_stats, vocab_sizes, "book_id", weight="words")
    return materialize(
        term_stats.selectExpr(
            "book_id",
            f"pmod(xxhash64(word), ceil(words / {PART_WORDS})) AS part",
            "word",
            f"(floor(log2(count)) + 1) * ln({vocab_sizes.count() + 1} / books) AS weight",
        )
    )


def _initialize_from_anchors(
    term_weights: DataFrame, topics: int
) -> tuple[DataFrame, int]:
    """Return the initial word-topic counts and the number of anchors found.

    Each word's weight is split across topics by expressing its vector in terms of the anchors.
    """
    words = materialize(
        aggregate(term_weights, ["word"], scale="sqrt(sum(weight))", books="count(*)")
    )
    books = materialize(aggregate(term_weights, ["book_id"], length="sum(weight)"))
    with_totals = lookup_join(
        lookup_join(term_weights, words, "word", weight="books"),
        books,
        "book_id",
        weight="length",
    )
    matrix = with_totals.selectExpr(
        "word", "book_id", "weight / scale / sqrt(length) AS weight"
    )
    word_vectors = top_singular_vectors(
        materialize(matrix), "word", "book_id", topics, 2, 2 * topics
    )
    word_vectors = materialize(word_vectors.join(words, "word"))

    anchors = _find_anchor_words(word_vectors, topics)
    to_anchor_basis = np.linalg.pinv([anchor.vector for anchor in anchors]).T
    coefficients = matvec(
        to_anchor_basis * [[anchor.scale] for anchor in anchors], F.col("vector")
    )
    counts = F.transform(
        coefficients, lambda x: F.greatest(x, F.lit(0.0)) * F.col("scale")
    )
    return word_vectors.select("word", counts.alias("vector")), len(anchors)


def _find_anchor_words(word_vectors: DataFrame, topics: int) -> list[Row]:
    """Greedily select anchors, each the word farthest from the span of the previous ones."""
    anchors, complement_basis = [], np.eye(topics)
    while len(anchors) < topics:
        residuals = word_vectors.withColumn(
            "rest", matvec(complement_basis, F.col("vector"))
        )
        squared_distance = F.round(dot(F.col("rest"), F.col("rest")), 14)
        candidates = residuals.withColumn("distance", squared_distance)
        farthest = candidates.orderBy(F.desc("distance"), "word").first()
        if not farthest.distance:
            break
        anchors.append(farthest)
        complement_basis = np.linalg.svd([anchor.vector for anchor in anchors])[2][
            len(anchors) :
        ]
    return anchors


def _normalize_topic_weights(
    counts: DataFrame, topics: int, scratch: Scratch
) -> DataFrame:
    """Materialize word-topic counts, then smooth and normalize them to sum to 1 per topic."""
    materialized, metrics = scratch.write_measured(
        counts, totals=F.expr(vector_sum_sql(topics)), words=F.count("*")
    )
    scratch.keep_last()
    totals = [total + _SMOOTHING * metrics["words"] for total in metrics["totals"]]
    word_probs = F.zip_with(
        "vector",
        nested_literal(totals, "array<double>"),
        lambda count, total: (count + _SMOOTHING) / total,
    )
    return materialized.select("word", word_probs.alias("vector"))


def _parts(term_weights: DataFrame, model: DataFrame) -> GroupedData:
    return lookup_join(term_weights, model, "word").groupBy("book_id", "part")


def _build_topic_labels(model: DataFrame, label_words: int) -> DataFrame:
    word_probs = model.select(
        "word", F.posexplode("vector").alias("topic_id", "chance")
    )
    order = [F.round("chance", 12).desc(), "word"]
    top_words = top_k_per_group(word_probs, ["topic_id"], order, label_words)
    label_sql = "array_join(sort_array(collect_list(struct(place, word))).word, ' ')"
    return materialize(aggregate(top_words, ["topic_id"], topic_words=label_sql))


def _expected_counts(part: pa.Table) -> np.ndarray:
    """Compute expected word-topic counts under the part's maximum-likelihood topic shares."""
    weights = part["weight"].to_numpy()
    word_probs = np.asarray(pc.list_flatten(part["vector"])).reshape(len(part), -1)
    shares = np.ones(word_probs.shape[1])
    for _ in range(_SHARE_UPDATES):
        shares *= weights / (word_probs @ shares) @ word_probs
    return word_probs * np.outer(weights / (word_probs @ shares), shares)


def _word_topic_counts(part: pa.Table) -> pa.Table:
    counts = _expected_counts(part)
    offsets = np.arange(0, counts.size + 1, counts.shape[1])
    vectors = pa.ListArray.from_arrays(offsets, counts.ravel())
    return pa.table({"word": part["word"], "vector": vectors})


def _book_topic_counts(part: pa.Table) -> pa.Table:
    totals = _expected_counts(part).sum(axis=0)
    return pa.table({"book_id": part["book_id"][:1], "vector": [totals]})
