"""Tests for the HMM language model against brute-force path enumeration and unigram counts."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import random_text, read_sample_rows, create_documents_df
from tests.support import assert_rows, rows
from trendspark.llm import hmm
from trendspark.llm.language_model import score_texts, train_language_model
from trendspark.llm.reports import document_likelihoods
from trendspark.llm.vocabulary import encode

SEQUENCES = [[0, 3], [2], [1, 1, 0, 3, 2], [3, 0, 1]]
SYMBOLS = np.concatenate(SEQUENCES)
BOUNDS = np.cumsum([0, *map(len, SEQUENCES)])


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_unigram_scores(docs, training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in docs:
        frequencies = [counts[token] for token in tokens(text)]
        unigram_score = math.fsum(
            math.log10((freq + 0.1) / total) for freq in frequencies
        )
        yield doc_id, len(frequencies), sum(
            map(bool, frequencies)
        ), counts.total(), unigram_score


def enumerate_state_paths(model, sequence):
    for path in product(range(len(model.start)), repeat=len(sequence)):
        transition_prob = math.prod(
            model.transition[state_pair] for state_pair in pairwise(path)
        )
        yield path, model.start[path[0]] * transition_prob * model.emission[
            sequence, path
        ].prod()


@pytest.fixture(params=[(999, 9, 9), (9, 9, 9), (999, 2, 2), (9, 3, 1)], ids=str)
def small_model(request, monkeypatch):
    for name, size in zip(
        ["_CELLS_AT_ONCE", "_LONGEST_UNCUT", "_STRETCH_TOKENS"], request.param
    ):
        monkeypatch.setattr(hmm, name, size)
    dirichlet = np.random.default_rng(7).dirichlet
    return hmm.Hmm(dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T)


def test_forward_algorithm_matches_brute_force(small_model):
    expected = [
        sum(prob for _, prob in enumerate_state_paths(small_model, sequence))
        for sequence in SEQUENCES
    ]
    assert hmm.log10_likelihoods(small_model, SYMBOLS, BOUNDS) == pytest.approx(
        np.log10(expected)
    )


def test_expected_counts_match_brute_force(small_model):
    expected = np.zeros((1 + 3 + 4, 3))
    for sequence in SEQUENCES:
        total = sum(prob for _, prob in enumerate_state_paths(small_model, sequence))
        for path, prob in enumerate_state_paths(small_model, sequence):
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(expected, (row_indices, path + path), prob / total)
    assert hmm.expected_counts(small_model, SYMBOLS, BOUNDS) == pytest.approx(expected)


def test_scores_are_independent_of_partitioning_and_broadcast_limit(
    spark, no_broadcasts
):
    edge_cases = [None, "", " \t\n", "A a\x0bÀ à\xa0b", "x" * 1000, "the " * 50_000]
    training_texts = edge_cases + [random_text(n, 60, "abc") for n in range(40)]
    docs = [
        *enumerate(training_texts),
        *[(None, "never seen ab")] * 2,
        (1, random_text(0, 300_000, "abcd")),
    ]
    training_df = create_documents_df(spark, enumerate(training_texts))
    models = [
        train_language_model(training_df.coalesce(1), states=3, iterations=2),
        train_language_model(
            training_df.repartition(5), states=3, iterations=2, broadcast_tokens=20
        ),
    ]
    scores = [
        rows(score_texts(create_documents_df(spark, docs), model)) for model in models
    ]
    assert_rows(
        [row[:5] for row in scores[0]], reference_unigram_scores(docs, training_texts)
    )
    assert_rows(scores[1], scores[0])
    assert all(-math.inf < row[5] < 0 for row in scores[0])


def test_score_combines_symbol_and_conditional_token_probabilities(spark):
    training_texts = ["the abxyz abqyz abqyz"] * 60 + ["abryz absyz absyz"]
    model = train_language_model(
        create_documents_df(spark, enumerate(training_texts)), states=2, iterations=1
    )
    text = "the absyz abtyz"
    symbols = encode(pa.array([text]), model.vocabulary.common.value).symbols
    assert symbols[1] == symbols[2] and len(set(symbols)) == 3

    conditional_prob = 60.1 / 60.2 * 2.1 / 3.3 * 0.1 / 3.3 * 61.1 / 61.2
    expected = conditional_prob * sum(
        prob for _, prob in enumerate_state_paths(model.hmm, symbols)
    )
    (row,) = rows(score_texts(create_documents_df(spark, [(1, text)]), model))
    assert row[5] == pytest.approx(math.log10(expected))


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_language_model(create_documents_df(spark, []), iterations=1)
    assert rows(score_texts(create_documents_df(spark, []), model)) == []
    (row,) = rows(score_texts(create_documents_df(spark, [(1, "a b")]), model))
    assert row == pytest.approx(
        (1, 3, 0, 0, 0, -3 * math.log10(len(model.hmm.emission)))
    )


def test_report_beats_unigram_baseline_on_held_out_documents(spark, data_root):
    docs = [row[:2] for row in read_sample_rows(data_root, "documents")]
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in docs
    }
    expected = reference_unigram_scores(
        docs, [text for doc_id, text in docs if not held_out[doc_id]]
    )
    result = rows(document_likelihoods(spark, str(data_root / "sf0.001")))
    assert_rows(
        [row[:6] for row in result], [(n, held_out[n], *rest) for n, *rest in expected]
    )

    num_tokens, unigram_score, hmm_score = np.sum(
        [(row[2], *row[5:]) for row in result if row[1]], axis=0
    )
    assert (hmm_score - unigram_score) / num_tokens > 0.2
