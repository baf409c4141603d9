"""Tests for language identification on held-out text from synthetic languages and sample data."""

import zlib

import numpy as np
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    random_text,
    read_sample_rows,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, rows
from trendspark.llm.language_id import filter_by_language_score, train_filters
from trendspark.llm.reports import document_languages

ALPHABETS = {
    f"l{n:02}": "abcdefghijklmnopqrstuvwxyzäöüéè"[2 * n : 2 * n + 8] for n in range(11)
}


def train(spark, examples, **options):
    labelled_df = with_conflicting_columns(
        create_df(spark, "lang string, text string", examples)
    )
    return train_filters(labelled_df, **options)


def identify(spark, model, texts):
    predictions_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.identify().alias("best")
    )
    return [row[1:] for row in sorted(rows(predictions_df.select("doc_id", "best.*")))]


def ngrams(text):
    padded = f" {text} "
    grams = (
        padded[start : start + n]
        for n in range(1, 6)
        for start in range(len(padded) - n + 1)
    )
    return [gram for gram in grams if gram != " "]


@pytest.fixture(scope="module")
def examples():
    return [
        (lang, random_text(n, 300, ALPHABETS[lang]))
        for lang in ALPHABETS
        for n in range(10)
    ]


def test_supports_multi_byte_language_masks(spark, examples):
    model = train(spark, examples, sample_rows=8)
    texts = [
        random_text("unseen", 40, alphabet).upper() for alphabet in ALPHABETS.values()
    ]
    assert [lang for lang, _, _ in identify(spark, model, texts)] == list(ALPHABETS)


def test_scores_are_corrected_for_false_positives(spark):
    training_text = random_text(1, 500)
    text = random_text(2, 20_000)
    model = train(spark, [("xx", training_text)], max_bytes=1 << 13)
    assert model.shared.value[1][0] > 0.3

    grams = ngrams(text)
    training_grams = set(ngrams(training_text))
    ((_, score, count),) = identify(spark, model, [text])
    assert count == len(grams)
    assert score == pytest.approx(
        np.mean([gram in training_grams for gram in grams]), abs=0.02
    )


def test_scores_full_text_and_handles_edge_cases(spark):
    text_a = random_text(1, 500, "abcdef")
    text_z = random_text(2, 500, "uvwxyz")
    model = train(
        spark, [("a", text_a), ("z", text_z), ("z", text_z), ("z", None), (None, "мир")]
    )
    texts = [None, "", "12 + 3 🙂", "мир", f"{text_a} " * 20 + f"{text_z} " * 100]
    predictions = identify(spark, model, texts)
    assert predictions[:4] == [("und", 0, 0)] * 3 + [("z", 0, 13)]
    assert predictions[4][:2] == ("z", pytest.approx(5 / 6, abs=0.02))

    docs = [(None, text_a), (None, text_a), *enumerate(texts[:4])]
    assert_rows(
        filter_by_language_score(create_documents_df(spark, docs), model),
        [(None, text_a, *CONFLICTING_COLUMNS)] * 2,
    )


def test_language_is_undetermined_without_training_labels(spark):
    model = train(spark, [])
    assert identify(spark, model, ["a"]) == [("und", 0, 4)]
    assert identify(spark, model, []) == []
    filtered_df = filter_by_language_score(
        create_documents_df(spark, [(1, "a"), (2, "1")]), model
    )
    assert rows(filtered_df.select("doc_id")) == [(1,)]


def test_report_is_accurate_on_held_out_documents(spark, data_root):
    labels = {
        row[0]: row[2] for row in read_sample_rows(data_root, "documents", "sf0.01")
    }
    result = rows(document_languages(spark, str(data_root / "sf0.01")))
    assert sorted(row[0] for row in result) == sorted(labels)
    for doc_id, held_out, _, score in result:
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0) and 0 <= score <= 1
        )
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, is_held_out, lang, _ in result
                if is_held_out
            ]
        )
        > 0.97
    )
