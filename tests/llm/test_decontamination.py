"""Tests for benchmark decontamination against a reference edit distance, using synthetic text."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    random_text,
    read_sample_rows,
    create_documents_df,
)
from tests.support import assert_rows, rows
from trendspark.llm import edit_search
from trendspark.llm.decontamination import decontaminate, find_contamination
from trendspark.llm.edit_search import PieceIndex, closest_occurrence
from trendspark.llm.reports import benchmark_leaks

BENCHMARK_ITEM = "Which planet of the solar system has the most moons today"


def edit_distances_by_end(pattern, text):
    row = [0] * (len(text) + 1)
    for index, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [index]
        for end, text_symbol in enumerate(text, 1):
            row.append(
                min(
                    prev_row[end] + 1,
                    row[-1] + 1,
                    prev_row[end - 1] + (pattern_symbol != text_symbol),
                )
            )
    return row


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_myers_matches_reference_edit_distance(pattern, text):
    distances = edit_distances_by_end(pattern, text)
    assert closest_occurrence(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_piece_index_finds_all_matches_within_max_edit_distance():
    rng, match_count = random.Random(1), 0
    items = [rng.choices("abcd", k=rng.randint(5, 16)) for _ in range(40)]
    index = PieceIndex([" ".join(item) for item in items], error_rate=0.25, min_words=5)
    for _ in range(150):
        text = rng.choices("abcd", k=rng.randint(0, 60))
        min_distances = [min(edit_distances_by_end(item, text)) for item in items]
        expected = {
            n: edits
            for n, edits in enumerate(min_distances)
            if edits <= len(items[n]) // 4
        }
        matches = list(index.search(" ".join(text)))
        assert {match.item: match.distance for match in matches} == expected
        for item, _, distance, start, end in matches:
            assert (
                min(
                    edit_distances_by_end(
                        items[item], " ".join(text)[start:end].split()
                    )
                )
                == distance
            )
        match_count += len(matches)
    assert match_count > 200


def test_templated_items_match_when_only_shared_prefix_is_unedited():
    rng = random.Random(2)
    items = [
        BENCHMARK_ITEM.lower().split()[:10] + [f"w{n}x{k}" for k in range(15)]
        for n in range(40)
    ]
    index = PieceIndex([" ".join(item) for item in items], error_rate=0.2, min_words=5)
    for item in items:
        edit_positions = {12, 17, 22, *rng.sample(range(10, 25), rng.randint(0, 4))}
        text = [
            "so",
            *("other" if k in edit_positions else word for k, word in enumerate(item)),
            "on",
        ]
        min_distances = [
            min(edit_distances_by_end(candidate, text)) for candidate in items
        ]
        expected = {n: edits for n, edits in enumerate(min_distances) if edits <= 5}
        assert {
            match.item: match.distance for match in index.search(" ".join(text))
        } == expected


def test_shared_phrase_does_not_trigger_verification_of_all_items(monkeypatch):
    items = [
        " ".join([BENCHMARK_ITEM, *(f"w{n}x{k}" for k in range(15))])
        for n in range(2000)
    ]
    verified_patterns = []

    def closest_occurrence_spy(pattern, text):
        verified_patterns.append(pattern)
        return closest_occurrence(pattern, text)

    monkeypatch.setattr(edit_search, "closest_occurrence", closest_occurrence_spy)
    matches = PieceIndex(items, error_rate=0.2, min_words=5).search(
        f"{BENCHMARK_ITEM}? {items[7]}"
    )
    assert [match.item for match in matches] == [7]
    assert len(verified_patterns) == 2


def test_finds_contamination_despite_edits_case_and_punctuation(spark):
    filler = random_text(1, 200_000)
    docs = [
        (1, f"Quiz: {BENCHMARK_ITEM}?"),
        (2, "WHICH!! PLANET,\nof the  solar system has the most moons today"),
        (3, "Which planet of our solar system has most moons today"),
        (4, "Which star of our solar system has most moons today"),
        (5, f"{filler} {BENCHMARK_ITEM}"),
        (6, None),
        (7, ""),
        (8, "Yes."),
        (9, "Yes, it does."),
        (10, "他问太阳系中哪颗行星卫星最多呢"),
        (None, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
    ]
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, None),
        (3, "?!"),
        (4, "yes"),
        (None, "太阳系中哪个行星卫星最多"),
    ]
    benchmark_df = create_documents_df(spark, items, "item_id")
    matches_df = find_contamination(
        create_documents_df(spark, docs), benchmark_df, block_bytes=80
    )
    item_length = len(BENCHMARK_ITEM)
    assert_rows(
        matches_df.drop("document"),
        [
            (1, 1, 11, 0, 6, 6 + item_length),
            (2, 1, 11, 0, 0, item_length + 4),
            (3, 1, 11, 2, 0, item_length - 4),
            (5, 1, 11, 0, len(filler) + 1, len(filler) + 1 + item_length),
            (8, 4, 1, 0, 0, 3),
            (10, None, 12, 1, 2, 14),
            (None, 1, 11, 0, 0, item_length),
            (None, 1, 11, 0, 0, item_length),
        ],
    )


@pytest.mark.parametrize("block_bytes", [10_000, 200])
def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark, block_bytes):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine too"), (2, None)]
    items = [(None, BENCHMARK_ITEM), *((1, random_text(n, 9)) for n in range(9))]
    docs_df = create_documents_df(spark, clean_rows + items)
    benchmark_df = create_documents_df(spark, items, "item_id")
    clean_df = decontaminate(docs_df, benchmark_df, block_bytes=block_bytes)
    assert_rows(clean_df, [(*row, *CONFLICTING_COLUMNS) for row in clean_rows])


def test_empty_tables_return_no_matches(spark):
    data = [(1, BENCHMARK_ITEM)]
    assert (
        rows(
            find_contamination(
                create_documents_df(spark, []),
                create_documents_df(spark, data, "item_id"),
            )
        )
        == []
    )
    assert (
        rows(
            find_contamination(
                create_documents_df(spark, data),
                create_documents_df(spark, [], "item_id"),
            )
        )
        == []
    )


def test_report_finds_contamination_in_sample_data(spark, data_root):
    expected = {
        (doc_id, item_id)
        for doc_id, text, *_ in read_sample_rows(data_root, "documents")
        for item_id, item in read_sample_rows(data_root, "benchmark")
        if item.lower() in text.lower()
    }
    assert expected == {
        row[:2] for row in rows(benchmark_leaks(spark, str(data_root / "sf0.001")))
    }
    assert expected
