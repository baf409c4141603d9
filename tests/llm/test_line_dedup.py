"""Tests for line deduplication against hand-computed results and the reference SQL."""

import random

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    read_sample_rows,
    fetch_sql_rows,
    create_documents_df,
    write_corpus,
)
from tests.support import assert_rows, rows
from trendspark.llm.line_dedup import remove_repeated_lines, find_repeated_spans
from trendspark.llm.reports import DEDUPLICATED_LINES_SQL, deduplicated_lines


def lines(letters):
    return letters and "\n".join(letters).replace("_", "")


def test_removes_duplicate_windows_and_keeps_first_occurrence(spark):
    cases = [
        (1, "abcd", "abcd", 0),
        (1, "abcd", "abcd", 0),
        (2, "xabcdy", "xy", 4),
        (3, "abxcd", "abxcd", 0),
        (4, "_b_c_d_", "__", 5),
        (5, "pqrzpqr", "pqrz", 3),
        (6, "sssss", "s", 4),
        (7, "_____", "_____", 0),
        (8, "", "", 0),
        (9, None, None, 0),
        (None, "abc", "", 3),
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, lines(text)) for doc_id, text, _, _ in cases]
    )
    assert_rows(
        remove_repeated_lines(docs_df, count_as="cut"),
        [
            (doc_id, lines(expected), *CONFLICTING_COLUMNS, num_removed)
            for doc_id, _, expected, num_removed in cases
        ],
    )


def test_ignores_surrounding_whitespace_and_drops_only_emptied_documents(spark):
    docs = [
        (1, "a\nb\nc"),
        (2, " a\r\nb\t\r\nc\r\n"),
        (3, ""),
        (4, None),
        (5, "ab\n\nc"),
    ]
    deduplicated_df = remove_repeated_lines(
        create_documents_df(spark, docs), drop_emptied=True
    )
    assert_rows(deduplicated_df.select("doc_id", "text"), docs[:1] + docs[2:])


def test_merges_overlapping_windows_into_spans_in_long_documents(spark):
    numbers = [f"{number:0100}" for number in range(60_000)]
    docs = [
        (1, "\n".join(numbers)),
        (2, "\n".join([*numbers[:30_000], "new", *numbers[30_000:]])),
    ]
    ((spans,),) = rows(
        find_repeated_spans(create_documents_df(spark, docs)).select("spans")
    )
    assert spans == [{"start": 0, "end": 30_000}, {"start": 30_001, "end": 60_001}]


def test_report_matches_reference_sql_on_skewed_data(
    spark, data_root, tmp_path, no_broadcasts, capsys
):
    rng = random.Random(3)
    texts = [
        lines("".join(rng.choices("abcde_", k=rng.randint(0, 14)))) for _ in range(200)
    ]
    texts += [f"h\no\nt\n{number}" for number in range(900)] + [None]
    docs = [
        (1000 + number, text, None, None, None) for number, text in enumerate(texts)
    ]
    data_dir = write_corpus(
        tmp_path, documents=read_sample_rows(data_root, "documents") + docs
    )
    result_df = deduplicated_lines(spark, data_dir)
    assert_rows(
        result_df, fetch_sql_rows(DEDUPLICATED_LINES_SQL, data_dir, "documents")
    )

    result_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "InArrow" not in plan


def test_empty_table(spark):
    assert rows(remove_repeated_lines(create_documents_df(spark, []))) == []
