"""End-to-end corpus pipeline tests, with a synthetic document to exercise each stage."""

from pathlib import Path

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    random_text,
    create_documents_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, rows
from trendspark.llm.tables import read_corpus_table
from trendspark.scratch import materialize, shared_folder

FOOTER = "\n".join(random_text(f"footer {n}", 6) for n in range(3))
BENCHMARK_ITEM = random_text("item", 30)
TEXTS = {
    1: f"{random_text(1, 80)}\n{FOOTER}",
    2: f"{random_text(2, 80)}\n{FOOTER}",
    3: FOOTER,
    4: random_text(4, 5000),
    5: f"{random_text(4, 5000)} more",
    6: f"{random_text(6, 40)} {BENCHMARK_ITEM.upper()}",
    7: "12345 !!!",
    8: None,
    None: random_text(9, 80),
}


def make_document(doc_id, text):
    return doc_id, text, "xx" if doc_id else None, None, text and len(text)


def write(data_dir):
    docs = [make_document(*row) for row in [*TEXTS.items(), (4, TEXTS[4])]]
    return write_corpus(data_dir, documents=docs, benchmark=[(1, BENCHMARK_ITEM)])


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write(tmp_path)
    docs_df = with_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))
    trimmed_texts = TEXTS | {2: random_text(2, 80)}
    expected = [
        (TEXTS, [1, 2, 3, 4, 4, 5, 6, None]),
        (trimmed_texts, [1, 2, 4, 4, 5, 6, None]),
        (trimmed_texts, [1, 2, 4, 6, None]),
        (trimmed_texts, [1, 2, 4, None]),
    ]
    for (_, stage), (texts, expected_ids) in zip(corpus_pipeline.STAGES, expected):
        input_columns, docs_df = docs_df.columns, materialize(
            stage(spark, docs_df, data_dir)
        )
        assert docs_df.columns == input_columns
        assert_rows(
            docs_df,
            [
                (*make_document(doc_id, texts[doc_id]), *CONFLICTING_COLUMNS)
                for doc_id in expected_ids
            ],
        )
    assert {
        row[0] for row in rows(corpus_pipeline.packing(spark, docs_df, data_dir))
    } == set(expected_ids)


def test_decontamination_matches_single_long_line_of_benchmark_item(spark, tmp_path):
    long_line = random_text("long", 13)
    short_line = random_text("short", 6)
    data_dir = write_corpus(
        tmp_path, benchmark=[(1, f"{long_line}\n{FOOTER}\n{short_line}"), (2, None)]
    )
    docs_df = create_documents_df(
        spark, [(1, f"said {long_line}"), (2, f"said {short_line}")]
    )
    assert rows(
        corpus_pipeline.decontamination(spark, docs_df, data_dir).select("doc_id")
    ) == [(2,)]


def test_run_cleans_up_intermediate_results(spark, tmp_path):
    paths_before = set(Path(shared_folder(spark)).glob("trendspark-*/*"))
    assert {row[0] for row in rows(corpus_pipeline.run(spark, write(tmp_path)))} == {
        1,
        2,
        4,
        None,
    }
    assert (
        len(set(Path(shared_folder(spark)).glob("trendspark-*/*")) - paths_before) == 1
    )


def test_empty_tables(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[], benchmark=[])
    assert rows(corpus_pipeline.run(spark, data_dir)) == []
