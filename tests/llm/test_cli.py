"""Tests that every corpus job writes output, even with all-null columns. All rows are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import rows
from trendspark.llm.cli import CONVERSION_JOB, REPORTS, main, run_job
from trendspark.llm.warc import read_warc

NULL_TABLES = {
    "documents": {"doc_id": [1, 2], "text": [None] * 2, "lang": [None] * 2},
    "benchmark": {"item_id": [None], "text": [None]},
    "conversations": {
        "conv_id": [1, 1],
        "turn": [None] * 2,
        "role": [None] * 2,
        "text": [""] * 2,
    },
    "pages": {"page_id": [None] * 2, "url": [None] * 2},
    "embeddings": {"vec_id": [0, 1], "embedding": pa.nulls(2, pa.list_(pa.float32()))},
}


@pytest.mark.parametrize("job", REPORTS)
def test_job_handles_all_null_columns(spark, tmp_path, job):
    for name, columns in NULL_TABLES.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    run_job(spark, job, str(tmp_path), str(tmp_path / "out"))
    expected_counts = {
        "benchmark_leaks": 0,
        "embedding_neighbours": 0,
        "training_sequences": 1,
    }
    assert spark.read.parquet(str(tmp_path / "out")).count() == expected_counts.get(
        job, 2
    )


def test_conversion_writes_errors_alongside_archives(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(
        b"noise\nftp://a.test/ - 20010101000000 text/plain 2\nhi\n"
    )
    run_job(spark, CONVERSION_JOB, str(tmp_path / "a.arc"), str(tmp_path / "out"))
    assert rows(read_warc(spark, str(tmp_path / "out")).select("payload")) == [(b"hi",)]
    errors_df = spark.read.parquet(str(tmp_path / "out" / "_faults"))
    assert rows(errors_df.drop("archive")) == [(0, "unreadable header")]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(capsys.readouterr().out.split()) >= {*REPORTS, CONVERSION_JOB}
