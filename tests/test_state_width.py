"""Tests that running counts update state in one task wave, regardless of shuffle partitions."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    arrow_table,
    assert_rows,
    completed_task_counts,
    add_input_file,
)
from trendspark.analytics.hashtags import count_tags, extract_text_tags
from trendspark.session import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    temporary_settings,
)
from trendspark.sources.lines import watch_lines
from trendspark.sources.tables import stream_parquet
from trendspark.streaming.handover import TrendHandover
from trendspark.streaming.job import print_counts
from trendspark.streaming.trends import BoardHistory, HashtagTrend
from trendspark.streaming.words import WordCountUpsert

# Synthetic tweets for testing.
TWEETS = ["#a x, #b", "#A"]
FILE_SCHEMA = "file_no bigint, tweet string"


def run_and_check_state_partitions(spark, tmp_path, start_query, stream):
    """Run the query, check its state partition count, and count stages with that many tasks."""
    cores = max(spark.sparkContext.defaultParallelism, 8)
    with temporary_settings(spark, {SHUFFLE_PARTITIONS: str(3 * cores)}):
        query = start_query(stream, str(tmp_path / "checkpoint"), available_now=True)
        assert get_shuffle_partitions(spark) == 3 * cores
        query.awaitTermination()
    assert query.recentProgress[0].stateOperators[0].numShufflePartitions == cores
    return completed_task_counts(spark, str(query.runId)).count(cores)


def create_tag_stream(spark, tmp_path, **options):
    return extract_text_tags(
        watch_lines(spark, add_input_file(tmp_path / "in", TWEETS), **options), "line"
    )


def create_parquet_stream(spark, tmp_path):
    input_dir = add_input_file(
        tmp_path / "in", arrow_table(FILE_SCHEMA, [(7, text) for text in TWEETS])
    )
    return stream_parquet(spark, input_dir, FILE_SCHEMA)


def test_first_field_counts_limit_state_partitions(spark, tmp_path):
    job = HashtagTrend(spark, str(tmp_path / "out"))
    run_and_check_state_partitions(
        spark, tmp_path, job.start, create_tag_stream(spark, tmp_path, first_field=True)
    )
    assert_rows(job.result(), [("#a", 2)])


def test_tag_counts_limit_state_partitions(spark, tmp_path):
    job = HashtagTrend(spark, str(tmp_path / "out"))
    run_and_check_state_partitions(
        spark, tmp_path, job.start, create_tag_stream(spark, tmp_path)
    )
    assert_rows(job.result(), [("#a", 2), ("#b", 1)])


def test_printed_counts_limit_state_partitions(spark, tmp_path):
    run_and_check_state_partitions(
        spark, tmp_path, print_counts, count_tags(create_tag_stream(spark, tmp_path))
    )


def test_counts_after_handover_limit_state_partitions(spark, tmp_path):
    job = TrendHandover(spark, str(tmp_path / "out"))
    lines = job.new_lines(add_input_file(tmp_path / "in", TWEETS[:1]))
    add_input_file(tmp_path / "in", TWEETS[1:])
    run_and_check_state_partitions(spark, tmp_path, job.start, lines)
    assert_rows(job.result(), [("#a", 1, 1, 2), ("#b", 1, 0, 1)])


def test_board_history_limits_state_partitions(spark, tmp_path):
    job = BoardHistory(spark, str(tmp_path / "out"))
    run_and_check_state_partitions(
        spark, tmp_path, job.start, create_parquet_stream(spark, tmp_path)
    )
    assert_rows(job.result(), [(7, 1, "#a", 2), (7, 2, "#b", 1)])


def test_word_upserts_limit_state_partitions(spark, tmp_path):
    job = WordCountUpsert(spark, str(tmp_path / "out"))
    run_and_check_state_partitions(
        spark, tmp_path, job.start, create_parquet_stream(spark, tmp_path)
    )
    assert_rows(job.result(), [(word, 1, 7, 7) for word in ("#a", "x,", "#b", "#A")])


@pytest.mark.parametrize("tags_per_task, wide_stages", [(100, 1), (10, 2)])
def test_sort_parallelism_scales_with_tag_count(
    spark, tmp_path, monkeypatch, tags_per_task, wide_stages
):
    monkeypatch.setattr(
        "trendspark.streaming.trends.TAGS_PER_TASK", tags_per_task, raising=False
    )
    input_dir = add_input_file(
        tmp_path / "in", [f"#t{n} " * n + ", #cut" for n in range(1, 31)]
    )
    tags = extract_text_tags(watch_lines(spark, input_dir, first_field=True), "line")
    job = HashtagTrend(spark, str(tmp_path / "out"))
    assert (
        run_and_check_state_partitions(spark, tmp_path, job.start, tags) == wide_stages
    )

    part_files = sorted((tmp_path / "out/counts/batch_id=0").glob("*.parquet"))
    stored_rows = [
        row for path in part_files for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert stored_rows == [
        {"tweet_word": f"#t{n}", "count": n} for n in range(30, 0, -1)
    ]


def test_board_history_scans_counts_once_per_snapshot(spark, tmp_path):
    job = BoardHistory(spark, str(tmp_path / "out"), size=1)
    for row in [(1, "#a #a x"), (2, "#b"), (3, None)]:
        stream = stream_parquet(
            spark,
            add_input_file(tmp_path / "in", arrow_table(FILE_SCHEMA, [row])),
            FILE_SCHEMA,
        )
        assert run_and_check_state_partitions(spark, tmp_path, job.start, stream) == 1
    assert_rows(job.result(), [(file_no, 1, "#a", 2) for file_no in (1, 2, 3)])
