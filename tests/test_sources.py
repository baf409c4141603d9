"""Tests for readers and writers. No socket is opened and no broker is contacted."""

import os

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    timestamp_at,
    create_df,
    add_input_file,
    number_lines,
    rows,
)
from trendspark.plans.common import read_records, replay_table
from trendspark.session import temporary_settings
from trendspark.sources import broker, lines, tables
from trendspark.sources.numbering import LineStore
from trendspark.sources.replay import Replay, export_lines
from trendspark.streaming.job import StreamJob
from trendspark.streaming.spool import LineSpool
from trendspark.streaming.words import RunningWordCount

FIRST_FIELD_CASES = {
    "hello big, world": "hello big",
    '"quoted, comma" tail': '"quoted, comma" tail',
    '"a,b",c': "a,b",
    '"a" b, c': '"a" b',
    '"never closed, at all': "never closed, at all",
    "#tag, two #x": "#tag",
    "  lead ": "  lead ",
    'last "q" w': 'last "q" w',
    "many" + "," * 4_200_000: "many",
    '"tab"\t,x': "tab",
    "\0nul\\ \0,x": "\0nul\\ \0",
    ",lead comma": None,
    '""': None,
}


class BatchCollector(StreamJob):
    """Streaming job that collects the rows of each micro-batch."""

    def __init__(self):
        self.seen = []

    def write_batch(self, batch_df, batch_id):
        self.seen.append(sorted(rows(batch_df)))

    def result(self):
        return self.seen


def collect_batches(replay, checkpoint_dir):
    return BatchCollector().replay(
        replay.stream(), str(checkpoint_dir), replay.release_next
    )


def test_read_lines_returns_full_line_or_first_field(spark, tmp_path):
    input_lines = [*FIRST_FIELD_CASES, "", "  ", "\t"]
    input_dir = add_input_file(tmp_path, input_lines)
    assert_rows(lines.read_lines(spark, input_dir), zip(input_lines))
    assert_rows(
        lines.read_lines(spark, input_dir, first_field=True),
        zip(FIRST_FIELD_CASES.values()),
    )


def test_socket_lines_returns_streaming_dataframe(spark):
    stream = lines.socket_lines(spark, "localhost", 9999)
    assert stream.isStreaming and stream.dtypes == [("line", "string")]


def test_spooled_counts_accumulate_across_connections(spark, tmp_path):
    for i, input_lines in enumerate([["a b", ""], ["a"]]):
        stream = lines.watch_lines(
            spark, add_input_file(tmp_path / f"connection-{i}", input_lines)
        )
        spool = LineSpool(spark, str(tmp_path / "spool"))
        query = spool.record(stream, interval="100 milliseconds")
        query.processAllAvailable()
        query.stop()
        job = RunningWordCount(spark, str(tmp_path / "output"))
        counts_df = job.catch_up(spool.lines(), str(tmp_path / "checkpoint"))
    assert_rows(counts_df, [("a", 2), ("b", 1), ("", 1)])


def test_rejects_new_checkpoint_with_existing_output(spark, tmp_path):
    job = RunningWordCount(spark, str(tmp_path / "output"))
    job.counts.commit(create_df(spark, "word string, count bigint", [("old", 1)]), 0)
    with pytest.raises(ValueError, match="unknown to"):
        job.start(
            lines.watch_lines(spark, add_input_file(tmp_path / "in", ["a"])),
            str(tmp_path / "new"),
        )


def test_kafka_options_use_same_topic_and_earliest_offset(spark):
    topic = broker.KafkaTopic(
        spark, "broker.example:9092", "tweets", records_per_batch=50
    )
    common_options = {"kafka.bootstrap.servers": "broker.example:9092"}
    read_options = {
        "subscribe": "tweets",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "50",
    }
    assert topic.read_options().items() >= (common_options | read_options).items()
    assert topic.write_options() == common_options | {"topic": "tweets"}


def test_kafka_records_match_stored_topic_schema(spark, tmp_path):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,"
        " timestampType int, headers array<struct<key: string, value: binary>>"
    )
    records_df = broker.from_kafka(
        create_df(spark, schema, [(b"k", b"v", "t", 1, 2, timestamp_at(), 0, [])])
    )
    assert set(records_df.dtypes) == set(
        broker.StoredTopic(spark, str(tmp_path), "t").read().dtypes
    )
    assert rows(broker.to_kafka(records_df).select("key", "value")) == [(b"k", b"v")]


def test_stored_topic_assigns_increasing_offsets(spark, tmp_path):
    topic = broker.StoredTopic(spark, str(tmp_path), "t")
    for batch_id, payloads in enumerate([[b"a", "é\n".encode()], [b""]]):
        topic.publish(
            create_df(spark, "payload binary", zip(payloads)).coalesce(1), batch_id
        )
    ordered_df = (
        topic.read().orderBy("offset_no").select("topic", "partition_no", "payload")
    )
    assert rows(ordered_df) == [("t", 0, b"a"), ("t", 0, "é\n".encode()), ("t", 0, b"")]


def test_files_are_replayed_in_numeric_order(spark, tmp_path):
    df = create_df(
        spark,
        "line string, file_no bigint",
        [("c", 10), ("b", 9), ("a", -1), ("d", 10)],
    )
    replay = Replay.by_file(df, "file_no", str(tmp_path / "files"))
    assert collect_batches(replay, tmp_path / "ck") == [
        [("a", -1)],
        [("b", 9)],
        [("c", 10), ("d", 10)],
    ]


def test_large_file_is_written_in_parallel_and_read_as_one_batch(spark, tmp_path):
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "md5(string(id)) x", "least(id, 1) n"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        replay = Replay.of_lines(df, "x", "n", str(tmp_path))
    stream = lines.watch_lines(spark, replay.watched)
    batches = BatchCollector().replay(stream, str(tmp_path / "ck"), replay.release_next)
    assert list(map(len, batches)) == [1, 39_999]
    assert len(list(tmp_path.glob("watched/batch_no=0/part-*"))) == 1
    assert len(list(tmp_path.glob("watched/batch_no=1/part-*"))) > 2


def test_rows_are_replayed_in_order(spark, tmp_path):
    shuffled_df = spark.range(200).orderBy(F.hash("id"))
    replay = Replay.in_order(shuffled_df, ["id"], str(tmp_path / "in"), batches=3)
    batches = collect_batches(replay, tmp_path / "ck")
    assert len(batches) == 3
    assert [value for batch in batches for (value,) in batch] == list(range(200))


def test_replay_batch_count_scales_with_table_size(
    spark, sample_dir, tmp_path, monkeypatch
):
    size_bytes = os.path.getsize(tables.table_path(sample_dir, "tweet_files"))
    monkeypatch.setattr(tables, "_batch_bytes", lambda _: size_bytes / 4.5)
    with replay_table(spark, sample_dir, "tweet_files", ["line_id"]) as replay:
        assert len(collect_batches(replay, tmp_path)) == 5


def test_single_large_file_is_repartitioned_across_cores(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(tables, "_WORTH_SPREADING_BYTES", 0)
    repartitioned_df = tables.read_table(spark, sample_dir, "book_lines", spread=True)
    num_partitions = repartitioned_df.select(F.spark_partition_id()).distinct().count()
    assert num_partitions == spark.sparkContext.defaultParallelism
    assert_rows(
        repartitioned_df, rows(tables.read_table(spark, sample_dir, "book_lines"))
    )


def test_export_preserves_byte_order_marks(spark, tmp_path):
    bom_rows = [("\N{BYTE ORDER MARK}a",), ("\N{BYTE ORDER MARK}b",)]
    output_dir = export_lines(
        create_df(spark, "x string", bom_rows).coalesce(1), "x", str(tmp_path / "out")
    )
    assert_rows(lines.read_lines(spark, output_dir), bom_rows)


@pytest.mark.parametrize("split_bytes", ["1000", "1m"])
def test_lines_are_numbered_once_regardless_of_split_size(spark, tmp_path, split_bytes):
    files = [
        [str(number % 7 * 1000) for number in range(2000)],
        ["", "x", "x"],
        ["later"],
    ]
    store = LineStore(spark, str(tmp_path / "store"))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        for new_files in (files[:2], [], files[2:]):
            for content in new_files:
                add_input_file(tmp_path / "raw [1] 100%", content)
            store.load(str(tmp_path / "raw*"))
    numbered_lines = [
        (file_no, *line)
        for file_no, content in number_lines(files)
        for line in number_lines(content)
    ]
    assert_rows(
        store.read().select("line_id", "file_no", "line_no", "line"),
        [(line_id, *row) for line_id, row in number_lines(numbered_lines)],
    )
    with pytest.raises(ValueError, match="number of its own"):
        store.load(add_input_file(tmp_path / "other", ["y"]), file_no=F.lit(3))


def test_topic_filter_and_projection_are_pushed_down(spark, sample_dir, capsys):
    read_records(spark, sample_dir).select("payload").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(topic,india-tweets)" in plan
    assert "ReadSchema: struct<topic:string,payload:binary>" in plan
