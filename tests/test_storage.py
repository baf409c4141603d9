"""Tests for intermediate tables, batch tables and the rating store."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df, rows
from trendspark.analytics.rating_exports import ExportLedger, RatingStore
from trendspark.operators.grouping import sum_by_key
from trendspark.plans.catalog import REPORTS
from trendspark.scratch import (
    CHECKPOINT_DIR,
    Scratch,
    materialize,
    scratch_scope,
    shared_folder,
)
from trendspark.session import default_settings, temporary_settings
from trendspark.sources.batch_tables import (
    AppendTable,
    LogTable,
    MergeTable,
    SnapshotTable,
)
from trendspark.sources.filesystem import Location

SEED_RATINGS = [
    (1, 1, 3.0, 100),
    (1, 2, 3.0, 100),
    (1, 3, 3.0, 100),
    (1, 3, 4.0, 100),
    (1, 4, 9.0, 100),
]
FIRST_EXPORT = [
    (1, 1, "1,1,1,100"),
    (2, 1, "1,2,1,99"),
    (3, 1, "1,4,1,5"),
    (4, 1, "1,2,ten,200"),
]
SECOND_EXPORT = [(5, 2, "1,1,2,100"), (6, 2, "1,4,2,4"), (7, 2, "")]
MERGED_RATINGS = [
    (1, 1, 2.0, 100, "updated"),
    (1, 2, 3.0, 100, "kept"),
    (1, 3, 4.0, 100, "kept"),
    (1, 4, 1.0, 5, "inserted"),
]


def list_batch_ids(table_dir: Path) -> list[int]:
    return sorted(int(path.name.split("=")[1]) for path in table_dir.glob("batch_id=*"))


def test_intermediate_tables_are_written_to_shared_folder(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR)
    assert shared_folder(spark) == checkpoint_dir
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        shared_folder(spark)


def test_keep_last_deletes_only_its_own_older_tables(spark):
    scratch = Scratch()
    dfs = [
        materialize(spark.range(1)),
        *(scratch.write(spark.range(1)) for _ in range(2)),
    ]
    scratch.keep_last()
    files_exist = [Location.from_uri(spark, df.inputFiles()[0]).exists() for df in dfs]
    assert files_exist == [True, False, True]


def test_scratch_scope_deletes_only_scratch_created_within_it(spark):
    outer_scratch = Scratch()
    with scratch_scope():
        dfs = [materialize(spark.range(1)), outer_scratch.write(spark.range(1))]
    files_exist = [Location.from_uri(spark, df.inputFiles()[0]).exists() for df in dfs]
    assert files_exist == [False, True]


@pytest.mark.parametrize(
    "name",
    [
        "word_pair_count",
        "hashtag_trend_folder",
        "feed_to_trend_board",
        "hashtag_milestone_stream",
    ],
)
def test_multi_step_report_cleans_up_intermediate_tables(spark, sample_dir, name):
    existing_paths = set(Path(shared_folder(spark)).glob("trendspark-*/*"))
    assert rows(REPORTS[name](spark, sample_dir))
    assert (
        len(set(Path(shared_folder(spark)).glob("trendspark-*/*")) - existing_paths)
        == 1
    )


def test_settings_are_restored_and_user_values_override_defaults(spark):
    with temporary_settings(spark, {"test.chosen": "user"}):
        with default_settings(
            spark, {"test.chosen": "default", "test.open": "default"}
        ):
            assert spark.conf.get("test.chosen") == "user"
            assert spark.conf.get("test.open") == "default"
        assert spark.conf.get("test.open", None) is None
    assert spark.conf.get("test.chosen", None) is None


def test_batch_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.commit(spark.range(2), 0)
    assert not table.commit(spark.range(5), 0)
    with pytest.raises(PySparkException, match="staged failure"):
        table.commit(
            spark.range(99).filter("assert_true(id < 98, 'staged failure') IS NULL"), 1
        )
    assert_rows(table.read(), [(0,), (1,)])

    assert table.commit(spark.range(7, 8), 1)
    assert_rows(table.read(), [(0,), (1,), (7,)])
    assert rows(table.read(before=0)) == []


def test_read_ignores_non_batch_directories(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.commit(spark.range(1), 0)
    AppendTable(spark, str(tmp_path / "raw"), "id bigint").commit(spark.range(5), 0)
    assert rows(table.read()) == [(0,)]


def test_next_batch_id_uses_few_filesystem_lookups(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    original_exists = Location.exists
    lookups = []
    monkeypatch.setattr(
        Location, "exists", lambda path: lookups.append(path) or original_exists(path)
    )
    monkeypatch.delattr(Location, "names")
    for num_batches in [*range(18), 1000]:
        for batch_id in range(num_batches):
            (tmp_path / f"batch_id={batch_id}").mkdir(exist_ok=True)
        lookups.clear()
        assert table.next_batch_id() == num_batches
        assert len(lookups) <= 20


@pytest.mark.parametrize(
    ("file_format", "partition_by"), [("text", []), ("parquet", ["kind"])]
)
def test_time_travel_reads_handle_empty_batches(
    spark, tmp_path, file_format, partition_by
):
    schema = ", ".join(f"{name} string" for name in ["line", *partition_by])
    table = AppendTable(spark, str(tmp_path), schema, file_format, partition_by)
    lines_df = spark.range(1, numPartitions=1).selectExpr("'a' AS line", "'b' AS kind")
    table.commit(lines_df.limit(0), 0)
    assert rows(table.read()) == rows(table.read(before=1)) == []
    for batch_id in (1, 2):
        table.commit(lines_df, batch_id)
    assert [table.read(before).count() for before in (1, 2, 3, None)] == [0, 1, 2, 2]


def test_retention_preserves_snapshots_from_earlier_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SnapshotTable, "versions_kept", 2)
    SnapshotTable(spark, str(tmp_path), "id bigint").commit(spark.range(1), 0)
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(1, 5):
        table.commit(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert list_batch_ids(tmp_path) == [0, 3, 4]
    assert (rows(table.read()), rows(table.read(before=4))) == ([(4,)], [(3,)])


def test_compaction_keeps_every_change_exactly_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(MergeTable, "fan_in", 3)
    monkeypatch.setattr(MergeTable, "versions_kept", 2)
    table = MergeTable(spark, str(tmp_path), "id bigint, n bigint", sum_by_key("id"))
    for batch_id in range(13):
        change = {"n": F.lit(2**batch_id).cast("bigint"), "surplus": F.lit("ignored")}
        table.commit(spark.range(1, numPartitions=1).withColumns(change), batch_id)
        assert rows(table.read()) == [(0, 2 ** (batch_id + 1) - 1)]
    assert list_batch_ids(tmp_path) == [8, 11, 12]


def test_log_compaction_reduces_files_without_duplicating_rows_for_consumers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(LogTable, "run_length", 2)
    monkeypatch.setattr(MergeTable, "fan_in", 2)
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 7, 8]:
        log = LogTable(spark, str(tmp_path), "id bigint")
        log.commit(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    expected = [(batch_id,) for batch_id in range(9)]
    assert (log.next_batch_id(), len(log.read().inputFiles())) == (9, 2)
    assert_rows(log.read(), expected)
    assert_rows(log.read(before=3), expected[:3])
    assert_rows(spark.read.parquet(str(tmp_path), recursiveFileLookup=True), expected)


def test_export_load_is_idempotent(spark, tmp_path):
    for lines in (FIRST_EXPORT, FIRST_EXPORT + SECOND_EXPORT):
        ledger = ExportLedger(spark, str(tmp_path))
        ledger.load(create_df(spark, "rating_csv", lines))
    assert_rows(ledger.ratings().select("line_id"), [(1,), (2,), (3,), (5,), (6,)])
    assert rows(ledger.quarantine()) == [(4, 1, "bad_rating", "1,2,ten,200")]


@pytest.mark.parametrize(
    "exports",
    [[FIRST_EXPORT, SECOND_EXPORT], [SECOND_EXPORT, FIRST_EXPORT, SECOND_EXPORT]],
    ids=["in order", "reversed and repeated"],
)
def test_merge_is_order_independent(spark, tmp_path, exports):
    store = RatingStore(spark, str(tmp_path))
    for lines in exports:
        store.seed(create_df(spark, "ratings", SEED_RATINGS))
        store.merge(create_df(spark, "rating_csv", lines))
    assert_rows(store.read(), MERGED_RATINGS)


def test_merge_interrupted_after_load_is_completed_by_next_merge(spark, tmp_path):
    store = RatingStore(spark, str(tmp_path))
    store.seed(create_df(spark, "ratings", SEED_RATINGS))
    store.ledger.load(create_df(spark, "rating_csv", FIRST_EXPORT))
    store.merge(create_df(spark, "rating_csv", SECOND_EXPORT))
    assert_rows(store.read(), MERGED_RATINGS)
