"""Backfill counts from a folder's existing files in one batch, then stream its new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.analytics.hashtags import (
    COUNT_SCHEMA,
    count_tags,
    tag_ranking_order,
    extract_text_tags,
)
from trendspark.sources.batch_tables import SnapshotTable
from trendspark.sources.lines import read_lines, watch_lines
from trendspark.streaming.job import StreamJob

_FILE_PATH_COLUMN = "_metadata.file_path"


class Backlog:
    """Stores the tag counts and paths of the files that existed before streaming started."""

    listed_files_limit = 10_000

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path, f"file string, {COUNT_SCHEMA}")

    def count(self, folder: str) -> None:
        """Count the tags in the folder's current files, unless the backlog is already committed."""
        if self._table.next_batch_id():
            return
        lines = read_lines(self._table.spark, folder).withColumn(
            "file", F.col(_FILE_PATH_COLUMN)
        )
        tags = extract_text_tags(lines, "line")
        # Compute counts and paths in one pass and commit them together to keep them consistent.
        grouped = tags.groupingSets([["file"], ["tweet_word"]], "file", "tweet_word")
        self._table.commit(grouped.count(), 0)

    def counts(self) -> DataFrame:
        """Return the ``count`` of each tag in the backlog."""
        return self._table.read().filter("file IS NULL").drop("file")

    def exclude(self, lines: DataFrame) -> DataFrame:
        """Filter backlog files out of a file stream.

        If there are at most ``listed_files_limit`` of them, they are pruned without being opened.
        """
        files = self._table.read().select("file").dropna()
        paths = [row.file for row in files.take(self.listed_files_limit + 1)]
        if len(paths) <= self.listed_files_limit:
            return lines.filter(~F.col(_FILE_PATH_COLUMN).isin(paths))
        return (
            lines.withColumn("file", F.col(_FILE_PATH_COLUMN))
            .join(files, "file", "left_anti")
            .drop("file")
        )


class TrendHandover(StreamJob):
    """Counts hashtags across a folder's historical and newly arriving files."""

    output_mode = "complete"
    keeps_counts = True

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.backlog = Backlog(spark, f"{output}/history")
        self.live = SnapshotTable(spark, f"{output}/live", COUNT_SCHEMA)

    def new_lines(self, folder: str) -> DataFrame:
        """Run the backfill if needed, and return a stream of lines from files that arrive later."""
        self.backlog.count(folder)
        return self.backlog.exclude(watch_lines(self.live.spark, folder))

    def transform(self, stream: DataFrame) -> DataFrame:
        return count_tags(extract_text_tags(stream, "line"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.live.commit(batch, batch_id)

    def result(self) -> DataFrame:
        history = self.backlog.counts().toDF("tweet_word", "history_count")
        live = self.live.read().toDF("tweet_word", "live_count")
        joined = history.join(live, "tweet_word", "full").fillna(0)
        return joined.withColumn("count", F.col("history_count") + F.col("live_count"))

    def preview(self) -> DataFrame:
        return self.result().orderBy(tag_ranking_order())
