"""Hashtag counts per event-time window, for records that may arrive arbitrarily late.

A watermark would drop late records, and without one Spark's window state would grow unbounded.
These jobs keep no state on the executors: each batch adds its partial counts to a stored table.
They expect a stream of tag occurrences with ``sent_at``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.analytics.hashtags import COUNT_SCHEMA, count_tags, tag_ranking_order
from trendspark.functions.times import floor_divide
from trendspark.operators.grouping import latest_by_key, sum_by_key
from trendspark.operators.ranking import top_k_per_group
from trendspark.sources.batch_tables import MergeTable
from trendspark.streaming.job import StreamJob


class WindowCounts(StreamJob):
    """Counts each tag in epoch-aligned tumbling windows."""

    def __init__(
        self, spark: SparkSession, output: str, window_seconds: int = 180
    ) -> None:
        schema = f"window_start timestamp, {COUNT_SCHEMA}"
        merge_fn = sum_by_key("window_start", "tweet_word")
        self.counts = MergeTable(spark, f"{output}/counts", schema, merge_fn)
        self.window_seconds = window_seconds

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = count_tags(
            batch_df, F.window("sent_at", f"{self.window_seconds} seconds")
        )
        self.counts.commit(
            counts.withColumn("window_start", F.col("window.start")), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    def preview(self) -> DataFrame:
        return self.result().orderBy(F.desc("window_start"), *tag_ranking_order())


class SlidingBoards(StreamJob):
    """Ranks the top tags per sliding window (by default one hour, sliding every 15 minutes).

    Each occurrence is counted once, in a pane spanning one slide interval. A window's leaderboard
    sums its panes, and each batch recomputes only the windows whose panes it updated.
    """

    listed_panes_limit = 2000

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        slide_seconds: int = 900,
        panes_per_window: int = 4,
        size: int = 10,
    ) -> None:
        self.panes = MergeTable(
            spark,
            f"{output}/panes",
            f"pane bigint, {COUNT_SCHEMA}",
            sum_by_key("pane", "tweet_word"),
        )
        self.boards = MergeTable(
            spark,
            f"{output}/boards",
            f"window_start timestamp, place int, {COUNT_SCHEMA}, version bigint",
            latest_by_key(["window_start", "place"], by=["version"]),
        )
        self.slide_seconds = slide_seconds
        self.panes_per_window = panes_per_window
        self.size = size

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        pane = floor_divide(F.unix_seconds("sent_at"), self.slide_seconds).alias("pane")
        self.panes.commit(count_tags(batch_df, pane), batch_id)

        counts = sum_by_key("first_pane", "tweet_word")(self._touched_windows(batch_id))
        boards = top_k_per_group(
            counts, ["first_pane"], tag_ranking_order(), self.size
        ).withColumns(
            {
                "window_start": F.timestamp_seconds(
                    F.col("first_pane") * self.slide_seconds
                ),
                "version": F.lit(batch_id),
            }
        )
        self.boards.commit(boards, batch_id)

    def result(self) -> DataFrame:
        return self.boards.read().drop("version")

    def preview(self) -> DataFrame:
        return self.result().orderBy(F.desc("window_start"), "place")

    def _touched_windows(self, batch_id: int) -> DataFrame:
        """Return the pane counts of each window affected by the batch, keyed by ``first_pane``.

        An ``IN`` predicate on the panes lets the scan skip the rest of the history. If the batch
        updates more than ``listed_panes_limit`` panes, every window is recomputed instead.
        """
        pane_offsets = range(self.panes_per_window)
        pane_counts = self.panes.read_unmerged(before=batch_id + 1).withColumn(
            "first_pane", F.expr(f"explode(sequence(pane - {pane_offsets[-1]}, pane))")
        )
        updated_panes = self.panes.read_batches([batch_id]).select("pane").distinct()
        updated_pane_rows = updated_panes.take(self.listed_panes_limit + 1)
        if not updated_pane_rows:
            pane_counts = pane_counts.limit(0)
        elif len(updated_pane_rows) <= self.listed_panes_limit:
            windows = {
                row.pane - offset
                for row in updated_pane_rows
                for offset in pane_offsets
            }
            panes = {window + offset for window in windows for offset in pane_offsets}
            pane_counts = pane_counts.filter(
                f"pane IN ({_format_sorted_numbers(panes)}) AND first_pane IN ({_format_sorted_numbers(windows)})"
            )
        return pane_counts.drop("pane")


def _format_sorted_numbers(numbers: set[int]) -> str:
    return ", ".join(map(str, sorted(numbers)))
