"""Alerts for hashtags whose running count reaches a power of ten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.analytics.hashtags import COUNT_SCHEMA, count_tags
from trendspark.functions.evaluation import nested_literal
from trendspark.operators.grouping import sum_by_key
from trendspark.operators.sequence import with_preceding_aggregates
from trendspark.sources.batch_tables import LogTable, MergeTable
from trendspark.streaming.job import StreamJob

_MILESTONES = [10**power for power in range(1, 19)]
_MIN_FILE_NO = -(2**63)


class MilestoneAlerts(StreamJob):
    """Appends an alert at the line where a tag's count reaches 10, 100, 1,000 and so on.

    Expects tag occurrences with ``file_no`` and ``line_id``. Batches must arrive in that order.
    """

    rereads_batch = True

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = "tweet_word string, milestone bigint, file_no bigint, line_id bigint"
        self.alerts = LogTable(spark, f"{output}/alerts", schema)
        self.counts = MergeTable(
            spark, f"{output}/counts", COUNT_SCHEMA, sum_by_key("tweet_word")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = count_tags(batch_df)
        prior_counts = self.counts.read_unmerged(before=batch_id).join(
            batch_counts, "tweet_word", "left_semi"
        )
        self.alerts.commit(_find_milestone_crossings(batch_df, prior_counts), batch_id)
        self.counts.commit(batch_counts, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _find_milestone_crossings(
    occurrences: DataFrame, prior_counts: DataFrame
) -> DataFrame:
    """Return the lines where counts, starting from ``prior_counts``, reach a ``milestone``."""
    initial_counts = prior_counts.withColumns(
        {"file_no": F.lit(_MIN_FILE_NO), "line_id": F.lit(0)}
    )
    line_counts = count_tags(occurrences, "file_no", "line_id").unionByName(
        initial_counts
    )
    running_counts = with_preceding_aggregates(
        line_counts, ["tweet_word"], ["file_no", "line_id"], sums=["count"]
    )

    before = F.col("count_before")
    after = F.col("count_before") + F.col("count")
    gains_digit = F.length(after.cast("string")) > F.length(before.cast("string"))
    milestones = nested_literal(_MILESTONES, "array<bigint>")
    crossed_milestones = F.filter(
        milestones, lambda milestone: (before < milestone) & (milestone <= after)
    )
    crossing_lines = running_counts.filter(
        gains_digit & (F.col("file_no") != _MIN_FILE_NO)
    )
    return crossing_lines.withColumn("milestone", F.explode(crossed_milestones))
