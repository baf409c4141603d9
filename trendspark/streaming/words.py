"""Running word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.analytics.words import count_words
from trendspark.functions.text import line_pieces
from trendspark.operators.grouping import aggregate
from trendspark.sources.batch_tables import MergeTable, SnapshotTable
from trendspark.streaming.job import StreamJob


class RunningWordCount(StreamJob):
    """Counts words in a stream of ``line`` and writes a full snapshot after every batch."""

    output_mode = "complete"
    keeps_counts = True

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.counts = SnapshotTable(
            spark, f"{output}/counts", "word string, count bigint"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_words(stream_df).withColumnRenamed("total_count", "count")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.commit(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class WordCountUpsert(StreamJob):
    """Counts words in a stream of ``file_no`` and ``tweet``, upserting only the changed counts.

    Unlike ``RunningWordCount``, its cost per batch does not grow with the vocabulary.
    """

    output_mode = "update"
    keeps_counts = True

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = "word string, count bigint, first_file bigint, last_file bigint"
        self.counts = MergeTable(
            spark, f"{output}/counts", schema, _get_latest_word_counts
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        words = stream_df.select(
            "file_no", F.explode(line_pieces(F.col("tweet"))).alias("word")
        )
        return aggregate(
            words,
            ["word"],
            count="count(*)",
            first_file="min(file_no)",
            last_file="max(file_no)",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.commit(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


def _get_latest_word_counts(versions: DataFrame) -> DataFrame:
    """Return the latest count and file range for each word.

    Counts only increase and file ranges only widen, so min and max give the latest values.
    """
    return aggregate(
        versions,
        ["word"],
        count="max(count)",
        first_file="min(first_file)",
        last_file="max(last_file)",
    )
