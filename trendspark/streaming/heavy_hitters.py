"""Estimate the most frequent hashtags in an unbounded stream using bounded state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendspark.analytics.hashtags import COUNT_SCHEMA, tag_ranking_order
from trendspark.operators.grouping import sum_by_key
from trendspark.operators.ranking import top_k
from trendspark.sources.batch_tables import SnapshotTable
from trendspark.streaming.job import StreamJob


class HeavyHitters(StreamJob):
    """Maintains a Misra-Gries summary of tag occurrences with a fixed number of counters.

    For N occurrences, an estimate never overcounts and undercounts by at most N / (counters + 1),
    regardless of arrival order. Tags estimated at N / ``one_in`` or more are reported. N is stored
    in the summary row with a null tag.
    """

    def __init__(
        self, spark: SparkSession, output: str, counters: int = 2000, one_in: int = 400
    ) -> None:
        self.summary = SnapshotTable(spark, f"{output}/summary", COUNT_SCHEMA)
        self.counters = counters
        self.one_in = one_in

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_counts = batch.rollup("tweet_word").count()
        merged = sum_by_key("tweet_word")(
            batch_counts.unionByName(self.summary.read(before=batch_id))
        )
        self.summary.commit(self._shrink(merged), batch_id)

    def result(self) -> DataFrame:
        summary = self.summary.read()
        total = summary.filter("tweet_word IS NULL").select("count").scalar()
        estimates = summary.dropna().select(
            "tweet_word",
            F.col("count").alias("estimated_count"),
            total.alias("total_tags"),
        )
        return estimates.filter(
            F.col("estimated_count") * self.one_in >= F.col("total_tags")
        )

    def preview(self) -> DataFrame:
        return self.result().orderBy(F.desc("estimated_count"), "tweet_word")

    def _shrink(self, counts: DataFrame) -> DataFrame:
        """Decrement each tag by the largest evicted count. The total row always ranks first."""
        eviction_rank = self.counters + 2
        top_counts = top_k(counts, tag_ranking_order(), eviction_rank)
        evicted_count = F.max(F.when(F.col("place") == eviction_rank, F.col("count")))
        decrement = F.when(
            F.col("tweet_word").isNotNull(), evicted_count.over(Window.partitionBy())
        )
        return top_counts.withColumn(
            "count", F.col("count") - F.zeroifnull(decrement)
        ).filter("count > 0")
