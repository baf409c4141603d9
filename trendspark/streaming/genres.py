"""A running histogram of ratings per genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.analytics.ratings import movie_genres
from trendspark.operators.grouping import sum_by_key
from trendspark.sources.batch_tables import SnapshotTable
from trendspark.streaming.job import StreamJob


class GenreHistogram(StreamJob):
    """Consumes a stream of ratings and writes a full histogram snapshot after every batch.

    Each batch is pre-aggregated by movie before the catalog join, so a hot key contributes only a
    few rows and the catalog need not fit in memory. Movies without a genre are counted under null.
    """

    def __init__(self, movies: DataFrame, output: str) -> None:
        schema = "genre string, rating double, rating_count bigint"
        self.histogram = SnapshotTable(
            movies.sparkSession, f"{output}/histogram", schema
        )
        self.genres = movie_genres(movies).select("movie_id", "genre")

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("movie_id", "rating")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        movie_counts = batch.groupBy("movie_id", "rating").agg(
            F.count("*").alias("rating_count")
        )
        batch_counts = movie_counts.join(self.genres, "movie_id", "left").drop(
            "movie_id"
        )
        totals = sum_by_key("genre", "rating")(
            batch_counts.unionByName(self.histogram.read(before=batch_id))
        )
        self.histogram.commit(totals, batch_id)

    def result(self) -> DataFrame:
        return self.histogram.read()

    def preview(self) -> DataFrame:
        return self.result().orderBy("genre", "rating")
