"""Validate, load and merge raw CSV exports of ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.analytics.ratings import get_latest_ratings
from trendspark.operators.grouping import latest_by_key
from trendspark.operators.skew import broadcast_if_small
from trendspark.scratch import materialize
from trendspark.sources.batch_tables import AppendTable, MergeTable
from trendspark.sources.tables import SCHEMAS

# The header line of a rating export.
EXPORT_HEADER = ("userId", "movieId", "rating", "timestamp")

_FIELD_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "rated_at": "bigint",
}
_RATING_KEY = ["user_id", "movie_id"]

_ID_PATTERN = r"\A[0-9]{1,18}\z"
_TIMESTAMP_PATTERN = r"\A[0-9]{1,10}\z"
_RATING_PATTERN = r"\A0*([0-4]\.50*|[1-5](\.0+)?)\z"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``status`` and four typed fields, which are null unless the status is 'ok'."""
    line, fields = F.col("line"), F.col("_fields")
    user_id, movie_id, rating, timestamp = values = [
        F.trim(F.get(fields, index)) for index in range(4)
    ]
    status = (
        F.when(line.isNull() | (F.trim(line) == ""), "blank")
        .when(line == ",".join(EXPORT_HEADER), "header")
        .when(F.size(fields) != 4, "bad_shape")
        .when(~user_id.rlike(_ID_PATTERN) | ~movie_id.rlike(_ID_PATTERN), "bad_id")
        .when(~rating.rlike(_RATING_PATTERN), "bad_rating")
        .when(~timestamp.rlike(_TIMESTAMP_PATTERN), "bad_time")
        .otherwise("ok")
    )
    typed_columns = {
        name: F.when(F.col("status") == "ok", value.try_cast(data_type))
        for (name, data_type), value in zip(_FIELD_TYPES.items(), values)
    }
    split_lines = lines.withColumn("_fields", F.split(line, ",", 5))
    return (
        split_lines.withColumn("status", status)
        .withColumns(typed_columns)
        .drop("_fields")
    )


class ExportLedger:
    """Append-only table of export lines, partitioned into valid, quarantined and skipped rows.

    Each load writes all three partitions in one pass and one commit, ignoring already loaded lines.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SCHEMAS['rating_csv']}, status string, {SCHEMAS['ratings']}, shelf string"
        self._lines = AppendTable(spark, path, schema, partition_by=["shelf"])

    def load(self, lines: DataFrame) -> None:
        """Validate and append new lines, given columns ``line_id``, ``file_no`` and ``line``."""
        status = F.col("status")
        partition_value = (
            F.when(status == "ok", "ratings")
            .when(status.isin("blank", "header"), "skipped")
            .otherwise("quarantine")
        )
        batch_id = self.load_count()
        min_file_no = lines.agg(F.min("file_no")).scalar()
        existing_lines = self._lines.read(before=batch_id).filter(
            F.col("file_no") >= min_file_no
        )
        new_lines = lines.join(existing_lines, ["file_no", "line_id"], "left_anti")
        validated = validate_lines(new_lines).withColumns(
            {"shelf": partition_value, "line": F.when(status != "ok", F.col("line"))}
        )
        self._lines.commit(validated, batch_id)

    def load_count(self) -> int:
        """Return the number of committed loads, which is also the next batch ID."""
        return self._lines.next_batch_id()

    def ratings(self, batch_id: int | None = None) -> DataFrame:
        """Return the valid lines as typed rows, optionally limited to one batch."""
        lines = (
            self._lines.read()
            if batch_id is None
            else self._lines.read_batches([batch_id])
        )
        return lines.filter("shelf = 'ratings'").select("line_id", *_FIELD_TYPES)

    def quarantine(self) -> DataFrame:
        """Return the raw lines that failed validation, with their file number and ``reason``."""
        invalid_lines = self._lines.read().filter("shelf = 'quarantine'")
        return invalid_lines.select(
            "line_id", "file_no", F.col("status").alias("reason"), "line"
        )

    def report(self) -> DataFrame:
        """Return the validation status and typed fields of every line."""
        return self._lines.read().select("line_id", "status", *_FIELD_TYPES)


class RatingStore:
    """Table of the latest rating per user and movie, maintained by upserting exports.

    The large seed table is written once. A merge stores only the rows that add to or supersede it,
    and conflict resolution does not depend on export order. Merges are therefore idempotent and
    safe to retry after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ledger = ExportLedger(spark, f"{path}/exports")
        self._seeded = AppendTable(spark, f"{path}/seed", SCHEMAS["ratings"])
        self._changes = MergeTable(
            spark,
            f"{path}/changes",
            f"{SCHEMAS['ratings']}, line_id bigint, outcome string",
            latest_by_key(_RATING_KEY, by=["rated_at", "line_id"]),
        )

    def seed(self, ratings: DataFrame) -> None:
        """Write the initial ratings before the first merge. Subsequent calls are no-ops."""
        if self._seeded.next_batch_id():
            return
        if self._changes.next_batch_id():
            raise ValueError("a store cannot be seeded after its first merge")
        self._seeded.commit(get_latest_ratings(ratings), 0)

    def merge(self, lines: DataFrame) -> None:
        """Upsert export lines, keeping the latest rating and breaking ties by highest ``line_id``."""
        self.ledger.load(lines)
        for batch_id in range(self._changes.next_batch_id(), self.ledger.load_count()):
            self._changes.commit(
                self._winning_updates(self.ledger.ratings(batch_id)), batch_id
            )

    def read(self) -> DataFrame:
        """Return the ratings with their net merge ``outcome``: inserted, updated or kept."""
        changed_keys = broadcast_if_small(
            self._changes.read_unmerged().select(*_RATING_KEY)
        )
        unchanged = self._seeded.read().join(changed_keys, _RATING_KEY, "left_anti")
        changes = self._changes.read().drop("line_id")
        return unchanged.withColumn("outcome", F.lit("kept")).unionByName(changes)

    def _winning_updates(self, updates: DataFrame) -> DataFrame:
        updates = materialize(
            latest_by_key(_RATING_KEY, by=["rated_at", "line_id"])(updates)
        )
        seed_matches = self._seeded.read().join(
            broadcast_if_small(updates), _RATING_KEY, "left_semi"
        )
        joined = updates.join(
            seed_matches.selectExpr(*_RATING_KEY, "rated_at AS seeded_at"),
            _RATING_KEY,
            "left",
        )
        return joined.filter("seeded_at IS NULL OR seeded_at <= rated_at").withColumn(
            "outcome", F.expr("IF(seeded_at IS NULL, 'inserted', 'updated')")
        )
