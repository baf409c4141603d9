"""Document keys and helpers for joining per-document results back to a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.scratch import materialize

KEY_TYPE = "struct<unnumbered: boolean, number: bigint, version: bigint>"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a sortable composite key that identifies documents even with null or duplicate IDs.

    Keys sort by ``doc_id`` with nulls last, then by a hash of ``text``. Rows that match on both are
    duplicates of the same document and share a key.
    """
    return F.struct(
        docs["doc_id"].isNull().alias("unnumbered"),
        F.zeroifnull(docs["doc_id"]).cast("bigint").alias("number"),
        F.xxhash64(docs["text"]).alias("version"),
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``document`` key and non-null ``text`` for each row."""
    return docs.select(
        document_key(docs).alias("document"), text_or_empty().alias("text")
    )


def id_of(key_col: str) -> Column:
    """Extract the ``doc_id`` from a document key column."""
    return F.when(~F.col(key_col)["unnumbered"], F.col(key_col)["number"])


def join_on_document_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow table with at most one row per ``document`` key.

    The table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting
    the texts. Duplicate texts with different IDs have different join keys, so only rows with the
    same ID and text can skew a partition, and adaptive query execution splits such partitions.
    """
    join_condition = document_key(docs) == results["document"]
    return docs.join(results.hint("shuffle_hash"), join_condition, how)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose key appears in the ``document`` column of ``excluded``."""
    return join_on_document_key(
        docs, materialize(excluded.select("document").distinct()), "left_anti"
    )


def is_held_out(num_folds: int) -> Column:
    """Check whether ``doc_id`` is null or its CRC-32 as a string is divisible by ``num_folds``."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )
