"""Integrity checks for broker topic records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.operators.sequence import pair_adjacent_rows

PARTITION_KEY = ["topic", "partition_no"]


def audit_partitions(records: DataFrame) -> DataFrame:
    """Report each topic partition's offset range, gaps, and null, invalid UTF-8 and resent payloads.

    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    digest = F.unhex(F.sha2("payload", 256))
    messages = records.groupBy(*PARTITION_KEY, "sent_at", digest.alias("digest")).agg(
        F.count("*").alias("sendings"),
        F.count_if(~F.is_valid_utf8(F.col("payload").cast("string"))).alias("invalid"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
    )
    partition_stats = messages.groupBy(*PARTITION_KEY).agg(
        F.sum("sendings").alias("record_count"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.expr("sum(IF(digest IS NULL, sendings, 0))").alias("null_count"),
        F.sum("invalid").alias("invalid_count"),
        F.expr("sum(IF(digest IS NULL, 0, sendings - 1))").alias("resent_count"),
    )

    offset_pairs = pair_adjacent_rows(
        records, PARTITION_KEY, "offset_no", "offset_no", "offset_no"
    )
    gap_size = F.col("after") - F.col("before") - 1
    gaps = offset_pairs.groupBy(*PARTITION_KEY).agg(
        F.count_if(gap_size > 0).alias("gap_count"),
        F.max(gap_size).alias("longest_gap"),
    )
    return partition_stats.join(gaps, PARTITION_KEY, "left").select(
        *PARTITION_KEY,
        "record_count",
        "first_offset",
        "last_offset",
        F.zeroifnull("gap_count").alias("gap_count"),
        F.zeroifnull("longest_gap").alias("longest_gap"),
        "null_count",
        "invalid_count",
        "resent_count",
    )
