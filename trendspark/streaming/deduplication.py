"""Deduplicate redelivered records across batches and restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key once, in the batch where it first appears. Requires update output mode.

    Unlike ``dropDuplicates``, this pre-aggregates before the shuffle, so heavily duplicated keys
    do not cause skew. In a stream, ``current_timestamp`` is the batch timestamp and is restored on
    replay, so it distinguishes new keys from previously seen ones.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return timestamped.groupBy(*keys).agg(is_new).filter("_is_new").drop("_is_new")
