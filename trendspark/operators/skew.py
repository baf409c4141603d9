"""Broadcast and salted joins for data with skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from trendspark.session import get_shuffle_partitions
from trendspark.sources.filesystem import Location

BROADCAST_BYTES = 8 << 20
DECODED_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 32
_MAX_SALTS = 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast, on disk and in memory.

    The on-disk size must also be within the session's broadcast threshold. Small files can hold
    millions of wide rows that compress well, so the decoded size is estimated too.
    """
    spark = df.sparkSession
    files = df.inputFiles()
    remaining_bytes = min(BROADCAST_BYTES, spark._jconf.autoBroadcastJoinThreshold())
    for path in files:
        remaining_bytes -= Location.from_uri(spark, path).size()
        if remaining_bytes < 0:
            return False
    if not files:
        return False

    field_sizes = (
        _decoded_bytes(df[field.name], field.dataType) for field in df.schema
    )
    row_sizes_df = df.select(
        sum(field_sizes, F.lit(_ROW_OVERHEAD_BYTES)).alias("bytes")
    )
    limited_df = row_sizes_df.coalesce(1).limit(
        DECODED_BROADCAST_BYTES // _ROW_OVERHEAD_BYTES + 1
    )
    return (
        limited_df.agg(F.sum("bytes")).collect()[0][0] or 0
    ) <= DECODED_BROADCAST_BYTES


def _decoded_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size: an 8-byte field slot plus any variable-length data."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _decoded_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        sizes = F.transform(
            value, lambda element: _decoded_bytes(element, data_type.elementType)
        )
        payload_bytes = F.aggregate(
            sizes, F.lit(0).cast("bigint"), lambda total, size: total + size
        )
    elif isinstance(data_type, MapType):
        payload_bytes = _decoded_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        payload_bytes += _decoded_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    else:
        return F.lit(8)
    return 8 + F.zeroifnull(payload_bytes)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small, for joins without hot keys."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Join to a materialized lookup table by broadcast if it is small, else with ``salted_join``.

    ``lookup_df`` must be a file scan with only filters and projections applied, so that the file
    sizes bound its size. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, how, weight)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Join on ``key``, salting hot keys to spread their rows across tasks.

    A key is hot if it would fill more than half of an average partition. Its rows are salted with a
    hash of the whole row, which is deterministic across task retries, and its matching rows in
    ``lookup_df`` are replicated for every salt. Exact duplicate rows get the same salt, so callers
    should pre-aggregate them into counts or include a unique ID.

    Detecting hot keys takes an extra pass over ``rows``. If that is expensive, set ``weight`` to a
    column of ``lookup_df`` that is roughly proportional to each key's row count.
    """
    num_salts = min(get_shuffle_partitions(rows.sparkSession), _MAX_SALTS)
    min_support = 1 / (2 * num_salts)
    if weight:
        hot_keys_df = lookup_df.filter(
            F.col(weight) > min_support * lookup_df.agg(F.sum(weight)).scalar()
        )
        hot_keys = [row[key] for row in hot_keys_df.select(key).take(2 * num_salts)]
    else:
        hot_keys = rows.select(key).dropna().freqItems([key], min_support).first()[0]

    is_hot = F.col(key).isin(hot_keys)
    row_salt = F.pmod(F.hash(*rows.columns), F.lit(num_salts))
    lookup_salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(num_salts - 1))).otherwise(
        F.array(F.lit(0))
    )
    salted_df = rows.withColumn(
        "_salt", F.when(is_hot | F.col(key).isNull(), row_salt).otherwise(0)
    )
    replicated_df = lookup_df.withColumn("_salt", F.explode(lookup_salts))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
