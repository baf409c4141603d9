"""WARC (ISO 28500) record serialization and parsing, and a DataFrame reader for WARC archives."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trendspark.llm.archive_files import (
    iter_archive_files,
    to_record_batches,
    read_archive_files,
    read_up_to,
    split_http_response,
)
from trendspark.operators.skew import lookup_join
from trendspark.scratch import materialize

_FIELDS_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys([*_FIELDS_BY_COLUMN, "http_head"], pa.string())
    | {"payload": pa.binary(), "intact": pa.bool_()}
)


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def render_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, adding its length and block digest. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (keyed by lowercase name) and block, skipping bytes in between.

    A corrupt gzip member yields a record with no fields and an empty block, then parsing resumes.
    """
    while True:
        try:
            if not (line := stream.readline()):
                return
            if line.startswith(b"WARC/"):
                fields = _read_fields(stream)
                length = fields.get("content-length", "")
                yield fields, read_up_to(
                    stream, int(length) if length.isdecimal() else 0
                )
        except zlib.error:
            yield {}, b""


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or compressed WARC files under ``path``, one row per record.

    ``record_id``, ``record_type``, ``url``, ``date``, ``content_type``, ``payload_digest`` and
    ``refers_to`` hold the raw header values. The block is split into ``http_head`` and ``payload``.
    ``intact`` is true if the block matches its declared length and, when present, its SHA-1 digest.
    A decompression error produces a row with ``intact`` false and null header columns.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for _, stream in iter_archive_files(batches)
            for record in parse_records(stream)
        )
        return to_record_batches(
            (_record_to_row(*record) for record in records), _RECORD_SCHEMA
        )

    return read_archive_files(spark, path).mapInArrow(
        parse_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``: a struct of ``columns`` from the ``refers_to`` record, or null if none.

    The input is materialized first, so select only the columns needed. Record ids must be unique.
    """
    materialized = materialize(records)
    originals = materialized.where("refers_to IS NULL").select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    return lookup_join(materialized, originals, "refers_to", "left")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to a blank line. An indented line continues the previous value."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip():
        if name is not None and line[0] in " \t":
            value = f"{fields[name]} {line.lstrip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
        fields[name] = value.strip()
    return fields


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head, payload = split_http_response(block) if is_http else (b"", block)
    expected_digest = fields.get("warc-block-digest", "")
    digest_valid = not expected_digest.startswith(
        "sha1:"
    ) or expected_digest == sha1_digest(block)
    return {
        column: fields.get(field) for column, field in _FIELDS_BY_COLUMN.items()
    } | {
        "http_head": http_head.decode("latin-1"),
        "payload": payload,
        "intact": digest_valid and fields.get("content-length") == str(len(block)),
    }
