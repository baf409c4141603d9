"""I/O helpers for ARC and WARC files: concatenated records, each in its own gzip member."""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm.gzip_members import MEMBER_START, MemberStream
from trendspark.sources.filesystem import Location

_BATCH_BYTES = 4 << 20
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as a row with its ``archive`` path and full ``content``.

    A task holds one file in memory at a time, which suits typical sizes of up to about 100 MB.
    """
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS archive", "content")
    )


def write_archive_files(members: DataFrame, path: str, suffix: str) -> None:
    """Write a column of ``gzip_member`` output to a new directory, one file per task.

    Spark has no raw binary writer, but its text writer copies bytes unchanged and commits them
    exactly once on any file system. It appends a line separator to each row, so each member's
    trailing zero byte is stripped and written back as the separator.
    """
    member = members[0]
    text_df = members.select(
        F.substring(member, 1, F.length(member) - 1).cast("string")
    )
    text_df.write.text(path, compression="none", lineSep="\0")
    output_dir = Location(members.sparkSession, path)
    for name in output_dir.names():
        (output_dir / name).rename(output_dir / (name.removesuffix(".txt") + suffix))


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record on its own so readers can seek to it. The result ends in a zero byte."""
    member = gzip.compress(record, level, mtime=0)
    # The last byte is the high byte of the record size; from 16 MiB up, append an empty member.
    return member + gzip.compress(b"", level, mtime=0) if member[-1] else member


def open_content(content: pa.Buffer | bytes) -> BinaryIO:
    """Open file content as a binary stream, decompressing with ``MemberStream`` if needed."""
    data = memoryview(content)
    raw = MemberStream(data) if MEMBER_START.match(data) else pa.BufferReader(content)
    return io.BufferedReader(raw)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid preallocating an untrusted length."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its headers (with the status and blank lines) and payload.

    For a non-HTTP block, the headers are empty and the whole block is the payload.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _HTTP_HEADER_END.search(block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow record batches of a few megabytes each."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(
            len(value) if isinstance(value, (str, bytes)) else 8
            for value in row.values()
        )
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def iter_archive_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each file's path and stream, followed by the values of any extra columns."""
    for batch in batches:
        for archive, content, *extras in zip(*batch.columns):
            yield archive.as_py(), open_content(content.as_buffer()), *(
                x.as_py() for x in extras
            )
