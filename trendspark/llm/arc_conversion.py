"""Convert legacy ARC files to WARC, deduplicating HTTP payloads."""

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trendspark.llm.arc import FILEDESC_PREFIX, ArcParseFailure, ArcRecord, read_arc
from trendspark.llm.archive_files import (
    iter_archive_files,
    gzip_member,
    to_record_batches,
    read_archive_files,
    split_http_response,
    write_archive_files,
)
from trendspark.llm.warc import render_record, sha1_digest
from trendspark.operators.skew import fits_broadcast, lookup_join
from trendspark.scratch import Scratch

# The standard WARC profile URI for revisit records whose payload duplicates another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(
        ["archive", "url", "date", "http_head", "payload_key", "fault"], pa.string()
    )
    | dict.fromkeys(["offset", "payload_bytes"], pa.int64())
)


def convert_archives(
    spark: SparkSession,
    arc_path: str,
    warc_path: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
    gzip_level: int = 3,
) -> DataFrame:
    """Convert ARC files under ``arc_path`` to ``.warc.gz`` files in a new directory, ``warc_path``.

    A ``filedesc`` record becomes ``warcinfo``, an HTTP or DNS response becomes ``response`` and
    anything else becomes ``resource``. Each keeps its content and capture time, and gains digests
    and a deterministic ID derived from its file and offset, so task retries write the same record.

    HTTP responses with identical payloads of at least ``min_revisit_bytes``, including empty ones,
    are deduplicated. One is kept as the original; the others become ``revisit`` records that keep
    their own HTTP headers and refer to it. The original has the lowest ``precedence``, an
    expression over ``url``, ``date`` and ``http_head`` that defaults to the date. Nulls sort last
    and ties are broken by file and offset.

    The first pass shuffles digests rather than payloads, and the second writes the records. Corrupt
    sections do not fail the job: they are returned as ``archive``, ``offset`` and ``fault``.
    """
    files = read_archive_files(spark, arc_path)
    scratch = Scratch()
    rank = F.col("date") if precedence is None else precedence
    index = scratch.write(
        files.mapInArrow(_index_records, from_arrow_schema(_INDEX_SCHEMA))
        .withColumn(
            "rank", F.struct(rank.isNull().alias("unranked"), rank.alias("value"))
        )
        .drop("http_head")
    )
    revisits = _find_revisits(
        index.where(F.col("payload_bytes") >= min_revisit_bytes), scratch
    )

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = (
            {"member": gzip_member(record, gzip_level)}
            for record in _convert_records(batches)
        )
        return to_record_batches(members, pa.schema({"member": pa.binary()}))

    # Avoid a sort-merge join: each row is a whole file, and a sort would buffer many at once.
    join_strategy = "broadcast" if fits_broadcast(revisits) else "shuffle_hash"
    files_with_revisits = files.join(revisits.hint(join_strategy), "archive", "left")
    write_archive_files(
        files_with_revisits.mapInArrow(convert_partition, "member binary"),
        warc_path,
        ".warc.gz",
    )
    failures = scratch.write(
        index.where("fault IS NOT NULL").select("archive", "offset", "fault")
    )
    scratch.keep_last()
    return failures


def _index_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one index row per parse failure or HTTP response.

    Payloads are keyed by SHA-256 because SHA-1 has known collisions.
    """

    def iter_index_rows() -> Iterator[dict]:
        for archive, stream in iter_archive_files(batches):
            for record in read_arc(stream):
                record_key = {"archive": archive, "offset": record.offset}
                if isinstance(record, ArcParseFailure):
                    yield record_key | {"fault": record.fault}
                    continue
                http_headers, payload = split_http_response(record.block)
                if http_headers:
                    yield record_key | {
                        "url": record.url,
                        "date": record.date,
                        "http_head": http_headers.decode("latin-1"),
                        "payload_key": hashlib.sha256(payload).hexdigest(),
                        "payload_bytes": len(payload),
                    }

    return to_record_batches(iter_index_rows(), _INDEX_SCHEMA)


def _find_revisits(responses: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the offsets of duplicate records per ``archive``, each with its original record."""
    capture = F.struct("rank", "archive", "offset", "url", "date")
    originals = scratch.write(
        responses.groupBy("payload_key")
        .agg(F.min(capture).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return scratch.write(
        lookup_join(responses, originals, "payload_key", weight="copies")
        .where("archive != original.archive OR offset != original.offset")
        .groupBy("archive")
        .agg(F.collect_list(F.struct("offset", "original")).alias("revisits"))
    )


def _convert_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for archive, stream, revisits in iter_archive_files(batches):
        originals = {
            revisit["offset"]: revisit["original"] for revisit in revisits or ()
        }
        for record in read_arc(stream):
            if isinstance(record, ArcRecord):
                yield _to_warc_record(archive, record, originals.get(record.offset))


def _record_id(archive: str, offset: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}').urn}>"


def _to_warc_record(archive: str, record: ArcRecord, original: dict | None) -> bytes:
    http_headers, payload = split_http_response(record.block)
    media_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    fields = {
        "WARC-Type": (
            "response" if http_headers or record.url.startswith("dns:") else "resource"
        ),
        "WARC-Record-ID": _record_id(archive, record.offset),
        "WARC-Date": record.date,
        "Content-Type": (
            "application/http; msgtype=response" if http_headers else media_type
        ),
    }
    if record.url.startswith(FILEDESC_PREFIX) and not http_headers:
        return render_record(fields | {"WARC-Type": "warcinfo"}, record.block)

    fields |= {
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": record.ip,
        "WARC-Payload-Digest": sha1_digest(payload),
        "ARC-Checksum": record.checksum,
        "ARC-Location": record.location,
    }
    if not original:
        return render_record(fields, record.block)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original["archive"], original["offset"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return render_record(fields, http_headers)
