"""Tests for ARC parsing and WARC conversion, using synthetic valid and corrupt captures."""

import gzip
import io
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, rows
from trendspark.llm.arc import ArcParseFailure, ArcRecord, read_arc
from trendspark.llm.arc_conversion import convert_archives
from trendspark.llm.archive_files import gzip_member, open_content
from trendspark.llm.warc import parse_records, read_warc, render_record, with_originals

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
EMPTY_DIGEST = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def record(fields, block):
    return f"{fields} {len(block)}\n".encode("latin-1") + block + b"\n"


def make_filedesc_record(version):
    extra_fields = " 200 - - 0 a.arc" * (version - 1)
    block = f"{version} 0 Crawler\nURL IP-address Archive-date ...\n".encode()
    return record(
        f"filedesc://a.arc 0.0.0.0 19960923142103 text/plain{extra_fields}", block
    )


def make_http_record(name, year, payload):
    return record(
        f"http://a.test/{name} 10.0.0.1 {year}0102030405 text/html",
        HTTP_HEADER + payload,
    )


def convert(spark, base_dir, files, **options):
    (base_dir / "arc").mkdir()
    for name, content in files.items():
        (base_dir / "arc" / name).write_bytes(content)
    errors_df = convert_archives(
        spark, str(base_dir / "arc"), str(base_dir / "warc"), **options
    )
    return read_warc(spark, str(base_dir / "warc")), errors_df


def test_parses_v1_and_v2_headers():
    v1_record = record(
        "http://a.test/x y\xe9 10.0.0.1 199611042310 text/html; charset=x", b"one"
    )
    v2_record = record(
        "http://b.test/ - 19961104231002 text/html 302 ab12 /moved 9 a.arc", b""
    )
    parts = [make_filedesc_record(1), v1_record, make_filedesc_record(2), v2_record]
    records = list(read_arc(io.BytesIO(b"".join(parts))))
    assert [entry.offset for entry in records] == [
        len(b"".join(parts[:n])) for n in range(4)
    ]
    assert records[1][1:5] == (
        "http://a.test/x%20y%E9",
        "10.0.0.1",
        "1996-11-04T23:10:00Z",
        "text/html; charset=x",
    )
    assert records[3][2:] == (
        None,
        "1996-11-04T23:10:02Z",
        "text/html",
        "ab12",
        "/moved",
        b"",
    )


def test_reader_reports_corrupt_records_and_continues():
    valid = make_http_record("a", 1999, b"text")
    parts = [
        valid,
        b"noise\nmore noise\n",
        valid,
        valid.replace(b"19990102", b"19991302"),
        valid[:-3],
    ]
    errors = [
        getattr(entry, "fault", None) for entry in read_arc(io.BytesIO(b"".join(parts)))
    ]
    assert errors == [None, "unreadable header", None, "impossible date", "cut short"]

    parsed, failure = read_arc(
        open_content(gzip.compress(valid) + gzip.compress(valid)[:30])
    )
    assert isinstance(parsed, ArcRecord) and failure == ArcParseFailure(
        len(valid), "broken compression"
    )


def corrupt_byte(member, offset):
    return member[:offset] + bytes([member[offset] ^ 0x55]) + member[offset + 1 :]


@pytest.mark.parametrize("level", [0, 6])
def test_corrupt_gzip_member_does_not_affect_other_records(level):
    before, middle, after = (
        gzip.compress(make_http_record(name, 1999, b"text"), level) for name in "abc"
    )
    # Skip gzip header bytes 3 to 9 (flags, mtime and OS), which no checksum covers.
    offsets = [0, 1, 2, *range(10, len(middle))]
    for corrupted in [corrupt_byte(middle, n) for n in offsets] + [
        middle[:n] for n in offsets[1:]
    ]:
        first, failure, last = read_arc(
            open_content(before + corrupted + after + bytes(9))
        )
        assert (first.url, failure.fault) == ("http://a.test/a", "broken compression")
        assert (last.url, last.block) == ("http://a.test/c", HTTP_HEADER + b"text")


def test_conversion_continues_after_corrupt_gzip_member(spark, tmp_path):
    members = [gzip.compress(make_http_record(name, 1999, b"same")) for name in "abc"]
    members[1] = corrupt_byte(members[1], 40)
    records_df, errors_df = convert(spark, tmp_path, {"a.arc.gz": b"".join(members)})
    assert_rows(
        records_df.select("url", "record_type"),
        [("http://a.test/a", "response"), ("http://a.test/c", "revisit")],
    )
    assert rows(errors_df.select("fault")) == [("broken compression",)]


def test_conversion_preserves_payloads_and_adds_warc_fields(spark, tmp_path):
    payload = (
        random.Random(5).randbytes(3_000_000)
        + make_http_record("inner", 2000, b"")
        + b"WARC/1.1\r\n"
    )
    parts = [
        make_filedesc_record(1),
        make_http_record("big", 1999, payload),
        record("dns:a.test 10.0.0.9 20010101000000 text/dns", b"a.test. A 10.0.0.1"),
        b"noise\n",
        record("ftp://a.test/f 10.0.0.1 20020101000000 no-type", b""),
    ]
    records_df, errors_df = convert(
        spark, tmp_path, {"a.arc.gz": b"".join(map(gzip.compress, parts))}
    )
    assert_rows(
        records_df.selectExpr(
            "record_type", "url", "date", "left(content_type, 16)", "intact"
        ),
        [
            ("warcinfo", None, "1996-09-23T14:21:03Z", "text/plain", True),
            (
                "response",
                "http://a.test/big",
                "1999-01-02T03:04:05Z",
                "application/http",
                True,
            ),
            ("response", "dns:a.test", "2001-01-01T00:00:00Z", "text/dns", True),
            (
                "resource",
                "ftp://a.test/f",
                "2002-01-01T00:00:00Z",
                "application/octe",
                True,
            ),
        ],
    )
    assert rows(records_df.filter("http_head != ''").select("payload")) == [(payload,)]
    assert rows(errors_df.drop("archive")) == [
        (len(b"".join(parts[:3])), "unreadable header")
    ]

    (warc_path,) = (tmp_path / "warc").glob("*.warc.gz")
    remaining = warc_path.read_bytes()
    record_ids = set()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        member = decompressor.decompress(remaining)
        remaining = decompressor.unused_data
        assert (
            decompressor.eof
            and member.startswith(b"WARC/1.1\r\n")
            and member.endswith(b"\r\n\r\n")
        )
        record_ids.add(member.split(b"WARC-Record-ID: <urn:uuid:")[1][:36])
    assert len(record_ids) == 4


def test_duplicate_payloads_become_revisits_of_earliest_capture(
    spark, tmp_path, no_broadcasts
):
    duplicates = b"".join(make_http_record("copy", 2005, b"same") for _ in range(300))
    files = {
        "a.arc": duplicates + make_http_record("blank", 2003, b""),
        "b.arc": make_http_record("first", 2001, b"same")
        + make_http_record("void", 2002, b""),
    }
    records_df, _ = convert(spark, tmp_path, files)
    resolved_df = with_originals(
        records_df.withColumn("url", F.substring("url", 15, 9)), "url"
    )
    assert_rows(
        resolved_df.select("url", "record_type", "payload", "original.url"),
        [("first", "response", b"same", None), ("void", "response", b"", None)]
        + [("blank", "revisit", b"", "void")]
        + [("copy", "revisit", b"", "first")] * 300,
    )
    assert rows(resolved_df.filter("url = 'blank'").select("payload_digest")) == [
        (EMPTY_DIGEST,)
    ]


def test_precedence_and_min_revisit_bytes_are_configurable(spark, tmp_path):
    captures = [
        ("b", 2001, b"long"),
        ("a", 2002, b"long"),
        ("c", 2001, b"x"),
        ("d", 2002, b"x"),
    ]
    files = {"a.arc": b"".join(make_http_record(*capture) for capture in captures)}
    records_df, _ = convert(
        spark, tmp_path, files, min_revisit_bytes=4, precedence=F.col("url")
    )
    assert rows(records_df.filter("record_type = 'revisit'").select("url")) == [
        ("http://a.test/b",)
    ]


def test_modified_or_truncated_block_fails_integrity_check(spark, tmp_path):
    valid = render_record({"WARC-Type": "resource"}, b"content")
    (tmp_path / "a.warc").write_bytes(
        valid + valid.replace(b"content", b"changed") + valid[:-6]
    )
    assert rows(read_warc(spark, str(tmp_path)).select("intact")) == [
        (True,),
        (False,),
        (False,),
    ]


def test_corrupt_warc_gzip_members_are_flagged_not_intact(spark, tmp_path):
    member = gzip_member(render_record({"WARC-Type": "resource"}, b"content"), 6)
    (tmp_path / "a.warc.gz").write_bytes(
        member + corrupt_byte(member, 40) + member + member[:-9]
    )
    actual = rows(read_warc(spark, str(tmp_path)).select("record_type", "intact"))
    assert actual == [("resource", True), (None, False)] * 2


def test_parses_folded_header_fields():
    folded = b"WARC/1.0\r\nContent-Type: text/plain;\r\n\tnote=a:b\r\nContent-Length:\r\n 2\r\n\r\nok"
    fields = {"content-type": "text/plain; note=a:b", "content-length": "2"}
    assert list(parse_records(io.BytesIO(folded))) == [(fields, b"ok")]


def test_gzip_members_of_any_size_end_in_zero_byte():
    for content in (b"", b"x" * (1 << 24), b"x" * (1 << 26)):
        member = gzip_member(content, 1)
        assert member[-1] == 0 and gzip.decompress(member) == content
        assert open_content(member).read() == content


def test_empty_input_directory(spark, tmp_path):
    assert [rows(df) for df in convert(spark, tmp_path, {})] == [[], []]
