"""Parser for legacy ARC files, versions 1 and 2."""

import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from trendspark.llm.archive_files import read_up_to

FILEDESC_PREFIX = "filedesc:"

# Old crawlers left spaces in URLs and content types, so the surrounding fields anchor the match.
_LEADING_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12}(?:\d\d)?)\d{0,3} (?P<type>.*?)"
)
_VERSION_2_FIELDS = rb" \S+ (?P<checksum>\S+) (?P<location>\S+) \S+ \S+"
_LENGTH_FIELD = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    b"1": re.compile(_LEADING_FIELDS + _LENGTH_FIELD),
    b"2": re.compile(_LEADING_FIELDS + _VERSION_2_FIELDS + _LENGTH_FIELD),
}
_PRINTABLE = bytes(range(0x21, 0x7F))


class ArcRecord(NamedTuple):
    """A record's offset in the decompressed file, its header fields and its content block.

    The date is in ISO 8601 format. Bytes that are invalid in a WARC header are percent-encoded.
    ``checksum`` and the redirect ``location`` are only available in version 2.
    """

    offset: int
    url: str
    ip: str | None
    date: str
    content_type: str
    checksum: str | None
    location: str | None
    block: bytes


class ArcParseFailure(NamedTuple):
    """The start offset of a section that could not be parsed, and the reason."""

    offset: int
    fault: str


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | ArcParseFailure]:
    """Yield a file's records and one failure per corrupt section, resuming after each failure.

    Only the declared length determines where a record ends. Each ``filedesc`` record sets the
    version for subsequent records, so concatenated files are supported; the default is version 1.
    The contents of a corrupt gzip member do not count towards later offsets.
    """
    header_pattern = _HEADER_PATTERNS[b"1"]
    offset = 0
    skipping = False
    while True:
        try:
            if not (line := stream.readline()):
                return
            is_filedesc = line.startswith(FILEDESC_PREFIX.encode())
            header = (
                _HEADER_PATTERNS[b"1"] if is_filedesc else header_pattern
            ).fullmatch(line)
            block = read_up_to(stream, int(header["length"])) if header else b""
        except zlib.error:
            if not skipping:
                yield ArcParseFailure(offset, "broken compression")
            skipping = True
            continue

        if header:
            if is_filedesc:
                header_pattern = _HEADER_PATTERNS.get(block[:1], _HEADER_PATTERNS[b"1"])
                header = header_pattern.fullmatch(line) or header
            skipping = False
            yield _parse_record(offset, header.groupdict(), block)
        elif line.strip() and not skipping:
            skipping = True
            yield ArcParseFailure(offset, "unreadable header")
        offset += len(line) + len(block)


def _parse_record(
    offset: int, header: dict[str, bytes], block: bytes
) -> ArcRecord | ArcParseFailure:
    if len(block) < int(header["length"]):
        return ArcParseFailure(offset, "cut short")
    raw_date = header["date"]
    try:
        date = datetime(int(raw_date[:4]), *map(int, re.findall(rb"..", raw_date[4:])))
    except ValueError:
        return ArcParseFailure(offset, "impossible date")

    def get_optional_field(name: str) -> str | None:
        value = header.get(name, b"-")
        return None if value == b"-" else quote(value, _PRINTABLE)

    return ArcRecord(
        offset,
        quote(header["url"], _PRINTABLE),
        get_optional_field("ip"),
        f"{date.isoformat()}Z",
        quote(header["type"], _PRINTABLE + b" "),
        get_optional_field("checksum"),
        get_optional_field("location"),
        block,
    )
