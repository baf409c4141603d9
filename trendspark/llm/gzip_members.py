"""Decompress multi-member gzip files, limiting data loss to the corrupt members."""

import io
import re
import zlib
from collections.abc import Generator, Iterator

MEMBER_START = re.compile(rb"\x1f\x8b\x08")

_PADDING = re.compile(rb"\0*")
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
# Deflate's maximum compression ratio is about 1000:1, which bounds the output per input chunk.
_INPUT_CHUNK_BYTES = 8 << 10
_MAX_BUFFERED_BYTES = 16 << 20


class MemberStream(io.RawIOBase):
    """A stream of concatenated, decompressed gzip members.

    A corrupt member raises ``zlib.error``, after which reading can continue. Up to 16 MiB of each
    member is buffered until its checksum is verified, so a corrupt record of typical size is never
    returned as valid data.
    """

    def __init__(self, content: memoryview) -> None:
        self._portions = _portions(content)
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._unread:
            chunk = next(self._portions, b"")
            if isinstance(chunk, zlib.error):
                raise chunk
            self._unread = memoryview(chunk)
        size = min(len(buffer), len(self._unread))
        buffer[:size], self._unread = self._unread[:size], self._unread[size:]
        return size


def _portions(content: memoryview) -> Iterator[bytearray | zlib.error]:
    """Yield non-empty decompressed chunks, and an error in place of each corrupt member."""
    start = 0
    while (start := _PADDING.match(content, start).end()) < len(content):
        try:
            start = yield from _decompress_member(content, start)
        except zlib.error as error:
            yield error
            next_member = MEMBER_START.search(content, start + 1)
            start = next_member.start() if next_member else len(content)


def _decompress_member(
    content: memoryview, start: int
) -> Generator[bytearray, None, int]:
    """Yield the decompressed bytes of the member at ``start`` and return its end offset."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    buffer = bytearray()
    for position in range(start, len(content), _INPUT_CHUNK_BYTES):
        chunk = content[position : position + _INPUT_CHUNK_BYTES]
        buffer += decompressor.decompress(chunk)
        if buffer and (decompressor.eof or len(buffer) > _MAX_BUFFERED_BYTES):
            yield buffer
            buffer = bytearray()
        if decompressor.eof:
            return position + len(chunk) - len(decompressor.unused_data)
    raise zlib.error("the file ends within a gzip member")
