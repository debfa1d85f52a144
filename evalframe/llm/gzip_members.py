"""Read concatenated gzip members, skipping corrupt ones. Web archives have one member per record."""

import io
import itertools
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
# Newline-terminated placeholder for lost data in the decompressed stream.
GAP_MARKER = b"\0damaged gzip member\0\n"

# Each input block decompresses to at most about 1,000 times its size.
_STEP, _HELD_STEPS = 2**13, 8


def open_members(content: bytes) -> BinaryIO:
    """Open a decompressed stream of all valid members, with a ``GAP_MARKER`` for each corrupt region.

    A member's data is emitted only after its checksum is verified, except for a truncated final member.
    """
    return io.BufferedReader(_ChunkStream(_iter_valid_chunks(content)))


class _Member:
    """A gzip member, with ``end`` set if valid. Buffered if small, otherwise decompressed twice to bound memory."""

    def __init__(self, content: bytes, start: int) -> None:
        self._content, self._start = content, start
        self.end: int | None = None
        chunks = self._inflate()
        try:
            self._held = list(itertools.islice(chunks, _HELD_STEPS))
            self._is_large = sum(1 for _ in chunks) > 0
            self.is_cut = self.end is None
        except zlib.error:
            self.is_cut = False

    def pieces(self) -> Iterable[bytes]:
        return self._inflate() if self._is_large else self._held

    def _inflate(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        for position in range(self._start, len(self._content), _STEP):
            block = self._content[position : position + _STEP]
            yield decompressor.decompress(block)
            if decompressor.eof:
                self.end = position + len(block) - len(decompressor.unused_data)
                return


def _iter_valid_chunks(content: bytes) -> Iterator[bytes]:
    start, first_corrupt = 0, None
    while 0 <= start < len(content):
        member = _Member(content, start)
        if member.end is None:
            start = content.find(MAGIC, start + 1)
            first_corrupt = first_corrupt or member
            continue
        if first_corrupt:
            yield GAP_MARKER
        yield from member.pieces()
        start, first_corrupt = member.end, None
    if first_corrupt:
        yield from first_corrupt.pieces() if first_corrupt.is_cut else ()
        yield GAP_MARKER


class _ChunkStream(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        self._position += size
        return size
