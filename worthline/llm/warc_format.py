"""Read and write WARC (ISO 28500) records, either uncompressed or as gzip members."""

from __future__ import annotations

import hashlib
import io
import math
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_HEADER_LINE = re.compile(rb"([^:\r\n]*+):?([^\r\n]*+)\r\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 4_096
_BLOCK_BYTES = 2**20

_Record = tuple[dict[str, str], bytes | None]


class Segment(NamedTuple):
    """A byte range of a file and its SHA-256. Only valid records have headers and a block.

    Records in the same gzip member share its byte range and are distinguished by ``part``.
    """

    offset: int
    length: int
    sha256: bytes
    headers: dict[str, str] | None = None
    block: bytes | None = None
    part: int = 0


def compress_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a block with its headers, digest and length as a single gzip member."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in fields.items()
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def iter_segments(
    file: BinaryIO,
    size: int,
    compressed: bool,
    start: int = 0,
    end: int | None = None,
    keep_blocks: bool = True,
) -> Iterator[Segment]:
    """Yield a file's valid records and the unreadable byte ranges between them.

    A split begins at the first valid record at or after ``start`` (at byte 0 for the first split)
    and stops before the first one at or after ``end``. Records are streamed, even from a
    multi-record gzip member. If ``keep_blocks`` is false, only their headers are held in memory.
    An empty file yields a single unreadable segment.
    """

    def read_at(offset: int) -> tuple[Segment | None, int]:
        if compressed:
            return _read_gzip_member(file, offset, keep_blocks)
        return _read_plain_record(file, offset, size, keep_blocks)

    marker = _GZIP_MAGIC if compressed else _WARC_MAGIC
    end = size if end is None else end
    while 0 < start < end and not read_at(start)[0]:
        start = _find_marker(file, marker, start + 1, end)
    if start >= end and size:
        return
    previous_end = offset = start
    while offset < size:
        record, count = read_at(offset)
        if not record:
            offset = _find_marker(file, marker, offset + 1, size)
            continue
        if offset >= end:
            break
        if previous_end < offset:
            yield _unreadable_segment(file, previous_end, offset)
        if count == 1:
            yield record
        else:
            for part, (headers, block) in enumerate(
                _GzipMemberReader(file, offset).records(keep_blocks)
            ):
                yield record._replace(headers=headers, block=block, part=part)
        previous_end = offset = offset + record.length
    if previous_end < offset or not size:
        yield _unreadable_segment(file, previous_end, offset)


class _GzipMemberReader(io.RawIOBase):
    """Streaming decompressor for one gzip member. Hashes the compressed bytes up to ``end``."""

    def __init__(self, file: BinaryIO, offset: int):
        self.end, self.digest = offset, hashlib.sha256()
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, content = self._inflater, b""
        while not (content or inflater.eof):
            self._file.seek(self.end)
            if not (compressed := self._file.read(_READ_BYTES)):
                raise zlib.error("the member is cut off")
            content = inflater.decompress(compressed, len(buffer))
            unconsumed = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            self.digest.update(
                consumed := compressed[: len(compressed) - len(unconsumed)]
            )
            self.end += len(consumed)
        buffer[: len(content)] = content
        return len(content)

    def records(self, keep_blocks: bool) -> Iterator[_Record | None]:
        """Yield the member's records, and None for any invalid content."""
        stream = io.BufferedReader(self)
        try:
            while stream.peek(1):
                yield _read_record(stream, keep_blocks)
        except zlib.error:
            yield None


def _read_gzip_member(
    file: BinaryIO, offset: int, keep_blocks: bool
) -> tuple[Segment | None, int]:
    """Return a member's first record and record count, or ``(None, 0)`` if any part is invalid."""
    member = _GzipMemberReader(file, offset)
    first = None
    count = 0
    for record in member.records(keep_blocks):
        if not record:
            return None, 0
        first, count = first or record, count + 1
    return (
        first and Segment(offset, member.end - offset, member.digest.digest(), *first),
        count,
    )


def _read_plain_record(
    file: BinaryIO, offset: int, size: int, keep_blocks: bool
) -> tuple[Segment | None, int]:
    file.seek(offset)
    if not (record := _read_record(file, keep_blocks, size - offset)):
        return None, 0
    end = file.tell()
    return Segment(offset, end - offset, _sha256(file, offset, end), *record), 1


def _read_record(
    stream: BinaryIO, keep_blocks: bool, max_bytes: float = math.inf
) -> _Record | None:
    """Return the next record, or None if invalid. Supported digests (hex or Base32) must match."""
    headers = _read_headers(stream)
    length = headers.get("content-length", "")
    if (
        not re.fullmatch(r"[0-9]{1,18}", length)
        or (remaining := int(length)) > max_bytes
    ):
        return None
    algorithm, _, expected = headers.get("warc-block-digest", "").lower().partition(":")
    digest = hashlib.new(algorithm if algorithm in _DIGEST_ALGORITHMS else "sha1")
    chunks = []
    while chunk := stream.read(min(remaining, _BLOCK_BYTES)):
        digest.update(chunk)
        chunks += [chunk] if keep_blocks else []
        remaining -= len(chunk)
    is_digest_valid = (
        algorithm not in _DIGEST_ALGORITHMS
        or expected == digest.hexdigest()
        or expected.rstrip("=")
        == b32encode(digest.digest()).decode().lower().rstrip("=")
    )
    if not is_digest_valid or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    return headers, b"".join(chunks) if keep_blocks else None


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers of any length up to the blank line. Return an empty dict if malformed."""
    headers, line = {}, bytearray()
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return {}
    while (chunk := stream.readline(_READ_BYTES)) and b"\0" not in chunk:
        line += chunk
        if line == b"\r\n":
            return headers
        if line.endswith(b"\n"):
            if not (header := _HEADER_LINE.fullmatch(line)):
                break
            name, value = (text.decode(errors="replace") for text in header.groups())
            headers[name.lower()], line = value.strip(), bytearray()
    return {}


def _find_marker(file: BinaryIO, marker: bytes, offset: int, size: int) -> int:
    for start in range(offset, size, _READ_BYTES):
        file.seek(start)
        if (index := file.read(_READ_BYTES + len(marker)).find(marker)) >= 0:
            return start + index
    return size


def _unreadable_segment(file: BinaryIO, start: int, end: int) -> Segment:
    return Segment(start, end - start, _sha256(file, start, end))


def _sha256(file: BinaryIO, start: int, end: int) -> bytes:
    file.seek(start)
    digest = hashlib.sha256()
    for offset in range(start, end, _READ_BYTES):
        digest.update(file.read(min(_READ_BYTES, end - offset)))
    return digest.digest()
