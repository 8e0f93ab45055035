"""Encode and parse WARC records: a version line, header lines, a blank line, a content block and two CRLFs."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION = b"WARC/1.1"

# A longer header line indicates that the file is not a WARC archive.
_MAX_LINE_BYTES = 16 << 20

# Gzip member header with the "sl" extra field, which stores the compressed and uncompressed sizes.
_MEMBER_HEADER_FORMAT = "<4s6x6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SKIP_LENGTHS_FIELD = b"\x0c\x00sl\x08\x00"

# Number of bytes to decompress at a time while reading headers.
_STEP_BYTES = 512

_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")

# Filters records by their headers.
Predicate = Callable[[dict[str, str]], bool]


class Record(NamedTuple):
    """A WARC record at ``offset`` in the uncompressed archive. The keys of ``headers`` are lowercase."""

    offset: int
    headers: dict[str, str]
    block: bytes | None

    def http_head_and_payload(self) -> tuple[bytes | None, bytes | None]:
        """Split an HTTP message after the blank line ending its headers. A non-HTTP block is all payload."""
        if self.block is None or not self.headers.get(
            "content-type", ""
        ).lower().startswith("application/http"):
            return None, self.block
        end = (
            match.end()
            if (match := _HTTP_HEADER_END.search(self.block))
            else len(self.block)
        )
        return self.block[:end], self.block[end:]


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record, setting ``Content-Length`` and percent-encoding control characters in headers."""
    lines = (
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    escaped_lines = (
        _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", line).encode()
        for line in lines
    )
    return b"\r\n".join([VERSION, *escaped_lines, b"", block, b"", b""])


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record as a separate gzip member, storing its size in the header so that readers can skip it."""
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        struct.pack(
            _MEMBER_HEADER_FORMAT,
            _GZIP_WITH_EXTRA,
            _SKIP_LENGTHS_FIELD,
            _MEMBER_HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


def read_records(
    stream: BinaryIO, predicate: Predicate, with_blocks: bool, start: int = 0
) -> Iterator[Record]:
    """Yield the records whose headers satisfy ``predicate``, skipping the blocks of all others.

    Offsets begin at ``start``. Raises ``ValueError`` if a record is malformed or truncated.
    """
    while record_header := _read_record_header(stream, start):
        is_match = predicate(record_header.headers)
        record = _consume_block(
            stream, record_header, read_block=is_match and with_blocks
        )
        if is_match:
            yield record


def read_compressed_records(
    file: BinaryIO, predicate: Predicate, with_blocks: bool
) -> Iterator[Record]:
    """Like ``read_records``, but for a gzip file. Members with size metadata are decompressed only as needed."""
    file_size = file.seek(0, io.SEEK_END)
    position = 0
    offset = 0
    while file.seek(position) + _MEMBER_HEADER_BYTES <= file_size:
        magic, extra_field, compressed_size, uncompressed_size = struct.unpack(
            _MEMBER_HEADER_FORMAT, file.read(_MEMBER_HEADER_BYTES)
        )
        file.seek(position)
        if (magic, extra_field) != (
            _GZIP_WITH_EXTRA,
            _SKIP_LENGTHS_FIELD,
        ) or not 0 < compressed_size <= file_size - position:
            break
        member = io.BufferedReader(_GzipMember(file), _STEP_BYTES)
        if (record_header := _read_record_header(member, offset)) and predicate(
            record_header.headers
        ):
            yield (
                _consume_block(member, record_header, read_block=True)
                if with_blocks
                else record_header
            )
            if with_blocks:
                # Read to the end of the member to verify its checksum.
                member.read()
        position = position + compressed_size
        offset = offset + uncompressed_size
    yield from read_records(
        gzip.GzipFile(fileobj=file, mode="rb"), predicate, with_blocks, offset
    )


class _GzipMember(io.RawIOBase):
    """Stream that lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not (data or self._inflater.eof):
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            data = self._inflater.decompress(compressed, len(buffer))
            if not (data or compressed or self._inflater.eof):
                raise EOFError("the file ends within a gzip member")
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _read_record_header(stream: BinaryIO, start: int) -> Record | None:
    """Read the next record up to its block, or return None at the end of the stream."""
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not line:
        return None
    offset = start + stream.tell() - len(line)
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no record starts at byte {offset}")
    headers = _read_headers(stream)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(f"the record at byte {offset} has no length")
    return Record(offset, headers, None)


def _consume_block(stream: BinaryIO, record: Record, read_block: bool) -> Record:
    """Read or skip a record's block, and validate that the record ends there."""
    length = int(record.headers["content-length"])
    block = None
    if read_block:
        block = stream.read(length)
    else:
        stream.seek(length, io.SEEK_CUR)
    if stream.readline(2) not in (b"\r\n", b"\n"):
        raise ValueError(
            f"the record at byte {record.offset} does not end after its {length} bytes"
        )
    return record._replace(block=block)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the blank line, unfolding continuation lines and joining repeated headers with commas."""
    headers: dict[str, str] = {}
    name = None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
