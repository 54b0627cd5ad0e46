"""Parse and serialise WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n"
_TRAILER = b"\r\n\r\n"
_GZIP_WBITS = 31
_CHUNK_BYTES = 1 << 14
# These limits bound the work spent parsing text that only looks like the start of a record.
_MAX_HEADER_LINES = 1024
_MAX_LINE_BYTES = 16 << 20


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset do not form one complete record."""


class Record(NamedTuple):
    fields: dict[str, str]
    block: bytes
    successor: int


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header, omitting null fields and percent-encoding line breaks."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    return "\r\n".join([first_line, *escaped, "", ""]).encode()


def serialise_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialise one record, compressing it as a gzip member unless ``gzip_level`` is None."""
    record = (
        encode_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _TRAILER
    )
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def read_record(
    file: BinaryIO, offset: int, gzipped: bool, with_block: bool = True
) -> Record:
    """Return the record at ``offset``, with lower-case field names and the next record's offset."""
    file.seek(offset)
    if not gzipped:
        return Record(*_parse_record(file, with_block), file.tell())
    member = _GzipMemberReader(file)
    stream = io.BufferedReader(member, _CHUNK_BYTES)
    fields, block = _parse_record(stream, with_block)
    if stream.read(1):
        raise InvalidRecordError("a gzip member holds more than one record")
    return Record(fields, block, file.tell() - member.n_bytes_beyond)


def split_http_message(block: bytes) -> tuple[int | None, bytes]:
    """Return an HTTP message's declared Content-Length, if any, and its raw body."""
    header, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    length_match = re.search(rb"(?im)^content-length:[ \t]*([0-9]{1,18})\s*$", header)
    return int(length_match[1]) if length_match else None, b"".join(body)


def _parse_record(stream: BinaryIO, with_block: bool) -> tuple[dict[str, str], bytes]:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise InvalidRecordError("no version line")
    fields = _parse_header_fields(stream)
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise InvalidRecordError("no valid Content-Length")
    block = _read_block(stream, int(fields["content-length"]), with_block)
    if stream.read(len(_TRAILER)) != _TRAILER:
        raise InvalidRecordError("the block is cut off or not as long as declared")
    return fields, block


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    for _ in range(_MAX_HEADER_LINES):
        raw_line = stream.readline(_MAX_LINE_BYTES)
        if raw_line == _BLANK_LINE:
            return fields
        line = raw_line.decode(errors="replace").removesuffix("\r\n")
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t")
        elif ":" in line and raw_line.endswith(_BLANK_LINE):
            name, value = line.split(":", 1)
            name = name.lower()
            fields[name] = value.strip(" \t")
        else:
            break
    raise InvalidRecordError("a malformed header")


def _read_block(stream: BinaryIO, length: int, with_block: bool) -> bytes:
    """Read or skip a block without allocating memory based on its untrusted declared length."""
    if stream.seekable():
        start = stream.tell()
        length = min(length, stream.seek(0, io.SEEK_END) - start)
        stream.seek(start if with_block else start + length)
        return stream.read(length) if with_block else b""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 20))):
        length -= len(chunk)
        if with_block:
            chunks.append(chunk)
    return b"".join(chunks)


class _GzipMemberReader(io.RawIOBase):
    """Stream that decompresses the single gzip member starting at a file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def n_bytes_beyond(self) -> int:
        return len(self._inflater.unused_data)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            chunk = self._inflater.unconsumed_tail or self._file.read(_CHUNK_BYTES)
            try:
                content = self._inflater.decompress(chunk, len(buffer))
            except zlib.error as error:
                raise InvalidRecordError("damaged gzip data") from error
            if not (chunk or content or self._inflater.eof):
                raise InvalidRecordError("the gzip member is cut off")
        buffer[: len(content)] = content
        return len(content)
