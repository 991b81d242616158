"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

from threatlens.operators.tasks import ships_with_task

CRLF = b"\r\n"
VERSION = b"WARC/1.1"

# Read blocks in chunks so that a corrupt Content-Length cannot trigger an oversized allocation.
_READ_CHUNK_BYTES = 2**24
_GZIP_FIRST_BYTE = b"\x1f"
_GZIP_WINDOW = 31
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1f\x7f]")


@ships_with_task
def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting null headers and percent-encoding header control characters."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    encoded_lines = (
        _UNSAFE_IN_HEADER.sub(lambda match: f"%{ord(match[0]):02X}", line).encode()
        for line in lines
    )
    return zlib.compress(
        CRLF.join([VERSION, *encoded_lines, b"", block, b"", b""]),
        zlib.Z_BEST_SPEED,
        _GZIP_WINDOW,
    )


def parse_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and block. Raise ``ValueError`` on corrupt input.

    ``pieces`` holds consecutive chunks of the archive, split at arbitrary offsets, and is consumed lazily.
    """
    stream = io.BufferedReader(_ChunkStream(pieces))
    if stream.peek().startswith(_GZIP_FIRST_BYTE):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.lstrip().startswith(b"WARC/"):
                headers = _read_headers(stream)
                yield headers, _read_exactly(
                    stream, int(headers.get("content-length", ""))
                )
            elif line.strip():
                raise ValueError("Bytes outside a record")
    except (EOFError, OSError, zlib.error) as error:
        raise ValueError("Broken compression") from error


class _ChunkStream(io.RawIOBase):
    """A readable stream over an iterable of byte chunks."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self._pieces = filter(None, pieces)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._pieces, b""))
        length = min(len(chunk), len(buffer))
        buffer[:length], self._rest = chunk[:length], chunk[length:]
        return length


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    for raw_line in stream:
        line = raw_line.rstrip(CRLF).decode(errors="replace")
        if not line:
            break
        if line[0] in " \t":
            headers[name] = f"{headers.get(name, '')} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("A record does not have its stated length")
    return b"".join(chunks)


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [
        *(
            payload[offset : offset + chunk_bytes]
            for offset in range(0, len(payload), chunk_bytes)
        ),
        b"",
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)


def http_payload(response: bytes) -> bytes | None:
    """Return the response body with any chunked encoding decoded, or None if the framing is malformed."""
    header_end = _END_OF_HEAD.search(response)
    if not header_end:
        return None
    offset, chunks = header_end.end(), []
    if (
        "chunked"
        not in _read_headers(io.BytesIO(response[:offset]))
        .get("transfer-encoding", "")
        .lower()
    ):
        return response[offset:]
    while size_line := _CHUNK_SIZE.match(response, offset):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        end = size_line.end() + size
        if response[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(response[size_line.end() : end])
        offset = end + len(CRLF)
    return None
