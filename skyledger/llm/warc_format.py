"""Encode and decode WARC 1.1 records (ISO 28500) and chunked HTTP bodies (RFC 9112)."""

import base64
import hashlib
import io
import re
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import islice, takewhile
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"

_READ_BUFFER_BYTES = 1 << 16
_MAX_HEADER_LINES = 1000
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class CorruptRecordError(ValueError):
    """Raised when a record is malformed or incomplete. The message gives a short reason."""


def payload_digest(chunks: Iterable[bytes]) -> str:
    sha1 = hashlib.sha1()
    for chunk in chunks:
        sha1.update(chunk)
    return base64.b32encode(sha1.digest()).decode()


def _fields(raw_header: bytes) -> dict[str, str]:
    """Parse the header fields after the start line into a dict keyed by lowercase name, joining folded lines."""
    unfolded = _HEADER_CONTINUATION.sub(" ", raw_header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def decode_chunked(body: BinaryIO) -> Iterator[bytes]:
    """Stream the payload of a chunked HTTP body, excluding chunk sizes, extensions and trailers."""
    while size_match := _CHUNK_SIZE.fullmatch(body.readline(_READ_BUFFER_BYTES)):
        if not (remaining := int(size_match[1], 16)):
            return
        while data := body.read(min(remaining, _READ_BUFFER_BYTES)):
            remaining -= len(data)
            yield data
        if body.read(2) != b"\r\n":
            break
    raise CorruptRecordError("broken chunks")


def _read_http_headers(message: BinaryIO) -> dict[str, str]:
    """Read and parse the HTTP headers, stopping at the body.

    Bare LF line endings are accepted because some servers send them and archives store responses verbatim.
    """
    lines = islice(
        iter(partial(message.readline, _READ_BUFFER_BYTES), b""), _MAX_HEADER_LINES
    )
    return _fields(
        b"".join(takewhile(lambda line: line not in (b"\r\n", b"\n"), lines))
    )


def iter_payload_chunks(headers: Mapping[str, str], block: BinaryIO) -> Iterator[bytes]:
    """Yield a record's payload in chunks of bounded size. Revisit records yield nothing.

    The block is always drained, so a missing segment is reported instead of the chunk decoding error it causes.
    """
    raw_chunks = iter(partial(block.read, _READ_BUFFER_BYTES), b"")
    try:
        if headers.get("warc-type") != "revisit":
            http_headers = (
                _read_http_headers(block)
                if headers.get("content-type", "").startswith("application/http")
                else {}
            )
            yield from (
                decode_chunked(block)
                if "chunked" in http_headers.get("transfer-encoding", "").lower()
                else raw_chunks
            )
    finally:
        deque(raw_chunks, maxlen=0)


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over a sequence of blocks that keeps only the current block in memory."""

    def __init__(self, blocks: Iterable[bytes]) -> None:
        self._blocks = filter(None, blocks)
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        unread = self._unread or memoryview(next(self._blocks, b""))
        size = min(len(buffer), len(unread))
        buffer[:size], self._unread = unread[:size], unread[size:]
        return size


def reassemble_segments(
    segments: Iterable[tuple[int | None, int | None, bytes]],
) -> BinaryIO:
    """Stream a record's content block from sorted (segment number, declared total length or None, block) tuples.

    The stream raises `CorruptRecordError` when a read reaches the corruption. Duplicate segments are skipped.
    """

    def iter_blocks() -> Iterator[bytes]:
        last_number = 0
        last_block = None
        length = 0
        expected_length = None
        for number, declared_length, block in segments:
            expected_length = (
                expected_length if declared_length is None else declared_length
            )
            if number == last_number + 1:
                last_number = number
                last_block = block
                length = length + len(block)
                yield block
            elif (number, block) != (last_number, last_block):
                raise CorruptRecordError("missing segment")
        if length != expected_length:
            raise CorruptRecordError(
                "missing segment" if expected_length is None else "wrong total length"
            )

    return io.BufferedReader(_ConcatenatedStream(iter_blocks()))


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a complete WARC record, omitting headers whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def decode_records(
    fragments: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the headers and content block of each record in a file that was split on blank lines.

    Blocks are read by Content-Length, so they may contain arbitrary bytes. A truncated block is returned as None.
    """
    fragments = iter(fragments)
    for fragment in fragments:
        if not (raw_header := fragment.lstrip(b"\r\n")).startswith(b"WARC/"):
            continue
        headers = _fields(raw_header)
        if not (declared_length := headers.get("content-length", "")).isdecimal():
            yield headers, None
            continue
        block, length = bytearray(), int(declared_length)
        while (
            len(block) < length and (next_fragment := next(fragments, None)) is not None
        ):
            block += next_fragment + BLANK_LINE
        yield headers, bytes(block[:length]) if len(block) >= length else None
