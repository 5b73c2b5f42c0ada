"""Format and parse WARC 1.1 records and the HTTP messages they contain."""

import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

_MAX_LINE_BYTES = 1 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_CHUNKED = re.compile(rb"^transfer-encoding[ \t]*:.*\bchunked[ \t]*\r?$", re.I | re.M)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")


class FramingError(ValueError):
    """Raised when a record or message is malformed or does not match its declared length."""


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    header_text = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header_text.encode(), block, b"\r\n\r\n"])


def format_segments(
    headers: dict[str, object], block: bytes, max_bytes: int
) -> Iterator[bytes]:
    """Yield a record, followed by continuation records if its block exceeds ``max_bytes``."""
    if len(block) <= max_bytes:
        yield format_record(headers, block)
        return
    yield format_record(headers | {"WARC-Segment-Number": 1}, block[:max_bytes])
    origin_id = headers["WARC-Record-ID"]
    for number, start in enumerate(range(max_bytes, len(block), max_bytes), 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin_id}#{number}').urn}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + max_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation_headers, block[start : start + max_bytes])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record, with header names lowercased."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise FramingError("A record does not begin with its version")
        headers = _parse_headers(stream)
        length = headers.get("content-length", "")
        if not re.fullmatch("[0-9]{1,10}", length):
            raise FramingError("A record has no usable length")
        block = stream.read(int(length))
        if len(block) < int(length) or stream.readline(2).strip():
            raise FramingError("A record does not end where its length says")
        yield headers, block


def format_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload using chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n",
            b"Transfer-Encoding: chunked\r\n\r\n",
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return an HTTP message's body, stripping chunked framing, chunk extensions and trailers."""
    blank_line = _BLANK_LINE.search(message)
    if blank_line is None:
        raise FramingError("The HTTP headers do not end")
    position = blank_line.end()
    if not _CHUNKED.search(message, 0, blank_line.start()):
        return message[position:]

    chunks = []
    while size_line := _CHUNK_SIZE.match(message, position):
        start = size_line.end()
        stop = size_line.end() + int(size_line[1], 16)
        if start == stop:
            return b"".join(chunks)
        line_end = _LINE_END.match(message, min(stop, len(message)))
        if line_end is None:
            break
        chunks.append(message[start:stop])
        position = line_end.end()
    raise FramingError("A chunk does not end where its size says")


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers
