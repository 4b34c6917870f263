"""Encode and decode WARC 1.1 records and `.warc.zst` frames.

A `.warc.zst` file starts with a skippable frame containing its Zstandard dictionary. Each record follows in a separate
frame, so it can be read given only its offset and the dictionary.
"""

import hashlib
import string
import struct
from base64 import b32encode
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import zstandard

# Magic numbers and header layout for the dictionary frame and for extension frames, which readers skip.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
EXTENSION_FRAME_MAGIC = 0x184D2A50
_FRAME_HEADER = "<II"
_FRAME_HEADER_BYTES = struct.calcsize(_FRAME_HEADER)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_CHUNK_BYTES = 8192


class Capture(NamedTuple):
    """A page to archive. A revisit also has the ID and URL of the original page that stores its payload."""

    page_id: int | None
    url: str | None
    payload: bytes
    original_id: int | None
    original_url: str | None


class Record(NamedTuple):
    """A decoded record. Size and digest describe the full payload, even for a revisit, which omits it."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def encode_record(capture: Capture, date: str) -> bytes:
    """Encode a response or revisit record, with page IDs in the extension fields `Page-ID` and `Refers-To-Page-ID`."""
    digest = _payload_digest(capture.payload)
    is_revisit = capture.original_id is not None
    http_headers = _encode_fields(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(capture.payload),
        },
    )
    block = http_headers if is_revisit else http_headers + capture.payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture.page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(capture.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(capture.original_id, digest, date),
            "WARC-Refers-To-Target-URI": _encode_uri(capture.original_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": capture.original_id,
        }
    return _encode_fields("WARC/1.1", fields) + block + _HEADER_TERMINATOR


def decode_record(record: bytes) -> Record:
    """Decode a record written by `encode_record`. Raise ValueError if the payload does not match its digest."""
    fields, body = _decode_fields(record)
    http_headers, payload = _decode_fields(body[: int(fields["Content-Length"])])
    record_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if record_type == "response" and _payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    stored_payload = payload if record_type == "response" else None
    return Record(
        page_id,
        fields["WARC-Target-URI"],
        record_type,
        refers_to,
        int(http_headers["Content-Length"]),
        digest,
        stored_payload,
    )


def encode_frame_header(magic: int, content_bytes: int) -> bytes:
    return struct.pack(_FRAME_HEADER, magic, content_bytes)


def read_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield each record's offset, compressed length and content. Raise ValueError if the archive is truncated."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack(
            _FRAME_HEADER, _read_slice(archive, offset, _FRAME_HEADER_BYTES)
        )
        if magic & ~0xF == EXTENSION_FRAME_MAGIC:
            content = _read_slice(archive, offset + _FRAME_HEADER_BYTES, size)
            if magic == DICTIONARY_FRAME_MAGIC:
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(bytes(content))
                )
            offset += _FRAME_HEADER_BYTES + size
            continue
        stream = decompressor.decompressobj()
        parts = []
        end = offset
        while not stream.eof:
            chunk = _read_slice(
                archive, end, max(min(_READ_CHUNK_BYTES, len(archive) - end), 1)
            )
            parts.append(stream.decompress(chunk))
            end += len(chunk) - len(stream.unused_data)
        yield offset, end - offset, b"".join(parts)
        offset = end


def _read_slice(archive: memoryview, offset: int, length: int) -> memoryview:
    if offset + length > len(archive):
        raise ValueError("the archive ends within a frame")
    return archive[offset : offset + length]


def _payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _encode_fields(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def _decode_fields(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
