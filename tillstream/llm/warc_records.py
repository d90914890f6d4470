"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_READ_BYTES = 1 << 16
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_HEADER_TERMINATOR = b"\r\n\r\n"


class CorruptRecordError(ValueError):
    """Raised when a record has invalid framing or a digest mismatch."""


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names. ``payload`` is the block without any HTTP headers."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def labelled_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def decode_digest(labelled: str) -> bytes:
    """Decode a base32 or hex digest header value to raw bytes."""
    algorithm, _, value = labelled.partition(":")
    if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
        return bytes.fromhex(value)
    return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting headers whose value is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header_text.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """Yield the offset and decompressed content of each gzip member in order, holding one in memory at a time.

    A truncated or corrupt member yields None as its content and ends iteration, since the next offset is unknown.
    """
    offset, pending = 0, stream.read(_READ_BYTES)
    while pending:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        start_offset = offset
        try:
            while pending and not decompressor.eof:
                chunks.append(decompressor.decompress(pending))
                offset += len(pending) - len(decompressor.unused_data)
                pending = decompressor.unused_data or stream.read(_READ_BYTES)
        except zlib.error:
            pending = b""
        yield start_offset, b"".join(chunks) if decompressor.eof else None


def parse(content: bytes | None) -> Record:
    """Parse a record from a decompressed gzip member, validating its Content-Length and digests."""
    if content is None:
        raise CorruptRecordError("the gzip member is cut off or corrupt")
    raw_headers, _, body = content.partition(_HEADER_TERMINATOR)
    headers = _fields(raw_headers)
    if (
        not raw_headers.startswith(b"WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptRecordError("no WARC header with a Content-Length")
    length = int(headers["content-length"])
    if body[length:] != _HEADER_TERMINATOR:
        raise CorruptRecordError("the record does not end at its Content-Length")
    block = body[:length]
    is_http = headers.get("content-type", "").startswith("application/http")
    raw_http_headers, _, payload = (
        block.partition(_HEADER_TERMINATOR) if is_http else (b"", b"", block)
    )
    _verify_digest(headers, "warc-block-digest", block)
    if headers.get("warc-type") != "revisit":
        _verify_digest(headers, "warc-payload-digest", payload)
    return Record(headers, _fields(raw_http_headers), payload)


def _fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines that start with whitespace."""
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _verify_digest(headers: dict[str, str], name: str, data: bytes) -> None:
    declared_digest = headers.get(name)
    if declared_digest and hashlib.new(
        declared_digest.partition(":")[0], data
    ).digest() != decode_digest(declared_digest):
        raise CorruptRecordError(f"{name} does not match")
