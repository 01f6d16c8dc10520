"""Encode and decode WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10


@dataclass
class Record:
    """A WARC record parsed from one gzip member. Header names are lowercase."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def labelled_digest(data: bytes, algorithm: str = "sha1") -> str:
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding block length and digest and omitting null headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header_bytes + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP)


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield records sequentially from a seekable stream, holding one in memory at a time.

    Corrupt data yields a record with an ``error``, and reading resumes at the next gzip member.
    """
    pending = b""
    while pending := pending or stream.read(_READ_BYTES):
        offset = stream.tell() - len(pending)
        try:
            content, pending = _inflate_member(stream, pending, max_record_bytes)
        except (zlib.error, EOFError) as exc:
            yield Record(offset, error=f"broken gzip member: {exc}")
            pending = _seek_member(stream, offset + 1)
        else:
            yield (
                Record(offset, error="too large")
                if content is None
                else _parse(offset, content)
            )


def _inflate_member(
    stream: BinaryIO, data: bytes, limit: int
) -> tuple[bytes | None, bytes]:
    """Decompress the gzip member that starts with ``data``.

    Return its content (None if larger than ``limit``) and any bytes read past its end.
    """
    decompressor = zlib.decompressobj(_GZIP)
    chunks = []
    size = 0
    while True:
        chunk = decompressor.decompress(data)
        size += len(chunk)
        if size <= limit:
            chunks.append(chunk)
        if decompressor.eof:
            return b"".join(chunks) if size <= limit else None, decompressor.unused_data
        if not (data := stream.read(_READ_BYTES)):
            raise EOFError("the file ends inside it")


def _seek_member(stream: BinaryIO, offset: int) -> bytes:
    """Scan from ``offset`` for the next gzip header and return the buffered bytes starting at it."""
    stream.seek(offset)
    data = b""
    while chunk := stream.read(_READ_BYTES):
        data = data[1 - len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in data:
            return data[data.index(_GZIP_MAGIC) :]
    return b""


def _parse(offset: int, content: bytes) -> Record:
    header_bytes, _, rest = content.partition(_BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if not version.startswith("WARC/"):
        return Record(offset, error="not a WARC record")
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip(" \t") for name, _, value in fields}
    block = rest.removesuffix(_BLANK_LINE)
    expected_length = headers.get("content-length", "none").lstrip("0") or "0"
    if len(block) == len(rest) or expected_length != str(len(block)):
        return Record(offset, headers, error="wrong content length")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _matches_digest(block, headers.get("warc-block-digest")):
        return Record(offset, headers, error="wrong block digest")
    if headers.get("warc-type") == "revisit":
        return Record(offset, headers)
    if not _matches_digest(payload, headers.get("warc-payload-digest")):
        return Record(offset, headers, error="wrong payload digest")
    return Record(offset, headers, payload)


def _matches_digest(data: bytes, expected_digest: str | None) -> bool:
    """Check ``data`` against a Base32 or hex digest. Digests are optional, so None passes."""
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (base32_digest.rstrip("="), digest.hex())
