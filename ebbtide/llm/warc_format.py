"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when archive data is malformed or fails validation."""


class WarcRecord(NamedTuple):
    """A record's headers, keyed by lowercase name, and its payload (the block without any HTTP header)."""

    headers: dict[str, str]
    payload: bytes


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_digest(labelled_digest: str) -> tuple[str, bytes]:
    """Parse a labelled base32 or hex digest into its algorithm and raw bytes."""
    algorithm, _, value = labelled_digest.lower().replace("sha-", "sha").partition(":")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise CorruptArchiveError(f"unreadable digest {labelled_digest!r}") from error


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode the non-null `headers`, the block's digest and length, and the block as one gzip member."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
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
        header_text.encode() + BLANK_LINE + block + BLANK_LINE, level, GZIP
    )


def iter_gzip_members(stream: BinaryIO, max_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each gzip member, keeping one in memory at a time.

    Raises:
        CorruptArchiveError: A member is truncated, fails its checksum, or decompresses to more than `max_bytes`.
    """
    buffer = b""
    while buffer := buffer or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP)
        content = bytearray()
        compressed_length = 0
        while not decompressor.eof:
            buffer = buffer or stream.read(READ_BYTES)
            if not buffer:
                raise CorruptArchiveError("the file ends inside a gzip member")
            try:
                content += decompressor.decompress(buffer, max_bytes + 1 - len(content))
            except zlib.error as error:
                raise CorruptArchiveError(f"broken gzip member: {error}") from error
            if len(content) > max_bytes:
                raise CorruptArchiveError(f"a record exceeds {max_bytes} bytes")
            compressed_length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield compressed_length, bytes(content)


def decode_record(member: bytes) -> WarcRecord:
    """Parse the single record in a decompressed member using its Content-Length, and verify any declared digests.

    Raises:
        CorruptArchiveError: The header, the length or a digest is invalid.
    """
    header_bytes, _, body = member.partition(BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    ):
        raise CorruptArchiveError("no WARC header with a Content-Length")
    content_length = int(headers["content-length"])
    if body[content_length:] != BLANK_LINE:
        raise CorruptArchiveError("the block does not end at its Content-Length")
    block = body[:content_length]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _verify(headers, "warc-block-digest", block)
    # Revisit and truncated records do not contain the full payload, so their payload digest cannot be verified.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify(headers, "warc-payload-digest", payload)
    return WarcRecord(headers, payload)


def _verify(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    if header_name in headers:
        algorithm, expected_digest = parse_digest(headers[header_name])
        if hashlib.new(algorithm, content).digest() != expected_digest:
            raise CorruptArchiveError(f"{header_name} does not match")
