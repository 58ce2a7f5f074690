"""Read and write WARC records (ISO 28500), each compressed as a separate gzip member for random access.

Writes version 1.1; reads versions 1.0 and 1.1.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from tallyhouse.llm.storage import CorruptDataError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = "WARC/1.1"
_READABLE_VERSIONS = ("WARC/1.0", _VERSION)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_SCAN_CHUNK_BYTES = 64 << 10
_BASE32_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})", re.IGNORECASE)


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the format used by web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def get_declared_digest(headers: Mapping[str, str]) -> str | None:
    """Return the payload digest from parsed headers if it matches the ``compute_digest`` format, otherwise None."""
    match = _BASE32_SHA1.fullmatch(headers.get("warc-payload-digest", ""))
    return match[1].upper() if match else None


def build_http_headers(payload_bytes: int) -> bytes:
    """Build the HTTP status line and headers for an HTML payload."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP response."""
    return block.partition(_BLANK_LINE)[2]


def is_transfer_encoded(block: bytes) -> bool:
    """Check for a Transfer-Encoding header. Crawlers differ on whether the digest includes chunk framing."""
    return b"\r\ntransfer-encoding:" in block[: block.find(_BLANK_LINE)].lower()


def pack_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize and compress one record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    header_text = "\r\n".join(
        [
            _VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
        )
        + compressor.flush()
    )


def unpack_record(member: bytes | memoryview) -> tuple[dict[str, str], bytes]:
    """Decompress one record and return its headers (with lowercase names) and content block."""
    try:
        return _split_record(zlib.decompress(member, _GZIP_WBITS))
    except zlib.error as error:
        raise CorruptDataError(f"a record cannot be decompressed: {error}") from error


def scan_records(file: BinaryIO) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield each record's offset and compressed length, followed by its headers and block as in ``unpack_record``.

    Only one record is held in memory at a time.
    """
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_SCAN_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (chunk := buffer or file.read(_SCAN_CHUNK_BYTES)):
                raise CorruptDataError(f"the record at offset {offset} is cut off")
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise CorruptDataError(
                    f"the record at offset {offset} cannot be decompressed: {error}"
                ) from error
            buffer = decompressor.unused_data
            length += len(chunk) - len(buffer)
        yield offset, length, *_split_record(b"".join(parts))
        offset += length


def _split_record(record: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    version, *lines = raw_headers.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if version not in _READABLE_VERSIONS or headers.get("content-length") != str(
        len(body) - len(_BLANK_LINE)
    ):
        raise CorruptDataError("a record's version or length is wrong")
    return headers, body[: -len(_BLANK_LINE)]
