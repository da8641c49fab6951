"""Serialise and parse WARC 1.1 records, compressed individually to support byte-range reads."""

import zlib
from collections.abc import Mapping
from uuid import NAMESPACE_URL, uuid5

# Constants defined by the WARC specification.
VERSION = "WARC/1.1"
HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 31


def record_id(name: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"


def build_http_headers(content_length: int) -> bytes:
    lines = (
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: %d",
    )
    return "\r\n".join(lines).encode() % content_length + BLANK_LINE


def pack_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialise a record as one gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([VERSION, *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + BLANK_LINE + block + BLANK_LINE, compression_level, _GZIP_WBITS
    )


def unpack_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse one gzip member into its header fields and content block."""
    header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if version != VERSION or body[length:] != BLANK_LINE:
        raise ValueError("the bytes are not one whole WARC record")
    return fields, body[:length]
