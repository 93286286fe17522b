"""Serialize and parse individual WARC 1.1 (ISO 28500) records for fetched pages."""

import base64
import hashlib
import string
import uuid
import zlib
from datetime import UTC, datetime
from urllib.parse import quote

from tallyhouse.llm.zip_directory import ArchiveError

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_END_OF_HEADERS = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_COMPRESSION_LEVEL = 1


def target_uri(url: str | None) -> str:
    """Percent-encode a URL as header-safe printable ASCII, defaulting to ``about:blank``."""
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def write_record(page: dict, captured_at: datetime) -> bytes:
    """Serialize a page as a gzipped response record, or a revisit record if ``original`` is set."""
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    original = page["original"]
    payload = page["payload"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%s"
        % (len(payload), b"" if original else payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": page["digest"],
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], page["digest"]),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = f"WARC/1.1\r\n{lines}\r\n".encode() + block + _END_OF_HEADERS
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def read_record(data: bytes) -> dict:
    """Parse one uncompressed or gzipped record and verify its payload digest, if present."""
    try:
        record = (
            zlib.decompress(data, _GZIP_WBITS) if data.startswith(_GZIP_MAGIC) else data
        )
    except zlib.error as error:
        raise ArchiveError(f"a record can't be inflated: {error}") from error
    raw_headers, _, body = record.partition(_END_OF_HEADERS)
    version, *lines = raw_headers.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdigit()
        or int(length) > len(body)
    ):
        raise ArchiveError("the index doesn't point at a whole record")
    payload = body[: int(length)]
    digest = headers.get("warc-payload-digest")
    if headers.get("warc-type") == "revisit":
        payload = None
    elif headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_END_OF_HEADERS)[2]
    if payload is not None and digest and not _matches_digest(payload, digest):
        raise ArchiveError(
            f"the payload of {headers.get('warc-record-id')} fails its digest"
        )
    page_id = headers.get("warc-page-id", "")
    return {
        "page_id": int(page_id) if page_id.removeprefix("-").isdigit() else None,
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_id": headers.get("warc-refers-to"),
        "payload": payload,
    }


def _matches_digest(payload: bytes, expected_digest: str) -> bool:
    """Check a payload against a hex or Base32 digest. Unsupported algorithms always pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    return value == digest.hex() or (
        value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
    )
