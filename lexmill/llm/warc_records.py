"""Format and parse WARC 1.1 response and revisit records and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import uuid
import zlib
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records require a target URI, so pages without a URL use this placeholder.
PLACEHOLDER_URI = "urn:lexmill:no-address"
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS
UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1f\x7f\s]")


class Page(NamedTuple):
    """A page to archive, with the hex SHA-1 of its payload and the page it duplicates, if any."""

    page_id: int | None
    url: str | None
    payload: bytes
    digest: str
    refers_to: int | None
    refers_to_url: str | None


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no payload, only the original's size and digest."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def format_record(page: Page, captured_at: datetime) -> bytes:
    """Serialize a page as a WARC record in its own gzip member, so it can be read independently."""
    is_revisit = page.refers_to is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page.payload),
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page.payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page.page_id, page.url, page.digest),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _format_target_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{page.digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                page.refers_to, page.refers_to_url, page.digest
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(page.refers_to_url),
            "Refers-To-Page-ID": page.refers_to,
        }
    record = _format_head("WARC/1.1", warc_headers) + block + BLANK_LINE
    return zlib.compress(record, zlib.Z_BEST_SPEED, GZIP_WBITS)


def parse_record(data: bytes) -> Record:
    """Parse one record, optionally gzipped. Raise ``ValueError`` on a payload SHA-1 mismatch."""
    if data.startswith(GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WBITS)
    warc_headers, body = _parse_head(data)
    size = _parse_int(warc_headers.get("content-length"))
    if not data.startswith(b"WARC/") or size is None or size > len(body):
        raise ValueError("not a whole WARC record")
    has_http = warc_headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _parse_head(body[:size]) if has_http else ({}, body[:size])
    record_type = warc_headers.get("warc-type")
    digest = _parse_sha1_digest(warc_headers.get("warc-payload-digest", ""))
    if record_type == "revisit":
        payload_fields = _parse_int(http_headers.get("content-length")), digest, None
    else:
        payload_fields = len(payload), hashlib.sha1(payload).hexdigest(), payload
        if digest not in (None, payload_fields[1]):
            raise ValueError("a payload does not match its digest")
    url = warc_headers.get("warc-target-uri")
    page_id = _parse_int(warc_headers.get("page-id"))
    refers_to = _parse_int(warc_headers.get("refers-to-page-id"))
    return Record(
        page_id,
        None if url == PLACEHOLDER_URI else url,
        record_type,
        refers_to,
        *payload_fields,
    )


def format_index_line(
    page: Page, captured_at: datetime, filename: str, offset: int, size: int
) -> str:
    """Format a CDXJ line. Its SURT-style key reverses the host labels so that lines sort by site."""
    url = _format_target_uri(page.url)
    host, _, path_and_query = (
        url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    )
    entry = dict(
        url=url, digest=page.digest, filename=filename, offset=offset, length=size
    )
    key = f"{','.join(reversed(host.split('.')))})/{path_and_query}"
    return f"{key} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"


def parse_index_line(line: bytes) -> tuple[str | None, str, int, int]:
    """Parse a CDXJ line into its URL, filename, offset and length."""
    entry = json.loads(line.split(b" ", 2)[-1])
    return (
        entry.get("url"),
        entry["filename"],
        int(entry["offset"]),
        int(entry["length"]),
    )


def _format_head(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _parse_head(data: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its parsed headers and body, skipping the start line."""
    head, _, body = data.partition(BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _format_target_uri(url: str | None) -> str:
    return (
        UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)
        if url
        else PLACEHOLDER_URI
    )


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _parse_sha1_digest(digest: str) -> str | None:
    """Convert a ``sha1:``-prefixed hex or Base32 digest to hex; None for other algorithms."""
    algorithm, _, value = digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
