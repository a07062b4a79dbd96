"""Serialize and parse individual WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

import base64
import gzip
import hashlib
import json
import re
import string
import uuid
from datetime import datetime
from urllib.parse import quote

GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# WARC extension fields that preserve the source table's page ids in the archive.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"


def format_record(page: dict, fetched_at: datetime) -> tuple[bytes, dict]:
    """Return a page's serialized WARC record and its index entry.

    A page with ``html`` becomes a response record. A page without it becomes a revisit of
    ``refers_to``, which keeps the HTTP header (including the payload length) but omits the payload.
    """
    is_revisit = page["html"] is None
    date = f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_header("HTTP/1.1 200 OK", headers) + (page["html"] or b"")
    uri = _format_target_uri(page["page_id"], page["url"])
    digest = f"sha1:{_base32(page['sha1'])}"
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], uri, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": digest,
        PAGE_ID: page["page_id"],
    }
    if is_revisit:
        original_uri = _format_target_uri(page["refers_to"], page["refers_to_url"])
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], original_uri, digest, date),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: page["refers_to"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    mime = "warc/revisit" if is_revisit else "text/html"
    entry = {"url": uri, "mime": mime, "status": 200, "digest": digest}
    return _format_header("WARC/1.1", fields) + block + BLANK_LINE, entry


def parse_record(data: bytes) -> dict:
    """Parse one optionally gzipped record. Raise if it is truncated or fails its SHA-1 check."""
    record = gzip.decompress(data) if data.startswith(GZIP_MAGIC) else data
    fields, body = _parse_header(record)
    length = int(fields.get("content-length", -1))
    if not record.startswith(b"WARC/") or not 0 <= length <= len(body):
        raise ValueError("The bytes are not a whole WARC record")
    is_http = fields.get("content-type", "").startswith("application/http")
    headers, payload = _parse_header(body[:length]) if is_http else ({}, body[:length])
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = (
        _base32(bytes.fromhex(digest)) if len(digest) == 40 else digest.upper()
    )
    expected_digest = (
        expected_digest if algorithm.lower() in ("sha1", "sha-1") else None
    )
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(headers.get("content-length"))
        digest = expected_digest
    else:
        size = len(payload)
        digest = _base32(hashlib.sha1(payload).digest())
        if expected_digest not in (None, digest):
            raise ValueError("The payload of a WARC record does not match its digest")
    return {
        "page_id": _parse_int(fields.get(PAGE_ID.lower())),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_int(fields.get(REFERS_TO_PAGE_ID.lower())),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def format_index_line(entry: dict, fetched_at: datetime) -> str:
    """Return a CDXJ line: the SURT-style URL key (host reversed), timestamp and JSON entry."""
    host, path = re.fullmatch(
        r"(?:\w+://(?:www\.)?([^/?#]*))?([^#]*).*", entry["url"]
    ).groups("")
    url_key = f"{','.join(reversed(host.split('.')))}){path or '/'}".lower()
    return f"{url_key} {fetched_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"


def parse_index_line(line: bytes) -> tuple[str, int, int] | None:
    """Return a CDXJ line's file name, offset and length, or None for a metadata or blank line."""
    if line.startswith(b"!") or not line.strip():
        return None
    entry = json.loads(line.split(b" ", 2)[2])
    return entry["filename"], int(entry["offset"]), int(entry["length"])


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.strip().lower(): value.strip() for name, _, value in lines}, body


def _format_target_uri(page_id: int | None, url: str | None) -> str:
    """Percent-encode the URL for use in a header line, or return a URN if the URL is missing."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?\d{1,19}", text) else None
