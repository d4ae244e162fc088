"""Serialise and parse individual WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from urllib.parse import quote

from roomtide.llm.archives.seekable import CorruptArchiveError

RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "record_id string, url string, payload binary"
)

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:invalid"
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(data: bytes, start: int) -> tuple[str, dict[str, str], int]:
    end = data.index(_BLANK_LINE, start)
    first_line, *lines = data[start:end].decode().split("\r\n")
    return (
        first_line,
        dict(line.split(": ", 1) for line in lines),
        end + len(_BLANK_LINE),
    )


def _make_record_id(page_id: int | None, content_hash: bytes, copy_number: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{content_hash.hex()}/{copy_number}').urn}>"


def format_record(page: dict, warc_date: str) -> tuple[str, bytes]:
    """Return a page's record id and serialised record, which is a revisit if ``refers_to`` is set.

    Ids are derived from ``page_id``, the ``content`` hash and ``copy`` (the row number among duplicates),
    so a revisit can compute its response's id without a lookup, and a retried task writes the same bytes.
    """
    payload = page["payload"]
    refers_to = page["refers_to"]
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(
            page["page_id"], page["content"], page["copy"]
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or _PLACEHOLDER_URL, string.punctuation),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
    }
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(refers_to, page["content"], 1)
        fields["WARC-Refers-To-Page-ID"] = refers_to
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return (
        fields["WARC-Record-ID"],
        _format_header(_VERSION, fields) + block + _BLANK_LINE,
    )


def parse_record(frame: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at ``offset`` and verify its digest; return its columns and the next record's offset."""
    version, fields, block_start = _parse_header(frame, offset)
    if version != _VERSION:
        raise CorruptArchiveError(f"No record starts at offset {offset}.")
    block_end = block_start + int(fields["Content-Length"])
    _, http_fields, payload_start = _parse_header(frame, block_start)
    payload = (
        frame[payload_start:block_end] if fields["WARC-Type"] == "response" else None
    )
    size = int(http_fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if payload is not None and (len(payload), _sha1(payload)) != (size, digest):
        raise CorruptArchiveError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    record = {
        "page_id": page_id and int(page_id),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "record_id": fields["WARC-Record-ID"],
        "url": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "payload": payload,
    }
    return record, block_end + len(_BLANK_LINE)
