"""Serialize and parse WARC 1.1 response and revisit records."""

import base64
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "page_id long, target_uri string, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, payload binary"
)

_HEADER_TERMINATOR = b"\r\n\r\n"


class Capture(NamedTuple):
    """The id and URL that identify an archived page."""

    page_id: int | None
    url: str


class WarcRecord(NamedTuple):
    """A `RECORD_SCHEMA` row. Revisit records carry the original payload's digest and size, but no payload."""

    page_id: int | None
    target_uri: str
    record_type: str
    refers_to: int | None
    payload_digest: str | None
    payload_bytes: int | None
    payload: bytes | None


def format_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Serialize a response record, or a revisit record if the payload is already archived under `original`."""
    digest = hashlib.sha1(payload).digest()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block = http_header + _HEADER_TERMINATOR + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])


def parse_capture(record_head: bytes) -> Capture | None:
    """Parse the page id and URL of a response or revisit record. Return None for other types, such as requests."""
    fields, _ = _parse_warc_headers(record_head)
    return (
        _parse_capture(fields)
        if fields["warc-type"] in ("response", "revisit")
        else None
    )


def parse_record(content: bytes) -> WarcRecord:
    """Parse a response or revisit record. Raise ValueError on non-WARC content or a payload digest mismatch."""
    fields, body = _parse_warc_headers(content)
    block = body[: int(fields["content-length"])]
    _, http_fields, payload = (
        _split_headers(block) if block.startswith(b"HTTP/") else ("", {}, block)
    )
    algorithm, _, encoded_digest = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = (
        base64.b32decode(encoded_digest).hex() if algorithm == "sha1" else None
    )
    metadata = (
        *_parse_capture(fields),
        fields["warc-type"],
        _get_int_field(fields, "warc-refers-to-page-id"),
    )
    if fields["warc-type"] == "revisit":
        return WarcRecord(
            *metadata,
            expected_digest,
            _get_int_field(http_fields, "content-length"),
            None,
        )
    if expected_digest not in (None, digest := hashlib.sha1(payload).hexdigest()):
        raise ValueError(
            f"the payload of {fields['warc-record-id']} doesn't match its digest"
        )
    return WarcRecord(*metadata, digest, len(payload), payload)


def _parse_warc_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    version, fields, body = _split_headers(content)
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    return fields, body


def _parse_capture(fields: dict[str, str]) -> Capture:
    return Capture(_get_int_field(fields, "warc-page-id"), fields["warc-target-uri"])


def _get_int_field(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _split_headers(content: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = content.partition(_HEADER_TERMINATOR)
    first_line, *lines = header.decode(errors="replace").split("\r\n")
    return (
        first_line,
        {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        },
        body,
    )


def _target_uri(capture: Capture) -> str:
    return quote(capture.url, safe=string.punctuation)


def _record_id(capture: Capture, digest: bytes, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{capture.url} {capture.page_id} {date} {digest.hex()}').urn}>"
