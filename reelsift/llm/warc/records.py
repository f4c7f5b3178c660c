"""WARC record serialization and parsing."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

from reelsift.schema import InvalidDataError

RESPONSE, REVISIT = "response", "revisit"
# Extension field that links a record to its source row.
PAGE_ID_FIELD = "WARC-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DOUBLE_CRLF = b"\r\n\r\n"
_UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id("warcinfo", name, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: reelsift\r\nformat: WARC File Format 1.1\r\n"
    )


def build_capture_record(
    capture: dict,
    digest: bytes,
    http_head: bytes,
    payload: bytes,
    original: dict | None,
) -> bytes:
    """Build a response record, or a revisit record if ``original`` is given.

    ``capture`` and ``original`` each hold ``id``, ``url`` and ``date``. Record ids are derived from the
    content, so they are stable across task retries and a revisit can reference a response written by
    another task.
    """
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(digest.hex(), *capture.values()),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _sanitize_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        PAGE_ID_FIELD: capture["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(fields, http_head + _DOUBLE_CRLF + payload)
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(digest.hex(), *original.values()),
        "WARC-Refers-To-Target-URI": _sanitize_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return _serialize_record(fields, http_head + _DOUBLE_CRLF)


def parse_records(
    chunks: Iterable[bytes], archive: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and content block. Chunks may split anywhere."""
    buffer, fields = bytearray(), None
    for chunk in chunks:
        buffer += chunk
        while fields or (header_end := buffer.find(_DOUBLE_CRLF)) >= 0:
            if not fields:
                fields = _parse_fields(
                    buffer[:header_end].decode(errors="replace"), archive
                )
                del buffer[: header_end + len(_DOUBLE_CRLF)]
            content_length = int(fields["content-length"])
            if len(buffer) < content_length + len(_DOUBLE_CRLF):
                break
            if not buffer.startswith(_DOUBLE_CRLF, content_length):
                raise InvalidDataError(
                    f"{archive} holds a record that is not as long as it says"
                )
            yield fields, bytes(buffer[:content_length])
            del buffer[: content_length + len(_DOUBLE_CRLF)]
            fields = None
    if fields or buffer.strip():
        raise InvalidDataError(f"{archive} ends within a record")


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into head (status line and headers) and body. A non-HTTP block is returned as the body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return head, b"".join(body)


def _serialize_record(fields: dict, block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", header.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _sanitize_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters that could terminate the header field.

    A target URI is required, so a missing URL defaults to ``about:blank``.
    """
    return _UNSAFE_URI_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )


def _parse_fields(header: str, archive: str) -> dict[str, str]:
    version, *lines = _FOLDED_LINE_PATTERN.sub(" ", header.lstrip("\r\n")).split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise InvalidDataError(f"{archive} holds something that is not a WARC record")
    return fields
