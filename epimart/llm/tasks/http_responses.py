"""Parse captured HTTP responses into status, headers, digests, page text and links."""

import base64
import hashlib
import re
import zlib

import pyarrow as pa

from epimart.llm.tasks import arrays, html_blocks
from epimart.llm.tasks.warc_files import parse_header_fields

# Cap the decompressed size so that a gzip bomb cannot exhaust an executor's memory.
MAX_INFLATED_BYTES = 256 << 20

_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_LINK_ATTRIBUTES = {"a": "href", "link": "href", "img": "src"}


def parse_responses(blocks: pa.Array, result_type: pa.StructType) -> pa.StructArray:
    """Parse a column of response blocks into ``result_type``; inapplicable fields are null."""
    return arrays.map_chunks(
        lambda chunk: pa.array(map(_parse_response, chunk.to_pylist()), result_type),
        blocks,
    )


def _parse_response(block: bytes) -> dict:
    record = {"block_digest": _sha1(block)}
    if not (status := _STATUS_LINE.match(block)):
        return record | {"error": "not an HTTP response"}
    separator = _END_OF_HEADERS.search(block)
    headers = parse_header_fields(block[: separator.start()].splitlines()[1:])
    payload = block[separator.end() :]
    record |= {
        "status": int(status[1]),
        "headers": headers,
        "payload_digest": _sha1(payload),
    }

    header_map = {name.lower(): value.lower() for name, value in headers}
    content_type = header_map.get("content-type", "")
    if not content_type.startswith((*_HTML_TYPES, "text/plain")):
        return record
    try:
        text = _text(_decode_payload(payload, header_map), content_type)
    except (ValueError, zlib.error) as exc:
        return record | {"error": str(exc)}
    return record | (
        _extract_page_fields(text)
        if content_type.startswith(_HTML_TYPES)
        else {"text": text}
    )


def _extract_page_fields(html: str) -> dict:
    page = html_blocks.parse(html)
    links = []
    metas = []
    for tag, raw_attrs in page.references:
        attrs = html_blocks.parse_attributes(raw_attrs)
        if url := attrs.get(_LINK_ATTRIBUTES.get(tag)):
            links.append((tag, url))
        elif tag == "meta" and (name := attrs.get("name") or attrs.get("property")):
            metas.append((name, attrs.get("content")))
    return {
        "text": "\n".join(page.texts),
        "title": page.title,
        "metas": metas,
        "links": links,
    }


def _decode_payload(payload: bytes, headers: dict[str, str]) -> bytes:
    """Decode transfer and content encodings, returning partial content for a truncated payload."""
    if "chunked" in headers.get("transfer-encoding", "") and _CHUNK_SIZE.match(payload):
        chunks, offset = [], 0
        while (size_match := _CHUNK_SIZE.match(payload, offset)) and (
            n_bytes := int(size_match[1], 16)
        ):
            offset = min(size_match.end() + n_bytes, len(payload))
            chunks.append(payload[size_match.end() : offset])
        payload = b"".join(chunks)
    coding = headers.get("content-encoding") or "identity"
    if coding == "identity":
        return payload
    if coding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content coding {coding}")
    # Some servers send raw deflate without the zlib wrapper.
    is_raw_deflate = coding == "deflate" and int.from_bytes(payload[:2], "big") % 31
    decompressor = zlib.decompressobj(
        -zlib.MAX_WBITS if is_raw_deflate else 32 + zlib.MAX_WBITS
    )
    content = decompressor.decompress(payload, MAX_INFLATED_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError(
            f"the content inflates to more than {MAX_INFLATED_BYTES} bytes"
        )
    return content


def _text(content: bytes, content_type: str) -> str:
    """Decode using the charset from the header or the start of the page, falling back to UTF-8."""
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        content[:1024].decode("latin-1")
    )
    try:
        text = content.decode(
            charset_match[1] if charset_match else "utf-8", errors="replace"
        )
        text.encode()
    except (LookupError, UnicodeError):
        text = content.decode(errors="replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")


def _sha1(data: bytes) -> str:
    digest = hashlib.sha1(data, usedforsecurity=False).digest()
    return f"sha1:{base64.b32encode(digest).decode()}"
