"""Test derived records and WARC I/O. All captures are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from pathlib import Path

import pytest

from epimart.llm.warc import (
    write_derived_records,
    derive_records,
    read_records,
    write_records,
)
from tests.compare import assert_rows
from tests.faults import fail_first_attempt
from tests.llm.corpus import create_df, random_text

RECORDS_SCHEMA = "headers array<struct<name: string, value: string>>, block binary"
PAGE = """<title>Caf&eacute;</title><meta name=author content="A. N.">
<script>x="<a href=no>"</script>
<nav><a href="/?a=1&amp;b=2">Menü</a></nav><p>First  line<p>Second <img src='i.png'>"""
EXPECTED_TEXT = "Menü\nFirst line\nSecond"


def make_http_response(payload: bytes, *header_lines: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *header_lines, "", ""]).encode() + payload


def make_response_record(
    record_id: str | None, block: bytes | None, *extra_headers: tuple[str, str]
) -> tuple:
    headers = [
        ("warc-type", "response"),
        ("WARC-Date", "2020-02-02T02:02:02Z"),
        *extra_headers,
    ]
    return headers + [("WARC-Record-ID", record_id)] * bool(record_id), block


def collect_derived_records(spark, records: list[tuple]) -> list[tuple[dict, bytes]]:
    records_df = create_df(spark, records, RECORDS_SCHEMA).selectExpr(
        "*", "1 AS http", "2 AS type"
    )
    return [
        (dict(row.headers), row.block) for row in derive_records(records_df).collect()
    ]


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_derived_records_are_linked_and_preserve_source_metadata(spark):
    header_lines = [
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b",
        " folded",
    ]
    block = make_http_response(PAGE.encode(), *header_lines)
    digest_header = ("WARC-Payload-Digest", "md5:as-given")
    source = make_response_record(
        "<urn:one>", block, ("WARC-Target-URI", "http://a.example/"), digest_header
    )
    (metadata, envelope), (conversion, text) = collect_derived_records(spark, [source])

    assert (metadata["WARC-Type"], conversion["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert metadata["WARC-Concurrent-To"] == conversion["WARC-Record-ID"]
    assert metadata["WARC-Record-ID"] != conversion["WARC-Record-ID"]
    for headers, derived_block in ((metadata, envelope), (conversion, text)):
        assert uuid.UUID(headers["WARC-Record-ID"].strip("<>")).version == 3
        assert headers.items() >= {
            ("WARC-Refers-To", "<urn:one>"),
            ("WARC-Target-URI", "http://a.example/"),
            ("WARC-Date", "2020-02-02T02:02:02Z"),
            ("WARC-Source-Payload-Digest", "md5:as-given"),
            (
                "WARC-Block-Digest",
                f"sha256:{hashlib.sha256(derived_block).hexdigest()}",
            ),
            ("Content-Length", str(len(derived_block))),
        }

    def to_dicts(pairs, keys=("name", "value")) -> list[dict]:
        return [dict(zip(keys, pair)) for pair in pairs]

    http_headers = [
        ("Content-Type", "text/html"),
        ("Set-Cookie", "a"),
        ("Set-Cookie", "b folded"),
    ]
    assert text.decode() == EXPECTED_TEXT
    assert json.loads(envelope) == {
        "source": {
            "record_id": "<urn:one>",
            "warc_headers": to_dicts(source[0]),
            "block_digest": sha1_digest(block),
            "payload_digest": sha1_digest(PAGE.encode()),
        },
        "http": {"status": 200, "headers": to_dicts(http_headers)},
        "html": {
            "title": "Café",
            "metas": to_dicts([("author", "A. N.")]),
            "links": to_dicts([("a", "/?a=1&b=2"), ("img", "i.png")], ("tag", "url")),
        },
    }


def test_decodes_http_encodings_and_charsets(spark):
    html_header = "Content-Type: text/html"
    gzipped = gzip.compress(PAGE.encode())
    chunks = b"5;x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    blocks = [
        make_http_response(
            chunks, html_header, "Transfer-Encoding: chunked", "Content-Encoding: GZIP"
        ),
        make_http_response(
            zlib.compress(PAGE.encode())[2:-4], html_header, "Content-Encoding: deflate"
        ),
        make_http_response(
            PAGE.encode("latin-1"), f'{html_header}; charset="ISO-8859-1"'
        ),
        make_http_response(
            f"<meta charset=cp1252>{PAGE}".encode("cp1252"), html_header
        ),
        make_http_response(
            EXPECTED_TEXT.encode("utf-8-sig"),
            "Content-Type: text/plain; charset=nonsense",
        ),
    ]
    records = collect_derived_records(
        spark, [make_response_record(str(n), block) for n, block in enumerate(blocks)]
    )
    texts = [
        block for headers, block in records if headers["WARC-Type"] == "conversion"
    ]
    assert texts == [EXPECTED_TEXT.encode()] * len(blocks)


def test_handles_edge_case_records(spark):
    text_header = "Content-Type: text/plain"
    records = [
        (None, b"no headers"),
        ([("WARC-Type", "request"), (None, None)], b"GET / HTTP/1.1"),
        make_response_record("null", None),
        make_response_record(
            "image", make_http_response(b"\x89PNG", "Content-Type: image/png")
        ),
        make_response_record(
            "broken",
            make_http_response(b"not gzip", text_header, "Content-Encoding: gzip"),
        ),
        make_response_record("empty", make_http_response(b"", text_header)),
        *[
            make_response_record(
                None, make_http_response(random_text(1, 200_000).encode(), text_header)
            )
        ]
        * 2,
    ]
    actual = []
    for headers, block in collect_derived_records(spark, records):
        is_text = headers["WARC-Type"] == "conversion"
        outcome = block.decode() if is_text else "error" in json.loads(block)
        actual.append((headers["WARC-Refers-To"][:10], outcome))
    expected = [
        ("null", True),
        ("image", False),
        ("broken", True),
        ("empty", False),
        ("empty", ""),
    ]
    assert_rows(
        actual,
        expected + [("<urn:uuid:", False), ("<urn:uuid:", random_text(1, 200_000))] * 2,
    )


def test_records_round_trip_with_task_retries(spark, tmp_path):
    blocks = [
        b"",
        bytes(range(256)),
        b"\r\n\r\nWARC/1.1\r\n",
        make_http_response(PAGE.encode()),
    ]
    records = [
        make_response_record(str(n), block, ("Note", "a\r\nb"))
        for n, block in enumerate(blocks)
    ]
    output_dir = f"{tmp_path}/an archive"
    index = write_records(
        fail_first_attempt(create_df(spark, records, RECORDS_SCHEMA)), output_dir
    ).collect()
    for row in index:
        member = Path(output_dir, row.file).read_bytes()[row.offset :][: row.length]
        assert gzip.decompress(member).endswith(
            blocks[int(row.record_id)] + b"\r\n\r\n"
        )

    actual = [
        (dict(row.headers), row.block)
        for row in read_records(spark, output_dir).collect()
    ]
    assert_rows(
        [
            (
                headers["WARC-Record-ID"],
                headers["Note"],
                headers["Content-Length"],
                block,
            )
            for headers, block in actual
        ],
        [(str(n), "a  b", str(len(block)), block) for n, block in enumerate(blocks)],
    )
    with pytest.raises(FileExistsError):
        write_records(create_df(spark, records, RECORDS_SCHEMA), output_dir)


def test_recovers_and_derives_valid_records_from_corrupt_files(spark, tmp_path):
    block = make_http_response(PAGE.encode(), "Content-Type: text/html")
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    record %= len(block), block
    (tmp_path / "in").mkdir()
    for name, content in {
        "cut.warc": record + record[:-20],
        "cut.warc.gz": gzip.compress(record) + gzip.compress(record)[:30],
        "error.html": b"<html>Not found</html>",
    }.items():
        (tmp_path / "in" / name).write_bytes(content)

    records_df = read_records(spark, f"{tmp_path}/in")
    expected_outcomes = [(0, True), (0, True), (1, False), (1, False), (0, False)]
    assert_rows(records_df.selectExpr("record_no", "error IS NULL"), expected_outcomes)
    index_df = write_derived_records(records_df, f"{tmp_path}/out")
    expected_types = [("metadata", "warc.wat.gz"), ("conversion", "warc.wet.gz")] * 2
    assert_rows(index_df.selectExpr("warc_type", "right(file, 11)"), expected_types)


def test_empty_archive_produces_no_derived_records(spark, tmp_path):
    assert write_derived_records(
        create_df(spark, [], RECORDS_SCHEMA), f"{tmp_path}/out"
    ).isEmpty()
