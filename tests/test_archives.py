"""Tests for unpacking xz archives, using synthetic valid and deliberately corrupted payloads."""

import hashlib
import lzma
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from epimart.plans import audits, ingest
from epimart.sources.archives import repartition_by_size, unpack_archives
from epimart.sources.deliveries import DeliveryReader
from epimart.storage.files import Folder
from epimart.storage.warehouse import Warehouse
from tests import plain
from tests.compare import assert_rows
from tests.faults import fail_first_attempt

_VALID_ARCHIVE = lzma.compress(b"{}\n\n{}\n")
_LARGE_ARCHIVE = lzma.compress(
    b"x" * 200_000 + random.Random(1).randbytes(300_000), preset=0
)

PAYLOADS = {
    "sound": _VALID_ARCHIVE,
    "open last line": lzma.compress(b'{}\n{"anzahlfall": "x"}'),
    "not text": lzma.compress(b'{"landkreis": "\xff"}\n'),
    "no content": lzma.compress(b""),
    "line across two streams": lzma.compress(b"{") + lzma.compress(b"}\n"),
    "long": _LARGE_ARCHIVE,
    "long and cut": _LARGE_ARCHIVE[:-40],
    "no bytes": b"",
    "error page": b"<html>Not found</html>",
    "second stream cut": _VALID_ARCHIVE + _VALID_ARCHIVE[:20],
    "text behind the stream": _VALID_ARCHIVE + b"x",
    "flipped bit": _VALID_ARCHIVE[:28]
    + bytes([_VALID_ARCHIVE[28] ^ 1])
    + _VALID_ARCHIVE[29:],
    "older format": lzma.compress(b"{}\n", lzma.FORMAT_ALONE),
}


@pytest.fixture
def archives_dir(deliver):
    return deliver(
        case_archives=[{"url": url, "payload": data} for url, data in PAYLOADS.items()]
    )


def contents(data_dir):
    archives = plain.table(data_dir, "case_archives")
    return {archive["url"]: plain.unpack(archive["payload"]) for archive in archives}


def expected_manifest_row(url, content):
    if content is None:
        return url, "damaged", None, None, None
    n_lines = len(plain.lines_of(content))
    return url, "ok", len(content), n_lines, hashlib.sha256(content).hexdigest()


def assert_manifest_matches_files(manifest, folder: Path, data_dir):
    """Assert that the folder holds exactly the valid archives' lines, at their manifest offsets."""
    files = {path.name: plain.lines_of(path.read_bytes()) for path in folder.iterdir()}
    actual = {
        row.url: files[row.lines_file][row.first_line - 1 :][: row.n_lines]
        for row in manifest.collect()
        if row.status == "ok"
    }
    valid_contents = {
        url: data for url, data in contents(data_dir).items() if data is not None
    }
    assert actual == {url: plain.lines_of(data) for url, data in valid_contents.items()}
    assert sum(map(len, files.values())) == sum(map(len, actual.values()))


@pytest.mark.parametrize("tables", ["archives_dir", "small_dir", "empty_dir"])
def test_unpack_writes_manifest_and_lines(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    warehouse_dir = tmp_path / "with space ä%20"
    manifest = ingest.unpack_case_archives(
        spark, data_dir, warehouse_dir=str(warehouse_dir)
    )
    assert_rows(
        manifest, [expected_manifest_row(*item) for item in contents(data_dir).items()]
    )
    stored_df = Warehouse(spark, str(warehouse_dir)).read("archive_manifest")
    assert_manifest_matches_files(
        stored_df, warehouse_dir / "landing/unpacked_archives", data_dir
    )


def test_large_archives_are_streamed_and_retries_are_idempotent(
    spark, archives_dir, tmp_path
):
    store = Folder(spark, str(tmp_path))
    target = lit(store.uri(store.create("lines")))
    with DeliveryReader(spark, archives_dir).archive_files(store) as files:
        manifest = fail_first_attempt(
            unpack_archives(files, target, bundle_below_bytes=200_000)
        )
        manifest = Warehouse(spark).replace("manifest", manifest)
    assert_manifest_matches_files(manifest, tmp_path / "lines", archives_dir)
    assert_rows(
        manifest.filter("lines_file NOT LIKE 'part-%'").select("url"), [("long",)]
    )


@pytest.mark.parametrize("tables", ["archives_dir", "small_dir", "empty_dir"])
def test_rejected_lines_include_source_url(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rejects = audits.archive_line_rejects(spark, data_dir).collect()
    unpacked = contents(data_dir)
    corrupt = [row.url for row in rejects if row.reason == "damaged_archive"]
    assert sorted(corrupt) == sorted(
        url for url, content in unpacked.items() if content is None
    )
    expected = [
        (url, line_no, reason)
        for url, content in unpacked.items()
        for line_no, line in enumerate(plain.lines_of(content or b""), 1)
        if (reason := plain.get_case_reject_reason(line))
    ]
    assert_rows([row[:3] for row in rejects if row.url not in corrupt], expected)


def test_large_archives_are_assigned_to_separate_partitions(spark):
    files = spark.range(200).selectExpr(
        "string(id) AS url", "if(id < 8, 1000, 1) AS stored_bytes"
    )
    rows = (
        repartition_by_size(files, n_lanes=1)
        .select("url", spark_partition_id())
        .collect()
    )
    assert (
        len(rows) == 200
        and len({partition for url, partition in rows if int(url) < 8}) == 8
    )


def test_copy_cleanup_is_opt_in_and_limited_to_current_run(
    spark, archives_dir, tmp_path
):
    def unpack_and_list_copies(release_copies: bool) -> set[Path]:
        options = {"landing_dir": str(tmp_path), "release_copies": release_copies}
        assert ingest.unpack_case_archives(
            spark, archives_dir, **options
        ).count() == len(PAYLOADS)
        return set(tmp_path.glob("case_archives/**/*.xz"))

    copies = unpack_and_list_copies(release_copies=False)
    assert (
        len(copies) == len(PAYLOADS)
        and unpack_and_list_copies(release_copies=True) == copies
    )
