"""Tests that BOM-prefixed JSON lines are rejected at any position. All lines are synthetic."""

import gzip
import lzma
from dataclasses import replace
from functools import partial
from unittest import mock

import pytest

from epimart.jobs.lanes import CasePipeline
from epimart.jobs.outcome import get_last_run
from epimart.plans import audits, ingest, refresh
from epimart.sources.archives import unpack_archives
from epimart.storage.landing import CASE_FEED
from tests import samples
from tests.compare import assert_rows

TODAY = samples.RUN_DATES[-1]
BOM = "\N{BYTE ORDER MARK}"
# With two lines per part file, this covers a BOM at file start, at part start and mid-part.
LINES = [
    f'{BOM * (n in (1, 3, 6))}{{"anzahlfall": {n}}}{" " * 400}' for n in range(1, 7)
]


@pytest.mark.parametrize("form", ["table", "file", "gzip"])
def test_load_and_audit_reject_same_bom_lines(
    spark, deliver, tmp_path, warehouse, warehouse_dir, tiny_splits, form
):
    content = "\n".join(LINES).encode()
    payloads = {
        "file": {"ndjson": content},
        "gzip": {"ndjson.gz": gzip.compress(content)},
    }
    if form in payloads:
        files = {
            f"case_lines/{TODAY}.{suffix}": data
            for suffix, data in payloads[form].items()
        }
        data_dir = samples.write_files(tmp_path / "downloads", files)
    else:
        data_dir = deliver(case_lines=samples.make_text_file_rows(TODAY, LINES))
    with mock.patch.object(CasePipeline, "feed", replace(CASE_FEED, lines_per_part=2)):
        staged = ingest.load_staging_cases(spark, data_dir, warehouse_dir=warehouse_dir)

    assert_rows(staged.select("anzahlfall"), [(2,), (4,), (5,)])
    failures = get_last_run(warehouse, "load_staging_cases")["failures"]
    assert failures == ["staging_cases: 3 x not_object"]
    rejects = audits.case_line_rejects(spark, data_dir).select("line_no", "line_text")
    assert_rows(rejects, [(n, LINES[n - 1]) for n in (1, 3, 6)])


@pytest.mark.parametrize(
    "cores, bundle_below_bytes", [(1, 1 << 20), (7, 1 << 20), (1, 1 << 16)]
)
def test_load_and_audit_reject_same_bom_lines_in_archives(
    spark, deliver, warehouse, warehouse_dir, cores, bundle_below_bytes
):
    contents = ["\n".join(LINES), "\n".join(LINES[1:]), BOM, LINES[1]] * 2
    sources = [
        samples.make_publisher_tables(
            {TODAY: lzma.compress(content.encode())}, publisher
        )
        for publisher, content in enumerate(contents)
    ]
    data_dir = deliver(
        **{name: [source[name][0] for source in sources] for name in sources[0]}
    )
    unpack = partial(unpack_archives, bundle_below_bytes=bundle_below_bytes)
    with (
        mock.patch("epimart.sources.archives.cores", return_value=cores),
        mock.patch("epimart.jobs.lanes.unpack_archives", unpack),
    ):
        fact = refresh.daily_case_load(spark, data_dir, warehouse_dir=warehouse_dir)

    assert_rows(fact, [(None, None, 48, 48)])
    assert get_last_run(warehouse, "daily_case_load")["failures"] == [
        "staging_cases: 12 x not_object"
    ]
    rejects = audits.archive_line_rejects(spark, data_dir)
    assert_rows(rejects.select("reason"), [("not_object",)] * 12)


def test_bom_after_csv_header_is_preserved_in_field(spark, deliver):
    lines = samples.make_text_file_rows(
        TODAY, [f"{BOM}header", f"{BOM}{BOM}a,,,,", f"{BOM}b,,,,"]
    )
    staged = ingest.load_staging_vaccinations(spark, deliver(vaccination_lines=lines))
    assert_rows(staged.select("impfdatum"), [(f"{BOM}{BOM}a",), (f"{BOM}b",)])
