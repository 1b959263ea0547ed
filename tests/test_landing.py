"""Tests that the landing zone stores raw files unchanged under date-based keys."""

import logging
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pytest

from epimart.plans import ingest
from epimart.sources.deliveries import DeliveryReader
from epimart.sources.text_files import read_lines
from epimart.storage.files import Folder
from epimart.storage.landing import VACCINATION_FEED, land_files, land_lines
from tests import plain, samples
from tests.compare import assert_rows

KEY_TEMPLATES = {
    "case_lines": "case_data/{}.ndjson",
    "vaccination_lines": "vaccination_data/{}.csv",
}
FIRST, SECOND = samples.RUN_DATES[:2]


def read_source_files(data_dir) -> dict[tuple, dict[int, bytes]]:
    """Return each source file's bytes, keyed by (landing key, snapshot date), then file number."""
    files = defaultdict(lambda: defaultdict(bytes))
    for table, template in KEY_TEMPLATES.items():
        for line in sorted(
            plain.table(data_dir, table), key=lambda line: line["line_no"]
        ):
            day = line["snapshot_date"]
            files[template.format(day), day][line["file_no"]] += (
                line["line_text"].encode() + b"\n"
            )
    return files


def build_expected_manifest(data_dir) -> list[tuple]:
    joined = {
        key: (len(fs), b"".join(fs.values()))
        for key, fs in read_source_files(data_dir).items()
    }
    return [
        (*key, n, data.count(b"\n"), len(data)) for key, (n, data) in joined.items()
    ]


def read_stored_file(folder: Path, key: str, file_no: int = 1) -> bytes:
    parts = (folder / key / f"file_no={file_no}").glob("first_line=*/part-*")
    sorted_parts = sorted(
        parts, key=lambda part: int(part.parent.stem.partition("=")[2])
    )
    return b"".join(part.read_bytes() for part in sorted_parts)


def test_files_are_stored_byte_for_byte(spark, any_dir, tmp_path):
    manifest = ingest.land_snapshot_files(spark, any_dir, landing_dir=str(tmp_path))
    assert_rows(manifest, build_expected_manifest(any_dir))
    for (key, _), files in read_source_files(any_dir).items():
        assert {
            file_no: read_stored_file(tmp_path, key, file_no) for file_no in files
        } == files


def test_dry_run_logs_target_paths_without_writing(
    spark, awkward_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "epimart")
    plan = ingest.land_snapshot_files(
        spark, awkward_dir, landing_dir=str(tmp_path), dry_run=True
    )
    assert_rows(plan, build_expected_manifest(awkward_dir))
    assert f"{tmp_path}/case_data/{FIRST}.ndjson" in caplog.text
    assert not list(tmp_path.iterdir())


def test_overwrites_only_keys_present_in_input(spark, deliver, tmp_path):
    old_files = [
        samples.make_text_file_rows(day, ["old"], n)
        for day in (FIRST, SECOND)
        for n in (1, 2)
    ]
    for lines in (sum(old_files, []), samples.make_text_file_rows(SECOND, ["new"])):
        data_dir = deliver(vaccination_lines=lines)
        ingest.land_snapshot_files(spark, data_dir, landing_dir=str(tmp_path), runs=1)
    keys = map(VACCINATION_FEED.key, (FIRST, SECOND))
    stored = [
        read_stored_file(tmp_path, key, file_no) for key in keys for file_no in (1, 2)
    ]
    assert stored == [b"old\n", b"old\n", b"new\n", b""]


def test_large_file_is_split_into_parts_with_single_header(
    spark, deliver, tmp_path, tiny_splits
):
    lines = ["", *(f"line {n}" * (n % 7) for n in range(250))]
    data_dir = deliver(
        vaccination_lines=samples.make_text_file_rows(FIRST, lines)[::-1]
    )
    source = DeliveryReader(spark, data_dir).read("vaccination_lines")
    feed = replace(VACCINATION_FEED, lines_per_part=100)
    (key,) = land_lines(Folder(spark, str(tmp_path)), {feed: source})
    assert len(list(tmp_path.glob(f"{key}/*/first_line=*"))) == 4
    assert read_stored_file(tmp_path, key).decode().splitlines() == lines
    assert_rows(
        read_lines(spark, str(tmp_path / key), skip_headers=True), zip(lines[1:])
    )


def test_downloaded_file_is_copied_in_parts(spark, tmp_path):
    lines = ["", *(f"line {n}\r" * (n % 7) for n in range(250))]
    name = f"vaccination_lines/{FIRST}.csv"
    store = tmp_path / "landing"
    reader = DeliveryReader(
        spark, samples.write_files(tmp_path, {name: "\n".join(lines)})
    )
    files = reader.files_of("vaccination_lines", [FIRST, SECOND])
    (key,), corrupt = land_files(
        Folder(spark, str(store)), VACCINATION_FEED, files, 3000
    )
    assert not corrupt and len(list(store.glob(f"{key}/*/first_line=*"))) == 4
    assert read_stored_file(store, key, files.first().file_no).decode() == "\n".join(
        [*lines, ""]
    )
    assert_rows(read_lines(spark, str(store / key), skip_headers=True), zip(lines[1:]))


def test_write_parallelism_scales_with_line_count(spark, deliver, tmp_path):
    def count_tasks(n_lines: int) -> int:
        data_dir = deliver(
            vaccination_lines=samples.make_text_file_rows(FIRST, ["line"] * n_lines)
        )
        source = DeliveryReader(spark, data_dir).read("vaccination_lines")
        feed = replace(VACCINATION_FEED, lines_per_part=2)
        (key,) = land_lines(Folder(spark, str(tmp_path)), {feed: source})
        return len({part.name[:10] for part in tmp_path.glob(f"{key}/*/*/part-*")})

    assert (
        count_tasks(8) <= 5
        and count_tasks(60) > 4 * spark.sparkContext.defaultParallelism
    )


def test_only_line_one_is_treated_as_header(spark, deliver):
    lines = [
        {
            "snapshot_date": FIRST,
            "file_no": file_no,
            "line_no": n,
            "line_text": f",,,{file_no},{n}",
        }
        for file_no, n in [(-1, 0), (-1, 1), (-1, 2), (8, 2), (8, 5)]
    ]
    data_dir = deliver(vaccination_lines=lines)
    staged = ingest.load_staging_vaccinations(spark, data_dir, run_date=FIRST)
    assert_rows(
        staged.select("impfschutz", "anzahl"), [(-1, 0), (-1, 2), (8, 2), (8, 5)]
    )


def test_land_lines_requires_at_least_one_source(spark, tmp_path):
    with pytest.raises(ValueError, match="at least one source"):
        land_lines(Folder(spark, str(tmp_path)), {})
