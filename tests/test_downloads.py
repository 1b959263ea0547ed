"""Tests for running jobs directly on raw downloaded files. All files are synthetic."""

import gzip
from pathlib import Path

import pytest

from epimart.cli import main
from epimart.plans import audits, refresh
from epimart.sources.deliveries import DeliveryReader
from tests import samples
from tests.compare import assert_rows
from tests.samples import RUN_DATES, case, dose, write_files

FIRST, TODAY = RUN_DATES[0], RUN_DATES[-1]
URL = samples.make_archive_url(1, TODAY)
SHEET = """"Districts,
by size",,,,,,,,
,,,,,,,,
Id,Type,Name,NUTS3,Area,All,Male,Female,Density
,,,,,,,,
,,,,,,,,
1,2,3,4,5,6,7,8,9
01,Schleswig-Holstein,,,,,,,
01001,Stadt,"Au, Stadt",DEF01,56.73,2000,1000,1000,35.2
"""


@pytest.fixture
def downloads_dir(tmp_path) -> str:
    files = {
        "district_sheet/districts.csv": SHEET,
        "index_pages/index.html": samples.page(1, [URL])["html"],
        URL.replace("https://", "case_archives/"): samples.packed(
            [case(FIRST, "01001", 3)]
        ),
        f"vaccination_lines/{TODAY}_doses.csv": "\n".join(
            samples.to_csv_lines([dose(FIRST, "1001")])
        ),
        f"vaccination_lines/{FIRST}_doses.csv": "header\nError 404\n",
    }
    return write_files(tmp_path / "my downloads", files)


def test_cli_end_to_end_from_downloads_to_sql(
    spark, downloads_dir, warehouse_dir, capsys
):
    command = ["daily_refresh", downloads_dir, "--run-date", str(TODAY)]
    command += ["--warehouse-dir", warehouse_dir]
    assert main(command) == 1
    assert main(["status", warehouse_dir]) == 0
    assert (
        "|daily_refresh|failed|districts: 1 rows; at least 401"
        in capsys.readouterr().out
    )
    thresholds = "districts_rows=1,cases_rows=1,vaccinations_rows=1"
    assert main([*command, "--thresholds", thresholds]) == 0

    query = """
        SELECT concat_ws('/', name, num_cases, complete_vaccination_count)
        FROM districts JOIN cases USING (district_id) JOIN vaccinations USING (district_id)
    """
    assert main(["sql", warehouse_dir, query]) == 0
    assert "Au, Stadt/3/1" in capsys.readouterr().out
    assert (
        main(
            ["district_incidence", warehouse_dir, "--output", f"{warehouse_dir}-report"]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{warehouse_dir}-report"),
        [(FIRST, 1001, 3, 3, 2000, 150.0)],
    )


def test_audits_read_downloaded_files(spark, downloads_dir):
    rejects = audits.vaccination_line_rejects(spark, downloads_dir).drop("file_no")
    assert_rows(rejects, [(FIRST, 2, "field_count", "Error 404")])
    links = audits.archive_link_audit(spark, downloads_dir).drop("stored_bytes")
    assert_rows(links, [(URL, "available", 1)])


def test_lines_are_numbered_across_splits(spark, tmp_path, tiny_splits):
    texts = {
        day: [f"{day} {n}" * (n % 5) for n in range(200)] for day in (FIRST, TODAY)
    }
    files = {
        f"case_lines/{day}.ndjson": "\n".join(lines) for day, lines in texts.items()
    }
    reader = DeliveryReader(
        spark, write_files(tmp_path, files | {"case_lines/notes.txt": "undated"})
    )
    expected = [(day, n, text) for day in texts for n, text in enumerate(texts[day], 1)]
    assert_rows(reader.read("case_lines").drop("file_no"), expected)


def test_mirror_lookup_handles_url_schemes_and_special_characters(spark, tmp_path):
    paths = {
        f"http://a.example/{TODAY}.xz": f"a.example/{TODAY}.xz",
        f"https://b.example/get?file={TODAY}+1.xz": f"b.example/get?file={TODAY}+1.xz",
        f"https://c.example/F%C3%A4lle%20{TODAY}.xz": f"c.example/Fälle {TODAY}.xz",
    }
    files = {
        f"case_archives/{path}": samples.packed([case(FIRST, "1")])
        for path in paths.values()
    }
    for n, url in enumerate(paths):
        files[f"index_pages/{n}.html"] = samples.page(n, [url])["html"]
    data_dir = write_files(tmp_path, files)
    fact = refresh.daily_case_load(spark, data_dir, release_copies=True, strict=True)
    assert_rows(fact, [(FIRST, 1, 3, 3)])
    sizes = {url: len(files[f"case_archives/{path}"]) for url, path in paths.items()}
    links = audits.archive_link_audit(spark, data_dir)
    assert_rows(links, [(url, "available", 1, size) for url, size in sizes.items()])
    assert audits.archive_line_rejects(spark, data_dir).isEmpty()


@pytest.mark.parametrize(
    "suffix, status", [("gz", "damaged_archive"), ("bz2", "error")]
)
def test_backfill_continues_after_unreadable_file(
    spark, downloads_dir, warehouse, warehouse_dir, suffix, status
):
    first, second = RUN_DATES[1:3]
    valid_gzip = gzip.compress(
        "\n".join(samples.to_csv_lines([dose(FIRST, "1", count=4)])).encode()
    )
    files = {
        f"{first}.csv.{suffix}": b"damaged on purpose",
        f"{second}.csv.gz": valid_gzip,
    }
    write_files(Path(downloads_dir, "vaccination_lines"), files)
    options = {"first_date": first, "last_date": second, "warehouse_dir": warehouse_dir}
    report = refresh.snapshot_backfill(spark, downloads_dir, **options)
    assert_rows(
        report.filter("lane = 'vaccinations'").drop("lane"),
        [(first, status, None, None, None), (second, "ok", 1, 4, second)],
    )
    assert warehouse.note("vaccinations.backfill")[str(first)]["status"] == status
    assert_rows(warehouse.read("vaccinations"), [(FIRST, 1, None, 4, None)])
