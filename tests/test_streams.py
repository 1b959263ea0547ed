"""Test that streaming output is independent of arrival order, batch size and restarts."""

import os
import random
from collections import defaultdict
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from epimart.plans import streams
from epimart.schemas import STAGING_CASES
from epimart.streaming.intake import read_quarantined_lines, read_staged_records
from epimart.streaming.live_facts import CASE_QUARANTINE_TABLE
from tests import plain, samples
from tests.compare import assert_rows, day
from tests.samples import RUN_DATES, case, dose, make_snapshot_rows

INPUTS = {
    streams.stream_cases_upsert: ["staging_cases"],
    streams.stream_snapshot_refresh: ["vaccination_history"],
    streams.stream_incidence_alerts: ["staging_cases", "district_sheet"],
    streams.stream_weekly_cases_and_doses: ["staging_cases", "staging_vaccinations"],
}


class StreamInputFolder:
    """A streaming source directory that tests add files to one at a time."""

    def __init__(self, folder: Path) -> None:
        self.path = str(folder)

    def add(self, table: str, rows: list[dict]) -> None:
        folder = Path(self.path, f"{table}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        file_name = f"{len(list(folder.iterdir()))}.parquet"
        pq.write_table(samples.make_arrow_table(table, rows), folder / file_name)

    def add_shuffled(self, data_dir: str, table: str, n_files: int = 3) -> None:
        rows = plain.table(data_dir, table)
        random.Random(3).shuffle(rows)
        for file_index in range(n_files):
            self.add(table, rows[file_index::n_files])


@pytest.fixture
def inbox(tmp_path) -> StreamInputFolder:
    return StreamInputFolder(tmp_path / "inbox")


@pytest.fixture
def catch_up(spark, inbox, warehouse_dir):
    """Return a function that runs a streaming job on the available files, one per micro-batch."""
    return lambda job: job(
        spark, inbox.path, files_per_batch=1, warehouse_dir=warehouse_dir
    )


def test_late_record_updates_sums_and_invalid_records_are_quarantined(
    inbox, catch_up, warehouse
):
    invalid = [
        case("2021-02-30", "1001", objectid=1),
        case("2021-01-01", "x", objectid=2),
    ]
    inbox.add("staging_cases", [case("2021-06-01", "1001", 1), invalid[0]])
    catch_up(streams.stream_cases_upsert)
    inbox.add("staging_cases", [case("2020-03-01", "01001", 10), invalid[1]])
    assert_rows(
        catch_up(streams.stream_cases_upsert),
        [(day("2020-03-01"), 1001, 10, 10), (day("2021-06-01"), 1001, 1, 11)],
    )
    assert_rows(
        warehouse.read(CASE_QUARANTINE_TABLE),
        [(*invalid[0].values(), "bad_date"), (*invalid[1].values(), "bad_district")],
    )


def test_quarantine_compaction_preserves_all_rows(inbox, catch_up, warehouse):
    for n in range(4):
        inbox.add("staging_cases", [case("bad", "1", objectid=n)])
    with mock.patch("epimart.streaming.live_facts.MAX_QUARANTINE_FOLDERS", 2):
        catch_up(streams.stream_cases_upsert)
    assert len(warehouse.version(CASE_QUARANTINE_TABLE).folders) == 2
    assert_rows(warehouse.read(CASE_QUARANTINE_TABLE).select("objectid"), zip(range(4)))


def test_streamed_staging_and_quarantine_are_queryable_as_views(
    spark, inbox, catch_up, warehouse
):
    inbox.add(
        "case_lines",
        samples.make_text_file_rows(RUN_DATES[0], ['{"anzahlfall": 3}', "cut off"]),
    )
    catch_up(streams.stream_case_ingest)
    assert warehouse.register_views() == [
        "case_intake_quarantine",
        "case_intake_staging",
    ]
    assert_rows(
        spark.sql("SELECT line_no, anzahlfall FROM case_intake_staging"), [(1, 3)]
    )
    assert_rows(
        spark.sql("SELECT line_text FROM case_intake_quarantine"), [("cut off",)]
    )


def test_late_file_is_processed_regardless_of_modification_time(inbox, catch_up):
    inbox.add("staging_cases", [case(None, "1001")])
    catch_up(streams.stream_cases_upsert)
    inbox.add("staging_cases", [case(None, "1001")])
    os.utime(f"{inbox.path}/staging_cases.parquet/1.parquet", (0, 0))
    assert_rows(catch_up(streams.stream_cases_upsert), [(None, 1001, 2, 2)])


def test_older_snapshot_does_not_overwrite_newer_snapshot(inbox, catch_up):
    oldest, old, new, newest = RUN_DATES[:4]
    for date, site in ((old, "1"), (new, "2"), (oldest, "3"), (new, "2")):
        inbox.add("vaccination_history", make_snapshot_rows(date, [dose(None, site)]))
        fact = catch_up(streams.stream_snapshot_refresh)
    assert_rows(fact, [(None, 2, None, 2, None, new)])
    inbox.add("vaccination_history", make_snapshot_rows(newest, [dose(None, "u")]))
    assert catch_up(streams.stream_snapshot_refresh).isEmpty()


def test_alerts_are_inserted_updated_and_deleted(inbox, catch_up):
    def ingest_and_get_alerts(*records) -> dict[int, int]:
        inbox.add("staging_cases", list(records))
        alerts = catch_up(streams.stream_incidence_alerts).collect()
        return {alert.date.day: alert.cases_7_days for alert in alerts}

    inbox.add(
        "district_sheet",
        samples.make_sheet_rows(samples.district("01001", population="2000")),
    )
    assert ingest_and_get_alerts(case("2021-01-10", "1001", 2)) == dict.fromkeys(
        range(10, 17), 2
    )
    corrections = case("2021-01-04", "1001", 1), case("2021-01-12", "1001", -1)
    assert ingest_and_get_alerts(*corrections) == {10: 3, 11: 2}


def test_weekly_totals_include_records_from_lagging_stream(inbox, catch_up):
    inbox.add(
        "staging_cases", [case("2021-01-03", "1001", 4), case("2023-01-02", "1001")]
    )
    inbox.add("staging_vaccinations", [])
    catch_up(streams.stream_weekly_cases_and_doses)
    inbox.add("staging_vaccinations", [dose("2020-12-28", "1001", 2, 5)])
    assert_rows(
        catch_up(streams.stream_weekly_cases_and_doses),
        [
            (day("2020-12-28"), 1001, 4, 5, None),
            (day("2023-01-02"), 1001, 1, None, None),
        ],
    )


def test_every_line_is_staged_or_quarantined_exactly_once(
    any_dir, inbox, catch_up, warehouse
):
    lines = plain.table(any_dir, "case_lines")
    for batch in (lines[::2], lines[1::2]):
        inbox.add("case_lines", batch)
        summary = catch_up(streams.stream_case_ingest)

    staged = []
    quarantined = []
    file_counts = defaultdict(list)
    for *line_key, text in map(dict.values, lines):
        record, reason = plain.parse_case(text)
        if record:
            staged.append((*line_key, *record.values()))
            file_counts[tuple(line_key[:2])].append((1, 0, record["anzahlfall"] or 0))
        elif reason:
            quarantined.append((*line_key, reason, text))
            file_counts[tuple(line_key[:2])].append((0, 1, 0))
    assert_rows(
        summary,
        [(*key, *map(sum, zip(*counts))) for key, counts in file_counts.items()],
    )
    assert read_staged_records(warehouse).columns[3:] == STAGING_CASES.names
    assert_rows(read_staged_records(warehouse), staged)
    assert_rows(read_quarantined_lines(warehouse), quarantined)
