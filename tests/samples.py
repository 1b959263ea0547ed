"""Builders for small source datasets.

All districts, records, pages and archives are synthetic test data, including the malformed ones.
"""

import datetime as dt
import json
import lzma
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from epimart.schemas import STAGING_CASES
from epimart.sources.deliveries import TABLES

RUN_DATES = [dt.date(2023, 3, day) for day in range(1, 8)]


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def jan_date(day: int) -> dt.date:
    """Return a date in January 2021. January 4 is a Monday."""
    return dt.date(2021, 1, day)


def case(date, district_id, count=1, **overrides) -> dict:
    fields = {
        "meldedatumiso": date and str(date),
        "idlandkreis": district_id,
        "anzahlfall": count,
    }
    return dict.fromkeys(STAGING_CASES.names) | fields | overrides


def dose(date, site, kind=2, count=1, age_group="18-59") -> dict:
    return {
        "impfdatum": date and str(date),
        "landkreisid_impfort": site,
        "altergruppe": age_group,
        "impfschutz": kind,
        "anzahl": count,
    }


def district(district_id, population="1000", **cells) -> dict:
    return {
        "district_id": district_id,
        "district_type": "Landkreis",
        "district_name": f"Ort {district_id}",
        "nuts3": "DE000",
        "area_square_km": "10.5",
        "population": population,
        "pop_male": "1",
        "pop_female": "1",
        "population_per_square_km": "95",
    } | cells


def make_sheet_rows(*districts: dict) -> list[dict]:
    return [
        {"sheet_no": 2, "row_no": row_no} | row
        for row_no, row in enumerate(districts, 7)
    ]


def make_snapshot_rows(date: dt.date, records: Iterable[dict]) -> list[dict]:
    return [{"snapshot_date": date} | record for record in records]


def make_text_file_rows(
    date: dt.date, lines: Iterable[str], file_no: int = 1
) -> list[dict]:
    return [
        {
            "snapshot_date": date,
            "file_no": file_no,
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]


def to_csv_lines(records: Iterable[dict]) -> list[str]:
    """Return a CSV header followed by one line per vaccination record."""
    fields = (
        [r"\N" if value is None else str(value) for value in row.values()]
        for row in records
    )
    return ["Impfdatum,Impfort,Alter,Impfschutz,Anzahl", *map(",".join, fields)]


def packed(records: Iterable[dict]) -> bytes:
    return lzma.compress(
        "".join(json.dumps(record) + "\n" for record in records).encode()
    )


def make_archive_url(publisher: int, date: dt.date, time: str = "04-00") -> str:
    return f"https://publisher-{publisher}.example/cases/{date}-{time}.ndjson.xz"


def page(page_id: int, urls: Iterable[str]) -> dict:
    anchors = "".join(f'<li><a href="{url}">file</a>' for url in urls)
    return {
        "page_id": page_id,
        "url": f"https://publisher-{page_id}.example/",
        "html": anchors,
    }


def make_publisher_tables(
    payloads: Mapping[dt.date, bytes], publisher: int = 1
) -> dict[str, list[dict]]:
    """Build the index page and archive rows for a publisher with one upload per date."""
    archives = [
        {"url": make_archive_url(publisher, d), "payload": p}
        for d, p in payloads.items()
    ]
    urls = [archive["url"] for archive in archives]
    return {"index_pages": [page(publisher, urls)], "case_archives": archives}


_DISTRICT_IDS = [
    "01001",
    "01002",
    "02000",
    "05111",
    "05112",
    "08111",
    "09162",
    "16051",
    "17001",
]
_CASE_AGE_GROUPS = ["A00-A04", "A05-A14", "A15-A34", "A35-A59", "A60-A79", "A80+"]
_VACCINATION_AGE_GROUPS = ["00-04", "05-11", "12-17", "18-59", "60+"]
_BAD_DATES = [
    "2023-02-30",
    "2023-1-05",
    "",
    " 2023-01-05",
    "2023-01-05 00:00",
    "2023-01-05\n",
]


class _DirtyDataGenerator(random.Random):
    """Generate random records with occasional edge-case values."""

    def mostly(
        self, normal_values: Sequence, edge_values: Sequence, edge_rate: float = 0.08
    ):
        return self.choice(
            edge_values if edge_values and self.random() < edge_rate else normal_values
        )

    def day(self, days_back: int) -> dt.date:
        return dt.date(2023, 3, 6) - dt.timedelta(self.randrange(days_back))

    def case(self, days_back: int = 200, spoiled: bool = True) -> dict:
        report_date = self.day(days_back)
        onset_date = report_date - dt.timedelta(self.mostly(range(9), [-3, 40]))
        edge_case_ids = ["1001", " 01002 ", "+1002", "-1", "11001", None]
        invalid_ids = [
            "",
            "12a",
            "1001.0",
            "\t1001",
            "99999999999",
            "１００１",
        ] * spoiled
        district_id = self.mostly(
            _DISTRICT_IDS[:1] * 3 + _DISTRICT_IDS[1:], edge_case_ids + invalid_ids, 0.2
        )
        return case(
            self.mostly([report_date], [None] + _BAD_DATES * spoiled, 0.04),
            district_id,
            self.mostly(range(1, 6), [None, 0, -2, 90]),
            idbundesland=self.mostly([1], [None, 5, 9], 0.5),
            landkreis=self.mostly(
                ["LK Müh", "SK Au"], [None, "", "lk müh", "LK Müh", "ä" * 200]
            ),
            altersgruppe=self.mostly(
                _CASE_AGE_GROUPS, [None, "unbekannt", "a80+", "A80+ "]
            ),
            geschlecht=self.mostly("MW", [None, "unbekannt"]),
            anzahltodesfall=self.mostly([0], [None, 1, 1, 1, -1], 0.15),
            objectid=self.mostly([self.randrange(2**40)], [None, 7]),
            neuerfall=self.mostly([0], [None, 1, -1, -9], 0.3),
            neuertodesfall=self.choice([None, 0, 1, -1, -9]),
            neugenesen=self.choice([None, 0, 1, -1, -9]),
            anzahlgenesen=self.mostly([0, 1], [None, -1]),
            isterkrankungsbeginn=self.mostly([0, 1, 1], [None]),
            datenstandiso=self.mostly(["2023-03-07"], [None, "07.03.2023"]),
            refdatumiso=self.mostly([str(onset_date)], [None, *_BAD_DATES]),
        )

    def dose(self, days_back: int = 150, spoiled: bool = True) -> dict:
        edge_case_sites = [
            None,
            "u",
            "u",
            "U",
            " u",
            "",
            "12a",
            "-5",
            " 1001 ",
            "\t1001",
            "17000",
        ]
        return dose(
            self.mostly([self.day(days_back)], [None] + _BAD_DATES[:5] * spoiled, 0.04),
            self.mostly(
                _DISTRICT_IDS[:-2] + _DISTRICT_IDS[-1:],
                edge_case_sites + ["99999999999"] * spoiled,
                0.2,
            ),
            self.mostly([1, 2, 2, 3], [None, 0, 4]),
            self.mostly(range(1, 40), [None, 0, -25]),
            self.mostly(_VACCINATION_AGE_GROUPS, [None, "u", "", '"60+"', "x" * 300]),
        )

    def with_repeats(self, records: list[dict]) -> list[dict]:
        return records + self.choices(records[:40], k=len(records) // 20)

    def history(self, make_record, cut_short: dt.date, spoiled: dt.date) -> list[dict]:
        """Generate daily snapshots with inserts and deletes; one is missing and one is truncated."""
        rows = []
        records = [make_record(20, spoiled=False) for _ in range(300)]
        for date in (
            dt.date(2023, 2, 26) + dt.timedelta(n) for n in range(10) if n != 3
        ):
            records = self.sample(records, len(records) - 12)
            records += [make_record(20, spoiled=False) for _ in range(30)]
            dirty_records = (
                [make_record(20) for _ in range(150)] if date == spoiled else []
            )
            rows += make_snapshot_rows(
                date, records[:60] if date == cut_short else records + dirty_records
            )
        return rows


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all tables for a few districts, with nulls, duplicates, key skew and invalid snapshots."""
    generator = _DirtyDataGenerator(7)
    return {
        "district_sheet": _make_dirty_sheet(),
        "staging_cases": generator.with_repeats(
            [generator.case() for _ in range(3000)]
        ),
        "staging_vaccinations": generator.with_repeats(
            [generator.dose() for _ in range(2500)]
        ),
        "case_history": generator.history(
            generator.case, cut_short=RUN_DATES[1], spoiled=RUN_DATES[3]
        ),
        "vaccination_history": generator.history(
            generator.dose, RUN_DATES[4], spoiled=RUN_DATES[3]
        ),
        "case_lines": _make_dirty_case_lines(generator),
        "vaccination_lines": _make_dirty_vaccination_lines(generator),
        **_make_dirty_publisher_tables(generator),
    }


def _make_dirty_sheet() -> list[dict]:
    valid_rows = [
        district(
            district_id,
            f"{3000 * (n % 7 + 1)}.0",
            district_type="Stadt" if n % 2 else "Landkreis",
            population_per_square_km=["149.9", "150", "999.9", "1000"][n % 4],
        )
        for n, district_id in enumerate(_DISTRICT_IDS)
    ]
    edge_case_rows = [
        district("03101", " 700 ", district_name=' Süd; "Alt", Neu '),
        district("03", nuts3=None),
        district("Fußnote", nuts3=""),
        district("04011", "0"),
        district("04012", pop_male=None),
        district("1001", "5"),
    ]
    header_positions = [{"sheet_no": 1, "row_no": 9}, {"sheet_no": 2, "row_no": 6}]
    return make_sheet_rows(*valid_rows, *edge_case_rows) + [
        pos | district("07111") for pos in header_positions
    ]


def _make_dirty_case_lines(generator: _DirtyDataGenerator) -> list[dict]:
    key_formatters = [str.lower, str.title, str.upper]
    bad_lines = [
        '{"anzahlfall": 1',
        "[1]",
        '{"AnzahlFall":1,"anzahlfall":2}',
        '{"NeuerFall":1.5}',
    ]
    rows = []
    for date in RUN_DATES:
        for file_no, format_key in zip((1, 4), generator.sample(key_formatters, 2)):
            records = [generator.case(30, spoiled=date.day == 4) for _ in range(40)]
            lines = [
                json.dumps({format_key(key): row[key] for key in row})
                for row in records
            ]
            lines += [
                "",
                " \t",
                '{"Notiz": {"AnzahlFall": "x"}, "IdLandkreis": 1001}',
                lines[0],
            ]
            rows += make_text_file_rows(
                date, lines + bad_lines * (date.day in (2, 7)), file_no
            )
    return rows


def _make_dirty_vaccination_lines(generator: _DirtyDataGenerator) -> list[dict]:
    bad_lines = [
        "",
        "2023-01-05,1001,60+,2",
        "2023-01-05,u,60+,2,x",
        '2023-01-05,1001,"a,b",2,1',
    ]
    rows = []
    for date in RUN_DATES[:4] + RUN_DATES[5:]:
        for file_no in (2, 3):
            lines = to_csv_lines(
                generator.dose(30, spoiled=date.day == 4) for _ in range(90)
            )
            rows += make_text_file_rows(
                date, lines + lines[1:3] + bad_lines * (date.day == 2), file_no
            )
    return generator.sample(rows, len(rows))


def _make_dirty_publisher_tables(
    generator: _DirtyDataGenerator,
) -> dict[str, list[dict]]:
    """Build tables for two publishers; the second has a different failure on each of five days."""

    def make_valid_archive() -> bytes:
        return packed(generator.case(30, spoiled=False) for _ in range(50))

    first = make_publisher_tables(
        {date: make_valid_archive() for date in RUN_DATES}, publisher=1
    )
    bad_archives = [
        make_valid_archive()[:-9],
        lzma.compress(b"<html>\n"),
        packed([case("2023-02-30", "1001")]),
    ]
    uploads = [
        make_valid_archive(),
        *bad_archives,
        make_valid_archive(),
        None,
        make_valid_archive() + make_valid_archive(),
    ]
    second = make_publisher_tables(
        {d: p for d, p in zip(RUN_DATES, uploads) if p}, publisher=2
    )
    available_archives = [
        row for row in second["case_archives"] if str(RUN_DATES[4]) not in row["url"]
    ]
    unlinked_archive = {
        "url": make_archive_url(2, RUN_DATES[6], "23-59"),
        "payload": b"Not found",
    }
    return {
        "index_pages": first["index_pages"] + second["index_pages"],
        "case_archives": [
            *first["case_archives"],
            *available_archives,
            unlinked_archive,
        ],
    }
