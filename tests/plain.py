"""Pure-Python reference implementation of the ingestion rules, used to verify Spark results."""

import datetime as dt
import json
import lzma
import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser

import pyarrow.parquet as pq

from epimart.schemas import STAGING_CASES

_BITS = {"int": 32, "bigint": 64}


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_date(text: str | None) -> dt.date | None:
    try:
        if text and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return dt.date.fromisoformat(text)
    except ValueError:
        pass
    return None


def to_int(
    text: str | None, pattern: str = " *[+-]?[0-9]+ *", bits: int = 32
) -> int | None:
    if text is None or not re.fullmatch(pattern, text):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def sum_or_none(values: Iterable[int | None]) -> int | None:
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


class _AnchorParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a" and "href" in dict(attrs):
            self.hrefs.append(dict(attrs)["href"] or "")


def extract_links(html: str) -> list[str]:
    parser = _AnchorParser()
    parser.feed(html)
    return parser.hrefs


def unpack(payload: bytes) -> bytes | None:
    """Decompress an XZ archive, returning None if it is corrupt."""
    content = b""
    while True:
        decompressor = lzma.LZMADecompressor(lzma.FORMAT_XZ)
        try:
            content += decompressor.decompress(payload)
        except lzma.LZMAError:
            return None
        if not decompressor.eof:
            return None
        if not (payload := decompressor.unused_data):
            return content


def lines_of(content: bytes) -> list[bytes]:
    return content.removesuffix(b"\n").split(b"\n") if content else []


class _JsonObjectPairs(list):
    """Marker type that distinguishes a JSON object's key-value pairs from a JSON array."""


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def members(line: str | bytes) -> list[tuple] | None:
    try:
        text = line.decode() if isinstance(line, bytes) else line
        value = json.loads(
            text,
            object_pairs_hook=_JsonObjectPairs,
            parse_constant=_reject_json_constant,
            parse_float=str,
            parse_int=str,
        )
    except ValueError:
        return None
    return value if isinstance(value, _JsonObjectPairs) else None


def parse_case(line: str | bytes) -> tuple[dict | None, str | None]:
    """Parse a line into (record, None) or (None, reject reason); return (None, None) if blank."""
    if not line.strip(b" \t" if isinstance(line, bytes) else " \t"):
        return None, None
    if (pairs := members(line)) is None:
        return None, "not_object"
    known_fields = [
        (k.lower(), v)
        for k, v in pairs
        if k.isascii() and k.lower() in STAGING_CASES.names
    ]
    if len(known_fields) != len(dict(known_fields)):
        return None, "repeated_key"
    record = dict.fromkeys(STAGING_CASES.names)
    for name, value in known_fields:
        if value is not None:
            record[name] = value if isinstance(value, str) else json.dumps(value)
            if bits := _BITS.get(STAGING_CASES[name].dataType.simpleString()):
                record[name] = to_int(record[name], "[+-]?[0-9]+", bits)
            if record[name] is None:
                return None, "bad_integer"
    return record, None


def case_fault(record: dict) -> str | None:
    if record["meldedatumiso"] is not None and to_date(record["meldedatumiso"]) is None:
        return "bad_date"
    if record["idlandkreis"] is not None and to_int(record["idlandkreis"]) is None:
        return "bad_district"
    return None


def get_case_reject_reason(line: str | bytes) -> str | None:
    record, reason = parse_case(line)
    return case_fault(record) if record else reason


def build_cases_fact(records: Iterable[dict]) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(list))
    for record in records:
        if not case_fault(record):
            counts_by_day = counts[to_int(record["idlandkreis"])]
            counts_by_day[to_date(record["meldedatumiso"])].append(record["anzahlfall"])
    rows = []
    for district, counts_by_day in counts.items():
        daily_totals = []
        for day in sorted(counts_by_day, key=lambda day: day or dt.date.max):
            daily_totals.append(sum_or_none(counts_by_day[day]))
            rows.append(
                (day, district, daily_totals[-1], sum_or_none(daily_totals[-7:]))
            )
    return rows


def run_case_pipeline(data_dir: str, run_date: dt.date) -> tuple[str, list[tuple]]:
    """Return the case pipeline's status for a run date and the fact rows from valid records."""
    payloads = {row["url"]: row["payload"] for row in table(data_dir, "case_archives")}
    selected_urls = {
        max(
            (href for href in extract_links(page["html"]) if str(run_date) in href),
            default=None,
        )
        for page in table(data_dir, "index_pages")
    }
    contents = [unpack(payloads[url]) for url in selected_urls if url in payloads]
    parsed = [
        parse_case(line) for content in contents for line in lines_of(content or b"")
    ]
    records = [record for record, _ in parsed if record]
    errors = {
        "no_file": not selected_urls or len(contents) < len(selected_urls),
        "damaged_archive": None in contents,
        "bad_line": any(reason for _, reason in parsed),
        "bad_row": any(map(case_fault, records)),
    }
    return next(filter(errors.get, errors), "ok"), build_cases_fact(records)


def run_vaccination_pipeline(
    data_dir: str, run_date: dt.date
) -> tuple[str, list[tuple]]:
    """Return the vaccination pipeline's status for a run date and the fact rows from valid records."""
    lines = [
        row
        for row in table(data_dir, "vaccination_lines")
        if row["snapshot_date"] == run_date
    ]
    errors = {"no_file": not lines, "bad_line": False, "bad_row": False}
    doses = defaultdict(lambda: defaultdict(list))
    for text in (row["line_text"] for row in lines if row["line_no"] != 1):
        fields = [None if field == r"\N" else field for field in text.split(",")]
        if len(fields) != 5 or any(
            field and to_int(field) is None for field in fields[3:]
        ):
            errors["bad_line"] = True
            continue
        date, site, _, dose_number, count = fields
        if site in (None, "u"):
            continue
        district = to_int(site, " *[0-9]+ *")
        overflows = district is None and re.fullmatch(" *[0-9]+ *", site)
        if overflows or (date is not None and to_date(date) is None):
            errors["bad_row"] = True
        else:
            doses[to_date(date), district][to_int(dose_number)].append(to_int(count))
    fact_rows = [
        (*key, *(sum_or_none(counts[k]) for k in (1, 2, 3)))
        for key, counts in doses.items()
    ]
    return next(filter(errors.get, errors), "ok"), fact_rows
