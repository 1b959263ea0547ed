"""Tests for parsing and auditing JSON lines, using synthetic valid and malformed input."""

import json
from collections import Counter

import pytest

from epimart.plans import audits, ingest, streams
from epimart.runtime import create_local_df
from epimart.schemas import STAGING_CASES, columns
from epimart.sources.case_lines import parse_case_lines
from epimart.streaming.intake import read_staged_records
from tests import plain, samples
from tests.compare import assert_rows

VALID_LINE = json.dumps(
    samples.case("2023-01-05", "01001", 2, objectid=2**40, landkreis="LK Müh")
)

REJECT_REASONS = {
    VALID_LINE: None,
    "{}": None,
    ' {"ANZAHLFALL" : "-7", "IdLandkreis": 1001}\t': None,
    '{"anzahlfall": "+007", "landkreis": "a\\"b\\u00e4\\n"}\r': None,
    '{"x": 1, "x": {"anzahlfall": "many"}, "Anzahl\\u0046all": 3}': None,
    '{"land\N{KELVIN SIGN}reis": "a", "landkreis": true, "corrupt": 1}': None,
    VALID_LINE[:-1]: "not_object",
    VALID_LINE + " trailing": "not_object",
    VALID_LINE + VALID_LINE: "not_object",
    "{},{}": "not_object",
    "{}]}": "not_object",
    "[{}]": "not_object",
    "null": "not_object",
    '"text"': "not_object",
    '""': "not_object",
    "<html>Not found</html>": "not_object",
    "{'anzahlfall': 1}": "not_object",
    '{"anzahlfall": 01}': "not_object",
    '{"anzahlfall": 1,}': "not_object",
    '{"x": NaN}': "not_object",
    '{"x": 1.5, 2.5: 1}': "not_object",
    '{"x": 1.5, "y": 01.5}': "not_object",
    '{"x": 1.5 2.5}': "not_object",
    '{"x": 1.}': "not_object",
    '{"landkreis": "a\tb"}': "not_object",
    '{"landkreis": "a\\qb"}': "not_object",
    "\r": "not_object",
    '{"anzahlfall": 1, "AnzahlFall": 1}': "repeated_key",
    '{"landkreis": null, "landkreis": "a", "neuerfall": 1.5}': "repeated_key",
    VALID_LINE.replace('"geschlecht"', '"Landkreis"'): "repeated_key",
    '{"anzahlgenesen": 1.0}': "bad_integer",
    '{"anzahlfall": 1e2}': "bad_integer",
    '{"anzahlfall": " 1"}': "bad_integer",
    '{"anzahlfall": ""}': "bad_integer",
    '{"anzahlfall": "1-"}': "bad_integer",
    '{"anzahlfall": true}': "bad_integer",
    '{"anzahlfall": [1]}': "bad_integer",
    '{"anzahlfall": 2147483648}': "bad_integer",
    '{"objectid": 9223372036854775808}': "bad_integer",
}


def parse_lines(spark, lines):
    lines_df = create_local_df(
        spark, zip(lines), columns(line_text="string")
    ).repartition(2)
    return parse_case_lines(lines_df)


def test_assigns_first_matching_reject_reason(spark):
    parsed_df = parse_lines(spark, [*REJECT_REASONS, "", " \t "])
    assert dict(parsed_df.select("line_text", "reason").collect()) == REJECT_REASONS


def test_malformed_line_parsing_matches_python_reference(spark):
    positions = range(len(VALID_LINE))
    replacements = ["", *'"},\\ 1']
    lines = {
        VALID_LINE[:i] + ch + VALID_LINE[i + 1 :]
        for i in positions
        for ch in replacements
    }
    for row in parse_lines(spark, [*lines, *REJECT_REASONS]).toArrow().to_pylist():
        line = row.pop("line_text")
        reason = row.pop("reason")
        assert (None if reason else row, reason) == plain.parse_case(line), line


def test_string_columns_preserve_nested_json_and_long_values(spark):
    long_text = "ä" * 300_000
    line = json.dumps({"landkreis": long_text, "bundesland": {"a": [1, None]}})
    parsed_df = parse_lines(spark, [line]).select("landkreis", "bundesland")
    assert_rows(parsed_df, [(long_text, '{"a":[1,null]}')])


def test_string_columns_preserve_number_formatting(
    spark, deliver, warehouse, warehouse_dir
):
    values = [
        "1.50",
        "1e3",
        "1e999",
        "12345678901234567890.5",
        "-0",
        '{"a":[1E+2,"b, 1.0]"]}',
    ]
    long_text = 'a\\", 2.50, ' * 50_000
    lines = [
        f'{{"x": "{long_text}", "landkreis": {text} ,"anzahlfall":-0}}'
        for text in values
    ]
    data_dir = deliver(
        case_lines=samples.make_text_file_rows(samples.RUN_DATES[-1], lines)
    )
    streams.stream_case_ingest(spark, data_dir, warehouse_dir=warehouse_dir)
    for staged in (
        ingest.load_staging_cases(spark, data_dir),
        read_staged_records(warehouse),
    ):
        assert_rows(
            staged.select("landkreis", "anzahlfall"), [(text, 0) for text in values]
        )


def test_rejects_match_python_reference(spark, any_dir):
    expected = [
        (
            line["snapshot_date"],
            line["file_no"],
            line["line_no"],
            reason,
            line["line_text"],
        )
        for line in plain.table(any_dir, "case_lines")
        if (reason := plain.get_case_reject_reason(line["line_text"]))
    ]
    assert_rows(audits.case_line_rejects(spark, any_dir), expected)


def test_staging_contains_only_valid_records(spark, any_dir):
    records = (
        plain.parse_case(line["line_text"])[0]
        for line in plain.table(any_dir, "case_lines")
        if line["snapshot_date"] == samples.RUN_DATES[-1]
    )
    staged = ingest.load_staging_cases(spark, any_dir)
    assert staged.schema == STAGING_CASES
    assert_rows(staged, [record.values() for record in records if record])


def test_key_drift_counts_each_key_variant_once_per_object(spark, any_dir):
    object_counts, key_counts = Counter(), Counter()
    for line in plain.table(any_dir, "case_lines"):
        if (pairs := plain.members(line["line_text"])) is not None:
            object_counts[line["snapshot_date"]] += 1
            key_counts.update({(line["snapshot_date"], key) for key, _ in pairs})
    expected = [
        (
            day,
            key,
            key.lower() if key.lower() in STAGING_CASES.names else None,
            n_lines,
            n_lines / object_counts[day],
            min(other_day for other_day, other_key in key_counts if other_key == key),
        )
        for (day, key), n_lines in key_counts.items()
    ]
    assert_rows(audits.json_key_drift(spark, any_dir), expected)


@pytest.mark.parametrize("key", ["land\N{KELVIN SIGN}reis", "anzahlfall "])
def test_lookalike_keys_are_not_mapped_to_columns(spark, deliver, key):
    lines = samples.make_text_file_rows(
        samples.RUN_DATES[0], [f'{{"{key}": 1, "{key}": null}}', "{}"]
    )
    drift = audits.json_key_drift(spark, deliver(case_lines=lines))
    assert_rows(drift.drop("snapshot_date", "first_seen"), [(key, None, 1, 0.5)])
