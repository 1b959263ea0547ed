"""Test parsing and auditing of synthetic delimited lines, some deliberately malformed."""

from epimart.plans import audits, ingest
from tests.compare import assert_rows
from tests.samples import RUN_DATES, make_text_file_rows

HEADER = "\N{BYTE ORDER MARK}date;site"

RECORDS = {
    "2021-05-01,01001,60+,2,7": ("2021-05-01", "01001", "60+", 2, 7),
    '2021-05-01, 12a ,"60+", +2 ,-0': ("2021-05-01", " 12a ", '"60+"', 2, 0),
    "2021-05-01,,,,": ("2021-05-01", "", "", None, None),
    r"\N,\N, \N,\N,\N": (None, None, r" \N", None, None),
    "no date,u,u,1,1": ("no date", "u", "u", 1, 1),
}

REJECT_REASONS = {
    "": "field_count",
    '2021-05-01,01001,"a,b",2,7': "field_count",
    "2021-05-01,u,60+,2,7.0": "bad_integer",
    "2021-05-01,01001,60+, ,7": "bad_integer",
    "2021-05-01,01001,60+,2,7\r": "bad_integer",
    "no date,99999999999,60+,2,2147483648": "bad_integer",
    ",99999999999,60+,2,7": "bad_date",
    "2021-05-01,99999999999,60+,2,7": "bad_district",
}


def test_fields_are_mapped_by_position_and_quotes_are_literal(spark, deliver):
    data_dir = deliver(
        vaccination_lines=make_text_file_rows(RUN_DATES[-1], [HEADER, *RECORDS])
    )
    assert_rows(
        ingest.load_staging_vaccinations(spark, data_dir, strict=True), RECORDS.values()
    )


def test_rejected_lines_get_first_matching_reason(spark, deliver):
    data_dir = deliver(
        vaccination_lines=make_text_file_rows(
            RUN_DATES[0], [HEADER, *RECORDS, *REJECT_REASONS]
        )
    )
    rejects = audits.vaccination_line_rejects(spark, data_dir)
    assert_rows(rejects.select("line_text", "reason"), REJECT_REASONS.items())
