"""Setting up, building and checking the three tables."""

import datetime as dt
from pathlib import Path

import pytest

from epimart import schemas
from epimart.jobs.outcome import JobFailed, get_last_run
from epimart.operators.gates import Thresholds
from epimart.plans import ingest, refresh, reports
from tests.compare import assert_rows, day
from tests.samples import (
    RUN_DATES,
    case,
    district,
    dose,
    make_sheet_rows,
    make_text_file_rows,
)

TODAY = RUN_DATES[-1]


def test_setup_lands_the_districts_and_creates_empty_staging(
    spark, deliver, warehouse, warehouse_dir
):
    rows = make_sheet_rows(
        district("08111", "635911.0", district_name="Au; Alt, Neu "), district("17001")
    )
    data_dir = deliver(district_sheet=rows)
    for _ in range(2):
        refresh.init_districts(
            spark, data_dir, warehouse_dir=warehouse_dir, strict=True
        )
    assert_rows(
        warehouse.read("districts"),
        [
            (8111, "Landkreis", "Au; Alt, Neu ", "Baden-Württemberg", 10.5, 635911, 95),
            (17001, "Landkreis", "Ort 17001", None, 10.5, 1000, 95),
        ],
    )
    (landed,) = Path(warehouse_dir).glob("landing/district_data/districts.csv/*.csv")
    assert landed.read_text().splitlines()[0] == ";".join(schemas.DISTRICTS.names)
    assert warehouse.read("staging_cases").schema == schemas.STAGING_CASES
    assert warehouse.read("staging_vaccinations").isEmpty()


def test_a_district_id_belongs_to_its_first_good_row(spark, deliver):
    rows = make_sheet_rows(
        district("01001", "10", pop_female=""),
        district("01001", "0.9"),
        district("01001", "30"),
        district(" 1001", "40"),
        district("01", "a subtotal", nuts3=None),
    )
    with pytest.raises(JobFailed) as failure:
        refresh.init_districts(spark, deliver(district_sheet=rows), strict=True)
    result = failure.value.result
    reasons = ("bad_cell", "bad_population", "repeated_id")
    assert sorted(result.failures) == [f"districts: 1 x {reason}" for reason in reasons]
    assert_rows(result.rows.select("district_id", "population"), [(1001, 30)])


def test_the_rolling_sum_spans_seven_rows_and_ends_with_the_null_date(spark, deliver):
    days = [dt.date(2021, month, 1) for month in range(1, 9)]
    records = [case(date, "01001", 2**n) for n, date in enumerate([*days, None])]
    records += [
        case(days[0], " 1001", 5),
        case(days[0], "+1001", -5),
        case(days[0], None, None),
    ]
    sums = [1, 3, 7, 15, 31, 63, 127, 254, 508]
    expected = [(date, 1001, 2**n, sums[n]) for n, date in enumerate([*days, None])]
    fact = refresh.build_cases(spark, deliver(staging_cases=records))
    assert_rows(fact, [*expected, (days[0], None, None, None)])


def test_only_unknown_sites_are_dropped_and_absent_doses_stay_null(spark, deliver):
    date = "2021-05-01"
    records = [dose("no date", "u"), dose(date, None), dose(date, "01002", kind=4)]
    records += [
        dose(date, site, kind=1) for site in ("U", " u", "", "-5", "12a", "\t1001")
    ]
    records += [
        dose(date, "01001", 2, 3),
        dose(date, " 1001 ", 2, -3),
        dose(date, "1001", 3, None),
    ]
    assert_rows(
        refresh.build_vaccinations(spark, deliver(staging_vaccinations=records)),
        [
            (day(date), None, 6, None, None),
            (day(date), 1001, None, 0, None),
            (day(date), 1002, None, None, None),
        ],
    )


def _make_line_rows(*texts):
    return make_text_file_rows(TODAY, texts)


# For each job: its input, its table, a sound delivery, a spoiled one, and the failure reported.
INVALID_INPUT_CASES = {
    refresh.init_districts: (
        "district_sheet",
        "districts",
        make_sheet_rows(district("01001")),
        make_sheet_rows(district("01002"), district("01003", population="0")),
        "districts: 1 x bad_population",
    ),
    refresh.build_cases: (
        "staging_cases",
        "cases",
        [case("2021-01-01", "1001")],
        [
            case("2021-01-02", "1001"),
            case("2021-02-30", "1001"),
            case("2021-02-30", "1001"),
        ],
        "cases: 2 x bad_date",
    ),
    refresh.build_vaccinations: (
        "staging_vaccinations",
        "vaccinations",
        [dose("2021-01-01", "1001")],
        [dose("2021-01-02", "1001"), dose("2021-01-02", "99999999999")],
        "vaccinations: 1 x bad_district",
    ),
    ingest.load_staging_cases: (
        "case_lines",
        "staging_cases",
        _make_line_rows('{"AnzahlFall": 1}'),
        _make_line_rows('{"AnzahlFall": 2}', '{"NeuGenesen": 0.5}'),
        "staging_cases: 1 x bad_integer",
    ),
    ingest.load_staging_vaccinations: (
        "vaccination_lines",
        "staging_vaccinations",
        _make_line_rows("", "a,b,c,1,1"),
        _make_line_rows("a,b,c,1,1", "a,b,c,1,2", ""),
        "staging_vaccinations: 1 x field_count",
    ),
}


@pytest.mark.parametrize("job", INVALID_INPUT_CASES)
def test_one_bad_row_fails_the_run_and_keeps_the_table(
    spark, deliver, warehouse, warehouse_dir, job
):
    source, table, sound, spoiled, message = INVALID_INPUT_CASES[job]

    def run(rows):
        return job(
            spark, deliver(**{source: rows}), warehouse_dir=warehouse_dir, strict=True
        )

    served = run(sound).collect()
    with pytest.raises(JobFailed, match=message) as failure:
        run(spoiled)
    (usable,) = failure.value.result.rows.collect()
    assert warehouse.read(table).collect() == served != [usable]
    assert get_last_run(warehouse, job.__name__) == {
        "status": "failed",
        "failures": [message],
    }


def test_a_rebuild_leaves_no_earlier_row(spark, deliver, warehouse, warehouse_dir):
    for district_id in ("1001", "1002"):
        data_dir = deliver(staging_cases=[case("2021-01-01", district_id)])
        refresh.build_cases(spark, data_dir, warehouse_dir=warehouse_dir)
    assert_rows(warehouse.read("cases"), [(day("2021-01-01"), 1002, 1, 1)])


def test_failed_checks_name_their_table_count_and_limit(spark, deliver):
    data_dir = deliver(
        district_sheet=make_sheet_rows(district("01001")),
        staging_cases=[case("2021-01-01", "1001")] * 2,
    )
    limits = Thresholds(districts_rows=1, cases_rows=2, vaccinations_rows=0)
    with pytest.raises(JobFailed) as failure:
        refresh.quality_gates(spark, data_dir, thresholds=limits, strict=True)
    assert failure.value.result.failures == ["cases: 1 rows; at least 2 expected"]
    assert failure.value.result.rows.count() == 4


def test_incidence_is_ordered_with_nulls_last_and_its_tables_have_names(
    spark, awkward_dir
):
    keys = [row[:2] for row in reports.district_incidence(spark, awkward_dir).collect()]
    assert keys == sorted(keys, key=lambda key: [(part is None, part) for part in key])
    joined = spark.sql("SELECT * FROM cases LEFT JOIN districts USING (district_id)")
    assert joined.count() == len(keys)
