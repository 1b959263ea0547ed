"""Test staging and fact table audits on small inputs against hand-calculated results."""

from epimart.plans import audits
from tests.compare import assert_rows
from tests.samples import case, district, dose, jan_date, make_sheet_rows


def test_conversion_report_counts_outcomes_with_min_value_as_example(spark, deliver):
    records = [case("2021-02-29", " +1 "), case("2021-02-29", "2147483648")]
    records += [case("2020-02-29", None)]
    sites = ["u", "", "-5", " 7 ", "2147483648"]
    data_dir = deliver(
        staging_cases=records, staging_vaccinations=[dose(None, s) for s in sites]
    )
    assert_rows(
        audits.staging_conversion_report(spark, data_dir),
        [
            ("meldedatumiso", "error", 2, 1, "2021-02-29"),
            ("meldedatumiso", "ok", 1, 1, "2020-02-29"),
            ("refdatumiso", "missing", 3, 0, None),
            ("datenstandiso", "missing", 3, 0, None),
            ("idlandkreis", "ok", 1, 1, " +1 "),
            ("idlandkreis", "error", 1, 1, "2147483648"),
            ("idlandkreis", "missing", 1, 0, None),
            ("impfdatum", "missing", 5, 0, None),
            ("landkreisid_impfort", "unknown", 1, 1, "u"),
            ("landkreisid_impfort", "to_null", 2, 2, ""),
            ("landkreisid_impfort", "ok", 1, 1, " 7 "),
            ("landkreisid_impfort", "error", 1, 1, "2147483648"),
        ],
    )


def test_dose_reconciliation_assigns_first_matching_outcome(spark, deliver):
    doses = [
        dose("bad", "u", 4, 1),
        dose("bad", "1001", 4, 2),
        dose(jan_date(9), "", 4, 3),
    ]
    doses += [
        dose(jan_date(9), "", 1, 4),
        dose(jan_date(9), "7", 3, 5),
        dose(None, "1001", 2, None),
    ]
    doses += [dose(jan_date(31), "01001", 2, 6)] * 2
    data_dir = deliver(
        district_sheet=make_sheet_rows(district("01001")), staging_vaccinations=doses
    )
    assert_rows(
        audits.vaccination_dose_reconciliation(spark, data_dir),
        [
            (None, "dropped", 1, 1),
            (None, "bad_row", 1, 2),
            (jan_date(1), "other_kind", 1, 3),
            (jan_date(1), "null_district", 1, 4),
            (jan_date(1), "unlisted_district", 1, 5),
            (None, "counted", 1, 0),
            (jan_date(1), "counted", 2, 12),
        ],
    )


def test_label_conflicts_break_ties_by_min_label_and_ignore_nulls(spark, deliver):
    labels = [
        ("au", 1),
        ("Zell", 2),
        ("au", None),
        ("Zell", 1),
        ("Zell ", 1),
        (None, 9),
    ]
    records = [
        case(None, "1999", landkreis=name, idbundesland=state) for name, state in labels
    ]
    records += [case(None, "-1", idbundesland=0), case(None, None, landkreis="x")]
    assert_rows(
        audits.district_label_conflicts(spark, deliver(staging_cases=records)),
        [(1999, 6, 3, "Zell", 3, 2), (-1, 1, 0, None, 0, 0)],
    )


def test_district_key_is_unmatched_if_missing_from_any_table(spark, deliver):
    doses = [
        dose(jan_date(1), "01001"),
        dose(jan_date(1), "", 1, 3),
        dose(jan_date(1), "x", 3, 5),
    ]
    data_dir = deliver(
        district_sheet=make_sheet_rows(
            district("01001"), district("01002"), district("01003")
        ),
        staging_cases=[
            case(jan_date(1), " 1001"),
            case(jan_date(1), "1002", 4),
            case(None, "1002", None),
            case(jan_date(1), None, 2),
        ],
        staging_vaccinations=doses,
    )
    assert_rows(
        audits.unmatched_district_keys(spark, data_dir),
        [(1002, True, 2, 0, 4, 0), (1003, True, 0, 0, 0, 0), (None, False, 1, 1, 2, 8)],
    )


def test_detects_gaps_between_reports_regardless_of_count(spark, deliver):
    records = [
        case(jan_date(day), "1", n) for day, n in {1: 1, 2: 0, 4: None, 8: 1}.items()
    ]
    records += [
        case(jan_date(1), None),
        case(jan_date(9), None),
        case(None, "1"),
        case(jan_date(20), "2"),
    ]
    doses = [dose(jan_date(2), "1", kind=4), dose(jan_date(5), "1")]
    assert_rows(
        audits.reporting_gaps(
            spark, deliver(staging_cases=records, staging_vaccinations=doses)
        ),
        [
            ("cases", 1, jan_date(3), jan_date(3), 1),
            ("cases", 1, jan_date(5), jan_date(7), 3),
            ("vaccinations", 1, jan_date(3), jan_date(4), 2),
        ],
    )


def test_detects_spikes_above_five_times_median_of_previous_14_reports(spark, deliver):
    counts = {
        "1": [1] * 7 + [2] * 6 + [900, None, 8],
        "2": [2] * 14 + [10],
        "3": [0] * 14 + [5, 6],
    }
    records = [
        case(jan_date(day), key, n)
        for key in counts
        for day, n in enumerate(counts[key], 1)
    ]
    spikes = audits.case_count_spikes(spark, deliver(staging_cases=records))
    assert_rows(spikes, [(jan_date(16), 1, 8, 1.5), (jan_date(16), 3, 6, 0.0)])
