"""Test the reports on small datasets against manually calculated results."""

import datetime as dt
from decimal import Decimal
from itertools import product

from epimart.plans import reports
from tests.compare import assert_rows
from tests.samples import case, district, dose, jan_date, make_sheet_rows

NORTHERN_STATE = "Schleswig-Holstein"
ONE_DISTRICT = make_sheet_rows(district("01001"))
THREE_DISTRICTS = make_sheet_rows(*map(district, ["01001", "01002", "01003"]))


def test_cumulative_coverage_starts_at_first_count_and_orders_null_dates_last(
    spark, deliver
):
    doses = [
        dose(jan_date(4), "1001", 1, 5),
        dose(jan_date(5), "01001", 2, 600),
        dose(jan_date(6), "1001", 3, 7),
    ]
    doses += [
        dose(None, "1001", 2, 500),
        dose(jan_date(4), "", 2, 3),
        dose(jan_date(5), "12a", 2, 4),
    ]
    doses += [dose(jan_date(4), "9999", 2, 8), dose(jan_date(4), "u", 2, 99)]
    data_dir = deliver(district_sheet=ONE_DISTRICT, staging_vaccinations=doses)
    assert_rows(
        reports.district_vaccination_ratio(spark, data_dir),
        [
            (jan_date(4), 1001, 5, None, None, 1000, None, None),
            (jan_date(5), 1001, None, 600, None, 1000, 600, 0.6),
            (jan_date(6), 1001, None, None, 7, 1000, 600, 0.6),
            (None, 1001, None, 500, None, 1000, 1100, 1.1),
            (jan_date(4), None, None, 3, None, None, 3, None),
            (jan_date(5), None, None, 4, None, None, 7, None),
            (jan_date(4), 9999, None, 8, None, None, 8, None),
        ],
    )
    totals_by_name_query = """
        SELECT name, sum(complete_vaccination_count)
        FROM vaccinations JOIN districts USING (district_id) GROUP BY name
    """
    assert_rows(spark.sql(totals_by_name_query), [("Ort 01001", 1100)])


def test_calendar_incidence_excludes_cases_outside_seven_day_window(spark, deliver):
    records = [
        case(jan_date(day), "1001", n)
        for day, n in {1: 1, 7: 2, 8: 4, 20: None}.items()
    ]
    records += [case(None, "1001", 9), case(jan_date(1), None, 3)]
    data_dir = deliver(district_sheet=ONE_DISTRICT, staging_cases=records)
    assert_rows(
        reports.calendar_incidence(spark, data_dir),
        [
            (jan_date(1), 1001, 1, 1, 1, 100.0),
            (jan_date(7), 1001, 3, 3, 2, 300.0),
            (jan_date(8), 1001, 7, 6, 2, 600.0),
            (jan_date(20), 1001, 7, None, 1, None),
            (jan_date(1), None, 3, 3, 1, None),
        ],
    )


def test_top_ten_districts_break_ties_by_id(spark, deliver):
    ids = [f"0{n}" for n in range(1001, 1013)]
    records = [case(jan_date(4), district_id) for district_id in [*ids, ids[-1]]]
    records += [
        case(jan_date(5), "17001", -1),
        case(jan_date(5), "9999", 50),
        case(None, "1001", 50),
    ]
    data_dir = deliver(
        district_sheet=make_sheet_rows(*map(district, [*ids, "17001"])),
        staging_cases=records,
    )
    assert_rows(
        reports.top_incidence_districts(spark, data_dir),
        [
            (jan_date(4), 1, 1012, "Ort 01012", NORTHERN_STATE, 200.0),
            *(
                (jan_date(4), n + 1, 1000 + n, f"Ort 0100{n}", NORTHERN_STATE, 100.0)
                for n in range(1, 10)
            ),
            (jan_date(5), 1, 17001, "Ort 17001", None, -100.0),
        ],
    )


def test_weekly_growth_compares_with_previous_calendar_week(spark, deliver):
    records = [
        case(jan_date(day), "1", n)
        for day, n in {3: 2, 4: 3, 10: 5, 11: 8, 25: None}.items()
    ]
    assert_rows(
        reports.weekly_case_growth(
            spark, deliver(staging_cases=[*records, case(jan_date(4), None)])
        ),
        [
            (dt.date(2020, 12, 28), 1, 2, 0, None, None),
            (jan_date(4), 1, 8, 2, 4.0, 3.5),
            (jan_date(11), 1, 8, 8, 1.0, None),
            (jan_date(25), 1, 0, 0, None, None),
        ],
    )


def test_vaccination_rate_distinguishes_null_from_zero(spark, deliver):
    doses = [dose(jan_date(4), "1001", 1, 3), dose(jan_date(4), "1001", 3, -1)]
    doses += [dose(None, "1001", 2, 0), dose(jan_date(4), "", 2, 5)]
    data_dir = deliver(
        district_sheet=make_sheet_rows(district("01001", "2000")),
        staging_vaccinations=doses,
    )
    assert_rows(
        reports.vaccinations_per_100k(spark, data_dir),
        [
            (jan_date(4), 1001, NORTHERN_STATE, 2000, 150.0, None, -50.0),
            (None, 1001, NORTHERN_STATE, 2000, None, 0.0, None),
            (jan_date(4), None, None, None, None, None, None),
        ],
    )


def test_milestones_are_inclusive_and_unaffected_by_later_corrections(spark, deliver):
    counts = {
        jan_date(4): 24,
        jan_date(5): 1,
        jan_date(6): 40,
        jan_date(7): -30,
        None: 500,
    }
    data_dir = deliver(
        district_sheet=make_sheet_rows(district("01001", "100"), district("02000")),
        staging_vaccinations=[dose(day, "1001", 2, n) for day, n in counts.items()],
    )
    keys = product((1001, 2000), ("complete", "booster"), (25, 50, 60, 70, 80))
    expected = dict.fromkeys(keys, (None, None)) | {
        (1001, "complete", 25): (jan_date(5), 25),
        (1001, "complete", 50): (jan_date(6), 65),
        (1001, "complete", 60): (jan_date(6), 65),
    }
    actual_df = reports.coverage_milestones(spark, data_dir)
    assert_rows(actual_df, [(*key, *values) for key, values in expected.items()])


def test_rollup_sums_districts_and_distinguishes_null_state_from_country_total(
    spark, deliver
):
    data_dir = deliver(
        district_sheet=make_sheet_rows(
            district("01001"), district("01002", "3000"), district("17001")
        ),
        staging_cases=[
            case(jan_date(4), "1001", 4),
            case(jan_date(4), "17001", 2),
            case(jan_date(4), "9999", 50),
        ],
        staging_vaccinations=[dose(jan_date(5), "1002", 2, 400)],
    )
    assert_rows(
        reports.state_daily_rollup(spark, data_dir),
        [
            (jan_date(4), "state", NORTHERN_STATE, 4000, 4, 4, 100.0, 0, 0.0),
            (jan_date(4), "state", None, 1000, 2, 2, 200.0, 0, 0.0),
            (jan_date(4), "country", None, 5000, 6, 6, 120.0, 0, 0.0),
            (jan_date(5), "state", NORTHERN_STATE, 4000, 0, 4, 100.0, 400, 0.1),
            (jan_date(5), "state", None, 1000, 0, 2, 200.0, 0, 0.0),
            (jan_date(5), "country", None, 5000, 0, 6, 120.0, 400, 0.08),
        ],
    )


def test_reproduction_number_requires_two_full_seven_day_windows_with_cases(
    spark, deliver
):
    """A rise from 6 to 12 cases gives R = 2, with a confidence interval factor of exp(1.96 * sqrt(1/12 + 1/6))."""
    records = [
        case(jan_date(1), "1001", 6),
        case(jan_date(11), "1001", 12),
        case(jan_date(12), "1001", 0),
    ]
    data_dir = deliver(district_sheet=ONE_DISTRICT, staging_cases=records)
    estimates = {
        jan_date(11): (12, 6, 2.0, 0.750622, 5.328912),
        jan_date(12): (12, 0, None, None, None),
    }
    regions = [("state", NORTHERN_STATE), ("country", None)]
    expected = [
        (day, *region, *values)
        for day, values in estimates.items()
        for region in regions
    ]
    assert_rows(reports.reproduction_number(spark, data_dir), expected, 1e-6)


def test_density_classes_have_inclusive_lower_bounds_at_150_and_1000(spark, deliver):
    densities = {"01001": "149.9", "01002": "150", "01003": "999", "01004": "1000"}
    districts = [
        district(district_id, population_per_square_km=n)
        for district_id, n in densities.items()
    ]
    february = dt.date(2021, 2, 1)
    data_dir = deliver(
        district_sheet=make_sheet_rows(*districts),
        staging_cases=[
            case(jan_date(31), "1002", 2),
            case(jan_date(31), "1003"),
            case(february, "1004", 5),
        ],
        staging_vaccinations=[
            dose(jan_date(31), "1001", 2, 100),
            dose(february, "1001", 2, 50),
        ],
    )
    assert_rows(
        reports.incidence_by_density(spark, data_dir),
        [
            (jan_date(1), "Landkreis", "low", 1, 1000, 10.5, 0, 0.0, 0.1),
            (jan_date(1), "Landkreis", "medium", 2, 2000, 21.0, 3, 150.0, 0.0),
            (jan_date(1), "Landkreis", "high", 1, 1000, 10.5, 0, 0.0, 0.0),
            (february, "Landkreis", "low", 1, 1000, 10.5, 0, 0.0, 0.15),
            (february, "Landkreis", "medium", 2, 2000, 21.0, 0, 0.0, 0.0),
            (february, "Landkreis", "high", 1, 1000, 10.5, 5, 500.0, 0.0),
        ],
    )


def test_episode_continues_while_incidence_is_at_or_above_threshold(spark, deliver):
    records = [
        case(jan_date(day), "1001", n) for day, n in {1: 2, 3: 1, 12: 1, 13: 1}.items()
    ]
    data_dir = deliver(
        district_sheet=make_sheet_rows(district("01001", "2000")), staging_cases=records
    )
    assert_rows(
        reports.high_incidence_episodes(spark, data_dir),
        [
            (1001, jan_date(1), jan_date(7), 7, 3, jan_date(3), 150.0, False),
            (1001, jan_date(13), jan_date(13), 1, 1, jan_date(13), 100.0, True),
        ],
    )
    higher_threshold_df = reports.high_incidence_episodes(
        spark, data_dir, threshold=150
    )
    assert_rows(
        higher_threshold_df,
        [(1001, jan_date(3), jan_date(7), 5, 1, jan_date(3), 150.0, False)],
    )


def test_export_preserves_special_characters_and_ranks_ties_equally(spark, deliver):
    name = 'Süd; "Alt", Neu'
    other_districts = map(district, ["01002", "01003", "17001"])
    latest_cases = [
        case(jan_date(8), district_id, n)
        for district_id, n in {"1001": 2, "1002": 2, "1003": 1}.items()
    ]
    data_dir = deliver(
        district_sheet=make_sheet_rows(
            district("01001", district_name=name), *other_districts
        ),
        staging_cases=[case(jan_date(1), "1001", 5), *latest_cases],
        staging_vaccinations=[dose(jan_date(2), "1002", 2, 250)],
    )
    assert_rows(
        reports.district_status_export(spark, data_dir),
        [
            (1001, jan_date(8), name, NORTHERN_STATE, 200.0, 500.0, 7, 0.0, 1),
            (1002, jan_date(8), "Ort 01002", NORTHERN_STATE, 200.0, 0.0, 2, 0.25, 1),
            (1003, jan_date(8), "Ort 01003", NORTHERN_STATE, 100.0, 0.0, 1, 0.0, 3),
            (17001, jan_date(8), "Ort 17001", None, 0.0, 0.0, 0, 0.0, 1),
        ],
    )


def test_time_series_correlation_requires_two_pairs_and_nonzero_variance(
    spark, deliver
):
    """The first district's incidence is proportional to 1, 3, 2 and its coverage to 1, 2, 3."""
    counts = {"1001": [1, 2, -1], "1002": [1, 0], "1003": [1]}
    rows = [
        (jan_date(day), district_id, n)
        for district_id in counts
        for day, n in enumerate(counts[district_id], 4)
    ]
    data_dir = deliver(
        district_sheet=THREE_DISTRICTS,
        staging_cases=[
            case(*row) for row in [*rows, (jan_date(9), "1001", 70), (None, "1001", 70)]
        ],
        staging_vaccinations=[dose(*row[:2]) for row in [*rows, (None, "1001")]],
    )
    assert_rows(
        reports.coverage_incidence_correlation(spark, data_dir),
        [
            (1001, 3, jan_date(4), jan_date(6), 0.5),
            (1002, 2, jan_date(4), jan_date(5), None),
            (1003, 1, jan_date(4), jan_date(4), None),
        ],
    )


def test_cross_district_correlation_excludes_lags_beyond_panel_end_date(spark, deliver):
    ids = ["1001", "1002", "1003"]
    counts = {jan_date(1): [1, 3, 2], jan_date(9): [3, 2, 1]}
    data_dir = deliver(
        district_sheet=THREE_DISTRICTS,
        staging_cases=[
            case(day, *id_and_count)
            for day in counts
            for id_and_count in zip(ids, counts[day])
        ],
        staging_vaccinations=[
            dose(jan_date(2), district_id, 2, n) for n, district_id in enumerate(ids, 1)
        ],
    )
    zero_lag_correlations = dict.fromkeys(range(2, 8), 0.5) | {
        1: None,
        8: None,
        9: -1.0,
    }
    expected = [
        (jan_date(day), 0, 3, correlation)
        for day, correlation in zero_lag_correlations.items()
    ]
    expected += [(jan_date(1), 7, 3, None), (jan_date(2), 7, 3, -1.0)]
    assert_rows(reports.cross_district_correlation(spark, data_dir), expected)


def test_quintiles_break_ties_by_id_and_start_on_first_vaccination_date(spark, deliver):
    districts = [
        district(f"0100{n}", "3000" if n == 2 else "1000") for n in range(1, 7)
    ]
    data_dir = deliver(
        district_sheet=make_sheet_rows(*districts),
        staging_cases=[case(jan_date(4), "1001", 4), case(jan_date(4), "1004", 3)],
        staging_vaccinations=[dose(jan_date(5), "1003", 2, 100)],
    )
    assert_rows(
        reports.incidence_by_coverage_quintile(spark, data_dir),
        [
            (jan_date(5), 1, 2, 4000, 0.0, 100.0),
            (jan_date(5), 2, 1, 1000, 0.0, 300.0),
            (jan_date(5), 3, 1, 1000, 0.0, 0.0),
            (jan_date(5), 4, 1, 1000, 0.0, 0.0),
            (jan_date(5), 5, 1, 1000, 0.1, 0.0),
        ],
    )


def test_cases_by_age_group_overwrites_table(spark, deliver, warehouse, warehouse_dir):
    age_80_plus = {"altersgruppe": "A80+"}
    records = [case(jan_date(1), "1", 2, anzahltodesfall=1, **age_80_plus)] * 2
    records += [
        case(jan_date(7), "1", -1, **age_80_plus),
        case(jan_date(8), "1", 10, **age_80_plus),
        case(None, "1", 5),
    ]
    records += [
        case(jan_date(1), "1", None, altersgruppe="a80+"),
        case(jan_date(1), "x", 99, **age_80_plus),
    ]
    for rows in ([case(jan_date(30), "2")], records):
        reports.cases_by_age_group(
            spark, deliver(staging_cases=rows), warehouse_dir=warehouse_dir
        )
    assert_rows(
        warehouse.read("cases_by_age_group"),
        [
            (jan_date(1), 1, "A80+", 4, 2, 4),
            (jan_date(7), 1, "A80+", -1, None, 3),
            (jan_date(8), 1, "A80+", 10, None, 9),
            (jan_date(1), 1, "a80+", None, None, None),
            (None, 1, None, 5, None, None),
        ],
    )


def test_vaccinations_by_age_group_overwrites_table(
    spark, deliver, warehouse, warehouse_dir
):
    doses = [
        dose(jan_date(1), "1", 1, 2),
        *[dose(jan_date(2), "1", 2, 3)] * 2,
        dose(None, "1", 2, 1),
    ]
    doses += [
        dose(jan_date(1), "1", 4, 9, "u"),
        dose(jan_date(3), "1", 3, 5, None),
        dose(jan_date(1), "u"),
    ]
    for rows in ([dose(jan_date(30), "2")], doses):
        data_dir = deliver(staging_vaccinations=rows)
        reports.vaccinations_by_age_group(spark, data_dir, warehouse_dir=warehouse_dir)
    assert_rows(
        warehouse.read("vaccinations_by_age_group"),
        [
            (jan_date(1), 1, "18-59", 2, None, None, None),
            (jan_date(2), 1, "18-59", None, 6, None, 6),
            (None, 1, "18-59", None, 1, None, 7),
            (jan_date(1), 1, "u", None, None, None, None),
            (jan_date(3), 1, None, None, None, 5, None),
        ],
    )


def test_cases_are_allocated_exactly_across_harmonized_age_bands(spark, deliver):
    groups = [(10, 3, "A05-A14"), (4, 1, "A15-A34"), (11, 2, "a80+")]
    data_dir = deliver(
        staging_cases=[
            case(jan_date(day), "1", n, altersgruppe=age) for day, n, age in groups
        ],
        staging_vaccinations=[
            dose(jan_date(4), "1", 2, 4, "12-17"),
            dose(jan_date(4), "1", 1, 9, None),
        ],
    )
    assert_rows(
        reports.harmonized_age_facts(spark, data_dir),
        [
            (jan_date(4), 1, "05-11", Decimal("2.10"), 0),
            (jan_date(4), 1, "12-17", Decimal("1.05"), 4),
            (jan_date(4), 1, "18-59", Decimal("0.85"), 0),
            (jan_date(4), 1, "unknown", Decimal("0.00"), 0),
            (jan_date(11), 1, "unknown", Decimal("2.00"), 0),
        ],
    )


def test_cube_distinguishes_null_values_from_subtotals(spark, deliver):
    outcomes = {"geschlecht": "M", "anzahltodesfall": 1, "anzahlgenesen": 3}
    records = [case(jan_date(1), "1001", 4, altersgruppe="A80+", **outcomes)]
    records += [case(jan_date(2), "1001", -4, altersgruppe="A80+")]
    data_dir = deliver(district_sheet=ONE_DISTRICT, staging_cases=records)
    by_sex = [
        (0, "M", 4, 1, 3, 0.25),
        (0, None, -4, 0, 0, None),
        (1, None, 0, 1, 3, None),
    ]
    levels = [
        [(0, value), (bit, None)]
        for bit, value in {8: 2021, 4: NORTHERN_STATE, 2: "A80+"}.items()
    ]
    expected = [
        (year[0] + state[0] + age[0] + sex[0], year[1], state[1], age[1], *sex[1:])
        for year, state, age, sex in product(*levels, by_sex)
    ]
    assert_rows(reports.case_outcome_cube(spark, data_dir), expected)


def test_delay_quantiles_use_inclusive_p50_and_p90_thresholds(spark, deliver):
    def make_onset_case(onset, count, onset_known=1) -> dict:
        return case(
            jan_date(30),
            None,
            count,
            refdatumiso=str(onset),
            isterkrankungsbeginn=onset_known,
        )

    records = [
        make_onset_case(jan_date(31), 1),
        make_onset_case(jan_date(28), 4),
        make_onset_case(jan_date(27), 2),
        make_onset_case(jan_date(27), 2),
        make_onset_case(jan_date(1), 1),
    ]
    records += [
        make_onset_case(jan_date(1), 50, onset_known=0),
        make_onset_case(jan_date(1), -5),
        make_onset_case("2021-1-1", 50),
    ]
    actual_df = reports.reporting_delay_quantiles(spark, deliver(staging_cases=records))
    assert_rows(actual_df, [(jan_date(1), None, 10, 4.8, 2, 3)])


def test_heavy_hitters_require_at_least_two_per_thousand_cases(spark, deliver):
    records = [case(None, "1", 9971, geschlecht="W"), *[case(None, None, 10)] * 2]
    records += [case(None, "2", 9), case(None, None, -15), case("bad", "2", 500)]
    assert_rows(
        reports.approx_heavy_case_groups(spark, deliver(staging_cases=records)),
        [(1, None, "W", 9971, 10_000), (None, None, None, 20, 10_000)],
    )
