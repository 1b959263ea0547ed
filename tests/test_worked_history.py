"""Test snapshot comparisons on small inputs against hand-calculated results."""

from pathlib import Path

import pytest

from epimart.operators.snapshots import diff_case_records
from epimart.plans import history, modelling
from epimart.plans.inputs import read_input_table
from tests.compare import assert_equals_sql, assert_rows
from tests.samples import (
    case,
    district,
    dose,
    jan_date,
    make_sheet_rows,
    make_snapshot_rows,
)


def make_daily_snapshots(by_day: dict[int, list[dict]]) -> list[dict]:
    return [
        row
        for day, records in by_day.items()
        for row in make_snapshot_rows(jan_date(day), records)
    ]


def test_bulletin_aggregates_counts_by_change_flags(spark, deliver):
    def make_case(flag: int | None, n: int, **fields) -> dict:
        flags = dict.fromkeys(["neuerfall", "neuertodesfall", "neugenesen"], flag)
        return case(
            "bad",
            "x",
            10 * n,
            anzahltodesfall=n,
            anzahlgenesen=2 * n,
            **flags,
            **fields
        )

    records = [make_case(0, 5), make_case(1, 3), make_case(-1, -1), make_case(-9, 70)]
    data_dir = deliver(
        case_history=make_daily_snapshots(
            {9: [*records, make_case(None, 4, idbundesland=1)]}
        )
    )
    assert_rows(
        history.daily_change_bulletin(spark, data_dir),
        [(jan_date(9), None, 80, 20, 8, 2, 16, 56), (jan_date(9), 1, 0, 0, 0, 0, 0, 0)],
    )


def test_vaccination_diff_compares_with_previous_available_snapshot(spark, deliver):
    old = [
        dose(jan_date(1), "1", 2, 5),
        dose(jan_date(1), "1", 3, 4),
        dose(None, "", 1, None),
    ]
    old += [dose(jan_date(2), "1", 2, 6)]
    new = [
        dose(jan_date(1), "01", 2, 2),
        dose(jan_date(1), "1", 2, 3, "60+"),
        dose(jan_date(1), "1", 3, 1),
    ]
    new += [
        dose(None, "x", 1, 0),
        dose(jan_date(3), "1", 2, 7),
        dose(jan_date(3), "u", 2, 99),
    ]
    data_dir = deliver(vaccination_history=make_daily_snapshots({9: old, 12: new}))
    assert_rows(
        history.vaccination_snapshot_diff(spark, data_dir),
        [
            (jan_date(12), jan_date(9), jan_date(1), 1, 3, "changed", 4, 1, -3),
            (jan_date(12), jan_date(9), None, None, 1, "changed", None, 0, 0),
            (jan_date(12), jan_date(9), jan_date(2), 1, 2, "removed", 6, None, -6),
            (jan_date(12), jan_date(9), jan_date(3), 1, 2, "added", None, 7, 7),
        ],
    )


def test_change_feed_ignores_object_ids_and_is_partitioned_by_snapshot_date(
    spark, deliver, warehouse, warehouse_dir
):
    by_day = {
        9: [case(None, "1", objectid=1), case(None, "1", objectid=2), case(None, "02")],
        10: [
            case(None, "1", objectid=3),
            case(None, "1", neuerfall=1),
            case(None, "2"),
        ],
        12: [case(None, "1"), case(None, "2")],
    }
    data_dir = deliver(case_history=make_daily_snapshots(by_day))
    defaults = (None, None, None, None, 1, None)
    assert_rows(
        history.case_record_changes(spark, data_dir, warehouse_dir=warehouse_dir),
        [
            (jan_date(10), "02", *defaults, 1, 0),
            (jan_date(10), "2", *defaults, 0, 1),
            (jan_date(12), "1", *defaults, 2, 1),
        ],
    )
    table_path = Path(warehouse_dir, *warehouse.version("case_record_changes").folders)
    partitions = sorted(path.name for path in table_path.glob("*=*"))
    assert partitions == ["snapshot_date=2021-01-10", "snapshot_date=2021-01-12"]


@pytest.mark.parametrize("block_snapshots", [1, 3])
def test_detects_changes_across_snapshot_blocks(spark, awkward_dir, block_snapshots):
    changes = diff_case_records(
        read_input_table(spark, awkward_dir, "case_history"), block_snapshots
    )
    assert_equals_sql(changes, awkward_dir, "case_record_changes")


def test_first_published_incidence_covers_previous_seven_days(spark, deliver):
    def make_cases(counts: dict[int, int]) -> list[dict]:
        return [case(jan_date(day), "1001", n) for day, n in counts.items()]

    by_day = {
        10: make_cases({2: 50, 3: 1, 9: 2, 10: 70}),
        11: make_cases({3: 1, 9: 3, 10: 5}),
    }
    districts = make_sheet_rows(district("01001"), district("01002"))
    data_dir = deliver(
        district_sheet=districts, case_history=make_daily_snapshots(by_day)
    )
    assert_rows(
        history.incidence_as_first_published(spark, data_dir),
        [
            (jan_date(10), 1001, 3, 4, 300.0, 400.0, 0.75),
            (jan_date(11), 1001, 8, 8, 800.0, 800.0, 1.0),
            (jan_date(10), 1002, 0, 0, 0.0, 0.0, None),
            (jan_date(11), 1002, 0, 0, 0.0, 0.0, None),
        ],
    )


def test_nowcast_multiplies_median_growth_factors_across_lags(spark, deliver):
    """The observed growth factors are 2 and 3 at a one-day lag, and 1.5 at a two-day lag."""
    latest = [
        case(jan_date(day), "1", n)
        for day, n in {4: 9, 5: None, 9: 5, 10: 3, 11: 10}.items()
    ]
    by_day = {
        10: [case(jan_date(9), "1", 2)],
        11: [case(jan_date(9), "1", 4), case(jan_date(10), "1", 1)],
        12: [*latest, case(jan_date(9), None, 1)],
    }
    assert_rows(
        modelling.case_nowcast(
            spark, deliver(case_history=make_daily_snapshots(by_day))
        ),
        [
            (jan_date(11), 1, 10, 3.75, 37.5),
            (jan_date(10), 1, 3, 1.5, 4.5),
            (jan_date(9), 1, 5, 1.0, 5.0),
            (jan_date(5), 1, 0, 1.0, 0.0),
        ],
    )
