"""Tests that incremental tables reach the same state however snapshots are batched into runs."""

from collections import defaultdict
from functools import partial

import pytest

from epimart.jobs.release import read_release
from epimart.plans import history
from tests import plain
from tests.compare import assert_equals_sql, assert_rows, run_duckdb_statement
from tests.samples import RUN_DATES, case, dose, make_snapshot_rows


def compute_expected_rule_updates(data_dir: str, min_percent: int = 0) -> list[tuple]:
    """Compute expected rows by applying the consistency rules to each record in snapshot order."""
    snapshots = defaultdict(lambda: defaultdict(list))
    for row in run_duckdb_statement(
        data_dir, "vaccination_history_records"
    ).to_pylist():
        if row["is_good"]:
            key = (
                row["vaccination_date"],
                row["district_id"],
                row["altergruppe"],
                row["impfschutz"],
            )
            snapshots[row["snapshot_date"]][key].append(row["anzahl"])
    state, previous_day, last_complete_size = {}, None, 0
    for day, records in sorted(snapshots.items()):
        for key, counts in records.items():
            doses = plain.sum_or_none(counts)
            if key not in state:
                is_late = previous_day and key[0] and key[0] < previous_day
                state[key] = doses, "late_report" if is_late else "new_report", day
            elif doses != state[key][0]:
                is_higher = (doses or 0) > (state[key][0] or 0)
                state[key] = doses, "raised" if is_higher else "lowered", day
        if 100 * len(records) >= min_percent * last_complete_size:
            state, last_complete_size = {key: state[key] for key in records}, len(
                records
            )
        previous_day = day
    return [(*key, *values) for key, values in state.items()]


def assert_final_result(actual, data_dir: str, job) -> None:
    if job is history.vaccination_rule_update:
        assert_rows(actual, compute_expected_rule_updates(data_dir))
    else:
        assert_equals_sql(actual, data_dir, job.__name__)


def test_rule_updates_match_python_reference(spark, any_dir):
    assert_rows(
        history.vaccination_rule_update(spark, any_dir),
        compute_expected_rule_updates(any_dir),
    )


def test_missing_records_are_deleted_unless_snapshot_is_below_min_percent(
    spark, deliver, warehouse, warehouse_dir, caplog
):
    first, second = RUN_DATES[:2]
    rows = make_snapshot_rows(
        first, [dose(None, "1"), dose(None, "2")]
    ) + make_snapshot_rows(second, [dose(None, "1")])
    update = partial(
        history.vaccination_rule_update, spark, deliver(vaccination_history=rows)
    )
    assert_rows(update().select("district_id"), [(1,)])
    result_df = update(min_percent=95, warehouse_dir=warehouse_dir)
    assert_rows(result_df.select("district_id"), [(1,), (2,)])
    assert warehouse.note("vaccination_records.held_back") == [str(second)]
    assert f"snapshot {second} has 1 of 2 records" in caplog.text


def test_rule_updates_with_min_percent_match_python_reference(spark, awkward_dir):
    result_df = history.vaccination_rule_update(spark, awkward_dir, min_percent=95)
    assert_rows(result_df, compute_expected_rule_updates(awkward_dir, min_percent=95))


def test_each_merge_commit_matches_snapshot_fact_table(
    spark, awkward_dir, warehouse, warehouse_dir
):
    history.merge_case_snapshots(spark, awkward_dir, warehouse_dir=warehouse_dir)
    records = plain.table(awkward_dir, "case_history")
    for commit, day in enumerate(
        sorted({record["snapshot_date"] for record in records}), 1
    ):
        fact = plain.build_cases_fact(
            record for record in records if record["snapshot_date"] == day
        )
        assert_rows(warehouse.read("merged_cases", commit).drop("last_changed"), fact)


def test_quality_gate_uses_last_accepted_snapshot_as_baseline(
    spark, deliver, warehouse, warehouse_dir
):
    sizes = dict(zip(RUN_DATES, [(20, 20), (19, 20), (18, 40), (18, 40), (40, 0)]))
    cases, doses = [], []
    for day, (n_cases, n_doses) in sizes.items():
        cases += make_snapshot_rows(day, (case(day, str(n)) for n in range(n_cases)))
        doses += make_snapshot_rows(day, (dose(day, str(n)) for n in range(n_doses)))
    data_dir = deliver(case_history=cases, vaccination_history=doses)
    decisions = history.gated_publish(spark, data_dir, warehouse_dir=warehouse_dir)
    assert [row.accepted for row in sorted(decisions.collect())] == [True] * 2 + [
        False
    ] * 3
    assert {row[0] for row in warehouse.read("cases").collect()} == {RUN_DATES[1]}
    assert {row[0] for row in warehouse.read("vaccinations").collect()} == {
        RUN_DATES[1]
    }
    assert read_release(warehouse, "cases", RUN_DATES[0]).count() == 20
    with pytest.raises(LookupError):
        read_release(warehouse, "cases", RUN_DATES[2])
