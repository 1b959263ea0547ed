"""Test the models against brute-force reference implementations and on held-out data."""

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import product
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from epimart.models.fatality import with_predicted_risk
from epimart.models.synchrony import find_connected_components
from epimart.plans import modelling
from epimart.runtime import create_local_df
from epimart.schemas import columns
from tests import plain, samples
from tests.compare import assert_rows, to_sorted_rows, run_duckdb_statement
from tests.samples import case, dose

MONDAY = dt.date(2021, 1, 4)


def daily(data_dir: str, measure: str) -> pd.DataFrame:
    """Pivot a panel measure to one row per day and one column per district."""
    panel = run_duckdb_statement(data_dir, "district_day_panel").to_pandas(
        date_as_object=False
    )
    return panel.pivot(index="date", columns="district_id", values=measure)


def monthly_cases(data_dir: str) -> pd.DataFrame:
    return daily(data_dir, "num_cases").resample("MS").sum()


def districts(n: int) -> list[dict]:
    return samples.make_sheet_rows(
        *(samples.district(f"{number:05d}") for number in range(n))
    )


@pytest.mark.parametrize(
    "model",
    [
        modelling.coverage_correlation_interval,
        modelling.synchronous_district_groups,
        modelling.district_curve_clusters,
        modelling.onset_back_projection,
        modelling.incidence_forecast,
        modelling.fatality_risk_model,
    ],
)
def test_empty_fact_tables_return_no_rows(spark, deliver, model):
    assert not model(spark, deliver(district_sheet=districts(2))).collect()


def fit_poisson_coefficient(counts: np.ndarray, exposure: np.ndarray) -> float:
    """Fit the exposure coefficient by IRLS with week and district fixed effects."""
    n_weeks, n_districts = counts.shape
    week_dummies = np.repeat(np.eye(n_weeks), n_districts, axis=0)
    district_dummies = np.tile(np.eye(n_districts), (n_weeks, 1))[:, 1:]
    design = np.column_stack([week_dummies, district_dummies, exposure.ravel()])
    y = counts.ravel()
    mean = y + 0.5
    for _ in range(50):
        weight = np.sqrt(mean)
        target = np.log(mean) + (y - mean) / mean
        coefficients = np.linalg.lstsq(design * weight[:, None], target * weight)[0]
        mean = np.exp(design @ coefficients)
    return float(coefficients[-1])


@pytest.mark.parametrize(
    "later_cases, coefficient", [(2, 2 * math.log(0.5)), (0, None)]
)
def test_coverage_effect_requires_unique_finite_estimate(
    spark, deliver, later_cases, coefficient
):
    """Half of district 1 is vaccinated in week 2 of 2, so coverage is zero at the longer lags."""
    second_week = MONDAY + dt.timedelta(7)
    end = MONDAY + dt.timedelta(13)
    records = [case(MONDAY, "0", 4), case(MONDAY, "1", 4), case(end, "0", 4)]
    data_dir = deliver(
        district_sheet=districts(3),
        staging_cases=[*records, case(end, "1", later_cases)],
        staging_vaccinations=[dose(second_week, "1", count=500)],
    )
    estimates = modelling.coverage_effect_regression(spark, data_dir).drop("rate_ratio")
    assert_rows(estimates, [(0, 4, coefficient), (14, 4, None), (28, 4, None)])


def test_regression_raises_on_non_convergence(spark, awkward_dir):
    with mock.patch("epimart.models.coverage_effect._MAX_PASSES", 1):
        with pytest.raises(ArithmeticError, match="no convergence"):
            modelling.coverage_effect_regression(spark, awkward_dir)


def test_long_chain_forms_one_connected_component(spark):
    chain = [(n, n + 1) for n in range(99)] + [(99, 98), (200, None)]
    edges = create_local_df(spark, chain, columns(district_id="int", nearest_id="int"))
    sizes = find_connected_components(edges).groupBy("group_id", "group_size").count()
    assert_rows(sizes, [(0, 100, 100), (200, 1, 1)])


def generate_set_partitions(items: list, k: int):
    """Yield every partition of the items into at most k groups."""
    if not items:
        yield []
        return
    for groups in generate_set_partitions(items[1:], k):
        for n, group in enumerate(groups):
            yield [*groups[:n], [items[0], *group], *groups[n + 1 :]]
        if len(groups) < k:
            yield [*groups, items[:1]]


def test_cluster_inertia_matches_brute_force_minimum(spark, deliver):
    counts = np.random.default_rng(5).integers(1, 50, size=(9, 4))
    records = [
        case(f"2021-0{m + 1}-01", str(n), int(c))
        for (n, m), c in np.ndenumerate(counts)
    ]
    data_dir = deliver(district_sheet=districts(9), staging_cases=records)
    profiles = counts / counts.sum(axis=1, keepdims=True)
    min_inertia = min(
        sum(profiles[group].var(axis=0).sum() * len(group) for group in groups)
        for groups in generate_set_partitions(list(range(9)), 3)
    )
    assignments = modelling.district_curve_clusters(
        spark, data_dir, clusters=3
    ).collect()
    assert sum(row.distance**2 for row in assignments) == pytest.approx(min_inertia)


def test_clustering_is_deterministic_across_input_splits(spark, awkward_dir, request):
    expected = to_sorted_rows(modelling.district_curve_clusters(spark, awkward_dir))
    request.getfixturevalue("tiny_splits")
    assert (
        to_sorted_rows(modelling.district_curve_clusters(spark, awkward_dir))
        == expected
    )


def test_cluster_count_is_capped_by_distinct_profiles(spark, deliver):
    records = [case(f"2021-0{1 + n % 2}-01", str(n), n + 1) for n in range(8)]
    data_dir = deliver(district_sheet=districts(9), staging_cases=records)
    assignments = modelling.district_curve_clusters(spark, data_dir).drop("peak_month")
    assert_rows(assignments, [(n, n % 2, 0.0) for n in range(8)])


def test_forecast_has_no_leakage_from_target_week(spark, deliver):
    rng = random.Random(2)
    days = [MONDAY + dt.timedelta(n) for n in range(7 * 40)]
    records = [case(date, str(n), rng.randrange(9)) for date in days for n in range(3)]
    first_test_day = days[-1] - dt.timedelta(weeks=25)
    week_start = first_test_day - dt.timedelta(6)

    def forecast_first_week(extra_cases: list, doses: list) -> list:
        tables = {"staging_cases": records + extra_cases, "staging_vaccinations": doses}
        df = modelling.incidence_forecast(
            spark, deliver(district_sheet=districts(3), **tables)
        )
        return to_sorted_rows(
            df.where(col("date") == first_test_day).drop("actual_incidence")
        )

    baseline = forecast_first_week([], [])
    assert len(baseline) == 3
    assert (
        forecast_first_week(
            [case(week_start, "1", 900)], [dose(week_start, "1", count=500)]
        )
        == baseline
    )


@pytest.mark.parametrize("first_week_with_cases", [3, 29])
def test_forecast_handles_zero_incidence_training_data(
    spark, deliver, first_week_with_cases
):
    data_dir = deliver(
        district_sheet=districts(2),
        staging_cases=[case(MONDAY + dt.timedelta(weeks=first_week_with_cases), "1")],
        staging_vaccinations=[
            dose(MONDAY + dt.timedelta(n), "1", count=0) for n in (0, 209)
        ],
    )
    forecast = modelling.incidence_forecast(spark, data_dir).collect()
    assert len(forecast) == 2 * 26
    assert all(0 <= row.predicted_incidence < math.inf for row in forecast)


def test_fatality_model_outperforms_age_only_baseline(
    spark, deliver, warehouse, warehouse_dir
):
    rng, records = random.Random(4), []
    groups = product(
        range(1, 7), {"A35-A59": 0.03, "A80+": 0.2, None: 0.1}.items(), "MW"
    )
    for month, (age, risk), sex in groups:
        for _ in range(300):
            deaths = int(
                rng.random() < risk * (2 if sex == "M" else 1) * (1.3 - month / 6)
            )
            fields = {"altersgruppe": age, "geschlecht": sex, "anzahltodesfall": deaths}
            records.append(
                case(dt.date(2021, month, rng.randint(1, 28)), "1", **fields)
            )
    records.append(case("2030-01-05", "1", altersgruppe="unseen", anzahltodesfall=0))
    invalid_records = [
        case("2021-01-05", "x", anzahltodesfall=1),
        case("2021-01-05", "1"),
    ]
    data_dir = deliver(staging_cases=records + invalid_records)
    scored = modelling.fatality_risk_model(spark, data_dir, warehouse_dir=warehouse_dir)

    training = defaultdict(list)
    test = defaultdict(list)
    for row in records:
        date = plain.to_date(row["meldedatumiso"])
        age = row["altersgruppe"]
        labels = (
            training[age]
            if date.day % 5
            else test[date.replace(day=1), age, row["geschlecht"]]
        )
        labels.append(row["anzahltodesfall"])
    risks = {row[:3]: row.risk for row in scored.collect()}
    baseline = {
        key: (sum(training[key[1]]) + 1) / (len(training[key[1]]) + 2) for key in test
    }

    def log_loss(risk: dict) -> float:
        likelihoods = [
            risk[key] if fatal else 1 - risk[key] for key in test for fatal in test[key]
        ]
        return -np.log(likelihoods).mean()

    assert_rows(
        scored.drop("risk"),
        [(*key, len(rows), sum(rows)) for key, rows in test.items()],
    )
    assert all(0 < risk < 1 for risk in risks.values())
    assert log_loss(risks) < 0.98 * log_loss(baseline)
    losses = {
        "model_log_loss": log_loss(risks),
        "baseline_log_loss": log_loss(baseline),
    }
    assert warehouse.note("fatality_risk_model.errors") == pytest.approx(losses)
    rescored = with_predicted_risk(
        scored.drop("risk"), warehouse.read("fatality_risk_model")
    )
    assert to_sorted_rows(rescored.drop("age_risk")) == to_sorted_rows(scored)
    assert to_sorted_rows(
        modelling.fatality_risk_model(spark, data_dir)
    ) == to_sorted_rows(scored)


def test_fatality_model_fits_all_high_cardinality_terms(
    spark, deliver, warehouse, warehouse_dir
):
    records = [
        case(date, "1", geschlecht=str(n), anzahltodesfall=int(n % 4 == 0))
        for n in range(5000)
        for date in ("2021-01-03", "2021-01-04", "2021-01-05")
    ]
    data_dir = deliver(staging_cases=records)
    scored = modelling.fatality_risk_model(
        spark, data_dir, warehouse_dir=warehouse_dir
    ).collect()
    risks = [[row.risk for row in scored if row.n_fatal == fatal] for fatal in (0, 1)]
    assert len(scored) == 5000 and max(risks[0]) < min(risks[1])
    assert (
        warehouse.read("fatality_risk_model").where("term LIKE 'sex=%'").count() == 5000
    )
    losses = warehouse.note("fatality_risk_model.errors")
    assert losses["model_log_loss"] < losses["baseline_log_loss"]


def test_fatality_model_handles_single_training_record(spark, deliver):
    records = [
        case(date, "1", anzahltodesfall=1) for date in ("2021-01-04", "2021-01-05")
    ]
    (row,) = modelling.fatality_risk_model(
        spark, deliver(staging_cases=records)
    ).collect()
    assert row.risk == pytest.approx(2 / 3, abs=0.05)
