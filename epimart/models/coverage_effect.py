"""Poisson regression of weekly cases on lagged coverage, with district and week fixed effects."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, count, exp, greatest, lit

from epimart.functions.measures import per_capita
from epimart.models.curves import build_district_curves, sum_over_batches
from epimart.operators.panel import Panel
from epimart.runtime import create_local_df, materialize_with_metrics
from epimart.schemas import columns
from epimart.tasks.numerics import lagged_poisson_terms, week_totals

_ESTIMATES_SCHEMA = columns(
    lag_days="int", n_observations="bigint", coefficient="double"
)
_MAX_PASSES = 200
_STEP_TOLERANCE = 1e-6


@dataclass
class _NewtonSolver:
    """Newton solver for one model. ``parameters`` holds the week effects, then the coefficient.

    The coefficient's Fisher information is adjusted for the week effects (a Schur complement). It
    is zero if coverage is collinear with the district and week effects, and tends to zero if the
    likelihood has no finite maximizer. In both cases there is no unique finite estimate.
    """

    parameters: np.ndarray
    negligible_information: float
    likelihood: float = -np.inf
    step: np.ndarray | None = None
    done: bool = False
    coefficient: float | None = None

    def advance(self, terms: np.ndarray) -> None:
        n = len(self.parameters)
        likelihood = terms[0]
        gradient = terms[1 : n + 1]
        information = terms[n + 1 :].reshape(n, n)
        if likelihood < self.likelihood - 1e-10 * abs(self.likelihood):
            self.step = self.step / 2
            self.parameters = self.parameters - self.step
            return

        # Only differences between week effects are identifiable, so hold the first one fixed.
        free = slice(1, n - 1)
        cross_terms = information[free, -1]
        rhs = np.column_stack([gradient[free], cross_terms])
        solution = np.linalg.lstsq(information[free, free], rhs)[0]
        adjusted_information = information[-1, -1] - cross_terms @ solution[:, 1]
        if adjusted_information <= self.negligible_information:
            self.done = True
            return
        coef_step = (gradient[-1] - cross_terms @ solution[:, 0]) / adjusted_information
        self.step = np.concatenate(
            [[0], solution[:, 0] - coef_step * solution[:, 1], [coef_step]]
        )
        self.parameters, self.likelihood = self.parameters + self.step, likelihood
        if (np.abs(self.step) <= _STEP_TOLERANCE * (1 + np.abs(self.parameters))).all():
            self.done, self.coefficient = True, float(self.parameters[-1])


def coverage_effect(panel: Panel, lag_weeks: Sequence[int] = (0, 2, 4)) -> DataFrame:
    """Estimate the effect of coverage on weekly district cases at each lag by maximum likelihood.

    ``rate_ratio`` is the multiplier on cases for a 10 percentage point increase in coverage.
    Partial weeks are excluded, as are districts and weeks with no cases. Each Newton step runs one
    Spark job for all lags, and its tasks return partial sums whose size depends only on the number
    of parameters. The coefficient is null if there is no unique finite estimate. Raises
    ``ArithmeticError`` if a fit does not converge.
    """
    curves = build_district_curves(
        panel.periods("week"),
        cases=greatest("num_cases", lit(0)),
        coverage=per_capita("opening_doses"),
    )
    max_abs_coverage = F.max(greatest(array_max("coverage"), -array_min("coverage")))
    curves, metrics = materialize_with_metrics(
        curves, districts=count("*"), largest_coverage=max_abs_coverage
    )

    weeks, n_observations, coefficients = _get_full_week_indices(panel), 0, {}
    if metrics["districts"] and len(weeks):
        sums = sum_over_batches(curves, partial(week_totals, weeks=weeks))
        totals, n_districts = sums[:-1], int(sums[-1])
        weeks = weeks[totals > 0]
        totals = totals[totals > 0]
        n_observations = n_districts * len(weeks)
        if n_observations:
            coefficients = _fit_coefficients(
                curves, weeks, totals, lag_weeks, metrics["largest_coverage"]
            )
    rows = [(7 * lag, n_observations, coefficients.get(lag)) for lag in lag_weeks]
    estimates = create_local_df(curves.sparkSession, rows, _ESTIMATES_SCHEMA)
    return estimates.withColumn("rate_ratio", exp(0.1 * col("coefficient")))


def _get_full_week_indices(panel: Panel) -> np.ndarray:
    """Return the indices of the panel's full Monday-to-Sunday weeks."""
    if panel.first_day is None:
        return np.arange(0)
    first_monday = panel.first_day - dt.timedelta(panel.first_day.weekday())
    n_days = (panel.last_day - first_monday).days + 1
    return np.arange(int(first_monday < panel.first_day), n_days // 7)


def _fit_coefficients(
    curves: DataFrame,
    weeks: np.ndarray,
    totals: np.ndarray,
    lag_weeks: Sequence[int],
    max_abs_coverage: float,
) -> dict[int, float | None]:
    """Fit each lag, starting from the exact fit without coverage (week effects = log totals)."""
    noise_floor = 1e-14 * totals.sum() * max_abs_coverage**2
    solvers = {
        lag: _NewtonSolver(np.append(np.log(totals), 0), noise_floor)
        for lag in lag_weeks
    }
    for _ in range(_MAX_PASSES):
        pending = {
            lag: solver.parameters for lag, solver in solvers.items() if not solver.done
        }
        if not pending:
            break
        terms = sum_over_batches(
            curves, partial(lagged_poisson_terms, weeks=weeks, parameters=pending)
        )
        for lag, lag_terms in zip(pending, terms.reshape(len(pending), -1)):
            solvers[lag].advance(lag_terms)
    if unconverged := [lag for lag, solver in solvers.items() if not solver.done]:
        raise ArithmeticError(
            f"no convergence in {_MAX_PASSES} passes at lag weeks {unconverged}"
        )
    return {lag: solver.coefficient for lag, solver in solvers.items()}
