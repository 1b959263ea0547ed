"""Per-capita rates, null-safe aggregates and window specs for daily time series."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    unix_date,
    when,
)

RATE_BASE = 100_000
INCIDENCE_DAYS = 7


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def per_capita(count: Column | str, population: Column | str = "population") -> Column:
    """Return ``count`` per inhabitant as an unrounded double."""
    return _to_column(count).cast("double") / _to_column(population)


def per_100k(count: Column | str, population: Column | str = "population") -> Column:
    """Return ``count`` per 100,000 inhabitants."""
    return per_capita(count, population) * RATE_BASE


def reaches_incidence(cases: Column | str, threshold: float) -> Column:
    """Check whether incidence reaches ``threshold``; cross-multiplied so the boundary is exact."""
    return _to_column(cases) * RATE_BASE >= col("population").cast("bigint") * threshold


def ratio_if_positive(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    return when(
        _to_column(denominator) > 0, _to_column(numerator) / _to_column(denominator)
    )


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum over the rows matching ``condition``; return null if they have no non-null values."""
    return F.sum(when(condition, _to_column(value)))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``, returning 0 instead of null."""
    return null_to_zero(F.sum(value) if where is None else sum_where(where, value))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of complete pairs; null (not NaN) if x or y is constant."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_variance, greatest(lit(-1.0), least(lit(1.0), coefficient)))


def time_series_window(*keys: str, date: str = "date") -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``date``, nulls last.

    Use it on rows already aggregated by date: partition size is then bounded by the number of
    dates, however skewed the keys are.
    """
    return Window.partitionBy(*keys).orderBy(asc_nulls_last(date))


def running_sum(value: Column | str, window: WindowSpec) -> Column:
    """Return the cumulative sum through the current row; null until the first non-null value."""
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def seven_row_sum(value: Column | str, window: WindowSpec) -> Column:
    """Return the rolling sum of the current and six preceding rows, regardless of their dates."""
    return F.sum(value).over(window.rowsBetween(1 - INCIDENCE_DAYS, Window.currentRow))


def seven_day_window(*keys: str) -> WindowSpec:
    """Return a range window per key, from six days before ``date`` through ``date``."""
    window = Window.partitionBy(*keys).orderBy(unix_date("date"))
    return window.rangeBetween(1 - INCIDENCE_DAYS, Window.currentRow)
