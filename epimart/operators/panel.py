"""Gap-filled time series of cases and vaccinations for each district in the dimension."""

import datetime as dt
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    trunc,
    when,
)

from epimart.functions.measures import (
    null_to_zero,
    per_100k,
    per_capita,
    running_sum,
    time_series_window,
    seven_row_sum,
    total,
)
from epimart.runtime import materialize_with_metrics


@dataclass(frozen=True)
class Panel:
    """Panel data for every district and day in the combined date range of both facts.

    ``activity`` holds ``num_cases`` and complete vaccination ``doses`` for days with data. It is
    checkpointed, so the facts are computed once and reused by all views. ``first_day`` and
    ``last_day`` are None if the facts have no dated rows, in which case all views are empty.
    """

    activity: DataFrame
    districts: DataFrame
    first_day: dt.date | None
    last_day: dt.date | None

    @classmethod
    def of(
        cls, cases: DataFrame, vaccinations: DataFrame, districts: DataFrame
    ) -> "Panel":
        """Build a panel. The facts may be partial sums, with several rows per day and district."""
        zero = lit(0).cast("bigint")
        case_rows = cases.select("date", "district_id", null_to_zero("num_cases"), zero)
        dose_rows = vaccinations.select(
            "vaccination_date",
            "district_id",
            zero,
            null_to_zero("complete_vaccination_count"),
        )
        combined = case_rows.union(dose_rows).toDF(
            "date", "district_id", "num_cases", "doses"
        )
        activity, date_range = materialize_with_metrics(
            combined.dropna(subset="date"),
            first_day=F.min("date"),
            last_day=F.max("date"),
        )
        return cls(activity, districts, **date_range)

    def daily(self) -> DataFrame:
        """Return one row per district and day with seven-day incidence and vaccination coverage."""
        district_window = time_series_window("district_id")
        grouped = self._filled(self.activity, self.first(), "day").groupBy(
            "district_id", "date"
        )
        daily_totals = grouped.agg(
            total("num_cases").alias("num_cases"), total("doses").alias("doses")
        )
        windowed = daily_totals.withColumns(
            {
                "cases_7_days": seven_row_sum("num_cases", district_window),
                "complete_cumulative": running_sum("doses", district_window),
            }
        )
        return windowed.join(self.districts, "district_id").select(
            "date",
            "district_id",
            "state",
            "population",
            "num_cases",
            "cases_7_days",
            per_100k("cases_7_days").alias("incidence"),
            "complete_cumulative",
            per_capita("complete_cumulative").alias("complete_ratio"),
        )

    def periods(self, unit: Literal["week", "month"]) -> DataFrame:
        """Return one row per district and calendar week or month, without generating daily rows.

        ``date`` is the period's first day. ``opening_doses`` and ``closing_doses`` are the
        cumulative complete vaccinations up to and including the period's first and last day within
        the panel. The result includes the district dimension's columns.
        """
        period_start = trunc("date", unit)
        is_after_first_day = col("date") > greatest(period_start, self.first())
        activity = self.activity.withColumns(
            {
                "date": period_start,
                "later_doses": when(is_after_first_day, col("doses")),
            }
        )
        measures = [
            total(name).alias(name) for name in ("num_cases", "doses", "later_doses")
        ]
        periods = self._filled(activity, trunc(self.first(), unit), unit)
        cumulative_doses = running_sum("doses", time_series_window("district_id"))
        return (
            periods.groupBy("district_id", "date")
            .agg(*measures)
            .withColumn("closing_doses", cumulative_doses)
            .withColumn("opening_doses", col("closing_doses") - col("later_doses"))
            .drop("doses", "later_doses")
            .join(self.districts, "district_id")
        )

    def first(self) -> Column:
        """Return the panel's first day as a date literal."""
        return lit(self.first_day).cast("date")

    def last(self) -> Column:
        """Return the panel's last day as a date literal."""
        return lit(self.last_day).cast("date")

    def _filled(self, activity: DataFrame, start: Column, unit: str) -> DataFrame:
        """Union a date spine (one empty row per district and period) and repartition by district."""
        dates = sequence(start, self.last(), expr(f"INTERVAL 1 {unit}"))
        date_spine = self.districts.select("district_id", explode(dates).alias("date"))
        return activity.unionByName(date_spine, allowMissingColumns=True).repartition(
            "district_id"
        )
