"""Nowcasting of recent case counts to correct for late-arriving reports."""

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, isnotnull, lit, median

from epimart.functions.frames import lookup
from epimart.functions.measures import total
from epimart.operators.snapshots import aggregate_recent_reports, snapshot_dates
from epimart.runtime import materialize


def nowcast_cases(history: DataFrame, days: int = 7) -> DataFrame:
    """Estimate the eventual case counts for the last ``days`` report dates of the latest snapshot.

    A count's age is the number of days from its report date to the snapshot date. Each count is
    multiplied by the median day-over-day growth factors from its current age through ``days``.
    """
    dates = snapshot_dates(history)
    reports = aggregate_recent_reports(history, dates, days)
    reports_with_age = reports.withColumn("age", datediff("snapshot_date", "date"))
    recent_reports = materialize(
        reports_with_age.filter(col("age").between(1, days + 1))
    )

    daily_growth = _estimate_daily_growth_factors(recent_reports, dates)
    ages = range(1, days + 1)
    factors = {
        age: math.prod(
            daily_growth.get(later_age, 1.0) for later_age in ages[age - 1 :]
        )
        for age in ages
    }
    latest_snapshot = recent_reports.filter(
        col("snapshot_date") == max(dates, default=None)
    )
    factor = lookup(factors, col("age"))
    return (
        latest_snapshot.filter(isnotnull("district_id") & (col("age") <= days))
        .groupBy("date", "district_id", "age")
        .agg(total("num_cases").alias("reported_cases"))
        .withColumns(
            {"factor": factor, "nowcast_cases": col("reported_cases") * factor}
        )
        .drop("age")
    )


def _estimate_daily_growth_factors(
    reports: DataFrame, dates: Sequence[dt.date]
) -> dict[int, float]:
    """Return the median day-over-day growth factor of a report date's national count, by age.

    The median prevents a truncated snapshot from distorting the factors.
    """
    totals = reports.groupBy("snapshot_date", "date", "age").agg(
        total("num_cases").alias("cases")
    )
    next_day_window = Window.partitionBy("date").orderBy("age").rangeBetween(1, 1)
    dates_with_next_day = [
        day for day, next_date in zip(dates, dates[1:]) if (next_date - day).days == 1
    ]
    pairs = totals.withColumn(
        "later", coalesce(F.sum("cases").over(next_day_window), lit(0))
    )
    valid_pairs = pairs.filter(
        col("snapshot_date").isin(dates_with_next_day) & (col("cases") > 0)
    )
    return dict(
        valid_pairs.groupBy("age").agg(median(col("later") / col("cases"))).collect()
    )
