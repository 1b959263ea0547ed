"""Incidence and growth reports on the cases fact.

Joins with the district dimension have no broadcast hint: Spark broadcasts it when its measured
size is below the threshold, and otherwise shuffles the already aggregated fact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    datediff,
    desc,
    lag,
    log2,
    percentile_approx,
    row_number,
    trunc,
    when,
)

from epimart.functions.measures import (
    per_100k,
    ratio_if_positive,
    time_series_window,
    seven_day_window,
    total,
)
from epimart.schemas import CASES


def with_incidence(cases: DataFrame, districts: DataFrame) -> DataFrame:
    """Add the district columns and ``incidence`` to each fact row; null for unmatched districts."""
    joined = cases.join(districts, "district_id", "left")
    return joined.withColumn("incidence", per_100k("new_cases_last_7_days"))


def build_incidence_report(cases: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the rolling sum per 100,000 inhabitants, ordered by date and district, nulls last."""
    report = with_incidence(cases, districts).select(
        *CASES.names, "population", "incidence"
    )
    return report.orderBy(asc_nulls_last("date"), asc_nulls_last("district_id"))


def compute_calendar_day_incidence(cases: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute incidence over seven calendar days, alongside the stored seven-row rolling sum.

    The sums differ where a district has reporting gaps, which ``days_reported`` identifies.
    """
    week_window = seven_day_window("district_id")
    rolling_sums = cases.dropna(subset="date").withColumns(
        {
            "cases_7_days": F.sum("num_cases").over(week_window),
            "days_reported": count("*").over(week_window).cast("int"),
        }
    )
    return rolling_sums.join(districts, "district_id", "left").select(
        "date",
        "district_id",
        "new_cases_last_7_days",
        "cases_7_days",
        "days_reported",
        per_100k("cases_7_days").alias("incidence"),
    )


def rank_districts_by_incidence(
    cases: DataFrame, districts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` districts by incidence, breaking ties by lowest district id."""
    incidences = with_incidence(cases, districts).dropna(subset=["date", "incidence"])
    rank_window = Window.partitionBy("date").orderBy(desc("incidence"), "district_id")
    ranked = incidences.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return ranked.select("date", "place", "district_id", "name", "state", "incidence")


def compute_incidence_quantiles(
    cases: DataFrame, districts: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Approximate district incidence quantiles by month and state, with rank error 1 / accuracy."""
    incidences = with_incidence(cases, districts).dropna(subset=["date", "incidence"])
    quantiles = percentile_approx("incidence", [0.1, 0.5, 0.9], accuracy)
    return incidences.groupBy(trunc("date", "month").alias("month"), "state").agg(
        count("*").alias("n_values"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(["p10", "p50", "p90"])
        ),
        F.max("incidence").alias("max_incidence"),
    )


def compute_weekly_growth(cases: DataFrame) -> DataFrame:
    """Compute cases, week-over-week growth and doubling time per district and calendar week."""
    weekly = (
        cases.dropna(subset=["date", "district_id"])
        .groupBy(trunc("date", "week").alias("week_start"), "district_id")
        .agg(total("num_cases").alias("num_cases"))
    )
    district_window = time_series_window("district_id", date="week_start")
    is_consecutive = (
        datediff("week_start", lag("week_start").over(district_window)) == 7
    )
    previous_cases = when(
        is_consecutive, lag("num_cases").over(district_window)
    ).otherwise(0)
    growth = col("growth_factor")
    return (
        weekly.withColumn("previous_cases", previous_cases)
        .withColumn("growth_factor", ratio_if_positive("num_cases", "previous_cases"))
        .withColumn("doubling_days", when(growth > 1, 7 / log2(growth)))
    )
