"""Descriptive statistics on the association between vaccination coverage and incidence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, lit, row_number

from epimart.functions.frames import explode_alternatives
from epimart.functions.measures import (
    pearson,
    per_100k,
    per_capita,
    running_sum,
    time_series_window,
)
from epimart.operators.panel import Panel


def compute_correlation_over_time(
    cases: DataFrame, vaccinations: DataFrame, districts: DataFrame
) -> DataFrame:
    """Correlate coverage and incidence per district, using dates present in both fact tables."""
    cumulative_window = time_series_window("district_id", date="vaccination_date")
    coverage = vaccinations.select(
        col("vaccination_date").alias("date"),
        "district_id",
        running_sum("complete_vaccination_count", cumulative_window).alias(
            "complete_cumulative"
        ),
    )
    pairs = (
        cases.join(coverage, ["date", "district_id"])
        .dropna(subset=["new_cases_last_7_days", "complete_cumulative"])
        .join(districts, "district_id")
    )
    correlation = pearson(
        per_capita("complete_cumulative"), per_100k("new_cases_last_7_days")
    )
    return pairs.groupBy("district_id").agg(
        count("*").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        correlation.alias("correlation"),
    )


def compute_correlation_across_districts(
    panel: Panel, lags: Sequence[int] = (0, 7, 14, 21, 28)
) -> DataFrame:
    """Correlate coverage with subsequent incidence across districts, for each date and lag."""
    district_window = time_series_window("district_id")
    lead_cols = {
        f"after_{lag}": lead("cases_7_days", lag).over(district_window) for lag in lags
    }
    lag_rows = [
        {"lag_days": lit(lag), "incidence": per_100k(f"after_{lag}")} for lag in lags
    ]
    pairs = (
        panel.daily()
        .withColumns(lead_cols)
        .select("date", "complete_ratio", explode_alternatives(*lag_rows))
    )
    correlation = pearson("complete_ratio", "incidence")
    return (
        pairs.dropna(subset="incidence")
        .groupBy("date", "lag_days")
        .agg(count("*").alias("n_districts"), correlation.alias("correlation"))
    )


def aggregate_by_coverage_quintile(panel: Panel) -> DataFrame:
    """Compute daily incidence for each quintile of districts, ranked by ascending coverage.

    Days before the first complete vaccination are excluded because all districts are tied.
    """
    rank_window = Window.partitionBy("date").orderBy("complete_ratio", "district_id")
    day_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = panel.daily().withColumns(
        {
            "rank": row_number().over(rank_window).cast("bigint") - 1,
            "n": count("*").over(day_window),
            "most_doses": F.max("complete_cumulative").over(day_window),
        }
    )
    quintile = expr("5 * rank div n + 1").cast("int").alias("quintile")
    population = F.sum("population")
    return (
        ranked.filter(col("most_doses") > 0)
        .groupBy("date", quintile)
        .agg(
            count("*").alias("n_districts"),
            population.alias("population"),
            per_capita(F.sum("complete_cumulative"), population).alias(
                "complete_ratio"
            ),
            per_100k(F.sum("cases_7_days"), population).alias("incidence"),
        )
    )
