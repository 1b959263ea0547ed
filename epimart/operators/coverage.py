"""Coverage reports built from the vaccinations fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from epimart.functions.frames import explode_alternatives
from epimart.functions.measures import (
    per_100k,
    per_capita,
    running_sum,
    time_series_window,
)
from epimart.operators.records import DOSE_KINDS
from epimart.schemas import VACCINATIONS


def compute_vaccination_ratio(
    vaccinations: DataFrame, districts: DataFrame
) -> DataFrame:
    """Compute cumulative complete vaccinations and their ratio to the district's population.

    Doses are attributed to the district where they were administered, so the ratio can exceed 1.
    """
    cumulative_window = time_series_window("district_id", date="vaccination_date")
    cumulative_col = "complete_vaccination_cumulative"
    running_totals = vaccinations.withColumn(
        cumulative_col, running_sum("complete_vaccination_count", cumulative_window)
    )
    return running_totals.join(districts, "district_id", "left").select(
        *VACCINATIONS.names,
        "population",
        cumulative_col,
        per_capita(cumulative_col).alias("complete_vaccination_ratio"),
    )


def compute_dose_rates(vaccinations: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute daily doses per 100,000 inhabitants for each dose type."""
    rates = [
        per_100k(name).alias(name.replace("vaccination_count", "per_100k"))
        for name in DOSE_KINDS
    ]
    joined = vaccinations.join(districts, "district_id", "left")
    return joined.select(
        "vaccination_date", "district_id", "state", "population", *rates
    )


def find_coverage_milestones(
    vaccinations: DataFrame,
    districts: DataFrame,
    percents: Sequence[int] = (25, 50, 60, 70, 80),
) -> DataFrame:
    """Find the first date on which a district's complete or booster coverage reached each target.

    Returns one row per district, dose type and target, with nulls if the target was never reached.
    """
    dose_types = ("complete", "booster")
    cumulative_window = time_series_window("district_id", date="vaccination_date")
    running_totals = vaccinations.dropna(subset="vaccination_date").withColumns(
        {
            dose: running_sum(f"{dose}_vaccination_count", cumulative_window)
            for dose in dose_types
        }
    )
    population = col("population").cast("bigint")
    agg_exprs, milestone_rows = [], []
    for dose in dose_types:
        for percent in percents:
            qualifying_date = when(
                col(dose) * 100 >= population * percent, col("vaccination_date")
            )
            agg_exprs += [
                F.min(qualifying_date).alias(f"{dose}_{percent}_day"),
                min_by(dose, qualifying_date).alias(f"{dose}_{percent}_doses"),
            ]
            milestone_rows.append(
                {
                    "dose": lit(dose),
                    "target_percent": lit(percent),
                    "reached_on": col(f"{dose}_{percent}_day"),
                    "cumulative_doses": col(f"{dose}_{percent}_doses"),
                }
            )
    by_district = districts.join(running_totals, "district_id", "left").groupBy(
        "district_id"
    )
    return by_district.agg(*agg_exprs).select(
        "district_id", explode_alternatives(*milestone_rows)
    )
