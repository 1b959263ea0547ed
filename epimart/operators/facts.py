"""Builders for the two fact tables of the star schema.

The ``checked_`` variants keep records that fail type conversion as extra rows, with their
``reason`` and ``n_records``, so that a job can build and validate a fact in one pass.
``by`` lists extra grouping columns, such as ``snapshot_date``; a separate fact is built per group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from epimart.functions.measures import time_series_window, seven_row_sum
from epimart.operators.records import (
    DOSE_KINDS,
    merge_partial_sums,
    pre_aggregate_cases,
    filter_valid,
    pre_aggregate_vaccinations,
)
from epimart.schemas import CASES, VACCINATIONS

# SQL expression that sums the three dose counts of a vaccinations row, treating null as zero.
TOTAL_DOSES_EXPR = " + ".join(f"coalesce({name}, 0)" for name in DOSE_KINDS)


def with_rolling_sum(daily: DataFrame, *partition_keys: str) -> DataFrame:
    """Add ``new_cases_last_7_days``. The window spans seven rows, even if dates are missing."""
    rolling_sum = seven_row_sum("num_cases", time_series_window(*partition_keys))
    return daily.withColumn("new_cases_last_7_days", rolling_sum)


def checked_cases(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the cases fact, including rows for invalid records."""
    partial_sums = pre_aggregate_cases(records, by, n_records=count("*"))
    daily = merge_partial_sums(partial_sums, ["district_id"], *by, "reason", "date")
    fact = with_rolling_sum(daily, *by, "district_id", "reason")
    return fact.select(*by, *CASES.names, "reason", "n_records")


def build_cases_fact(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate cases by report date and district, and add their rolling sum.

    Withdrawals are negative counts and are summed like any other record. Null dates and null
    districts form their own groups.
    """
    daily = merge_partial_sums(
        filter_valid(pre_aggregate_cases(records, by)), ["district_id"], *by, "date"
    )
    return with_rolling_sum(daily, *by, "district_id").select(*by, *CASES.names)


def checked_vaccinations(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the vaccinations fact, including rows for invalid records."""
    partial_sums = pre_aggregate_vaccinations(records, by, n_records=count("*"))
    fact = merge_partial_sums(
        partial_sums, ["district_id"], *by, "reason", "vaccination_date"
    )
    return fact.select(*by, *VACCINATIONS.names, "reason", "n_records")


def build_vaccinations_fact(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum incomplete, complete and booster doses by day and district; null if there are none."""
    fact = merge_partial_sums(
        filter_valid(pre_aggregate_vaccinations(records, by)),
        ["district_id"],
        *by,
        "vaccination_date",
    )
    return fact.select(*by, *VACCINATIONS.names)
