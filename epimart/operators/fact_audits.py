"""Data quality audits of the fact tables: unmatched keys, reporting gaps and case spikes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    get,
    lag,
    least,
    lit,
    size,
    sort_array,
    when,
)

from epimart.functions.measures import time_series_window, total
from epimart.operators.facts import TOTAL_DOSES_EXPR


def find_unmatched_keys(
    cases: DataFrame, vaccinations: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return the district ids, including null, missing from at least one of the three tables."""
    combined = districts.selectExpr("district_id", "1 AS listings")
    for fact in (
        cases.selectExpr("district_id", "1 AS case_rows", "num_cases"),
        vaccinations.selectExpr(
            "district_id", "1 AS vaccination_rows", f"{TOTAL_DOSES_EXPR} num_doses"
        ),
    ):
        combined = combined.unionByName(fact, allowMissingColumns=True)
    count_cols = ("case_rows", "vaccination_rows", "num_cases", "num_doses")
    key_stats = combined.groupBy("district_id").agg(
        (count("listings") > 0).alias("in_districts"),
        *(total(name).alias(name) for name in count_cols),
    )
    return key_stats.filter(
        ~col("in_districts") | (least("case_rows", "vaccination_rows") == 0)
    )


def find_reporting_gaps(fact: DataFrame, table_name: str, date_col: str) -> DataFrame:
    """Return the ranges of missing dates between consecutive reports of each district."""
    reports = fact.dropna(subset=[date_col, "district_id"])
    lagged = reports.withColumn(
        "previous", lag(date_col).over(time_series_window("district_id", date=date_col))
    )
    gaps = lagged.select(
        lit(table_name).alias("table_name"),
        "district_id",
        date_add("previous", 1).alias("gap_start"),
        date_sub(date_col, 1).alias("gap_end"),
        (datediff(date_col, "previous") - 1).alias("n_days"),
    )
    return gaps.filter(col("n_days") > 0)


def detect_case_spikes(
    cases: DataFrame, lookback: int = 14, factor: float = 5
) -> DataFrame:
    """Return the daily district counts that exceed ``factor`` times their baseline.

    The baseline is the median of the previous ``lookback`` reports, so an earlier backlog does not
    inflate it. The comparison floors it at 1, so that a few cases after a period of zero counts
    are not flagged.
    """
    lookback_window = time_series_window("district_id").rowsBetween(-lookback, -1)
    reports = cases.select("date", "district_id", "num_cases").dropna()
    with_recent = reports.withColumn(
        "recent", sort_array(collect_list("num_cases").over(lookback_window))
    )
    median = (get("recent", (lookback - 1) // 2) + get("recent", lookback // 2)) / 2
    baseline = when(size("recent") == lookback, median).alias("baseline")
    with_baseline = with_recent.select(*reports.columns, baseline)
    num_cases = col("num_cases")
    return with_baseline.filter(
        (num_cases > factor) & (num_cases > factor * col("baseline"))
    )
