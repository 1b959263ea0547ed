"""Reporting delays between symptom onset and report date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, trunc, when

from epimart.functions.conversions import iso_date
from epimart.functions.frames import with_computed_columns
from epimart.functions.measures import running_sum
from epimart.operators.records import filter_valid, with_case_keys


def with_delay(records: DataFrame) -> DataFrame:
    """Keep valid, dated records with a positive count and add ``delay`` (null if onset unknown)."""
    reports = filter_valid(
        with_case_keys(records.filter(col("anzahlfall") > 0))
    ).dropna(subset="date")
    onset_date = when(col("isterkrankungsbeginn") == 1, iso_date(col("refdatumiso")))
    return with_computed_columns(reports, delay=datediff("date", onset_date))


def compute_delay_quantiles(records: DataFrame) -> DataFrame:
    """Compute the case-weighted mean, median and 90th percentile delay per month and district.

    Quantiles are exact. They are computed from a histogram with one-day bins, so only the bins
    need sorting, rather than every record of a large district.
    """
    group_keys = ["month", "district_id"]
    histogram = (
        with_delay(records.filter(col("isterkrankungsbeginn") == 1))
        .dropna(subset="delay")
        .groupBy(trunc("date", "month").alias("month"), "district_id", "delay")
        .agg(F.sum("anzahlfall").alias("cases"))
    )
    window = Window.partitionBy(group_keys)
    bins = histogram.withColumns(
        {
            "so_far": running_sum("cases", window.orderBy("delay")),
            "all": F.sum("cases").over(window),
        }
    )

    def quantile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("all") * percent, col("delay")))

    return bins.groupBy(group_keys).agg(
        F.sum("cases").alias("num_cases"),
        (F.sum(col("cases") * col("delay")) / F.sum("cases")).alias("mean_delay"),
        quantile(50).alias("median_delay"),
        quantile(90).alias("p90_delay"),
    )
