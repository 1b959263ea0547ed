"""Bootstrap confidence intervals for the monthly correlation between coverage and cases."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, percentile, xxhash64

from epimart.functions.measures import pearson, per_capita
from epimart.models.curves import collect_sorted_arrays
from epimart.operators.panel import Panel
from epimart.runtime import cores, materialize
from epimart.tasks.numerics import resampled_correlations


def bootstrap_correlation_intervals(
    panel: Panel, chunks: int = 8, draws_per_chunk: int = 400, seed: int = 0
) -> DataFrame:
    """Return the monthly correlation across districts with a 95% percentile bootstrap interval.

    Each observation pairs a district's coverage on the first of the month with its cases per capita
    for that month. Months where either is constant are excluded. Resampling is distributed in
    chunks seeded by month and chunk index, so the interval does not depend on partitioning.
    """
    coverage = per_capita("opening_doses")
    cases = per_capita("num_cases")
    by_month = panel.periods("month").groupBy(col("date").alias("month"))
    monthly_stats = by_month.agg(
        count("*").alias("n_districts"),
        pearson(coverage, cases).alias("correlation"),
        *collect_sorted_arrays("district_id", x=coverage, y=cases),
    )
    monthly_stats = materialize(monthly_stats.dropna(subset="correlation"))

    seeds = array(
        *(xxhash64("month", lit(f"{seed}/{chunk}")) for chunk in range(chunks))
    )
    resample = partial(resampled_correlations, draws=draws_per_chunk)
    bounds = percentile("coefficient", [0.025, 0.975])
    intervals = (
        monthly_stats.select("month", "x", "y", explode(seeds).alias("seed"))
        .repartition(cores(monthly_stats), "seed")
        .mapInArrow(resample, "month date, coefficients array<double>")
        .select("month", explode("coefficients").alias("coefficient"))
        .groupBy("month")
        .agg(bounds[0].alias("ci_low"), bounds[1].alias("ci_high"))
    )
    return monthly_stats.drop("x", "y").join(intervals, "month")
