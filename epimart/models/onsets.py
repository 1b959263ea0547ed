"""Back-projection of case counts from report dates to symptom onset dates."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, unix_date, when

from epimart.operators.delays import with_delay
from epimart.runtime import cores, materialize
from epimart.tasks.numerics import back_project

_EPSILON = 1e-6


def estimate_onsets(
    records: DataFrame, max_delay: int = 21, iterations: int = 10
) -> DataFrame:
    """Estimate daily onsets per district by deconvolving reports with expectation-maximization.

    The delay distribution is estimated from cases with a known onset date. The last ``max_delay``
    days are excluded because their onsets are not yet fully reported.
    """
    delay = when(col("delay").between(0, max_delay), col("delay")).alias("delay")
    reports = materialize(
        with_delay(records)
        .dropna(subset="district_id")
        .groupBy("district_id", "date", delay)
        .agg(F.sum("anzahlfall").alias("cases"))
    )

    epoch_day = unix_date("date")
    bins = (
        reports.groupBy("delay")
        .agg(F.sum("cases"), F.min(epoch_day), F.max(epoch_day))
        .collect()
    )
    first_day = min((min_day for _, _, min_day, _ in bins), default=0)
    last_day = max((max_day for _, _, _, max_day in bins), default=0)
    delay_counts = np.zeros(max_delay + 1)
    for delay_days, cases, _, _ in bins:
        if delay_days is not None:
            delay_counts[delay_days] = cases
    if not delay_counts.any():
        delay_counts[0] = 1

    deconvolve = partial(
        back_project,
        shares=delay_counts / delay_counts.sum(),
        n_days=last_day - first_day + 1,
        iterations=iterations,
    )
    curves = (
        reports.select("district_id", (epoch_day - first_day).alias("day"), "cases")
        .repartition(cores(records), "district_id")
        .groupBy("district_id")
        .applyInArrow(
            lambda district_table: deconvolve(district_table),
            "district_id int, day int, reported_cases bigint, onsets double",
        )
    )
    onsets = col("onsets")
    return curves.select(
        "district_id",
        date_from_unix_date(col("day") + first_day).alias("onset_date"),
        "reported_cases",
        when(onsets < _EPSILON, 0.0).otherwise(onsets).alias("estimated_onsets"),
    )
