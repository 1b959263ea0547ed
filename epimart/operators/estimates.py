"""Low-cost summary statistics for very large staging tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from epimart.operators.records import (
    filter_valid,
    has_known_site,
    with_case_keys,
    with_vaccination_keys,
)
from epimart.runtime import materialize_with_metrics

# A sketch keeps the 2**14 smallest hashes: exact up to that many keys, 0.8% standard error beyond.
_SKETCH_BITS = 14


def estimate_fact_sizes(
    case_history: DataFrame, vaccination_history: DataFrame
) -> DataFrame:
    """Count staged rows and estimate fact rows per snapshot and overall (null ``snapshot_date``).

    Each task emits one theta sketch per snapshot, which avoids shuffling fact keys. The estimate
    depends only on the set of distinct keys, not on row order or duplicates.
    """
    is_valid = isnull("reason")
    case_sizes = _estimate_fact_size(
        "cases", with_case_keys(case_history), "date", is_valid
    )
    keyed_records = with_vaccination_keys(vaccination_history)
    vaccination_sizes = _estimate_fact_size(
        "vaccinations", keyed_records, "vaccination_date", is_valid & has_known_site()
    )
    return case_sizes.union(vaccination_sizes)


def _estimate_fact_size(
    table_name: str, keyed_records: DataFrame, date_col: str, condition: Column
) -> DataFrame:
    # xxhash64 skips nulls, so the null flag prevents date-only and ID-only keys from colliding.
    key_hash = when(condition, xxhash64(date_col, isnull(date_col), "district_id"))
    sketches = keyed_records.groupBy("snapshot_date").agg(
        count("*").alias("staged_rows"),
        theta_sketch_agg(key_hash, _SKETCH_BITS).alias("sketch"),
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS))
    row_counts = sketches.rollup("snapshot_date").agg(
        F.sum("staged_rows").alias("staged_rows"), estimate.alias("fact_rows_estimate")
    )
    return row_counts.select(lit(table_name).alias("table_name"), "*")


def find_heavy_hitters(records: DataFrame, threshold_divisor: int = 500) -> DataFrame:
    """Find the (district, age, sex) groups with at least ``1 / threshold_divisor`` of all cases.

    Map-side partial aggregation costs no more than merging frequency sketches, so
    ``cases_estimate`` is computed exactly.
    """
    reports = filter_valid(with_case_keys(records.filter(col("anzahlfall") > 0)))
    group_counts = reports.groupBy(
        "district_id",
        col("altersgruppe").alias("age_group"),
        col("geschlecht").alias("sex"),
    ).agg(F.sum("anzahlfall").alias("cases_estimate"))
    group_counts, metrics = materialize_with_metrics(
        group_counts, cases=F.sum("cases_estimate")
    )
    counts_with_total = group_counts.withColumn(
        "total_cases", lit(metrics["cases"]).cast("bigint")
    )
    return counts_with_total.filter(
        col("cases_estimate") * threshold_divisor >= col("total_cases")
    )
