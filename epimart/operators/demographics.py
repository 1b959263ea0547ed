"""Fact tables and reports that break down staged records by age group and sex."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    grouping_id,
    isnotnull,
    trunc,
    when,
    year,
)

from epimart.functions.frames import literal_map
from epimart.functions.measures import (
    ratio_if_positive,
    running_sum,
    time_series_window,
    seven_day_window,
    total,
)
from epimart.operators.records import (
    DOSE_KINDS,
    merge_partial_sums,
    pre_aggregate_cases,
    filter_valid,
    pre_aggregate_vaccinations,
    with_case_keys,
    with_vaccination_keys,
)

# The vaccination age groups, used as the common age bands for both sources.
AGE_BANDS = ("00-04", "05-11", "12-17", "18-59", "60+")
UNKNOWN_BAND = "unknown"

# Maps each case age group to the percentage of its age range that falls in each band.
BAND_PERCENTS = {
    "A00-A04": {"00-04": 100},
    "A05-A14": {"05-11": 70, "12-17": 30},
    "A15-A34": {"12-17": 15, "18-59": 85},
    "A35-A59": {"18-59": 100},
    "A60-A79": {"60+": 100},
    "A80+": {"60+": 100},
}

_AGE_SERIES_KEYS = ("district_id", "age_group")


def aggregate_cases_by_age(records: DataFrame) -> DataFrame:
    """Aggregate daily cases and deaths by district and age group, with a rolling case total.

    The rolling window covers seven calendar days.
    """
    renamed = records.withColumnRenamed("altersgruppe", "age_group")
    partial_sums = filter_valid(
        pre_aggregate_cases(renamed, ["age_group"], num_deaths=F.sum("anzahltodesfall"))
    )
    rolling_cases = F.sum("num_cases").over(seven_day_window(*_AGE_SERIES_KEYS))
    return merge_partial_sums(partial_sums, _AGE_SERIES_KEYS, "date").select(
        "date",
        *_AGE_SERIES_KEYS,
        "num_cases",
        "num_deaths",
        when(isnotnull("date"), rolling_cases).alias("cases_7_days"),
    )


def aggregate_vaccinations_by_age(records: DataFrame) -> DataFrame:
    """Aggregate daily doses by district and age group, with cumulative complete vaccinations."""
    renamed = records.withColumnRenamed("altergruppe", "age_group")
    daily = merge_partial_sums(
        filter_valid(pre_aggregate_vaccinations(renamed, ["age_group"])),
        _AGE_SERIES_KEYS,
        "vaccination_date",
    )
    cumulative_window = time_series_window(*_AGE_SERIES_KEYS, date="vaccination_date")
    cumulative = running_sum("complete_vaccination_count", cumulative_window).alias(
        "complete_cumulative"
    )
    return daily.select("vaccination_date", *_AGE_SERIES_KEYS, *DOSE_KINDS, cumulative)


def harmonize_age_bands(
    case_records: DataFrame, vaccination_records: DataFrame
) -> DataFrame:
    """Aggregate weekly cases and complete doses per district into common age bands.

    A case age group that spans two bands is prorated by its years in each. Allocations are held as
    integer hundredths of a case to avoid rounding loss. Records missing a date or district are
    dropped, which also removes all invalid records.
    """
    group_keys = ["week_start", "district_id", "age_band"]
    percents = literal_map({UNKNOWN_BAND: 100})
    for age_group, bands in BAND_PERCENTS.items():
        percents = when(col("altersgruppe") == age_group, literal_map(bands)).otherwise(
            percents
        )
    cases = (
        with_case_keys(case_records)
        .groupBy(
            trunc("date", "week").alias("week_start"), "district_id", "altersgruppe"
        )
        .agg(F.sum("anzahlfall").alias("num_cases"))
        .select("*", explode(percents).alias("age_band", "percent"))
        .select(*group_keys, (col("num_cases") * col("percent")).alias("hundredths"))
    )
    age_group = col("altergruppe")
    doses = with_vaccination_keys(vaccination_records).select(
        trunc("vaccination_date", "week").alias("week_start"),
        "district_id",
        when(age_group.isin(*AGE_BANDS), age_group)
        .otherwise(UNKNOWN_BAND)
        .alias("age_band"),
        "impfschutz",
        "anzahl",
    )
    is_complete = col("impfschutz") == DOSE_KINDS["complete_vaccination_count"]
    num_cases = total("hundredths").cast("decimal(20,0)") / 100
    return (
        cases.unionByName(doses, allowMissingColumns=True)
        .dropna(subset=group_keys)
        .groupBy(group_keys)
        .agg(
            num_cases.cast("decimal(20,2)").alias("num_cases"),
            total("anzahl", where=is_complete).alias("complete_doses"),
        )
    )


def build_outcome_cube(records: DataFrame, districts: DataFrame) -> DataFrame:
    """Aggregate cases, deaths and recoveries by year, state, age group and sex, with all subtotals.

    ``rolled_up`` is a bitmask of the aggregated dimensions, which distinguishes subtotals from null
    values. Records are pre-aggregated to the cube's finest grain before it expands each row 16-fold.
    """
    dimensions = ["report_year", "state", "age_group", "sex"]
    outcomes = {
        "num_cases": "anzahlfall",
        "num_deaths": "anzahltodesfall",
        "num_recovered": "anzahlgenesen",
    }
    agg_exprs = [total(name).alias(name) for name in outcomes]
    district_totals = (
        filter_valid(with_case_keys(records))
        .groupBy(
            year("date").alias("report_year"),
            "district_id",
            col("altersgruppe").alias("age_group"),
            col("geschlecht").alias("sex"),
        )
        .agg(*(F.sum(source_col).alias(name) for name, source_col in outcomes.items()))
    )
    state_totals = (
        district_totals.join(districts, "district_id", "left")
        .groupBy(dimensions)
        .agg(*agg_exprs)
    )
    cube = state_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"), *agg_exprs
    )
    fatality_ratio = ratio_if_positive("num_deaths", "num_cases").alias(
        "fatality_ratio"
    )
    return cube.select("rolled_up", *dimensions, *outcomes, fatality_ratio)
