"""Regional reports that compare and aggregate the districts of the panel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    exp,
    floor,
    grouping,
    lag,
    min_by,
    rank,
    row_number,
    sqrt,
    struct,
    unix_date,
    when,
)

from epimart.functions.frames import first_matching_label
from epimart.functions.measures import (
    INCIDENCE_DAYS,
    null_to_zero,
    per_100k,
    per_capita,
    reaches_incidence,
    time_series_window,
    sum_where,
)
from epimart.operators.panel import Panel


def build_state_rollup(panel: Panel) -> DataFrame:
    """Compute daily cases, incidence and coverage per state and nationwide from summed counts.

    The order of summing over districts and days does not matter, so districts are first rolled up
    into a much smaller state-level panel. This avoids building gap-filled district rows.
    """
    district_to_state = panel.districts.select(
        "district_id",
        "state",
        "population",
        F.min("district_id").over(Window.partitionBy("state")).alias("state_id"),
    )
    states = district_to_state.groupBy(
        col("state_id").alias("district_id"), "state"
    ).agg(F.sum("population").alias("population"))
    state_activity = (
        panel.activity.join(district_to_state, "district_id")
        .groupBy("date", col("state_id").alias("district_id"))
        .agg(F.sum("num_cases").alias("num_cases"), F.sum("doses").alias("doses"))
    )
    state_daily = Panel(state_activity, states, panel.first_day, panel.last_day).daily()
    count_cols = ("population", "num_cases", "cases_7_days", "complete_cumulative")
    rollup = state_daily.groupingSets(
        [["date", "state"], ["date"]], "date", "state"
    ).agg(
        when(grouping("state") == 1, "country").otherwise("state").alias("level"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    return rollup.select(
        "date",
        "level",
        "state",
        "population",
        "num_cases",
        "cases_7_days",
        per_100k("cases_7_days").alias("incidence"),
        "complete_cumulative",
        per_capita("complete_cumulative").alias("complete_ratio"),
    )


def estimate_reproduction_numbers(panel: Panel, generation_days: int = 4) -> DataFrame:
    """Estimate daily state and national reproduction numbers with 95% confidence intervals.

    ``r`` is the seven-day case sum divided by the same sum one generation earlier; full weeks
    cancel out day-of-week reporting effects. Estimates start once both windows lie within the
    panel, and are null unless both sums are positive. The interval treats the sums as independent
    Poisson counts, which is conservative because the windows overlap.
    """
    current = col("cases_7_days")
    earlier = col("earlier_cases_7_days")
    lagged = build_state_rollup(panel).select(
        "date",
        "level",
        "state",
        current,
        lag(current, generation_days)
        .over(time_series_window("level", "state"))
        .alias("earlier_cases_7_days"),
    )
    is_defined = (current > 0) & (earlier > 0)
    r = current / earlier
    error_factor = exp(1.96 * sqrt(1 / current + 1 / earlier))
    estimates = {"r": r, "r_low": r / error_factor, "r_high": r * error_factor}
    start_date = date_add(panel.first(), INCIDENCE_DAYS - 1 + generation_days)
    return lagged.filter(col("date") >= start_date).withColumns(
        {name: when(is_defined, value) for name, value in estimates.items()}
    )


def aggregate_by_density_class(
    panel: Panel, low_threshold: int = 150, high_threshold: int = 1000
) -> DataFrame:
    """Aggregate monthly cases and end-of-month coverage by district type and population density."""
    density = col("population_per_square_km")
    density_rules = {"low": density < low_threshold, "high": density >= high_threshold}
    density_class = first_matching_label(density_rules, otherwise="medium")
    grouped = panel.periods("month").groupBy(
        col("date").alias("month"), "type", density_class.alias("density_class")
    )
    population = F.sum("population")
    return grouped.agg(
        count("*").alias("n_districts"),
        *(
            F.sum(name).alias(name)
            for name in ("population", "area_square_km", "num_cases")
        ),
        per_100k(F.sum("num_cases"), population).alias("cases_per_100k"),
        per_capita(F.sum("closing_doses"), population).alias("complete_ratio"),
    )


def find_incidence_episodes(panel: Panel, threshold: float = 100) -> DataFrame:
    """Find each district's runs of consecutive days with incidence at or above ``threshold``."""
    high_incidence_days = panel.daily().filter(
        reaches_incidence("cases_7_days", threshold)
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    episode_id = unix_date("date") - row_number().over(
        time_series_window("district_id")
    )
    peak_sort_key = struct(-col("cases_7_days"), "date")
    episodes = high_incidence_days.withColumn("run", episode_id).groupBy(
        "district_id", "run"
    )
    return episodes.agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").cast("int").alias("n_days"),
        F.sum("num_cases").alias("num_cases"),
        min_by("date", peak_sort_key).alias("peak_date"),
        F.max("incidence").alias("peak_incidence"),
        (F.max("date") == panel.last()).alias("ongoing"),
    ).drop("run")


def get_latest_status(panel: Panel) -> DataFrame:
    """Return each district's metrics and in-state incidence rank as of the panel's last day."""
    days_ago = datediff(panel.last(), "date")

    def sum_cases_in_week(weeks_ago: int) -> Column:
        return sum_where(floor(days_ago / INCIDENCE_DAYS) == weeks_ago, "num_cases")

    totals = panel.activity.groupBy("district_id").agg(
        sum_cases_in_week(0).alias("this_week"),
        sum_cases_in_week(1).alias("week_before"),
        F.sum("num_cases").alias("total_cases"),
        F.sum("doses").alias("doses"),
    )
    has_previous_week = datediff(panel.last(), panel.first()) >= INCIDENCE_DAYS
    incidence = per_100k(null_to_zero("this_week"))
    rank_window = Window.partitionBy("state").orderBy(incidence.desc())
    joined = panel.districts.filter(panel.last().isNotNull()).join(
        totals, "district_id", "left"
    )
    return joined.select(
        "district_id",
        panel.last().alias("as_of"),
        "name",
        "state",
        incidence.alias("incidence"),
        when(has_previous_week, per_100k(null_to_zero("week_before"))).alias(
            "previous_incidence"
        ),
        null_to_zero("total_cases").alias("total_cases"),
        per_capita(null_to_zero("doses")).alias("complete_ratio"),
        rank().over(rank_window).alias("state_rank"),
    )
