"""Report tables maintained by upserting the updated rows of streaming aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    posexplode,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from epimart.functions.measures import (
    INCIDENCE_DAYS,
    per_100k,
    reaches_incidence,
    sum_where,
)
from epimart.operators.records import DOSE_KINDS, with_case_keys, with_vaccination_keys
from epimart.runtime import materialize
from epimart.schemas import columns
from epimart.storage.keyed_table import KeyedTable
from epimart.storage.warehouse import Warehouse
from epimart.streaming.sinks import AVAILABLE_NOW, Trigger, upsert_totals

_ALERTS_SCHEMA = columns(
    date="date",
    district_id="int",
    cases_7_days="bigint",
    population="int",
    incidence="double",
)
_WEEKLY_TOTALS_SCHEMA = columns(
    week_start="date",
    district_id="int",
    num_cases="bigint",
    complete_doses="bigint",
    booster_doses="bigint",
)


def get_incidence_alerts_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by :func:`start_incidence_alerts`."""
    return KeyedTable(
        warehouse, "incidence_alerts", _ALERTS_SCHEMA, ["date", "district_id"]
    )


def start_incidence_alerts(
    records_df: DataFrame,
    districts_df: DataFrame,
    warehouse: Warehouse,
    threshold: float = 100,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain one alert per known district and day whose 7-day incidence reaches ``threshold``.

    A record counts toward its own date and the next six days, including days without records. An
    alert is deleted when negative counts bring the incidence back below the threshold.
    """
    table = get_incidence_alerts_table(warehouse)
    keys = ["date", "district_id"]
    population_df = materialize(districts_df.select("district_id", "population"))
    totals_df = _seven_day_sums_by_week(with_case_keys(records_df).dropna(subset=keys))

    def build_changes(weekly_df: DataFrame) -> DataFrame:
        daily_df = weekly_df.select(
            "*", posexplode("sums").alias("weekday", "cases_7_days")
        )
        incidence_df = daily_df.join(population_df, "district_id", "left").withColumns(
            {
                "date": date_add("week_start", "weekday"),
                "incidence": per_100k("cases_7_days"),
                "deleted": ~coalesce(
                    reaches_incidence("cases_7_days", threshold), lit(False)
                ),
            }
        )
        active_alerts_df = table.read().select(*keys, lit(True).alias("standing"))
        return incidence_df.join(active_alerts_df, keys, "left").filter(
            ~col("deleted") | col("standing")
        )

    return upsert_totals(totals_df, warehouse, table, build_changes, trigger)


def _seven_day_sums_by_week(cases_df: DataFrame) -> DataFrame:
    """Compute ``sums``, the 7-day rolling sums for Monday to Sunday, per district and week.

    The seven days affected by a record fall in its own week and the next. Keying state by week
    takes two updates per record instead of seven, and a seventh of the state rows.
    """
    monday = trunc("date", "week")
    exploded_df = cases_df.withColumn(
        "week_start", explode(array(monday, date_add(monday, 7)))
    )
    day_offsets_df = exploded_df.withColumn("day", datediff("date", "week_start"))
    rolling_sums = [
        sum_where(
            col("day").between(weekday + 1 - INCIDENCE_DAYS, weekday), "anzahlfall"
        )
        for weekday in range(7)
    ]
    return day_offsets_df.groupBy("week_start", "district_id").agg(
        array(*rolling_sums).alias("sums")
    )


def get_weekly_totals_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by :func:`start_weekly_totals`."""
    return KeyedTable(
        warehouse,
        "weekly_cases_and_doses",
        _WEEKLY_TOTALS_SCHEMA,
        ["week_start", "district_id"],
    )


def start_weekly_totals(
    case_records_df: DataFrame,
    vaccination_records_df: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain totals of cases, complete doses and booster doses per district and calendar week.

    Uses a union and an aggregation instead of a stream-stream join, so either stream can lag by
    any amount and no unmatched records are buffered in state.
    """
    keys = ["week_start", "district_id"]
    cases_df = with_case_keys(case_records_df).select(
        trunc("date", "week").alias("week_start"), "district_id", "anzahlfall"
    )
    doses_df = with_vaccination_keys(vaccination_records_df).select(
        trunc("vaccination_date", "week").alias("week_start"),
        "district_id",
        "impfschutz",
        "anzahl",
    )
    dose_sums = [
        sum_where(
            col("impfschutz") == DOSE_KINDS[f"{kind}_vaccination_count"], "anzahl"
        ).alias(f"{kind}_doses")
        for kind in ("complete", "booster")
    ]
    totals_df = (
        cases_df.unionByName(doses_df, allowMissingColumns=True)
        .dropna(subset=keys)
        .groupBy(keys)
        .agg(F.sum("anzahlfall").alias("num_cases"), *dose_sums)
    )

    def build_changes(updates_df: DataFrame) -> DataFrame:
        return updates_df.withColumn("deleted", lit(False))

    return upsert_totals(
        totals_df, warehouse, get_weekly_totals_table(warehouse), build_changes, trigger
    )
