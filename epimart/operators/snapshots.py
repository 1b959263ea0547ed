"""Comparisons between daily snapshots.

Each snapshot restates the full history with corrections, so snapshots are compared, never summed.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    col,
    count_if,
    date_add,
    explode,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
)

from epimart.functions.frames import explode_alternatives, first_matching_label, lookup
from epimart.functions.measures import (
    INCIDENCE_DAYS,
    null_to_zero,
    per_100k,
    ratio_if_positive,
    sum_where,
    total,
)
from epimart.operators.records import (
    pre_aggregate_cases,
    filter_valid,
    has_known_site,
    with_vaccination_keys,
)

# Natural key of a case record across snapshots; ids and change flags are reassigned daily.
RECORD_COLUMNS = (
    "idlandkreis",
    "meldedatumiso",
    "refdatumiso",
    "altersgruppe",
    "geschlecht",
    "anzahlfall",
    "anzahltodesfall",
)

# The publisher's change flags: 0 previously reported, 1 new today, -1 withdrawn today.
_ACTIVE_FLAGS = (0, 1)
_CHANGED_TODAY_FLAGS = (1, -1)


def snapshot_dates(history: DataFrame) -> list[dt.date]:
    """Return the sorted snapshot dates. There is at most one per day, so collecting is safe."""
    return sorted(
        date for (date,) in history.select("snapshot_date").distinct().collect()
    )


def filter_snapshots_after(history: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Return the snapshots after ``cutoff``, or all snapshots if it is None."""
    return history if cutoff is None else history.filter(col("snapshot_date") > cutoff)


def is_complete(size: int, last_complete_size: int, min_percent: int) -> bool:
    """Check that a snapshot is non-empty and at least ``min_percent`` of the last complete size.

    History only grows, so a much smaller snapshot must have been truncated.
    """
    return size > 0 and size * 100 >= last_complete_size * min_percent


def next_snapshot_date(dates: Sequence[dt.date]) -> Column:
    """Return the date that follows ``snapshot_date`` in ``dates``, or null for the last."""
    return lookup(dict(zip(dates, dates[1:])), col("snapshot_date")).cast("date")


def previous_snapshot_date(dates: Sequence[dt.date]) -> Column:
    """Return the date that precedes ``snapshot_date`` in ``dates``, or null for the first."""
    return next_snapshot_date(dates[::-1])


def _align_consecutive_snapshots(df: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Emit each row as the new side of its own snapshot's diff and the old side of the next.

    Grouping the result compares all consecutive snapshots in one shuffle with null-safe key
    matching, whereas a self-join would scan the history twice.
    """
    diff_sides = explode_alternatives(
        {"compared_at": col("snapshot_date"), "is_new": lit(True)},
        {"compared_at": next_snapshot_date(dates), "is_new": lit(False)},
    )
    first_date = lit(min(dates, default=None)).cast("date")
    aligned = df.select("*", diff_sides).filter(col("compared_at") > first_date)
    return aligned.drop("snapshot_date").withColumnRenamed(
        "compared_at", "snapshot_date"
    )


def summarize_daily_changes(history: DataFrame) -> DataFrame:
    """Sum total and new cases and deaths per snapshot and state, based on the change flags."""

    def sum_flagged(
        count_col: str, flag_col: str, flag_values: Sequence[int]
    ) -> Column:
        return total(count_col, where=col(flag_col).isin(*flag_values))

    totals = history.groupBy("snapshot_date", "idbundesland").agg(
        sum_flagged("anzahlfall", "neuerfall", _ACTIVE_FLAGS).alias("total_cases"),
        sum_flagged("anzahlfall", "neuerfall", _CHANGED_TODAY_FLAGS).alias("new_cases"),
        sum_flagged("anzahltodesfall", "neuertodesfall", _ACTIVE_FLAGS).alias(
            "total_deaths"
        ),
        sum_flagged("anzahltodesfall", "neuertodesfall", _CHANGED_TODAY_FLAGS).alias(
            "new_deaths"
        ),
        sum_flagged("anzahlgenesen", "neugenesen", _ACTIVE_FLAGS).alias(
            "total_recovered"
        ),
    )
    return totals.withColumn(
        "active_cases", expr("total_cases - total_deaths - total_recovered")
    )


def diff_case_snapshots(history: DataFrame) -> DataFrame:
    """Return the daily district counts that each case snapshot adds, removes or changes."""
    partial_sums = filter_valid(
        pre_aggregate_cases(history, ["snapshot_date"])
    ).withColumnRenamed("num_cases", "cases")
    return _diff_snapshots(
        partial_sums, snapshot_dates(history), ["date", "district_id"], "cases"
    )


def diff_vaccination_snapshots(history: DataFrame) -> DataFrame:
    """Return the doses per day, district and kind that each snapshot adds, removes or changes."""
    records = history.filter(has_known_site()).withColumnRenamed(
        "impfschutz", "dose_kind"
    )
    grouped = records.groupBy(
        "snapshot_date", "impfdatum", "landkreisid_impfort", "dose_kind"
    )
    partial_sums = filter_valid(
        with_vaccination_keys(grouped.agg(F.sum("anzahl").alias("doses")))
    )
    keys = ["vaccination_date", "district_id", "dose_kind"]
    return _diff_snapshots(partial_sums, snapshot_dates(history), keys, "doses")


def _diff_snapshots(
    partial_sums: DataFrame, dates: Sequence[dt.date], keys: Sequence[str], measure: str
) -> DataFrame:
    """Return the keys added, removed or changed in ``measure`` between consecutive snapshots."""
    is_new = col("is_new")
    old = col(f"old_{measure}")
    new = col(f"new_{measure}")
    by_key = _align_consecutive_snapshots(partial_sums, dates).groupBy(
        "snapshot_date", *keys
    )
    compared = by_key.agg(
        bool_and(is_new).alias("only_new"),
        bool_and(~is_new).alias("only_old"),
        sum_where(~is_new, measure).alias(f"old_{measure}"),
        sum_where(is_new, measure).alias(f"new_{measure}"),
    )
    change_type = first_matching_label(
        {
            "added": col("only_new"),
            "removed": col("only_old"),
            "changed": ~old.eqNullSafe(new),
        }
    )
    return compared.select(
        "snapshot_date",
        previous_snapshot_date(dates).alias("previous_snapshot"),
        *keys,
        change_type.alias("change"),
        old,
        new,
        (null_to_zero(new) - null_to_zero(old)).alias("delta"),
    ).dropna(subset="change")


def diff_case_records(history: DataFrame, max_block_size: int = 16) -> DataFrame:
    """Return the records whose row count differs from the previous snapshot.

    A corrected record appears twice: removed with its old values and added with its new ones.
    Rows are shuffled once, grouped by record and block of snapshots, with one count per snapshot.
    Adjacent blocks overlap only in their boundary snapshot.
    """
    dates = snapshot_dates(history)
    block_size = max(1, min(len(dates) - 1, max_block_size))
    snapshot_index = lookup(
        {date: i for i, date in enumerate(dates)}, col("snapshot_date")
    ).cast("int")
    block_starts = (
        col("number") - shift - pmod(col("number") - shift, block_size)
        for shift in (0, 1)
    )
    row_counts = (
        count_if(col("number") == col("start") + i) for i in range(block_size + 1)
    )
    by_record = (
        history.withColumn("number", snapshot_index)
        .withColumn("start", explode(array_distinct(array(*block_starts))))
        .filter(col("start").between(0, len(dates) - 2))
        .groupBy("start", *RECORD_COLUMNS)
        .agg(array(*row_counts).alias("counts"))
    )
    old_row_count = get("counts", col("at") - 1).alias("old_rows")
    date = lookup(dict(enumerate(dates)), col("start") + col("at")).cast("date")
    return (
        by_record.select("*", posexplode("counts").alias("at", "new_rows"))
        .filter(old_row_count != col("new_rows"))
        .select(date.alias("snapshot_date"), *RECORD_COLUMNS, old_row_count, "new_rows")
        .dropna(subset="snapshot_date")
    )


def aggregate_recent_reports(
    history: DataFrame, dates: Sequence[dt.date], lookback_days: int
) -> DataFrame:
    """Compute partial case sums per snapshot, from ``lookback_days`` before the first of ``dates``.

    Valid ISO dates sort lexicographically, so the scan skips older reports without parsing them.
    """
    if dates:
        start_date = dates[0] - dt.timedelta(lookback_days)
        history = history.filter(
            col("meldedatumiso").between(str(start_date), str(dates[-1]))
        )
    return filter_valid(pre_aggregate_cases(history, ["snapshot_date"]))


def compare_initial_and_revised_incidence(
    history: DataFrame, districts: DataFrame
) -> DataFrame:
    """Compare each snapshot's prior-week incidence with its revision in the latest snapshot."""
    dates = snapshot_dates(history)
    snapshot_date = col("snapshot_date")
    publication_date = col("published")
    publication_dates = sequence(date_add("date", 1), date_add("date", INCIDENCE_DAYS))
    weekly_totals = (
        aggregate_recent_reports(history, dates, INCIDENCE_DAYS)
        .withColumn("published", explode(publication_dates))
        .groupBy("published", "district_id")
        .agg(
            sum_where(snapshot_date == publication_date, "num_cases").alias(
                "first_cases"
            ),
            sum_where(snapshot_date == max(dates, default=None), "num_cases").alias(
                "revised_cases"
            ),
        )
    )
    date_spine = districts.withColumn(
        "published", explode(lit(dates).cast("array<date>"))
    )
    initial_cases = null_to_zero("first_cases")
    revised_cases = null_to_zero("revised_cases")
    return date_spine.join(weekly_totals, ["published", "district_id"], "left").select(
        publication_date.alias("snapshot_date"),
        "district_id",
        initial_cases.alias("first_cases"),
        revised_cases.alias("revised_cases"),
        per_100k(initial_cases).alias("first_incidence"),
        per_100k(revised_cases).alias("revised_incidence"),
        ratio_if_positive(initial_cases, revised_cases).alias("completeness"),
    )
