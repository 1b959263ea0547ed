"""Change data capture: derive the inserts, updates and deletes between consecutive snapshots.

``snapshots`` has one row per ``snapshot_date`` and key, and ``dates`` lists its dates in order.
The oldest snapshot may be the existing target table; only its rows have their tracking columns
populated, and they produce no inserts. Each change has an ``effective`` snapshot date and a
``deleted`` flag. Windows are partitioned by key with one row per snapshot, so there is no skew.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lag, lead, lit, struct, when

from epimart.functions.frames import explode_alternatives, first_matching_label, lookup
from epimart.functions.measures import null_to_zero
from epimart.operators.records import (
    filter_valid,
    has_known_site,
    with_vaccination_keys,
)
from epimart.operators.snapshots import next_snapshot_date, previous_snapshot_date

RECORD_KEYS = ("vaccination_date", "district_id", "age_group", "dose_kind")


def build_merge_changes(
    snapshots: DataFrame, dates: Sequence[dt.date], keys: Sequence[str]
) -> DataFrame:
    """Build the changes that sync a table to each snapshot, setting ``last_changed`` on rows."""
    runs = _track_runs(snapshots, dates, keys, since="last_changed")
    return _emit_changes(
        runs, col("opens"), when(col("vanishes"), next_snapshot_date(dates))
    )


def build_scd2_changes(
    snapshots: DataFrame, dates: Sequence[dt.date], keys: Sequence[str]
) -> DataFrame:
    """Build the upserts for an SCD Type 2 table keyed by ``keys`` and ``valid_from``."""
    current = snapshots.filter(isnull("valid_to")).drop("valid_to")
    runs = _track_runs(current, dates, keys, since="valid_from")
    changes = _emit_changes(
        runs, col("opens"), when(col("closes"), next_snapshot_date(dates))
    )
    valid_to = when(col("deleted"), col("effective"))
    return changes.withColumns({"valid_to": valid_to, "deleted": lit(False)})


def get_rows_as_of(versions: DataFrame, as_of: dt.date) -> DataFrame:
    """Return the rows of an SCD Type 2 table that were valid on ``as_of``."""
    is_effective = (col("valid_from") <= as_of) & (
        isnull("valid_to") | (col("valid_to") > as_of)
    )
    return versions.filter(is_effective).drop("valid_from", "valid_to")


def aggregate_vaccination_records(history: DataFrame) -> DataFrame:
    """Sum ``doses`` by snapshot and record key, using the same row filters as the fact build."""
    valid_records = filter_valid(
        with_vaccination_keys(history.filter(has_known_site()))
    )
    renamed = valid_records.withColumnsRenamed(
        {"altergruppe": "age_group", "impfschutz": "dose_kind"}
    )
    return renamed.groupBy("snapshot_date", *RECORD_KEYS).agg(
        F.sum("anzahl").alias("doses")
    )


def build_reconciliation_changes(
    snapshots: DataFrame, dates: Sequence[dt.date], complete_dates: Sequence[dt.date]
) -> DataFrame:
    """Build the changes to stored vaccination records, applying the first matching rule to each:

    1. received with the stored count: confirmed and left unchanged;
    2. not stored, and dated before the previous snapshot: inserted as 'late_report';
    3. not stored otherwise: inserted as 'new_report';
    4. received with a higher count: updated as 'raised';
    5. received with any other count: updated as 'lowered';
    6. missing from a snapshot not in ``complete_dates``: kept, as the snapshot may be truncated;
    7. missing from a complete snapshot: treated as withdrawn and deleted.
    """
    key_window = Window.partitionBy(*RECORD_KEYS).orderBy("snapshot_date")
    snapshot_date = col("snapshot_date")
    doses = col("doses")
    next_complete_dates = {
        date: complete
        for complete in reversed(complete_dates)
        for date in dates
        if date < complete
    }
    with_due_date = snapshots.withColumn(
        "due", lookup(next_complete_dates, snapshot_date).cast("date")
    )

    previous_due = lag("due").over(key_window)
    previous_doses = lag(doses).over(key_window)
    was_seen = lag(snapshot_date).over(key_window).isNotNull()
    was_stored = was_seen & (previous_due.isNull() | (snapshot_date <= previous_due))
    rules = {
        "confirmed": isnotnull("last_changed")
        | (was_stored & doses.eqNullSafe(previous_doses)),
        "late_report": ~was_stored
        & (col("vaccination_date") < previous_snapshot_date(dates)),
        "new_report": ~was_stored,
        "raised": null_to_zero(doses) > null_to_zero(previous_doses),
    }
    next_seen_date = lead(snapshot_date).over(key_window)
    classified = with_due_date.withColumns(
        {
            "rule": first_matching_label(rules, otherwise="lowered"),
            "last_changed": snapshot_date,
            "withdrawn": when(
                next_seen_date.isNull() | (next_seen_date > col("due")), col("due")
            ),
        }
    )
    return _emit_changes(classified, col("rule") != "confirmed", col("withdrawn"))


def _track_runs(
    snapshots: DataFrame, dates: Sequence[dt.date], keys: Sequence[str], since: str
) -> DataFrame:
    """Set the ``since`` column to the start date of each row's run of unchanged values.

    Also adds the boundary flags ``opens`` (this row starts a run), ``closes`` (the next snapshot
    ends the run) and ``vanishes`` (the key is missing from the next snapshot).
    """
    value_cols = [
        name
        for name in snapshots.columns
        if name not in (*keys, since, "snapshot_date")
    ]
    key_window = Window.partitionBy(*keys).orderBy("snapshot_date")
    snapshot_date = col("snapshot_date")
    values = struct(*value_cols)
    next_date = next_snapshot_date(dates)
    exists_in_previous = (
        lag(snapshot_date).over(key_window).eqNullSafe(previous_snapshot_date(dates))
    )
    matches_previous = lag(values).over(key_window).eqNullSafe(values)
    missing_from_next = ~lead(snapshot_date).over(key_window).eqNullSafe(next_date)
    differs_from_next = next_date.isNotNull() & ~lead(values).over(
        key_window
    ).eqNullSafe(values)
    flagged = snapshots.withColumns(
        {
            "opens": isnull(since) & ~(exists_in_previous & matches_previous),
            "closes": missing_from_next | differs_from_next,
            "vanishes": missing_from_next,
        }
    )
    run_start = when(col("opens"), snapshot_date).otherwise(col(since))
    return flagged.withColumn(since, F.max(run_start).over(key_window))


def _emit_changes(
    df: DataFrame, should_upsert: Column, delete_date: Column
) -> DataFrame:
    """Emit up to two changes per row: an upsert at its own snapshot and a delete at a later one."""
    changes = explode_alternatives(
        {"effective": when(should_upsert, col("snapshot_date")), "deleted": lit(False)},
        {"effective": delete_date, "deleted": lit(True)},
    )
    return df.select("*", changes).dropna(subset="effective")
