"""Cases and vaccinations fact tables, maintained from streams of staged records.

The target table serves as the state: each micro-batch is aggregated and merged into it. The batch
ID is committed with the result, so replayed batches are detected and skipped.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from epimart.operators.facts import with_rolling_sum
from epimart.operators.records import (
    merge_partial_sums,
    pre_aggregate_cases,
    filter_valid,
    pre_aggregate_vaccinations,
    with_case_keys,
)
from epimart.runtime import materialize_with_metrics
from epimart.schemas import CASES, VACCINATIONS, extend_schema
from epimart.storage.keyed_table import KeyedTable
from epimart.storage.warehouse import Version, Warehouse
from epimart.streaming.sinks import AVAILABLE_NOW, Trigger, create_stream_writer

CASE_QUARANTINE_TABLE = "live_cases_quarantine"
MAX_QUARANTINE_FOLDERS = 16

_LIVE_VACCINATIONS_TABLE = "live_vaccinations"
_DATED_VACCINATIONS_SCHEMA = extend_schema(VACCINATIONS, snapshot_date="date")


def get_live_cases_table(warehouse: Warehouse) -> KeyedTable:
    """Return the cases fact table maintained by :func:`start_cases_upsert`."""
    return KeyedTable(warehouse, "live_cases", CASES, ["date", "district_id"])


def start_cases_upsert(
    records_df: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert incoming case records into the fact table and quarantine those that fail conversion.

    A late record also affects the rolling sums of later dates. Only the districts in a batch are
    recomputed, and only new or changed rows are written.
    """
    table = get_live_cases_table(warehouse)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        partial_sums_df, metrics = materialize_with_metrics(
            pre_aggregate_cases(batch_df), bad=count("reason")
        )
        quarantine_update = {}
        if metrics["bad"]:
            invalid_df = (
                with_case_keys(batch_df)
                .dropna(subset="reason")
                .select(*batch_df.columns, "reason")
            )
            quarantine_update = {
                CASE_QUARANTINE_TABLE: _append_to_quarantine(warehouse, invalid_df)
            }
        table.apply(
            _changed_rows(table.read(), filter_valid(partial_sums_df)),
            batch_id,
            along_with=quarantine_update,
        )

    return (
        create_stream_writer(records_df, warehouse, table.name, trigger)
        .foreachBatch(upsert_batch)
        .start()
    )


def _append_to_quarantine(warehouse: Warehouse, invalid_df: DataFrame) -> Version:
    """Write a quarantine version with ``invalid_df`` appended, compacting at the folder limit."""
    current_version = warehouse.version(CASE_QUARANTINE_TABLE)
    if current_version and len(current_version.folders) >= MAX_QUARANTINE_FOLDERS:
        return warehouse.write(
            CASE_QUARANTINE_TABLE,
            invalid_df.unionByName(warehouse.scan(current_version)),
        )
    return warehouse.write(CASE_QUARANTINE_TABLE, invalid_df).after(current_version)


def _changed_rows(target_df: DataFrame, partial_sums_df: DataFrame) -> DataFrame:
    """Return the fact rows that are new or changed after merging in the partial sums."""
    affected_districts_df = partial_sums_df.select(
        col("district_id").alias("touched")
    ).distinct()
    existing_df = target_df.join(
        affected_districts_df, equal_null("district_id", "touched"), "semi"
    ).select(
        "date",
        "district_id",
        "num_cases",
        lit(1).alias("was_stored"),
        col("num_cases").alias("old_cases"),
        col("new_cases_last_7_days").alias("old_sum"),
    )
    combined_df = existing_df.unionByName(partial_sums_df, allowMissingColumns=True)
    merged_df = with_rolling_sum(
        merge_partial_sums(combined_df, ["district_id"], "date"), "district_id"
    )
    is_unchanged = (
        isnotnull("was_stored")
        & equal_null("old_cases", "num_cases")
        & equal_null("old_sum", "new_cases_last_7_days")
    )
    return merged_df.filter(~is_unchanged).withColumn("deleted", lit(False))


def read_live_vaccinations(warehouse: Warehouse) -> DataFrame:
    """Read the vaccinations fact table maintained by :func:`start_snapshot_refresh`."""
    return warehouse.read_or_empty(_LIVE_VACCINATIONS_TABLE, _DATED_VACCINATIONS_SCHEMA)


def start_snapshot_refresh(
    snapshots_df: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep the vaccinations fact table in sync with the latest snapshot received.

    Rows from a newer snapshot overwrite the table, additional rows from the current snapshot are
    merged into it, and rows from older snapshots are ignored.
    """
    progress_key = f"{_LIVE_VACCINATIONS_TABLE}.progress"

    def refresh_table(batch_df: DataFrame, batch_id: int) -> None:
        published_version = warehouse.version(_LIVE_VACCINATIONS_TABLE)
        progress = warehouse.note(
            progress_key, {"batch_id": -1, "snapshot_date": str(dt.date.min)}
        )
        if batch_id <= progress["batch_id"]:
            return
        published_date = dt.date.fromisoformat(progress["snapshot_date"])
        (latest_date,) = batch_df.agg(F.max("snapshot_date")).first()
        if latest_date is None or latest_date < published_date:
            return
        is_latest = col("snapshot_date") == latest_date
        partial_sums_df = filter_valid(
            pre_aggregate_vaccinations(batch_df.filter(is_latest), ["snapshot_date"])
        )
        combined_df = (
            read_live_vaccinations(warehouse)
            .filter(is_latest)
            .unionByName(partial_sums_df)
        )
        fact_df = merge_partial_sums(
            combined_df, ["district_id"], "vaccination_date", "snapshot_date"
        )
        warehouse.publish(
            {
                _LIVE_VACCINATIONS_TABLE: warehouse.write(
                    _LIVE_VACCINATIONS_TABLE, fact_df.select(combined_df.columns)
                )
            },
            {progress_key: {"batch_id": batch_id, "snapshot_date": str(latest_date)}},
            expecting={_LIVE_VACCINATIONS_TABLE: published_version},
        )

    return (
        create_stream_writer(snapshots_df, warehouse, _LIVE_VACCINATIONS_TABLE, trigger)
        .foreachBatch(refresh_table)
        .start()
    )
