"""Entry points that process the snapshot history."""

from pyspark.sql import DataFrame, SparkSession

from epimart.jobs import incremental
from epimart.jobs.release import release_snapshots
from epimart.operators import snapshots
from epimart.plans.inputs import StarSchema, read_input_table
from epimart.storage.warehouse import Warehouse


def daily_change_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total and newly reported cases and deaths per snapshot and state."""
    return snapshots.summarize_daily_changes(
        read_input_table(spark, data_dir, "case_history")
    )


def case_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff daily district case counts between consecutive snapshots."""
    return snapshots.diff_case_snapshots(
        read_input_table(spark, data_dir, "case_history")
    )


def vaccination_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff daily district dose counts between consecutive vaccination snapshots."""
    return snapshots.diff_vaccination_snapshots(
        read_input_table(spark, data_dir, "vaccination_history")
    )


def case_record_changes(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a record-level change feed, derived from snapshots that have no stable ids."""
    changes = snapshots.diff_case_records(
        read_input_table(spark, data_dir, "case_history")
    )
    return Warehouse(spark, warehouse_dir).replace(
        "case_record_changes", changes, "snapshot_date"
    )


def incidence_as_first_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incidence as of each publication date with its later revised value."""
    history = read_input_table(spark, data_dir, "case_history")
    return snapshots.compare_initial_and_revised_incidence(
        history, StarSchema(spark, data_dir).districts()
    )


def merge_case_snapshots(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally merge new snapshots into a cases table. The result matches a full rebuild."""
    history = read_input_table(spark, data_dir, "case_history")
    return incremental.merge_cases(history, Warehouse(spark, warehouse_dir))


def vaccination_fact_versions(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Track every published version of each vaccination fact row as SCD Type 2 history."""
    history = read_input_table(spark, data_dir, "vaccination_history")
    return incremental.version_vaccinations(history, Warehouse(spark, warehouse_dir))


def vaccination_rule_update(
    spark: SparkSession,
    data_dir: str,
    *,
    min_percent: int = 0,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Update stored vaccination records from each new snapshot using ordered consistency rules.

    A snapshot smaller than ``min_percent`` percent of the last complete one is reported and does
    not retract any records.
    """
    history = read_input_table(spark, data_dir, "vaccination_history")
    warehouse = Warehouse(spark, warehouse_dir)
    return incremental.update_vaccination_records(
        history, warehouse, min_percent=min_percent
    )


def gated_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    min_percent: int = 95,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a snapshot's facts if they pass the quality gate, or keep the last good version."""
    return release_snapshots(
        read_input_table(spark, data_dir, "case_history"),
        read_input_table(spark, data_dir, "vaccination_history"),
        Warehouse(spark, warehouse_dir),
        min_percent,
    )
