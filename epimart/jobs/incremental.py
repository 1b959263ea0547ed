"""Incremental loads that apply each snapshot's changes instead of rebuilding the table.

Changes for all pending snapshots are computed in one pass, treating the stored table as the oldest
snapshot. They are then committed one snapshot at a time. Snapshots up to the last applied one are
skipped, so the jobs are idempotent.
"""

import datetime as dt
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unix_date

from epimart.operators.facts import build_cases_fact, build_vaccinations_fact
from epimart.operators.revisions import (
    RECORD_KEYS,
    build_reconciliation_changes,
    build_merge_changes,
    aggregate_vaccination_records,
    build_scd2_changes,
)
from epimart.operators.snapshots import (
    is_complete,
    filter_snapshots_after,
    snapshot_dates,
)
from epimart.runtime import materialize
from epimart.schemas import CASES, VACCINATIONS, columns, extend_schema
from epimart.storage.keyed_table import KeyedTable
from epimart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_EPOCH = dt.date(1970, 1, 1)

MERGED_CASES = extend_schema(CASES, last_changed="date")
VACCINATION_VERSIONS = extend_schema(VACCINATIONS, valid_from="date", valid_to="date")
VACCINATION_RECORDS = columns(
    vaccination_date="date",
    district_id="int",
    age_group="string",
    dose_kind="int",
    doses="bigint",
    rule="string",
    last_changed="date",
)


class _SnapshotTable(KeyedTable):
    """A keyed table that uses snapshot dates as its commit positions."""

    @property
    def applied(self) -> dt.date | None:
        """The date of the last applied snapshot, or None if there is none."""
        return None if self.position is None else _EPOCH + dt.timedelta(self.position)

    def timeline(self, pending_dates: Sequence[dt.date]) -> list[dt.date]:
        """Return the snapshot dates in :meth:`before`: the last applied, if any, then pending."""
        return [self.applied, *pending_dates] if self.applied else list(pending_dates)

    def before(self, snapshots_df: DataFrame) -> DataFrame:
        """Union the newer snapshots with the stored rows, dated as of the last applied snapshot."""
        stored_df = self.read().withColumn(
            "snapshot_date", lit(self.applied).cast("date")
        )
        return snapshots_df.unionByName(stored_df, allowMissingColumns=True)

    def apply_snapshots(
        self, changes_df: DataFrame, metadata: Mapping[dt.date, dict]
    ) -> None:
        """Commit the changes that are ``effective`` on each date in ``metadata``, in order."""
        positioned_df = changes_df.withColumn("position", unix_date("effective"))
        self.apply_each(
            positioned_df, {(day - _EPOCH).days: meta for day, meta in metadata.items()}
        )


def merge_cases(
    history_df: DataFrame, warehouse: Warehouse, name: str = "merged_cases"
) -> DataFrame:
    """Merge pending snapshots into a cases table (insert, update, delete) and return the table."""
    keys = ["date", "district_id"]
    table = _SnapshotTable(warehouse, name, MERGED_CASES, keys)
    history_df = filter_snapshots_after(history_df, table.applied)
    if pending_dates := snapshot_dates(history_df):
        snapshots_df = table.before(build_cases_fact(history_df, ["snapshot_date"]))
        changes_df = build_merge_changes(
            snapshots_df, table.timeline(pending_dates), keys
        )
        table.apply_snapshots(changes_df, {day: {} for day in pending_dates})
    return table.read()


def version_vaccinations(
    history_df: DataFrame, warehouse: Warehouse, name: str = "vaccination_versions"
) -> DataFrame:
    """Apply pending snapshots to the vaccination facts as SCD Type 2 and return all versions."""
    keys = ["vaccination_date", "district_id"]
    table = _SnapshotTable(warehouse, name, VACCINATION_VERSIONS, [*keys, "valid_from"])
    history_df = filter_snapshots_after(history_df, table.applied)
    if pending_dates := snapshot_dates(history_df):
        snapshots_df = table.before(
            build_vaccinations_fact(history_df, ["snapshot_date"])
        )
        changes_df = build_scd2_changes(
            snapshots_df, table.timeline(pending_dates), keys
        )
        table.apply_snapshots(changes_df, {day: {} for day in pending_dates})
    return table.read()


def update_vaccination_records(
    history_df: DataFrame,
    warehouse: Warehouse,
    name: str = "vaccination_records",
    min_percent: int = 0,
) -> DataFrame:
    """Reconcile the stored vaccination records using the ordered consistency rules; return them.

    A record missing from a snapshot is withdrawn. A snapshot with fewer than ``min_percent``
    percent of the last complete snapshot's records is incomplete: it upserts records but withdraws
    none. Incomplete snapshots are logged and listed under the metadata key ``<name>.held_back``.
    """
    table = _SnapshotTable(warehouse, name, VACCINATION_RECORDS, RECORD_KEYS)
    records_df = materialize(
        aggregate_vaccination_records(filter_snapshots_after(history_df, table.applied))
    )
    counts = dict(sorted(records_df.groupBy("snapshot_date").count().collect()))
    if counts:
        baseline_key = f"{name}.complete_size"
        incomplete_key = f"{name}.held_back"
        baseline = warehouse.note(baseline_key, 0)
        incomplete = warehouse.note(incomplete_key, [])
        complete, metadata = [], {}
        for day, count in counts.items():
            if is_complete(count, baseline, min_percent):
                baseline = count
                complete.append(day)
            else:
                incomplete = [*incomplete, str(day)]
                log.warning(
                    "snapshot %s has %d of %d records: none withdrawn",
                    day,
                    count,
                    baseline,
                )
            metadata[day] = {baseline_key: baseline, incomplete_key: incomplete}
        changes_df = build_reconciliation_changes(
            table.before(records_df), table.timeline(counts), complete
        )
        table.apply_snapshots(changes_df, metadata)
    return table.read()
