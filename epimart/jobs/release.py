"""Write-audit-publish: release both fact tables of a snapshot atomically."""

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, isnotnull, when

from epimart.jobs import tables
from epimart.jobs.outcome import TableSpec
from epimart.operators.facts import checked_cases, checked_vaccinations
from epimart.operators.records import filter_valid
from epimart.operators.snapshots import (
    is_complete,
    filter_snapshots_after,
    snapshot_dates,
)
from epimart.runtime import run_concurrently, create_local_df
from epimart.schemas import columns
from epimart.storage.warehouse import Version, Warehouse

_METADATA_KEY = "releases"
_DECISIONS_SCHEMA = columns(
    snapshot_date="date",
    case_rows="bigint",
    vaccination_rows="bigint",
    accepted="boolean",
    served_snapshot="date",
)


@dataclass(frozen=True)
class _ReleaseCandidate:
    """An unpublished fact table version for one snapshot."""

    version: Version | None = None
    row_count: int = 0
    has_bad_rows: bool = False


def release_snapshots(
    case_history: DataFrame,
    vaccination_history: DataFrame,
    warehouse: Warehouse,
    min_percent: int = 95,
) -> DataFrame:
    """Accept or reject each snapshot newer than the last audited one, and return all decisions.

    A snapshot is accepted if it has no invalid rows and each fact table has at least
    ``min_percent`` of its row count in the last accepted snapshot. Fact tables for all pending
    snapshots are built in one job per source. Each decision is then committed separately, together
    with any table versions it publishes.
    """
    decisions = warehouse.note(_METADATA_KEY, {})
    high_watermark = max(map(dt.date.fromisoformat, decisions), default=None)
    cases_df = filter_snapshots_after(case_history, high_watermark)
    vaccinations_df = filter_snapshots_after(vaccination_history, high_watermark)
    dates_df = cases_df.select("snapshot_date").union(
        vaccinations_df.select("snapshot_date")
    )
    days, case_candidates, vaccination_candidates = run_concurrently(
        warehouse.spark,
        [
            partial(snapshot_dates, dates_df),
            partial(
                _build_candidates, warehouse, cases_df, checked_cases, tables.CASES
            ),
            partial(
                _build_candidates,
                warehouse,
                vaccinations_df,
                checked_vaccinations,
                tables.VACCINATIONS,
            ),
        ],
    )
    for day in map(str, days):
        candidates = {
            "cases": case_candidates.get(day, _ReleaseCandidate()),
            "vaccinations": vaccination_candidates.get(day, _ReleaseCandidate()),
        }
        accepted = _passes_release_checks(candidates, decisions, min_percent)
        versions = {
            table: candidate.version
            for table, candidate in candidates.items()
            if accepted
        }
        decisions[day] = {
            "rows": {
                table: candidate.row_count for table, candidate in candidates.items()
            },
            "published": {
                table: asdict(version) for table, version in versions.items()
            },
        }
        warehouse.publish(versions, {_METADATA_KEY: decisions})
    return get_release_decisions(warehouse)


def get_release_decisions(warehouse: Warehouse) -> DataFrame:
    """Return every recorded release decision and the snapshot date served after it."""
    rows, served_date = [], None
    for date_str, decision in warehouse.note(_METADATA_KEY, {}).items():
        day = dt.date.fromisoformat(date_str)
        row_counts = decision["rows"]
        accepted = bool(decision["published"])
        served_date = day if accepted else served_date
        rows.append(
            (
                day,
                row_counts["cases"],
                row_counts["vaccinations"],
                accepted,
                served_date,
            )
        )
    return create_local_df(warehouse.spark, rows, _DECISIONS_SCHEMA)


def read_release(warehouse: Warehouse, table: str, snapshot_date: dt.date) -> DataFrame:
    """Read the fact table version that was released for ``snapshot_date``."""
    published = (
        warehouse.note(_METADATA_KEY, {}).get(str(snapshot_date), {}).get("published")
    )
    if not published:
        raise LookupError(f"no snapshot of {snapshot_date} was accepted")
    return warehouse.scan(Version(**published[table]))


def _passes_release_checks(
    candidates: Mapping[str, _ReleaseCandidate],
    decisions: Mapping[str, dict],
    min_percent: int,
) -> bool:
    accepted_counts = (
        entry["rows"] for entry in reversed(decisions.values()) if entry["published"]
    )
    baseline = next(accepted_counts, {})
    return all(
        not candidate.has_bad_rows
        and is_complete(candidate.row_count, baseline.get(table, 0), min_percent)
        for table, candidate in candidates.items()
    )


def _build_candidates(
    warehouse: Warehouse,
    history: DataFrame,
    check: Callable[..., DataFrame],
    rules: TableSpec,
) -> dict[str, _ReleaseCandidate]:
    """Write an unpublished fact table partition per snapshot and count the rows written."""
    observation = Observation()
    date_col = col("snapshot_date").cast("string")
    invalid_days_expr = collect_set(when(isnotnull("reason"), date_col)).alias("days")
    validated_df = check(history, ["snapshot_date"]).observe(
        observation, invalid_days_expr
    )
    valid_df = filter_valid(validated_df).select("snapshot_date", *rules.columns)
    table_version = warehouse.write(rules.table, valid_df, partition_by="snapshot_date")
    row_counts = warehouse.scan(table_version).groupBy(date_col).count().collect()
    versions = warehouse.partitions(table_version, by="snapshot_date")
    invalid_days = set(observation.get["days"])
    return {
        day: _ReleaseCandidate(versions[day], n, day in invalid_days)
        for day, n in row_counts
    }
