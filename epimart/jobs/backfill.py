"""Backfill job for a range of run dates."""

import datetime as dt
import logging
from functools import partial
from itertools import chain

from epimart.jobs.lanes import CasePipeline, Lane, PipelineRun, VaccinationPipeline
from epimart.jobs.outcome import JobResult, Step, finalize_job
from epimart.jobs.run_log import Lease
from epimart.runtime import run_concurrently, create_local_df
from epimart.schemas import columns
from epimart.sources.deliveries import DeliveryReader
from epimart.storage.files import Folder
from epimart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_OUTCOMES_SCHEMA = columns(
    run_date="date",
    lane="string",
    status="string",
    row_count="bigint",
    total="bigint",
    served_date="date",
)


def backfill(
    reader: DeliveryReader,
    warehouse: Warehouse,
    landing: Folder,
    start_date: dt.date,
    end_date: dt.date,
    retry_failed: bool = False,
    take_over: bool = False,
    max_concurrent_dates: int = 4,
) -> JobResult:
    """Run both pipelines for every date in the inclusive range that has no recorded outcome yet.

    The source tables are scanned once for all dates. Dates are then staged and built concurrently
    but committed in order, each together with its outcome. A fact table is never overwritten by an
    older snapshot. A date that raises in any step is recorded as 'error'; it does not block other
    dates, and the next backfill retries it.
    """
    if start_date > end_date:
        raise ValueError(f"the range {start_date} to {end_date} is empty")
    days = [
        start_date + dt.timedelta(n) for n in range((end_date - start_date).days + 1)
    ]
    pipelines = [
        cls(reader, warehouse, landing) for cls in (CasePipeline, VaccinationPipeline)
    ]
    with Lease(warehouse, take_over) as lease:
        shared_args = (days, retry_failed, lease, max_concurrent_dates)
        tasks = [
            partial(_backfill_pipeline, pipeline, *shared_args)
            for pipeline in pipelines
        ]
        rows = list(chain.from_iterable(run_concurrently(warehouse.spark, tasks)))
    failures = [
        f"{name} {day}: {status}" for day, name, status, *_ in rows if status != "ok"
    ]
    report_df = create_local_df(warehouse.spark, rows, _OUTCOMES_SCHEMA)
    return finalize_job(warehouse, "snapshot_backfill", report_df, failures)


def _backfill_pipeline(
    lane: Lane, days: list[dt.date], retry_failed: bool, lease: Lease, at_once: int
) -> list[tuple]:
    metadata_key = f"{lane.name}.backfill"
    outcomes = lane.warehouse.note(metadata_key, {})
    processed = {
        day
        for day, outcome in outcomes.items()
        if outcome["status"] == "ok"
        or not (retry_failed or outcome["status"] == "error")
    }
    pending = [day for day in days if str(day) not in processed]
    landed = _land_batch(lane, pending)
    tasks = [partial(_try_run_date, lane, day, landed.get(day)) for day in pending]
    for run, day in zip(run_concurrently(lane.spark, tasks, at_once), pending):
        lease.renew()
        if run is None:
            outcomes[str(day)] = {"status": "error"}
            lane.warehouse.publish({}, {metadata_key: outcomes})
        else:
            outcomes[str(day)] = _summarize_run(run)
            lane.publish(
                day,
                run,
                {metadata_key: outcomes},
                serve=day >= (lane.served_date() or day),
            )
    return [_build_report_row(lane, day, outcomes) for day in days]


def _land_batch(lane: Lane, days: list[dt.date]) -> dict[dt.date, Step]:
    """Land all dates in one pass. On error, return ``{}`` so each date is retried individually."""
    try:
        return lane.land(days) if days else {}
    except Exception:
        log.exception("landing %s for all dates at once crashed", lane.name)
        return {}


def _try_run_date(lane: Lane, day: dt.date, landed: Step | None) -> PipelineRun | None:
    """Run the pipeline for one date up to the first failed step; return None on an exception."""
    try:
        landed = landed or lane.land([day])[day]
        if landed.faults:
            return PipelineRun(lane, landed)
        staged = lane.stage(day, landed)
        return PipelineRun(
            lane, landed, staged, Step() if staged.faults else lane.build(staged)
        )
    except Exception:
        log.exception("backfilling %s for %s crashed", lane.name, day)
        return None


def _summarize_run(run: PipelineRun) -> dict:
    if run.failures():
        return {"status": run.status(), "failures": run.failures()}
    return {"status": "ok", "row_count": run.built.row_count, "total": run.built.total}


def _build_report_row(lane: Lane, day: dt.date, outcomes: dict[str, dict]) -> tuple:
    outcome = outcomes[str(day)]
    ok_dates = (
        dt.date.fromisoformat(d)
        for d, entry in outcomes.items()
        if entry["status"] == "ok"
    )
    served = max((ok_date for ok_date in ok_dates if ok_date <= day), default=None)
    return (
        day,
        lane.name,
        outcome["status"],
        outcome.get("row_count"),
        outcome.get("total"),
        served,
    )
