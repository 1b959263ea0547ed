"""Daily refresh job: load the dimension and both fact tables concurrently, then validate them."""

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from epimart.jobs.checks import get_failure_messages, run_checks
from epimart.jobs.lanes import CasePipeline, Lane, VaccinationPipeline
from epimart.jobs.outcome import JobResult, Step, finalize_job
from epimart.jobs.run_log import Lease, RunActive, RunLog, RunStopped
from epimart.jobs.setup import (
    STAGING_SCHEMAS,
    create_empty_staging,
    prepare_districts,
    get_published_districts,
)
from epimart.operators.gates import Thresholds
from epimart.runtime import run_concurrently, create_local_df
from epimart.schemas import columns
from epimart.sources.deliveries import DeliveryReader
from epimart.storage.files import Folder
from epimart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = columns(
    table_name="string",
    loaded="boolean",
    row_count="bigint",
    total="bigint",
    min_rows="bigint",
    passed="boolean",
)


@dataclass(frozen=True)
class _LoadResult:
    """The result of loading one table."""

    table: str
    step: Step
    failures: list[str]
    crashed: bool = False


def refresh(
    reader: DeliveryReader,
    warehouse: Warehouse,
    landing: Folder,
    run_date: dt.date,
    thresholds: Thresholds = Thresholds(),
    stop_before: str | None = None,
    take_over: bool = False,
) -> JobResult:
    """Load one day's snapshots, rebuild both fact tables and validate all three tables.

    Each table is published as soon as its own load succeeds, independently of the others. The
    checks run only if all loads succeed; a failed check fails the run but rolls nothing back. An
    interrupted run resumes after its last completed step. ``stop_before`` deliberately interrupts
    the run before a step such as ``vaccinations.build``.
    """
    with Lease(warehouse, take_over) as lease:
        run_log = RunLog(warehouse, run_date, stop_before)

        def load_districts() -> _LoadResult:
            step = run_log.step(
                "districts",
                lambda: _load_or_reuse_districts(reader, warehouse, landing),
            )
            if not step.faults:
                lease.renew()
                warehouse.publish({"districts": step.version})
            return _LoadResult("districts", step, step.failures("districts"))

        def load_fact(pipeline: Lane) -> _LoadResult:
            run = pipeline.run(run_date, run_log.step)
            lease.renew()
            pipeline.publish(run_date, run)
            return _LoadResult(pipeline.name, run.built, run.failures())

        pipelines = [
            cls(reader, warehouse, landing)
            for cls in (CasePipeline, VaccinationPipeline)
        ]
        tasks = [partial(_try_load, "districts", load_districts)]
        tasks += [partial(_try_load, p.name, partial(load_fact, p)) for p in pipelines]
        loads = list(run_concurrently(warehouse.spark, tasks))

        if missing := [
            name for name in STAGING_SCHEMAS if warehouse.version(name) is None
        ]:
            warehouse.publish(create_empty_staging(warehouse, missing))
        result = _check_and_report(warehouse, loads, thresholds)
        if not any(load.crashed for load in loads):
            run_log.finish()
        return result


def _load_or_reuse_districts(
    reader: DeliveryReader, warehouse: Warehouse, landing: Folder
) -> Step:
    """Load the district workbook if present, otherwise reuse the published dimension.

    The workbook rarely changes, so it need not be delivered again once it has been loaded.
    """
    if reader.has("district_sheet"):
        return prepare_districts(reader.read("district_sheet"), warehouse, landing)
    return get_published_districts(warehouse)


def _try_load(table: str, load: Callable[[], _LoadResult]) -> _LoadResult:
    """Run a load, reporting unexpected exceptions as failures so the other loads can finish."""
    try:
        return load()
    except (RunActive, RunStopped):
        raise
    except Exception as error:
        log.exception("loading %s crashed", table)
        return _LoadResult(table, Step(), [f"{table}: {error}"], crashed=True)


def _check_and_report(
    warehouse: Warehouse, loads: list[_LoadResult], thresholds: Thresholds
) -> JobResult:
    failures = [failure for load in loads for failure in load.failures]
    passed_by_check = {}
    if not failures:
        checks = run_checks(*(warehouse.read(load.table) for load in loads), thresholds)
        passed_by_check = {check.check_name: check.passed for check in checks}
        failures = get_failure_messages(checks)
    summary_rows = [
        (
            load.table,
            not load.failures,
            load.step.row_count,
            load.step.total,
            getattr(thresholds, f"{load.table}_rows"),
            passed_by_check.get(f"{load.table}_rows"),
        )
        for load in loads
    ]
    summary_df = create_local_df(warehouse.spark, summary_rows, _SUMMARY_SCHEMA)
    return finalize_job(warehouse, "daily_refresh", summary_df, failures)
