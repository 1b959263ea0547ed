"""Validated table writes and job status reporting."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, expr

from epimart.functions.frames import alias_columns
from epimart.functions.measures import sum_where
from epimart.operators.records import filter_valid
from epimart.runtime import create_local_df
from epimart.schemas import columns
from epimart.storage.warehouse import Version, Warehouse

log = logging.getLogger(__name__)

_LAST_RUN_PREFIX = "last_run."


@dataclass(frozen=True)
class TableSpec:
    """Target table, output columns and write metrics for a validated DataFrame.

    ``total`` and ``weight`` are SQL expressions: a valid row's contribution to the control total,
    and the number of source records that a rejected row represents.
    """

    table: str
    columns: Sequence[str]
    reasons: Sequence[str]
    total: str = "0"
    weight: str = "1"

    def metrics(self) -> dict[str, Column]:
        """Return aggregate expressions for the metrics that :meth:`Step.measured` expects."""
        reason = col("reason")
        return {
            "row_count": count_if(reason.isNull()),
            "total": sum_where(reason.isNull(), expr(self.total)),
            **{
                name: sum_where(reason == name, expr(self.weight))
                for name in self.reasons
            },
        }


@dataclass(frozen=True)
class Step:
    """Metrics and output of one pipeline step. ``faults`` holds error counts by reason.

    ``draft`` is the location of landed files that were not promoted to their snapshot's key.
    """

    faults: dict[str, int] = field(default_factory=dict)
    row_count: int = 0
    total: int = 0
    version: Version | None = None
    draft: str | None = None

    @classmethod
    def measured(
        cls, metrics: Mapping[str, Any], version: Version | None = None
    ) -> "Step":
        """Create a step result from a row count, a control total and error counts."""
        counts = {name: count for name, count in metrics.items() if count}
        return cls(counts, counts.pop("row_count", 0), counts.pop("total", 0), version)

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> "Step":
        """Deserialize a step result from the output of ``dataclasses.asdict``."""
        return cls(
            **{**data, "version": data["version"] and Version(**data["version"])}
        )

    def failures(self, prefix: str) -> list[str]:
        """Return one failure message per error type."""
        return [
            f"{prefix}: {count} x {reason}" for reason, count in self.faults.items()
        ]


class JobFailed(RuntimeError):
    """Raised when a job fails. ``result`` holds the failure messages and the valid rows."""

    def __init__(self, result: "JobResult") -> None:
        super().__init__("; ".join(result.failures))
        self.result = result


@dataclass(frozen=True)
class JobResult:
    """A job's output rows and failure messages. The rows are available even if the job failed."""

    rows: DataFrame
    failures: list[str]

    def deliver(self, strict: bool) -> DataFrame:
        """Return the rows, or raise :class:`JobFailed` if the job failed and ``strict`` is set."""
        if strict and self.failures:
            raise JobFailed(self)
        return self.rows


def write_valid_rows(
    warehouse: Warehouse, validated_df: DataFrame, spec: TableSpec
) -> Step:
    """Write valid rows as an unpublished version and count rejected rows in the same pass.

    Metrics are collected in the write tasks, so they stay exact when tasks are retried.
    """
    observation = Observation()
    valid_df = filter_valid(
        validated_df.observe(observation, *alias_columns(spec.metrics()))
    ).select(*spec.columns)
    version = warehouse.write(spec.table, valid_df)
    return Step.measured(observation.get, version)


def replace_table_if_valid(
    warehouse: Warehouse, job_name: str, validated_df: DataFrame, spec: TableSpec
) -> JobResult:
    """Overwrite a table with ``validated_df`` only if every row is valid."""
    step = write_valid_rows(warehouse, validated_df, spec)
    valid_df = warehouse.scan(step.version)
    return finalize_job(
        warehouse,
        job_name,
        valid_df,
        step.failures(spec.table),
        {spec.table: step.version},
    )


def finalize_job(
    warehouse: Warehouse,
    job_name: str,
    result_df: DataFrame,
    failures: list[str],
    versions: Mapping[str, Version] | None = None,
) -> JobResult:
    """Record a job's final status. On success, publish ``versions`` in the same commit."""
    for failure in failures:
        log.error("%s failed: %s", job_name, failure)
    record = {"status": "failed" if failures else "ok", "failures": failures}
    warehouse.publish(
        {} if failures else versions or {}, {_LAST_RUN_PREFIX + job_name: record}
    )
    return JobResult(result_df, failures)


def get_last_run(warehouse: Warehouse, job_name: str) -> dict | None:
    """Return the ``status`` and ``failures`` of a job's most recent run in this warehouse."""
    return warehouse.note(_LAST_RUN_PREFIX + job_name)


def get_last_runs(warehouse: Warehouse) -> DataFrame:
    """Return the latest status of each job that has run in this warehouse, one row per job."""
    rows = [
        (
            key.removeprefix(_LAST_RUN_PREFIX),
            record["status"],
            "; ".join(record["failures"]),
        )
        for key, record in warehouse.notes().items()
        if key.startswith(_LAST_RUN_PREFIX)
    ]
    schema = columns(job="string", status="string", failures="string")
    return create_local_df(warehouse.spark, rows, schema)
