"""Case and vaccination pipelines that land a snapshot, stage it and build a fact table."""

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from posixpath import dirname
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, isnull, lit, when

from epimart.functions.frames import first_matching_label
from epimart.jobs import tables
from epimart.jobs.outcome import (
    JobResult,
    TableSpec,
    Step,
    finalize_job,
    write_valid_rows,
)
from epimart.operators.facts import checked_cases, checked_vaccinations
from epimart.runtime import create_local_df, repartition_for_parsing
from epimart.schemas import columns
from epimart.sources.archives import unpack_archives
from epimart.sources.case_lines import parse_case_lines
from epimart.sources.deliveries import DeliveryReader
from epimart.sources.links import get_latest_links
from epimart.sources.text_files import read_lines
from epimart.sources.vaccination_lines import parse_vaccination_lines
from epimart.storage.files import Folder
from epimart.storage.landing import (
    CASE_FEED,
    VACCINATION_FEED,
    Feed,
    land_files,
    land_lines,
)
from epimart.storage.warehouse import Version, Warehouse

StepRunner = Callable[[str, Callable[[], Step]], Step]


@dataclass(frozen=True)
class PipelineRun:
    """Step results for one pipeline and date. Errors block publishing, but later steps still run."""

    lane: "Lane"
    landed: Step
    staged: Step = Step()
    built: Step = Step()

    def failures(self) -> list[str]:
        """Return one failure message per step and error type."""
        return [
            *self.landed.failures(self.lane.feed.prefix),
            *self.staged.failures(self.lane.staging.table),
            *self.built.failures(self.lane.fact.table),
        ]

    def status(self) -> str:
        """Return the status code of the first failure, or 'ok'."""
        if self.landed.faults.keys() - {"damaged_archive"}:
            return "no_file"
        if self.landed.faults:
            return "damaged_archive"
        if self.staged.faults:
            return "bad_line"
        return "bad_row" if self.built.faults else "ok"

    def is_staged(self) -> bool:
        """Return whether the full snapshot was staged. Its rows may still fail the build step."""
        return not (self.landed.faults or self.staged.faults)

    def is_built(self) -> bool:
        """Return whether the fact table was built with no errors in any step."""
        return self.built.version is not None and not self.failures()


class Lane(ABC):
    """Base class for a pipeline with its delivery reader, landing zone and warehouse."""

    feed: Feed
    lines_table: str
    history_table: str
    staging: TableSpec
    fact: TableSpec

    def __init__(
        self, deliveries: DeliveryReader, warehouse: Warehouse, landing: Folder
    ) -> None:
        self.deliveries = deliveries
        self.warehouse = warehouse
        self.landing = landing
        self.spark = warehouse.spark
        self.name = self.fact.table

    @abstractmethod
    def land(self, days: Sequence[dt.date]) -> dict[dt.date, Step]:
        """Ingest the source snapshots for ``days`` into the landing zone in a single pass."""

    @abstractmethod
    def _parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse and validate raw lines into staging rows."""

    @abstractmethod
    def _aggregate(self, staged_df: DataFrame) -> DataFrame:
        """Validate and aggregate staged records into fact rows."""

    def land_delivered_lines(self, days: Sequence[dt.date]) -> dict[dt.date, Step]:
        """Land snapshots delivered as text files or as a table of lines."""
        if (files := self.deliveries.files_of(self.lines_table, days)) is not None:
            landed_keys, corrupt_counts = land_files(self.landing, self.feed, files)
        else:
            lines_df = self.deliveries.lines_of(self.lines_table, days)
            landed_keys, corrupt_counts = (
                land_lines(self.landing, {self.feed: lines_df}),
                {},
            )
        steps = {
            day: (
                Step(row_count=1)
                if self.feed.key(day) in landed_keys
                else Step({"no_file": 1})
            )
            for day in days
        }
        return steps | {
            day: Step({"damaged_archive": n}) for day, n in corrupt_counts.items()
        }

    def stage(self, day: dt.date, landed: Step) -> Step:
        """Parse and validate every landed line and write a new staging table version."""
        if landed.row_count:
            path = self.landing.path(landed.draft or self.feed.key(day))
            lines_df = read_lines(self.spark, path, skip_headers=self.feed.has_header)
        else:
            lines_df = create_local_df(self.spark, [], columns(line_text="string"))
        partition_spec = replace(
            self.staging, table=f"{self.staging.table}/snapshot_date={day}"
        )
        return write_valid_rows(self.warehouse, self._parse(lines_df), partition_spec)

    def build(self, staged: Step) -> Step:
        """Aggregate the staged records into a new fact table version."""
        staged_df = self.warehouse.scan(staged.version)
        return write_valid_rows(self.warehouse, self._aggregate(staged_df), self.fact)

    def run(
        self, day: dt.date, run_step: StepRunner = lambda name, func: func()
    ) -> PipelineRun:
        """Run the land, stage and build steps for one day via ``run_step``, without publishing."""
        landed = run_step(f"{self.name}.land", lambda: self.land([day])[day])
        staged = run_step(f"{self.name}.stage", lambda: self.stage(day, landed))
        built = run_step(f"{self.name}.build", lambda: self.build(staged))
        return PipelineRun(self, landed, staged, built)

    def publish(
        self,
        day: dt.date,
        run: PipelineRun,
        notes: Mapping[str, Any] | None = None,
        serve: bool = True,
    ) -> None:
        """Commit the history, staging and fact table versions whose steps succeeded.

        If ``serve`` is false, only the history table is updated. Use this to backfill a snapshot
        older than the one being served.
        """
        versions, notes = {}, dict(notes or {})
        history_version = self.warehouse.version(self.history_table)
        if run.is_staged():
            versions[self.history_table] = self._with_snapshot(
                history_version, run.staged.version
            )
            if serve:
                versions[self.staging.table] = run.staged.version
        if serve and run.is_built():
            versions[self.fact.table] = run.built.version
            notes[f"{self.name}.run_date"] = str(day)
        self.warehouse.publish(
            versions, notes, expecting={self.history_table: history_version}
        )

    def served_date(self) -> dt.date | None:
        """Return the run date of this pipeline's last published fact table, if any."""
        date_str = self.warehouse.note(f"{self.name}.run_date")
        return dt.date.fromisoformat(date_str) if date_str else None

    def _with_snapshot(self, history: Version | None, staged: Version) -> Version:
        """Return a history version that includes the staged snapshot.

        The history table references one staged folder per date, so no data is copied.
        """
        folders_by_date = {
            dirname(folder): folder for folder in staged.after(history).folders
        }
        history_columns = {"snapshot_date": "date"} | staged.columns
        return Version(
            sorted(folders_by_date.values()), history_columns, base=self.staging.table
        )


class CasePipeline(Lane):
    """Pipeline for case snapshots: JSON Lines archives linked from each publisher's index page."""

    feed = CASE_FEED
    lines_table = "case_lines"
    history_table = "case_history"
    staging = tables.STAGING_CASES
    fact = tables.CASES

    def land(self, days: Sequence[dt.date]) -> dict[dt.date, Step]:
        """Extract the selected archives and record the status of each in ``case_deliveries``.

        An incomplete snapshot never overwrites one that has already landed. It is staged from its
        draft folder instead.
        """
        draft_dir = self.landing.draft()
        status_df = self._unpack(days, draft_dir)
        weight = when(isnull("url"), col("pages")).otherwise(1)
        counts = {day: {} for day in days}
        for day, status, n in (
            status_df.groupBy("run_date", "status").agg(F.sum(weight)).collect()
        ):
            counts[day]["row_count" if status == "ok" else status] = n

        steps = {day: Step.measured(counts[day] or {"no_file": 1}) for day in days}
        for day, step in steps.items():
            if step.faults and self.landing.exists(self.feed.key(day)):
                steps[day] = replace(step, draft=f"{draft_dir}/{day}")
            elif step.row_count:
                self.landing.swap_in(f"{draft_dir}/{day}", self.feed.key(day))
        return steps

    def _unpack(self, days: Sequence[dt.date], draft_dir: str) -> DataFrame:
        """Extract each day's selected archives under ``draft_dir`` and publish their ``status``."""
        for day in days:
            self.landing.create(f"{draft_dir}/{day}")
        urls_df = self._choose(days)
        target = concat(
            lit(f"{self.landing.uri(draft_dir)}/"), col("run_date").cast("string")
        )
        error_conditions = {
            "page_without_link": isnull("url"),
            "missing_archive": isnull("status"),
            "damaged_archive": col("status") != "ok",
        }
        # Selected URLs contain their date, so other dates' payloads can be dropped before the join.
        date_filter = col("url").rlike("|".join(map(str, days)))
        links_df = urls_df.drop("pages")
        with self.deliveries.archive_files(
            self.landing, links_df, date_filter
        ) as files:
            joined_df = urls_df.join(
                unpack_archives(files, target), ["run_date", "url"], "left"
            )
            status_df = joined_df.withColumn(
                "status", first_matching_label(error_conditions, otherwise="ok")
            )
            return self.warehouse.replace("case_deliveries", status_df)

    def _choose(self, days: Sequence[dt.date]) -> DataFrame:
        """Select the distinct archive URLs per day. The null URL row counts pages without a link.

        The result is written out so that Spark has accurate size statistics. If it is small enough
        to broadcast, the archives are filtered map-side and no payload is shuffled.
        """
        links_df = get_latest_links(
            repartition_for_parsing(self.deliveries.read("index_pages")),
            min(days),
            max(days),
        )
        urls_df = (
            links_df.filter(col("run_date").isin(*days))
            .groupBy("run_date", col("href").alias("url"))
            .agg(count("*").alias("pages"))
        )
        return self.warehouse.scan(self.warehouse.write("chosen_archives", urls_df))

    def _parse(self, lines_df: DataFrame) -> DataFrame:
        return parse_case_lines(lines_df)

    def _aggregate(self, staged_df: DataFrame) -> DataFrame:
        return checked_cases(staged_df)


class VaccinationPipeline(Lane):
    """Pipeline for vaccination snapshots: delimited files with a header row."""

    feed = VACCINATION_FEED
    lines_table = "vaccination_lines"
    history_table = "vaccination_history"
    staging = tables.STAGING_VACCINATIONS
    fact = tables.VACCINATIONS

    def land(self, days: Sequence[dt.date]) -> dict[dt.date, Step]:
        """Land each day's delivered files unchanged."""
        return self.land_delivered_lines(days)

    def _parse(self, lines_df: DataFrame) -> DataFrame:
        return parse_vaccination_lines(lines_df)

    def _aggregate(self, staged_df: DataFrame) -> DataFrame:
        return checked_vaccinations(staged_df)


def load_staging(pipeline: Lane, job_name: str, day: dt.date) -> JobResult:
    """Overwrite the pipeline's staging table with one day's lines if all of them are valid."""
    landed = pipeline.land_delivered_lines([day])[day]
    run = PipelineRun(pipeline, landed, pipeline.stage(day, landed))
    pipeline.publish(day, run)
    return finalize_job(
        pipeline.warehouse,
        job_name,
        pipeline.warehouse.scan(run.staged.version),
        run.failures(),
    )


def load_fact(pipeline: Lane, job_name: str, day: dt.date) -> JobResult:
    """Run a pipeline for one day. The result holds the fact rows built from all valid records."""
    run = pipeline.run(day)
    pipeline.publish(day, run)
    return finalize_job(
        pipeline.warehouse,
        job_name,
        pipeline.warehouse.scan(run.built.version),
        run.failures(),
    )
