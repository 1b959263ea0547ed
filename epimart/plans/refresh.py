"""Entry points that initialize, rebuild and validate the star schema."""

import datetime as dt
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epimart import schemas
from epimart.jobs import tables
from epimart.jobs.backfill import backfill
from epimart.jobs.checks import get_failure_messages, run_checks
from epimart.jobs.daily import refresh
from epimart.jobs.lanes import CasePipeline, VaccinationPipeline, load_fact
from epimart.jobs.outcome import finalize_job, replace_table_if_valid
from epimart.jobs.run_log import RunStopped
from epimart.jobs.setup import initialize
from epimart.operators.facts import checked_cases, checked_vaccinations
from epimart.operators.gates import CHECKS_SCHEMA, Thresholds
from epimart.plans.inputs import (
    FIRST_RUN_DATE,
    LAST_RUN_DATE,
    StarSchema,
    read_input_table,
    open_stores,
)
from epimart.runtime import create_local_df
from epimart.sources.deliveries import DeliveryReader
from epimart.storage.warehouse import Warehouse


def init_districts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the districts dimension from the population workbook; create empty staging tables."""
    sheet = read_input_table(spark, data_dir, "district_sheet")
    return initialize(sheet, *open_stores(spark, warehouse_dir, landing_dir)).deliver(
        strict
    )


def build_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the cases fact table from staging: daily cases per district and their rolling sum."""
    validated = checked_cases(read_input_table(spark, data_dir, "staging_cases"))
    warehouse = Warehouse(spark, warehouse_dir)
    return replace_table_if_valid(
        warehouse, "build_cases", validated, tables.CASES
    ).deliver(strict)


def build_vaccinations(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the vaccinations fact table from staging: daily doses of each kind per district."""
    validated = checked_vaccinations(
        read_input_table(spark, data_dir, "staging_vaccinations")
    )
    warehouse = Warehouse(spark, warehouse_dir)
    result = replace_table_if_valid(
        warehouse, "build_vaccinations", validated, tables.VACCINATIONS
    )
    return result.deliver(strict)


def quality_gates(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Thresholds = Thresholds(),
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run minimum size and null checks on the dimension and both fact tables."""
    star = StarSchema(spark, data_dir, unpublished_as_empty=True)
    checks = run_checks(star.districts(), star.cases(), star.vaccinations(), thresholds)
    checks_df = create_local_df(spark, checks, CHECKS_SCHEMA)
    warehouse = Warehouse(spark, warehouse_dir)
    return finalize_job(
        warehouse, "quality_gates", checks_df, get_failure_messages(checks)
    ).deliver(strict)


def daily_case_load(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date = LAST_RUN_DATE,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    release_copies: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Find, extract and stage the day's latest case archives, then rebuild the cases fact table."""
    reader = DeliveryReader(spark, data_dir, release_copies)
    pipeline = CasePipeline(reader, *open_stores(spark, warehouse_dir, landing_dir))
    return load_fact(pipeline, "daily_case_load", run_date).deliver(strict)


def daily_vaccination_load(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date = LAST_RUN_DATE,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Land and stage the day's vaccination files, then rebuild the vaccinations fact table."""
    pipeline = VaccinationPipeline(
        DeliveryReader(spark, data_dir), *open_stores(spark, warehouse_dir, landing_dir)
    )
    return load_fact(pipeline, "daily_vaccination_load", run_date).deliver(strict)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date = LAST_RUN_DATE,
    thresholds: Thresholds = Thresholds(),
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    take_over: bool = False,
    release_copies: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run the daily job: load both snapshots, rebuild facts, validate all tables and summarize."""
    reader = DeliveryReader(spark, data_dir, release_copies)
    io_args = (reader, *open_stores(spark, warehouse_dir, landing_dir))
    return refresh(*io_args, run_date, thresholds, take_over=take_over).deliver(strict)


def daily_refresh_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier_date: dt.date = FIRST_RUN_DATE,
    run_date: dt.date = LAST_RUN_DATE,
    stop_before: str = "vaccinations.build",
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Test failure recovery: interrupt and restart the daily job, then return both fact tables.

    The warehouse is first seeded from ``earlier_date``, so that any stale or duplicate rows caused
    by the interruption show up in the result.
    """
    warehouse, landing_zone = open_stores(spark, warehouse_dir, landing_dir)
    io_args = (DeliveryReader(spark, data_dir), warehouse, landing_zone)
    refresh(*io_args, earlier_date)
    with suppress(RunStopped):
        refresh(*io_args, run_date, stop_before=stop_before)
    refresh(*io_args, run_date)

    cases, vaccinations = (
        warehouse.read_or_empty(name, schema).select(lit(name).alias("table_name"), "*")
        for name, schema in (
            ("cases", schemas.CASES),
            ("vaccinations", schemas.VACCINATIONS),
        )
    )
    aligned_vaccinations = vaccinations.withColumnRenamed("vaccination_date", "date")
    return cases.unionByName(aligned_vaccinations, allowMissingColumns=True)


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: dt.date = FIRST_RUN_DATE,
    last_date: dt.date = LAST_RUN_DATE,
    retry_failed: bool = False,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    take_over: bool = False,
    release_copies: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Backfill a range of run dates: load every valid snapshot and record why the others fail."""
    reader = DeliveryReader(spark, data_dir, release_copies)
    io_args = (reader, *open_stores(spark, warehouse_dir, landing_dir))
    return backfill(*io_args, first_date, last_date, retry_failed, take_over).deliver(
        strict
    )
