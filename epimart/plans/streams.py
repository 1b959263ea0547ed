"""Entry points that run a streaming query over all available data and return its target table.

Rerunning with the same ``warehouse_dir`` resumes the query and processes only new files.
``files_per_batch`` limits the size of each micro-batch, and so the work between commits.
"""

from pyspark.sql import DataFrame, SparkSession

from epimart.plans.inputs import StarSchema
from epimart.sources.deliveries import DeliveryReader
from epimart.storage.warehouse import Warehouse
from epimart.streaming import intake, live_facts, live_reports

FILES_PER_BATCH = 1000


def stream_case_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Stage incoming JSON lines by snapshot date, quarantining invalid lines instead of failing."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = DeliveryReader(spark, data_dir).stream("case_lines", files_per_batch)
    intake.start_case_intake(lines, warehouse).awaitTermination()
    return intake.summarize_intake(warehouse)


def stream_cases_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert records into the cases fact table, correcting rolling sums for late-arriving data."""
    warehouse = Warehouse(spark, warehouse_dir)
    records = DeliveryReader(spark, data_dir).stream("staging_cases", files_per_batch)
    live_facts.start_cases_upsert(records, warehouse).awaitTermination()
    return live_facts.get_live_cases_table(warehouse).read()


def stream_snapshot_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Refresh the vaccinations fact table so that it always reflects the latest snapshot."""
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = DeliveryReader(spark, data_dir).stream(
        "vaccination_history", files_per_batch
    )
    live_facts.start_snapshot_refresh(snapshots, warehouse).awaitTermination()
    return live_facts.read_live_vaccinations(warehouse)


def stream_incidence_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 100,
    files_per_batch: int = FILES_PER_BATCH,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Maintain alerts for the districts and days whose seven-day incidence reaches the threshold."""
    warehouse = Warehouse(spark, warehouse_dir)
    records = DeliveryReader(spark, data_dir).stream("staging_cases", files_per_batch)
    districts = StarSchema(spark, data_dir).districts()
    live_reports.start_incidence_alerts(
        records, districts, warehouse, threshold
    ).awaitTermination()
    return live_reports.get_incidence_alerts_table(warehouse).read()


def stream_weekly_cases_and_doses(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Maintain weekly totals per district from the case and vaccination streams."""
    warehouse = Warehouse(spark, warehouse_dir)
    reader = DeliveryReader(spark, data_dir)
    cases = reader.stream("staging_cases", files_per_batch)
    doses = reader.stream("staging_vaccinations", files_per_batch)
    live_reports.start_weekly_totals(cases, doses, warehouse).awaitTermination()
    return live_reports.get_weekly_totals_table(warehouse).read()
