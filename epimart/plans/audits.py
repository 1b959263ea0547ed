"""Entry points for data quality audits of the source feeds, staging tables and fact tables."""

from pyspark.sql import DataFrame, SparkSession

from epimart.operators import estimates, fact_audits, feed_audits, staging_audits
from epimart.plans.inputs import StarSchema, read_input_table
from epimart.runtime import repartition_for_parsing
from epimart.sources.deliveries import DeliveryReader
from epimart.storage.warehouse import Warehouse


def case_line_rejects(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine JSON lines that would fail the case load or fact build, with the reason."""
    rejects = feed_audits.offending_case_lines(
        repartition_for_parsing(read_input_table(spark, data_dir, "case_lines"))
    )
    return Warehouse(spark, warehouse_dir).replace(
        "case_line_rejects", rejects, "snapshot_date"
    )


def archive_line_rejects(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine archived lines that would fail the case pipeline, with their source URL."""
    rejects = feed_audits.find_invalid_archive_lines(
        DeliveryReader(spark, data_dir).archives()
    )
    return Warehouse(spark, warehouse_dir).replace("archive_line_rejects", rejects)


def vaccination_line_rejects(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine lines that would fail the vaccination load or fact build, with the reason."""
    lines = repartition_for_parsing(
        read_input_table(spark, data_dir, "vaccination_lines")
    )
    rejects = feed_audits.find_invalid_vaccination_lines(lines)
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.replace("vaccination_line_rejects", rejects, "snapshot_date")


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count JSON keys per case snapshot to detect schema drift that would load as nulls."""
    return feed_audits.count_json_keys(
        repartition_for_parsing(read_input_table(spark, data_dir, "case_lines"))
    )


def archive_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare archive links with stored archives to check that old snapshots are available."""
    reader = DeliveryReader(spark, data_dir)
    pages = repartition_for_parsing(reader.read("index_pages"))
    archives = reader.archives()
    return feed_audits.check_archive_availability(
        pages, archives, reader.archive_address
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of both staging tables: nulls, distinct values and oversized strings."""
    case_profile, vaccination_profile = (
        staging_audits.profile_columns(read_input_table(spark, data_dir, table), table)
        for table in ("staging_cases", "staging_vaccinations")
    )
    return case_profile.union(vaccination_profile)


def staging_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion outcomes for staged dates and district ids, with example failures."""
    return staging_audits.summarize_conversions(
        read_input_table(spark, data_dir, "staging_cases"),
        read_input_table(spark, data_dir, "staging_vaccinations"),
    )


def vaccination_dose_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all staged doses as counted in a known district or excluded, with the reason."""
    star = StarSchema(spark, data_dir)
    return staging_audits.reconcile_doses(
        star.read("staging_vaccinations"), star.districts()
    )


def repeated_case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate case records and the number of cases they overcount."""
    return staging_audits.find_duplicate_records(
        read_input_table(spark, data_dir, "staging_cases")
    )


def district_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case records per district whose name or state code conflicts with the district id."""
    return staging_audits.find_label_conflicts(
        read_input_table(spark, data_dir, "staging_cases")
    )


def unmatched_district_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find district ids missing from the dimension or a fact table, and the volume affected."""
    star = StarSchema(spark, data_dir)
    return fact_audits.find_unmatched_keys(
        star.cases(), star.vaccinations(), star.districts()
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a district is missing from a fact table."""
    star = StarSchema(spark, data_dir)
    case_gaps = fact_audits.find_reporting_gaps(star.cases(), "cases", "date")
    vaccination_gaps = fact_audits.find_reporting_gaps(
        star.vaccinations(), "vaccinations", "vaccination_date"
    )
    return case_gaps.union(vaccination_gaps)


def case_count_spikes(
    spark: SparkSession, data_dir: str, *, lookback: int = 14, factor: float = 5
) -> DataFrame:
    """Detect daily district counts far above their recent baseline, such as reporting backlogs."""
    return fact_audits.detect_case_spikes(
        StarSchema(spark, data_dir).cases(), lookback, factor
    )


def approx_fact_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fact table sizes per snapshot as an early warning for the size checks."""
    return estimates.estimate_fact_sizes(
        read_input_table(spark, data_dir, "case_history"),
        read_input_table(spark, data_dir, "vaccination_history"),
    )
