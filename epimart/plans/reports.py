"""Entry points for analytical reports on incidence, vaccination coverage and their relationship."""

from pyspark.sql import DataFrame, SparkSession

from epimart.operators import (
    association,
    coverage,
    delays,
    demographics,
    estimates,
    incidence,
    regions,
)
from epimart.plans.inputs import StarSchema, read_input_table
from epimart.storage.delimited import export_delimited, read_delimited
from epimart.storage.warehouse import Warehouse


def _register_temp_view(rows: DataFrame, name: str) -> DataFrame:
    """Register ``rows`` as a temporary view for ad hoc SQL queries."""
    rows.createOrReplaceTempView(name)
    return rows


def district_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidence per 100,000 inhabitants for each district and report date.

    Also registers ``cases`` and ``districts`` as temporary views.
    """
    star = StarSchema(spark, data_dir)
    districts = _register_temp_view(star.districts(), "districts")
    return incidence.build_incidence_report(
        _register_temp_view(star.cases(), "cases"), districts
    )


def district_vaccination_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fully vaccinated share of each district's population over time.

    Also registers ``vaccinations`` and ``districts`` as temporary views.
    """
    star = StarSchema(spark, data_dir)
    districts = _register_temp_view(star.districts(), "districts")
    return coverage.compute_vaccination_ratio(
        _register_temp_view(star.vaccinations(), "vaccinations"), districts
    )


def calendar_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incidence over seven calendar days with the fact table's seven-row rolling sum."""
    star = StarSchema(spark, data_dir)
    return incidence.compute_calendar_day_incidence(star.cases(), star.districts())


def top_incidence_districts(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the top-ranked districts by incidence for each day."""
    star = StarSchema(spark, data_dir)
    return incidence.rank_districts_by_incidence(star.cases(), star.districts(), places)


def approx_incidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of district incidence per state and month."""
    star = StarSchema(spark, data_dir)
    return incidence.compute_incidence_quantiles(star.cases(), star.districts())


def weekly_case_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cases, week-over-week growth and doubling time per district."""
    return incidence.compute_weekly_growth(StarSchema(spark, data_dir).cases())


def vaccinations_per_100k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily doses per 100,000 inhabitants for each district."""
    star = StarSchema(spark, data_dir)
    return coverage.compute_dose_rates(star.vaccinations(), star.districts())


def coverage_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each district first reached each full vaccination and booster coverage level."""
    star = StarSchema(spark, data_dir)
    return coverage.find_coverage_milestones(star.vaccinations(), star.districts())


def district_day_panel(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a gap-filled daily table of incidence and coverage per district."""
    panel = StarSchema(spark, data_dir).panel().daily()
    return Warehouse(spark, warehouse_dir).replace("district_day_panel", panel)


def state_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily cases, incidence and coverage to state and national level."""
    return regions.build_state_rollup(StarSchema(spark, data_dir).panel())


def reproduction_number(
    spark: SparkSession, data_dir: str, *, generation_days: int = 4
) -> DataFrame:
    """Estimate daily state and national reproduction numbers. Values above 1 indicate growth."""
    return regions.estimate_reproduction_numbers(
        StarSchema(spark, data_dir).panel(), generation_days
    )


def incidence_by_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly cases and coverage for urban and rural districts."""
    return regions.aggregate_by_density_class(StarSchema(spark, data_dir).panel())


def high_incidence_episodes(
    spark: SparkSession, data_dir: str, *, threshold: float = 100
) -> DataFrame:
    """Find contiguous periods of high incidence in each district, with their peaks."""
    return regions.find_incidence_episodes(
        StarSchema(spark, data_dir).panel(), threshold
    )


def district_status_export(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Export each district's latest incidence and coverage as delimited files.

    Overwrites ``exports/district_status`` and returns the data read back from the export.
    """
    status = regions.get_latest_status(StarSchema(spark, data_dir).panel())
    folder = Warehouse(spark, warehouse_dir).folder
    path = export_delimited(status, folder, "exports/district_status")
    return read_delimited(spark, path, status.schema)


def coverage_incidence_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate vaccination coverage with incidence over time for each district."""
    star = StarSchema(spark, data_dir)
    return association.compute_correlation_over_time(
        star.cases(), star.vaccinations(), star.districts()
    )


def cross_district_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily coverage across districts with incidence on the same day and weeks later."""
    return association.compute_correlation_across_districts(
        StarSchema(spark, data_dir).panel()
    )


def incidence_by_coverage_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily incidence by district vaccination coverage quintile."""
    return association.aggregate_by_coverage_quintile(
        StarSchema(spark, data_dir).panel()
    )


def cases_by_age_group(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish daily cases and deaths per district and age group."""
    fact = demographics.aggregate_cases_by_age(
        read_input_table(spark, data_dir, "staging_cases")
    )
    return Warehouse(spark, warehouse_dir).replace("cases_by_age_group", fact)


def vaccinations_by_age_group(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish daily doses and cumulative full vaccinations per district and age group."""
    fact = demographics.aggregate_vaccinations_by_age(
        read_input_table(spark, data_dir, "staging_vaccinations")
    )
    return Warehouse(spark, warehouse_dir).replace("vaccinations_by_age_group", fact)


def harmonized_age_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly cases and full vaccinations, harmonizing the two sources' age bands."""
    return demographics.harmonize_age_bands(
        read_input_table(spark, data_dir, "staging_cases"),
        read_input_table(spark, data_dir, "staging_vaccinations"),
    )


def case_outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of cases, deaths and fatality ratio by year, state, age group and sex."""
    star = StarSchema(spark, data_dir)
    return demographics.build_outcome_cube(star.read("staging_cases"), star.districts())


def reporting_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the onset-to-report delay in days, per district and month."""
    return delays.compute_delay_quantiles(
        read_input_table(spark, data_dir, "staging_cases")
    )


def approx_heavy_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters by case count over district, age group and sex."""
    return estimates.find_heavy_hitters(
        read_input_table(spark, data_dir, "staging_cases")
    )
