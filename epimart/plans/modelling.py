"""Entry points for the statistical models."""

from pyspark.sql import DataFrame, SparkSession

from epimart.models.bootstrap import bootstrap_correlation_intervals
from epimart.models.clusters import cluster_curves
from epimart.models.coverage_effect import coverage_effect
from epimart.models.fatality import train_fatality_model
from epimart.models.forecast import forecast_incidence
from epimart.models.nowcast import nowcast_cases
from epimart.models.onsets import estimate_onsets
from epimart.models.synchrony import group_correlated_districts
from epimart.plans.inputs import StarSchema, read_input_table
from epimart.storage.warehouse import Warehouse


def coverage_correlation_interval(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Correlate coverage and cases across districts per month, with a 95% bootstrap interval."""
    return bootstrap_correlation_intervals(
        StarSchema(spark, data_dir).panel(), seed=seed
    )


def coverage_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress later cases on vaccination coverage, with district and week fixed effects."""
    return coverage_effect(StarSchema(spark, data_dir).panel())


def synchronous_district_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group districts with correlated infection waves by chaining nearest neighbours."""
    return group_correlated_districts(StarSchema(spark, data_dir).panel())


def district_curve_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 6,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster districts by the shape of their infection curves, and publish the centroids."""
    clustering = cluster_curves(StarSchema(spark, data_dir).panel(), clusters)
    Warehouse(spark, warehouse_dir).replace("curve_cluster_centres", clustering.centres)
    return clustering.members


def onset_back_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily illness onsets per district from reported cases and reporting delays."""
    return estimate_onsets(read_input_table(spark, data_dir, "staging_cases"))


def case_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast the latest week's cases from the late reporting observed in earlier snapshots."""
    return nowcast_cases(read_input_table(spark, data_dir, "case_history"))


def incidence_forecast(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and publish a week-ahead incidence model; return forecasts for the last six months."""
    model = forecast_incidence(StarSchema(spark, data_dir).panel())
    return model.publish(Warehouse(spark, warehouse_dir), "incidence_forecast_model")


def fatality_risk_model(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and publish a fatality risk model; return its scores for held-out days."""
    model = train_fatality_model(read_input_table(spark, data_dir, "staging_cases"))
    return model.publish(Warehouse(spark, warehouse_dir), "fatality_risk_model")
