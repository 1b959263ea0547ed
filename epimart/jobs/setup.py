"""One-time warehouse setup: create the districts dimension and empty staging tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from epimart import schemas
from epimart.functions.frames import alias_columns
from epimart.jobs import tables
from epimart.jobs.outcome import JobResult, Step, finalize_job
from epimart.operators.records import filter_valid
from epimart.runtime import run_concurrently, create_local_df, materialize_with_metrics
from epimart.sources.district_sheet import validate_districts, build_districts_dimension
from epimart.storage.delimited import export_delimited, read_delimited
from epimart.storage.files import Folder
from epimart.storage.warehouse import Version, Warehouse

DISTRICTS_KEY = "district_data/districts.csv"
STAGING_SCHEMAS = {
    "staging_cases": schemas.STAGING_CASES,
    "staging_vaccinations": schemas.STAGING_VACCINATIONS,
}


def prepare_districts(
    sheet_df: DataFrame, warehouse: Warehouse, landing: Folder
) -> Step:
    """Validate the workbook, land it as a delimited file and load that as an unpublished version.

    Nothing is landed or loaded if any district row is invalid.
    """
    validated_df, metrics = materialize_with_metrics(
        validate_districts(sheet_df), **tables.DISTRICTS.metrics()
    )
    validation_result = Step.measured(metrics)
    if validation_result.faults:
        return validation_result
    path = export_delimited(filter_valid(validated_df), landing, DISTRICTS_KEY)
    districts_df = read_delimited(warehouse.spark, path, schemas.DISTRICTS)
    return Step.measured(metrics, warehouse.write("districts", districts_df))


def get_published_districts(warehouse: Warehouse) -> Step:
    """Return the metrics and version of the currently published districts dimension."""
    districts_df = warehouse.read("districts").withColumn("reason", lit(None))
    metrics = districts_df.agg(*alias_columns(tables.DISTRICTS.metrics())).first()
    return Step.measured(metrics.asDict(), warehouse.version("districts"))


def create_empty_staging(
    warehouse: Warehouse, table_names: Iterable[str]
) -> dict[str, Version]:
    """Write empty, unpublished versions of the given staging tables with their declared schemas."""
    return {
        name: warehouse.write(
            name, create_local_df(warehouse.spark, [], STAGING_SCHEMAS[name])
        )
        for name in table_names
    }


def initialize(sheet_df: DataFrame, warehouse: Warehouse, landing: Folder) -> JobResult:
    """Atomically overwrite the districts dimension and truncate both staging tables."""
    districts, staging_versions = run_concurrently(
        warehouse.spark,
        [
            lambda: prepare_districts(sheet_df, warehouse, landing),
            lambda: create_empty_staging(warehouse, STAGING_SCHEMAS),
        ],
    )
    result_df = (
        build_districts_dimension(sheet_df)
        if districts.faults
        else warehouse.scan(districts.version)
    )
    versions = {"districts": districts.version, **staging_versions}
    return finalize_job(
        warehouse,
        "init_districts",
        result_df,
        districts.failures("districts"),
        versions,
    )
