"""Shared entry point helpers for reading input tables and resolving output locations."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epimart import schemas
from epimart.operators.facts import build_cases_fact, build_vaccinations_fact
from epimart.operators.panel import Panel
from epimart.operators.records import (
    pre_aggregate_cases,
    filter_valid,
    pre_aggregate_vaccinations,
)
from epimart.sources.deliveries import DeliveryReader
from epimart.sources.district_sheet import build_districts_dimension
from epimart.storage.files import Folder
from epimart.storage.warehouse import Warehouse

# Default run date range: the last week of published snapshots.
FIRST_RUN_DATE = dt.date(2023, 3, 1)
LAST_RUN_DATE = dt.date(2023, 3, 7)


class StarSchema:
    """Access to the dimension, both fact tables and, through ``read``, their source tables.

    If ``data_dir`` is a warehouse, its published tables are used. If it is a delivery directory,
    the tables are built lazily from the valid source rows. Requesting a dimension or fact table
    that the warehouse has not published raises an error, unless ``unpublished_as_empty`` is set.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, unpublished_as_empty: bool = False
    ) -> None:
        self._warehouse = Warehouse(spark, data_dir)
        self._is_built = self._warehouse.exists()
        self._unpublished_as_empty = unpublished_as_empty
        self.read = (
            self._warehouse.read
            if self._is_built
            else DeliveryReader(spark, data_dir).read
        )

    def districts(self) -> DataFrame:
        """Return the districts dimension: one row per district, each with a positive population."""
        if self._is_built:
            return self._published("districts", schemas.DISTRICTS)
        return build_districts_dimension(self.read("district_sheet"))

    def cases(self) -> DataFrame:
        """Return the cases fact table: one row per report date and district."""
        if self._is_built:
            return self._published("cases", schemas.CASES)
        return build_cases_fact(self.read("staging_cases"))

    def vaccinations(self) -> DataFrame:
        """Return the vaccinations fact table: one row per vaccination date and district."""
        if self._is_built:
            return self._published("vaccinations", schemas.VACCINATIONS)
        return build_vaccinations_fact(self.read("staging_vaccinations"))

    def panel(self) -> Panel:
        """Return both fact tables as gap-filled time series. Evaluates them eagerly."""
        if self._is_built:
            return Panel.of(self.cases(), self.vaccinations(), self.districts())
        # The panel aggregates its input, so partial aggregates save one shuffle per fact table.
        cases = filter_valid(pre_aggregate_cases(self.read("staging_cases")))
        vaccinations = filter_valid(
            pre_aggregate_vaccinations(self.read("staging_vaccinations"))
        )
        return Panel.of(cases, vaccinations, self.districts())

    def _published(self, table: str, schema: StructType) -> DataFrame:
        if self._unpublished_as_empty:
            return self._warehouse.read_or_empty(table, schema)
        return self.read(table)


def read_input_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a warehouse or a delivery directory."""
    return StarSchema(spark, data_dir).read(table)


def open_stores(
    spark: SparkSession, warehouse_dir: str | None, landing_dir: str | None
) -> tuple[Warehouse, Folder]:
    """Return the warehouse and the landing zone, which defaults to a warehouse subdirectory."""
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse, Folder(spark, landing_dir or warehouse.folder.path("landing"))
