"""Row count and null checks on the three tables of the star schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from epimart.functions.frames import explode_alternatives
from epimart.schemas import columns

CHECKS_SCHEMA = columns(
    check_name="string", observed="bigint", threshold="bigint", passed="boolean"
)


@dataclass(frozen=True)
class Thresholds:
    """Data quality thresholds. The defaults assume a complete nationwide snapshot."""

    districts_rows: int = 401
    cases_rows: int = 8_000
    vaccinations_rows: int = 280_000
    districts_nulls: int = 0


def check_tables(
    districts: DataFrame,
    cases: DataFrame,
    vaccinations: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return one row per check with ``check_name``, ``observed``, ``threshold`` and ``passed``."""

    def build_check(
        name: str, metric_col: str, is_minimum: bool = True
    ) -> dict[str, Column]:
        observed = col(metric_col)
        threshold = lit(getattr(thresholds, name)).cast("bigint")
        passed = observed >= threshold if is_minimum else observed <= threshold
        return {
            "check_name": lit(name),
            "observed": observed,
            "threshold": threshold,
            "passed": passed,
        }

    n_rows = count("*").alias("n_rows")
    n_nulls = count_if(isnull("district_id") | isnull("population")).alias("n_nulls")
    dimension_checks = explode_alternatives(
        build_check("districts_rows", "n_rows"),
        build_check("districts_nulls", "n_nulls", is_minimum=False),
    )
    return (
        districts.agg(n_rows, n_nulls)
        .select(dimension_checks)
        .union(
            cases.agg(n_rows).select(
                explode_alternatives(build_check("cases_rows", "n_rows"))
            )
        )
        .union(
            vaccinations.agg(n_rows).select(
                explode_alternatives(build_check("vaccinations_rows", "n_rows"))
            )
        )
    )
