"""Run the row count and null checks and format their failure messages."""

from pyspark.sql import DataFrame, Row

from epimart.operators.gates import Thresholds, check_tables


def run_checks(
    districts_df: DataFrame,
    cases_df: DataFrame,
    vaccinations_df: DataFrame,
    thresholds: Thresholds,
) -> list[Row]:
    """Run the four data quality checks in one Spark job and collect the results."""
    return check_tables(districts_df, cases_df, vaccinations_df, thresholds).collect()


def get_failure_messages(checks: list[Row]) -> list[str]:
    """Return a message with the table, observed count and threshold for each failed check."""
    messages = []
    for check in checks:
        if not check.passed:
            table, _, metric = check.check_name.rpartition("_")
            description = (
                "rows; at least" if metric == "rows" else "rows with nulls; at most"
            )
            messages.append(
                f"{table}: {check.observed} {description} {check.threshold} expected"
            )
    return messages
