"""Build the districts dimension from the population workbook."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    nullif,
    row_number,
    struct,
    substring,
    when,
)

from epimart.functions.conversions import (
    decimal_number,
    truncated_integer,
    unsigned_integer,
)
from epimart.functions.frames import first_matching_label, lookup, with_computed_columns
from epimart.schemas import DISTRICTS

DISTRICT_REJECT_REASONS = ("bad_cell", "bad_population", "repeated_id")

# Districts are listed on the workbook's second sheet, below six header rows.
DISTRICT_SHEET_NO = 2
HEADER_ROWS = 6

# Federal states, keyed by the first two digits of the official district id.
STATES = {
    "01": "Schleswig-Holstein",
    "02": "Hamburg",
    "03": "Niedersachsen",
    "04": "Bremen",
    "05": "Nordrhein-Westfalen",
    "06": "Hessen",
    "07": "Rheinland-Pfalz",
    "08": "Baden-Württemberg",
    "09": "Bayern",
    "10": "Saarland",
    "11": "Berlin",
    "12": "Brandenburg",
    "13": "Mecklenburg-Vorpommern",
    "14": "Sachsen",
    "15": "Sachsen-Anhalt",
    "16": "Thüringen",
}

_COUNT_COLUMNS = ("population", "pop_male", "pop_female", "population_per_square_km")


def validate_districts(sheet: DataFrame) -> DataFrame:
    """Return the dimension columns and a reject ``reason`` for each district row in the workbook.

    District rows are those below the header with a NUTS 3 code, which excludes subtotals and
    footnotes. A row is invalid if a cell is empty or fails to convert, its population is not
    positive, or its id duplicates an earlier valid row. This prevents fan-out in joins to the
    dimension and division by zero in rates.
    """
    district_rows = sheet.filter(
        (col("sheet_no") == DISTRICT_SHEET_NO)
        & (col("row_no") > HEADER_ROWS)
        & (col("nuts3") != "")
    )
    typed_cols = {
        "district_id": unsigned_integer(col("cell.district_id")),
        "type": nullif("cell.district_type", lit("")),
        "name": nullif("cell.district_name", lit("")),
        "area_square_km": decimal_number(col("cell.area_square_km")),
        **{name: truncated_integer(col(f"cell.{name}")) for name in _COUNT_COLUMNS},
    }
    parsed = with_computed_columns(
        district_rows.select("row_no", struct("*").alias("cell")), **typed_cols
    )
    reason = first_matching_label(
        {
            "bad_cell": greatest(*(isnull(name) for name in typed_cols)),
            "bad_population": col("population") <= 0,
        }
    )
    state = lookup(STATES, substring("cell.district_id", 1, 2))
    rank = row_number().over(
        Window.partitionBy("district_id", "reason").orderBy("row_no")
    )
    return parsed.withColumns({"state": state, "reason": reason}).select(
        *DISTRICTS.names,
        coalesce("reason", when(rank > 1, "repeated_id")).alias("reason"),
    )


def build_districts_dimension(sheet: DataFrame) -> DataFrame:
    """Return the valid districts: one row per id, each with a positive population."""
    return validate_districts(sheet).filter(isnull("reason")).drop("reason")
