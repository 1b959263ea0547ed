"""Parser for comma-delimited vaccination records, mapped to the staging columns by position."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, greatest, lit, nullif, size, split
from pyspark.sql.types import IntegerType

from epimart.functions.conversions import conversion_failed, padded_integer
from epimart.functions.frames import first_matching_label, with_computed_columns
from epimart.schemas import STAGING_VACCINATIONS

VACCINATION_LINE_REJECT_REASONS = ("field_count", "bad_integer")

_NULL_MARKER = r"\N"
_COLUMN_NAMES = STAGING_VACCINATIONS.names
_INTEGER_COLUMNS = [
    field.name for field in STAGING_VACCINATIONS if field.dataType == IntegerType()
]


def parse_vaccination_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text``, adding the typed staging columns and a reject ``reason``.

    Headers must already be removed. Every comma is a delimiter and quotes are treated literally.
    Empty strings are preserved because a null district is dropped from the fact table, while an
    empty one counts as unassigned.
    """
    parsed = with_computed_columns(lines, cells=split("line_text", ",", -1))
    raw_cols = {
        name: nullif(get("cells", position), lit(_NULL_MARKER))
        for position, name in enumerate(_COLUMN_NAMES)
    }
    cast_failures = [
        (raw_cols[name] != "") & conversion_failed(raw_cols[name], col(name))
        for name in _INTEGER_COLUMNS
    ]
    reason = first_matching_label(
        {
            "field_count": size("cells") != len(_COLUMN_NAMES),
            "bad_integer": greatest(*cast_failures),
        }
    )
    return with_computed_columns(
        parsed, **{name: padded_integer(raw_cols[name]) for name in _INTEGER_COLUMNS}
    ).select(
        *lines.columns,
        *(
            name if name in _INTEGER_COLUMNS else raw_cols[name].alias(name)
            for name in _COLUMN_NAMES
        ),
        reason.alias("reason"),
    )
