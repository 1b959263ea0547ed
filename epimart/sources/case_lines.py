"""Parser for case records in JSON lines, with case-insensitive keys in any order.

Spark's JSON source matches keys exactly and would silently load a mismatched key as null, so this
module maps each object's fields to the staging columns explicitly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    col,
    concat_ws,
    get,
    greatest,
    isnull,
    lit,
    ltrim,
    map_keys,
    map_values,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType

from epimart.functions.conversions import conversion_failed
from epimart.functions.frames import (
    first_matching_label,
    let,
    alias_columns,
    with_computed_columns,
)
from epimart.functions.json_objects import folded_key, parse_json_object
from epimart.schemas import STAGING_CASES

CASE_LINE_REJECT_REASONS = ("not_object", "repeated_key", "bad_integer")

_COLUMN_NAMES = STAGING_CASES.names
_INTEGER_TYPES = {
    field.name: field.dataType.simpleString()
    for field in STAGING_CASES
    if not isinstance(field.dataType, StringType)
}


def parse_case_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line_text``, adding the typed staging columns and a reject ``reason``.

    Missing keys become null and unknown keys are ignored. Integer columns also accept quoted
    digits; string columns accept other JSON values as text. Dates and district ids are not
    validated here.
    """
    line = col("line_text")
    non_blank = lines.filter(~ltrim(line, lit(" \t")).eqNullSafe(""))
    parsed = with_computed_columns(
        non_blank, cells=parse_json_object(line, _align_to_staging_columns)
    )

    raw_cols = {
        name: get("cells", position) for position, name in enumerate(_COLUMN_NAMES)
    }
    int_cols = {
        name: raw_cols[name].try_cast(dtype) for name, dtype in _INTEGER_TYPES.items()
    }
    # try_cast ignores surrounding whitespace, so check for it separately. A single regex over all
    # integer columns keeps the generated code small.
    is_padded = concat_ws("", *(raw_cols[name] for name in int_cols)).rlike("[^0-9+-]")
    cast_failures = [
        conversion_failed(raw_cols[name], value) for name, value in int_cols.items()
    ]
    reason = first_matching_label(
        {
            "not_object": isnull("cells"),
            "repeated_key": size("cells") == 0,
            "bad_integer": greatest(is_padded, *cast_failures),
        }
    )
    return parsed.select(
        *lines.columns, *alias_columns(raw_cols | int_cols), reason.alias("reason")
    )


def _align_to_staging_columns(members: Column) -> Column:
    """Return the values in staging column order, or an empty array if a column is duplicated."""
    keys = map_keys(members)
    values = map_values(members)
    expected_key_string = ",".join(_COLUMN_NAMES)
    expected_keys = split(lit(expected_key_string), ",")

    def align_by_name(names: Column) -> Column:
        known_keys = F.filter(names, lambda name: array_contains(expected_keys, name))
        aligned = transform(
            expected_keys, lambda name: get(values, array_position(names, name) - 1)
        )
        return when(known_keys == array_distinct(known_keys), aligned).otherwise(
            array()
        )

    # Fast path: nearly all lines are already in schema order and can skip the per-key lookup.
    key_string = let(array_join(keys, ","), folded_key)
    in_schema_order = (size(keys) == len(_COLUMN_NAMES)) & (
        key_string == expected_key_string
    )
    reordered_values = let(transform(keys, folded_key), align_by_name)
    return when(in_schema_order, values).otherwise(reordered_values)
