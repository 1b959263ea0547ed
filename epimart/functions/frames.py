"""General-purpose DataFrame and Column helpers."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    create_map,
    inline,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row, at this point in the plan.

    With ``withColumns``, predicate pushdown inlines the column's expression into later filters and
    moves them toward the scan. Text is then parsed once per reference, and before the aggregation
    that was meant to avoid most of the parsing. A filter cannot be pushed below a generator that
    produces its input, so the columns are generated by a single-row ``inline``.
    """
    return rows.select("*", explode_alternatives(columns))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)


def lookup(mapping: Mapping, key: Column) -> Column:
    """Look up ``key`` in a small literal mapping, returning null if it is missing."""
    if not mapping:
        return lit(None)
    return try_element_at(literal_map(mapping), key)


def literal_map(mapping: Mapping) -> Column:
    """Convert a small mapping to a literal map column."""
    return create_map(*(lit(part) for item in mapping.items() for part in item))


def explode_alternatives(*alternatives: Mapping[str, Column]) -> Column:
    """Return a generator that explodes each row into one row per alternative set of columns."""
    return inline(array(*(struct(*alias_columns(columns)) for columns in alternatives)))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]
