"""Strict parsing of one JSON object per line, using Spark's built-in parser."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_valid_utf8,
    length,
    lit,
    lower,
    map_contains_key,
    octet_length,
    regexp_replace,
    size,
    transform_values,
    when,
)

from epimart.functions.frames import let

# Randomly generated so that it does not collide with anything in the input.
_SENTINEL_KEY = f"k{uuid.uuid4().hex[:12]}"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "corrupt",
}

# The parser reformats decimals, exponents and negative zero. The first pattern is a cheap check for
# such a number; _UP_TO_NUMBER skips strings and punctuation up to the next number of any kind.
_REFORMATTED_NUMBER = r"[:,\[]\s*+(?:-?[0-9]++[.eE]|-0)"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*+[,}\]])"
_UP_TO_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[\s,:\[\]{}]++|'
    rf'(?!{_NUMBER})[^"\s,:\[\]{{}}]++)*+)({_NUMBER})'
)


def parse_json_object(line: Column, extract: Callable[[Column], Column]) -> Column:
    """Parse a line into a map of top-level keys to string values and apply ``extract`` to it.

    Return null unless the line is valid UTF-8 and exactly one JSON object. Duplicate keys are kept
    in the map. Numbers keep their original formatting: in the rare line where the parser would
    reformat them, they are escaped as sentinel-delimited strings and restored after parsing.

    ``from_json`` stops after the first value and would ignore trailing content. The line is
    therefore parsed as the first of two array elements: the second, a sentinel, is only reached if
    nothing follows the object.
    """
    return let(
        line.rlike(_REFORMATTED_NUMBER),
        lambda needs_escape: _parse_with_sentinel(line, needs_escape, extract),
    )


def _parse_with_sentinel(
    line: Column, needs_escape: Column, extract: Callable[[Column], Column]
) -> Column:
    def unescape(_: Column, value: Column) -> Column:
        return regexp_replace(value, f'"?{_SENTINEL_KEY}<|>{_SENTINEL_KEY}"?', "")

    def extract_if_valid(parsed: Column) -> Column:
        items = parsed[_SENTINEL_KEY]
        fields = get(parsed[_SENTINEL_KEY], 0)
        has_sentinel = (size(items) == 2) & map_contains_key(
            get(items, 1), _SENTINEL_KEY
        )
        is_well_formed = (
            parsed["corrupt"].isNull() & is_valid_utf8(line) & fields.isNotNull()
        )
        restored = when(needs_escape, transform_values(fields, unescape)).otherwise(
            fields
        )
        return when(is_well_formed & has_sentinel, let(restored, extract))

    escaped = regexp_replace(
        line, _UP_TO_NUMBER, f'$1"{_SENTINEL_KEY}<$2>{_SENTINEL_KEY}"'
    )
    text = when(needs_escape, escaped).otherwise(line)
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":null}}]}}')
    )
    schema = f"{_SENTINEL_KEY} array<map<string,string>>, corrupt string"
    return let(from_json(wrapped, schema, _STRICT_JSON), extract_if_valid)


def folded_key(key: Column) -> Column:
    """Lowercase a key only if it is ASCII, since ``lower`` would turn the Kelvin sign into k."""
    return when(octet_length(key) == length(key), lower(key)).otherwise(key)
