"""Column expressions for extracting link targets from HTML."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    lit,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    transform,
    try_element_at,
    when,
)

from epimart.tasks.entities import decode_attribute_values

# Possessive quantifiers prevent backtracking on long or malformed pages.
_SPACE = r" \t\n\f\r"
_NAME = rf"[^{_SPACE}/>][^{_SPACE}/>=]*+"
_EQUALS = rf"[{_SPACE}]*+=[{_SPACE}]*+"
_VALUE = rf"""(?>"[^"]*+"?|'[^']*+'?|[^{_SPACE}>]*+)"""
_ASSIGNMENT = rf"(?:{_EQUALS}{_VALUE})?+"
_ATTRIBUTES = rf"(?:[{_SPACE}/]++|{_NAME}{_ASSIGNMENT})*+"
_NAME_END = rf"(?=[{_SPACE}/>])"

# Match each comment, script, style and tag in full, so its contents are not mistaken for an anchor.
_MARKUP = "(?is)" + "|".join(
    [
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"<(script|style){_NAME_END}{_ATTRIBUTES}.*?(?:</\1{_NAME_END}|\z)",
        rf"<a{_NAME_END}({_ATTRIBUTES})>",
        rf"</?[a-z][^{_SPACE}/>]*+{_ATTRIBUTES}",
    ]
)
_ANCHOR_GROUP = 2
_HREF_OR_OTHER = rf"(?i)(href(?![^{_SPACE}/=]){_ASSIGNMENT})|{_NAME}{_ASSIGNMENT}"
_HREF_VALUE = rf"""(?is)^href(?:{_EQUALS}(["']?)(.*)\1\z)?"""


def _extract_nonempty_matches(text: Column, pattern: str, group: int) -> Column:
    return array_remove(regexp_extract_all(text, lit(pattern), group), "")


def _extract_last_href(attributes: Column) -> Column:
    href = try_element_at(
        _extract_nonempty_matches(attributes, _HREF_OR_OTHER, 1), lit(-1)
    )
    return regexp_extract(href, _HREF_VALUE, 2)


def extract_raw_hrefs(html: Column) -> Column:
    """Return each anchor's undecoded ``href`` in order, skipping comments, scripts and styles."""
    return array_compact(
        transform(
            _extract_nonempty_matches(html, _MARKUP, _ANCHOR_GROUP), _extract_last_href
        )
    )


def decode_entities(value: Column) -> Column:
    """Decode HTML entities such as ``&amp;``; only values with an ampersand are sent to the UDF."""
    decode_udf = pandas_udf(decode_attribute_values, "string")
    return coalesce(decode_udf(when(value.contains("&"), value)), value)


def extract_file_name(url: Column) -> Column:
    """Return the text after the last slash, or the whole URL if it has no slash."""
    return substring_index(url, "/", -1)
