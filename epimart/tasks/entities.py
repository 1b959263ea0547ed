"""Decoding of HTML character entities in attribute values."""

import html
import html.entities
import re

import pandas as pd

_ENTITY_PATTERN = re.compile(
    r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z][a-zA-Z0-9]*[;=]?)"
)


def _decode_entity(match: re.Match) -> str:
    """Decode one entity. Names must match exactly, so the query ``?a=1&copy=2`` is preserved."""
    name = match[1]
    return (
        html.unescape(match[0])
        if name[0] == "#" or name in html.entities.html5
        else match[0]
    )


def decode_attribute_values(values: pd.Series) -> pd.Series:
    """Decode named and numeric entities the way a browser does in an attribute."""
    return values.str.replace(_ENTITY_PATTERN, _decode_entity, regex=True)
