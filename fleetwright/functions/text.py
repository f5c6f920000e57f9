"""Column expressions for command output, report text and alert messages."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACEHOLDER = "-"

# The ampersand must come first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def tokens(line: Column) -> Column:
    """Split a line on ASCII whitespace into non-empty tokens."""
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def is_null_or_not_in(text: Column, *values: str) -> Column:
    """Return a ``NOT IN`` predicate that is also true for nulls."""
    return text.isNull() | ~text.isin(*values)


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Check whether the text starts with any of the prefixes."""
    return reduce(or_, map(text.startswith, prefixes), F.lit(False))


def fill_placeholder(value: Column) -> Column:
    """Cast the value to a string, replacing null or empty values with a dash."""
    text = value.cast("string")
    return F.when(is_non_empty(text), text).otherwise(PLACEHOLDER)


def decode_base64(encoded: Column) -> Column:
    """Decode padded standard base64 to UTF-8 text, returning null for invalid input."""
    is_well_formed = encoded.rlike(r"\A[A-Za-z0-9+/]*={0,2}\z") & (
        F.length(encoded) % 4 == 0
    )
    decoded = F.try_to_binary(encoded, F.lit("base64")).cast("string")
    return F.when(is_well_formed, F.try_validate_utf8(decoded))


def escape_html(text: Column) -> Column:
    """Replace ``&``, ``<`` and ``>`` with their HTML entities."""
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def html(template: str, *values: Column) -> Column:
    """Fill each ``%s`` in an HTML template with an escaped value, rendering nulls as a dash."""
    escaped = [
        F.coalesce(escape_html(value.cast("string")), F.lit(PLACEHOLDER))
        for value in values
    ]
    return F.format_string(template, *escaped)
