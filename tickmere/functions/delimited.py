"""Column expressions for splitting a line of a delivered CSV file into fields.

Spark's CSV reader pads short lines and truncates long ones. Loading by position needs the actual field
count, so that a malformed line is rejected instead of shifting values between columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, split

_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf',({_QUOTED_PREFIX_PATTERN}(?:"[^,]*+)?|[^,]*+)'


def split_plain_fields(line: str) -> Column:
    """Split a line on every comma, treating quotes as ordinary characters."""
    return split(line, ",")


def split_quoted_fields(line: str) -> Column:
    """Split a line into optionally double-quoted fields, preserving the quotes.

    A field with an unclosed quote extends to the end of the line.
    """
    return expr(f"regexp_extract_all(concat(',', {line}), r'{_FIELD_PATTERN}', 1)")


def has_unclosed_quote(field: str) -> Column:
    """Check whether a field has an opening quote but no closing quote."""
    return expr(rf"{field} RLIKE r'\A{_QUOTED_PREFIX_PATTERN}\z'")


def unquote_field(field: str) -> Column:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes. Other fields are unchanged."""
    return expr(
        rf"""CASE WHEN {field} RLIKE r'\A{_QUOTED_PREFIX_PATTERN}"\z' """
        rf"""THEN replace(substring({field}, 2, length({field}) - 2), '""', '"') ELSE {field} END"""
    )
