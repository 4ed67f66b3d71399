"""Normalisation of the vendor's row labels into column names."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tickmere.schemas import METRICS

# Replacements for label characters that are not allowed in column names.
_CHAR_REPLACEMENTS = {"(": "_", ")": "_", " ": "_", "/": "_over_"}


def normalise_label_sql(label: str) -> str:
    """Return the SQL expression for :func:`normalise_label`."""
    for character, replacement in _CHAR_REPLACEMENTS.items():
        label = f"replace({label}, '{character}', '{replacement}')"
    return label


def normalise_label(label: str) -> Column:
    """A label as a column name: ``Price/Sales (ttm)`` becomes ``Price_over_Sales__ttm_``."""
    return expr(normalise_label_sql(label))


def metric_position_sql(label: str) -> str:
    """Return the SQL expression for a label's 1-based position in ``METRICS`` (null if there is no match).

    Case and underscores are ignored, because the vendor's spelling of a label drifts.
    """
    metric_keys = ", ".join(f"'{name.replace('_', '')}'" for name in METRICS)
    # Metric names are ASCII, so avoid lower(), which takes seconds to load the Unicode case tables.
    label_key = f"translate({normalise_label_sql(label)}, '{ascii_uppercase}_', '{ascii_lowercase}')"
    return f"CAST(nullif(array_position(array({metric_keys}), {label_key}), 0) AS int)"
