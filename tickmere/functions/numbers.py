"""Numeric parsing of strings. Invalid values become null and never fail a job.

The ``*_sql`` variants return SQL strings, so that the published views and the DataFrame jobs share one
definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = "decimal(38,8)"

# The vendor's magnitude suffixes and their multipliers.
MAGNITUDES = {"k": 10**3, "M": 10**6, "B": 10**9, "T": 10**12}


def decimal_sql(expr: str) -> str:
    """Return the SQL expression for :func:`as_decimal`."""
    # An unguarded cast accepts non-ASCII digits, and it hangs or raises on 1e-999999999.
    sanitised = (
        f"CASE WHEN octet_length({expr}) > length({expr}) THEN NULL "
        f"WHEN contains({expr}, '-') THEN regexp_replace({expr}, '(?<=[eE]-)0*[1-9][0-9]{{3,}}', '999') "
        f"ELSE {expr} END"
    )
    return f"try_cast({sanitised} AS {DECIMAL})"


def _scaled_sql(expr: str, factor: str) -> str:
    # The product has a scale of 6, which loses no precision when the factor is at least 1000.
    return f"try_cast(try_multiply({decimal_sql(expr)}, {factor}) AS {DECIMAL})"


def market_size_sql(expr: str) -> str:
    """Return the SQL expression for :func:`as_market_size`."""
    branches = [
        f"WHEN contains({expr}, '{suffix}') THEN "
        + _scaled_sql(f"replace({expr}, '{suffix}', '')", str(MAGNITUDES[suffix]))
        for suffix in "BT"
    ]
    return f"CASE {' '.join(branches)} END"


def as_decimal(expr: str) -> Column:
    """Parse a string as decimal(38,8), trimming whitespace, allowing a sign and exponent, and rounding half up."""
    return F.expr(decimal_sql(expr))


def as_decimals(*columns: str) -> list[Column]:
    """Apply :func:`as_decimal` to each column, preserving its name."""
    return [F.expr(f"{decimal_sql(name)} AS {name}") for name in columns]


def as_market_size(expr: str) -> Column:
    """Parse a market size in billions or trillions, such as ``2.10T``, as decimal(38,8).

    This matches the stats view: any other value, including ``850M`` and plain numbers, becomes null.
    """
    return F.expr(market_size_sql(expr))


def as_amount(expr: str) -> Column:
    """Parse a number with an optional magnitude suffix as decimal(38,8)."""
    trimmed = f"trim({expr})"
    branches = " ".join(
        f"WHEN '{suffix}' THEN {factor}" for suffix, factor in MAGNITUDES.items()
    )
    factor = f"CASE right({trimmed}, 1) {branches} END"
    scaled = _scaled_sql(f"left({trimmed}, length({trimmed}) - 1)", factor)
    return F.expr(
        f"CASE WHEN {factor} IS NULL THEN {decimal_sql(expr)} ELSE {scaled} END"
    )


def ratio_sql(numerator: str, denominator: str) -> str:
    """Return the SQL expression for :func:`ratio`."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def ratio(numerator: str, denominator: str) -> Column:
    """Divide as doubles, returning null for a zero denominator. Decimal division would keep only six places."""
    return F.expr(ratio_sql(numerator, denominator))


def finite_or_null(expr: str) -> Column:
    """Replace NaN and infinite doubles with null."""
    return F.expr(f"CASE WHEN abs({expr}) < double('inf') THEN {expr} END")
