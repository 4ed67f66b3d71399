"""Date parsing and calendar periods for the price intervals."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported price intervals: day, week starting on Monday, calendar month.
INTERVALS = ("1d", "1wk", "1mo")

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})"


def parse_iso_date_sql(expr: str) -> str:
    """Return the SQL expression for :func:`parse_iso_date`."""
    return f"CASE WHEN {expr} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({expr} AS date) END"


def parse_iso_date(expr: str) -> Column:
    """Parse a strict yyyy-MM-dd string as a date, returning null if it is invalid."""
    return F.expr(parse_iso_date_sql(expr))


def parse_date_prefix(expr: str) -> Column:
    """Parse the leading date of a timestamp string such as ``create_date``, returning null if it is invalid."""
    return parse_iso_date(f"left({expr}, 10)")


def parse_range_bound(expr: str, default_timestamp: str) -> Column:
    """One end of a date range written as month/day/year, such as ``01/1/2019``.

    Null text stands for the day of ``default_time``; unreadable text gives null.
    """
    return F.expr(
        f"CASE WHEN {expr} IS NULL THEN CAST({default_timestamp} AS date) "
        rf"WHEN {expr} RLIKE r'\A{_US_DATE_PATTERN}\z' "
        f"THEN try_cast(regexp_replace({expr}, r'{_US_DATE_PATTERN}', '$3-$1-$2') AS date) END"
    )


def parse_date_argument(text: str) -> date:
    """A month/day/year argument as a date. Raises ValueError if it is none."""
    match = re.fullmatch(_US_DATE_PATTERN, text)
    if match is None:
        raise ValueError(f"not a month/day/year date: {text!r}")
    month, day, year = map(int, match.groups())
    return date(year, month, day)


def validate_interval(interval: str) -> str:
    """Return ``interval`` unchanged. Raise ValueError if it is not supported."""
    if interval not in INTERVALS:
        raise ValueError(
            f"interval must be one of {', '.join(INTERVALS)}, not {interval!r}"
        )
    return interval


def period_start(date_expr: str, interval_expr: str) -> Column:
    """Truncate a date to the first calendar day of its period. Both arguments are SQL expressions."""
    return F.expr(
        f"CASE {interval_expr} WHEN '1d' THEN {date_expr} WHEN '1wk' THEN trunc({date_expr}, 'week') "
        f"WHEN '1mo' THEN trunc({date_expr}, 'month') END"
    )


def month_partition_sql(date_expr: str) -> str:
    """Return the SQL expression for a date's month as a yyyyMM integer, the partition key of the stored tables."""
    return f"year({date_expr}) * 100 + month({date_expr})"


def month_index_sql(date_expr: str) -> str:
    """Return the SQL expression for the number of months since year 0, so consecutive months differ by one."""
    return f"year({date_expr}) * 12 + month({date_expr}) - 1"
