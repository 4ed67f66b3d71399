"""Column expressions shared across operators, using only built-in Spark functions."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    transform,
    translate,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
# Characters that are rare in prose and common in markup and spam.
SYMBOL = "[#*$%&|<>]"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the regex matches in ``text``, returning 0 for null."""
    return regexp_count(or_empty(text), lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of a numeric array. ``combine`` must be associative with identity 0.

    The stride doubles at each step, so this takes O(n log n) rather than the O(n^2) of appending to an array.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    last_step = log2(greatest(size(values), lit(1))).cast("int")
    return aggregate(sequence(lit(0), last_step), values, scan_step)
