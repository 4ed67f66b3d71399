"""Parse CSV deliveries, which carry the file contents inline, into feed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, nullif, posexplode, size, split, when

from tickmere.functions.delimited import (
    has_unclosed_quote,
    split_plain_fields,
    split_quoted_fields,
    unquote_field,
)
from tickmere.operators.picks import least_per_key
from tickmere.schemas import Feed

LINE_SCHEMA = "file_path string, line_no int"
REJECTED_SCHEMA = (
    f"{LINE_SCHEMA}, n_expected int, n_found int, reason string, line_text string"
)


def is_in_folder(feed: Feed) -> Column:
    """Return a predicate that is true when ``file_path`` is under the feed's folder."""
    return col("file_path").startswith(f"{feed.folder}/")


def filter_feed_deliveries(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Filter deliveries to those in the feed's folder."""
    return deliveries.filter(is_in_folder(feed))


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the earliest delivery for each path. Files are write-once, so redeliveries are ignored."""
    return least_per_key(
        deliveries, ["file_path"], ["arrived_at", "delivery_id", "file_text"]
    )


def parse_file_lines(files: DataFrame, feed: Feed) -> DataFrame:
    """Explode ``files`` into data lines with parsed ``fields`` and a rejection ``reason`` for malformed lines.

    The first line is always treated as a header. It and empty lines are skipped but count towards ``line_no``.
    """
    passthrough_cols = [name for name in files.columns if name != "file_text"]
    indexed_lines = files.select(
        *passthrough_cols,
        posexplode(split("file_text", r"\r?\n")).alias("_place", "line_text"),
    )
    data_lines = indexed_lines.filter("_place > 0 AND line_text != ''").select(
        *passthrough_cols, expr("_place + 1 AS line_no"), "line_text"
    )
    return with_validated_fields(data_lines, feed)


def with_validated_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """Split ``line_text`` into ``fields`` and add field counts and a rejection ``reason`` (null if valid)."""
    fields = (
        split_quoted_fields("line_text")
        if feed.delivered_with_quotes
        else split_plain_fields("line_text")
    )
    n_expected = lit(len(feed.columns))
    n_found = size("fields")
    reason = when(n_found < n_expected, "too_short").when(
        n_found > n_expected, "too_long"
    )
    if feed.delivered_with_quotes:
        reason = reason.when(
            has_unclosed_quote("element_at(fields, -1)"), "unclosed_quote"
        )
    validation_cols = {"n_expected": n_expected, "n_found": n_found, "reason": reason}
    return lines.withColumn("fields", fields).withColumns(validation_cols)


def field_values(feed: Feed) -> list[Column]:
    """Map ``fields`` to the feed's columns by position. Empty fields become null."""

    def extract_field(index: int) -> Column:
        field_expr = f"get(fields, {index})"
        return nullif(
            (
                unquote_field(field_expr)
                if feed.delivered_with_quotes
                else expr(field_expr)
            ),
            lit(""),
        )

    return [extract_field(index).alias(name) for index, name in enumerate(feed.columns)]


def select_valid_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return valid lines as feed rows, with their file path and line number."""
    return lines.filter("reason IS NULL").select(
        "file_path", "line_no", *field_values(feed)
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with the rejection reason and the expected and actual field counts."""
    rejected = lines.filter("reason IS NOT NULL")
    return rejected.select(
        "file_path", "line_no", "n_expected", "n_found", "reason", "line_text"
    )
