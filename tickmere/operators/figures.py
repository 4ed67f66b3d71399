"""Financial statements in long format: one figure per ticker, feed, period and line item."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode

from tickmere.functions.dates import parse_iso_date_sql
from tickmere.functions.numbers import finite_or_null

FIGURE_KEY = ("ticker", "feed", "period", "item_name")

# The latest response takes precedence; within a response, the first line and period index do.
FIGURE_PRECEDENCE_SQL = "(fetched_at, response_id, -line_no, -period_no)"


def extract_reported_figures(responses: DataFrame) -> DataFrame:
    """Explode error-free responses into one row per finite ``amount`` with an item name and a valid period."""
    metadata_cols = ["ticker", "feed", "fetched_at", "response_id"]
    # Parse the periods once per response, before exploding it into lines and amounts.
    period_dates = expr(f"transform(periods, period -> {parse_iso_date_sql('period')})")
    parsed = responses.filter("error_text IS NULL").withColumn("periods", period_dates)
    lines = parsed.select(
        *metadata_cols, "periods", posexplode("line_items").alias("line_no", "line")
    )
    amounts = lines.select(
        *metadata_cols,
        "periods",
        "line_no",
        "line.item_name",
        posexplode("line.amounts").alias("period_no", "amount"),
    )
    figures = amounts.withColumn("period", expr("get(periods, period_no)")).drop(
        "periods"
    )
    return figures.filter("item_name IS NOT NULL AND period IS NOT NULL").filter(
        finite_or_null("amount").isNotNull()
    )


def get_latest_figures(responses: DataFrame) -> DataFrame:
    """Return the latest reported ``amount`` for each ticker, feed, period and item."""
    latest_amount = expr(f"max_by(amount, {FIGURE_PRECEDENCE_SQL}) AS amount")
    return extract_reported_figures(responses).groupBy(*FIGURE_KEY).agg(latest_amount)


def pivot_figures_by_period(
    responses: DataFrame,
    items_by_feed: Mapping[str, Sequence[str]],
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot to one row per ticker and period that has any figure, with a column per item in ``items_by_feed``.

    Columns are named after their items. A name already used by an earlier feed is prefixed with its feed name.
    """
    columns: dict[str, Column] = {}
    for feed, items in items_by_feed.items():
        for item in items:
            name = f"{feed}_{item}" if item in columns else item
            latest = f"max_by(amount, {FIGURE_PRECEDENCE_SQL}) FILTER (WHERE feed = '{feed}' AND item_name = '{item}')"
            columns[name] = expr(latest).alias(name)
    return (
        extract_reported_figures(responses)
        .groupBy("ticker", "period")
        .agg(*columns.values(), *extra_aggs)
    )
