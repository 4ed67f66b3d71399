"""Per-ticker views of the raw stats table and the company dimension, neither of which has a unique key."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tickmere.functions.dates import parse_iso_date, parse_date_prefix
from tickmere.functions.numbers import as_decimals, as_market_size
from tickmere.operators.picks import greatest_per_key
from tickmere.schemas import METRICS, RATIO_METRICS

# Snapshots are ordered by collection date; the other columns are only tie-breakers.
STATS_PRECEDENCE = ("create_date", "process_date", *METRICS)


def get_latest_stats_rows(stats: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest raw stats row for each ticker, with values left as strings."""
    return greatest_per_key(
        stats.filter("ticker IS NOT NULL"), ["ticker"], STATS_PRECEDENCE, *extra_aggs
    )


def latest_stats(stats: DataFrame) -> DataFrame:
    """Return each ticker's latest ratios and ``market_cap`` as numbers. Nulls are not filled from older rows."""
    market_cap = as_market_size("market_cap_intraday_5").alias("market_cap")
    return get_latest_stats_rows(stats).select(
        "ticker", *as_decimals(*RATIO_METRICS), market_cap
    )


def get_company_attribute(summary: DataFrame, attribute: str) -> DataFrame:
    """Return the minimum non-null value of a dimension attribute for each ``ticker`` that has one.

    Joining to this instead of the dimension prevents fan-out from duplicate symbols. The result
    grows with the ticker universe, so it has no broadcast hint: Spark chooses between a broadcast
    and a shuffle join based on its runtime size.
    """
    non_null = summary.filter(f"symbol IS NOT NULL AND {attribute} IS NOT NULL")
    return non_null.groupBy(col("symbol").alias("ticker")).agg(
        F.min(attribute).alias(attribute)
    )


def get_ticker_sectors(summary: DataFrame) -> DataFrame:
    """Return ``ticker`` and ``gics_sector`` for tickers that have a sector."""
    return get_company_attribute(summary, "gics_sector")


def get_listed_tickers(summary: DataFrame) -> DataFrame:
    """Return the ticker universe: the distinct non-null symbols, as ``ticker``."""
    return (
        summary.selectExpr("symbol AS ticker").filter("ticker IS NOT NULL").distinct()
    )


def count_rows_per_ticker(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each ticker's row counts in the three raw tables and its latest price and stats dates."""
    summary, stats, prices = (
        tables[name] for name in ("ticker_summary", "ticker_stats", "stock_prices")
    )
    tagged_dfs = [
        summary.selectExpr("symbol AS ticker", "1 AS in_summary"),
        stats.select(
            "ticker",
            expr("1 AS in_stats"),
            parse_date_prefix("create_date").alias("stats_date"),
        ),
        prices.select(
            "ticker",
            expr("1 AS in_prices"),
            parse_iso_date("process_date").alias("price_date"),
        ),
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    return (
        unioned.filter("ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(
            count("in_summary").alias("summary_rows"),
            count("in_stats").alias("stats_rows"),
            count("in_prices").alias("price_rows"),
            F.max("price_date").alias("last_price_date"),
            F.max("stats_date").alias("last_stats_date"),
        )
    )
