"""Consistency checks across the three raw tables and their typed views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tickmere.functions.numbers import as_decimal, as_market_size
from tickmere.operators.companies import count_rows_per_ticker
from tickmere.operators.joins import broadcast_if_small
from tickmere.schemas import (
    BAR_COLUMNS,
    COMPANY_DETAILS,
    FEEDS,
    METRICS,
    PRICE_VALUES,
    SIZE_METRICS,
)
from tickmere.sources.storage import materialise
from tickmere.sources.tables import Source, read_table, small_table

_NUMERIC_COLUMNS = {"stock_prices": PRICE_VALUES, "ticker_stats": METRICS}


def number_parse_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each numeric string column: parse failures, most frequent unparseable value and parsed range.

    ``n_null``, ``n_parsed`` and ``n_failed`` sum to the row count of the column's table.
    """
    prices, stats = (
        _compute_parse_stats(read_table(spark, source, table), table)
        for table in _NUMERIC_COLUMNS
    )
    profile_key = ["table_name", "column_name"]
    parse_stats = (
        prices.unionByName(stats)
        .groupBy(*profile_key, "failed_text")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_parsed").alias("n_parsed"),
            F.min("least_value").alias("least_value"),
            F.max("greatest_value").alias("greatest_value"),
        )
    )
    profiles = parse_stats.groupBy(*profile_key).agg(
        expr("sum(n - n_parsed) FILTER (WHERE failed_text IS NULL) AS n_null"),
        F.sum("n_parsed").alias("n_parsed"),
        expr("sum(n) FILTER (WHERE failed_text IS NOT NULL) AS n_failed"),
        F.min("least_value").alias("least_value"),
        F.max("greatest_value").alias("greatest_value"),
        expr(
            "min_by(failed_text, (-n, failed_text)) FILTER (WHERE failed_text IS NOT NULL) AS top_failed_text"
        ),
    )
    table_column_pairs = [
        (table, name) for table, names in _NUMERIC_COLUMNS.items() for name in names
    ]
    all_columns = small_table(
        spark, table_column_pairs, "table_name string, column_name string"
    )
    return all_columns.join(profiles, profile_key, "left").fillna(
        0, ["n_null", "n_parsed", "n_failed"]
    )


def _compute_parse_stats(df: DataFrame, table: str) -> DataFrame:
    """Compute partial counts and ranges per column and ``failed_text`` (null for parseable or null values).

    Rows are pre-aggregated by their unparseable values, so all valid rows collapse into one before
    the table is unpivoted.
    """
    names = _NUMERIC_COLUMNS[table]
    parsed_columns = {
        f"_{name}": as_market_size(name) if name in SIZE_METRICS else as_decimal(name)
        for name in names
    }
    failed_texts = [
        expr(f"IF(_{name} IS NULL, {name}, NULL) AS failed_{name}") for name in names
    ]
    ranges = [
        expr(
            f"(count(_{name}) AS n, min(_{name}) AS low, max(_{name}) AS high) AS {name}"
        )
        for name in names
    ]
    aggregated = (
        df.withColumns(parsed_columns)
        .groupBy(*failed_texts)
        .agg(count("*").alias("n"), *ranges)
    )
    stack_args = ", ".join(
        f"'{name}', failed_{name}, {name}.n, {name}.low, {name}.high" for name in names
    )
    return aggregated.selectExpr(
        f"'{table}' AS table_name",
        "n",
        f"stack({len(names)}, {stack_args}) AS (column_name, failed_text, n_parsed, least_value, greatest_value)",
    )


def feed_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report each ticker's or symbol's row count per raw table and its lag behind the latest data.

    For a ticker outside the universe, ``likely_symbol`` suggests a symbol that differs only in
    case, padding or the share class separator.
    """
    tickers = materialise(
        count_rows_per_ticker(
            {feed.table: read_table(spark, source, feed.table) for feed in FEEDS}
        )
    )
    join_key = expr("replace(upper(trim(ticker)), '-', '.')")
    symbols = (
        tickers.filter("summary_rows > 0")
        .groupBy(join_key.alias("spelling"))
        .agg(F.min("ticker").alias("symbol"))
    )
    latest = tickers.agg(
        expr(
            "named_struct('price', max(last_price_date), 'stats', max(last_stats_date))"
        )
    ).scalar()
    return (
        tickers.withColumns({"spelling": join_key, "newest": latest})
        .join(symbols, "spelling", "left")
        .selectExpr(
            *tickers.columns,
            "datediff(newest.price, last_price_date) AS price_lag_days",
            "datediff(newest.stats, last_stats_date) AS stats_lag_days",
            "IF(summary_rows = 0, symbol, NULL) AS likely_symbol",
        )
    )


def symbol_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate symbols in the dimension, their conflicting columns and their join fan-out in the price view."""
    summary = read_table(spark, source, "ticker_summary").filter("symbol IS NOT NULL")
    conflicts_sql = ", ".join(
        f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in COMPANY_DETAILS
    )
    versions = summary.groupBy("symbol", *COMPANY_DETAILS).count()
    symbols = versions.groupBy("symbol").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
        expr(f"concat_ws(',', {conflicts_sql}) AS differing_columns"),
    )

    # A shuffle join on raw rows would skew on hot tickers, so count all bars if the duplicates can't be broadcast.
    prices = read_table(spark, source, "stock_prices")
    duplicate_tickers = broadcast_if_small(
        summary.groupBy(col("symbol").alias("ticker")).count().filter("count > 1")
    )
    if duplicate_tickers is not None:
        prices = prices.join(duplicate_tickers, "ticker", "left_semi")
    bars = prices.select(*BAR_COLUMNS).distinct()
    bar_counts = bars.groupBy(col("ticker").alias("symbol")).agg(
        count("*").alias("n_bars")
    )
    conflicts = (
        symbols.filter("n_rows > 1")
        .join(bar_counts, "symbol", "left")
        .fillna({"n_bars": 0})
    )
    return conflicts.withColumn("surplus_rows", expr("n_bars * (n_rows - 1)"))
