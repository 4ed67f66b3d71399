"""Freshness checks for late-arriving and stale prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, lag

from tickmere.functions.dates import parse_date_prefix
from tickmere.operators.bars import BAR_KEY, ticker_date_window, filter_valid_bar_keys
from tickmere.sources.prices import read_closes
from tickmere.sources.tables import Source, read_table


def bar_arrival_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Count each day's bars by delay to first collection: same day, within a week, later or unknown.

    This shows how long a day's prices take to become complete, and so the lookback that consumers need.
    """
    rows = filter_valid_bar_keys(read_table(spark, source, "stock_prices"))
    bars = rows.groupBy(*BAR_KEY).agg(
        F.min(parse_date_prefix("create_date")).alias("first_collected")
    )
    delays = bars.withColumn("delay", datediff("first_collected", "process_date"))
    return delays.groupBy("process_date").agg(
        count("*").alias("n_bars"),
        expr("count_if(delay <= 0) AS n_same_day"),
        expr("count_if(delay BETWEEN 1 AND 7) AS n_within_week"),
        expr("count_if(delay > 7) AS n_later"),
        expr("count_if(delay IS NULL) AS n_unknown"),
        F.max("delay").alias("longest_delay_days"),
    )


def frozen_price_stretches(
    spark: SparkSession, source: Source, *, min_closes: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_closes`` consecutive identical closes per ticker.

    These occur when the vendor keeps sending the last price of a halted or delisted ticker, which
    makes it appear risk-free.
    """
    closes = read_closes(spark, source)
    flagged = closes.withColumn(
        "moved", col("adjclose") != lag("adjclose").over(ticker_date_window())
    )
    with_streak_id = flagged.withColumn(
        "stretch", count_if("moved").over(ticker_date_window())
    )
    streaks = with_streak_id.groupBy("ticker", "stretch", "adjclose").agg(
        F.min("process_date").alias("first_date"),
        F.max("process_date").alias("last_date"),
        count("*").alias("n_closes"),
    )
    return streaks.filter(col("n_closes") >= min_closes).drop("stretch")
