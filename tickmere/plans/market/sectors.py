"""Sector metrics: cap-weighted index, daily breadth and return quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    percentile_approx,
    product,
    year,
)

from tickmere.functions.numbers import as_market_size
from tickmere.operators.bars import compute_daily_returns
from tickmere.operators.companies import get_ticker_sectors
from tickmere.operators.joins import join_as_of
from tickmere.operators.order_stats import aggregate_with_medians
from tickmere.operators.picks import greatest_per_key
from tickmere.sources.prices import read_closes
from tickmere.sources.tables import Source, read_table

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_SECTOR_DAY_KEY = ["gics_sector", "process_date"]


def cap_weighted_sector_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a daily sector index (base 100), weighting each ticker's growth by its last market cap before that day.

    A ticker is included from the day after its first known market cap, which avoids look-ahead bias.
    """
    returns = compute_daily_returns(read_closes(spark, source)).withColumn(
        "day", expr("string(process_date)")
    )
    weights = _get_daily_weights(read_table(spark, source, "ticker_stats"))
    weighted = join_as_of(returns, weights, "ticker", "day", same_time=False).filter(
        "weight IS NOT NULL"
    )

    with_sector = weighted.join(
        get_ticker_sectors(read_table(spark, source, "ticker_summary")), "ticker"
    )
    daily_growth = with_sector.groupBy(*_SECTOR_DAY_KEY).agg(
        count("*").alias("n_tickers"),
        expr("sum(weight * exp(log_return)) / sum(weight) AS growth"),
    )
    return daily_growth.withColumn(
        "index_level", 100 * product("growth").over(_sector_cumulative_window())
    )


def _get_daily_weights(stats: DataFrame) -> DataFrame:
    """Return the latest positive market cap per ticker and collection ``day``, as ``weight``.

    ``day`` stays a string: a collection timestamp sorts before a date if and only if its first ten characters do.
    """
    market_caps = stats.filter(
        "ticker IS NOT NULL AND create_date IS NOT NULL"
    ).withColumns(
        {
            "day": expr("left(create_date, 10)"),
            "cap": as_market_size("market_cap_intraday_5"),
        }
    )
    latest_caps = greatest_per_key(
        market_caps.filter("cap > 0"), ["ticker", "day"], ["create_date", "cap"]
    )
    return latest_caps.selectExpr("ticker", "day", "double(cap) AS weight")


def sector_daily_breadth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute advance/decline counts, mean and median growth, and the advance-decline line per sector and day."""
    daily_breadth = aggregate_with_medians(
        _read_sector_returns(spark, source).withColumn("growth", exp("log_return")),
        _SECTOR_DAY_KEY,
        {"median_growth": "growth"},
        expr("count_if(log_return > 0) AS n_up"),
        expr("count_if(log_return < 0) AS n_down"),
        expr("count_if(log_return = 0) AS n_flat"),
        avg("growth").alias("mean_growth"),
    )
    return daily_breadth.withColumn(
        "advance_line",
        F.sum(col("n_up") - col("n_down")).over(_sector_cumulative_window()),
    )


def approx_return_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate daily return quantiles per sector and year, with a rank error of at most 0.1%."""
    yearly_stats = (
        _read_sector_returns(spark, source)
        .groupBy("gics_sector", year("process_date").alias("year"))
        .agg(
            count("*").alias("n_returns"),
            percentile_approx(
                "log_return", list(QUANTILES.values()), accuracy=1000
            ).alias("quantiles"),
        )
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return yearly_stats.selectExpr("gics_sector", "year", "n_returns", *quantile_exprs)


def _read_sector_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Read daily returns with each ticker's sector, which is null if the ticker has none."""
    returns = compute_daily_returns(read_closes(spark, source))
    return returns.join(
        get_ticker_sectors(read_table(spark, source, "ticker_summary")),
        "ticker",
        "left",
    )


def _sector_cumulative_window() -> WindowSpec:
    """Return a cumulative window per sector, ordered by date. With one row per day, partition size is bounded."""
    return (
        Window.partitionBy("gics_sector")
        .orderBy("process_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
