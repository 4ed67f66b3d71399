"""Weekly and monthly bar resampling and period-over-period growth."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, max_by, trunc

from tickmere.functions.dates import (
    validate_interval,
    parse_date_argument,
    period_start,
)
from tickmere.functions.numbers import ratio
from tickmere.operators.bars import (
    lagged_month_end_close,
    get_month_end_closes,
    resample,
)
from tickmere.schemas import PRICE_VALUES
from tickmere.sources.prices import read_bars, read_closes
from tickmere.sources.tables import Source


def weekly_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Resample each ticker's full history to weekly bars (Monday to Sunday)."""
    bars = read_bars(spark, source)
    return resample(bars, ["ticker", trunc("process_date", "week").alias("week_start")])


def bars_in_range(
    spark: SparkSession,
    source: Source,
    start_date: str | None = None,
    end_date: str | None = None,
    interval: str = "1d",
    tickers: str | Sequence[str] | None = None,
) -> DataFrame:
    """Current bars by day, week or month between two month/day/year dates, with growth over the one before.

    Both dates are included, and a missing one leaves that end open. ``tickers`` is one ticker, a list, or
    None for all. The dates and tickers are filtered in the scan, and a lake reads only those months.
    """
    first_day = date.min if start_date is None else parse_date_argument(start_date)
    last_day = date.max if end_date is None else parse_date_argument(end_date)
    predicate = col("process_date").between(first_day.isoformat(), last_day.isoformat())
    if tickers is not None:
        predicate &= col("ticker").isin(
            [tickers] if isinstance(tickers, str) else list(tickers)
        )

    daily_bars = read_bars(
        spark, source, lambda df: df.filter(predicate), (first_day, last_day)
    )
    if validate_interval(interval) == "1d":
        bars = daily_bars.selectExpr(
            "ticker", "process_date AS period_start", *PRICE_VALUES, "1L AS n_bars"
        )
    else:
        # Repartition by ticker so the aggregation and the growth window share one shuffle.
        period = period_start("process_date", f"'{interval}'").alias("period_start")
        bars = resample(daily_bars.repartition("ticker"), ["ticker", period]).drop(
            "first_date", "last_date"
        )
    lagged = bars.withColumn(
        "previous",
        lag("adjclose").over(Window.partitionBy("ticker").orderBy("period_start")),
    )
    return lagged.withColumn("adjclose_growth", ratio("adjclose", "previous")).drop(
        "previous"
    )


def weekly_bars_in_range(
    spark: SparkSession,
    source: Source,
    *,
    start_date: str = "1/2/2019",
    end_date: str = "2/24/2021",
) -> DataFrame:
    """Weekly bars of all tickers between two month/day/year dates, which may cut a week short, with their growth."""
    return bars_in_range(spark, source, start_date, end_date, "1wk")


def monthly_bars_in_range(
    spark: SparkSession,
    source: Source,
    *,
    start_date: str = "01/1/2019",
    end_date: str = "02/28/2021",
) -> DataFrame:
    """Monthly bars of all tickers between two month/day/year dates, with month-on-month growth."""
    return bars_in_range(spark, source, start_date, end_date, "1mo").withColumnRenamed(
        "period_start", "month_start"
    )


def monthly_growth_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot month-over-month growth to one row per ticker and year, and add year-over-year growth."""
    month_end_closes = get_month_end_closes(read_closes(spark, source))
    monthly_growth = month_end_closes.withColumn(
        "growth", col("closing") / lagged_month_end_close(1)
    )
    pivoted = monthly_growth.groupBy("ticker", expr("int(month div 12) AS year")).agg(
        *[
            expr(f"max(growth) FILTER (WHERE month % 12 = {month}) AS m{month + 1:02d}")
            for month in range(12)
        ],
        max_by("closing", "month").alias("closing"),
    )
    previous_year_close = F.max("closing").over(
        Window.partitionBy("ticker").orderBy("year").rangeBetween(-1, -1)
    )
    return pivoted.withColumn("year_growth", col("closing") / previous_year_close).drop(
        "closing"
    )
