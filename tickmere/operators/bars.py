"""Derive deduplicated bars, closes, returns and resampled bars from raw price rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    lag,
    spark_partition_id,
    stddev_samp,
    try_sum,
)

from tickmere.functions.dates import parse_iso_date, month_index_sql
from tickmere.functions.numbers import as_decimals, ratio
from tickmere.operators.picks import greatest_per_key
from tickmere.schemas import PRICE_VALUES

BAR_KEY = ("ticker", "process_date")

# Keep the most recently collected row per ticker and day; the value columns are only tiebreakers.
BAR_PRECEDENCE = ("create_date", "adjclose", "open", "high", "low", "close", "volume")
CLOSE_PRECEDENCE = BAR_PRECEDENCE[:2]

# An absolute log return above this is treated as a vendor error or an unadjusted split, not a price move.
MAX_LOG_RETURN = 0.5


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("process_date")


def repartition_by_ticker(df: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Repartition ``df`` by ticker into ``n_partitions``, defaulting to the session's shuffle partition count."""
    return (
        df.repartition(n_partitions, "ticker")
        if n_partitions
        else df.repartition("ticker")
    )


def filter_valid_bar_keys(prices: DataFrame) -> DataFrame:
    """Keep raw rows with a non-null ticker and a valid date, and cast ``process_date`` to a date."""
    valid_df = prices.filter("ticker IS NOT NULL").filter(
        parse_iso_date("process_date").isNotNull()
    )
    return valid_df.withColumn("process_date", expr("try_cast(process_date AS date)"))


def get_latest_price_rows(valid_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest row per ticker and day, leaving its values as strings."""
    return greatest_per_key(valid_df, BAR_KEY, BAR_PRECEDENCE, *extra_aggs)


def current_bars(prices: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Return one typed bar per ticker and day, with its ``create_date`` and raw row count ``n_rows``.

    ``n_partitions`` overrides the session setting for all shuffles and applies :func:`repartition_by_ticker`.
    """
    df = filter_valid_bar_keys(prices)
    n_rows = count("*").alias("n_rows")
    if n_partitions:
        # An explicit repartition has no map-side combine. Deduplicating per input partition first keeps a skewed
        # ticker or day spread across tasks; the second pass shares its shuffle with downstream per-ticker steps.
        salted_df = df.withColumn("_split", spark_partition_id()).repartition(
            n_partitions, "ticker", "_split"
        )
        df = repartition_by_ticker(
            greatest_per_key(salted_df, [*BAR_KEY, "_split"], BAR_PRECEDENCE, n_rows),
            n_partitions,
        )
        n_rows = F.sum("n_rows").alias("n_rows")
    return get_latest_price_rows(df, n_rows).select(
        *BAR_KEY, *as_decimals(*PRICE_VALUES), "create_date", "n_rows"
    )


def get_daily_closes(prices: DataFrame) -> DataFrame:
    """Return the latest ``adjclose`` per ticker and day, keeping it only if positive."""
    latest_df = greatest_per_key(
        filter_valid_bar_keys(prices), BAR_KEY, CLOSE_PRECEDENCE
    )
    return latest_df.select(*BAR_KEY, *as_decimals("adjclose")).filter("adjclose > 0")


def with_growth(closes: DataFrame) -> DataFrame:
    """Add ``growth``, the ratio of each close to the ticker's previous close, regardless of date gaps."""
    lagged_df = closes.withColumn(
        "_previous", lag("adjclose").over(ticker_date_window())
    )
    return lagged_df.withColumn("growth", ratio("adjclose", "_previous")).drop(
        "_previous"
    )


def compute_daily_returns(closes: DataFrame) -> DataFrame:
    """Compute ``log_return`` per ticker and day, dropping outliers beyond :data:`MAX_LOG_RETURN`."""
    double_closes = closes.withColumn("adjclose", expr("CAST(adjclose AS double)"))
    returns = with_growth(double_closes).selectExpr(
        *BAR_KEY, "ln(growth) AS log_return"
    )
    return returns.filter(f"abs(log_return) <= {MAX_LOG_RETURN}")


def build_return_series(closes: DataFrame, min_returns: int) -> DataFrame:
    """Build one row per ticker with at least ``min_returns`` returns; ``returns`` is an array of (epoch day, value)."""
    series_df = (
        compute_daily_returns(closes)
        .groupBy("ticker")
        .agg(
            expr(
                "collect_list(named_struct('day', unix_date(process_date), 'value', log_return)) AS returns"
            ),
            count("*").alias("n_returns"),
            expr("min(log_return) < max(log_return) AS varies"),
            avg("log_return").alias("mean"),
            stddev_samp("log_return").alias("deviation"),
            expr("sqrt(sum(log_return * log_return)) AS length"),
        )
    )
    return series_df.filter(f"n_returns >= {int(min_returns)}")


def get_month_end_closes(closes: DataFrame) -> DataFrame:
    """Return each ticker's last close of each month as a double; ``month`` counts months since year 0.

    The result is partitioned by ticker, so per-ticker windows over months need no further shuffle.
    """
    month = expr(f"{month_index_sql('process_date')} AS month")
    last_close = expr("max_by(CAST(adjclose AS double), process_date) AS closing")
    return closes.repartition("ticker").groupBy("ticker", month).agg(last_close)


def lagged_month_end_close(months: int) -> Column:
    """Return the ticker's close exactly ``months`` months earlier, or null. Use on :func:`get_month_end_closes`."""
    return F.max("closing").over(
        Window.partitionBy("ticker").orderBy("month").rangeBetween(-months, -months)
    )


def resample(bars: DataFrame, group_keys: Sequence[str | Column]) -> DataFrame:
    """Aggregate daily bars to one bar per ``group_keys``, which define the period. Null values are ignored."""

    def first_non_null(name: str) -> Column:
        return expr(
            f"min_by({name}, process_date) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )

    def last_non_null(name: str) -> Column:
        return expr(
            f"max_by({name}, process_date) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )

    return bars.groupBy(*group_keys).agg(
        first_non_null("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_non_null("close"),
        last_non_null("adjclose"),
        try_sum("volume").alias("volume"),
        count("*").alias("n_bars"),
        F.min("process_date").alias("first_date"),
        F.max("process_date").alias("last_date"),
    )
