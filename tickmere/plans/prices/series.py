"""Time series metrics over each ticker's daily closes, computed without look-ahead."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    expr,
    greatest,
    lead,
    lit,
    posexplode,
    sort_array,
)

from tickmere.functions.dates import parse_iso_date
from tickmere.functions.numbers import DECIMAL
from tickmere.operators.bars import BAR_KEY, ticker_date_window, compute_daily_returns
from tickmere.operators.histories import (
    compute_range_extrema,
    history_start_offsets,
    map_histories,
)
from tickmere.sources.prices import estimate_history_partitions, read_closes
from tickmere.sources.tables import Source, read_table

TRADING_DAYS_PER_YEAR = 252

# Lookback for the 52-week high and low.
_YEAR_DAYS = 364

_CLOSE_SCHEMA = f"ticker string, process_date date, adjclose {DECIMAL}"


def ticker_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each ticker's total growth, maximum drawdown and annualised volatility over its full history."""
    cumulative_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    returns = compute_daily_returns(read_closes(spark, source))
    wealth = returns.withColumn(
        "log_wealth", F.sum("log_return").over(cumulative_window)
    )
    peaks = wealth.withColumn(
        "log_peak", greatest(F.max("log_wealth").over(cumulative_window), lit(0.0))
    )
    return peaks.groupBy("ticker").agg(
        count("*").alias("n_returns"),
        F.min("process_date").alias("first_date"),
        F.max("process_date").alias("last_date"),
        expr("exp(sum(log_return)) AS total_growth"),
        expr("exp(min(log_wealth - log_peak)) AS worst_peak_ratio"),
        expr(f"stddev_samp(log_return) * sqrt({TRADING_DAYS_PER_YEAR}) AS volatility"),
    )


def rolling_price_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Compute 20- and 50-close moving averages, the 20-close standard deviation, and the 52-week high and low.

    Averages and the standard deviation are null until their window is full. ``new_high`` flags a close above
    all earlier closes in the past 52 weeks. The windows are computed on arrays because Spark would
    re-aggregate the sliding frame for every row.
    """
    schema = (
        f"{_CLOSE_SCHEMA}, mean_20 double, mean_50 double, spread_20 double, "
        f"year_high {DECIMAL}, year_low {DECIMAL}, new_high boolean"
    )
    closes = _read_closes_with_level(spark, source)
    return map_histories(
        closes,
        _compute_rolling_metrics,
        schema,
        estimate_history_partitions(spark, source),
    )


def _compute_rolling_metrics(closes: pa.RecordBatch) -> pa.RecordBatch:
    row_index = np.arange(closes.num_rows)
    history_start = history_start_offsets(closes)

    def apply_rolling(window_size: int, agg_func: Callable) -> pa.Array:
        windows = sliding_window_view(
            np.pad(closes["level"].to_numpy(), (window_size - 1, 0)), window_size
        )
        return pa.array(
            agg_func(windows, axis=1), mask=row_index - history_start < window_size - 1
        )

    # Pack each ticker's start offset into the high bits so a lookback never crosses into another ticker.
    sort_key = (history_start << 32) + closes["process_date"].cast(
        pa.int32()
    ).to_numpy()
    lookback_start = np.searchsorted(sort_key, sort_key - _YEAR_DAYS)

    # Compute the extrema on ranks to preserve full decimal precision.
    sorted_closes = closes["adjclose"].unique().sort()
    rank = pc.index_in(closes["adjclose"], sorted_closes).to_numpy()
    prior_high_rank = compute_range_extrema(
        rank, lookback_start, np.maximum(row_index - 1, lookback_start), np.maximum
    )
    metrics = {
        "mean_20": apply_rolling(20, np.mean),
        "mean_50": apply_rolling(50, np.mean),
        "spread_20": apply_rolling(20, _sample_stddev),
        "year_high": sorted_closes.take(np.maximum(rank, prior_high_rank)),
        "year_low": sorted_closes.take(
            compute_range_extrema(rank, lookback_start, row_index, np.minimum)
        ),
        "new_high": rank > prior_high_rank,
    }
    return pa.record_batch(
        {name: closes[name] for name in (*BAR_KEY, "adjclose")} | metrics
    )


def _sample_stddev(windows: np.ndarray, axis: int) -> np.ndarray:
    # Subtract each window's last value so a constant window gives exactly zero.
    return np.std(windows - windows[:, -1:], axis=axis, ddof=1)


def exponential_averages(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exponential moving averages (EMAs) with spans 12 and 26, and their ratio as ``trend``.

    Both cover the full history, seeded with the ticker's first close. An EMA is recursive, so it cannot be
    expressed as a window function.
    """
    schema = f"{_CLOSE_SCHEMA}, ema_12 double, ema_26 double"
    closes = _read_closes_with_level(spark, source)
    averages = map_histories(
        closes, _compute_emas, schema, estimate_history_partitions(spark, source)
    )
    return averages.withColumn("trend", expr("ema_12 / ema_26"))


def _compute_emas(closes: pa.RecordBatch) -> pa.RecordBatch:
    histories = closes["level"].to_pandas().groupby(history_start_offsets(closes))
    for span in (12, 26):
        closes = closes.append_column(
            f"ema_{span}", pa.array(histories.ewm(span=span, adjust=False).mean())
        )
    return closes.drop_columns("level")


def _read_closes_with_level(spark: SparkSession, source: Source) -> DataFrame:
    """Read daily closes and add ``level``, the adjusted close cast to double."""
    return read_closes(spark, source).withColumn("level", expr("double(adjclose)"))


def calendar_filled_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill each ticker across all dates in the price table between its first and last close.

    ``source_date`` is the date the close was observed, and ``is_filled`` flags forward-filled rows.
    """
    prices = read_table(spark, source, "stock_prices")
    days = (
        prices.select("process_date")
        .distinct()
        .agg(collect_list(parse_iso_date("process_date")).alias("days"))
    )
    # Safe to broadcast: at most one row per date with a four-digit year, regardless of table size.
    calendar = broadcast(
        days.select(posexplode(sort_array("days")).alias("place", "process_date"))
    )

    indexed = read_closes(spark, source).join(calendar, "process_date")
    exploded = indexed.withColumn(
        "next_place", lead("place").over(ticker_date_window())
    ).selectExpr(
        "ticker",
        "adjclose",
        "process_date AS source_date",
        "explode(sequence(place, coalesce(next_place - 1, place))) AS place",
    )
    filled = exploded.join(calendar, "place")
    return filled.selectExpr(
        *BAR_KEY, "adjclose", "source_date", "source_date != process_date AS is_filled"
    )
