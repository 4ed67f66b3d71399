"""Classification of bars as daily, weekly, monthly or unfinished, which the price table does not record."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    ln,
    unix_date,
    weekday,
    when,
)

from tickmere.functions.numbers import as_decimal, as_decimals, ratio
from tickmere.operators.bars import BAR_KEY, CLOSE_PRECEDENCE, filter_valid_bar_keys
from tickmere.operators.joins import salted_lookup_join
from tickmere.operators.picks import greatest_per_key
from tickmere.sources.storage import materialise
from tickmere.sources.tables import Source, read_table


class _Interval(NamedTuple):
    """A bar interval. ``allowed`` is a SQL predicate for its valid dates; ``last_day`` is SQL for its last trading day."""

    code: str
    kind: str
    trading_days: int
    allowed: str
    last_day: str


_LAST_WEEKDAY_OF_MONTH = (
    "date_sub(last_day(process_date), greatest(weekday(last_day(process_date)) - 4, 0))"
)
_DAILY = _Interval("1d", "daily", 1, "true", "process_date")
_WEEKLY = _Interval(
    "1wk", "weekly", 5, "weekday(process_date) = 0", "date_add(process_date, 4)"
)
_MONTHLY = _Interval(
    "1mo", "monthly", 21, "day(process_date) = 1", _LAST_WEEKDAY_OF_MONTH
)
_INTERVALS_LONGEST_FIRST = (_MONTHLY, _WEEKLY, _DAILY)

# Approximate bar-to-bar standard deviation of a ticker's log volume.
_VOLUME_SPREAD = 0.6

# Additive smoothing, so that strong volume evidence can still select an interval the ticker has never had.
_PRIOR_PSEUDOCOUNT = 0.1


def classify_bar_intervals(
    spark: SparkSession, source: Source, *, closing_hour: int = 16
) -> DataFrame:
    """Label each ticker's bars with ``price_interval`` and ``bar_kind``, and compute growth per interval.

    Each collection fetches a single interval, which is inferred from its dates: all on the first of a
    month, all on Mondays, or neither. A single bar whose date also fits a longer interval is classified by
    comparing its volume with the ticker's unambiguous bars; ``decided_by`` records the method used. A bar
    collected before ``closing_hour`` on its period's last trading day is ``unfinished``.

    Keeps the latest finished bar and the latest unfinished bar per ticker, interval and day.
    Growth is relative to the previous finished bar of the same interval.
    """
    bars = _label_close_intervals(
        read_table(spark, source, "stock_prices"), closing_hour
    )
    keys = [*BAR_KEY, "price_interval", "bar_kind"]
    latest_bars = greatest_per_key(
        bars, keys, [*CLOSE_PRECEDENCE, "decided_by"], F.sum("count").alias("n_rows")
    )
    typed_bars = latest_bars.select(
        *keys, "decided_by", "n_rows", "create_date", *as_decimals("adjclose")
    )
    interval_window = Window.partitionBy("ticker", "price_interval").orderBy(
        unix_date("process_date")
    )
    last_finished = expr("last(IF(bar_kind != 'unfinished', adjclose, NULL), true)")
    with_previous = typed_bars.withColumn(
        "previous",
        last_finished.over(interval_window.rangeBetween(Window.unboundedPreceding, -1)),
    )
    return with_previous.withColumn(
        "adjclose_growth", ratio("adjclose", "previous")
    ).drop("previous")


def _label_close_intervals(prices: DataFrame, closing_hour: int) -> DataFrame:
    """Add ``price_interval``, ``bar_kind`` and ``decided_by`` to the raw closes that have a ticker and a valid date."""
    valid_rows = filter_valid_bar_keys(prices).select(
        *BAR_KEY, *CLOSE_PRECEDENCE, ln(as_decimal("volume")).alias("log_volume")
    )
    is_ambiguous = f"({_MONTHLY.allowed} OR {_WEEKLY.allowed})"
    daily_bars = valid_rows.filter(f"NOT {is_ambiguous}").withColumns(
        {
            "count": lit(1),
            "price_interval": lit(_DAILY.code),
            "decided_by": lit("calendar"),
        }
    )
    # Only ambiguous rows are joined, after deduplication. The same scan also aggregates the daily rows.
    ambiguous_key = expr(
        f"IF({is_ambiguous}, struct(process_date, adjclose, log_volume), NULL) AS in_doubt"
    )
    bar_stats = materialise(
        valid_rows.groupBy("ticker", "create_date", ambiguous_key).agg(
            count("*").alias("count"),
            F.min("process_date").alias("first_day"),
            F.max("process_date").alias("process_date"),
            F.sum("log_volume").alias("volume_sum"),
            count("log_volume").alias("n_volumes"),
        )
    )
    ambiguous_bars = bar_stats.filter("in_doubt IS NOT NULL").select(
        "ticker", "create_date", "in_doubt.*", "count"
    )
    labelled = daily_bars.unionByName(
        _classify_ambiguous_bars(ambiguous_bars, _infer_collection_spacing(bar_stats))
    )

    def bar_kind_sql(interval: _Interval) -> str:
        closed_at = f"timestampadd(HOUR, {int(closing_hour)}, CAST({interval.last_day} AS timestamp_ntz))"
        return f"IF(try_cast(create_date AS timestamp_ntz) < {closed_at}, 'unfinished', '{interval.kind}')"

    return labelled.withColumn(
        "bar_kind", _case_by_interval("price_interval", bar_kind_sql)
    )


def _classify_ambiguous_bars(
    ambiguous_bars: DataFrame, collections: DataFrame
) -> DataFrame:
    """Add ``price_interval`` and ``decided_by`` to rows whose date also fits a weekly or monthly bar."""
    spacings = collections.filter("spans_days").select(
        "ticker", "create_date", "spacing"
    )
    with_spacing = ambiguous_bars.join(spacings, ["ticker", "create_date"], "left")
    calendar_interval = coalesce(
        "spacing", when(weekday("process_date") > 4, _MONTHLY.code)
    )
    return salted_lookup_join(
        with_spacing, _compute_ticker_priors(collections), ["ticker"]
    ).select(
        *ambiguous_bars.columns,
        coalesce(calendar_interval, _most_likely_interval()).alias("price_interval"),
        when(calendar_interval.isNull(), "volume")
        .otherwise("calendar")
        .alias("decided_by"),
    )


def _infer_collection_spacing(bar_stats: DataFrame) -> DataFrame:
    """Infer ``spacing``, the longest interval consistent with all bar dates, per ticker and collection time."""
    when_clauses = " ".join(
        f"WHEN every({interval.allowed}) THEN '{interval.code}'"
        for interval in _INTERVALS_LONGEST_FIRST
    )
    return (
        bar_stats.filter("create_date IS NOT NULL")
        .groupBy("ticker", "create_date")
        .agg(
            expr("min(first_day) < max(process_date) AS spans_days"),
            expr(f"CASE {when_clauses} END AS spacing"),
            F.sum("count").alias("n_bars"),
            expr("try_divide(sum(volume_sum), sum(n_volumes)) AS log_volume"),
        )
    )


def _compute_ticker_priors(collections: DataFrame) -> DataFrame:
    """Compute each ticker's count of unambiguous bars per interval and its mean log volume per trading day."""
    unambiguous = collections.filter(f"spans_days OR spacing = '{_DAILY.code}'")
    trading_days = _case_by_interval(
        "spacing", lambda interval: str(interval.trading_days)
    )
    return unambiguous.groupBy("ticker").agg(
        avg(col("log_volume") - ln(trading_days)).alias("daily_volume"),
        *[
            expr(
                f"sum(n_bars) FILTER (WHERE spacing = '{interval.code}') AS n_{interval.kind}"
            )
            for interval in _INTERVALS_LONGEST_FIRST
        ],
    )


def _most_likely_interval() -> Column:
    """Select the interval with the highest posterior among those valid for the bar's date; ties go to the shorter."""
    candidates = []
    for interval in _INTERVALS_LONGEST_FIRST:
        log_prior = f"ln(coalesce(n_{interval.kind}, 0) + {_PRIOR_PSEUDOCOUNT})"
        z_score = f"(log_volume - daily_volume - ln({interval.trading_days})) / {_VOLUME_SPREAD}"
        log_posterior = f"{log_prior} - coalesce(pow({z_score}, 2) / 2, 0)"
        candidate = f"({log_posterior} AS posterior, -{interval.trading_days} AS shorter, '{interval.code}' AS code)"
        candidates.append(expr(f"IF({interval.allowed}, {candidate}, NULL)"))
    return greatest(*candidates)["code"]


def _case_by_interval(code_column: str, to_sql: Callable[[_Interval], str]) -> Column:
    """Build a CASE expression that maps each interval code in ``code_column`` to ``to_sql(interval)``."""
    when_clauses = " ".join(
        f"WHEN '{interval.code}' THEN {to_sql(interval)}"
        for interval in _INTERVALS_LONGEST_FIRST
    )
    return expr(f"CASE {code_column} {when_clauses} END")
