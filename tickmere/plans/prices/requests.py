"""Resolve users' price requests to tickers and serve the matching bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    sequence,
    when,
)

from tickmere.functions.dates import INTERVALS, period_start, parse_range_bound
from tickmere.operators.bars import ticker_date_window, filter_valid_bar_keys, resample
from tickmere.operators.companies import get_listed_tickers
from tickmere.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    cross_join_tickers,
    salt_hot_keys,
)
from tickmere.schemas import PRICE_VALUES
from tickmere.sources.calls import WHOLE_UNIVERSE
from tickmere.sources.prices import read_bars
from tickmere.sources.storage import materialise
from tickmere.sources.tables import Source, read_table

# A ticker list takes precedence over a single ticker. Inside a list, the universe keyword is an ordinary ticker.
_IS_UNIVERSE_REQUEST = f"tickers IS NULL AND ticker <=> '{WHOLE_UNIVERSE}'"
_NAMED_TICKERS = "coalesce(tickers, array(ticker))"

_RANGE_COLUMNS = ["first_day", "last_day"]
# Requests that match on these columns get the same bars.
_REQUEST_KEY = ["ticker", *_RANGE_COLUMNS, "price_interval"]


def resolve_ticker_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Expand each request into its distinct tickers, with an occurrence count and an ``in_universe`` flag.

    A request specifies a list of tickers, one ticker or the whole universe. Unknown and null tickers are kept.
    """
    requests = read_table(spark, source, "ticker_requests")
    summary = read_table(spark, source, "ticker_summary")

    explicit_tickers = requests.filter(f"NOT ({_IS_UNIVERSE_REQUEST})").selectExpr(
        "request_id", f"explode({_NAMED_TICKERS}) AS ticker"
    )
    ticker_counts = explicit_tickers.groupBy("request_id", "ticker").agg(
        count("*").alias("n_times")
    )
    explicit_entries = ticker_counts.join(
        get_listed_tickers(summary).withColumn("in_universe", lit(True)),
        "ticker",
        "left",
    )

    symbol_counts = summary.groupBy(col("symbol").alias("ticker")).agg(
        count("*").alias("n_times")
    )
    universe_entries = cross_join_tickers(
        requests.filter(_IS_UNIVERSE_REQUEST).select("request_id"), symbol_counts
    )
    resolved = explicit_entries.unionByName(
        universe_entries.withColumn("in_universe", isnotnull("ticker"))
    )
    return resolved.selectExpr(
        "request_id", "ticker", "n_times", "in_universe IS true AS in_universe"
    )


def serve_price_requests(
    spark: SparkSession,
    source: Source,
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the bars for all requests in one batch, using each request's tickers, date range and interval.

    Returns one row per request, ticker and period, resampled from the current bars within the request's range.
    Requests with an unparseable date, a reversed range or an unknown interval produce no rows.
    Each distinct ticker, range and interval is resampled once, however many requests share it.
    """
    valid_requests = _read_validated_requests(spark, source).filter("fault IS NULL")
    universe = get_listed_tickers(read_table(spark, source, "ticker_summary"))
    universe_entries = cross_join_tickers(
        valid_requests.filter(_IS_UNIVERSE_REQUEST).select(
            "request_id", *_REQUEST_KEY[1:]
        ),
        universe,
    )
    requested_tickers = materialise(
        _explode_requested_tickers(valid_requests).unionByName(universe_entries)
    )

    request_years = _explode_by_year(requested_tickers.select(_REQUEST_KEY).distinct())
    candidate_bars = read_bars(
        spark,
        source,
        lambda prices: _prefilter_prices(
            prices, _explode_by_year(requested_tickers), max_broadcast_bytes
        ),
    )
    matched_bars = _salted_join(
        request_years,
        candidate_bars.withColumn("year", _year_bucket("process_date")),
        ["ticker", "year"],
    )
    period = period_start("process_date", "price_interval").alias("period_start")
    resampled = resample(
        matched_bars.filter("process_date BETWEEN first_day AND last_day"),
        [*_REQUEST_KEY, period],
    )
    return _salted_join(requested_tickers, resampled, _REQUEST_KEY).select(
        "request_id", "ticker", "period_start", *PRICE_VALUES, "n_bars"
    )


def request_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Report each request's status and how many of its tickers have bars in the requested range.

    The ``status`` is ``complete``, ``partial`` or ``no_bars``. An invalid request has zero counts and reports
    its validation error instead: ``unreadable_date``, ``reversed_range`` or ``unknown_interval``.
    """
    prices = filter_valid_bar_keys(read_table(spark, source, "stock_prices"))
    available_dates = prices.groupBy(
        "ticker", _year_bucket("process_date").alias("year")
    ).agg(collect_set("process_date").alias("days"))
    requests = _read_validated_requests(spark, source)
    valid_requests = requests.filter("fault IS NULL")
    universe = get_listed_tickers(read_table(spark, source, "ticker_summary"))
    with_dates = _salted_join(
        _explode_by_year(_explode_requested_tickers(valid_requests)),
        available_dates,
        ["ticker", "year"],
        "left",
    )
    ticker_coverage = with_dates.groupBy("request_id", "ticker").agg(
        expr("any(exists(days, day -> day BETWEEN first_day AND last_day)) AS has_bars")
    )
    explicit_counts = ticker_coverage.groupBy("request_id").agg(
        count("*").alias("n_tickers"), count_if("has_bars").alias("n_served")
    )
    counts = explicit_counts.unionByName(
        _count_universe_coverage(
            valid_requests.filter(_IS_UNIVERSE_REQUEST), universe, available_dates
        )
    )

    with_counts = requests.join(counts, "request_id", "left").fillna(
        0, ["n_tickers", "n_served"]
    )
    status = """CASE WHEN fault IS NOT NULL THEN fault
                     WHEN n_served = 0 THEN 'no_bars'
                     WHEN n_served < n_tickers THEN 'partial'
                     ELSE 'complete' END AS status"""
    return with_counts.selectExpr("request_id", status, "n_tickers", "n_served")


def _count_universe_coverage(
    requests: DataFrame, universe: DataFrame, available_dates: DataFrame
) -> DataFrame:
    """Compute ``n_tickers`` and ``n_served`` for universe requests without cross joining requests and tickers.

    A ticker with bars in a range has exactly one such bar with no predecessor in that range. It is therefore
    enough to count tickers per (previous date, date) pair, and the calendar bounds the size of that table.
    """
    bar_dates = available_dates.join(universe, "ticker", "left_semi").select(
        "ticker", explode("days").alias("process_date")
    )
    with_previous = bar_dates.withColumns(
        {
            "previous": lag("process_date").over(ticker_date_window()),
            "year": _year_bucket("process_date"),
        }
    )
    date_pair_counts = with_previous.groupBy("year", "process_date", "previous").count()
    joined = _salted_join(
        _explode_by_year(requests.select(_RANGE_COLUMNS).distinct()),
        date_pair_counts,
        ["year"],
    )
    first_in_range = joined.filter(
        "process_date BETWEEN first_day AND last_day AND (previous >= first_day) IS NOT true"
    )
    served_counts = first_in_range.groupBy(_RANGE_COLUMNS).agg(
        F.sum("count").alias("n_served")
    )
    n_tickers = universe.select(count("*")).scalar().alias("n_tickers")
    return requests.join(served_counts, _RANGE_COLUMNS, "left").select(
        "request_id", n_tickers, "n_served"
    )


def _salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, salting the hot keys in ``left`` to spread their rows across tasks."""
    salted_left, replicated_right = salt_hot_keys(left, right, keys)
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")


def _read_validated_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Read the requests, apply defaults, parse their date ranges and record any validation error in ``fault``."""
    requests = read_table(spark, source, "ticker_requests").withColumns(
        {
            "first_day": parse_range_bound("start_date", "requested_at"),
            "last_day": parse_range_bound("end_date", "requested_at"),
            "price_interval": coalesce("price_interval", lit("1d")),
        }
    )
    validation_error = (
        when(expr("first_day IS NULL OR last_day IS NULL"), "unreadable_date")
        .when(expr("first_day > last_day"), "reversed_range")
        .when(~col("price_interval").isin(*INTERVALS), "unknown_interval")
    )
    return requests.withColumn("fault", validation_error)


def _explode_requested_tickers(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct ticker, excluding universe requests."""
    explicit_requests = requests.filter(f"NOT ({_IS_UNIVERSE_REQUEST})")
    return explicit_requests.selectExpr(
        "request_id",
        f"explode(array_distinct({_NAMED_TICKERS})) AS ticker",
        *_REQUEST_KEY[1:],
    )


def _explode_by_year(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per ``year``, a join key that avoids comparing the range with a full history."""
    return ranges.withColumn(
        "year", explode(sequence(_year_bucket("first_day"), _year_bucket("last_day")))
    )


def _year_bucket(date_column: str) -> Column:
    """Extract the year from a date or date string, clamped so that an open-ended range explodes into few rows."""
    return expr(f"least(greatest(try_cast(left({date_column}, 4) AS int), 1990), 2050)")


def _prefilter_prices(
    prices: DataFrame, request_years: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Drop price rows that cannot match any request before they are shuffled.

    Broadcasts one date range per requested ticker and year. If the ranges exceed ``max_broadcast_bytes``,
    returns all rows and leaves the filtering to the downstream join with the requests.
    """
    ranges = request_years.groupBy(col("ticker").alias("asked"), "year").agg(
        expr("string(min(first_day)) AS first_day"),
        expr("string(max(last_day)) AS last_day"),
    )
    broadcast_ranges = broadcast_if_small(ranges, max_broadcast_bytes)
    if broadcast_ranges is None:
        return prices
    in_range = expr("ticker = asked AND process_date BETWEEN first_day AND last_day")
    return prices.join(
        broadcast_ranges,
        in_range & (_year_bucket("process_date") == col("year")),
        "left_semi",
    )
