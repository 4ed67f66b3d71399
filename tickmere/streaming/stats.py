"""Streaming job that maintains the latest valuation for each ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tickmere.functions.numbers import DECIMAL, as_decimals, as_market_size
from tickmere.operators.companies import get_latest_stats_rows
from tickmere.sources.tables import Source
from tickmere.streaming.job import StreamJob

_LATEST_SCHEMA = (
    f"ticker string, create_date string, market_cap {DECIMAL}, enterprise_value {DECIMAL}, "
    f"trailing_p_over_e {DECIMAL}, forward_p_over_e_1 {DECIMAL}, n_rows bigint"
)


def stream_latest_stats(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Maintain ``latest_stats`` with one row per ticker, so that readers need not scan the full history.

    The state store holds each ticker's latest raw row and row count, and a late-arriving older row never
    overwrites a newer one. Each batch writes only the tickers it updates.
    """
    job = StreamJob(spark, source, "latest-stats", **options)
    table = job.table("latest_stats", _LATEST_SCHEMA)
    latest = get_latest_stats_rows(
        job.read("ticker_stats"), count("*").alias("n_rows")
    ).select(
        "ticker",
        "create_date",
        as_market_size("market_cap_intraday_5").alias("market_cap"),
        as_market_size("enterprise_value_3").alias("enterprise_value"),
        *as_decimals("trailing_p_over_e", "forward_p_over_e_1"),
        "n_rows",
    )
    job.upsert(latest, table, ["ticker"])
    return table.read()
