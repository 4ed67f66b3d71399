"""SQL views over the raw tables.

The views reference tables by name, so each query resolves them against the currently registered
tables. Files added by another session become visible after ``REFRESH TABLE``, as with any file-based table,
or for a lake after :meth:`~tickmere.lake.layout.Lake.publish`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tickmere.functions.dates import parse_iso_date_sql
from tickmere.functions.numbers import decimal_sql, ratio_sql, market_size_sql
from tickmere.operators.bars import BAR_PRECEDENCE
from tickmere.operators.companies import STATS_PRECEDENCE
from tickmere.operators.windows import lag_in_blocks_sql
from tickmere.schemas import (
    BAR_COLUMNS,
    COMPANY_DETAILS,
    PRICE_VALUES,
    RATIO_METRICS,
    SIZE_METRICS,
)
from tickmere.sources.tables import Source, read_table

# Name of the view that exposes a lake's loaded prices with their run lineage columns.
LOADED_PRICES = "loaded_prices"

_COMPANY_DETAILS_SQL = ", ".join(COMPANY_DETAILS)
_VALUE_ORDER = BAR_PRECEDENCE[1:]


def stats_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticker's latest valuation with numeric ratios, expanded size metrics and company details.

    Non-numeric values become null without dropping the row. The dimension is left-joined, giving one row
    per matching dimension row, or one with null details if none match. Published as ``stats_view``.
    """
    return _publish_view(
        spark, source, "stats_view", _stats_sql(), "ticker_stats", "ticker_summary"
    )


def stock_prices_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated numeric price bars with growth over the previous bar and company details.

    A revised bar is kept alongside the original. Published as ``stock_prices_view``.
    """
    return _publish_view(
        spark,
        source,
        "stock_prices_view",
        _prices_sql(),
        "stock_prices",
        "ticker_summary",
    )


def unique_date_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct dates in the price table as raw strings. Published as ``unique_date_view``."""
    return _publish_view(
        spark, source, "unique_date_view", _dates_sql(), "stock_prices"
    )


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view so that SQL queries and views can reference it by name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def define_views(spark: SparkSession) -> None:
    """Define the stats, price, date and interval views over the tables registered by :func:`register_tables`."""
    for view_name, sql in _view_queries().items():
        _create_temp_view(spark, view_name, sql)


def define_catalog_views(
    spark: SparkSession, database: str, table_queries: Mapping[str, str]
) -> None:
    """Create permanent views in ``database`` for the raw tables in ``table_queries`` and the views over them."""
    prefix = f"{quote_identifier(database)}."
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    for view_name, sql in {**table_queries, **_view_queries(prefix)}.items():
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}{view_name} AS {sql}")


def quote_identifier(name: str) -> str:
    """Quote a name or path as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def _view_queries(prefix: str = "") -> dict[str, str]:
    """Return the SQL for each view, with raw table names qualified by ``prefix``."""
    return {
        "stats_view": _stats_sql(prefix),
        "stock_prices_view": _prices_sql(prefix),
        "interval_prices_view": _interval_prices_sql(prefix),
        "unique_date_view": _dates_sql(prefix),
    }


def _publish_view(
    spark: SparkSession, source: Source, view_name: str, sql: str, *table_names: str
) -> DataFrame:
    register_tables({name: read_table(spark, source, name) for name in table_names})
    _create_temp_view(spark, view_name, sql)
    return spark.table(view_name)


def _create_temp_view(spark: SparkSession, view_name: str, sql: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS {sql}")


def _dates_sql(prefix: str = "") -> str:
    return f"SELECT DISTINCT process_date FROM {prefix}stock_prices"


def _stats_sql(prefix: str = "") -> str:
    metric_exprs = [
        *(f"{decimal_sql(f'newest.{name}')} AS {name}" for name in RATIO_METRICS),
        *(f"newest.{name}" for name in SIZE_METRICS),
        *(
            f"{market_size_sql(f'newest.{name}')} AS {name}_expanded"
            for name in SIZE_METRICS
        ),
    ]
    latest_stats_sql = f"max(struct({', '.join(STATS_PRECEDENCE)}))"
    return f"""
        SELECT ticker, {_COMPANY_DETAILS_SQL}, latest.* EXCEPT (ticker)
        FROM (
            SELECT ticker, {", ".join(metric_exprs)}
            FROM (SELECT ticker, {latest_stats_sql} AS newest FROM {prefix}ticker_stats GROUP BY ticker)
        ) AS latest
        LEFT JOIN {prefix}ticker_summary ON ticker = symbol
    """


def _prices_sql(prefix: str = "") -> str:
    # A ticker polled all day can have any number of distinct bars, so compute the lag in ten-day blocks to limit skew.
    # Rows without a date are partitioned by adjusted close instead.
    block_keys = [
        "left(process_date, 9)",
        "IF(length(process_date) >= 9, NULL, adjclose)",
    ]
    order_cols = ["process_date", *_VALUE_ORDER]
    lagged_bars_sql = lag_in_blocks_sql(
        f"{prefix}stock_prices",
        BAR_COLUMNS,
        "ticker",
        block_keys,
        order_cols,
        "adjclose",
    )
    numeric_cols_sql = ", ".join(
        f"{decimal_sql(name)} AS {name}" for name in (*PRICE_VALUES, "previous")
    )
    # Compute the lag before the join, so duplicate dimension symbols fan out rows without changing their growth.
    return f"""
        SELECT bars.process_date, open, high, low, close, adjclose,
               {ratio_sql("adjclose", "previous")} AS adjclose_growth, volume, ticker, {_COMPANY_DETAILS_SQL}
        FROM (SELECT process_date, ticker, {numeric_cols_sql} FROM ({lagged_bars_sql})) AS bars
        LEFT JOIN {prefix}ticker_summary ON ticker = symbol
    """


def _interval_prices_sql(prefix: str = "") -> str:
    numeric_cols_sql = ", ".join(
        f"{decimal_sql(name)} AS {name}" for name in _VALUE_ORDER
    )
    return f"""
        SELECT ticker, price_interval, process_date, bar.run_id, {", ".join(f"bar.{name}" for name in PRICE_VALUES)},
               lag(process_date) OVER series AS previous_date,
               {ratio_sql("bar.adjclose", "lag(bar.adjclose) OVER series")} AS adjclose_growth
        FROM (
            SELECT ticker, price_interval, {parse_iso_date_sql("process_date")} AS process_date,
                   max(struct(run_started_at, run_id, {numeric_cols_sql})) AS bar
            FROM {prefix}{LOADED_PRICES}
            GROUP BY ALL
        )
        WHERE ticker IS NOT NULL AND process_date IS NOT NULL
        WINDOW series AS (PARTITION BY ticker, price_interval ORDER BY process_date)
    """
