"""Streaming tables derived from the raw prices, with support for late and revised bars.

The state of these jobs is as large as the price history, so it is kept in their stored
tables, partitioned by month. A batch scans only the affected months, filters them to the relevant keys,
and writes only the rows it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, trunc

from tickmere.functions.dates import parse_iso_date_sql, month_partition_sql
from tickmere.functions.numbers import DECIMAL, as_decimal, as_decimals, ratio
from tickmere.operators.bars import (
    BAR_KEY,
    BAR_PRECEDENCE,
    CLOSE_PRECEDENCE,
    ticker_date_window,
    filter_valid_bar_keys,
    get_latest_price_rows,
)
from tickmere.operators.companies import get_ticker_sectors
from tickmere.operators.joins import null_safe_join
from tickmere.operators.picks import greatest_per_key
from tickmere.schemas import BAR_COLUMNS, text_schema
from tickmere.session import run_concurrently
from tickmere.shuffles import sized_shuffles
from tickmere.sources.storage import materialise
from tickmere.sources.stored import StoredTable
from tickmere.sources.tables import Source, read_table
from tickmere.streaming.job import StreamJob

_MONTH = month_partition_sql("process_date")
_INDEX_PARTITIONS = 16
_GROWTH_SCHEMA = (
    f"ticker string, process_date date, adjclose {DECIMAL}, previous_date date, adjclose_growth double, "
    "create_date string, adjclose_text string"
)
_TURNOVER_SCHEMA = "gics_sector string, week_start date, n_bars bigint, n_tickers bigint, turnover double"


def stream_distinct_bars(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Deduplicate incoming bars and append the new ones to ``distinct_bars`` as raw strings.

    Duplicates are dropped however late they arrive. A revised bar counts as a new bar.
    """
    job = StreamJob(spark, source, "distinct-bars", **options)
    month_expr = (
        f"coalesce({month_partition_sql(parse_iso_date_sql('process_date'))}, 0)"
    )
    table = job.table("distinct_bars", text_schema(BAR_COLUMNS), part=month_expr)

    def append_new_bars(batch: DataFrame, step: int) -> None:
        existing = table.read_beside(batch, BAR_KEY, before=step)
        table.append(
            step, null_safe_join(batch.distinct(), existing, BAR_COLUMNS, "left_anti")
        )

    job.run(job.read("stock_prices").select(*BAR_COLUMNS), append_new_bars)
    return table.read()


def stream_price_growth(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Maintain ``price_growth``: the latest adjusted close per ticker and date, and its growth over the previous bar.

    A late or revised bar updates its own row and the ticker's next row. To find adjacent rows
    across gaps without a full scan, ``ticker_months`` indexes the months in which each ticker has data.
    """
    job = StreamJob(spark, source, "price-growth", **options)
    table = job.table("price_growth", _GROWTH_SCHEMA, part=_MONTH)
    index = job.table(
        "ticker_months",
        "ticker string, month int",
        part=f"pmod(xxhash64(ticker), {_INDEX_PARTITIONS})",
    )

    def upsert_growth(batch: DataFrame, step: int) -> None:
        batch_months = batch.selectExpr("ticker", f"{_MONTH} AS month").distinct()
        indexed_months = index.read_beside(batch_months, ["ticker"], before=step)
        adjacent_rows = _read_adjacent_months(table, step, batch_months, indexed_months)
        new_months = batch_months.join(indexed_months, ["ticker", "month"], "left_anti")
        run_concurrently(
            spark,
            lambda: table.upsert(
                step, _recompute_affected_growth(batch, adjacent_rows), BAR_KEY
            ),
            lambda: index.append(step, new_months),
        )

    job.run(
        filter_valid_bar_keys(job.read("stock_prices")).select(
            *BAR_KEY, *CLOSE_PRECEDENCE
        ),
        upsert_growth,
    )
    return table.read().drop("create_date", "adjclose_text")


def _read_adjacent_months(
    table: StoredTable, step: int, batch_months: DataFrame, indexed_months: DataFrame
) -> DataFrame:
    """Read stored rows for each ticker and month in the batch, plus that ticker's previous and next months with data."""
    if not table.parts(before=step):
        return table.read(parts=())
    existing_months = indexed_months.withColumn("arrived", lit(False))
    months = existing_months.unionByName(batch_months.withColumn("arrived", lit(True)))
    ticker_months = months.groupBy("ticker", "month").agg(
        F.max("arrived").alias("arrived")
    )
    window = Window.partitionBy("ticker").orderBy("month").rowsBetween(-1, 1)
    required_months = materialise(
        ticker_months.withColumn("needed", F.max("arrived").over(window)).filter(
            "needed"
        )
    )
    partitions = {
        row.month for row in required_months.select("month").distinct().collect()
    }
    existing = table.read(
        partitions, before=step, matching=required_months.select("ticker")
    )
    return existing.withColumn("month", expr(_MONTH)).join(
        required_months, ["ticker", "month"], "left_semi"
    )


def _recompute_affected_growth(batch: DataFrame, adjacent_rows: DataFrame) -> DataFrame:
    """Recompute growth for each bar in ``batch`` and for the same ticker's next bar."""
    existing = adjacent_rows.selectExpr(
        *BAR_KEY, "create_date", "adjclose_text AS adjclose", "false AS arrived"
    )
    versions = batch.withColumn("arrived", lit(True)).unionByName(existing)
    latest = greatest_per_key(
        versions, BAR_KEY, CLOSE_PRECEDENCE, F.max("arrived").alias("arrived")
    )
    typed = latest.withColumns(
        {"adjclose_text": col("adjclose"), "adjclose": as_decimal("adjclose")}
    )
    lag_cols = {
        f"previous_{name}": lag(name).over(ticker_date_window())
        for name in ("process_date", "adjclose", "arrived")
    }
    return (
        typed.withColumns(lag_cols)
        .filter("arrived OR previous_arrived")
        .select(
            *BAR_KEY,
            "adjclose",
            col("previous_process_date").alias("previous_date"),
            ratio("adjclose", "previous_adjclose").alias("adjclose_growth"),
            "create_date",
            "adjclose_text",
        )
    )


def stream_sector_turnover(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Maintain ``turnover``: the traded value per sector and week, based on the latest version of each bar.

    The latest bars are stored in ``bars``. Weeks affected by a batch are fully re-aggregated from that table,
    so a superseded bar has no effect on the totals, not even through rounding error.
    """
    job = StreamJob(spark, source, "sector-turnover", **options)
    bars_schema = f"ticker string, process_date date, week_start date, {text_schema(BAR_PRECEDENCE)}"
    bars_table = job.table("bars", bars_schema, part=month_partition_sql("week_start"))
    turnover_table = job.table("turnover", _TURNOVER_SCHEMA)
    ticker_sectors = get_ticker_sectors(read_table(spark, source, "ticker_summary"))

    def update_turnover(batch: DataFrame, step: int) -> None:
        week = trunc("process_date", "week").alias("week_start")
        existing = bars_table.read_beside(
            batch.select(*BAR_KEY, week), BAR_KEY, before=step
        ).drop("week_start")
        bars_table.upsert(
            step,
            get_latest_price_rows(batch.unionByName(existing)).select("*", week),
            BAR_KEY,
        )
        weeks = batch.select(week).distinct()
        affected_bars = (
            bars_table.read_beside(weeks, ["week_start"])
            if bars_table.parts(before=step)
            else bars_table.read()
        )
        unchanged = turnover_table.read(before=step).join(
            weeks, "week_start", "left_anti"
        )
        # A small batch can affect every week, so size the shuffle by the number of stored files, none of which is large.
        with sized_shuffles(spark, len(affected_bars.inputFiles())):
            turnover_table.replace(
                step,
                unchanged.unionByName(
                    _compute_weekly_turnover(affected_bars, ticker_sectors)
                ),
            )

    job.run(filter_valid_bar_keys(job.read("stock_prices")), update_turnover)
    return turnover_table.read()


def _compute_weekly_turnover(bars: DataFrame, ticker_sectors: DataFrame) -> DataFrame:
    typed = bars.select("ticker", "week_start", *as_decimals("close", "volume"))
    traded_value = "IF(close > 0 AND volume >= 0, double(close) * double(volume), NULL)"
    weekly_totals = typed.groupBy("ticker", "week_start").agg(
        expr(f"count({traded_value}) AS n_bars"),
        expr(f"sum({traded_value}) AS turnover"),
    )
    return (
        weekly_totals.filter("n_bars > 0")
        .join(ticker_sectors, "ticker", "left")
        .groupBy("gics_sector", "week_start")
        .agg(
            F.sum("n_bars").alias("n_bars"),
            count("*").alias("n_tickers"),
            F.sum("turnover").alias("turnover"),
        )
    )
