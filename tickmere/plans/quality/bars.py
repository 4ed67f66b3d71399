"""Data quality checks on raw prices: invalid bars, revised closes and missing trading days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    date_format,
    explode,
    expr,
    row_number,
    sort_array,
)

from tickmere.functions.dates import parse_iso_date_sql
from tickmere.functions.numbers import as_decimal, ratio
from tickmere.operators.bars import BAR_KEY, filter_valid_bar_keys
from tickmere.schemas import PRICE_VALUES
from tickmere.sources.storage import job_folder, materialise, write_table
from tickmere.sources.tables import Source, read_table

# Violation predicates for raw rows. Underscore-prefixed columns hold the parsed numeric values.
BAR_RULES = {
    "no_ticker": "ticker IS NULL",
    "bad_date": f"{parse_iso_date_sql('process_date')} IS NULL",
    "missing_value": " OR ".join(f"_{name} IS NULL" for name in PRICE_VALUES),
    "not_positive": "least(_open, _high, _low, _close, _adjclose) <= 0",
    "negative_volume": "_volume < 0",
    "high_below_low": "_high < _low",
    "outside_range": "greatest(_open, _close) > _high OR least(_open, _close) < _low",
}

# A date is a trading day if at least 1 / TRADING_DAY_QUORUM of the tickers have a row for it.
TRADING_DAY_QUORUM = 10


def bar_violations(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Count rule violations in raw price rows by ticker, date, collection time and rule.

    Invalid rows are written to ``quarantine`` with all their columns and a ``violations`` array.
    """
    prices = read_table(spark, source, "stock_prices")
    parsed = prices.withColumns({f"_{name}": as_decimal(name) for name in PRICE_VALUES})
    violations_sql = ", ".join(
        f"IF({rule}, '{name}', NULL)" for name, rule in BAR_RULES.items()
    )
    # Drop valid rows with a generator: a filter would be pushed down and repeat the parsing for every rule.
    flagged = parsed.withColumn("_broken", expr(f"concat_ws(' ', {violations_sql})"))
    explode_invalid_sql = "explode(IF(_broken = '', NULL, array(split(_broken, ' '))))"
    invalid_rows = flagged.selectExpr(
        *prices.columns, f"{explode_invalid_sql} AS violations"
    )
    quarantine = write_table(
        invalid_rows, f"{job_folder(spark, 'bar-violations', out_dir)}/quarantine"
    )
    violations = quarantine.withColumn("violation", explode("violations"))
    return violations.groupBy("ticker", "process_date", "create_date", "violation").agg(
        count("*").alias("n_rows")
    )


def price_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find bars whose adjusted close changed between collections, with the first and last values.

    Closes are compared numerically, so ``4`` and ``4.0`` are equal. ``revision`` is the ratio of last to first.
    """
    rows = filter_valid_bar_keys(read_table(spark, source, "stock_prices")).withColumn(
        "adjclose", as_decimal("adjclose")
    )
    # Exclude unparseable closes in the aggregates instead of filtering first, so each close is parsed only once.
    non_null_filter = "FILTER (WHERE adjclose IS NOT NULL)"
    close_versions = rows.groupBy(*BAR_KEY, "adjclose").agg(
        count("adjclose").alias("n_rows"),
        expr("IF(count(create_date) = count(*), min(create_date), NULL) AS first_seen"),
        F.max("create_date").alias("last_seen"),
    )
    bar_stats = close_versions.groupBy(*BAR_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        count("adjclose").alias("n_values"),
        expr(f"min((first_seen, adjclose)) {non_null_filter} AS first"),
        expr(f"max((last_seen, adjclose)) {non_null_filter} AS last"),
    )
    return bar_stats.filter("n_values > 1").select(
        *BAR_KEY,
        "n_rows",
        "n_values",
        col("first.adjclose").alias("first_adjclose"),
        col("last.adjclose").alias("last_adjclose"),
        "first.first_seen",
        "last.last_seen",
        ratio("last.adjclose", "first.adjclose").alias("revision"),
    )


def price_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find missing trading days within each ticker's history, as date ranges to backfill.

    A trading day is a date on which at least a tenth of the tickers have a row. ``start_date`` and
    ``end_date`` hold the gap boundaries in the request date format.
    """
    # The collected arrays are bounded by the number of calendar days, regardless of table size.
    rows = filter_valid_bar_keys(read_table(spark, source, "stock_prices"))
    tickers = materialise(
        rows.groupBy("ticker").agg(collect_set("process_date").alias("days"))
    )
    daily_counts = tickers.select(explode("days").alias("day")).groupBy("day").count()
    trading_days = daily_counts.filter(
        col("count") * TRADING_DAY_QUORUM >= tickers.count()
    )
    calendar = trading_days.agg(sort_array(collect_list("day"))).scalar()

    traded = tickers.withColumn("traded", array_intersect("days", calendar))
    first_pos, last_pos = (
        array_position(calendar, fn("traded")).cast("int")
        for fn in (array_min, array_max)
    )
    expected_days = F.slice(calendar, first_pos, last_pos - first_pos + 1)
    missing_days = traded.select(
        "ticker", explode(array_except(expected_days, "traded")).alias("day")
    )

    # Gaps and islands: calendar position minus row number is constant across consecutive missing days.
    gap_id = array_position(calendar, col("day")) - row_number().over(
        Window.partitionBy("ticker").orderBy("day")
    )
    gaps = (
        missing_days.withColumn("gap", gap_id)
        .groupBy("ticker", "gap")
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            count("*").alias("n_days"),
            date_format(F.min("day"), "MM/dd/yyyy").alias("start_date"),
            date_format(F.max("day"), "MM/dd/yyyy").alias("end_date"),
        )
    )
    return gaps.drop("gap")
