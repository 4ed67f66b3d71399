"""Build continuous price histories across symbol changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lag, unix_date

from tickmere.functions.dates import parse_iso_date
from tickmere.functions.numbers import DECIMAL, as_decimals, ratio
from tickmere.operators.bars import BAR_KEY, filter_valid_bar_keys
from tickmere.operators.joins import join_as_of
from tickmere.operators.picks import greatest_per_key
from tickmere.sources.pages import CHANGE_CELLS, parse_html_table
from tickmere.sources.storage import materialise
from tickmere.sources.tables import Source, read_table

# The reason value that marks a symbol change in a list's change log.
SYMBOL_CHANGE_REASON = "New symbol"

# Prefer vendor responses over the raw table, then the most recent collection.
_PRECEDENCE = ("fetched_at", "create_date", "adjclose")


def stitch_renamed_histories(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company's daily closes under its latest ``symbol``, with growth computed across symbol changes.

    Closes come from the raw prices and the responses of daily runs. Each close is mapped through its ticker's first
    symbol change after the close date, then the new symbol's next change, and so on. A symbol later reused by
    another company therefore gets a separate history. ``quoted_as`` is the close's original ticker.
    """
    final_symbols = _resolve_final_symbols(
        _extract_symbol_changes(read_table(spark, source, "constituent_pages"))
    )
    resolved = _with_next_symbol_change(
        _read_deduplicated_closes(spark, source), final_symbols
    ).withColumn("symbol", coalesce("symbol", "ticker"))
    # Closes are already unique per ticker and day, so deduplication and growth can share one shuffle by symbol.
    series = greatest_per_key(
        resolved.repartition("symbol"),
        ["symbol", "process_date"],
        [*_PRECEDENCE, "ticker"],
    )
    previous_close = lag("adjclose").over(
        Window.partitionBy("symbol").orderBy("process_date")
    )
    return series.withColumns(
        {"quoted_as": col("ticker"), "previous": previous_close}
    ).select(
        "symbol",
        "process_date",
        "quoted_as",
        "adjclose",
        ratio("adjclose", "previous").alias("adjclose_growth"),
    )


def _extract_symbol_changes(pages: DataFrame) -> DataFrame:
    """Extract the new ``symbol`` per ``ticker`` and ``process_date``, taking the minimum if change logs conflict."""
    changes = parse_html_table(pages.select("html"), 2, CHANGE_CELLS).filter(
        col("reason") == SYMBOL_CHANGE_REASON
    )
    parsed = changes.select(
        col("removed").alias("ticker"),
        parse_iso_date("change_date").alias("process_date"),
        "added",
    )
    return materialise(
        parsed.dropna().groupBy(*BAR_KEY).agg(F.min("added").alias("symbol"))
    )


def _resolve_final_symbols(changes: DataFrame) -> DataFrame:
    """Resolve each change to the final ``symbol`` in its chain by pointer jumping, doubling the hops per iteration."""
    links = materialise(
        _with_next_symbol_change(
            changes, changes.selectExpr(*BAR_KEY, "process_date AS next_day"), "symbol"
        )
    )
    while not links.filter("next_day IS NOT NULL").isEmpty():
        targets = links.selectExpr(
            "ticker AS symbol",
            "process_date AS next_day",
            "struct(symbol, next_day) AS beyond",
        )
        joined = links.join(targets, ["symbol", "next_day"], "left")
        links = materialise(
            joined.selectExpr(
                *BAR_KEY, "coalesce(beyond.symbol, symbol) AS symbol", "beyond.next_day"
            )
        )
    return links.drop("next_day")


def _with_next_symbol_change(
    df: DataFrame, changes: DataFrame, symbol_column: str = "ticker"
) -> DataFrame:
    """Forward as-of join on ``symbol_column``, adding the non-key columns of the first change after each row's date."""
    negated_date = -unix_date("process_date")
    left = df.withColumns({"renamed": col(symbol_column), "backwards": negated_date})
    right = changes.withColumns(
        {"renamed": col("ticker"), "backwards": negated_date}
    ).drop(*BAR_KEY)
    return join_as_of(left, right, "renamed", "backwards", same_time=False).drop(
        "renamed", "backwards"
    )


def _read_deduplicated_closes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the highest-precedence positive close per ticker and day."""
    raw_prices = filter_valid_bar_keys(read_table(spark, source, "stock_prices"))
    daily_runs = read_table(spark, source, "update_runs").filter(
        "price_interval = '1d'"
    )
    responses = read_table(spark, source, "price_responses").filter(
        "error_text IS NULL"
    )
    bars = responses.join(daily_runs, "run_id", "left_semi").select(
        "ticker", "fetched_at", inline("bars")
    )
    response_closes = bars.filter("bar_date IS NOT NULL").selectExpr(
        "ticker",
        "bar_date AS process_date",
        "fetched_at",
        f"try_cast(string(adjclose) AS {DECIMAL}) AS adjclose",
    )
    all_closes = raw_prices.select(
        *BAR_KEY, "create_date", *as_decimals("adjclose")
    ).unionByName(response_closes, True)
    return greatest_per_key(all_closes.filter("adjclose > 0"), BAR_KEY, _PRECEDENCE)
