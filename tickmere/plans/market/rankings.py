"""Rank the ticker universe by growth: daily top movers and a momentum backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, row_number

from tickmere.operators.bars import (
    lagged_month_end_close,
    get_month_end_closes,
    with_growth,
)
from tickmere.operators.companies import get_company_attribute
from tickmere.operators.order_stats import (
    aggregate_with_medians,
    with_cumulative_counts,
)
from tickmere.sources.prices import read_closes
from tickmere.sources.tables import Source, read_table


def daily_top_movers(
    spark: SparkSession, source: Source, *, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers, ranked by largest move, with company names.

    ``growth`` is the ratio of a close to the ticker's previous close, regardless of gaps. Outliers are not removed.
    """
    moves = with_growth(read_closes(spark, source)).filter("growth != 1")
    with_side = moves.withColumn("side", expr("IF(growth > 1, 'gainer', 'loser')"))
    # Spark applies the rank limit before the shuffle, so each task shuffles only a few rows per day.
    sort_key = expr("IF(growth > 1, -growth, growth)")
    rank_window = Window.partitionBy("process_date", "side").orderBy(sort_key, "ticker")
    top_movers = with_side.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    company_names = get_company_attribute(
        read_table(spark, source, "ticker_summary"), "security"
    )
    enriched = top_movers.join(company_names, "ticker", "left")
    return enriched.select(
        "process_date", "side", "place", "ticker", "security", "adjclose", "growth"
    )


def momentum_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Bucket tickers into monthly quintiles by prior three-month growth and report each quintile's performance.

    Quintile 5 has the highest momentum. The ``signal`` uses only closes from before the month, and the
    ``outcome`` is the growth within it. Ranks and medians are exact, without moving a whole month to one task.
    """
    month_end_closes = get_month_end_closes(read_closes(spark, source))
    signals = month_end_closes.select(
        "month",
        "ticker",
        (lagged_month_end_close(1) / lagged_month_end_close(4)).alias("signal"),
        (col("closing") / lagged_month_end_close(1)).alias("outcome"),
    ).filter("signal IS NOT NULL")
    ranked = with_cumulative_counts(signals, ["month"], ["signal", "ticker"])
    quintile_stats = aggregate_with_medians(
        ranked.withColumn("quintile", expr("int(5 * n_before div n_group) + 1")),
        ["month", "quintile"],
        {"median_signal": "signal", "median_outcome": "outcome"},
        count("*").alias("n_tickers"),
        expr("count_if(outcome > 1) AS n_gainers"),
    )
    month_start = "make_date(int(month div 12), month % 12 + 1, 1) AS month_start"
    return quintile_stats.selectExpr(
        month_start,
        "quintile",
        "n_tickers",
        "median_signal",
        "median_outcome",
        "n_gainers",
    )
