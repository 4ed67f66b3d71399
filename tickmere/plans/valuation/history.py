"""Historical valuation metrics per response, and point-in-time valuations per trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from tickmere.functions.dates import parse_date_prefix
from tickmere.functions.labels import normalise_label
from tickmere.functions.numbers import as_amount, as_decimals, as_market_size
from tickmere.operators.answers import (
    DEFAULT_RETRIES,
    VALID_VALUATION_CONDITION,
    get_first_responses,
    filter_valid_responses,
)
from tickmere.operators.bars import BAR_KEY
from tickmere.operators.companies import STATS_PRECEDENCE
from tickmere.operators.joins import join_as_of
from tickmere.operators.picks import greatest_per_key
from tickmere.sources.prices import read_closes
from tickmere.sources.tables import Source, read_table


def valuation_history(
    spark: SparkSession, source: Source, *, retries: int = DEFAULT_RETRIES
) -> DataFrame:
    """Flatten the valuation response per run and ticker to one row per line and period, with raw and parsed values."""
    responses = filter_valid_responses(
        read_table(spark, source, "valuation_responses"),
        VALID_VALUATION_CONDITION,
        retries,
    )
    deduplicated = get_first_responses(responses, ["periods", "line_items"])
    lines = deduplicated.select(
        "run_id",
        "ticker",
        "periods",
        posexplode("line_items").alias("line_place", "line"),
    )
    metrics = lines.withColumn("metric", normalise_label("line.line_label"))
    cells = metrics.select(
        "*", posexplode("periods").alias("period_place", "period")
    ).selectExpr(
        "run_id",
        "ticker",
        "line_place + 1 AS line_no",
        "period_place + 1 AS period_no",
        "period",
        "metric",
        "get(line.cells, period_place) AS cell",
    )
    return cells.withColumn("amount", as_amount("cell"))


def prices_with_valuation_asof(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each daily close to the latest valuation collected by that day, however stale, and add its age."""
    stats = read_table(spark, source, "ticker_stats").withColumn(
        "stats_date", parse_date_prefix("create_date")
    )
    valid_stats = stats.filter("ticker IS NOT NULL AND stats_date IS NOT NULL")
    snapshots = greatest_per_key(
        valid_stats, ["ticker", "stats_date"], STATS_PRECEDENCE
    ).select(
        "ticker",
        col("stats_date").alias("process_date"),
        "stats_date",
        as_market_size("market_cap_intraday_5").alias("market_cap"),
        *as_decimals("trailing_p_over_e"),
    )
    joined = join_as_of(read_closes(spark, source), snapshots, "ticker", "process_date")
    age_sql = "datediff(process_date, stats_date) AS age_days"
    return joined.selectExpr(
        *BAR_KEY, "adjclose", "stats_date", age_sql, "market_cap", "trailing_p_over_e"
    )
