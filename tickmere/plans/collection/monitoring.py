"""Collection monitoring reports: missing tickers, fetch failures and vendor label drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    get,
    lit,
    posexplode,
    substring_index,
)

from tickmere.functions.labels import metric_position_sql, normalise_label
from tickmere.operators.answers import (
    ANY_BODY_CONDITION,
    DEFAULT_RETRIES,
    VALID_VALUATION_CONDITION,
    summarise_outcomes,
)
from tickmere.operators.companies import get_listed_tickers
from tickmere.operators.joins import cross_join_tickers
from tickmere.operators.picks import mode_per_key
from tickmere.schemas import METRICS
from tickmere.sources.tables import Source, read_table


def uncollected_tickers(
    spark: SparkSession, source: Source, *, retries: int = DEFAULT_RETRIES
) -> DataFrame:
    """Return the tickers in the universe with no valid response, per run and feed, so they can be refetched.

    A ticker that the run never requested has zero responses and a null ``last_error``.
    """
    stats = summarise_outcomes(
        read_table(spark, source, "valuation_responses"),
        VALID_VALUATION_CONDITION,
        retries,
    )
    prices = summarise_outcomes(
        read_table(spark, source, "price_responses"), ANY_BODY_CONDITION, retries
    )
    outcomes = stats.withColumn("feed", lit("stats")).unionByName(
        prices.withColumn("feed", lit("prices"))
    )

    runs = read_table(spark, source, "update_runs")
    run_feeds = runs.selectExpr("run_id", "explode(array('stats', 'prices')) AS feed")
    expected = cross_join_tickers(
        run_feeds, get_listed_tickers(read_table(spark, source, "ticker_summary"))
    )
    missing = expected.join(outcomes, ["run_id", "feed", "ticker"], "left").filter(
        "collected IS NOT true"
    )
    return missing.selectExpr(
        "run_id", "feed", "ticker", "coalesce(n_answers, 0) AS n_answers", "last_error"
    )


def fetch_outcome_report(
    spark: SparkSession, source: Source, *, retries: int = DEFAULT_RETRIES
) -> DataFrame:
    """Count tickers by outcome (first try, retried, failed) per run and feed, with the most frequent error."""
    feed_exprs = {
        "valuation_responses": "'stats'",
        "price_responses": "'prices'",
        "statement_responses": "feed",
    }
    tables = [
        read_table(spark, source, name).selectExpr(
            "run_id", f"{feed_expr} AS feed", "ticker", "attempt", "error_text"
        )
        for name, feed_expr in feed_exprs.items()
    ]
    responses = reduce(DataFrame.unionByName, tables).filter(
        f"attempt <= {retries + 1}"
    )

    per_ticker = responses.groupBy("run_id", "feed", "ticker").agg(
        count("*").alias("n_answers"),
        expr("any(error_text IS NULL AND attempt = 1) AS at_once"),
        expr("any(error_text IS NULL) AS succeeded"),
    )
    counts = per_ticker.groupBy("run_id", "feed").agg(
        F.sum("n_answers").alias("n_answers"),
        count("*").alias("n_tickers"),
        expr("count_if(at_once) AS n_first_try"),
        expr("count_if(succeeded AND NOT at_once) AS n_retried"),
        expr("count_if(NOT succeeded) AS n_failed"),
    )
    errors = responses.filter("error_text IS NOT NULL").withColumn(
        "top_error", substring_index("error_text", "\n", 1)
    )
    top_errors = mode_per_key(errors, ["run_id", "feed"], "top_error", "n_top_error")
    return counts.join(top_errors, ["run_id", "feed"], "left").fillna(
        {"n_top_error": 0}
    )


def valuation_label_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report each valuation label per run, with the stats column it maps to and its observed positions.

    An unmapped label is new or renamed; a misplaced one would shift values in a positional load.
    """
    responses = read_table(spark, source, "valuation_responses").filter(
        "error_text IS NULL"
    )
    lines = responses.select(
        "run_id", "ticker", posexplode("line_items.line_label").alias("place", "label")
    )
    metrics = lines.select(
        "run_id",
        "ticker",
        normalise_label("label").alias("metric"),
        expr("place + 1 AS position"),
    )
    expected_position = metric_position_sql("metric")
    label_stats = metrics.groupBy("run_id", "metric").agg(
        count("*").alias("n_lines"),
        count_distinct("ticker").alias("n_tickers"),
        expr(f"sum(CAST(position != {expected_position} AS int)) AS n_misplaced"),
        F.min("position").alias("least_position"),
        F.max("position").alias("greatest_position"),
    )
    table_column = get(lit(list(METRICS)), expr(expected_position) - 1).alias(
        "table_column"
    )
    return label_stats.select(
        "run_id", "metric", table_column, *label_stats.columns[2:]
    )
