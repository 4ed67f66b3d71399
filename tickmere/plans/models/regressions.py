"""Ridge regressions that estimate market caps from financial statements and forecast monthly volatility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    expr,
    inline,
    ln,
    stddev_samp,
    trunc,
    year,
)

from tickmere.functions.dates import month_index_sql
from tickmere.functions.numbers import finite_or_null
from tickmere.operators.bars import compute_daily_returns
from tickmere.operators.companies import latest_stats
from tickmere.operators.moments import RidgeModel
from tickmere.sources.prices import read_closes
from tickmere.sources.storage import materialise
from tickmere.sources.tables import Source, read_table

# Line items whose size relative to revenue predicts the revenue multiple, mapped to their feed.
VALUATION_ITEMS = {
    "net_income": "income_statement",
    "operating_income": "income_statement",
    "total_equity": "balance_sheet",
    "dividends_paid": "cash_flow",
}

MIN_RETURNS_PER_MONTH = 15


def estimate_market_caps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reported market cap and a statement-based estimate for every ticker with revenue.

    Regresses the log of market cap over revenue on size, margins and equity. Estimates are
    leave-one-out, so a large residual indicates a suspect reported value.
    """
    log_amounts = _compute_mean_log_amounts(
        read_table(spark, source, "statement_responses")
    )
    stats = latest_stats(read_table(spark, source, "ticker_stats"))
    market_caps = stats.select("ticker", "market_cap").filter("market_cap > 0")
    features = {
        "size": expr("revenue - ln(1e9)"),
        **{
            f"{item}_share": expr(f"coalesce({item} - revenue, 0)")
            for item in VALUATION_ITEMS
        },
        **{
            f"{item}_missing": expr(f"double({item} IS NULL)")
            for item in VALUATION_ITEMS
        },
    }
    companies = log_amounts.filter("revenue IS NOT NULL").join(
        market_caps, "ticker", "left"
    )
    companies = materialise(
        companies.withColumns(
            {**features, "multiple": expr("ln(market_cap) - revenue")}
        )
    )

    log_multiple = RidgeModel.fit(
        companies, list(features), "multiple"
    ).held_out_prediction("multiple")
    return companies.select(
        "ticker",
        "market_cap",
        exp(col("revenue") + log_multiple).alias("estimated_cap"),
    )


def _compute_mean_log_amounts(responses: DataFrame) -> DataFrame:
    """Average the log magnitudes of positive ``revenue`` and the ``VALUATION_ITEMS`` over each ticker's responses."""
    line_items = responses.filter("error_text IS NULL").select(
        "ticker", "feed", inline("line_items")
    )
    selected_items = line_items.filter(
        col("item_name").isin("total_revenue", *VALUATION_ITEMS)
    )
    amounts = selected_items.withColumn("amount", explode("amounts")).filter(
        finite_or_null("amount").isNotNull()
    )

    def mean_log(amount_sql: str, feed: str, item: str) -> Column:
        return expr(
            f"avg(ln({amount_sql})) FILTER (WHERE feed = '{feed}' AND item_name = '{item}')"
        )

    return amounts.groupBy("ticker").agg(
        mean_log("amount", "income_statement", "total_revenue").alias("revenue"),
        *[
            mean_log("abs(amount)", feed, item).alias(item)
            for item, feed in VALUATION_ITEMS.items()
        ],
    )


def forecast_monthly_volatility(
    spark: SparkSession, source: Source, *, first_year: int = 2021
) -> DataFrame:
    """Return the forecast, actual and previous-month volatility per ticker and month from ``first_year`` onwards.

    A single month's volatility is noisy, so the model estimates mean reversion towards the ticker's
    trailing-quarter and long-run averages. It is trained on the months before ``first_year``.
    """
    returns = compute_daily_returns(read_closes(spark, source))
    monthly_volatility = returns.groupBy(
        "ticker", trunc("process_date", "month").alias("month_start")
    ).agg(count("*").alias("n_returns"), stddev_samp("log_return").alias("actual"))
    valid_months = monthly_volatility.filter(
        f"n_returns >= {MIN_RETURNS_PER_MONTH} AND actual > 0"
    )
    month_window = Window.partitionBy("ticker").orderBy(
        expr(month_index_sql("month_start"))
    )

    def gap_to_trailing_mean(start_offset: int) -> Column:
        return avg(ln("actual")).over(month_window.rangeBetween(start_offset, -1)) - ln(
            "previous"
        )

    with_previous = valid_months.withColumn(
        "previous", F.max("actual").over(month_window.rangeBetween(-1, -1))
    )
    features = {
        "to_quarter": gap_to_trailing_mean(-3),
        "to_history": gap_to_trailing_mean(Window.unboundedPreceding),
    }
    with_features = with_previous.withColumns(
        {**features, "change": expr("ln(actual / previous)")}
    )
    samples = materialise(with_features.filter("previous IS NOT NULL"))

    is_forecast_period = year("month_start") >= first_year
    predicted_change = RidgeModel.fit(
        samples.filter(~is_forecast_period), list(features), "change"
    ).prediction()
    forecast = (col("previous") * exp(predicted_change)).alias("forecast")
    return samples.filter(is_forecast_period).select(
        "ticker", "month_start", "previous", "actual", forecast
    )
