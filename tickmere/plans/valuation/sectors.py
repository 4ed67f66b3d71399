"""Sector-level comparisons of each ticker's latest valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, expr, row_number, try_sum

from tickmere.operators.companies import latest_stats, get_ticker_sectors
from tickmere.operators.figures import pivot_figures_by_period
from tickmere.operators.order_stats import (
    aggregate_with_medians,
    with_cumulative_counts,
)
from tickmere.operators.picks import greatest_per_key, least_per_key_nulls_last
from tickmere.schemas import RATIO_METRICS
from tickmere.sources.storage import materialise
from tickmere.sources.tables import Source, read_table


def sector_valuation_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ticker count, total market cap and median P/E by industry, by sector and overall.

    ``level`` distinguishes rollup rows from groups with a null sector or industry. The median uses only
    positive P/E values.
    """
    summary = read_table(spark, source, "ticker_summary").withColumnRenamed(
        "symbol", "ticker"
    )
    sectors = least_per_key_nulls_last(
        summary, ["ticker"], ["gics_sector", "gics_sub_industry"]
    )
    tickers = latest_stats(read_table(spark, source, "ticker_stats")).join(
        sectors, "ticker", "left"
    )
    # Computing the medians reads these rows twice, so checkpoint them to scan the raw history only once.
    levels = materialise(
        tickers.select(
            "ticker", "market_cap", "trailing_p_over_e", *sectors.columns[1:]
        )
    ).selectExpr(
        "stack(3, 'industry', gics_sector, gics_sub_industry, 'sector', gics_sector, NULL, 'all', NULL, NULL) "
        "AS (level, gics_sector, gics_sub_industry)",
        "ticker",
        "market_cap",
        "IF(trailing_p_over_e > 0, double(trailing_p_over_e), NULL) AS pe",
    )
    grand_total_placeholder = spark.range(1).selectExpr("'all' AS level")
    return aggregate_with_medians(
        levels.unionByName(grand_total_placeholder, allowMissingColumns=True),
        ["level", "gics_sector", "gics_sub_industry"],
        {"median_pe": "pe"},
        count("ticker").alias("n_tickers"),
        count("market_cap").alias("n_caps"),
        try_sum("market_cap").alias("total_cap"),
    )


def top_companies_by_sector(
    spark: SparkSession, source: Source, *, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` companies per sector by latest market cap, with their share of the sector total."""
    market_caps = (
        _read_stats_with_sector(spark, source)
        .filter("market_cap > 0")
        .select("gics_sector", "ticker", "market_cap")
    )
    sector_totals = market_caps.groupBy("gics_sector").agg(
        expr("sum(double(market_cap)) AS total")
    )
    # Spark pushes the rank limit below the shuffle, so each task shuffles only a few rows per sector.
    rank_window = Window.partitionBy("gics_sector").orderBy(
        desc("market_cap"), "ticker"
    )
    top_companies = market_caps.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    return top_companies.join(sector_totals, "gics_sector").selectExpr(
        "gics_sector",
        "place",
        "ticker",
        "market_cap",
        "double(market_cap) / total AS sector_share",
    )


def peer_valuation_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each ticker's positive valuation ratios against its sector peers.

    ``cheaper_share`` is the fraction of peers with a lower ratio, and ``premium`` is the ratio divided by the
    peer median. Ties are pre-aggregated and share a rank, so no single task has to process a whole sector.
    """
    peer_keys = ["gics_sector", "metric"]
    stats = materialise(_read_stats_with_sector(spark, source).drop("market_cap"))
    ratios = stats.unpivot(
        ["ticker", "gics_sector"], list(RATIO_METRICS), "metric", "amount"
    )
    positive_ratios = ratios.filter("amount > 0")
    value_counts = with_cumulative_counts(
        positive_ratios.groupBy(*peer_keys, "amount").count(),
        peer_keys,
        ["amount"],
        weight="count",
    )

    def amount_at(index_expr: str) -> str:
        return f"max(double(amount)) FILTER (WHERE n_before <= {index_expr})"

    medians = value_counts.groupBy(*peer_keys).agg(
        expr(
            f"({amount_at('(n_group - 1) div 2')} + {amount_at('n_group div 2')}) / 2 AS peer_median"
        )
    )
    return positive_ratios.join(
        value_counts.join(medians, peer_keys), [*peer_keys, "amount"]
    ).selectExpr(
        "ticker",
        "metric",
        "gics_sector",
        "amount",
        "n_group AS n_peers",
        "n_before / greatest(n_group - 1, 1) AS cheaper_share",
        "peer_median",
        "double(amount) / peer_median AS premium",
    )


def value_screen(spark: SparkSession, source: Source) -> DataFrame:
    """Return companies with a positive P/E at or below the sector median and positive latest free cash flow."""
    pe_ratios = _read_stats_with_sector(spark, source).select(
        "ticker", "gics_sector", "trailing_p_over_e"
    )
    positive_pe = materialise(pe_ratios.filter("trailing_p_over_e > 0")).withColumn(
        "pe", expr("double(trailing_p_over_e)")
    )
    medians = aggregate_with_medians(
        positive_pe, ["gics_sector"], {"sector_median_pe": "pe"}
    )
    low_pe = positive_pe.join(medians, "gics_sector").filter("pe <= sector_median_pe")

    cash_flows = read_table(spark, source, "statement_responses").filter(
        "feed = 'cash_flow'"
    )
    figures = pivot_figures_by_period(
        cash_flows, {"cash_flow": ["operating_cash_flow", "capital_expenditure"]}
    )
    with_fcf = figures.withColumn(
        "free_cash_flow", expr("operating_cash_flow + capital_expenditure")
    )
    latest_fcf = greatest_per_key(
        with_fcf.filter("free_cash_flow IS NOT NULL"),
        ["ticker"],
        ["period", "free_cash_flow"],
    )
    return low_pe.join(latest_fcf.filter("free_cash_flow > 0"), "ticker").select(
        "ticker",
        "gics_sector",
        "trailing_p_over_e",
        "sector_median_pe",
        "period",
        "free_cash_flow",
    )


def _read_stats_with_sector(spark: SparkSession, source: Source) -> DataFrame:
    stats = latest_stats(read_table(spark, source, "ticker_stats"))
    return stats.join(
        get_ticker_sectors(read_table(spark, source, "ticker_summary")), "ticker"
    )
