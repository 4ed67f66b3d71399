"""Financial ratios and reconciliation checks across the three statements, per company and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr

from tickmere.operators.companies import get_ticker_sectors
from tickmere.operators.figures import pivot_figures_by_period
from tickmere.sources.tables import Source, read_table


def financial_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Compute profitability, leverage, liquidity and free cash flow per company and period.

    A ratio is null if an input is missing or its denominator is not positive.
    """

    def safe_divide_sql(numerator: str, denominator: str) -> str:
        return f"IF({denominator} > 0, {numerator} / {denominator}, NULL)"

    figures = pivot_figures_by_period(
        read_table(spark, source, "statement_responses"),
        {
            "balance_sheet": [
                "total_equity",
                "total_liabilities",
                "current_assets",
                "current_liabilities",
            ],
            "income_statement": ["net_income", "total_revenue"],
            "cash_flow": ["operating_cash_flow", "capital_expenditure"],
        },
    )
    return figures.join(
        get_ticker_sectors(read_table(spark, source, "ticker_summary")),
        "ticker",
        "left",
    ).selectExpr(
        "ticker",
        "period",
        "gics_sector",
        f"{safe_divide_sql('net_income', 'total_revenue')} AS net_margin",
        f"{safe_divide_sql('net_income', 'total_equity')} AS return_on_equity",
        f"{safe_divide_sql('total_liabilities', 'total_equity')} AS debt_to_equity",
        f"{safe_divide_sql('current_assets', 'current_liabilities')} AS current_ratio",
        "operating_cash_flow + capital_expenditure AS free_cash_flow",
    )


def statement_cross_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each company's statements against three accounting identities, per period.

    Assets equal liabilities plus equity, gross profit equals revenue minus cost of revenue, and the income statement
    and cash flow agree on net income. A discrepancy of one currency unit or more sets ``status`` to ``broken``.
    """
    figures = pivot_figures_by_period(
        read_table(spark, source, "statement_responses"),
        {
            "balance_sheet": ["total_assets", "total_liabilities", "total_equity"],
            "income_statement": [
                "total_revenue",
                "cost_of_revenue",
                "gross_profit",
                "net_income",
            ],
            "cash_flow": ["net_income"],
        },
        count_distinct("feed").cast("int").alias("n_feeds"),
    )
    discrepancies = figures.selectExpr(
        "ticker",
        "period",
        "total_assets - total_liabilities - total_equity AS balance_gap",
        "total_revenue - cost_of_revenue - gross_profit AS gross_gap",
        "net_income - cash_flow_net_income AS income_gap",
        "n_feeds",
    )
    status = """CASE WHEN greatest(abs(balance_gap), abs(gross_gap), abs(income_gap)) >= 1 THEN 'broken'
                     WHEN balance_gap + gross_gap + income_gap IS NULL THEN 'incomplete'
                     ELSE 'ok' END"""
    return discrepancies.withColumn("status", expr(status))
