"""Table schemas and feed definitions."""

from __future__ import annotations

from dataclasses import dataclass

# Columns of the three raw tables. Files are loaded by position, so the order is part of the format.
PRICE_VALUES = ("open", "high", "low", "close", "adjclose", "volume")
PRICE_COLUMNS = ("process_date", *PRICE_VALUES, "ticker", "create_date")

SIZE_METRICS = ("market_cap_intraday_5", "enterprise_value_3")
RATIO_METRICS = (
    "trailing_p_over_e",
    "forward_p_over_e_1",
    "peg_ratio_5_yr_expected_1",
    "price_over_sales_ttm",
    "price_over_book_mrq",
    "enterprise_value_over_revenue_3",
    "enterprise_value_over_ebitda_6",
)
METRICS = (*SIZE_METRICS, *RATIO_METRICS)
STATS_COLUMNS = ("process_date", *METRICS, "ticker", "create_date")

COMPANY_DETAILS = (
    "security",
    "sec_filings",
    "gics_sector",
    "gics_sub_industry",
    "headquarters_location",
    "date_first_added",
    "cik",
    "founded",
)
SUMMARY_COLUMNS = ("process_date", "symbol", *COMPANY_DETAILS)

# Deduplication key for price bars: a re-ingested bar differs only in create_date.
BAR_COLUMNS = PRICE_COLUMNS[:-1]

# Line items that always get a column in each statement's tables, even if absent from the data.
STATEMENT_ITEMS = {
    "balance_sheet": (
        "total_assets",
        "total_liabilities",
        "total_equity",
        "cash",
        "current_assets",
        "current_liabilities",
        "long_term_debt",
        "inventory",
    ),
    "income_statement": (
        "total_revenue",
        "cost_of_revenue",
        "gross_profit",
        "operating_income",
        "interest_expense",
        "income_tax",
        "net_income",
    ),
    "cash_flow": (
        "net_income",
        "depreciation",
        "operating_cash_flow",
        "capital_expenditure",
        "dividends_paid",
        "financing_cash_flow",
        "change_in_cash",
    ),
}


def text_schema(columns: tuple[str, ...]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


@dataclass(frozen=True)
class Feed:
    """A stream of CSV files and its target raw table."""

    table: str
    folder: str
    batch_name: str
    columns: tuple[str, ...]
    delivered_with_quotes: bool = False

    @property
    def schema(self) -> str:
        return text_schema(self.columns)


# Landing zone folders and batch name templates; {time} is the run's start time in BATCH_TIME_FORMAT.
BATCH_TIME_FORMAT = "%Y-%m-%d  %H %M %S"
STATS = Feed("ticker_stats", "stat", "stats {time} .csv", STATS_COLUMNS)
PRICES = Feed("stock_prices", "stock_prices", "stock_prices {time}.csv", PRICE_COLUMNS)
SUMMARY = Feed(
    "ticker_summary",
    "tickers_summary",
    "tickers_summary {time}.csv",
    SUMMARY_COLUMNS,
    True,
)
FEEDS = (STATS, PRICES, SUMMARY)

# Response body schemas for successful vendor calls, by request type.
VALUATION_BODY = "periods array<string>, line_items array<struct<line_label: string, cells: array<string>>>"
STATEMENT_BODY = "periods array<string>, line_items array<struct<item_name: string, amounts: array<double>>>"
PRICE_BODY = (
    "bars array<struct<bar_date: date, open: double, high: double, low: double, close: double, "
    "adjclose: double, volume: bigint>>"
)
_CALL_SCHEMA = "response_id bigint, run_id bigint, ticker string, attempt int, fetched_at timestamp_ntz, error_text string"

TABLE_SCHEMAS = {
    **{feed.table: feed.schema for feed in FEEDS},
    "update_runs": (
        "run_id bigint, started_at timestamp_ntz, start_over boolean, start_date string, end_date string, "
        "price_interval string"
    ),
    "constituent_pages": "page_id bigint, run_id bigint, url string, fetched_at timestamp_ntz, html string",
    "valuation_responses": f"{_CALL_SCHEMA}, {VALUATION_BODY}",
    "statement_responses": f"{_CALL_SCHEMA}, feed string, {STATEMENT_BODY}",
    "price_responses": f"{_CALL_SCHEMA}, {PRICE_BODY}",
    "landed_files": "delivery_id bigint, file_path string, arrived_at timestamp_ntz, file_text string",
    "ticker_requests": (
        "request_id bigint, requested_at timestamp_ntz, ticker string, tickers array<string>, "
        "start_date string, end_date string, price_interval string"
    ),
}
