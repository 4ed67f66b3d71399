"""Jobs that build the five feeds from vendor responses.

Each job takes the first valid response per run and ticker and writes its rows to ``collected``.
Tickers with no valid response are written to ``uncollected`` with their last error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_keys,
    size,
)

from tickmere.functions.dates import parse_range_bound
from tickmere.functions.labels import normalise_label
from tickmere.operators.answers import (
    ANY_BODY_CONDITION,
    DEFAULT_RETRIES,
    DEFAULT_STATEMENT_PERIOD,
    VALID_VALUATION_CONDITION,
    failures,
    get_first_responses,
    has_period_sql,
    extract_price_rows,
    extract_statement_rows,
    extract_stats_rows,
    filter_valid_responses,
)
from tickmere.operators.grids import (
    explode_grid_rows,
    transpose_grids,
    with_first_row_as_header,
)
from tickmere.operators.wide import collect_names_by_frequency, expand_map_to_columns
from tickmere.runs import DEFAULT_RUN_INTERVAL
from tickmere.schemas import PRICE_VALUES, STATEMENT_ITEMS
from tickmere.sources.storage import job_folder, write_tables
from tickmere.sources.tables import Source, read_table


def collect_valuation_stats(
    spark: SparkSession,
    source: Source,
    *,
    retries: int = DEFAULT_RETRIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Collect the current valuation metrics per run and ticker, with one string column per metric."""
    responses = read_table(spark, source, "valuation_responses")
    collected, _ = write_tables(
        job_folder(spark, "valuation-stats", out_dir),
        collected=extract_stats_rows(responses, retries),
        uncollected=failures(responses, VALID_VALUATION_CONDITION, retries),
    )
    return collected


def collect_valuation_grids(
    spark: SparkSession,
    source: Source,
    *,
    period_no: int | None = None,
    retries: int = DEFAULT_RETRIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Collect valuations per run, ticker and period, with one string column per vendor label.

    Labels are not mapped to the stats schema, so a new or renamed label becomes a separate column.
    ``process_date`` holds the period's header. ``period_no`` selects a single period, where 1 is the current one.
    """
    responses = read_table(spark, source, "valuation_responses")
    first_valid = get_first_responses(
        filter_valid_responses(responses, VALID_VALUATION_CONDITION, retries),
        ["periods", "line_items"],
    )
    labels = first_valid.select(explode("line_items.line_label").alias("label"))
    metric_names = collect_names_by_frequency(labels.select(normalise_label("label")))

    # Rebuild the vendor's layout: one row per metric, with its label in the first column.
    lines_sql = "coalesce(line_items, array())"
    grids = first_valid.selectExpr(
        "run_id",
        "ticker",
        "create_date",
        f"{lines_sql}.line_label AS row_labels",
        "array_prepend(periods, NULL) AS column_labels",
        f"transform({lines_sql}, line -> array_prepend(coalesce(line.cells, array()), line.line_label)) AS cells",
    )
    periods = explode_grid_rows(
        with_first_row_as_header(transpose_grids(grids)), only_row=period_no
    )
    collected, _ = write_tables(
        job_folder(spark, "valuation-grids", out_dir),
        collected=expand_map_to_columns(periods, "items", metric_names),
        uncollected=failures(responses, VALID_VALUATION_CONDITION, retries),
    )
    return collected


def collect_stock_prices(
    spark: SparkSession,
    source: Source,
    *,
    retries: int = DEFAULT_RETRIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Collect each ticker's price bars in its run's inclusive date range, keeping duplicate and revised bars."""
    responses = read_table(spark, source, "price_responses")
    date_ranges = read_table(spark, source, "update_runs").select(
        "run_id",
        parse_range_bound("start_date", "started_at").alias("first_day"),
        parse_range_bound("end_date", "started_at").alias("last_day"),
        coalesce("price_interval", lit(DEFAULT_RUN_INTERVAL)).alias("price_interval"),
    )
    # Safe to broadcast: there is one date range per update run, regardless of the number of tickers.
    bars = extract_price_rows(responses, retries).join(broadcast(date_ranges), "run_id")
    in_range = bars.filter("process_date BETWEEN first_day AND last_day")
    collected, _ = write_tables(
        job_folder(spark, "stock-prices", out_dir),
        collected=in_range.select(
            "run_id",
            "process_date",
            *PRICE_VALUES,
            "ticker",
            "price_interval",
            "create_date",
        ),
        uncollected=failures(responses, ANY_BODY_CONDITION, retries),
    )
    return collected


def collect_statements(
    spark: SparkSession,
    source: Source,
    feed: str,
    *,
    period_no: int = DEFAULT_STATEMENT_PERIOD,
    retries: int = DEFAULT_RETRIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Collect one statement period per run and ticker, with a column for every observed line item.

    ``period_no`` is the period's position in the response; 1 is usually the latest. ``other_items`` counts
    the items outside the feed's standard set.
    """
    responses = read_table(spark, source, "statement_responses").filter(
        col("feed") == feed
    )
    has_period = has_period_sql(period_no)
    standard_items = STATEMENT_ITEMS[feed]
    item_names = collect_names_by_frequency(
        filter_valid_responses(responses, has_period, retries).select(
            explode("line_items.item_name")
        )
    )
    n_other_items = size(
        array_except(map_keys("items"), lit(list(standard_items)))
    ).alias("other_items")
    statements = extract_statement_rows(responses, period_no, retries)
    rows = statements.select(
        "run_id", "ticker", "period", "items", n_other_items, "create_date"
    )
    collected, _ = write_tables(
        job_folder(spark, feed, out_dir),
        collected=expand_map_to_columns(rows, "items", item_names, standard_items),
        uncollected=failures(responses, has_period, retries),
    )
    return collected


def collect_balance_sheets(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Collect assets, liabilities, equity and other standard balance sheet items per run and ticker.

    See :func:`collect_statements` for period selection, options and output tables.
    """
    return _select_standard_items(spark, source, "balance_sheet", options)


def collect_income_statements(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Collect revenue, costs and other standard income statement items per run and ticker.

    See :func:`collect_statements` for period selection, options and output tables.
    """
    return _select_standard_items(spark, source, "income_statement", options)


def collect_cash_flows(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Collect operating, financing and other standard cash flow items per run and ticker.

    See :func:`collect_statements` for period selection, options and output tables.
    """
    return _select_standard_items(spark, source, "cash_flow", options)


def _select_standard_items(
    spark: SparkSession, source: Source, feed: str, options: dict
) -> DataFrame:
    statements = collect_statements(spark, source, feed, **options)
    return statements.select(
        "run_id",
        "ticker",
        "period",
        *STATEMENT_ITEMS[feed],
        "other_items",
        "create_date",
    )
