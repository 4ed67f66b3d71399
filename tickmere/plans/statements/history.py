"""History, latest values and restatements for the three financial statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    explode,
    expr,
    lead,
    rank,
    when,
)

from tickmere.operators.figures import (
    FIGURE_KEY,
    FIGURE_PRECEDENCE_SQL,
    get_latest_figures,
    extract_reported_figures,
)
from tickmere.operators.wide import collect_names_by_frequency, expand_map_to_columns
from tickmere.sources.storage import job_folder, write_table
from tickmere.sources.tables import Source, read_table

HEADLINE_ITEMS = (
    "total_assets",
    "total_liabilities",
    "total_equity",
    "cash",
    "total_revenue",
    "gross_profit",
    "net_income",
    "operating_cash_flow",
    "capital_expenditure",
)


def statement_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each current figure with its period rank (latest first) and period-over-period growth."""
    statement_window = Window.partitionBy("ticker", "feed")
    figures = get_latest_figures(read_table(spark, source, "statement_responses"))
    ranked = figures.withColumn(
        "period_rank", dense_rank().over(statement_window.orderBy(desc("period")))
    )

    # Use an item's previous figure only if it is from the statement's immediately preceding period.
    item_window = Window.partitionBy("ticker", "feed", "item_name").orderBy(
        "period_rank"
    )
    is_consecutive = lead("period_rank").over(item_window) == col("period_rank") + 1
    with_previous = ranked.withColumn(
        "previous_amount", when(is_consecutive, lead("amount").over(item_window))
    )
    return with_previous.withColumn(
        "growth", expr("IF(previous_amount > 0, amount / previous_amount, NULL)")
    )


def latest_statements_union(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Return headline items for each ticker's latest balance sheet, income statement and cash flow, one row each.

    Also writes the wide table ``latest_statements``, with a column for every item seen in any feed.
    """
    responses = read_table(spark, source, "statement_responses")
    items = collect_names_by_frequency(
        responses.filter("error_text IS NULL").select(explode("line_items.item_name"))
    )
    period_window = Window.partitionBy("ticker", "feed").orderBy(desc("period"))
    latest_figures = (
        get_latest_figures(responses)
        .withColumn("rank", rank().over(period_window))
        .filter("rank = 1")
    )
    statements = latest_figures.groupBy("ticker", "feed", "period").agg(
        expr("map_from_entries(collect_list((item_name, amount))) AS items"),
        count("*").alias("n_items"),
    )
    path = f"{job_folder(spark, 'latest-statements', out_dir)}/latest_statements"
    table = write_table(
        expand_map_to_columns(statements, "items", items, HEADLINE_ITEMS), path
    )
    return table.select("ticker", "feed", "period", *HEADLINE_ITEMS, "n_items")


def statement_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Find figures whose first and last reported amounts differ, ignoring responses that omit the figure."""
    reported_figures = extract_reported_figures(
        read_table(spark, source, "statement_responses")
    )
    figures = reported_figures.groupBy(*FIGURE_KEY).agg(
        expr(
            "min_by(amount, (fetched_at, response_id, line_no, period_no)) AS first_amount"
        ),
        expr(f"max_by(amount, {FIGURE_PRECEDENCE_SQL}) AS last_amount"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        count_distinct("response_id").alias("n_answers"),
    )
    return figures.filter("first_amount != last_amount").selectExpr(
        *FIGURE_KEY,
        "first_amount",
        "last_amount",
        "last_amount - first_amount AS difference",
        "first_seen",
        "last_seen",
        "n_answers",
    )
