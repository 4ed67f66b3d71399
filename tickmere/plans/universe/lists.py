"""Extract constituents, membership changes and company identities from captured constituent pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tickmere.operators.components import find_component_roots
from tickmere.schemas import SUMMARY_COLUMNS
from tickmere.sources.pages import (
    CHANGE_CELLS,
    parse_constituents,
    pages_without_table,
    parse_html_table,
)
from tickmere.sources.storage import job_folder, materialise, write_tables
from tickmere.sources.tables import Source, read_table


def extract_ticker_universe(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Extract each page's constituents with the dimension's text columns, keeping duplicate and null symbols.

    Writes the constituents to ``universe``, and pages with no table to ``pages_without_table``.
    """
    pages = read_table(spark, source, "constituent_pages")
    universe, _ = write_tables(
        job_folder(spark, "universe", out_dir),
        universe=parse_constituents(pages).select(
            "page_id", "run_id", *SUMMARY_COLUMNS
        ),
        pages_without_table=pages_without_table(pages),
    )
    return universe


def extract_list_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each list's deduplicated additions and removals, with first and last capture times and page counts."""
    pages = read_table(spark, source, "constituent_pages").select(
        "page_id", "url", "fetched_at", "html"
    )
    return (
        parse_html_table(pages, 2, CHANGE_CELLS)
        .groupBy("url", *CHANGE_CELLS)
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count_distinct("page_id").alias("n_pages"),
        )
    )


def company_identity(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve every symbol ever listed to a company, identified by its lexicographically smallest symbol.

    A company is a connected component of symbols linked by a shared CIK, directly or transitively.
    This covers share classes, symbol changes and re-registrations.
    """
    constituents = parse_constituents(
        read_table(spark, source, "constituent_pages").select("html")
    )
    symbol_ciks = materialise(
        constituents.filter("symbol IS NOT NULL").select("symbol", "cik").distinct()
    )
    first_symbols = (
        symbol_ciks.filter("cik IS NOT NULL")
        .groupBy("cik")
        .agg(F.min("symbol").alias("first_symbol"))
    )
    edges = symbol_ciks.join(first_symbols, "cik", "left")
    roots = find_component_roots(edges.select("symbol", "first_symbol")).toDF(
        "symbol", "root"
    )

    # Count each CIK only at its smallest symbol, so summing gives the company's distinct count.
    symbols = edges.groupBy("symbol").agg(
        expr("count_if(symbol = first_symbol) AS n_ciks")
    )
    resolved = symbols.join(roots, "symbol", "left").selectExpr(
        "symbol", "coalesce(root, symbol) AS company", "n_ciks"
    )
    companies = resolved.groupBy("company").agg(
        count("*").alias("n_symbols"), F.sum("n_ciks").alias("n_ciks")
    )
    return (
        resolved.drop("n_ciks")
        .join(companies, "company")
        .select("symbol", "company", "n_symbols", "n_ciks")
    )
