"""Parse the HTML tables of scraped index constituent pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from tickmere.functions.markup import (
    extract_data_rows,
    has_table,
    extract_marked_table,
    extract_cells,
    normalise_whitespace,
)
from tickmere.schemas import COMPANY_DETAILS
from tickmere.sources.tables import repartition_if_few_splits

# Column names of a page's two tables, from left to right.
CONSTITUENT_CELLS = ("symbol", *COMPANY_DETAILS)
CHANGE_CELLS = ("change_date", "added", "removed", "reason")


def parse_html_table(
    pages: DataFrame, table_number: int, columns: Sequence[str]
) -> DataFrame:
    """Extract the data rows of table ``table_number`` (1-based) from each page's ``html``.

    Other page columns are passed through, and ``row_no`` is 0-based. The visible cell text is mapped
    to ``columns`` by position. Missing cells are null and extra cells are ignored.
    """
    passthrough_cols = [name for name in pages.columns if name != "html"]
    html_rows = repartition_if_few_splits(pages).select(
        *passthrough_cols,
        posexplode(extract_data_rows(extract_marked_table("html", table_number))).alias(
            "row_no", "_row"
        ),
    )
    parsed_rows = html_rows.select(
        *passthrough_cols, "row_no", extract_cells("_row", len(columns)).alias("_cells")
    )
    cell_cols = [
        normalise_whitespace(f"get(_cells, {index})").alias(name)
        for index, name in enumerate(columns)
    ]
    return parsed_rows.select(*passthrough_cols, "row_no", *cell_cols)


def parse_constituents(pages: DataFrame) -> DataFrame:
    """Parse each page's constituents into the dimension table's columns. ``process_date`` holds the row number."""
    constituents = parse_html_table(pages, 1, CONSTITUENT_CELLS).withColumnRenamed(
        "row_no", "process_date"
    )
    return constituents.withColumn("process_date", expr("CAST(process_date AS string)"))


def pages_without_table(pages: DataFrame) -> DataFrame:
    """Return pages that have no HTML or contain no table, with the corresponding ``reason``."""
    invalid_pages = pages.filter(~has_table("html"))
    return invalid_pages.withColumn(
        "reason", expr("IF(html IS NULL, 'no_html', 'no_table')")
    ).drop("html")
