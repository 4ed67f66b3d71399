"""Reshape grids (small nested tables with no fixed schema, one per row) into rows with named cells.

A grid is stored in three columns: ``row_labels``, ``column_labels`` and ``cells``, an array of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from tickmere.functions.labels import normalise_label_sql
from tickmere.operators.answers import map_from_arrays_keep_first

GRID_BODY = (
    "row_labels array<string>, column_labels array<string>, cells array<array<string>>"
)
_GRID_COLUMNS = ("row_labels", "column_labels", "cells")


def transpose_grids(grids: DataFrame) -> DataFrame:
    """Swap the rows and columns of each grid."""
    transposed = expr(
        "transform(column_labels, (label, place) -> transform(cells, line -> get(line, place)))"
    )
    return grids.withColumns(
        {
            "row_labels": col("column_labels"),
            "column_labels": col("row_labels"),
            "cells": transposed,
        }
    )


def with_first_row_as_header(grids: DataFrame) -> DataFrame:
    """Promote each grid's first row to normalised column labels. Null labels default to ``_c<index>``."""
    label_sql = f"coalesce({normalise_label_sql('label')}, concat('_c', place))"
    return grids.withColumns(
        {
            "column_labels": expr(
                f"transform(get(cells, 0), (label, place) -> {label_sql})"
            ),
            "row_labels": expr("slice(row_labels, 2, size(row_labels))"),
            "cells": expr("slice(cells, 2, size(cells))"),
        }
    )


def explode_grid_rows(grids: DataFrame, only_row: int | None = None) -> DataFrame:
    """Explode each grid into rows with a label and an ``items`` map. ``only_row`` (1-based) selects a single row."""
    passthrough_cols = [name for name in grids.columns if name not in _GRID_COLUMNS]
    rows = grids.select(
        *passthrough_cols,
        "row_labels",
        "column_labels",
        posexplode("cells").alias("_place", "_line"),
    )
    if only_row is not None:
        rows = rows.filter(col("_place") == only_row - 1)
    items = map_from_arrays_keep_first("column_labels", "_line").alias("items")
    return rows.select(
        expr("row_labels[_place] AS process_date"), items, *passthrough_cols
    )
