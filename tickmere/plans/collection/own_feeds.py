"""Custom feeds: run any user-defined function that maps a ticker to a small table over a work list.

Each entry is fetched until it succeeds or exhausts its retries, and a failure never stops another
entry. The calls are executed once and persisted as ``calls``; ``collected`` and ``failures`` are derived
from that table. Collected rows carry the metadata columns ``ticker``, ``attempts`` and
``create_date``. ``failures`` holds every failed call with its error text, and ``gave_up`` flags the
final attempt of an entry that never succeeded. ``source`` is read only if the whole universe is requested.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from tickmere.operators.grids import (
    GRID_BODY,
    explode_grid_rows,
    transpose_grids,
    with_first_row_as_header,
)
from tickmere.operators.wide import collect_names_by_frequency, expand_map_to_columns
from tickmere.plans.collection.collector import CollectionResult
from tickmere.sources.calls import (
    WHOLE_UNIVERSE,
    CallPolicy,
    TickerSelection,
    fetch_with_retries,
    build_work_list,
)
from tickmere.sources.storage import job_folder, write_table, write_tables
from tickmere.sources.tables import Source, read_table
from tickmere.sources.vendors import as_text

_METADATA_COLUMNS = ("ticker", "attempts", "create_date")


def collect_typed(
    spark: SparkSession,
    source: Source,
    fetch: Callable[..., pd.DataFrame | Iterable],
    schema: str,
    *,
    tickers: TickerSelection = WHOLE_UNIVERSE,
    arguments: Mapping[str, object] | None = None,
    policy: CallPolicy = CallPolicy(),
    out_dir: str | None = None,
) -> CollectionResult:
    """Collect the results of ``fetch(ticker, **arguments)`` into the columns defined by the DDL ``schema``.

    ``fetch`` may return a pandas DataFrame, or rows as dictionaries or tuples.
    """

    def fetch_rows(ticker: str) -> dict:
        table = fetch(ticker, **(arguments or {}))
        return {
            "rows": (
                table.to_dict("records")
                if isinstance(table, pd.DataFrame)
                else list(table)
            )
        }

    def extract_rows(responses: DataFrame) -> DataFrame:
        rows = responses.select(explode("rows").alias("row"), *_METADATA_COLUMNS)
        data_columns = [
            name
            for name in rows.schema["row"].dataType.names
            if name.lower() not in _METADATA_COLUMNS
        ]
        return rows.select(
            *[col("row")[name].alias(name) for name in data_columns], *_METADATA_COLUMNS
        )

    work_list = build_work_list(
        spark, tickers, lambda: read_table(spark, source, "ticker_summary")
    )
    calls = fetch_with_retries(
        work_list, fetch_rows, f"rows array<struct<{schema}>>", policy
    )
    return _write_collection_results(
        calls, extract_rows, policy, job_folder(spark, "own-feed", out_dir)
    )


def collect_grids(
    spark: SparkSession,
    source: Source,
    fetch: Callable[..., pd.DataFrame],
    *,
    transpose: bool = False,
    header_row: bool = False,
    only_row: int | None = None,
    tickers: TickerSelection = WHOLE_UNIVERSE,
    arguments: Mapping[str, object] | None = None,
    policy: CallPolicy = CallPolicy(),
    out_dir: str | None = None,
) -> CollectionResult:
    """Collect pandas DataFrames of unknown schema as strings, using the union of their columns.

    Options apply in this order: ``transpose`` swaps each DataFrame's rows and columns, ``header_row`` uses
    its first row as the header, and ``only_row`` selects one of the remaining rows (1-based). A DataFrame
    with too few rows counts as a failed call. The row labels become ``process_date``.
    """
    min_rows = header_row + (only_row or 0)

    def fetch_grid(ticker: str) -> dict:
        pdf = fetch(ticker, **(arguments or {}))
        if pdf.shape[transpose] < min_rows:
            raise ValueError(f"the table has fewer than {min_rows} rows")
        return {
            "row_labels": [as_text(label) for label in pdf.index],
            "column_labels": [as_text(label) for label in pdf.columns],
            "cells": [
                [as_text(cell) for cell in row] for row in pdf.itertuples(index=False)
            ],
        }

    def extract_rows(grids: DataFrame) -> DataFrame:
        grids = transpose_grids(grids) if transpose else grids
        grids = with_first_row_as_header(grids) if header_row else grids
        column_names = collect_names_by_frequency(
            grids.select(explode("column_labels"))
        )
        return expand_map_to_columns(
            explode_grid_rows(grids, only_row),
            "items",
            [name for name in column_names if name not in _METADATA_COLUMNS],
        )

    work_list = build_work_list(
        spark, tickers, lambda: read_table(spark, source, "ticker_summary")
    )
    calls = fetch_with_retries(work_list, fetch_grid, GRID_BODY, policy)
    return _write_collection_results(
        calls, extract_rows, policy, job_folder(spark, "own-feed", out_dir)
    )


def _write_collection_results(
    calls: DataFrame,
    extract_rows: Callable[[DataFrame], DataFrame],
    policy: CallPolicy,
    folder: str,
) -> CollectionResult:
    persisted_calls = write_table(calls, f"{folder}/calls")
    responses = persisted_calls.where("error_text IS NULL").drop("error_text")
    with_metadata = responses.withColumnsRenamed(
        {"attempt": "attempts", "fetched_at": "create_date"}
    )
    failed_calls = persisted_calls.where("error_text IS NOT NULL").selectExpr(
        "ticker",
        "attempt",
        "fetched_at",
        "error_text",
        f"attempt > {policy.retries} AS gave_up",
    )
    return CollectionResult(
        *write_tables(
            folder, collected=extract_rows(with_metadata), failures=failed_calls
        )
    )
