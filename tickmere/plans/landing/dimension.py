"""Full refresh of the ticker dimension from the latest version of the delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, expr

from tickmere.operators.picks import least_per_key
from tickmere.schemas import SUMMARY
from tickmere.session import run_concurrently
from tickmere.sources.deliveries import (
    LINE_SCHEMA,
    REJECTED_SCHEMA,
    select_valid_rows,
    parse_file_lines,
    deduplicate_deliveries,
    filter_feed_deliveries,
    rejected_lines,
)
from tickmere.sources.storage import job_folder
from tickmere.sources.stored import StoredTable
from tickmere.sources.tables import Source, read_table

_FILE_NAME = "substring_index(file_path, '/', -1)"


def refresh_ticker_summary(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the ticker dimension with the delivered files that have the latest file name, and return it.

    ``ticker_summary`` is initialised from the input table of that name, and readers see either the old
    version or the new one. Malformed lines go to ``rejected_lines`` and duplicate symbols are reported
    in ``repeated_symbols``. Rerunning with the same files writes nothing.
    """
    folder = job_folder(spark, "ticker-summary", out_dir)
    dimension = StoredTable(
        spark, f"{folder}/ticker_summary", f"{LINE_SCHEMA}, {SUMMARY.schema}"
    )
    rejected = StoredTable(spark, f"{folder}/rejected_lines", REJECTED_SCHEMA)
    duplicates = StoredTable(
        spark, f"{folder}/repeated_symbols", "symbol string, n_rows bigint"
    )

    deliveries = filter_feed_deliveries(
        read_table(spark, source, "landed_files"), SUMMARY
    )
    summary = read_table(spark, source, "ticker_summary")
    initial_rows = summary.selectExpr(
        "string(NULL) AS file_path", "int(NULL) AS line_no", "*"
    )
    file_version, _ = run_concurrently(
        spark,
        lambda: _get_latest_file_version(deliveries),
        lambda: dimension.replace(0, initial_rows),
    )
    if dimension.note() == file_version:
        return dimension.read()

    lines = parse_file_lines(
        deduplicate_deliveries(
            deliveries.filter(expr(_FILE_NAME) == file_version["name"])
        ),
        SUMMARY,
    )
    valid_rows = select_valid_rows(lines, SUMMARY)
    symbol_counts = (
        valid_rows.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(count("*").alias("n_rows"))
    )
    run_concurrently(
        spark,
        lambda: rejected.replace(rejected.next_step(), rejected_lines(lines)),
        lambda: duplicates.replace(
            duplicates.next_step(), symbol_counts.filter("n_rows > 1")
        ),
    )
    # Write the dimension last: its note is the commit marker for the refresh.
    dimension.replace(dimension.next_step(), valid_rows, note=file_version)
    return dimension.read()


def _get_latest_file_version(deliveries: DataFrame) -> dict:
    """Return the latest file name and a fingerprint of the files with that name, to detect late arrivals."""
    first_deliveries = least_per_key(
        deliveries, ["file_path"], ["arrived_at", "delivery_id"]
    )
    versions = first_deliveries.groupBy(expr(f"{_FILE_NAME} AS name")).agg(
        expr("bit_xor(xxhash64(file_path, delivery_id)) AS fingerprint")
    )
    latest = versions.orderBy(desc("name")).first()
    return latest.asDict() if latest else {"name": None, "fingerprint": None}
