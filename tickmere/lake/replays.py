"""Replay recorded runs through the update job: full refresh, incremental load, selected tickers and crash recovery.

Each job operates on the lake under ``out_dir`` and builds its result from the tables it has loaded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, explode, expr, lit
from pyspark.sql.types import StructType

from tickmere.lake.layout import Lake
from tickmere.lake.update import apply_runs, collect_runs, land_run, load_run, resume
from tickmere.operators.companies import count_rows_per_ticker
from tickmere.runs import Run, collect_sorted_runs
from tickmere.schemas import STATS, TABLE_SCHEMAS
from tickmere.sources.storage import job_folder, materialise
from tickmere.sources.tables import Source, empty_table, read_table
from tickmere.sources.vendors import RUN_TABLES, ReplayVendor

_ROW_COUNTS_SCHEMA = "run_id bigint, stats_rows bigint, price_rows bigint, summary_rows bigint, n_dates bigint"


def update_start_over(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Seed a lake with the raw tables of ``source``, then rebuild it from the latest full-refresh run.

    Returns adjusted closes, growth and sectors from the new price view, or no rows if there is no such run.
    """
    lake = Lake(spark, job_folder(spark, "lake", out_dir))
    lake.adopt(source)
    full_refresh_runs = [
        run for run in _read_recorded_runs(spark, source) if run.start_over
    ]
    apply_runs(lake, ReplayVendor(source), full_refresh_runs[-1:])
    bars_df = spark.table("stock_prices_view").selectExpr(
        "ticker",
        "date(process_date) AS process_date",
        "adjclose",
        "adjclose_growth",
        "gics_sector",
    )
    return bars_df if full_refresh_runs else bars_df.limit(0)


def update_incremental(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Apply every incremental run, oldest first, to a lake seeded with the raw tables of ``source``.

    Returns each ticker's resulting row counts in the three tables and its latest price date.
    """
    lake = Lake(spark, job_folder(spark, "lake", out_dir))
    lake.adopt(source)
    apply_runs(
        lake,
        ReplayVendor(source),
        [run for run in _read_recorded_runs(spark, source) if not run.start_over],
    )
    counts_df = count_rows_per_ticker(lake.tables())
    return counts_df.select(
        "ticker", "stats_rows", "price_rows", "summary_rows", "last_price_date"
    )


def update_chosen_tickers(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Like :func:`update_incremental`, but fetch only the tickers listed in user requests.

    Other tickers' stats and prices are unchanged, and the dimension is still fully replaced. Returns row counts
    for every ticker that is ``chosen`` or in the lake. See ``Lake.uncollected`` for a run's failed tickers.
    """
    lake = Lake(spark, job_folder(spark, "lake", out_dir))
    lake.adopt(source)
    requested_df = read_table(spark, source, "ticker_requests").select(
        explode("tickers").alias("ticker")
    )
    selected_df = materialise(requested_df.filter("ticker IS NOT NULL").distinct())
    incremental_runs = [
        run for run in _read_recorded_runs(spark, source) if not run.start_over
    ]
    apply_runs(lake, ReplayVendor(source), incremental_runs, selected_df)
    counts_df = count_rows_per_ticker(lake.tables()).join(
        selected_df.withColumn("chosen", lit(True)), "ticker", "full"
    )
    return (
        counts_df.select("ticker", "chosen", "stats_rows", "price_rows", "summary_rows")
        .fillna(0)
        .fillna(False)
    )


def interval_prices_view(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Load every run's prices into an empty lake and return the view of bars by requested interval.

    Keeps the latest run's row for each ticker, interval and date, so growth never compares a daily bar
    with a weekly or monthly one. Published as ``interval_prices_view``, as in every lake.
    """
    lake = Lake(spark, job_folder(spark, "lake", out_dir))
    responses = {
        name: empty_table(spark, StructType.fromDDL(TABLE_SCHEMAS[name]))
        for name in RUN_TABLES
    }
    responses["price_responses"] = read_table(spark, source, "price_responses")
    apply_runs(lake, ReplayVendor(responses), _read_recorded_runs(spark, source))
    return spark.table("interval_prices_view")


def update_resume_after_stop(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: apply all runs to an empty lake, interrupting the last after its stats load.

    The last run is then resumed using only the lake's persisted state. Returns each raw table's
    row count after every run, which must match the counts of an uninterrupted update.
    """
    lake = Lake(spark, job_folder(spark, "lake", out_dir))
    vendor = ReplayVendor(source)
    if lake.finished_runs():
        raise ValueError(
            f"the drill needs an empty lake, but {lake.root} has finished runs"
        )
    runs = _read_recorded_runs(spark, source)
    collect_runs(lake, vendor, runs)

    count_dfs = [empty_table(spark, StructType.fromDDL(_ROW_COUNTS_SCHEMA))]
    for run in runs:
        land_run(lake, run)
        if run is not runs[-1]:
            load_run(lake, run)
        else:
            lake.generation(run).load_batch(run, STATS)
            # Simulated crash: the prices and the dimension have landed but are not loaded.
            lake = Lake(spark, lake.root)
            resume(lake, vendor)
        count_dfs.append(_count_table_rows(lake, run))
    return reduce(DataFrame.unionByName, count_dfs)


def _read_recorded_runs(spark: SparkSession, source: Source) -> list[Run]:
    return collect_sorted_runs(read_table(spark, source, "update_runs"))


def _count_table_rows(lake: Lake, run: Run) -> DataFrame:
    """Return one row of counts. File listings are fixed at call time, so later runs do not affect the result."""
    tagged_dfs = [
        df.selectExpr(
            f"'{name}' AS name",
            "process_date AS day" if name == "stock_prices" else "NULL AS day",
        )
        for name, df in lake.tables().items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs).agg(
        lit(run.run_id).cast("bigint").alias("run_id"),
        expr("count_if(name = 'ticker_stats') AS stats_rows"),
        expr("count_if(name = 'stock_prices') AS price_rows"),
        expr("count_if(name = 'ticker_summary') AS summary_rows"),
        count_distinct("day").alias("n_dates"),
    )
