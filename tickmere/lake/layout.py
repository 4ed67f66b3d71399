"""Directory layout of the data lake and the tables stored in it.

::

    ROOT/runs/run-7001/                        run parameters, vendor responses and extracted feeds
    ROOT/finished/00000001_7001.json           one commit record per run; the latest sets the active generation
    ROOT/GENERATION/landing/FOLDER/            a feed's CSV files: external files, plus run batches in run-7001/
    ROOT/GENERATION/raw/TABLE/load=run-7001/   one partition per load; prices are subpartitioned by month
    ROOT/GENERATION/raw/ticker_summary/run-7001/   load partitions of one dimension version
    ROOT/GENERATION/checkpoints/TABLE/         streaming checkpoints that track ingested external files

Nothing is overwritten or deleted. A full refresh creates a new generation, which becomes the active one
when that run finishes. :meth:`Lake.superseded_folders` lists the directories that can then be deleted manually.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date
from functools import partial, reduce
from os import PathLike, fspath
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tickmere.functions.dates import parse_iso_date_sql, month_partition_sql
from tickmere.lake.views import (
    LOADED_PRICES,
    define_catalog_views,
    define_views,
    register_tables,
    quote_identifier,
)
from tickmere.runs import Run
from tickmere.schemas import FEEDS, PRICES, STATS, SUMMARY, TABLE_SCHEMAS, Feed
from tickmere.sources.dropped_files import parse_feed_records, stream_lines
from tickmere.sources.feed_files import MISFIT, read_batches
from tickmere.sources.storage import FileSystemClient, write_in_parts
from tickmere.sources.tables import (
    Source,
    empty_table,
    file_stream_reader,
    read_table,
    scan_table,
    stream_table,
    table_path,
)

# Feeds whose tables are append-only.
FACT_FEEDS = (STATS, PRICES)

_FIRST_GENERATION = "initial"

# Lineage columns identifying the run that loaded a row. They are null for rows from external files.
_RUN_COLUMNS = {
    "run_id": "bigint",
    "run_started_at": "timestamp_ntz",
    "price_interval": "string",
}
_MONTH_PARTITION_SQL = (
    f"coalesce({month_partition_sql(parse_iso_date_sql('process_date'))}, 0)"
)

# Groups of a table's load partitions, each paired with a scan that caches their file listing.
_FileListings = list[tuple[set[str], DataFrame]]


class Generation:
    """A version of the lake between two full refreshes: a landing zone and the raw tables loaded from it."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.path = f"{root}/{name}"
        self._files = FileSystemClient(spark, root)

    def create(self) -> None:
        """Create any missing directories for the landing zone and the string-typed raw tables."""
        for folder in (*map(self.landing, FEEDS), *map(self._raw, FEEDS)):
            if not self._files.exists(folder):
                self._files.make_folder(folder)

    def adopt(self, source: Source) -> None:
        """Seed the generation with the three raw tables of ``source``. A directory source is read in place."""
        if isinstance(source, (str, PathLike)):
            seed_dir = fspath(source)
        else:
            seed_dir = f"{self.path}/adopted"
            for feed in FEEDS:
                df = read_table(self.spark, source, feed.table)
                self._files.publish(table_path(seed_dir, feed.table), df.write.parquet)
        self._files.publish_text(f"{self.path}/adopted.txt", seed_dir)

    def landing(self, feed: Feed) -> str:
        """Return the feed's landing directory. :mod:`tickmere.lake.standing` ingests CSV files placed there."""
        return f"{self.path}/landing/{feed.folder}"

    def land(self, run: Run, feed: Feed, staging_path: str) -> None:
        """Move a run's batch from ``staging_path`` to the feed's landing directory, unless it has already landed."""
        if not self._files.exists(self._landed(feed, run.run_id)):
            self._files.move(staging_path, self._landed(feed, run.run_id))

    def load_batch(self, run: Run, feed: Feed) -> None:
        """Idempotently load a run's landed batch for a feed. A universe batch creates a new dimension version."""
        records_df = read_batches(self.spark, feed, self._landed(feed, run.run_id))
        with_path_df = records_df.withColumn("file_path", col("_metadata.file_path"))
        self._append(
            feed,
            f"{self._table(feed, run.run_id)}/load=run-{run.run_id}",
            with_path_df,
            run,
        )

    def dropped_lines(self, feed: Feed, files_per_batch: int | None) -> DataFrame:
        """Stream the lines of external files in the feed's landing directory, excluding run batches."""
        lines_df = stream_lines(self.spark, self.landing(feed), files_per_batch)
        return lines_df.filter(
            ~col("file_path").rlike(f"/{feed.folder}/run--?[0-9]+/[^/]+/part-[^/]+$")
        )

    def load_dropped(
        self, feed: Feed, run_id: int | None, lines_df: DataFrame, batch_id: int
    ) -> None:
        """Idempotently append a micro-batch of :meth:`dropped_lines`. ``run_id`` selects the dimension version."""
        self._append(
            feed,
            f"{self._table(feed, run_id)}/load=files-{batch_id}",
            parse_feed_records(lines_df, feed),
        )

    def loaded(self, feed: Feed, run_id: int | None) -> DataFrame:
        """Return a feed's loaded records with file and run lineage; ``misfit_line`` is set on corrupt records."""
        path = self._table(feed, run_id)
        return self._scan(feed, path, [path] if self._files.exists(path) else [])

    def loaded_again(
        self, feed: Feed, run_id: int | None, listings: _FileListings
    ) -> DataFrame:
        """Like :meth:`loaded`, but reuse the scans cached in ``listings`` and add new load partitions to it.

        Load partitions are immutable. One is re-listed only when its group at least doubles, limiting the scan count.
        """
        path = self._table(feed, run_id)
        if pending_loads := set(self._files.names(path)).difference(
            *(loads for loads, _ in listings)
        ):
            while listings and len(listings[-1][0]) <= len(pending_loads):
                pending_loads |= listings.pop()[0]
            listings.append(
                (
                    pending_loads,
                    self._scan(
                        feed, path, [f"{path}/{name}" for name in sorted(pending_loads)]
                    ),
                )
            )
        return reduce(
            DataFrame.union,
            [scan for _, scan in listings] or [self._scan(feed, path, [])],
        )

    def table(
        self,
        feed: Feed,
        run_id: int | None,
        date_range: tuple[date, date] | None = None,
    ) -> DataFrame:
        """Return a snapshot of a raw table. ``date_range`` prunes the month partitions of loaded prices."""
        loaded_df = self.loaded(feed, run_id)
        if date_range:
            loaded_df = loaded_df.filter(
                col("month").between(
                    *(100 * day.year + day.month for day in date_range)
                )
            )
        return self.table_of(feed, run_id, loaded_df)

    def table_of(
        self, feed: Feed, run_id: int | None, loaded_df: DataFrame
    ) -> DataFrame:
        """Build a feed's raw table from the valid rows of ``loaded_df`` and any seed data."""
        # The first run replaces the seed dimension; seed fact rows are retained.
        if (feed in FACT_FEEDS or run_id is None) and (
            seed_dir := self._adopted_folder()
        ):
            return read_table(self.spark, seed_dir, feed.table).unionByName(
                _select_valid_rows(loaded_df, feed)
            )
        return _select_valid_rows(loaded_df, feed)

    def stream(self, feed: Feed, files_per_batch: int | None) -> DataFrame:
        """Stream the rows of a fact feed's table as they are loaded."""

        def read_stream(session: SparkSession) -> DataFrame:
            reader = file_stream_reader(
                session, f"{feed.schema}, {MISFIT} string", files_per_batch
            )
            return reader.parquet(self._raw(feed), recursiveFileLookup=True)

        valid_df = _select_valid_rows(
            scan_table(self.spark, feed.table, read_stream), feed
        )
        if seed_dir := self._adopted_folder():
            return stream_table(
                self.spark, seed_dir, feed.table, files_per_batch
            ).unionByName(valid_df)
        return valid_df

    def table_queries(self, run_id: int) -> dict[str, str]:
        """Return SQL for the views' base tables, keyed by name. Each query re-lists its files on execution."""
        # Spark SQL infers the schema from data files, and an empty price load writes none.
        empty_prices_df = empty_table(
            self.spark, StructType.fromDDL(_loaded_schema(PRICES))
        ).drop("month")
        self._files.publish(
            f"{self._raw(PRICES)}/load=none/month=0", empty_prices_df.write.parquet
        )

        def build_query(feed: Feed, *extra_cols: str) -> str:
            quoted_path = quote_identifier(self._table(feed, run_id))
            return f"SELECT {', '.join([*feed.columns, *extra_cols])} FROM parquet.{quoted_path} WHERE {MISFIT} IS NULL"

        queries = {feed.table: build_query(feed) for feed in FEEDS}
        if seed_dir := self._adopted_folder():
            for feed in FACT_FEEDS:
                quoted_path = quote_identifier(table_path(seed_dir, feed.table))
                queries[
                    feed.table
                ] += f" UNION ALL SELECT {', '.join(feed.columns)} FROM parquet.{quoted_path}"
        return queries | {LOADED_PRICES: build_query(PRICES, *_RUN_COLUMNS)}

    def dimension_folders(self, run_id: int) -> list[str]:
        """Return the landing and raw directories of a run's dimension version."""
        return [self._landed(SUMMARY, run_id), self._table(SUMMARY, run_id)]

    def _scan(self, feed: Feed, base_path: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromDDL(_loaded_schema(feed))

        def read_parquet(session: SparkSession) -> DataFrame:
            return (
                session.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
                .select(*schema.names)
            )

        return (
            scan_table(self.spark, feed.table, read_parquet)
            if paths
            else empty_table(self.spark, schema)
        )

    def _append(
        self, feed: Feed, path: str, records_df: DataFrame, run: Run | None = None
    ) -> None:
        lineage = (
            (run.run_id, run.started_at.isoformat(), run.interval)
            if run
            else (None, None, None)
        )
        df = records_df.withColumns(
            {
                name: lit(x).cast(_RUN_COLUMNS[name])
                for name, x in zip(_RUN_COLUMNS, lineage)
            }
        )
        write_by_month = partial(
            write_in_parts, df.withColumn("month", expr(_MONTH_PARTITION_SQL)), "month"
        )
        self._files.publish(
            path, write_by_month if feed is PRICES else df.write.parquet
        )

    def _landed(self, feed: Feed, run_id: int) -> str:
        return f"{self.landing(feed)}/run-{run_id}"

    def _raw(self, feed: Feed) -> str:
        return f"{self.path}/raw/{feed.table}"

    def _table(self, feed: Feed, run_id: int | None) -> str:
        return (
            self._raw(feed) if feed in FACT_FEEDS else f"{self._raw(feed)}/run-{run_id}"
        )

    def _adopted_folder(self) -> str | None:
        pointer_file = f"{self.path}/adopted.txt"
        return (
            self._files.read_text(pointer_file)
            if self._files.exists(pointer_file)
            else None
        )


class Lake:
    """A data lake whose entire state is stored under ``root``. Only one job may update it at a time.

    It can serve as the source of any job whose input tables it contains.

    If ``database`` is set, every update also publishes the tables and views to that catalog database, so
    other sessions can query current data without this library.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")
        self._files = FileSystemClient(spark, root)
        self._naming = RLock()
        self._named_run: int | None = None
        self._listed: dict[Feed, _FileListings] = defaultdict(list)

    def adopt(self, source: Source) -> None:
        """Seed a new lake with the three raw tables of ``source``. This is a no-op once a run has finished."""
        if not self.finished_runs():
            self.generation().adopt(source)

    def exists(self) -> bool:
        """Return whether any data has been seeded or landed in the lake."""
        return self._files.exists(self.generation().path)

    def run_folder(self, run: Run) -> str:
        """Return the directory that holds a run's parameters, vendor responses and extracted feeds."""
        return f"{self.root}/runs/run-{run.run_id}"

    def begin(self, run: Run, tickers_df: DataFrame | None = None) -> None:
        """Persist a run's parameters and optional ticker selection so that another job can resume it."""
        if tickers_df is not None:
            self._files.publish(
                f"{self.run_folder(run)}/chosen", tickers_df.distinct().write.parquet
            )
        self._files.publish_text(f"{self.run_folder(run)}/run.json", run.to_json())

    def chosen_tickers(self, run: Run) -> DataFrame | None:
        """Return the tickers selected for a run, or None if it covers the whole universe."""
        path = f"{self.run_folder(run)}/chosen"
        return (
            self.spark.read.schema("ticker string").parquet(path)
            if self._files.exists(path)
            else None
        )

    def finish(self, run: Run) -> None:
        """Commit a run, making its generation and dimension version the active ones."""
        commit = {"run_id": run.run_id, "generation": self.generation(run).name}
        file_name = f"{len(self._record_names()) + 1:08d}_{run.run_id}.json"
        self._files.publish_text(
            f"{self.root}/finished/{file_name}", json.dumps(commit)
        )

    def finished_runs(self) -> list[int]:
        """Return the IDs of finished runs in commit order."""
        return [
            int(name.removesuffix(".json").partition("_")[2])
            for name in self._record_names()
        ]

    def stopped_runs(self) -> list[Run]:
        """Return the incomplete runs that started after the last finished run, oldest first."""
        finished_dirs = [f"run-{run_id}" for run_id in self.finished_runs()]
        unfinished_dirs = set(self._files.names(f"{self.root}/runs")).difference(
            finished_dirs
        )
        runs = sorted(
            filter(None, map(self._noted_run, unfinished_dirs)),
            key=lambda run: run.order,
        )
        last_finished = self._noted_run(finished_dirs[-1]) if finished_dirs else None
        return [
            run
            for run in runs
            if last_finished is None or run.order > last_finished.order
        ]

    def generation(self, run: Run | None = None) -> Generation:
        """Return the active generation, or the one that ``run`` writes to."""
        if run is not None and run.start_over:
            return Generation(self.spark, self.root, f"since-{run.run_id}")
        return Generation(self.spark, self.root, self._last_record()["generation"])

    def tables(self) -> dict[str, DataFrame]:
        """Return snapshots of the three raw tables, keyed by name."""
        generation = self.generation()
        run_id = self.last_run_id()
        return {feed.table: generation.table(feed, run_id) for feed in FEEDS}

    def last_run_id(self) -> int | None:
        """Return the ID of the last finished run, which identifies the active dimension version."""
        return self._last_record()["run_id"]

    def prices_around(self, start_date: date, end_date: date) -> DataFrame:
        """Return a superset of the raw prices in a date range, pruning loaded partitions of other months."""
        return self.generation().table(PRICES, None, (start_date, end_date))

    def read(self, name: str) -> DataFrame:
        """Read a raw table, ``update_runs``, or the pages or responses that runs recorded from a live vendor."""
        if name == "update_runs":
            return self.spark.read.schema(TABLE_SCHEMAS[name]).json(
                f"{self.root}/runs/*/run.json"
            )
        for feed in FEEDS:
            if feed.table == name:
                return self.generation().table(feed, self.last_run_id())
        return read_table(self.spark, f"{self.root}/runs/*", name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the active generation's raw stats or prices, or the recorded vendor responses."""
        for feed in FACT_FEEDS:
            if feed.table == name:
                return self.generation().stream(feed, files_per_batch)
        return stream_table(self.spark, f"{self.root}/runs/*", name, files_per_batch)

    def rejected_lines(self, feed: Feed) -> DataFrame:
        """Return a feed's lines that were rejected for having the wrong field count, with their source file."""
        loaded_df = self.generation().loaded(feed, self.last_run_id())
        return loaded_df.filter(f"{MISFIT} IS NOT NULL").select("file_path", MISFIT)

    def uncollected(self, run: Run) -> DataFrame:
        """Return the tickers that a run failed to fetch, per ``feed``, with their last error."""
        return self.spark.read.parquet(f"{self.run_folder(run)}/collected/uncollected")

    def publish(self) -> None:
        """Register the raw tables in this session and define the views over them.

        Updates and loads do this for their own session. Other sessions must call it again to see new data.
        """
        self.refresh()
        define_views(self.spark)
        if self.database and (finished_ids := self.finished_runs()):
            define_catalog_views(
                self.spark,
                self.database,
                self.generation().table_queries(finished_ids[-1]),
            )

    def refresh(self) -> None:
        """Re-register the raw tables so that this session's tables and views reflect all loaded data."""
        with self._naming:
            self._named_run, generation = self.last_run_id(), self.generation()
            self._listed.clear()
            for feed in FEEDS:
                self._name(generation, feed, generation.loaded(feed, self._named_run))

    def show_new_loads(self, feed: Feed) -> None:
        """Like :meth:`refresh`, but refresh one feed incrementally after a load, reusing cached file listings."""
        with self._naming:
            generation = self.generation()
            if self.last_run_id() == self._named_run:
                self._name(
                    generation,
                    feed,
                    generation.loaded_again(feed, self._named_run, self._listed[feed]),
                )
            else:
                self.refresh()

    def superseded_folders(self) -> list[str]:
        """List the directories that the lake no longer reads: earlier generations and dimension versions."""
        active_generation = self.generation()
        commits = [self._record(name) for name in self._record_names()]
        stale_generations = {
            _FIRST_GENERATION,
            *(commit["generation"] for commit in commits),
        } - {active_generation.name}
        folders = [f"{self.root}/{name}" for name in sorted(stale_generations)]
        for commit in commits[:-1]:
            folders += active_generation.dimension_folders(commit["run_id"])
        return [folder for folder in folders if self._files.exists(folder)]

    def _name(self, generation: Generation, feed: Feed, loaded_df: DataFrame) -> None:
        lineage_tables = (
            {LOADED_PRICES: _select_valid_rows(loaded_df, feed, *_RUN_COLUMNS)}
            if feed is PRICES
            else {}
        )
        register_tables(
            {feed.table: generation.table_of(feed, self._named_run, loaded_df)}
            | lineage_tables
        )

    def _noted_run(self, folder_name: str) -> Run | None:
        path = f"{self.root}/runs/{folder_name}/run.json"
        return (
            Run.from_json(self._files.read_text(path))
            if self._files.exists(path)
            else None
        )

    def _record_names(self) -> list[str]:
        return self._files.names(f"{self.root}/finished")

    def _record(self, name: str) -> dict:
        return json.loads(self._files.read_text(f"{self.root}/finished/{name}"))

    def _last_record(self) -> dict:
        names = self._record_names()
        return (
            self._record(names[-1])
            if names
            else {"run_id": None, "generation": _FIRST_GENERATION}
        )


def _loaded_schema(feed: Feed) -> str:
    lineage_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _RUN_COLUMNS.items()
    )
    return f"{feed.schema}, {MISFIT} string, file_path string, {lineage_ddl}" + (
        ", month int" if feed is PRICES else ""
    )


def _select_valid_rows(df: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    return df.filter(f"{MISFIT} IS NULL").selectExpr(*feed.columns, *extra_cols)
