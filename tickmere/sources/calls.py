"""Run a fetch function on the executors for each entry in a work list, with retries."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickmere.operators.answers import DEFAULT_RETRIES
from tickmere.sources.tables import small_table

# Sentinel that selects every symbol in the ticker universe.
WHOLE_UNIVERSE = "default"

# Tickers to fetch: the whole universe, a single ticker, a list, or a DataFrame with a ticker column.
TickerSelection = str | Sequence[str] | DataFrame

_CALLS_PER_BATCH = 256


@dataclass(frozen=True)
class CallPolicy:
    """Retry and concurrency settings for vendor calls.

    A failed call is retried up to ``retries`` times, with exponential backoff starting at ``pause`` seconds.
    At most ``parallel_calls`` calls run concurrently; the default is one per cluster core.
    """

    retries: int = DEFAULT_RETRIES
    pause: float = 0.0
    parallel_calls: int | None = None

    def __post_init__(self) -> None:
        if self.retries < 0:
            raise ValueError("retries cannot be negative")

    def n_tasks(self, spark: SparkSession) -> int:
        """Return the number of fetch tasks. Each task makes its calls sequentially."""
        return self.parallel_calls or spark.sparkContext.defaultParallelism


def build_work_list(
    spark: SparkSession,
    tickers: TickerSelection,
    load_universe: Callable[[], DataFrame],
) -> DataFrame:
    """Resolve a selection to a ``ticker`` DataFrame, keeping duplicates. The universe is loaded only if selected."""
    explicit_tickers = get_explicit_tickers(spark, tickers)
    return (
        load_universe().selectExpr("symbol AS ticker").where("ticker IS NOT NULL")
        if explicit_tickers is None
        else explicit_tickers
    )


def get_explicit_tickers(
    spark: SparkSession, tickers: TickerSelection
) -> DataFrame | None:
    """Return a selection's non-null entries as a ``ticker`` DataFrame, or None for ``WHOLE_UNIVERSE``."""
    if isinstance(tickers, str):
        return (
            None
            if tickers == WHOLE_UNIVERSE
            else get_explicit_tickers(spark, [tickers])
        )
    if not isinstance(tickers, DataFrame):
        tickers = small_table(spark, [(ticker,) for ticker in tickers], "ticker string")
    return tickers.select("ticker").where("ticker IS NOT NULL")


def fetch_with_retries(
    work_list: DataFrame,
    fetch_fn: Callable[[str], dict],
    body_schema: str,
    policy: CallPolicy,
) -> DataFrame:
    """Call ``fetch_fn`` for each entry in a single-column DataFrame until it succeeds or retries are exhausted.

    Returns one row per attempt with the entry, ``attempt``, ``fetched_at``, and either ``error_text`` or
    the response fields, typed by the DDL ``body_schema``. An exception or a response that does not match
    the schema fails only that attempt.

    Every action on the result repeats the calls, so write it once and read it back.
    """
    (entry_col,) = work_list.columns
    schema = StructType.fromDDL(
        f"{entry_col} string, attempt int, fetched_at timestamp_ntz, error_text string, body struct<{body_schema}>"
    )
    arrow_schema = to_arrow_schema(schema)
    body_type = arrow_schema.field("body").type

    def fetch_entry(entry: str) -> Iterator[tuple]:
        for attempt in range(1, policy.retries + 2):
            if attempt > 1:
                time.sleep(policy.pause * 2 ** (attempt - 2))
            try:
                response, error = (
                    pa.scalar(fetch_fn(entry), body_type, from_pandas=True),
                    None,
                )
            except Exception as exc:
                response, error = (
                    None,
                    f"{type(exc).__name__}: {exc}".encode(errors="replace").decode(),
                )
            yield entry, attempt, datetime.now(timezone.utc).replace(
                tzinfo=None
            ), error, response
            if error is None:
                return

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _CALLS_PER_BATCH):
                entries = batch.column(0).slice(offset, _CALLS_PER_BATCH).to_pylist()
                calls = [call for entry in entries for call in fetch_entry(entry)]
                yield pa.record_batch(
                    [list(column) for column in zip(*calls)], schema=arrow_schema
                )

    calls = work_list.repartition(policy.n_tasks(work_list.sparkSession)).mapInArrow(
        fetch_partition, schema
    )
    return calls.select(*schema.names[:-1], "body.*")


def calls_to_responses(calls: DataFrame, run_id: int) -> DataFrame:
    """Convert calls to the ``*_responses`` schema. Response IDs are hashed to avoid collisions across runs."""
    run_id_col = lit(run_id).cast("bigint")
    response_id = xxhash64(run_id_col, "fetched_at", monotonically_increasing_id())
    return calls.select(
        response_id.alias("response_id"), run_id_col.alias("run_id"), "*"
    )
