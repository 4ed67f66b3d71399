"""Ingest external files from a lake's three landing directories exactly once, in bounded micro-batches.

Stats and prices are appended. Universe files are appended to the active dimension version, which the next
update replaces. Files must appear atomically: write them elsewhere or under a dot-prefixed name,
then rename them. Restart ingestion after a full refresh of the lake.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    length,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tickmere.lake.layout import Lake
from tickmere.schemas import FEEDS, SUMMARY, Feed
from tickmere.sources.feed_files import MISFIT
from tickmere.streaming.job import start_stream

# Default maximum number of files per micro-batch for each landing directory.
FILES_PER_BATCH = 1000


def load_landed_files(
    lake: Lake, *, every: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Ingest the available files, or keep polling if ``every`` sets a trigger interval such as ``"1 minute"``.

    Malformed lines are quarantined with their file path; see :meth:`~tickmere.lake.layout.Lake.rejected_lines`.
    """
    with standing_load(lake, every=every, files_per_batch=files_per_batch) as queries:
        while queries := [query for query in queries if not query.awaitTermination(1)]:
            pass


@contextmanager
def standing_load(
    lake: Lake, *, every: str | None, files_per_batch: int = FILES_PER_BATCH
) -> Iterator[list[StreamingQuery]]:
    """Run ingestion in the background during a ``with`` block, yielding one streaming query per feed.

    The session's views are refreshed after each micro-batch. A later load resumes from the checkpoints.
    """
    generation = lake.generation()
    generation.create()
    lake.publish()

    def process_batch(feed: Feed, batch_df: DataFrame, batch_id: int) -> None:
        try:
            # Cache the batch: it is scanned twice, and opening its files dominates the cost.
            batch_df.persist().write.format("noop").mode("append").save()
            generation.load_dropped(feed, lake.last_run_id(), batch_df, batch_id)
        finally:
            batch_df.unpersist()
        lake.show_new_loads(feed)

    with ExitStack() as stack:
        queries = []
        for feed in FEEDS:
            writer = generation.dropped_lines(
                feed, files_per_batch
            ).writeStream.foreachBatch(partial(process_batch, feed))
            queries.append(
                start_stream(
                    writer, f"{generation.path}/checkpoints/{feed.table}", every
                )
            )
            stack.callback(queries[-1].stop)
        yield queries


def loaded_per_ticker(lake: Lake) -> DataFrame:
    """Return ingestion counts per ``folder`` and ``ticker`` for reconciliation with the producer's counts.

    Reports ``n_rows``, ``n_distinct`` rows, ``n_files`` and ``n_chars`` in all fields. Null tickers form one group.
    """

    def aggregate_counts(feed: Feed) -> DataFrame:
        valid_df = (
            lake.generation()
            .loaded(feed, lake.last_run_id())
            .filter(f"{MISFIT} IS NULL")
        )
        ticker_col = col("symbol" if feed is SUMMARY else "ticker").alias("ticker")
        return valid_df.groupBy(lit(feed.folder).alias("folder"), ticker_col).agg(
            count("*").alias("n_rows"),
            count_distinct(struct(*feed.columns)).alias("n_distinct"),
            count_distinct("file_path").alias("n_files"),
            F.sum(length(concat_ws("", *feed.columns))).alias("n_chars"),
        )

    return reduce(DataFrame.unionByName, map(aggregate_counts, FEEDS))
