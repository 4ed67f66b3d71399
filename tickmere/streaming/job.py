"""Shared output directory, checkpoint and trigger handling for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickmere.shuffles import count_splits, sized_shuffles
from tickmere.sources.storage import job_folder
from tickmere.sources.stored import StoredTable
from tickmere.sources.tables import Source, stream_table


def start_stream(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that processes the available data and stops, or triggers at the interval ``every`` until stopped."""
    triggered = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered.option("checkpointLocation", checkpoint_dir).start()


class StreamJob:
    """A streaming job that stores its tables and checkpoint under ``out_dir``.

    ``files_per_batch`` limits the batch size, splitting a large backlog into several batches. ``every`` is a trigger
    interval, such as ``"1 minute"``, that keeps the job running; without it the job stops once it has caught up.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        name: str,
        *,
        out_dir: str | None = None,
        files_per_batch: int | None = None,
        every: str | None = None,
    ):
        self._spark = spark
        self._source = source
        self._folder = job_folder(spark, name, out_dir)
        self._files_per_batch = files_per_batch
        self._every = every

    def read(self, table_name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(
            self._spark, self._source, table_name, self._files_per_batch
        )

    def table(self, name: str, schema: str, part: str | None = None) -> StoredTable:
        """Open a stored table in the job's output directory."""
        return StoredTable(self._spark, f"{self._folder}/{name}", schema, part)

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""

        def process_with_sized_shuffles(batch: DataFrame, step: int) -> None:
            n_splits = count_splits(batch)
            # Configure both sessions: the batch uses the stream's own session, and the stored tables use the job's.
            with sized_shuffles(batch.sparkSession, n_splits), sized_shuffles(
                self._spark, n_splits
            ):
                process_batch(batch, step)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(
            process_with_sized_shuffles
        )
        query = start_stream(writer, f"{self._folder}/checkpoint", self._every)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def upsert(
        self, aggregate: DataFrame, table: StoredTable, keys: Sequence[str]
    ) -> None:
        """Keep ``table`` in sync with a streaming aggregate by upserting the groups that each batch updates."""

        def upsert_batch(updates: DataFrame, step: int) -> None:
            if table.last_step() == step:
                # This batch was committed before a restart, but must still be consumed to update the state store.
                updates.write.format("noop").mode("append").save()
            else:
                table.upsert(step, updates, keys)

        self.run(aggregate, upsert_batch, "update")
