"""Shared storage paths and atomic, write-once publishing.

Nothing here overwrites or deletes data. Output is written to a hidden staging folder and published by
renaming it, so an interrupted job can safely be rerun. Like Spark's streaming checkpoints, this assumes a
single writer per table and a file system with atomic renames.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tickmere.session import run_concurrently


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tickmere-"))
    return configured_dir or sc.getCheckpointDir()


def job_folder(spark: SparkSession, job_name: str, out_dir: str | None = None) -> str:
    """Return a job's output folder: ``out_dir`` if given, otherwise a unique path on shared storage."""
    return (
        out_dir
        or f"{shared_folder(spark).rstrip('/')}/tickmere/{job_name}-{uuid.uuid4().hex}"
    )


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the data survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_table(rows: DataFrame, path: str, part: str | None = None) -> DataFrame:
    """Publish a Parquet table, optionally partitioned by the column ``part``, and read it back.

    An existing table at ``path`` is kept as a previous version; see :meth:`FileSystemClient.publish_version`.
    """
    write_fn = partial(write_in_parts, rows, part) if part else rows.write.parquet
    FileSystemClient(rows.sparkSession, path).publish_version(path, write_fn)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_in_parts(rows: DataFrame, part: str, path: str) -> None:
    """Write a new Parquet table partitioned by the column ``part``."""
    # Rebalancing coalesces small partitions into fewer files and splits skewed ones across tasks.
    rows.hint("rebalance", part).write.partitionBy(part).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Write several tables concurrently with :func:`write_table`, each to ``folder/<name>``."""
    writes = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return run_concurrently(next(iter(tables.values())).sparkSession, *writes)


class FileSystemClient:
    """A minimal wrapper around the Hadoop FileSystem that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def file_bytes(self, path: str) -> int | None:
        """Return the file size in bytes, or None for a folder or a missing path."""
        hadoop_path = self._path(path)
        return (
            self._system.getFileStatus(hadoop_path).getLen()
            if self._system.isFile(hadoop_path)
            else None
        )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def publish(self, path: str, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` on a staging path, then rename it to ``path``. No-op if ``path`` exists."""
        if not self.exists(path):
            self.move(self._written_beside(path, write_fn), path)

    def publish_version(self, path: str, write_fn: Callable[[str], object]) -> None:
        """Like :meth:`publish`, but archive any existing data at ``path`` once the new version is fully written.

        Previous versions are kept alongside it as ``PATH.version-1``, ``PATH.version-2`` and so on.
        """
        staging_path = self._written_beside(path, write_fn)
        if self.exists(path):
            self.move(
                path,
                next(
                    version_path
                    for n in count(1)
                    if not self.exists(version_path := f"{path}.version-{n}")
                ),
            )
        self.move(staging_path, path)

    def move(self, src_path: str, path: str) -> None:
        """Rename ``src_path`` to ``path``, which must not already exist."""
        if self.exists(path) or not self._system.rename(
            self._path(src_path), self._path(path)
        ):
            raise OSError(f"could not publish {path}; is another job writing there?")

    def publish_text(self, path: str, text: str) -> None:
        """Publish a small text file."""
        self.publish(path, lambda staging_path: self.write_text(staging_path, text))

    def write_text(self, path: str, text: str) -> None:
        """Write a new small text file."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @staticmethod
    def _written_beside(path: str, write_fn: Callable[[str], object]) -> str:
        staging_path = f"{path.rsplit('/', 1)[0]}/_unpublished-{uuid.uuid4().hex}"
        write_fn(staging_path)
        return staging_path
