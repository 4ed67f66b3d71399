"""Versioned Parquet tables with idempotent, exactly-once commits.

Each commit has a step number (a streaming batch, a merge) and publishes the directory ``step=N``, holding
the rows it wrote and a manifest of the table's active directories. Replaying a committed step is a
no-op, and reading ``before`` a step returns the snapshot that the step saw on its first attempt.

Appends and upserts write only the incoming rows. To limit the number of directories, every 8th step also
compacts those of the previous 7 steps, every 64th those of the previous 63, and so on.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tickmere.operators.joins import filter_by_keys
from tickmere.sources.storage import FileSystemClient, materialise, write_in_parts
from tickmere.sources.tables import empty_table

_MANIFEST_FILE = "_contents.json"
_FAN_IN = 8

# A data directory, identified by [step that wrote it, partition].
_Folder = list[int]


class StoredTable:
    """A versioned table stored under ``path``. ``schema`` is optional if the table already exists.

    ``part`` is a SQL partition expression that maps a row to a low-cardinality integer, such as its
    month. A step reads only the partitions it affects. An instance sees the steps that existed
    when it was created and those it has committed since.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        part: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._part = part
        self._files = FileSystemClient(spark, path)
        self._steps = frozenset(_parse_partition_values(self._files.names(path)))
        self._ddl = schema or self._contents(None).get("schema")
        if self._ddl is None:
            raise FileNotFoundError(f"there is no stored table at {path}")
        self.schema = StructType.fromDDL(self._ddl)

    def last_step(self, before: int | None = None) -> int | None:
        """Return the latest committed step, optionally limited to steps earlier than ``before``."""
        return max(
            (step for step in self._steps if before is None or step < before),
            default=None,
        )

    def next_step(self) -> int:
        """Return the step number for the next commit."""
        last = self.last_step()
        return 0 if last is None else last + 1

    def note(self) -> object:
        """Return the custom metadata of the latest commit, such as the input it processed."""
        return self._contents(None)["note"]

    def parts(self, before: int | None = None) -> set[int]:
        """Return the partitions that contain data."""
        return {part for _, part in self._contents(before)["folders"]}

    def parts_written(self, step: int) -> set[int]:
        """Return the partitions written by ``step``."""
        return {
            part
            for written_by, part in self._contents(step + 1)["folders"]
            if written_by == step
        }

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of ``df``."""
        if self._part is None:
            return {0}
        return {row[0] for row in df.selectExpr(self._part).distinct().collect()}

    def read(
        self,
        parts: Collection[int] | None = None,
        before: int | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table, optionally pruned to the partitions in ``parts`` and filtered to the keys in ``matching``."""
        manifest = self._contents(before)
        folders = [
            entry for entry in manifest["folders"] if parts is None or entry[1] in parts
        ]
        return self._read(folders, manifest.get("keys"), matching)

    def read_step(self, step: int) -> DataFrame:
        """Read the rows written by ``step``."""
        return self._read([[step, part] for part in sorted(self.parts_written(step))])

    def read_beside(
        self, df: DataFrame, keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Read the stored rows that match ``df`` on ``keys``. The keys must determine a row's partition."""
        return self.read(
            self.parts_of(df) if self.parts(before) else (), before, df.select(*keys)
        )

    def append(
        self, step: int, df: DataFrame, withdrawn: DataFrame | None = None
    ) -> None:
        """Append ``df``, and delete stored rows matching the keys in ``withdrawn`` by rewriting their directories."""
        to_rewrite = self._due_for_gathering(step)
        if withdrawn is not None and (folders := self._contents(step)["folders"]):
            affected = (
                filter_by_keys(self._scan(folders), withdrawn)
                .select("step", "part")
                .distinct()
                .collect()
            )
            to_rewrite += [
                list(entry) for entry in affected if list(entry) not in to_rewrite
            ]
        self._write_gathering(step, df, to_rewrite, withdrawn)

    def upsert(self, step: int, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, superseding all earlier rows with the same non-null keys.

        A table that uses upserts must not be modified any other way, and must always use the same keys.
        """
        if to_rewrite := self._due_for_gathering(step):
            df = materialise(df)
        self._write_gathering(step, df, to_rewrite, df.select(*keys), list(keys))

    def replace_parts(self, step: int, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._write(
            step, df, lambda entry, written_parts: entry[1] not in written_parts
        )

    def replace(self, step: int, df: DataFrame, note: object = None) -> None:
        """Overwrite the whole table. ``note`` is any JSON-serialisable commit metadata."""
        self._write(step, df, lambda entry, written_parts: False, note=note)

    def superseded_folders(self) -> list[str]:
        """List directories that are safe to delete manually: neither the table nor a replay of its last step reads them."""
        referenced = (
            self._contents(None)["folders"]
            + self._contents(self.last_step())["folders"]
        )
        return [
            f"{self.path}/step={step}/part={part}"
            for step in sorted(self._steps)
            for part in _parse_partition_values(
                self._files.names(f"{self.path}/step={step}")
            )
            if [step, part] not in referenced
        ]

    def _contents(self, before: int | None) -> dict:
        """Load the latest step's manifest: its ``note`` and the table's ``folders`` as [step, partition] pairs."""
        step = self.last_step(before)
        if step is None:
            return {"folders": [], "note": None}
        return json.loads(
            self._files.read_text(f"{self.path}/step={step}/{_MANIFEST_FILE}")
        )

    def _due_for_gathering(self, step: int) -> list[_Folder]:
        span = 1
        while step and step % (span * _FAN_IN) == 0:
            span *= _FAN_IN
        return [
            entry for entry in self._contents(step)["folders"] if entry[0] > step - span
        ]

    def _scan(self, folders: list[_Folder]) -> DataFrame:
        """Scan all rows in ``folders``, including the ``step`` and ``part`` partition columns."""
        paths = [f"{self.path}/step={step}/part={part}" for step, part in folders]
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _read(
        self,
        folders: list[_Folder],
        keys: list[str] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema)
        df = (
            self._scan(folders)
            if matching is None
            else filter_by_keys(self._scan(folders), matching)
        )
        if keys and min(folders)[0] < max(folders)[0]:
            latest_steps = (
                df.filter(col("step") > min(folders)[0])
                .groupBy(*keys)
                .agg(F.max("step").alias("step"))
            )
            is_superseded = " AND ".join(
                [*(f"later.{key} = own.{key}" for key in keys), "later.step > own.step"]
            )
            df = df.alias("own").join(
                latest_steps.alias("later"), expr(is_superseded), "left_anti"
            )
        return df.select(*self.schema.names)

    def _write_gathering(
        self,
        step: int,
        df: DataFrame,
        to_rewrite: list[_Folder],
        deletes: DataFrame | None,
        keys: list[str] | None = None,
    ) -> None:
        """Write ``df`` and compact the ``to_rewrite`` directories, dropping existing rows that match ``deletes``."""
        if to_rewrite:
            existing = self._read(to_rewrite, keys)
            retained = (
                existing
                if deletes is None
                else existing.join(deletes, deletes.columns, "left_anti")
            )
            df = df.select(*self.schema.names).unionByName(retained)
        self._write(
            step, df, lambda entry, written_parts: entry not in to_rewrite, keys=keys
        )

    def _write(
        self,
        step: int,
        df: DataFrame,
        retain: Callable[[_Folder, list[int]], bool],
        **metadata: object,
    ) -> None:
        """Commit a step. Given the partitions just written, ``retain`` decides if an existing directory stays active."""

        def write_step(folder: str) -> None:
            output_df = df.select(*self.schema.names)
            if self._part is None:
                output_df.write.parquet(f"{folder}/part=0")
            else:
                write_in_parts(
                    output_df.withColumn("part", expr(self._part)), "part", folder
                )
            written_parts = _parse_partition_values(self._files.names(folder))
            retained = [
                entry
                for entry in self._contents(step)["folders"]
                if retain(entry, written_parts)
            ]
            folders = retained + [[step, part] for part in written_parts]
            manifest = {
                "folders": folders,
                "schema": self._ddl,
                "note": None,
                **metadata,
            }
            self._files.write_text(f"{folder}/{_MANIFEST_FILE}", json.dumps(manifest))

        self._files.publish(f"{self.path}/step={step}", write_step)
        self._steps |= {step}


def _parse_partition_values(names: list[str]) -> list[int]:
    return [int(name.partition("=")[2]) for name in names]
