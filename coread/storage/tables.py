"""Versioned Parquet tables with atomic commits.

A commit writes a new data folder and then a small version file that lists the table's folders.
Readers use the latest version file, so they never see a partial write.
A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coread.storage.files import Folder

# Number of similarly sized folders compacted into one. Tiered compaction keeps write amplification low.
FAN_IN = 8


@dataclass(frozen=True)
class Version:
    """A table snapshot, with the last committed load id and the writer's metadata (``notes``)."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    last_load: int = -1
    notes: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A table that supports atomic appends and overwrites.

    Writes may carry an increasing ``load_id``, such as a streaming batch id. A write whose id is not
    above the last committed one is skipped, which makes replays idempotent. ``metadata`` is committed
    atomically with the rows, as the version's ``notes``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the current one by default. Only the last two versions are retained."""
        if number is None:
            return self._read_version(self._versions.last_name("*.json"))
        return self._read_version(_version_file(number) if number else None)

    def has_load(self, load_id: int | None) -> bool:
        return load_id is not None and load_id <= self.version().last_load

    def read(self) -> DataFrame:
        return self._scan(self.version().folders)

    def append(
        self, df: DataFrame, load_id: int | None = None, **metadata: Any
    ) -> None:
        """Append rows. The amortized cost scales with the number of new rows rather than the table size."""
        if self.has_load(load_id):
            return
        current = self.version()
        n_kept = max(
            len(current.folders) - _n_folders_to_compact(current.number + 1), 0
        )
        kept = current.folders[:n_kept]
        to_compact = current.folders[n_kept:]
        df = df.select(*self.schema.names)
        self._commit(
            current,
            df.unionByName(self._scan(to_compact)) if to_compact else df,
            kept,
            load_id,
            metadata,
        )

    def replace(
        self, df: DataFrame, load_id: int | None = None, **metadata: Any
    ) -> None:
        """Overwrite the entire table with ``df``."""
        if not self.has_load(load_id):
            self._commit(
                self.version(), df.select(*self.schema.names), [], load_id, metadata
            )

    def _scan(self, folders: list[str]) -> DataFrame:
        paths = [f"{self._data.path}/{name}" for name in folders]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _condense(self, df: DataFrame, whole_table: bool) -> DataFrame:
        """Hook for subclasses to compact rows before they are written to a data folder."""
        return df

    def _read_version(self, name: str | None) -> Version:
        return (
            Version(**json.loads(self._versions.read_text(name))) if name else Version()
        )

    def _commit(
        self,
        current: Version,
        df: DataFrame,
        kept: list[str],
        load_id: int | None,
        metadata: dict[str, Any],
    ) -> None:
        name = uuid4().hex
        self._condense(df, whole_table=not kept).write.parquet(
            (self._data / name).claim().path
        )
        last_load = current.last_load if load_id is None else load_id
        new_version = Version(
            current.number + 1, [*kept, name], last_load, {**current.notes, **metadata}
        )
        (self._versions / _version_file(new_version.number)).claim()
        self._versions.write_text(
            _version_file(new_version.number), json.dumps(asdict(new_version))
        )
        if current.number > 1:
            # Readers may still be using the previous version, so expire only the one before it.
            expired = self.version(current.number - 1)
            for unreferenced_folder in set(expired.folders) - set(current.folders):
                (self._data / unreferenced_folder).discard()
            (self._versions / _version_file(expired.number)).discard()


class MergedTable(StoredTable):
    """A merge-on-read table with one row per key, where new rows are merged with existing ones.

    ``merge`` reduces rows of the table's schema to one per key and must not depend on how the rows
    were split across writes. Each write is stored as a delta.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, schema)
        self._merge = merge

    def read(
        self, matching: DataFrame | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the merged rows, optionally semi-joined with ``matching``, which must have only key columns."""
        folders = (version or self.version()).folders
        df = self._scan(folders)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        return (self._merge(df) if len(folders) > 1 else df).select(*self.schema.names)

    def _condense(self, df: DataFrame, whole_table: bool) -> DataFrame:
        return self._merge(df)


class UpsertTable(MergedTable):
    """A table with one row per key that supports last-write-wins upserts and deletes."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(
            spark, path, f"{schema}, _version long, _deleted boolean", self._latest
        )
        self.keys = list(keys)

    def upsert(
        self, df: DataFrame, load_id: int | None = None, delete: DataFrame | None = None
    ) -> None:
        """Upsert the rows of ``df``, and delete the keys in ``delete`` unless they also appear in ``df``."""
        changes = df.withColumn("_deleted", F.lit(False))
        if delete is not None:
            tombstones = delete.select(*self.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.append(
            changes.withColumn(
                "_version", F.lit(self.version().number + 1).cast("long")
            ),
            load_id,
        )

    def read(
        self, matching: DataFrame | None = None, version: Version | None = None
    ) -> DataFrame:
        return (
            super()
            .read(matching, version)
            .filter(~F.col("_deleted"))
            .drop("_version", "_deleted")
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in self.keys))
        latest = F.max_by(values, F.struct("_version", ~F.col("_deleted")))
        return (
            df.groupBy(*self.keys)
            .agg(latest.alias("_row"))
            .select(*self.keys, "_row.*")
        )

    def _condense(self, df: DataFrame, whole_table: bool) -> DataFrame:
        latest = self._latest(df)
        return latest.filter(~F.col("_deleted")) if whole_table else latest


def merge_by(
    keys: Sequence[str], **aggregates: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Build a merge function that groups by ``keys`` and applies each column's aggregate, such as ``F.min``."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
        )

    return merge


def _n_folders_to_compact(number: int) -> int:
    """Return how many of the newest folders this version compacts. Each power of ``FAN_IN`` dividing it adds a tier."""
    return (
        0 if number % FAN_IN else FAN_IN - 1 + _n_folders_to_compact(number // FAN_IN)
    )


def _version_file(number: int) -> str:
    return f"{number:012d}.json"
