"""Versioned Parquet tables, for merge targets that must stay consistent if a run fails midway.

Each write puts its files in a new directory, then commits a small version file listing the table's current
directories. Until that file exists, readers see the previous snapshot. Nothing is overwritten or deleted, so a merge
can safely read the table it replaces. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemill.functions.text import column
from tidemill.operators.columns import project
from tidemill.runtime import create_literal_df
from tidemill.sources.storage import Storage

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "partition"
_DEFAULT_PARTITION = ""
_MAX_LAYERS = 8

# Reduces rows to one per key. Must give the same result if some of the rows were already reduced.
type Fold = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Version:
    """A snapshot: each partition's directories, relative to the table root, and writer metadata (``notes``)."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A table with atomic writes. It is empty until the first write.

    ``partition_by`` must evaluate to a low-cardinality, non-empty string, such as the month. It lets a write
    overwrite some partitions without touching the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Column | str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition = None if partition_by is None else column(partition_by)
        self._storage = Storage(spark)
        # A stream may write thousands of versions, so list them only once and then probe for the next.
        self._last_seen = max(
            (
                int(name.split(".")[0])
                for name in self._storage.names(f"{path}/versions")
            ),
            default=0,
        )

    def version(self) -> Version:
        """Return the current version."""
        while self._storage.exists(self._version_file(self._last_seen + 1)):
            self._last_seen += 1
        if self._last_seen == 0:
            return Version()
        return Version(
            **json.loads(self._storage.read_text(self._version_file(self._last_seen)))
        )

    def is_new(self) -> bool:
        """Return whether the table has no committed versions."""
        return self.version().number == 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions, unaffected by later writes."""
        partition_dirs = self.version().folders
        partition_values = partition_dirs if partitions is None else partitions
        return self._read_folders(
            [
                directory
                for value in partition_values
                for directory in partition_dirs.get(value, [])
            ]
        )

    def append(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Append rows to the table."""
        self.replace(df, partitions=(), notes=notes)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``.

        ``notes`` are committed atomically with the data, so a job can record its exact progress.
        """
        base_version = self.version()
        replaced = base_version.folders if partitions is None else partitions
        partition_dirs = {
            value: dirs
            for value, dirs in base_version.folders.items()
            if value not in replaced
        }
        for value, directory in self._write(df).items():
            partition_dirs[value] = [*partition_dirs.get(value, []), directory]
        self._commit(base_version, partition_dirs, notes)

    def merge_partitions(self, updates_df: DataFrame, merge_fn: Fold) -> None:
        """Merge ``updates_df`` into the table, rewriting only the affected partitions."""
        affected_partitions = [
            value
            for (value,) in updates_df.select(self._partition).distinct().collect()
        ]
        merged_df = merge_fn(
            self.read(affected_partitions).unionByName(updates_df)
        ).withColumn(_PARTITION_COLUMN, self._partition)
        self.replace(
            merged_df.hint("rebalance", _PARTITION_COLUMN), affected_partitions
        )

    def unused_folders(self) -> list[str]:
        """List directories left by superseded or failed writes. Delete them only with no active readers or writers."""
        referenced = {
            directory.split("/")[1]
            for dirs in self.version().folders.values()
            for directory in dirs
        }
        return [
            f"{self.path}/data/{name}"
            for name in self._storage.names(f"{self.path}/data")
            if name not in referenced
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010}.json"

    def _read_folders(self, dirs: Collection[str]) -> DataFrame:
        if not dirs:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{directory}" for directory in dirs)
        )

    def _commit(
        self,
        base_version: Version,
        partition_dirs: dict[str, list[str]],
        notes: Mapping[str, Any] | None,
    ) -> None:
        version = Version(
            base_version.number + 1,
            partition_dirs,
            {**base_version.notes, **(notes or {})},
        )
        self._storage.create_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        log.info("wrote version %d of %s", version.number, self.path)

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write uncommitted data files and return each partition's new directory."""
        df = project(df, self.schema.names)
        data_dir = f"data/{uuid.uuid4().hex}"
        if self._partition is None:
            df.write.parquet(f"{self.path}/{data_dir}")
            return {_DEFAULT_PARTITION: data_dir}
        df.withColumn(_PARTITION_COLUMN, self._partition).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(f"{self.path}/{data_dir}")
        dir_names = self._storage.names(f"{self.path}/{data_dir}")
        return {
            unquote(name.removeprefix(f"{_PARTITION_COLUMN}=")): f"{data_dir}/{name}"
            for name in dir_names
        }


class MergeOnReadTable(VersionedTable):
    """A table with one row per key, where upsert cost scales with the update size rather than the table size.

    Each upsert appends a layer containing only the changed keys, and reads merge the layers. When there are too many,
    the newest are compacted into one, along with any older layer no larger than their combined size. Each row is
    therefore rewritten only a few times over the table's lifetime.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, merge_fn: Fold
    ) -> None:
        super().__init__(spark, path, schema)
        self._fold = merge_fn

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current row for each key."""
        return project(self._fold(self.layers(partitions)), self.schema.names)

    def layers(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the unmerged rows, so that callers can filter by key before merging."""
        return super().read(partitions)

    def upsert(
        self, updates_df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Merge ``updates_df`` into the table and store ``notes`` in the same commit."""
        self.append(self._fold(updates_df), notes)
        base_version = self.version()
        if len(layers := base_version.folders[_DEFAULT_PARTITION]) > _MAX_LAYERS:
            sizes = [self._storage.size(f"{self.path}/{layer}") for layer in layers]
            start = next(
                (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
                len(sizes) - 2,
            )
            compacted_dirs = self._write(self._fold(self._read_folders(layers[start:])))
            self._commit(
                base_version,
                {_DEFAULT_PARTITION: [*layers[:start], *compacted_dirs.values()]},
                None,
            )
