"""Versioned Parquet tables with atomic commits.

Overwriting a folder in place exposes partial data to readers if a job fails. Instead, every
write goes to a new folder under ``data/`` and then commits a small numbered manifest under
``versions/`` that lists the active folders. Nothing is deleted, so a failed run leaves the
previous version intact and in-flight reads are unaffected. Concurrent writers are not supported.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from meterflow.sources.filesystem import HadoopFolder
from meterflow.sources.literals import dataframe_from_rows

# Each pending merge adds merge-on-read overhead, so reaching this limit triggers compaction.
MAX_PENDING_MERGES = 16

# Tiered compaction: this many same-level folders in a partition are compacted into one folder at
# the next level. The folder count and write amplification both grow only logarithmically.
FOLDERS_PER_FOLD = 4

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict = field(default_factory=dict)
    row_folders: list[str] = field(default_factory=list)
    merge_folders: list[str] = field(default_factory=list)
    merge_key: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


class Table:
    """A versioned table at ``path``.

    Every write accepts ``notes``: commit metadata, such as the last batch applied, that is
    committed atomically with the data and lets a restarted job skip completed work.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._last_seen = _TableVersion()

    def child(self, name: str) -> "Table":
        """Return an auxiliary table stored in a subfolder."""
        return Table(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current().number > 0

    def notes(self) -> CommitMetadata:
        """Return the accumulated commit metadata."""
        return self._current().notes

    def is_blank(self) -> bool:
        """Return whether the table has no data files, without running a Spark job."""
        return not self._current().row_folders

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        current = self._current()
        if not current.number:
            raise FileNotFoundError(f"no table is published at {self.path}")
        folders = [
            name
            for name in current.row_folders
            if partitions is None or _parse_partition(name) in partitions
        ]
        df = self._read_folders(folders, current.columns())
        return self._with_merges(df, current) if current.merge_folders else df

    def partitions(self) -> set[str]:
        """Return the names of the non-empty partitions."""
        return {_parse_partition(name) for name in self._current().row_folders} - {""}

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        current = self._current()
        if not current.number:
            self._commit(current, None, schema=schema.jsonValue())

    def annotate(self, notes: CommitMetadata) -> None:
        """Commit metadata without changing any data."""
        self._commit(self._current(), notes)

    def replace(
        self,
        df: DataFrame,
        partition: Column | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the data and schema, optionally partitioning by the value of ``partition``."""
        current = self._current()
        folders = self._write(df, partition)
        self._commit(
            current,
            notes,
            schema=df.schema.jsonValue(),
            row_folders=folders,
            merge_folders=[],
        )

    def append(
        self,
        df: DataFrame,
        partition: Column | None = None,
        dropping: Collection[str] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Atomically append ``df`` and drop the existing rows of the partitions in ``dropping``."""
        current = self._current()
        if current.merge_folders:
            raise ValueError(
                f"{self.path} has pending merges; replace it or merge into it"
            )
        retained_folders = [
            name
            for name in current.row_folders
            if _parse_partition(name) not in dropping
        ]
        if (
            retained_folders
            and current.columns().simpleString() != df.schema.simpleString()
        ):
            raise ValueError(f"{self.path} has other columns than the rows to append")
        folders = self._folded(retained_folders + self._write(df, partition), df.schema)
        self._commit(current, notes, schema=df.schema.jsonValue(), row_folders=folders)

    def merge(
        self,
        changes_df: DataFrame,
        key: Sequence[str],
        delete: Column | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Upsert ``changes_df`` (one row per non-null key), deleting keys where ``delete`` is true.

        Only the changes are written. The table must exist, and only its columns are kept.
        """
        current = self._current()
        columns = current.columns().names
        is_deleted = lit(False) if delete is None else delete
        if not current.row_folders:
            self.replace(changes_df.where(~is_deleted).select(*columns), notes=notes)
            return
        if len(current.merge_folders) >= MAX_PENDING_MERGES:
            self.compact()
            current = self._current()
        versioned_df = changes_df.select(
            *columns,
            is_deleted.alias("_deleted"),
            lit(current.number).alias("_version"),
        )
        folders = current.merge_folders + self._write(versioned_df)
        self._commit(current, notes, merge_folders=folders, merge_key=list(key))

    def compact(self) -> None:
        """Rewrite an unpartitioned table as one folder, with all merges applied."""
        if self.partitions():
            raise ValueError(
                f"{self.path} is partitioned, and compacting would lose that"
            )
        self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List folders left by older versions and failed runs, for a retention job to remove."""
        current = self._current()
        active_folders = {
            name.partition("/")[0]
            for name in current.row_folders + current.merge_folders
        }
        return [
            self._data_path(name)
            for name in self._folder.names("data/*")
            if name not in active_folders
        ]

    def _with_merges(self, base_df: DataFrame, current: _TableVersion) -> DataFrame:
        schema = current.columns().add("_deleted", "boolean")
        latest_changes_df = (
            self._read_folders(current.merge_folders, schema.add("_version", "integer"))
            .groupBy(*current.merge_key)
            .agg(
                max_by(struct(*base_df.columns, "_deleted"), "_version").alias("change")
            )
        )
        upserts_df = (
            latest_changes_df.select("change.*")
            .where(~col("_deleted"))
            .drop("_deleted")
        )
        return upserts_df.unionByName(
            base_df.join(latest_changes_df, current.merge_key, "left_anti")
        )

    def _read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return dataframe_from_rows(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*map(self._data_path, folders))

    def _folded(self, folders: list[str], schema: StructType) -> list[str]:
        """Compact folders of the same partition and level once there are ``FOLDERS_PER_FOLD``."""
        for level in count():
            folders_by_partition = defaultdict(list)
            for name in folders:
                if _parse_compaction_count(name) == level:
                    folders_by_partition[_parse_partition(name)].append(name)
            to_compact = {
                part: names
                for part, names in folders_by_partition.items()
                if len(names) >= FOLDERS_PER_FOLD
            }
            if not to_compact:
                return folders
            partition_dfs = (
                self._read_folders(names, schema).withColumns(
                    {"part": lit(part)} if part else {}
                )
                for part, names in to_compact.items()
            )
            partition_cols = [] if "" in to_compact else [col("part")]
            df = reduce(DataFrame.union, partition_dfs).hint(
                "rebalance", *partition_cols
            )
            folders = [
                name
                for name in folders
                if name not in to_compact.get(_parse_partition(name), ())
            ]
            folders += self._write(df, *partition_cols, n_folds=level + 1)

    def _write(
        self, df: DataFrame, partition: Column | None = None, n_folds: int = 0
    ) -> list[str]:
        name = f"{n_folds}-{uuid4().hex}"
        if partition is None:
            df.write.parquet(self._data_path(name))
            return [name]
        df.withColumn("part", partition).write.partitionBy("part").parquet(
            self._data_path(name)
        )
        return [f"{name}/{part}" for part in self._folder.names(f"data/{name}/part=*")]

    def _data_path(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _current(self) -> _TableVersion:
        """Return the latest version, using exponential search to avoid listing all manifests."""
        number, step = self._last_seen.number, 1
        while step:
            if self._folder.has(_version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > self._last_seen.number:
            self._last_seen = _TableVersion(
                **json.loads(self._folder.read_text(_version_file(number)))
            )
        return self._last_seen

    def _commit(
        self, base: _TableVersion, notes: CommitMetadata | None, **updates: Any
    ) -> None:
        version = replace(
            base,
            number=base.number + 1,
            notes={**base.notes, **(notes or {})},
            **updates,
        )
        self._folder.publish_text(
            _version_file(version.number), json.dumps(asdict(version))
        )


def _version_file(number: int) -> str:
    return f"versions/{number:010d}.json"


def _parse_compaction_count(folder: str) -> int:
    return int(folder.partition("/")[0].rpartition("-")[0] or 0)


def _parse_partition(folder: str) -> str:
    return folder.partition("/part=")[2]
