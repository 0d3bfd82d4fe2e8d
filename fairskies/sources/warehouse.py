"""Table storage under a single root folder, with atomic multi-table commits.

A history table is both the input and the output of a merge, and overwriting a path that Spark is reading destroys the
data. Every write therefore goes to a new folder, and a small JSON manifest, published last, lists each table's folders.
A failed job publishes nothing, and readers get snapshot isolation. Only one writer at a time is supported.

Upserts are merge-on-read: a batch is stored alongside existing rows, so write cost depends only on the batch size.
Reads deduplicate by key, and a partition is compacted into one folder once it accumulates too many.

CSV tables serve consumers that do not read the manifest. They are staged, then moved to a fixed path after the commit.

    <root>/_commits/0000000007.json
    <root>/history/archive/v7-1f0c9a2e/month=2024-10-01/part-*.parquet
    <root>/star_schema/tourism_fact/part-*.csv
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from fairskies.operators.frames import repartition_by_key_range
from fairskies.session import (
    materialize,
    materialize_by,
    scratch_path,
    small_scans,
    enable_skew_join,
)
from fairskies.sources import csv_tables
from fairskies.sources.folders import Folder

Key = TypeVar("Key")

# The partition value used for unpartitioned tables.
_UNPARTITIONED = ""

# Each append or upsert adds a folder to a partition. Above this limit, the folders are compacted into one.
MAX_FOLDERS = 16

# Bucketing lets a batch for a few cities skip most of a table. It does not limit read or write parallelism.
CITY_BUCKETS = 16

# Readings are stored twice, in history and fact tables, so stronger compression than the default is worthwhile.
_PARQUET_OPTIONS = {"compression": "zstd"}

# Folders for CSV output awaiting commit, and for the previous versions it replaces.
_STAGED, _REPLACED = "_staged", "_replaced"


@dataclass(frozen=True)
class Partitioning:
    """Defines how a table is split into partitions that can be overwritten independently.

    Attributes:
        name: The partition column name, used as the folder name prefix.
        expression: A SQL expression over the table's key columns, so all versions of a row share a partition.
        few_per_write: Whether a write touches only a few partitions, so every task can write to each of them without
            a shuffle and without creating many small files.
    """

    name: str
    expression: str
    few_per_write: bool = False


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    Attributes:
        name: The table's path relative to the root, as ``layer/table``.
        schema: The table's schema, as DDL.
        partitioning: The partitioning scheme, if any.
        sort_by: The sort order within a partition's files, which enables Parquet data skipping by city.
        csv: Whether to write CSV with headers instead of Parquet.
        reduce: Reduces rows to one per key, with the same result regardless of batching. Required for upserts.
        hidden: Additional stored columns, as DDL, used only for table maintenance.
        key: The key columns. If set, ``reduce`` runs on key ranges of bounded size and receives the partition column
            as ``within``.
    """

    name: str
    schema: str
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    csv: bool = False
    reduce: Callable[..., DataFrame] | None = None
    hidden: str = ""
    key: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return StructType.fromDDL(self.schema).names

    @property
    def stored_schema(self) -> str:
        """The schema including hidden columns, as DDL."""
        return f"{self.schema}, {self.hidden}" if self.hidden else self.schema

    @cached_property
    def stored_columns(self) -> list[str]:
        """The column names, including hidden columns."""
        return StructType.fromDDL(self.stored_schema).names


def _parse_commit_version(folder: str) -> int:
    """Extract the commit version from a data folder's path."""
    return int(folder.rpartition("/v")[2].partition("-")[0])


class Snapshot:
    """A view of all tables as of one commit.

    Attributes:
        version: The commit version, or 0 for an empty warehouse.
        notes: Small metadata values that jobs commit with their tables, such as the completed run dates.
    """

    def __init__(self, warehouse: "Warehouse", version: int, manifest: dict):
        self.spark = warehouse.spark
        self.version = version
        self.notes = manifest["notes"]
        self._warehouse = warehouse
        self._manifest = manifest

    def _partitions(self, table: Table) -> dict[str, dict]:
        return self._manifest["tables"].get(table.name, {})

    def _partition_label(self, table: Table) -> Column:
        expression = table.partitioning.expression.format(
            city_buckets=self._manifest["city_buckets"]
        )
        return expr(f"coalesce(cast({expression} AS string), 'none')")

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self._manifest["tables"]

    def versions(self, table: Table) -> dict[str, int]:
        """Return the commit version that last modified each partition of the table."""
        return {
            value: partition["version"]
            for value, partition in self._partitions(table).items()
        }

    def last_changed(self, table: Table) -> int:
        """Return the commit version that last modified the table, or 0 if none did."""
        return max(self.versions(table).values(), default=0)

    def last_revised(self, table: Table) -> int:
        """Return the commit version of the table's last change that was not append-only, or 0 if there is none."""
        return self._manifest["revised"].get(table.name, 0)

    def changed_since(self, table: Table, version: int) -> list[str]:
        """Return the partitions modified after the given commit version."""
        return [
            value
            for value, last_modified in self.versions(table).items()
            if last_modified > version
        ]

    def _chosen(self, table: Table, partitions: Iterable | None) -> list[dict]:
        all_partitions = self._partitions(table)
        selected_values = (
            all_partitions
            if partitions is None
            else all_partitions.keys() & map(str, partitions)
        )
        return [all_partitions[value] for value in sorted(selected_values)]

    def folders(self, table: Table, partitions: Iterable | None = None) -> list[str]:
        """Return the data folders of the table or the given partitions."""
        selected_partitions = self._chosen(table, partitions)
        return [
            self._warehouse.root / folder
            for partition in selected_partitions
            for folder in partition["folders"]
        ]

    def overlaps(self, table: Table, partitions: Iterable | None = None) -> bool:
        """Return whether reading the table or the given partitions requires deduplication by key."""
        return any(
            partition["overlaps"] for partition in self._chosen(table, partitions)
        )

    def locations(self) -> dict[str, list[str]]:
        """Return a mapping from each table name to its data folders."""
        return {
            name: [
                self._warehouse.root / folder
                for partition in partitions.values()
                for folder in partition["folders"]
            ]
            for name, partitions in self._manifest["tables"].items()
        }

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.sql(
                f"SELECT inline(cast(array() AS array<struct<{table.stored_schema}>>)) LIMIT 0"
            )
        if table.csv:
            return csv_tables.read_export(self.spark, folders, table.schema)
        return self.spark.read.schema(table.stored_schema).parquet(*folders)

    def _one_per_key(
        self, table: Table, df: DataFrame, n_rows: int | None = None
    ) -> DataFrame:
        """Reduce to one row per key in one shuffle, giving each task a bounded key range of a partition to write."""
        if not (table.key and table.partitioning):
            return table.reduce(df)
        partition_col = table.partitioning.name
        repartitioned_df = repartition_by_key_range(
            df.withColumn(partition_col, self._partition_label(table)),
            [partition_col, *table.key],
            n_rows,
        )
        return table.reduce(repartitioned_df, within=[partition_col]).drop(
            partition_col
        )

    def written_rows(self, table: Table, since: int = 0) -> DataFrame:
        """Read all rows, or those written after commit ``since``, without a shuffle. Includes superseded rows."""
        folders = [
            folder
            for folder in self.folders(table)
            if not since or _parse_commit_version(folder) > since
        ]
        return self._scan(table, folders)

    def stored_rows(
        self,
        table: Table,
        partitions: Iterable | None = None,
        since: int = 0,
        cities: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table or the given partitions, including hidden columns.

        Args:
            since: Read only data written after this commit version, which may include rewritten older rows.
            cities: Keep only rows for these cities. The filter is applied before any shuffle.
        """
        deduplicated_folders, overlapping_folders = [], []
        for partition in self._chosen(table, partitions):
            folders = [
                folder
                for folder in partition["folders"]
                if not since or _parse_commit_version(folder) > since
            ]
            group = (
                overlapping_folders
                if partition["overlaps"] and len(folders) > 1
                else deduplicated_folders
            )
            group += [self._warehouse.root / folder for folder in folders]

        def scan_folders(folders: list[str]) -> DataFrame:
            df = self._scan(table, folders)
            return (
                df
                if cities is None
                else df.join(cities, "city", "left_semi").select(df.columns)
            )

        if not overlapping_folders:
            return scan_folders(deduplicated_folders)
        merged_df = self._one_per_key(table, scan_folders(overlapping_folders))
        return (
            merged_df.unionByName(scan_folders(deduplicated_folders))
            if deduplicated_folders
            else merged_df
        )

    def read(self, table: Table, partitions: Iterable | None = None) -> DataFrame:
        """Read the table or the given partitions. The result is empty if the table was never written."""
        df = self.stored_rows(table, partitions)
        return df.select(table.columns) if table.hidden else df

    def read_each(self, tables: Mapping[Key, Table]) -> dict[Key, DataFrame]:
        """Read several tables in full, such as one per dataset, and return the DataFrames under the same keys."""
        return {key: self.read(table) for key, table in tables.items()}

    def size(self, table: Table) -> int:
        """Return the table's storage size in bytes."""
        return sum(Folder(self.spark, folder).size() for folder in self.folders(table))

    def partitions_of(self, table: Table, df: DataFrame) -> list[str]:
        """Return the table's distinct partition values for the rows of ``df``: at most one per bucket, month or day."""
        return sorted(
            value
            for (value,) in df.select(self._partition_label(table)).distinct().collect()
        )


class Transaction(Snapshot):
    """An in-progress commit. It can read its own Parquet writes, which other readers cannot see until it commits."""

    def __init__(
        self, warehouse: "Warehouse", version: int, manifest: dict, workspace: Folder
    ):
        super().__init__(warehouse, version, manifest)
        self._workspace = workspace

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result, which stays readable until the transaction ends."""
        return materialize(df, self._workspace.path)

    def stage_by(self, df: DataFrame, column: str) -> DataFrame:
        """Like ``stage``, for data that will be filtered on one value of a low-cardinality column at a time."""
        return materialize_by(df, column, self._workspace.path)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable | None = None,
        arranged: bool = False,
        ordered: bool = False,
    ) -> None:
        """Overwrite the table or the given partitions with ``df``.

        Args:
            arranged: Skip the shuffle because the rows come from a table with the same partitioning.
            ordered: Also skip the sort because the rows come directly from the table's own sorted files.
        """
        new_folders = self._write(table, df, arranged, ordered, replaces=True)
        existing = self._partitions(table)
        replaced_values = (
            existing.keys() if partitions is None else set(map(str, partitions))
        )
        retained = {
            value: partition
            for value, partition in existing.items()
            if value not in replaced_values
        }
        if len(retained) < len(existing):
            self._manifest["revised"][table.name] = self.version
        self._add_folders(table, retained, new_folders)

    def append(self, table: Table, df: DataFrame, arranged: bool = False) -> None:
        """Append rows, which must not already exist in the table."""
        self._add_folders(
            table, self._partitions(table), self._write(table, df, arranged)
        )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        arranged: bool = False,
        n_rows: int | None = None,
    ) -> None:
        """Upsert rows by key using merge-on-read. Existing rows are neither read nor rewritten.

        Args:
            arranged: Whether the rows have unique keys and come from a table with the same partitioning.
            n_rows: The row count, if the caller already knows it.
        """
        with small_scans(self.spark):
            deduplicated_df = (
                df
                if arranged
                else self._one_per_key(table, df.select(table.stored_columns), n_rows)
            )
            new_folders = self._write(
                table, deduplicated_df, arranged or bool(table.key)
            )
        self._add_folders(table, self._partitions(table), new_folders, may_overlap=True)

    def _add_folders(
        self,
        table: Table,
        partitions: dict[str, dict],
        new_folders: dict[str, str],
        may_overlap: bool = False,
    ) -> None:
        for value, folder in new_folders.items():
            partition = partitions.setdefault(value, {"folders": [], "overlaps": False})
            if may_overlap and partition["folders"]:
                partition["overlaps"] = True
                self._manifest["revised"][table.name] = self.version
            partition["version"] = self.version
            if folder not in partition["folders"]:
                partition["folders"].append(folder)
        self._manifest["tables"][table.name] = partitions
        if to_compact := [
            value
            for value in new_folders
            if len(partitions[value]["folders"]) > MAX_FOLDERS
        ]:
            self.replace(table, self.stored_rows(table, to_compact), to_compact)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        arranged: bool,
        ordered: bool = False,
        replaces: bool = False,
    ) -> dict[str, str]:
        """Write ``df`` to a new folder and return a mapping from each written partition's value to its folder."""
        self._warehouse.before_write(table)
        root = self._warehouse.root
        folder = f"{table.name}/v{self.version}-{uuid.uuid4().hex[:8]}"
        if table.csv:
            csv_tables.write_export(
                df.selectExpr(*table.columns), root / f"{_STAGED}/{folder}"
            )
            self._manifest["deliveries"].append(
                {"folder": folder, "replaces": replaces}
            )
            return {_UNPARTITIONED: table.name}
        if table.partitioning is None:
            df.selectExpr(*table.stored_columns).write.options(
                **_PARQUET_OPTIONS
            ).parquet(root / folder)
            return {_UNPARTITIONED: folder}

        partition_col = table.partitioning.name
        output_df = df.withColumn(
            partition_col, self._partition_label(table)
        ).selectExpr(partition_col, *table.stored_columns)
        if not (arranged or table.partitioning.few_per_write):
            # AQE uses runtime sizes to coalesce small partitions and split skewed ones, even for a single hot city.
            output_df = output_df.hint("rebalance", partition_col)
        if not ordered:
            output_df = output_df.sortWithinPartitions(partition_col, *table.sort_by)
        output_df.write.options(**_PARQUET_OPTIONS).partitionBy(partition_col).parquet(
            root / folder
        )
        return {
            path.rpartition("=")[2]: path
            for path in root.glob(f"{folder}/{partition_col}=*")
        }


class Warehouse:
    """A collection of tables stored under one root folder.

    Args:
        root: A folder accessible to all executors. It does not need to exist yet.
        city_buckets: The number of buckets for tables keyed by city. Cannot be changed after the first commit.
        before_write: A hook called with each table before it is written, for progress reporting and fault injection.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        city_buckets: int = CITY_BUCKETS,
        before_write: Callable[[Table], None] = lambda table: None,
    ):
        enable_skew_join(spark)
        self.spark = spark
        self.root = Folder(spark, root)
        self.before_write = before_write
        self._city_buckets = city_buckets

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, scratch_path(spark, "warehouse"))

    @staticmethod
    def _manifest_path(version: int) -> str:
        return f"_commits/{version:010d}.json"

    def _latest_version(self) -> int:
        latest_filename = self.root.last("_commits/*.json")
        return int(latest_filename.removesuffix(".json")) if latest_filename else 0

    def _load(self, version: int) -> dict:
        if version == 0:
            return {
                "city_buckets": self._city_buckets,
                "tables": {},
                "revised": {},
                "deliveries": [],
                "notes": {},
            }
        return json.loads(self.root.read_text(self._manifest_path(version)))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at a commit version, defaulting to the latest."""
        version = self._latest_version() if version is None else version
        return Snapshot(self, version, self._load(version))

    def read(self, table: Table, partitions: Iterable | None = None) -> DataFrame:
        """Read the table or the given partitions from the latest snapshot."""
        return self.snapshot().read(table, partitions)

    def _deliver(self, manifest: dict) -> None:
        """Move a commit's staged CSV files to their target paths. Idempotent: files already moved are skipped."""
        for delivery in manifest["deliveries"]:
            staging_path = f"{_STAGED}/{delivery['folder']}"
            target_path = delivery["folder"].rpartition("/")[0]
            if not delivery["replaces"]:
                for file in self.root.glob(f"{staging_path}/part-*"):
                    self.root.move(file, f"{target_path}/{file.rpartition('/')[2]}")
            elif self.root.exists(staging_path):
                if self.root.exists(target_path):
                    self.root.move(target_path, f"{_REPLACED}/{delivery['folder']}")
                self.root.move(staging_path, target_path)

    def recover(self) -> None:
        """Finish publishing CSV tables if a job stopped just after its commit. Every transaction also does this."""
        self._deliver(self._load(self._latest_version()))

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically on exit, or commit nothing if it raises.

        Raises:
            FileExistsError: A concurrent writer committed first.
        """
        version = self._latest_version()
        manifest = self._load(version)
        self._deliver(manifest)
        manifest["deliveries"] = []
        original_json = json.dumps(manifest, sort_keys=True)
        with Folder.temporary(self.spark) as workspace:
            yield Transaction(self, version + 1, manifest, workspace)
        updated_json = json.dumps(manifest, sort_keys=True)
        if updated_json != original_json:
            self.root.publish_bytes(
                self._manifest_path(version + 1), updated_json.encode()
            )
            self._deliver(manifest)

    def unused_folders(self, keep_commits: int = 1) -> list[str]:
        """List folders unreferenced by the last ``keep_commits`` commits: superseded versions and failed run output.

        The warehouse never deletes table folders itself; this list is intended for the storage retention policy.
        """
        latest = self._latest_version()
        retained_snapshots = [
            self.snapshot(version)
            for version in range(max(latest - keep_commits, 0) + 1, latest + 1)
        ]
        referenced = {
            folder
            for snapshot in retained_snapshots
            for folders in snapshot.locations().values()
            for folder in folders
        }
        candidates = self.root.glob(f"{_REPLACED}/*/*/v*")
        candidates += [
            path
            for path in self.root.glob(f"{_STAGED}/*/*/v*")
            if _parse_commit_version(path) < latest
        ]
        for path in self.root.glob("[^_]*/*/v[0-9]*-????????"):
            # Skip uncommitted versions, which may belong to a job that is still running.
            if _parse_commit_version(path) <= latest:
                candidates += self.root.glob(f"{path}/*=*") or [path]
        return [
            self.root / folder
            for folder in candidates
            if self.root / folder not in referenced
        ]
