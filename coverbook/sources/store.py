"""Parquet tables with atomic writes.

Spark's overwrite mode deletes the old table before the new one exists. Here every write goes to a new folder and is
then committed by publishing a small manifest that lists the table's folders:

    <root>/<table>/_data/write=<id>/[<partition>=<value>/]part-*.parquet
    <root>/<table>/_manifests/<number>.json

Failed writes never appear in a manifest. Commit metadata (`notes`), such as the deliveries merged so far, is stored in
the manifest, so data and progress stay consistent. Files are never deleted. Each table supports one writer at a time.
Internal job state tables are stored under `_state`.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import reduce
from itertools import filterfalse
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, current_timestamp
from pyspark.sql.types import StructType

from coverbook.functions.money import MONEY
from coverbook.session import MICROS_TIMESTAMP_CONF, CONCURRENT_WRITER_CONF, configured
from coverbook.sources.files import FileSystem
from coverbook.sources.workspace import new_run_folder, write_parquet

LOAD_TIME_COLUMN = "loaded_at"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SPLITS_PER_CORE = 4

Metadata = Mapping[str, Any]


@dataclass(frozen=True)
class Table:
    """Name and layout of a stored table.

    Rows are rebalanced by `partition_by` and sorted by `cluster_by`, unless `laid_out` indicates that the upstream
    plan already produces that layout. If `stamped` is set, rows get a load timestamp when first written.
    """

    name: str
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    laid_out: bool = False
    stamped: bool = False


@dataclass(frozen=True)
class PendingWrite:
    """A staged, uncommitted write. `previous` is the manifest it is based on."""

    table: Table
    rows: DataFrame
    folders: list[str]
    previous: dict


def _match_all_folders(folder: str) -> bool:
    return True


class TableStore:
    """Reads and writes tables under `root`, which defaults to a new folder in the shared workspace."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_run_folder(spark)).rstrip("/")
        self._files = FileSystem(spark, self.root)

    def exists(self, table: Table) -> bool:
        return self._files.exists(_manifest_file(table, 1))

    def notes(self, table: Table) -> Metadata:
        """Return the latest commit metadata, or an empty mapping if the table does not exist."""
        return self._manifest(table).get("notes", {})

    def partitions(self, table: Table) -> set[str | None]:
        """Return the partition values of a partitioned table as strings."""
        return set(map(_partition_value, self._manifest(table).get("folders", [])))

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later writes do not affect the result."""
        manifest = self._manifest(table)
        if not manifest:
            raise FileNotFoundError(
                f"table {table.name} has not been written to {self.root}"
            )
        folders = (
            manifest["folders"]
            if partitions is None
            else list(filter(_partition_filter(partitions), manifest["folders"]))
        )
        return self._scan(table, manifest, folders)

    def read_in_small_splits(self, table: Table) -> DataFrame:
        """Read the whole table in small splits, for DataFrames evaluated later, outside `layout_session_conf`.

        Spark plans about one split per core based on file count and size, so the large partitions of a well-compressed
        table end up in a few slow tasks. Distributing them round-robin over several scans splits each scan separately.
        """
        manifest = self._manifest(table)
        folders = manifest.get("folders", [])
        folder_groups = [
            folders[offset::_SPLITS_PER_CORE] for offset in range(_SPLITS_PER_CORE)
        ]
        scans = [self._scan(table, manifest, group) for group in folder_groups if group]
        return (
            reduce(lambda left, right: left.union(right), scans)
            if scans
            else self.read(table)
        )

    def replace(
        self, table: Table, df: DataFrame, metadata: Metadata | None = None
    ) -> DataFrame:
        """Overwrite the table with `df`. Like the other write methods, this returns the written rows as stored."""
        return self._write(table, df, metadata, replaces=_match_all_folders)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection,
        metadata: Metadata | None = None,
    ) -> DataFrame:
        """Atomically drop the given partitions and append `df`."""
        return self._write(table, df, metadata, replaces=_partition_filter(partitions))

    def append(
        self, table: Table, df: DataFrame, metadata: Metadata | None = None
    ) -> DataFrame:
        """Append `df` without modifying existing files."""
        return self._write(table, df, metadata, replaces=lambda folder: False)

    def create(self, table: Table, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self._publish(
                table,
                {},
                StructType.fromDDL(schema) if isinstance(schema, str) else schema,
                [],
                {},
            )

    def annotate(self, table: Table, metadata: Metadata) -> None:
        """Replace the table's commit metadata without changing its data."""
        manifest = self._manifest(table)
        self._publish(
            table,
            manifest,
            StructType.fromJson(manifest["schema"]),
            manifest["folders"],
            metadata,
        )

    def compact(
        self,
        table: Table,
        keep_oldest: int = 0,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact all but the first `keep_oldest` writes into one, applying `combine` to their rows if provided."""
        manifest = self._manifest(table)
        writes_to_compact = set(
            list(dict.fromkeys(map(_get_write_id, manifest["folders"])))[keep_oldest:]
        )
        df = self._scan(
            table,
            manifest,
            [
                folder
                for folder in manifest["folders"]
                if _get_write_id(folder) in writes_to_compact
            ],
        )
        self._write(
            table,
            combine(df) if combine else df,
            manifest["notes"],
            lambda folder: _get_write_id(folder) in writes_to_compact,
        )

    def tables(self) -> list[Table]:
        return [
            table for table in map(Table, self._files.names(".")) if self.exists(table)
        ]

    def register_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)

    def unused_folders(self, table: Table) -> list[str]:
        """List folders of replaced and failed writes, which a retention job can delete once no reader needs them."""
        active_writes = set(
            map(_get_write_id, self._manifest(table).get("folders", []))
        )
        data_dir = f"{table.name}/_data"
        return [
            f"{self.root}/{data_dir}/{write_id}"
            for write_id in self._files.names(data_dir)
            if write_id not in active_writes
        ]

    def draft(self, table: Table, df: DataFrame) -> PendingWrite:
        """Stage a write so that it can be validated before it is committed with `accepted`."""
        df = _apply_layout(table, df)
        write_id = f"write={uuid4()}"
        base_manifest = self._manifest(table)
        folder = f"{table.name}/_data/{write_id}"
        with layout_session_conf(df.sparkSession) if table.laid_out else nullcontext():
            write_parquet(df, f"{self.root}/{folder}", table.partition_by)
        folders = (
            [f"{write_id}/{name}" for name in self._files.names(folder)]
            if table.partition_by
            else [write_id]
        )
        staged_manifest = {
            "schema": df.schema.jsonValue(),
            "folders_written": {write_id: len(folders)},
        }
        return PendingWrite(
            table, self._scan(table, staged_manifest, folders), folders, base_manifest
        )

    def accepted(
        self,
        pending: PendingWrite,
        metadata: Metadata | None,
        replaces: Callable[[str], bool] = _match_all_folders,
    ) -> DataFrame:
        """Commit a staged write, replacing the folders that match `replaces` (all by default)."""
        base_manifest = pending.previous
        schema = pending.rows.schema
        if retained_folders := list(
            filterfalse(replaces, base_manifest.get("folders", []))
        ):
            schema = _widen_decimals(
                schema, StructType.fromJson(base_manifest["schema"])
            )
        self._publish(
            pending.table,
            base_manifest,
            schema,
            [*retained_folders, *pending.folders],
            metadata or {},
        )
        return pending.rows

    def _write(
        self,
        table: Table,
        df: DataFrame,
        metadata: Metadata | None,
        replaces: Callable[[str], bool],
    ) -> DataFrame:
        return self.accepted(self.draft(table, df), metadata, replaces)

    def _publish(
        self,
        table: Table,
        base_manifest: dict,
        schema: StructType,
        folders: list[str],
        metadata: Metadata,
    ) -> None:
        version = base_manifest.get("number", 0) + 1
        base_counts = base_manifest.get("folders_written", {})
        base_writes = set(map(_get_write_id, base_manifest.get("folders", [])))
        folder_counts = Counter(map(_get_write_id, folders))
        folders_written = {
            write_id: base_counts.get(write_id) if write_id in base_writes else count
            for write_id, count in folder_counts.items()
        }
        manifest = {
            "number": version,
            "schema": schema.jsonValue(),
            "folders": folders,
            "folders_written": folders_written,
        }
        self._files.create_text(
            _manifest_file(table, version),
            json.dumps({**manifest, "notes": dict(metadata)}),
        )

    def _manifest(self, table: Table) -> dict:
        """Load the latest manifest. Versions are consecutive, so binary search finds it without listing the folder."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(_manifest_file(table, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            json.loads(self._files.read_text(_manifest_file(table, latest_version)))
            if latest_version
            else {}
        )

    def _scan(self, table: Table, manifest: dict, folders: list[str]) -> DataFrame:
        """Read the given folders, using a write's root path when all of its folders are requested."""
        schema = StructType.fromJson(manifest["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        folder_counts = Counter(map(_get_write_id, folders))
        full_writes = {
            write_id
            for write_id, count in folder_counts.items()
            if manifest.get("folders_written", {}).get(write_id) == count
        }
        paths = [
            *sorted(full_writes),
            *(folder for folder in folders if _get_write_id(folder) not in full_writes),
        ]
        data_dir = f"{self.root}/{table.name}/_data"
        reader = self.spark.read.schema(schema).option("basePath", data_dir)
        return reader.parquet(*(f"{data_dir}/{path}" for path in paths)).select(
            *schema.names
        )


def _widen_decimals(new_schema: StructType, old_schema: StructType) -> StructType:
    """Return `new_schema`, keeping any `MONEY` fields of `old_schema`. Spark widens narrower decimals on read."""
    money_fields = {
        field.name: field for field in old_schema if field.dataType == MONEY
    }
    return StructType([money_fields.get(field.name, field) for field in new_schema])


def _manifest_file(table: Table, version: int) -> str:
    return f"{table.name}/_manifests/{version:010d}.json"


def _get_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _apply_layout(table: Table, df: DataFrame) -> DataFrame:
    if table.stamped:
        existing_load_time = (
            [LOAD_TIME_COLUMN] if LOAD_TIME_COLUMN in df.columns else []
        )
        df = df.withColumn(
            LOAD_TIME_COLUMN, coalesce(*existing_load_time, current_timestamp())
        )
    if table.laid_out:
        return df
    partition_cols = [table.partition_by] if table.partition_by else []
    if partition_cols:
        # Unlike a repartition, a rebalance splits a large partition across multiple tasks.
        df = df.hint("rebalance", *partition_cols)
    return (
        df.sortWithinPartitions(*partition_cols, *table.cluster_by)
        if table.cluster_by
        else df
    )


def layout_session_conf(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that tunes the session for pre-partitioned, sorted data.

    Sorted rows compress to a few bytes each, so their files must be read in small splits to keep tasks balanced.
    The settings are session-wide. When writing from multiple threads, enter this context once around all of them.
    """
    min_partitions = str(_SPLITS_PER_CORE * spark.sparkContext.defaultParallelism)
    split_conf = {
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.files.minPartitionNum": min_partitions,
    }
    return configured(
        spark, MICROS_TIMESTAMP_CONF | CONCURRENT_WRITER_CONF | split_conf
    )


def _partition_value(folder: str) -> str | None:
    value = unquote(folder.rpartition("=")[2])
    return None if value == _NULL_PARTITION else value


def _partition_filter(partitions: Collection) -> Callable[[str], bool]:
    values = {None if value is None else str(value) for value in partitions}
    return lambda folder: _partition_value(folder) in values


def collect_partition_values(table: Table, df: DataFrame) -> list:
    """Collect the distinct partition values in `df`. The result is small: one value per folder, such as a month."""
    return [row[0] for row in df.select(table.partition_by).distinct().collect()]
