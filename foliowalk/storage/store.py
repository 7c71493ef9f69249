"""A Parquet table store with atomic multi-table commits.

Upserts, resumable jobs and streams all require the previous state to remain readable after an interruption at any
point. A :class:`Store` writes new data to new directories, then publishes a small JSON manifest that lists the active
directories. Uncommitted output is ignored, and nothing is deleted or overwritten. A store supports one writer at a
time and any number of readers.

Upserts are merge-on-read: each writes only its own rows as a new *layer*, and readers resolve each key from the
latest layer that contains it. Similarly sized layers are compacted periodically, so write amplification grows only
logarithmically.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, trunc
from pyspark.sql.types import StructType

from foliowalk.storage import files
from foliowalk.storage.workspace import literal_table

MAX_LAYERS = 8

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
_LAYER_COLUMNS = "_layer bigint, _deleted boolean"


def by_month() -> Column:
    """Partition by the month of ``trade_date``, so a daily load rewrites one partition instead of the full history."""
    return trunc("trade_date", "month")


@dataclass(frozen=True)
class Table:
    """A table definition for a store. ``part`` returns the partition expression, which must have low cardinality."""

    name: str
    schema: str
    part: Callable[[], Column] | None = None

    def layered(self) -> Table:
        """Return this table definition with the layer metadata columns added to its schema."""
        return Table(self.name, f"{self.schema}, {_LAYER_COLUMNS}", self.part)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        if self.part is None:
            return [_DEFAULT_PARTITION]
        return [
            partition
            for (partition,) in df.select(self.part().cast("string"))
            .distinct()
            .collect()
        ]


class Store:
    """The latest committed snapshot under ``root``, plus any changes made through this instance."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        commits = [
            name
            for name in files.list_names(spark, f"{root}/commits")
            if name.endswith(".json")
        ]
        manifest = (
            json.loads(files.read_text(spark, f"{root}/commits/{commits[-1]}"))
            if commits
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict = manifest.get("notes", {})
        self._folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})
        self._keys: dict[str, list[str]] = manifest.get("keys", {})
        self._n_layers: int = manifest.get("n_layers", 0)

    def parts(self, table: Table) -> list[str]:
        """Return the table's partition values in sorted order."""
        return sorted(self._folders.get(table.name, {}))

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is empty if the table was never written."""
        partition_dirs = self._folders.get(table.name, {})
        dir_groups = [
            partition_dirs[p]
            for p in (partition_dirs if partitions is None else partitions)
            if partition_dirs.get(p)
        ]
        if table.name not in self._keys:
            return self.read_files(
                table, [data_dir for dirs in dir_groups for data_dir in dirs]
            )
        return (
            self._newest(table, dir_groups)
            .filter("_deleted IS NOT TRUE")
            .drop("_layer", "_deleted")
        )

    def _newest(self, table: Table, layer_groups: list[list[str]]) -> DataFrame:
        """Return the latest row per key across the given layers. The large base layers are anti-joined, not ranked."""
        keys = self._keys[table.name]
        layered_table = table.layered()
        base_df = self.read_files(layered_table, [layers[0] for layers in layer_groups])
        if all(len(layers) == 1 for layers in layer_groups):
            return base_df
        delta_df = self.read_files(
            layered_table, [layer for layers in layer_groups for layer in layers[1:]]
        )
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(desc("_layer"))
        )
        latest_df = (
            delta_df.withColumn("_age", row_number)
            .filter(col("_age") == 1)
            .drop("_age")
        )
        return latest_df.unionByName(base_df.join(delta_df, keys, "left_anti"))

    def read_files(self, table: Table, paths: list[str]) -> DataFrame:
        """Read the given files or directories of a table. Paths are relative to the store root."""
        if not paths:
            return literal_table(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *(f"{self.root}/{path}" for path in paths)
        )

    def append(
        self, table: Table, df: DataFrame, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows and return them as stored. ``sort_by`` enables Parquet data skipping within a partition."""
        data_dir = f"{table.name}/{uuid4().hex}"
        path = f"{self.root}/{data_dir}"
        df = df.to(StructType.fromDDL(table.schema))
        if table.part is None:
            (df.sortWithinPartitions(*sort_by) if sort_by else df).write.parquet(path)
            new_dirs = {_DEFAULT_PARTITION: data_dir}
        else:
            # The rebalance hint coalesces small partitions into fewer files and splits large ones across tasks.
            rebalanced_df = df.withColumn(_PARTITION_COLUMN, table.part()).hint(
                "rebalance", _PARTITION_COLUMN
            )
            rebalanced_df.sortWithinPartitions(
                _PARTITION_COLUMN, *sort_by
            ).write.partitionBy(_PARTITION_COLUMN).parquet(path)
            names = [
                name
                for name in files.list_names(self.spark, path)
                if name.startswith(f"{_PARTITION_COLUMN}=")
            ]
            new_dirs = {
                name.removeprefix(f"{_PARTITION_COLUMN}="): f"{data_dir}/{name}"
                for name in names
            }
        partition_dirs = self._folders.setdefault(table.name, {})
        for partition, new_dir in new_dirs.items():
            partition_dirs.setdefault(partition, []).append(new_dir)
        return self.read_files(table, list(new_dirs.values()))

    def replace(
        self, table: Table, df: DataFrame, partitions: Iterable[str] | None = None
    ) -> None:
        """Replace the whole table, or the given partitions, with ``df``."""
        partition_dirs = self._folders.setdefault(table.name, {})
        for partition in list(partition_dirs if partitions is None else partitions):
            partition_dirs.pop(partition, None)
        self.append(table, df)

    def merge(
        self,
        table: Table,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[str]:
        """Rewrite the affected partitions as ``merge_fn(existing rows, changes)`` and return their partition values."""
        affected_partitions = table.parts_of(changes)
        if affected_partitions:
            self.replace(
                table,
                merge_fn(self.read(table, affected_partitions), changes),
                affected_partitions,
            )
        return affected_partitions

    def upsert(self, table: Table, df: DataFrame, keys: list[str]) -> None:
        """Insert or replace rows by key. Keys must be unique and non-null, and must determine the partition."""
        self._add_layer(table, df.withColumn("_deleted", lit(False)), keys)

    def revise(
        self,
        table: Table,
        existing_df: DataFrame,
        updated_df: DataFrame,
        keys: list[str],
    ) -> None:
        """Replace the stored rows ``existing_df`` with ``updated_df``, writing only inserts, updates and deletes."""
        schema = StructType.fromDDL(table.schema)
        old_df, new_df = (
            df.to(schema).select(*keys, struct("*")) for df in (existing_df, updated_df)
        )
        joined_df = old_df.toDF(*keys, "_old").join(
            new_df.toDF(*keys, "_new"), keys, "full"
        )
        changes = joined_df.filter(~col("_old").eqNullSafe(col("_new"))).withColumn(
            "_row", coalesce("_new", "_old")
        )
        self._add_layer(
            table,
            changes.select("_row.*", col("_new").isNull().alias("_deleted")),
            keys,
        )

    def _add_layer(self, table: Table, df: DataFrame, keys: list[str]) -> None:
        self._keys[table.name], self._n_layers = keys, self._n_layers + 1
        self.append(table.layered(), df.withColumn("_layer", lit(self._n_layers)), keys)
        for layers in [
            layers
            for layers in self._folders[table.name].values()
            if len(layers) > MAX_LAYERS
        ]:
            sizes = [
                files.get_size_bytes(self.spark, f"{self.root}/{layer}")
                for layer in layers
            ]
            start = next(
                (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
                len(layers) - 2,
            )
            compacted_df = self._newest(table, [layers[start:]])
            del layers[start:]
            # Tombstones must be retained while older layers remain.
            self.append(
                table.layered(),
                compacted_df if start else compacted_df.filter("_deleted IS NOT TRUE"),
                keys,
            )

    def commit(self, **notes: object) -> None:
        """Atomically commit all pending changes, saving ``notes`` as metadata in the manifest."""
        manifest = {
            "version": self.version + 1,
            "notes": self.notes | notes,
            "folders": self._folders,
        }
        manifest |= {"keys": self._keys, "n_layers": self._n_layers}
        files.publish_text(
            self.spark,
            f"{self.root}/commits/{manifest['version']:012d}.json",
            json.dumps(manifest),
        )
        self.version, self.notes = manifest["version"], manifest["notes"]

    def unused_folders(self) -> list[str]:
        """List the data directories this version does not reference: superseded data and output of failed writes.

        They are safe to delete only when no writer is running and no reader is using an older version.
        """
        dir_groups = (
            dirs
            for partition_dirs in self._folders.values()
            for dirs in partition_dirs.values()
        )
        referenced_dirs = {
            tuple(data_dir.split("/")[:2]) for dirs in dir_groups for data_dir in dirs
        }
        return [
            f"{self.root}/{table_name}/{dir_name}"
            for table_name in self._folders
            for dir_name in files.list_names(self.spark, f"{self.root}/{table_name}")
            if (table_name, dir_name) not in referenced_dirs
        ]

    def pin_settings(self, settings: str) -> None:
        """Record the settings used to compute the stored state, and raise ``ValueError`` if they have changed."""
        if self.notes.setdefault("settings", settings) != settings:
            raise ValueError(
                f"{self.root} was started with {self.notes['settings']}, not with {settings}"
            )
