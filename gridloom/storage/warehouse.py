"""Named Parquet tables with atomic multi-table commits.

Spark cannot merge into plain Parquet, and overwriting a folder exposes partial data to readers. Every write
therefore goes to a new folder, and a small JSON manifest lists the folders that make up each table:

    <root>/tables/<table>/<write id>/[part=<partition value>/]*.parquet
    <root>/releases/<number>.json

A release is published by creating the next manifest. The manifest also stores *marks* (job state such as the last
finished run or batch), which keeps a job's tables and progress consistent. Nothing is ever overwritten or deleted.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.operators.sizes import small_splits
from gridloom.storage.files import Folder

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""
_CODEC = "zstd"


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance `df` by data size. A selective filter would otherwise produce one small file per input split."""
    return df.hint("rebalance")


class PublishConflict(Exception):
    """Raised when another job concurrently published the same table or mark."""


@dataclass(frozen=True)
class MaterializedRows:
    """Rows that a release has written to disk, so that later steps can read them without recomputation."""

    rows: DataFrame
    count: int
    metrics: Mapping[str, Any]


@dataclass(frozen=True)
class _TableChange:
    """New folders for a table's partitions. `superseded` lists the partitions to overwrite; None means all."""

    table: str
    schema: StructType
    folders: Mapping[str, str]
    superseded: Collection[str] | None

    def applied_to(self, entry: dict | None) -> dict:
        partitions = {}
        if entry and self.superseded is not None:
            partitions = {
                partition: folders
                for partition, folders in entry["parts"].items()
                if partition not in self.superseded
            }
        for partition, folder in self.folders.items():
            partitions[partition] = [*partitions.get(partition, []), folder]
        return {"schema": self.schema.jsonValue(), "parts": partitions}


class Warehouse:
    """The published tables under a root folder, as of this instance's last `refresh` or release."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to see changes published by other jobs."""
        manifest_name = self.folder.last_name("releases/*.json")
        empty_manifest = {"number": 0, "tables": {}, "marks": {}}
        self._listing = (
            json.loads(self.folder.read_text(f"releases/{manifest_name}"))
            if manifest_name
            else empty_manifest
        )

    def tables(self) -> list[str]:
        return sorted(self._listing["tables"])

    def mark(self, name: str) -> Any:
        """Return the last published value of the mark `name`, or None."""
        return self._listing["marks"].get(name)

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a published table, optionally limited to the given partitions."""
        df = self.find(table, partitions)
        if df is None:
            raise LookupError(
                f"no table {table!r} has been published in {self.folder.root}"
            )
        return df

    def find(
        self, table: str, partitions: Collection[str] | None = None
    ) -> DataFrame | None:
        """Like `read`, but return None if the table has not been published yet."""
        entry = self._listing["tables"].get(table)
        if entry is None:
            return None
        selected_partitions = entry["parts"] if partitions is None else partitions
        folders = [
            folder
            for partition in selected_partitions
            for folder in entry["parts"].get(partition, [])
        ]
        return self.scan(StructType.fromJson(entry["schema"]), folders)

    def parts(self, table: str) -> list[str]:
        """Return the sorted values of the table's non-empty partitions."""
        return sorted(self._listing["tables"].get(table, {}).get("parts", ()))

    def has_rows(self, table: str) -> bool:
        return bool(self.parts(table))

    def create_views(self) -> None:
        """Register every published table as a temporary view of the same name for `spark.sql`."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table)

    def unused_folders(self) -> list[str]:
        """Return the folders that no published table references, for a retention job to expire once old enough.

        A recent folder may still be in use by an in-progress release or by a reader of an earlier release.
        """
        partition_folders = (
            folders
            for entry in self._listing["tables"].values()
            for folders in entry["parts"].values()
        )
        referenced_folders = {
            folder.partition(f"/{_PARTITION_COLUMN}=")[0]
            for folders in partition_folders
            for folder in folders
        }
        all_folders = (
            f"tables/{table}/{write_id}"
            for table in self.folder.names("tables/*")
            for write_id in self.folder.names(f"tables/{table}/*")
        )
        return [
            self.folder.path(folder)
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self.folder.path, folders))

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Publish the block's writes atomically on exit. If the block raises, nothing is published."""
        release = Release(self)
        base_manifest = self._listing
        with small_splits(self.spark):
            yield release
        while not self._publish(release, base_manifest):
            log.info("another job took the next listing; publishing after it")

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own release and return the written rows."""
        with self.release() as release:
            return release.replace(table, df).rows

    def _publish(self, release: "Release", base_manifest: dict) -> bool:
        """Create the next manifest. Return False if another job created it first."""
        self.refresh()
        latest_manifest = self._listing
        modified_entries = [("tables", change.table) for change in release.changes] + [
            ("marks", name) for name in release.marks
        ]
        for section, name in modified_entries:
            if base_manifest[section].get(name) != latest_manifest[section].get(name):
                raise PublishConflict(
                    f"{name!r} was published by another job in the meantime"
                )

        tables = dict(latest_manifest["tables"])
        for change in release.changes:
            tables[change.table] = change.applied_to(tables.get(change.table))
        manifest = {
            "number": latest_manifest["number"] + 1,
            "tables": tables,
            "marks": latest_manifest["marks"] | release.marks,
        }
        if created := self.folder.create_text(
            f"releases/{manifest['number']:012d}.json", json.dumps(manifest)
        ):
            self._listing = manifest
        return created


class Release:
    """A set of writes published atomically. Each collects its row count and any extra `metrics` during the write."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.changes: list[_TableChange] = []
        self.marks: dict[str, Any] = {}

    def mark(self, name: str, value: Any) -> None:
        self.marks[name] = value

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        **metrics: Column,
    ) -> MaterializedRows:
        """Overwrite the whole table with `df`, optionally partitioned by `partition_expr`."""
        return self._put(table, df, partition_expr, None, metrics)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        **metrics: Column,
    ) -> MaterializedRows:
        """Append `df` to the table, optionally partitioned by `partition_expr`."""
        return self._put(table, df, partition_expr, (), metrics)

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        partitions: Collection[str],
    ) -> MaterializedRows:
        """Truncate the given `partitions`, then append `df` partitioned by `partition_expr`."""
        return self._put(table, df, partition_expr, partitions, {})

    def stage(self, name: str, df: DataFrame, **metrics: Column) -> MaterializedRows:
        """Write `df` to disk for validation or reuse, without publishing it."""
        folders, observed_metrics = self._write(name, df, None, metrics)
        return MaterializedRows(
            self.warehouse.scan(df.schema, folders.values()),
            observed_metrics["rows"],
            observed_metrics,
        )

    def split(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> dict[str, MaterializedRows]:
        """Route rows in one pass to the tables named by `destination`, with the columns in `columns_by_table`."""
        count_exprs = {
            table: F.count_if(F.col(_PARTITION_COLUMN) == table)
            for table in columns_by_table
        }
        folders, observed_metrics = self._write(
            next(iter(columns_by_table)), df, destination, count_exprs
        )
        results = {}
        for table, columns in columns_by_table.items():
            schema = StructType([df.schema[name] for name in columns])
            table_folders = {_UNPARTITIONED: folders[table]} if table in folders else {}
            results[table] = self._record(
                _TableChange(table, schema, table_folders, () if append else None),
                observed_metrics[table],
                {},
            )
        return results

    def share(self, table: str, source_table: str, columns: Sequence[str]) -> None:
        """Publish `columns` of this release's last write to `source_table` as a separate table, reusing its files."""
        change = next(
            change for change in reversed(self.changes) if change.table == source_table
        )
        schema = StructType([change.schema[name] for name in columns])
        self.changes.append(
            _TableChange(table, schema, change.folders, change.superseded)
        )

    def _put(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None,
        replaced_partitions: Collection[str] | None,
        metrics: dict,
    ) -> MaterializedRows:
        folders, observed_metrics = self._write(table, df, partition_expr, metrics)
        return self._record(
            _TableChange(table, df.schema, folders, replaced_partitions),
            observed_metrics["rows"],
            observed_metrics,
        )

    def _record(
        self, change: _TableChange, count: int, metrics: dict
    ) -> MaterializedRows:
        self.changes.append(change)
        log.info("wrote %d rows for %s", count, change.table)
        return MaterializedRows(
            self.warehouse.scan(change.schema, change.folders.values()), count, metrics
        )

    def _write(
        self, table: str, df: DataFrame, partition_expr: Column | None, metrics: dict
    ) -> tuple[dict[str, str], dict]:
        """Write `df` to a new folder. Return the folder of each non-empty partition and the observed metrics."""
        folder = f"tables/{table}/{uuid.uuid4().hex}"
        target_path = self.warehouse.folder.path(folder)
        observation = Observation()
        aggregates = [
            F.count("*").alias("rows"),
            *(metric.alias(name) for name, metric in metrics.items()),
        ]
        if partition_expr is None:
            df.observe(observation, *aggregates).write.parquet(
                target_path, compression=_CODEC
            )
            observed_metrics = observation.get
            return (
                {_UNPARTITIONED: folder} if observed_metrics["rows"] else {}
            ), observed_metrics
        output_df = df.withColumn(_PARTITION_COLUMN, partition_expr).observe(
            observation, *aggregates
        )
        output_df.write.parquet(
            target_path, partitionBy=_PARTITION_COLUMN, compression=_CODEC
        )
        folder_names = self.warehouse.folder.names(f"{folder}/{_PARTITION_COLUMN}=*")
        return {
            unquote(name.removeprefix(f"{_PARTITION_COLUMN}=")): f"{folder}/{name}"
            for name in folder_names
        }, observation.get
