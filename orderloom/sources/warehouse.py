"""Atomic publishing of Parquet tables.

Overwriting a directory in place leaves it empty if the write fails. Instead, every write goes to a new directory,
and a small numbered manifest lists the directories that make up each table:

    <root>/<table>/<random name>/[part=<value>/]*.parquet
    <root>/_releases/<number>.json

Creating the next manifest commits all tables of a release atomically. Files are never modified or deleted, so
readers of an earlier release are unaffected and an interrupted job leaves only orphaned directories.
"""

import json
import logging
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.errors import ConcurrentReleaseError, MissingTableError
from orderloom.operators.joins import lookup_join
from orderloom.search import count_present
from orderloom.sources.files import HadoopFiles
from orderloom.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

_PARTITION_COLUMN = "part"
_SALTS_PER_PARTITION = 8


class Snapshot:
    """A read-only view of the latest release at the time this object was created.

    `notes` holds small progress markers that jobs commit together with their tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = root
        self._files = HadoopFiles(spark, root)
        self._releases = count_present(
            lambda release_number: self._files.exists(
                self._manifest_path(release_number)
            )
        )
        manifest = (
            json.loads(self._files.read(self._manifest_path(self._releases - 1)))
            if self._releases
            else {}
        )
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def has(self, table: str) -> bool:
        return table in self._tables and self._tables[table]["schema"] is not None

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's Parquet directories for use by any reader, optionally limited to `partitions`."""
        if not self.has(table):
            raise MissingTableError(f"{table} has not been published in {self._root}")
        return self._paths(
            name
            for name in self._tables[table]["folders"]
            if partitions is None or _parse_partition_value(name) in partitions
        )

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to `partitions`."""
        return self.without_withdrawn(
            table, self._read_folders(table, self.folders(table, partitions))
        )

    def without_withdrawn(self, table: str, rows: DataFrame) -> DataFrame:
        """Filter `rows` read from a table's directories, dropping keys with a tombstone in `<table>_withdrawn`."""
        if not self.has(_tombstone_table_name(table)):
            return rows
        tombstones = self.read(_tombstone_table_name(table))
        return lookup_join(rows, tombstones, tombstones.columns, "left_anti").select(
            *rows.columns
        )

    def unused_folders(self) -> list[str]:
        """List table directories not in this release: superseded, or written by an interrupted or running job."""
        referenced = {
            name.partition(f"/{_PARTITION_COLUMN}=")[0]
            for table in self._tables.values()
            for name in table["folders"]
        }
        folders_by_table = {
            table: self._files.names_in(f"{self._root}/{table}")
            for table in self._tables
        }
        existing = (
            f"{table}/{name}"
            for table, names in folders_by_table.items()
            for name in names
        )
        return self._paths(name for name in existing if name not in referenced)

    def _paths(self, names: Iterable[str]) -> list[str]:
        return [f"{self._root}/{name}" for name in names]

    def _read_folders(self, table: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema(table)).parquet(*folders)

    def _manifest_path(self, release_number: int) -> str:
        return f"{self._root}/_releases/{release_number:010d}.json"


class Release(Snapshot):
    """An uncommitted snapshot. It reads its own writes, which are invisible to other readers until published."""

    @property
    def number(self) -> int:
        """The number this release is published under, greater than that of every earlier release."""
        return self._releases

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Column | None = None,
        **options: str,
    ) -> DataFrame:
        """Overwrite a table and return it as stored. `options` are passed to the Parquet writer."""
        written_df = self._stage(table, rows, partition_by, kept=[], **options)
        self.drop(_tombstone_table_name(table))
        return written_df

    def replace_parts(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Column,
        partitions: Collection[str],
    ) -> None:
        """Overwrite the given partitions of a table, dropping any that have no data in `rows`."""
        self._stage(
            table,
            rows,
            partition_by,
            kept=[
                name
                for name in self._stored(table)
                if _parse_partition_value(name) not in partitions
            ],
        )

    def append(self, table: str, rows: DataFrame, **options: str) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the appended rows as stored."""
        return self._stage(table, rows, None, kept=self._stored(table), **options)

    def withdraw(self, table: str, keys: DataFrame) -> None:
        """Soft-delete rows matching `keys` without rewriting the table. The tombstones last until it is replaced."""
        self.append(_tombstone_table_name(table), keys)

    def drop(self, table: str) -> None:
        """Drop a table from this release if it exists. It remains readable in earlier releases."""
        if self.has(table):
            self._tables[table] = {"schema": None, "folders": []}
            self.drop(_tombstone_table_name(table))

    def new_folder(self, kind: str) -> str:
        """Return a unique path in the warehouse for non-table files."""
        return f"{self._root}/{kind}/{uuid4().hex}"

    def report(self, step: str, **metrics: Any) -> dict[str, Any]:
        """Log a step's audit metrics and record them in `notes` to be published with the release."""
        logger.info("%s: %s", step, metrics)
        self.notes.setdefault("reports", {})[step] = metrics
        return metrics

    def publish(self) -> None:
        manifest = json.dumps(
            {"tables": self._tables, "notes": self.notes}, default=str
        )
        if not self._files.create(
            self._manifest_path(self._releases), manifest.encode()
        ):
            raise ConcurrentReleaseError(
                f"release {self._releases} of {self._root} was published by another writer"
            )

    def _stored(self, table: str) -> list[str]:
        return self._tables[table]["folders"] if self.has(table) else []

    def _stage(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Column | None,
        kept: list[str],
        **options: str,
    ) -> DataFrame:
        folder = f"{table}/{uuid4().hex}"
        path = f"{self._root}/{folder}"
        if partition_by is None:
            rows.write.options(**options).parquet(path)
            new_folders = [folder]
        else:
            # Shuffle by partition value to avoid small files. Salting spreads a skewed partition, such as the
            # current month, and rebalancing splits anything still too large for one task.
            salted_df = rows.withColumns(
                {
                    _PARTITION_COLUMN: partition_by,
                    "_salt": F.spark_partition_id() % _SALTS_PER_PARTITION,
                }
            )
            rebalanced_df = salted_df.hint(
                "rebalance", _PARTITION_COLUMN, "_salt"
            ).drop("_salt")
            rebalanced_df.write.options(**options).partitionBy(
                _PARTITION_COLUMN
            ).parquet(path)
            new_folders = [
                f"{folder}/{name}"
                for name in self._files.names_in(path)
                if name.startswith(f"{_PARTITION_COLUMN}=")
            ]
        self._tables[table] = {
            "schema": rows.schema.jsonValue(),
            "folders": kept + new_folders,
        }
        return self._read_folders(table, self._paths(new_folders))


class Warehouse:
    """A single-writer directory of published tables. Without a `root`, it lasts only for this Spark application."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else create_scratch_folder(spark)

    def latest(self) -> Snapshot:
        return Snapshot(self.spark, self.root)

    def read(self, table: str) -> DataFrame:
        return self.latest().read(table)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Yield a release and publish it on exit. Nothing is published if the block raises."""
        release = Release(self.spark, self.root)
        yield release
        release.publish()


def collect_partition_values(rows: DataFrame, partition_by: Column) -> set[str]:
    """Collect the distinct partition values. `partition_by` must be a calendar period to keep cardinality low."""
    return {
        row[0] for row in rows.select(partition_by.cast("string")).distinct().collect()
    }


def _tombstone_table_name(table: str) -> str:
    return f"{table}_withdrawn"


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]
