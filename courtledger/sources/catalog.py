"""Versioned tables stored in a directory and registered in a Spark catalog database.

Each table version is written to a new directory. A manifest in ``_tables`` tracks the current versions, and
publishing writes a new manifest. As a result, data can be validated before it becomes visible, multiple tables
change in a single commit, a failed write leaves existing versions intact, and later processes can discover the
tables from the location alone.

A replaced or dropped version is deleted only if this process wrote it. Versions from earlier runs are retained
and listed by :meth:`Database.retired_folders`.
"""

from __future__ import annotations

import atexit
import json
import posixpath
import re
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtledger.operators.cleaning import REASON, nullify_when
from courtledger.schemas import MEASURES, Table
from courtledger.session import limit_codegen_method_size, unsorted_writes
from courtledger.sources import filesystem as files
from courtledger.sources.landed import conform_to_schema
from courtledger.sources.workspace import scratch_folder

PARTITION_COLUMN = "part"
_GENERATED_NAME_PATTERN = re.compile(r"-[0-9a-f]{32}\Z")
_metadata_lock = threading.RLock()


class NotStoredError(LookupError):
    """Raised when a requested database or table does not exist."""


class ParquetDataset(NamedTuple):
    """A directory of Parquet files with its read schema and optional string partition column."""

    path: str
    ddl: str
    partitioned_by: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.ddl).parquet(self.path, recursiveFileLookup=True)


class Database:
    """A catalog database, created if it does not exist. ``location`` defaults to a directory in Spark's warehouse.

    Supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        if not name.isidentifier():
            raise ValueError(f"Not a plain database name: {name!r}")
        self.spark = spark
        self.name = name
        self.location = files.qualify_path(
            spark, location or _default_location(spark, name)
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_sql_string_literal(self.location)}"
        )
        with _metadata_lock:
            for table_name, dataset in self.recorded().items():
                self._register(table_name, dataset)

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> Database:
        """Open an existing database. If it is missing, raise :class:`NotStoredError` without creating anything."""
        location = location or _default_location(spark, name)
        if not files.exists(spark, f"{location}/_tables"):
            raise NotStoredError(f"There is no database {name!r} in {location}")
        return cls(spark, name, location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Create a temporary database scoped to the lifetime of the application."""
        database = cls(
            spark, f"courtledger_{uuid.uuid4().hex}", scratch_folder(spark, "database")
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_scratch_database, database.name)
        return database

    @cached_property
    def quarantine(self) -> Database:
        """The companion database that holds rows rejected from this database's tables."""
        return Database(
            self.spark, f"{self.name}_quarantine", f"{self.location}/quarantine"
        )

    def close(self) -> None:
        """Unregister the stored tables and their quarantines from the catalog. Reopening registers them again."""
        for database in (self, self.quarantine):
            for name in database.recorded():
                database._register(name, None)

    def recorded(self) -> dict[str, ParquetDataset]:
        """Return the current version of each table from the latest manifest."""
        with _metadata_lock:
            manifests = self._records()
            entries = (
                json.loads(files.read_text(self.spark, manifests[-1]))
                if manifests
                else {}
            )
        return {
            name: ParquetDataset(self._absolute(path), *rest)
            for name, (path, *rest) in entries.items()
        }

    def table_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def scan_table(self, name: str) -> DataFrame:
        if not self.spark.catalog.tableExists(self._qualified(name)):
            raise NotStoredError(f"The database {self.name!r} has no table {name!r}")
        return self.spark.table(self._qualified(name))

    def scan_partitions(
        self, table: Table, partition_values: Sequence[str | None]
    ) -> DataFrame:
        """Read the rows matching ``partition_values``, using partition pruning to skip all other files."""
        dataset = self.recorded().get(table.name)
        encoded_values = [
            _encode_partition_value(F.lit(value).cast("string"))
            for value in partition_values
        ]
        if dataset and dataset.partitioned_by:
            df = self.spark.read.schema(
                f"{dataset.ddl}, {PARTITION_COLUMN} string"
            ).parquet(dataset.path)
            return df.filter(F.col(PARTITION_COLUMN).isin(encoded_values)).drop(
                PARTITION_COLUMN
            )
        return self.scan_table(table.name).filter(
            _encode_partition_value(F.col(table.partitioned_by)).isin(encoded_values)
        )

    def reset_tables(self, names: Iterable[str] | None = None) -> None:
        """Drop the named tables if they exist. By default, drop all tables and views, including the quarantine's."""
        if names is None:
            for view in self.spark.sql(f"SHOW VIEWS IN `{self.name}`").collect():
                if not view.isTemporary:
                    self.spark.sql(f"DROP VIEW {self._qualified(view.viewName)}")
            if files.exists(self.spark, f"{self.location}/quarantine"):
                self.quarantine.reset_tables()
            names = {*self.table_names(), *self.recorded()}
        self.publish_together(dict.fromkeys(names))

    def write(
        self, rows: DataFrame, name: str, partitioned_by: str | None = None
    ) -> ParquetDataset:
        """Write a new version of the table ``name``. It is not visible to readers until published."""
        with self._new_folder(name) as path:
            _append(rows, path, partitioned_by)
        return ParquetDataset(path, _schema_ddl(rows), partitioned_by)

    def write_judged(
        self, validated_df: DataFrame, table: Table
    ) -> tuple[ParquetDataset, ParquetDataset]:
        """Write valid and rejected rows to separate datasets in a single pass."""
        with self._new_folder(table.name) as path:
            datasets = self._make_sides(path, validated_df, table)
            _append_valid_and_rejected(validated_df, path, table)
        return datasets

    def load_judged(self, validated_df: DataFrame, table: Table) -> None:
        """Recreate ``table`` and its quarantine, then append the valid and rejected rows in a single pass."""
        with self._new_folder(table.name) as path:
            datasets = self._make_sides(path, validated_df, table)
        self.publish(table.name, *datasets)
        _append_valid_and_rejected(validated_df, path, table)
        for database in (self, self.quarantine):
            self.spark.catalog.refreshTable(database._qualified(table.name))

    def publish(
        self,
        name: str,
        dataset: ParquetDataset,
        quarantine_dataset: ParquetDataset | None = None,
    ) -> DataFrame:
        """Point the table ``name`` at ``dataset`` and its quarantine at ``quarantine_dataset``. Return the table."""
        if quarantine_dataset:
            self.quarantine.publish(name, quarantine_dataset)
        self.publish_together({name: dataset})
        return self.scan_table(name)

    def publish_together(self, versions: Mapping[str, ParquetDataset | None]) -> None:
        """Publish ``versions`` in a single commit, then clean up superseded files. A None version drops the table."""
        with _metadata_lock:
            manifests = self._records()
            previous = self.recorded()
            updated = {
                name: dataset
                for name, dataset in {**previous, **versions}.items()
                if dataset
            }
            entries = {
                name: (self._relative(path), *rest)
                for name, (path, *rest) in updated.items()
            }
            sequence_number = (
                1 + int(manifests[-1].rpartition("/")[2].partition("-")[0])
                if manifests
                else 0
            )
            manifest_path = files.new_path(
                self.spark, f"{self.location}/_tables/{sequence_number:010d}"
            )
            files.write_text(self.spark, manifest_path, json.dumps(entries, indent=1))
            for name, dataset in versions.items():
                self._register(name, dataset)
            superseded = {dataset.path for dataset in previous.values()} - {
                dataset.path for dataset in updated.values()
            }
            for path in (*superseded, *manifests):
                files.discard(self.spark, path)

    def replace_table(
        self, rows: DataFrame, name: str, partitioned_by: str | None = None
    ) -> DataFrame:
        """Replace a table's content with ``rows``, which may be derived from that same table."""
        return self.publish(name, self.write(rows, name, partitioned_by))

    def append_table(self, rows: DataFrame, table: Table) -> DataFrame:
        """Cast rows to the declared schema and append them, creating the table if it does not exist."""
        qualified_name = self._qualified(table.name)
        if not self.spark.catalog.tableExists(qualified_name):
            with self._new_folder(table.name) as path:
                files.make_folder(self.spark, path)
            self.publish(
                table.name, ParquetDataset(path, table.ddl, table.partitioned_by)
            )
        if dataset := self.recorded().get(table.name):
            _append(
                conform_to_schema(rows, table), dataset.path, dataset.partitioned_by
            )
            self.spark.catalog.refreshTable(qualified_name)
        else:
            conform_to_schema(rows, table).write.insertInto(qualified_name)
        return self.scan_table(table.name)

    def retired_folders(self, retained: Iterable[ParquetDataset] = ()) -> list[str]:
        """List the table directories in this database and its quarantine that are neither current nor ``retained``.

        These directories are unreferenced, but a running job may still be writing to them.
        """
        live_paths = {
            dataset.path
            for dataset in (
                *self.recorded().values(),
                *self.quarantine.recorded().values(),
                *retained,
            )
        }
        live_parents = {path.rpartition("/")[0] for path in live_paths}
        child_paths = (
            *files.children(self.spark, self.location),
            *files.children(self.spark, self.quarantine.location),
        )
        version_dirs = (
            path for path in child_paths if _GENERATED_NAME_PATTERN.search(path)
        )
        candidates = (
            files.children(self.spark, path) if path in live_parents else [path]
            for path in version_dirs
        )
        return [
            path for paths in candidates for path in paths if path not in live_paths
        ]

    def _records(self) -> list[str]:
        return [
            path
            for path in files.children(self.spark, f"{self.location}/_tables")
            if _GENERATED_NAME_PATTERN.search(path)
        ]

    def _relative(self, path: str) -> str:
        """Return the relative path to store in the manifest, so the database can be moved or copied."""
        return posixpath.relpath(f"/{path}", f"/{self.location}")

    def _absolute(self, relative_path: str) -> str:
        # Rejected rows are stored next to their table, one level above the quarantine database's location.
        base = (
            self.location.rpartition("/")[0]
            if relative_path.startswith("../")
            else self.location
        )
        return f"{base}/{relative_path.removeprefix('../')}"

    def _register(self, name: str, dataset: ParquetDataset | None) -> None:
        qualified_name = self._qualified(name)
        if dataset and self._is_registered_with(qualified_name, dataset.ddl):
            # Swap the location in a single statement so readers never find the table missing.
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_sql_string_literal(dataset.path)}"
            )
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        if dataset:
            self.spark.sql(
                f"CREATE TABLE {qualified_name} ({dataset.ddl}) USING parquet OPTIONS (recursiveFileLookup 'true') "
                f"LOCATION {_sql_string_literal(dataset.path)}"
            )

    def _is_registered_with(self, qualified_name: str, ddl: str) -> bool:
        """Return whether the table is registered as external, with this exact schema and recursive file lookup."""
        if not self.spark.catalog.tableExists(qualified_name):
            return False
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {qualified_name}").collect()
        }
        is_recursive = (
            "recursivefilelookup=true" in details.get("Storage Properties", "").lower()
        )
        columns = [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(ddl)
        ]
        schema_matches = list(details.items())[: len(columns) + 1] == [
            *columns,
            ("", ""),
        ]
        return details.get("Type") == "EXTERNAL" and is_recursive and schema_matches

    def _make_sides(
        self, path: str, validated_df: DataFrame, table: Table
    ) -> tuple[ParquetDataset, ParquetDataset]:
        valid_path, rejected_path = (
            files.new_subfolder(self.spark, path, f"kept={value}")
            for value in ("true", "false")
        )
        return ParquetDataset(
            valid_path, table.ddl, table.partitioned_by
        ), ParquetDataset(
            rejected_path, _schema_ddl(validated_df), table.partitioned_by
        )

    @contextmanager
    def _new_folder(self, name: str) -> Iterator[str]:
        path = files.new_path(self.spark, f"{self.location}/{name}")
        try:
            yield path
        except BaseException:
            files.discard(self.spark, path)
            raise

    def _qualified(self, name: str) -> str:
        return f"`{self.name}`.`{name}`"


def _default_location(spark: SparkSession, name: str) -> str:
    if spark.catalog.databaseExists(name):
        return unquote(spark.catalog.getDatabase(name).locationUri)
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/{name.lower()}.db"


def _drop_scratch_database(name: str) -> None:
    """Drop a scratch database created by this process from a persistent catalog, if a session is still active."""
    if spark := SparkSession.getActiveSession():
        for database_name in (f"{name}_quarantine", name):
            spark.sql(f"DROP DATABASE IF EXISTS `{database_name}` CASCADE")


def _encode_partition_value(value: Column) -> Column:
    """Encode a partition value as a directory name.

    Otherwise Spark would write nulls and empty strings to the same partition and read both back as null.
    """
    return F.coalesce(F.concat(F.lit("is-"), F.url_encode(value)), F.lit("none"))


def _append(
    rows: DataFrame, path: str, partitioned_by: str | None, *partition_cols: str
) -> None:
    if partitioned_by:
        rows = rows.withColumn(
            PARTITION_COLUMN, _encode_partition_value(F.col(partitioned_by))
        )
        partition_cols = (*partition_cols, PARTITION_COLUMN)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer = writer.options(**_skip_statistics_options(rows))
    with unsorted_writes(rows.sparkSession), limit_codegen_method_size(
        rows.sparkSession
    ):
        writer.option("compression", "zstd").partitionBy(*partition_cols).parquet(
            path, "append"
        )


def _skip_statistics_options(rows: DataFrame) -> dict[str, str]:
    """Return writer options that disable unneeded Parquet statistics to reduce per-value overhead.

    Min/max statistics on measures stored as strings are lexicographic, so they do not help with pruning.
    """
    string_measures = (
        name
        for name, data_type in rows.dtypes
        if name in MEASURES and data_type == "string"
    )
    column_stats_keys = (
        f"parquet.column.statistics.enabled#{name}" for name in string_measures
    )
    return dict.fromkeys(
        ["parquet.size.statistics.enabled", *column_stats_keys], "false"
    )


def _append_valid_and_rejected(
    validated_df: DataFrame, path: str, table: Table
) -> None:
    """Append valid and rejected rows to separate partitions with a shared schema.

    Quarantine-only columns, such as line numbers, are set to null for valid rows.
    """
    is_valid = F.col(REASON).isNull()
    quarantine_cols = [
        name for name in validated_df.columns if name not in table.columns
    ]
    _append(
        nullify_when(validated_df, is_valid, quarantine_cols).withColumn(
            "kept", is_valid
        ),
        path,
        table.partitioned_by,
        "kept",
    )


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
