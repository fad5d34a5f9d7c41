"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courtledger.session import is_local
from courtledger.sources.filesystem import discard, get_filesystem_and_path, new_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANING_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"

_run_folders: dict[str, str] = {}
# Maps each scratch table's path to a JVM weak reference to its file index, which is held by every plan that reads it.
_readers: dict[str, object] = {}
_tracking_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="courtledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory. It is deleted when the application exits."""
    return new_path(spark, f"{_run_folder(spark, shared_folder(spark))}/{label}")


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    Use this for results that feed multiple branches. Downstream steps get column pruning and accurate size statistics.
    If Spark's checkpoint cleanup is enabled, the table is also deleted once no DataFrame references it.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "table")
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, compression=compression)
    return _track_scratch_table(spark.read.schema(rows.schema).parquet(path), path)


def materialize_by(
    rows: DataFrame,
    key: Sequence[str],
    grouped: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Like :func:`materialize`, but bucketed so that downstream aggregations and ``==`` joins on ``key`` avoid a shuffle.

    Rows already ``grouped`` by the key are written without a shuffle. Otherwise they are rebalanced first, which
    keeps the file count per bucket low while still splitting a hot key across write tasks.
    """
    spark = rows.sparkSession
    table_name = f"courtledger_{uuid.uuid4().hex}"
    writer = (rows if grouped else rows.hint("rebalance", *key)).write
    writer = writer.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), *key)
    codec = compression or spark.conf.get("spark.sql.parquet.compression.codec")
    path = scratch_folder(spark, "buckets")
    writer.saveAsTable(table_name, "parquet", path=path, compression=codec)
    try:
        return _track_scratch_table(spark.table(table_name).select("*"), path)
    finally:
        # The table is external, so only its catalog entry is dropped. The plan above keeps its files and bucketing.
        spark.sql(f"DROP TABLE {table_name}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint. Unlike a scratch table, this preserves partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _track_scratch_table(df: DataFrame, path: str) -> DataFrame:
    """Register a new scratch table for cleanup and delete those that are no longer referenced."""
    spark = df.sparkSession
    if spark.conf.get(CLEANING_SETTING, "false").lower() == "true":
        file_index = (
            df._jdf.queryExecution()
            .analyzed()
            .collectLeaves()
            .head()
            .relation()
            .location()
        )
        with _tracking_lock:
            unreferenced_paths = [
                table_path
                for table_path, weak_ref in _readers.items()
                if weak_ref.refersTo(None)
            ]
            for table_path in unreferenced_paths:
                del _readers[table_path]
            _readers[path] = spark.sparkContext._jvm.java.lang.ref.WeakReference(
                file_index
            )
        for table_path in unreferenced_paths:
            discard(spark, table_path)
    return df


def _run_folder(spark: SparkSession, shared: str) -> str:
    """Get or create this process's unique directory under ``shared``. It is deleted on exit."""
    if shared not in _run_folders:
        filesystem, path = get_filesystem_and_path(
            spark, f"{shared}/courtledger-{uuid.uuid4().hex}"
        )
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)
        _run_folders[shared] = filesystem.makeQualified(path).toString()
    return _run_folders[shared]
