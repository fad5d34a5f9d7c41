"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system.

The library deletes only uniquely named paths created by the current process, so no argument, setting or stored
record can make it delete anything else. The trade-off is that output from earlier runs is never cleaned up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_made_here: set[str] = set()


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in directory listings."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def new_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path starting with ``prefix`` and register it so that :func:`discard` can delete it."""
    path = qualify_path(spark, f"{prefix}-{uuid.uuid4().hex}")
    _made_here.add(path)
    return path


def new_subfolder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a subdirectory of a :func:`new_path` path that can be discarded independently."""
    if parent not in _made_here:
        raise ValueError(f"This process did not make {parent}")
    make_folder(spark, f"{parent}/{name}")
    _made_here.add(f"{parent}/{name}")
    return f"{parent}/{name}"


def discard(spark: SparkSession, path: str) -> None:
    """Delete a path only if this process created it, along with any now-empty parents that it also created."""
    if path in _made_here:
        _made_here.discard(path)
        filesystem, hadoop_path = get_filesystem_and_path(spark, path)
        filesystem.delete(hadoop_path, True)
        parent = path.rpartition("/")[0]
        if parent in _made_here and not children(spark, parent):
            discard(spark, parent)


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file to a temporary path and rename it, so readers never see a partial write."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(".unfinished")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not filesystem.rename(temp_path, hadoop_path):
        raise OSError(f"Could not finish {path}")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, folder)
    statuses = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else ()
    )
    return sorted(status.getPath().toString() for status in statuses)


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )
