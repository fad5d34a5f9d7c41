"""SparkSession setup and configuration tuned for these jobs. The jobs also run on any existing session."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
_settings_lock = threading.RLock()

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 64
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
# The JVM does not JIT-compile methods above this bytecode size, which rows of 29 string columns can reach.
COMPILED_METHOD_BYTES = 8000
# Overrides shared across threads: (session id, setting name) -> (reference count, original value).
_shared_settings: dict[tuple[str, str], tuple[int, str | None]] = {}
_ref_count_lock = threading.Lock()

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution uses runtime statistics to broadcast a join side or split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Most jobs share the cleaning stages. With stable names, their generated classes are compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    METHOD_LIMIT_SETTING: str(COMPILED_METHOD_BYTES),
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let each task write to several partitions concurrently instead of sorting by partition column first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Checkpoints are only needed while the job that created them is running.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("courtledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode. On a cluster, use ``--py-files``."""
    if is_local(spark):
        environment = spark.sparkContext.environment
        root = str(Path(__file__).resolve().parents[1])
        paths = dict.fromkeys(
            [*environment.get("PYTHONPATH", "").split(os.pathsep), root]
        )
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings within a ``with`` block, holding a lock so no thread restores stale values."""
    with _settings_lock:
        original_values = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_values.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent partition writers. By default, each task sorts and spills all its rows before writing."""
    return _shared_setting(spark, OPEN_FILES_SETTING, OPEN_FILES, max)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep generated methods small enough to JIT-compile. By default, a stage over wide rows is interpreted."""
    return _shared_setting(spark, METHOD_LIMIT_SETTING, COMPILED_METHOD_BYTES, min)


@contextmanager
def _shared_setting(
    spark: SparkSession, name: str, value: int, choose: Callable[[int, int], int]
) -> Iterator[None]:
    """Temporarily override a setting, using ``choose`` to pick between ``value`` and the original value.

    Unlike :func:`session_settings`, threads do not block each other. The override is reference-counted, and the
    last thread to exit restores the original value.
    """
    setting_key = spark._jsparkSession.sessionUUID(), name
    with _ref_count_lock:
        ref_count, original_value = _shared_settings.get(setting_key) or (
            0,
            spark.conf.get(name, None),
        )
        spark.conf.set(name, str(choose(value, int(original_value or value))))
        _shared_settings[setting_key] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _ref_count_lock:
            ref_count, _ = _shared_settings.pop(setting_key)
            if ref_count > 1:
                _shared_settings[setting_key] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs can use capacity left idle by large ones."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
