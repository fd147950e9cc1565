"""Helpers for creating a Spark session and distributing this package to its executors."""

from __future__ import annotations

import io
import sys
import threading
import weakref
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from revisit.sources.files import Files, join, unique_name
from revisit.sources.workspace import scratch_folder

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job generates more classes than the default codegen cache holds, and evicted classes are recompiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for every column expression makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Unix domain sockets nearly halve the fixed overhead of a boosting pass. Local mode only, because a cluster
# must first be configured with a short enough socket directory path.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(sys.platform == "linux").lower()
}

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in any caller-provided session."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local[") else {}
    builder = SparkSession.builder.appName("revisit").config(
        map={**SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions, which is assumed to suit the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bounded_partitions(spark: SparkSession, min_tasks: int) -> int | None:
    """Return a shuffle partition count of at least ``min_tasks``, or None if Spark can safely choose it."""
    num_partitions = shuffle_partitions(spark)
    # Without an explicit count, AQE coalesces partitions by shuffle size, down to one per core.
    return (
        max(min_tasks, num_partitions)
        if min_tasks > min(num_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it does not have to be installed there."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive that Spark already distributes.
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        files = Files(spark)
        zip_path = files.qualified(
            join(scratch_folder(spark), f"{unique_name(package_dir.name)}.zip")
        )
        files.write_bytes(zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_contexts.add(sc)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
