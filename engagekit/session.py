"""Spark session settings and shared storage locations.

Every job in this package is a plain DataFrame plan; the settings below are
the ones the plans are tuned for: adaptive execution (so joins against
aggregates pick broadcast or sort-merge at run time from real sizes, and
skewed join partitions are split), UTC session time, RocksDB state for
streaming deduplication, and no web UI. On a large cluster also raise
``spark.sql.shuffle.partitions`` (adaptive execution coalesces small ones).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # streaming deduplication keeps every key seen; RocksDB keeps that state
    # on local disk instead of the executor heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "engagekit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the plans expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stored results.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    It must be visible to every executor, so no machine-local fallback exists.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(it holds checkpoints and stored job results)")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_recorded: list[list[str]] = []


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/engagekit/{label}/{uuid.uuid4().hex}"
    for paths in _recorded:
        paths.append(path)
    return path


@contextmanager
def record_locations(paths: list[str]) -> Iterator[None]:
    """Add every folder that ``fresh_location`` gives out meanwhile to ``paths``, to be removed once it isn't read any more."""
    _recorded.append(paths)
    try:
        yield
    finally:
        _recorded.pop()


@contextmanager
def _set_meanwhile(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def freed_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete the shuffle files of each query that ends meanwhile, not only when its plan is garbage-collected."""
    return _set_meanwhile(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Let queries run meanwhile sort and group about half a million of ``rows`` rows per task, however many there are.

    Adaptive execution otherwise joins partitions until they hold 64 MB of
    compressed data, and so many short rows take gigabytes of memory.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // 500_000)
    settings = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}
    with _set_meanwhile(spark, settings):
        yield


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process has made, on whatever storage it lies; a missing one is no error."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
