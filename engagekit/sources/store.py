"""Stored tables with all-or-nothing updates.

Parquet folders have no transactions, so tables that jobs replace (a merge
target, a set of published results) are written to a new folder each time,
and a log then records where the tables of each version lie::

    <root>/data/version=<n>-<id>/<table>/   rows of a table written for version n
    <root>/_log/<n>.json                    the folders of all tables in version n

A version exists once its log entry does, and an entry is never replaced: of
two runs that commit the same version, the second fails. A job that fails
part-way leaves a folder that no reader opens.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.session import fresh_location, remove_folder

T_ = TypeVar("T_")


def run_all(action: Callable[[T_], None], items: list[T_], parallel: int = 1) -> None:
    """Apply ``action`` to every item, on up to ``parallel`` threads (each may submit
    Spark jobs); the first failure is raised once all submitted work has ended."""
    if parallel <= 1 or len(items) <= 1:
        for item in items:
            action(item)
        return
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for future in [pool.submit(action, item) for item in items]:
            future.result()


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing what this run stored there) and read it back.

    This cuts the lineage on shared storage in one job: later plans start from
    the files (with real size statistics for join planning), and a lost
    executor re-reads them instead of recomputing. Unlike ``checkpoint()``
    on an unpersisted frame, the rows are computed once, not twice.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_json_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Open a folder of JSON files, or None when it doesn't exist."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class CommitConflict(RuntimeError):
    """Another run has committed this version; read the tables again and repeat the update."""


class VersionedStore:
    """A set of named tables under ``root``, updated together."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas or {}
        self._written: dict[str, int] = {}  # folder -> version

    def _log(self) -> DataFrame | None:
        return read_json_or_none(self.spark, f"{self.root}/_log", "version bigint, batch_id string, folders map<string,string>")

    def state(self, batch_id: str | None = None) -> tuple[int, bool]:
        """(latest version, whether ``batch_id`` was committed); (0, False) before the first commit."""
        log = self._log()
        if log is None:
            return 0, False
        return tuple(log.agg(F.coalesce(F.max("version"), F.lit(0)),
                             F.coalesce(F.max(F.col("batch_id") == F.lit(batch_id)), F.lit(False))).first())

    def head(self) -> int:
        """The latest version; 0 before the first commit."""
        return self.state()[0]

    def _folders(self, version: int) -> dict[str, str]:
        return self._log().where(F.col("version") == version).first()["folders"] if version else {}

    def table(self, name: str, version: int | None = None) -> DataFrame:
        """Table ``name`` in a version (default: the latest); empty before it was first committed."""
        folder = self._folders(self.head() if version is None else version).get(name)
        schema = self.schemas.get(name)
        if folder is None:
            if schema is None:
                raise LookupError(f"no table {name!r} committed under {self.root}")
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema) if schema is not None else self.spark.read).parquet(folder)

    def together(self, names: Sequence[str], version: int) -> DataFrame:
        """The rows of several tables of one schema; those not committed yet count as empty."""
        schema, folders = self.schemas[names[0]], self._folders(version)
        found = [folders[name] for name in names if name in folders]
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def commit(self, tables: dict[str, DataFrame], batch_id: str | None = None,
               base_version: int | None = None, parallel: int = 1) -> int:
        """Store ``tables`` as the version after ``base_version`` (default: the latest); returns its number.

        Tables that are not given stay as they are in ``base_version``. With
        ``parallel`` > 1, that many are written at the same time, which keeps
        a cluster busy when each is small. Raises ``CommitConflict`` if the
        version exists by the time everything is written.
        """
        base = self.head() if base_version is None else base_version
        folder = f"{self.root}/data/version={base + 1}-{uuid.uuid4().hex}"
        self._written[folder] = base + 1

        def write(item: tuple[str, DataFrame]) -> None:
            name, df = item
            columns = self.schemas[name].fieldNames() if name in self.schemas else df.columns
            df.select(*columns).write.parquet(f"{folder}/{name}")

        run_all(write, list(tables.items()), parallel)
        folders = self._folders(base) | {name: f"{folder}/{name}" for name in tables}
        entry = json.dumps({"version": base + 1, "batch_id": batch_id, "folders": folders})
        if not create_file(self.spark, f"{self.root}/_log/{base + 1}.json", entry):
            remove_folder(self.spark, folder)
            raise CommitConflict(f"version {base + 1} of {self.root} was committed by another run")
        return base + 1

    def forget_older(self) -> list[int]:
        """Delete the folders that this object wrote and that the latest version doesn't use.

        Returns the older versions that other runs wrote. They are left alone;
        whoever keeps them has to delete ``data/version=N-*`` of each.
        """
        head = self.head()
        used = {folder.rsplit("/", 1)[0] for folder in self._folders(head).values()}
        for folder in self._written.keys() - used:
            remove_folder(self.spark, folder)
        return sorted(set(range(1, head)) - set(self._written.values()))


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file on whatever storage ``path`` lies; False if it exists already."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, False)
    except Py4JJavaError as err:
        if "AlreadyExists" in err.java_exception.getClass().getName():
            return False
        raise
    out.write(text.encode())
    out.close()
    return True


# how a stored and an incoming value of one key combine: (stored, incoming) -> new value
Combine = Callable[[Column, Column], Column]


def earliest(stored: Column, incoming: Column) -> Column:
    """The smaller value that isn't NULL."""
    return F.least(stored, incoming)


def incoming_if_not_null(stored: Column, incoming: Column) -> Column:
    return F.coalesce(incoming, stored)


def merge_rows(stored: DataFrame, incoming: DataFrame, keys: Sequence[str], combine: dict[str, Combine] | None = None) -> DataFrame:
    """``stored`` with ``incoming`` folded in; both have one row per key.

    Columns not named in ``combine`` take the incoming value. Every join has
    the incoming rows, or those that match them, on the side that Spark can
    broadcast, so that a small batch doesn't move the stored table.
    """
    values = [c for c in stored.columns if c not in keys]
    renamed = incoming.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in values], F.lit(True).alias("__present"))
    updated = stored.join(renamed, list(keys), "left").select(*keys, *[
        F.when(F.col("__present"), (combine or {}).get(c, lambda _, new: new)(F.col(c), F.col(f"__new_{c}")))
        .otherwise(F.col(c)).alias(c) for c in values])
    known = stored.select(*keys).join(incoming.select(*keys), list(keys), "left_semi")
    return updated.unionByName(incoming.join(known, list(keys), "left_anti")).select(*stored.columns)


def merge_batch(store: VersionedStore, name: str, batch: DataFrame, keys: Sequence[str],
                combine: dict[str, Combine] | None = None, batch_id: str | None = None) -> int:
    """Commit ``batch`` (one row per key) folded into table ``name``; a ``batch_id`` committed before is skipped.

    Returns the current version either way.
    """
    version, done = store.state(batch_id)
    if done:
        return version
    incoming = materialize(batch, fresh_location(store.spark, "batch"))  # read several times below
    return store.commit({name: merge_rows(store.table(name, version), incoming, keys, combine)}, batch_id, version)
