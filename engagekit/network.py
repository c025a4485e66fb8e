"""The bundle of tables every analysis reads.

A ``Network`` holds the seven source tables plus the tag category map as
typed DataFrames. Tables given as loaders are opened on first use, so an
analysis touching three tables lists and checks only those three files.
Derived frames that many analyses share (one row per account, per-post
counts, per-account measures) are memoised on the bundle, so a report that
runs thirty analyses builds each shared plan once and may materialise it
once (``materialize_shared``) instead of recomputing it. Because each
table's file list is fixed when its DataFrame is created, all analyses run
from one bundle see one snapshot of the inputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from engagekit.session import fresh_location
from engagekit.sources.contracts import ALL_TABLES
from engagekit.sources.loader import load_table, table_path
from engagekit.sources.store import materialize

TABLE_NAMES = tuple(c.name for c in ALL_TABLES)

Source = DataFrame | Callable[[], DataFrame]


class Network:
    """Tables of one photo-sharing network, plus memoised shared frames."""

    def __init__(self, spark: SparkSession | None = None, **tables: Source):
        unknown = set(tables) - set(TABLE_NAMES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._sources = dict(tables)
        self._frames: dict[str, DataFrame] = {}
        self._memo: dict[str, DataFrame] = {}
        self._spark = spark

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            source = self._sources.get(name)
            if source is None:
                raise LookupError(f"the network has no {name!r} table")
            self._frames[name] = source() if callable(source) else source
        return self._frames[name]

    def open_all(self) -> None:
        """Open every table now, so that all later results come from the files of this moment."""
        for name in self._sources:
            self.table(name)

    users = property(lambda self: self.table("users"))
    photos = property(lambda self: self.table("photos"))
    comments = property(lambda self: self.table("comments"))
    likes = property(lambda self: self.table("likes"))
    follows = property(lambda self: self.table("follows"))
    tags = property(lambda self: self.table("tags"))
    photo_tags = property(lambda self: self.table("photo_tags"))
    tag_categories = property(lambda self: self.table("tag_categories"))

    @property
    def spark(self) -> SparkSession:
        if self._spark is None:
            self._spark = self.users.sparkSession
        return self._spark

    def shared(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the memoised frame ``key``, building it on first use."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def with_tables(self, **tables: Source) -> "Network":
        """A new bundle with some tables replaced (memoised frames are not carried over)."""
        return Network(self._spark, **{**self._sources, **self._frames, **tables})

    def materialize_shared(self, keys: list[str]) -> None:
        """Store memoised frames under the shared checkpoint folder and read them back.

        Later analyses then read the stored rows instead of re-running the
        joins and shuffles that built them, and a lost executor re-reads
        files rather than recomputing lineage.
        """
        where = fresh_location(self.spark, "shared")
        for key in keys:
            if key in self._memo:
                self._memo[key] = materialize(self._memo[key], f"{where}/{key}")


def load_network(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> Network:
    """The network stored as one export per table under ``base_dir`` (opened lazily)."""
    def loader(contract):
        return lambda: load_table(spark, table_path(base_dir, contract.name), contract, fmt)
    return Network(spark, **{c.name: loader(c) for c in ALL_TABLES})
