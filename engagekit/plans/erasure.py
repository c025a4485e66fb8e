"""Erasing accounts from stored tables, with all that belongs to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.session import fresh_location, remove_folder
from engagekit.sources.store import VersionedStore, materialize

# Columns of each table that name an account or a post.
ACCOUNTS_IN = {"users": ["id"], "photos": ["user_id"], "comments": ["user_id"], "likes": ["user_id"],
               "follows": ["follower_id", "followee_id"], "photo_tags": []}
POSTS_IN = {"comments": "photo_id", "likes": "photo_id", "photo_tags": "photo_id"}


def _without(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    return rows.join(ids.select(F.col("id").alias("__erased")), F.col(column) == F.col("__erased"), "left_anti")


def _remaining(tables: dict[str, DataFrame], requested: DataFrame, where: str) -> dict[str, DataFrame]:
    """The rows of each table that stay.

    The ids to erase are stored under ``where`` first, so that Spark knows how
    few they are and broadcasts them instead of shuffling the tables.
    """
    ids = materialize(requested.select("id").where(F.col("id").isNotNull()).distinct(), f"{where}/accounts")
    posts = materialize(tables["photos"].join(ids.withColumnRenamed("id", "user_id"), "user_id", "left_semi")
                        .select("id").distinct(), f"{where}/posts")
    kept = {}
    for name, rows in tables.items():
        for column in ACCOUNTS_IN[name]:
            rows = _without(rows, column, ids)
        kept[name] = _without(rows, POSTS_IN[name], posts) if name in POSTS_IN else rows
    return kept


def erase_accounts(store: VersionedStore, requested: DataFrame) -> DataFrame:
    """Remove the accounts in ``requested`` (id) from the six tables of ``store``.

    Their posts go too, and all comments, likes, follows and tags by or on
    them. Every other row stays as it was. Returns table_name, rows_in and
    rows_removed.

    All tables are replaced in one commit, so a run that fails changes
    nothing and can be repeated; repeating one that succeeded removes nothing.
    Older versions still hold the erased rows, so those that ``store`` wrote
    are deleted. An error names those left by other runs, which this library
    doesn't delete: the erasure is complete once they are gone.
    """
    version = store.head()
    tables = {name: store.table(name, version) for name in ACCOUNTS_IN}
    before = {name: rows.count() for name, rows in tables.items()}
    where = fresh_location(store.spark, "erasure-requests")
    try:
        store.commit(_remaining(tables, requested, where), base_version=version, parallel=3)
    finally:
        remove_folder(store.spark, where)
    report = [(name, n, n - store.table(name, version + 1).count()) for name, n in before.items()]
    left = store.forget_older()
    if left:
        raise RuntimeError(f"the accounts are erased from the current tables, but versions {left} under {store.root} "
                           "were written by other runs and still hold them; delete their folders")
    return store.spark.createDataFrame(report, "table_name string, rows_in bigint, rows_removed bigint")
