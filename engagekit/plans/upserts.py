"""Merge batches into keyed stored tables (likes keyed by account and post,
accounts keyed by id).

A merge reduces the batch to one row per key, folds it into the stored rows
and commits the result as the next version, so each batch commits entirely or
not at all. Committed batch ids are logged and a replayed id is skipped; both
merge rules are also idempotent on content (merging a batch twice in a row
changes nothing) and, for likes, independent of how rows are split into
batches or ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.plans.ingest import check_batch
from engagekit.sources.contracts import LIKES, USERS
from engagekit.sources.store import VersionedStore, earliest, incoming_if_not_null, merge_batch


def likes_target(spark: SparkSession, root: str) -> VersionedStore:
    return VersionedStore(spark, root, {"likes": LIKES.schema})


def users_target(spark: SparkSession, root: str) -> VersionedStore:
    return VersionedStore(spark, root, {"users": USERS.schema})


def upsert_likes(target: VersionedStore, batch: DataFrame, batch_id: str | None = None) -> int:
    """Merge one batch of like events into ``target``; returns the current version.

    Each pair of account and post keeps its earliest known time. A batch id
    that was already committed is skipped; merging the same rows again under
    a new id also changes nothing, since the rule is a minimum.
    """
    pairs = check_batch(batch, LIKES).groupBy("user_id", "photo_id").agg(F.min("created_at").alias("created_at"))
    return merge_batch(target, "likes", pairs, ("user_id", "photo_id"), {"created_at": earliest}, batch_id)


def upsert_users(target: VersionedStore, batch: DataFrame, batch_id: str | None = None) -> int:
    """Merge one batch of account exports into ``target``; returns the current version.

    Each id keeps its earliest known signup time, and an incoming username
    wins unless it is NULL; among several for one id the largest is taken, so
    that replaying a batch leaves the row as it was. A batch id that was
    already committed is skipped, so a replayed batch cannot bring back a
    username that a later batch replaced.
    """
    accounts = check_batch(batch, USERS).groupBy("id").agg(
        F.max("username").alias("username"), F.min("created_at").alias("created_at"))
    return merge_batch(target, "users", accounts, ("id",),
                       {"username": incoming_if_not_null, "created_at": earliest}, batch_id)
