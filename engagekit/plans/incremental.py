"""Per-post counts kept current as like, comment and tag batches arrive.

Distinct counts cannot be summed across batches, so the store keeps the
distinct facts seen so far (like pairs, commenter pairs, comment ids, tag
pairs) next to the per-post counts. A batch is reduced to its distinct
facts, anti-joined with the stored ones, and only the new facts raise the
counts; a replayed batch therefore finds nothing new and changes nothing.
Facts, counts and the published per-post table are committed together as
one version; facts that a batch doesn't touch are not written again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.session import fresh_location
from engagekit.sources.store import VersionedStore, materialize, merge_rows, run_all

_FACTS = {
    "like_pairs": ("likes", ("photo_id", "user_id"), "likers"),
    "commenter_pairs": ("comments", ("photo_id", "user_id"), "commenters"),
    "comment_ids": ("comments", ("photo_id", "id"), "comment_rows"),
    "tag_pairs": ("photo_tags", ("photo_id", "tag_id"), "tags"),
}
_COUNTS = ("likers", "commenters", "comment_rows", "tags")

SCHEMAS = {
    name: T.StructType([T.StructField(c, T.LongType()) for c in cols])
    for name, (_, cols, _) in _FACTS.items()
}
SCHEMAS["counts"] = T.StructType(
    [T.StructField("photo_id", T.LongType())] + [T.StructField(c, T.LongType()) for c in _COUNTS])
SCHEMAS["post_stats"] = T.StructType([
    T.StructField("photo_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    *[T.StructField(c, T.LongType()) for c in _COUNTS],
    T.StructField("engagement", T.LongType()),
])


class PostStatsStore:
    """Stored per-post counts under ``root``, updated batch by batch.

    A batch small enough to be broadcast finds its new facts and raises the
    counts without moving the facts and counts stored so far.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = VersionedStore(spark, root, SCHEMAS)

    def current(self) -> DataFrame:
        """The published per-post table of the latest committed batch."""
        return self.store.table("post_stats")

    def apply_batch(self, photos: DataFrame, likes: DataFrame | None = None,
                    comments: DataFrame | None = None, photo_tags: DataFrame | None = None,
                    batch_id: str | None = None, parallel: int = 4) -> int:
        """Fold one batch of facts into the counts; returns the committed version.

        ``photos`` is the post table the published rows are taken from (one row
        per distinct id, zeros for posts without facts). Independent writes
        run as ``parallel`` concurrent jobs.
        """
        version, done = self.store.state(batch_id)
        if done:
            return version
        staging = fresh_location(self.store.spark, "post-stats-batch")
        batch = {"likes": likes, "comments": comments, "photo_tags": photo_tags}
        fresh = {}

        def store_new_facts(item) -> None:
            name, (source, cols, _) = item
            facts = materialize(batch[source].select(*cols).where(F.col(cols[1]).isNotNull()).distinct(),
                                f"{staging}/{name}-batch")
            known = self.store.table(name, version).join(facts, list(cols), "left_semi")
            fresh[name] = materialize(facts.join(known, list(cols), "left_anti"), f"{staging}/{name}")

        run_all(store_new_facts, [(name, fact) for name, fact in _FACTS.items() if batch[fact[0]] is not None], parallel)
        tables = {name: self.store.table(name, version).unionByName(new) for name, new in fresh.items()}
        counts = self.store.table("counts", version)
        if fresh:
            added = reduce(DataFrame.unionByName, [
                new.select("photo_id", *[F.lit(int(c == _FACTS[name][2])).cast("bigint").alias(c) for c in _COUNTS])
                for name, new in fresh.items()]).groupBy("photo_id").agg(*[F.sum(c).alias(c) for c in _COUNTS])
            added = materialize(added, f"{staging}/added")
            counts = merge_rows(counts, added, ["photo_id"], {c: lambda stored, new: stored + new for c in _COUNTS})
        tables["counts"] = counts
        posts = photos.groupBy("id").agg(F.min("user_id").alias("user_id"),
                                         F.min("created_at").alias("created_at"))
        tables["post_stats"] = (posts.withColumnRenamed("id", "photo_id")
                                .join(counts, "photo_id", "left")
                                .select("photo_id", "user_id", "created_at",
                                        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                          for c in _COUNTS])
                                .withColumn("engagement", F.col("likers") + F.col("commenters")))
        return self.store.commit(tables, batch_id, version, parallel=parallel)
