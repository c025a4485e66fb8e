"""Structured Streaming jobs over export files appended to a folder.

Each job reads its fact table as a stream of files, keeps its progress and
operator state in a checkpoint folder, and writes to a stored table, so it
can be stopped and restarted at any point: a restart resumes from the last
committed micro-batch and re-runs at most the batch in flight, which the
sinks below apply idempotently. No watermark is set: late rows are never
dropped for their age, so every key seen is kept, in the deduplication state
or in stored tables.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from engagekit.operators.timing import dated_likes, viral_posts
from engagekit.plans.upserts import likes_target, upsert_likes
from engagekit.session import fresh_location, small_tasks
from engagekit.sources.contracts import COMMENTS, FOLLOWS, LIKES, TableContract
from engagekit.sources.loader import conform
from engagekit.sources.store import VersionedStore, materialize, merge_batch, merge_rows


def _is_file(spark: SparkSession, source: str) -> bool:
    """Whether ``source`` is one file and no folder, on whatever storage Spark reads it from."""
    files = spark.read.format("binaryFile").load(source).inputFiles()
    return len(files) == 1 and posixpath.basename(files[0]) == posixpath.basename(source.rstrip("/"))


def stream_table(spark: SparkSession, source: str, contract: TableContract,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame over a folder of export files (or one file of a folder)."""
    reader = spark.readStream.schema(contract.schema)
    folder = source
    if source.endswith(".parquet") and _is_file(spark, source):
        folder, name = posixpath.split(source)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(folder), contract)


def _start(frame_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = frame_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _replace_rows(target: VersionedStore, name: str, key: str):
    """A foreachBatch sink for update mode: a micro-batch has one row per changed key, which replaces the stored one."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_batch(target, name, batch, (key,), batch_id=f"{name}:{batch_id}")
    return sink


def ingest_likes_stream(spark: SparkSession, source: str, target_root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Merge like events into a keyed likes table: earliest non-null time per pair.

    Each micro-batch is merged with the same rule as the batch upsert, so the
    stream's final table equals merging the whole input at once.
    """
    target = likes_target(spark, target_root)
    likes = stream_table(spark, source, LIKES)
    writer = likes.writeStream.foreachBatch(
        lambda batch, batch_id: upsert_likes(target, batch, f"likes:{batch_id}"))
    return _start(writer, checkpoint, available_now)


def ingest_comments_stream(spark: SparkSession, source: str, target_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append each comment id once to a Parquet table (copies of a comment are identical).

    Deduplication state holds every id; the file sink's log makes the appends
    exactly-once across restarts.
    """
    comments = stream_table(spark, source, COMMENTS).dropDuplicates(["id"])
    writer = comments.writeStream.format("parquet").option("path", target_path).outputMode("append")
    return _start(writer, checkpoint, available_now)


COUNTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("follower_count", T.LongType()),
    T.StructField("following_count", T.LongType()),
])

ENGAGEMENT_SCHEMA = T.StructType([
    T.StructField("photo_id", T.LongType()),
    T.StructField("likers", T.LongType()),
    T.StructField("commenters", T.LongType()),
])

COUNTED_SCHEMA = T.StructType([
    T.StructField("photo_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("kind", T.StringType()),
])
COUNTED = [f"counted_{i}" for i in range(32)]  # a micro-batch adds to one of these tables, so it rewrites few rows


def _counts_target(spark: SparkSession, root: str) -> VersionedStore:
    return VersionedStore(spark, root, {"follow_counts": COUNTS_SCHEMA, "post_engagement": ENGAGEMENT_SCHEMA,
                                        **dict.fromkeys(COUNTED, COUNTED_SCHEMA)})


def _count_engagement(target: VersionedStore, batch: DataFrame, batch_id: int) -> None:
    """Add the (post, account, kind) of ``batch`` that weren't counted before to the counts of their posts."""
    name = f"post_engagement:{batch_id}"
    version, done = target.state(name)
    if done:
        return
    where, keys = fresh_location(target.spark, "engagement-batch"), COUNTED_SCHEMA.fieldNames()
    events = materialize(batch.select(*keys).distinct(), f"{where}/events")
    known = target.together(COUNTED, version).join(events, keys, "left_semi")
    new = materialize(events.join(known, keys, "left_anti"), f"{where}/new")
    added = materialize(new.groupBy("photo_id").agg(
        F.count_if(F.col("kind") == "like").alias("likers"),
        F.count_if(F.col("kind") == "comment").alias("commenters")), f"{where}/added")
    counts = merge_rows(target.table("post_engagement", version), added, ("photo_id",),
                        {c: lambda stored, more: stored + more for c in ("likers", "commenters")})
    part = COUNTED[batch_id % len(COUNTED)]
    target.commit({part: target.table(part, version).unionByName(new), "post_engagement": counts}, name, version)


def follow_counts_stream(spark: SparkSession, source: str, target_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running distinct follower and followee counts per account id.

    Each edge end is deduplicated on (account, other account, side) before
    counting, so repeated and re-followed pairs count once; updated counts
    replace the stored rows of their accounts.
    """
    edges = stream_table(spark, source, FOLLOWS)
    ends = (edges.select(F.col("followee_id").alias("user_id"), F.col("follower_id").alias("other"),
                         F.lit("in").alias("side"))
            .unionByName(edges.select(F.col("follower_id").alias("user_id"),
                                      F.col("followee_id").alias("other"), F.lit("out").alias("side")))
            .dropDuplicates(["user_id", "other", "side"]))
    counts = ends.groupBy("user_id").agg(
        F.count_if(F.col("side") == "in").alias("follower_count"),
        F.count_if(F.col("side") == "out").alias("following_count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        _replace_rows(_counts_target(spark, target_root), "follow_counts", "user_id"))
    return _start(writer, checkpoint, available_now)


def post_engagement_stream(spark: SparkSession, likes_source: str, comments_source: str,
                           photos: DataFrame, target_root: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Running distinct likers and commenters per existing post over two streams.

    Events on posts absent from ``photos`` are dropped by a stream-static
    semi-join. What was counted is stored with the counts, in one commit, and
    each micro-batch is compared with it by a join, so that no task has to
    hold it in memory.
    """
    likes = stream_table(spark, likes_source, LIKES).select(
        "photo_id", "user_id", F.lit("like").alias("kind"))
    comments = stream_table(spark, comments_source, COMMENTS).select(
        "photo_id", "user_id", F.lit("comment").alias("kind"))
    post_ids = photos.select(F.col("id").alias("photo_id")).distinct()
    events = likes.unionByName(comments).join(post_ids, "photo_id", "left_semi")
    target = _counts_target(spark, target_root)
    return _start(events.writeStream.foreachBatch(lambda batch, batch_id: _count_engagement(target, batch, batch_id)),
                  checkpoint, available_now)


ALERTS_SCHEMA = T.StructType([
    T.StructField("photo_id", T.LongType()),
    T.StructField("viral_at", T.TimestampNTZType()),
    T.StructField("peak_likes", T.LongType()),
])


def _alerts_target(spark: SparkSession, root: str) -> VersionedStore:
    return VersionedStore(spark, root, {"likes": LIKES.schema, "alerts": ALERTS_SCHEMA})


def viral_posts_stream(spark: SparkSession, source: str, target_root: str, checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Alerts for posts that draw many likes within an hour, stored after every micro-batch.

    Likes may arrive late and in any order: each micro-batch is merged into
    the stored likes, and the posts that it touches are judged anew, which
    may also take an alert back (its row then has no time).
    """
    target = _alerts_target(spark, target_root)

    def alert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.count() + target.table("likes").count()
        # a micro-batch has a session of its own
        with small_tasks(batch.sparkSession, rows), small_tasks(spark, rows):
            upsert_likes(target, batch, f"likes:{batch_id}")
            touched = materialize(batch.select("photo_id").distinct(), fresh_location(spark, "touched-posts"))
            found = viral_posts(dated_likes(target.table("likes").join(touched, "photo_id", "left_semi")),
                                tasks=1 + rows // 250_000)
            merge_batch(target, "alerts", touched.join(found, "photo_id", "left"), ("photo_id",), batch_id=f"alerts:{batch_id}")

    return _start(stream_table(spark, source, LIKES, max_files_per_trigger).writeStream.foreachBatch(alert), checkpoint,
                  available_now)


def viral_posts_result(spark: SparkSession, target_root: str) -> DataFrame:
    return _alerts_target(spark, target_root).table("alerts").where(F.col("viral_at").isNotNull())


def follow_counts_result(spark: SparkSession, target_root: str) -> DataFrame:
    return _counts_target(spark, target_root).table("follow_counts")


def post_engagement_result(spark: SparkSession, photos: DataFrame, target_root: str) -> DataFrame:
    """Every distinct post with its streamed counts (0 when none) and engagement."""
    counts = _counts_target(spark, target_root).table("post_engagement")
    ids = photos.select(F.col("id").alias("photo_id")).distinct()
    return (ids.join(counts, "photo_id", "left")
            .select("photo_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                  for c in ("likers", "commenters")])
            .withColumn("engagement", F.col("likers") + F.col("commenters")))


STREAM_INGEST_LIKES_SQL = "SELECT user_id, photo_id, min(created_at) AS created_at FROM likes GROUP BY 1, 2"
STREAM_INGEST_COMMENTS_SQL = "SELECT DISTINCT id, comment_text, user_id, photo_id, created_at FROM comments"
STREAM_FOLLOW_COUNTS_SQL = """
WITH ids AS (SELECT follower_id AS user_id FROM follows UNION SELECT followee_id FROM follows),
i AS (SELECT followee_id AS user_id, count(DISTINCT follower_id) AS n FROM follows GROUP BY 1),
o AS (SELECT follower_id AS user_id, count(DISTINCT followee_id) AS n FROM follows GROUP BY 1)
SELECT ids.user_id, CAST(coalesce(i.n, 0) AS BIGINT) AS follower_count,
       CAST(coalesce(o.n, 0) AS BIGINT) AS following_count
FROM ids LEFT JOIN i ON i.user_id = ids.user_id LEFT JOIN o ON o.user_id = ids.user_id
"""
STREAM_POST_ENGAGEMENT_SQL = """
WITH p AS (SELECT DISTINCT id FROM photos),
l AS (SELECT photo_id, count(DISTINCT user_id) AS n FROM likes GROUP BY 1),
c AS (SELECT photo_id, count(DISTINCT user_id) AS n FROM comments GROUP BY 1)
SELECT p.id AS photo_id, CAST(coalesce(l.n, 0) AS BIGINT) AS likers,
       CAST(coalesce(c.n, 0) AS BIGINT) AS commenters,
       CAST(coalesce(l.n, 0) + coalesce(c.n, 0) AS BIGINT) AS engagement
FROM p LEFT JOIN l ON l.photo_id = p.id LEFT JOIN c ON c.photo_id = p.id
"""
