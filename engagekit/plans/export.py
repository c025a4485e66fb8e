"""Giving accounts a copy of everything that the network stores about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.network import Network
from engagekit.session import fresh_location
from engagekit.sources.store import materialize


def account_records(net: Network, requested: DataFrame) -> DataFrame:
    """Every record of the accounts in ``requested`` (id), once: user_id, record_type, record_id, photo_id, content, created_at.

    Record types are account, post, tag (on its posts), comment and like
    (those it gave), follow and follower. Values stay as they are stored.
    """
    ids = requested.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    owners = net.photos.select(F.col("id").alias("photo_id"), "user_id").distinct()

    def records(rows: DataFrame, kind: str, user: str, record: str, photo: str | None = None, content: str | None = None,
                time: str | None = "created_at") -> DataFrame:
        return rows.select(
            F.col(user).alias("user_id"), F.lit(kind).alias("record_type"), F.col(record).alias("record_id"),
            (F.col(photo) if photo else F.lit(None).cast("bigint")).alias("photo_id"),
            (F.col(content) if content else F.lit(None).cast("string")).alias("content"),
            (F.col(time) if time else F.lit(None).cast("timestamp_ntz")).alias("created_at")).join(ids, "user_id", "left_semi")

    return reduce(DataFrame.unionByName, [
        records(net.users, "account", "id", "id", content="username"),
        records(net.photos, "post", "user_id", "id", "id", "image_url"),
        records(net.photo_tags.join(owners, "photo_id"), "tag", "user_id", "tag_id", "photo_id", time=None),
        records(net.comments, "comment", "user_id", "id", "photo_id", "comment_text"),
        records(net.likes, "like", "user_id", "photo_id", "photo_id"),
        records(net.follows, "follow", "follower_id", "followee_id"),
        records(net.follows, "follower", "followee_id", "follower_id"),
    ]).distinct()


def export_account_data(net: Network, requested: DataFrame, out_root: str) -> DataFrame:
    """Store one export for each requested account, in ``out_root/user_id=<id>``, and return all of them.

    Most exports are one file, and one with very many records is split over
    several tasks and files. What takes time is opening files, so a task
    writes a few hundred accounts, however small, and moves them into place
    itself. The records returned are read from one table of all accounts.
    """
    records = materialize(account_records(net, requested), fresh_location(net.spark, "account-records"))
    sizes = materialize(records.groupBy("user_id").agg(F.ceil(F.count("*") / 1_000_000).alias("files")),
                        fresh_location(net.spark, "account-sizes"))
    tasks = 1 + sizes.count() // 200 + records.count() // 1_000_000
    (records.join(sizes, "user_id").withColumn("file", F.pmod(F.xxhash64("record_id", "photo_id"), "files"))
     .repartition(tasks, "user_id", "file").select(*records.columns)
     .write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy("user_id").parquet(out_root))
    return records


EXPORT_ACCOUNT_DATA_SQL = """
WITH r AS (SELECT id, 'account' AS record_type, id AS record_id, NULL AS photo_id, username AS content, created_at FROM users
UNION SELECT user_id, 'post', id, id, image_url, created_dat FROM photos
UNION SELECT p.user_id, 'tag', t.tag_id, t.photo_id, NULL, NULL FROM photo_tags t JOIN photos p ON p.id = t.photo_id
UNION SELECT user_id, 'comment', id, photo_id, comment_text, created_at FROM comments
UNION SELECT user_id, 'like', photo_id, photo_id, NULL, created_at FROM likes
UNION SELECT follower_id, 'follow', followee_id, NULL, NULL, created_at FROM follows
UNION SELECT followee_id, 'follower', follower_id, NULL, NULL, created_at FROM follows)
SELECT id AS user_id, record_type, record_id, CAST(photo_id AS BIGINT) AS photo_id, content, created_at
FROM r WHERE id IN (SELECT id FROM requested)
"""
