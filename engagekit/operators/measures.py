"""Shared per-post and per-account measures.

Every fact table is reduced to one row per key *before* it meets another
table: likes and comments become per-post or per-account distinct counts
first, then zero-filled left joins attach them to posts or accounts. Joining
raw likes to raw comments (and undoing the product with COUNT DISTINCT) would
multiply rows per post; aggregating first keeps every join one-to-one and
turns viral posts and prolific accounts into single rows before any join.

A distinct count per key is planned by Spark as two aggregations: one keyed
by (key, counted value), one by key. The first exchange spreads a hot key
over many tasks and the second sees one pre-aggregated row per key and task,
so an account giving a tenth of all likes does not skew either stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.network import Network


def accounts(net: Network) -> DataFrame:
    """One row per distinct users.id: id, username (smallest), created_at (earliest non-null)."""
    return net.shared("accounts", lambda: net.users.groupBy("id").agg(
        F.min("username").alias("username"), F.min("created_at").alias("created_at")))


def posts(net: Network) -> DataFrame:
    """One row per distinct photos.id: id, user_id, created_at."""
    return net.shared("posts", lambda: net.photos.groupBy("id").agg(
        F.min("user_id").alias("user_id"), F.min("created_at").alias("created_at")))


def post_ids(net: Network) -> DataFrame:
    return posts(net).select(F.col("id").alias("photo_id"))


def likers_per_post(net: Network) -> DataFrame:
    return net.shared("likers_per_post", lambda: net.likes.groupBy("photo_id").agg(
        F.count_distinct("user_id").alias("likers")))


def comments_per_post(net: Network) -> DataFrame:
    return net.shared("comments_per_post", lambda: net.comments.groupBy("photo_id").agg(
        F.count_distinct("user_id").alias("commenters"),
        F.count_distinct("id").alias("comment_rows")))


def tags_per_post(net: Network) -> DataFrame:
    return net.shared("tags_per_post", lambda: net.photo_tags.groupBy("photo_id").agg(
        F.count_distinct("tag_id").alias("tags")))


def posts_liked_per_user(net: Network) -> DataFrame:
    """Per acting account id: distinct post ids it liked (existing or not)."""
    return net.shared("posts_liked_per_user", lambda: net.likes.groupBy("user_id").agg(
        F.count_distinct("photo_id").alias("posts_liked")))


def posts_commented_per_user(net: Network) -> DataFrame:
    """Per acting account id: distinct post ids it commented on (existing or not)."""
    return net.shared("posts_commented_per_user", lambda: net.comments.groupBy("user_id").agg(
        F.count_distinct("photo_id").alias("posts_commented")))


def _zero(*names: str) -> list:
    return [F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]


def post_stats(net: Network) -> DataFrame:
    """One row per post: likers, commenters, comment_rows, tags and engagement.

    engagement = distinct likers + distinct commenters; an account doing both
    counts twice and the owner's own actions count. Facts naming no existing
    post are dropped by the left joins from ``posts``.
    """
    def build() -> DataFrame:
        base = posts(net).select(F.col("id").alias("photo_id"), "user_id", "created_at")
        joined = (base.join(likers_per_post(net), "photo_id", "left")
                  .join(comments_per_post(net), "photo_id", "left")
                  .join(tags_per_post(net), "photo_id", "left"))
        return joined.select(
            "photo_id", "user_id", "created_at",
            *_zero("likers", "commenters", "comment_rows", "tags"),
        ).withColumn("engagement", F.col("likers") + F.col("commenters"))
    return net.shared("post_stats", build)


def posts_per_owner(net: Network) -> DataFrame:
    """Per owner id: posts, engagement, like pairs, comment rows and tags received."""
    return net.shared("posts_per_owner", lambda: post_stats(net).groupBy("user_id").agg(
        F.count("*").alias("posts"),
        F.sum("engagement").alias("total_engagement"),
        F.sum("likers").alias("total_likes"),
        F.sum("comment_rows").alias("total_comments"),
        F.sum("tags").alias("total_tags")))


def engagement_received(net: Network) -> DataFrame:
    """Per account: posts and the sum of per-post engagement over them (0 without posts)."""
    def build() -> DataFrame:
        owners = posts_per_owner(net).withColumnRenamed("user_id", "id")
        return (accounts(net).join(owners, "id", "left")
                .select(F.col("id").alias("user_id"), "username",
                        *_zero("posts", "total_engagement")))
    return net.shared("engagement_received", build)


def activity_given(net: Network) -> DataFrame:
    """Per account: distinct posts liked + distinct posts commented on."""
    def build() -> DataFrame:
        liked = posts_liked_per_user(net).withColumnRenamed("posts_liked", "liked")
        commented = posts_commented_per_user(net).withColumnRenamed("posts_commented", "commented")
        joined = (accounts(net).withColumnRenamed("id", "user_id")
                  .join(liked, "user_id", "left").join(commented, "user_id", "left"))
        return joined.select(
            "user_id", "username",
            (F.coalesce("liked", F.lit(0)) + F.coalesce("commented", F.lit(0)))
            .cast("bigint").alias("total_activity"))
    return net.shared("activity_given", build)


def follow_counts(net: Network) -> DataFrame:
    """Per account: distinct followers and distinct accounts followed (0 when isolated)."""
    def build() -> DataFrame:
        followers = net.follows.groupBy(F.col("followee_id").alias("user_id")).agg(
            F.count_distinct("follower_id").alias("follower_count"))
        following = net.follows.groupBy(F.col("follower_id").alias("user_id")).agg(
            F.count_distinct("followee_id").alias("following_count"))
        joined = (accounts(net).withColumnRenamed("id", "user_id")
                  .join(followers, "user_id", "left").join(following, "user_id", "left"))
        return joined.select("user_id", "username", *_zero("follower_count", "following_count"))
    return net.shared("follow_counts", build)


# Reference SQL (DuckDB, over the raw tables registered as views) used by the
# tests to check each measure independently of the DataFrame code.
ACCOUNTS_SQL = "SELECT id, min(username) AS username, min(created_at) AS created_at FROM users GROUP BY id"

POST_STATS_SQL = """
WITH p AS (SELECT id, min(user_id) AS user_id, min(created_dat) AS created_at FROM photos GROUP BY id),
l AS (SELECT photo_id, count(DISTINCT user_id) AS likers FROM likes GROUP BY photo_id),
c AS (SELECT photo_id, count(DISTINCT user_id) AS commenters, count(DISTINCT id) AS comment_rows
      FROM comments GROUP BY photo_id),
t AS (SELECT photo_id, count(DISTINCT tag_id) AS tags FROM photo_tags GROUP BY photo_id)
SELECT p.id AS photo_id, p.user_id, p.created_at,
       CAST(coalesce(l.likers, 0) AS BIGINT) AS likers,
       CAST(coalesce(c.commenters, 0) AS BIGINT) AS commenters,
       CAST(coalesce(c.comment_rows, 0) AS BIGINT) AS comment_rows,
       CAST(coalesce(t.tags, 0) AS BIGINT) AS tags,
       CAST(coalesce(l.likers, 0) + coalesce(c.commenters, 0) AS BIGINT) AS engagement
FROM p LEFT JOIN l ON l.photo_id = p.id LEFT JOIN c ON c.photo_id = p.id
LEFT JOIN t ON t.photo_id = p.id
"""

ENGAGEMENT_RECEIVED_SQL = f"""
WITH a AS ({ACCOUNTS_SQL}), s AS ({POST_STATS_SQL}),
o AS (SELECT user_id, count(*) AS posts, sum(engagement) AS total_engagement FROM s GROUP BY user_id)
SELECT a.id AS user_id, a.username, CAST(coalesce(o.posts, 0) AS BIGINT) AS posts,
       CAST(coalesce(o.total_engagement, 0) AS BIGINT) AS total_engagement
FROM a LEFT JOIN o ON o.user_id = a.id
"""

ACTIVITY_GIVEN_SQL = f"""
WITH a AS ({ACCOUNTS_SQL}),
l AS (SELECT user_id, count(DISTINCT photo_id) AS n FROM likes GROUP BY user_id),
c AS (SELECT user_id, count(DISTINCT photo_id) AS n FROM comments GROUP BY user_id)
SELECT a.id AS user_id, a.username, CAST(coalesce(l.n, 0) + coalesce(c.n, 0) AS BIGINT) AS total_activity
FROM a LEFT JOIN l ON l.user_id = a.id LEFT JOIN c ON c.user_id = a.id
"""

FOLLOW_COUNTS_SQL = f"""
WITH a AS ({ACCOUNTS_SQL}),
i AS (SELECT followee_id AS user_id, count(DISTINCT follower_id) AS n FROM follows GROUP BY 1),
o AS (SELECT follower_id AS user_id, count(DISTINCT followee_id) AS n FROM follows GROUP BY 1)
SELECT a.id AS user_id, a.username, CAST(coalesce(i.n, 0) AS BIGINT) AS follower_count,
       CAST(coalesce(o.n, 0) AS BIGINT) AS following_count
FROM a LEFT JOIN i ON i.user_id = a.id LEFT JOIN o ON o.user_id = a.id
"""
