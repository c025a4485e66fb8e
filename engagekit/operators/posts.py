"""Engagement analyses built on the per-post and per-account measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.numeric import rounded_ratio, rounded_whole
from engagekit.functions.ranking import dense_rank_desc
from engagekit.network import Network
from engagekit.operators.measures import (
    ACCOUNTS_SQL, ENGAGEMENT_RECEIVED_SQL, POST_STATS_SQL, accounts, engagement_received,
    post_stats, posts_per_owner)


def _owned_posts(net: Network) -> DataFrame:
    """Per-post counts of posts whose owner exists, with the owner's username."""
    owners = accounts(net).select(F.col("id").alias("user_id"), "username")
    return post_stats(net).join(owners, "user_id", "inner")


def post_engagement_rank(net: Network) -> DataFrame:
    """Dense rank of posts with at least one like and one comment, highest engagement first."""
    rows = (_owned_posts(net)
            .where((F.col("likers") > 0) & (F.col("commenters") > 0))
            .select("user_id", "username", "photo_id",
                    F.col("engagement").alias("total_engagement")))
    return dense_rank_desc(rows, "total_engagement", "engagement_rank").select(
        "user_id", "username", "photo_id", "total_engagement", "engagement_rank")


def avg_engagement_per_post(net: Network) -> DataFrame:
    """Per account: total engagement / posts, half-up to 2 places; 0 without posts."""
    er = engagement_received(net)
    return er.select("user_id", "username", F.coalesce(
        rounded_ratio("total_engagement", "posts", 2), F.lit(0.0)).alias("avg_engagement"))


def user_engagement_rank(net: Network) -> DataFrame:
    """Dense rank of every account by all-time engagement received (0 for no posts)."""
    er = engagement_received(net).select("user_id", "username", "total_engagement")
    return dense_rank_desc(er, "total_engagement", "engagement_rank")


def monthly_engagement_rank(net: Network) -> DataFrame:
    """Rank accounts within each calendar month of their posts by engagement those posts got."""
    monthly = (_owned_posts(net).where(F.col("created_at").isNotNull())
               .groupBy("user_id", "username",
                        F.year("created_at").cast("bigint").alias("year"),
                        F.month("created_at").cast("bigint").alias("month"))
               .agg(F.sum("engagement").cast("bigint").alias("total_engagement")))
    return dense_rank_desc(monthly, "total_engagement", "engagement_rank",
                           within=("year", "month")).select(
        "user_id", "username", "year", "month", "total_engagement", "engagement_rank")


def upload_summary(net: Network) -> DataFrame:
    """Per account: posts, distinct like pairs and distinct comments those posts received."""
    owners = posts_per_owner(net).withColumnRenamed("user_id", "id")
    joined = accounts(net).join(owners, "id", "left")
    return joined.select(
        F.col("id").alias("user_id"), "username",
        *[F.coalesce(F.col(src), F.lit(0)).cast("bigint").alias(dst) for src, dst in
          (("posts", "photo_uploads"), ("total_likes", "total_likes"),
           ("total_comments", "total_comments"))])


def engagement_by_upload_count(net: Network) -> DataFrame:
    """Per number of posts made: mean likes + comments received, rounded to a whole number."""
    return (upload_summary(net)
            .groupBy("photo_uploads")
            .agg(F.sum(F.col("total_likes") + F.col("total_comments")).alias("s"),
                 F.count("*").alias("n"))
            .select("photo_uploads", rounded_whole("s", "n").alias("average_engagement")))


def received_totals(net: Network, complete_only: bool = True) -> DataFrame:
    """Per account: likes, comments and tags summed over its posts.

    With ``complete_only`` only posts having a like, a comment and a tag count
    and owners of no such post are absent; otherwise every account appears.
    """
    if complete_only:
        rows = _owned_posts(net).where(
            (F.col("likers") > 0) & (F.col("comment_rows") > 0) & (F.col("tags") > 0))
        return (rows.groupBy("user_id", "username")
                .agg(F.sum("likers").cast("bigint").alias("likes"),
                     F.sum("comment_rows").cast("bigint").alias("comments"),
                     F.sum("tags").cast("bigint").alias("tags")))
    owners = posts_per_owner(net).withColumnRenamed("user_id", "id")
    return accounts(net).join(owners, "id", "left").select(
        F.col("id").alias("user_id"), "username",
        *[F.coalesce(F.col(src), F.lit(0)).cast("bigint").alias(dst) for src, dst in
          (("total_likes", "likes"), ("total_comments", "comments"), ("total_tags", "tags"))])


def received_totals_all_posts(net: Network) -> DataFrame:
    return received_totals(net, complete_only=False)


def engagement_by_post_hour(net: Network) -> DataFrame:
    """Per weekday (0 = Monday) and hour of the post time: posts and mean engagement per post.

    Shows when posting draws the most likes and comments; posts without a
    time are left out. Mean engagement is half-up to 2 places.
    """
    timed = post_stats(net).where(F.col("created_at").isNotNull())
    return (timed.groupBy(F.weekday("created_at").cast("bigint").alias("weekday"),
                          F.hour("created_at").cast("bigint").alias("hour"))
            .agg(F.count("*").alias("posts"), F.sum("engagement").alias("__e"))
            .select("weekday", "hour", F.col("posts").cast("bigint"),
                    rounded_ratio("__e", "posts", 2).alias("avg_engagement")))


_OWNED_SQL = f"""
SELECT s.*, a.username FROM ({POST_STATS_SQL}) s JOIN ({ACCOUNTS_SQL}) a ON a.id = s.user_id
"""

POST_ENGAGEMENT_RANK_SQL = f"""
WITH r AS (SELECT user_id, username, photo_id, engagement AS total_engagement
           FROM ({_OWNED_SQL}) WHERE likers > 0 AND commenters > 0)
SELECT user_id, username, photo_id, total_engagement,
       CAST(dense_rank() OVER (ORDER BY total_engagement DESC) AS BIGINT) AS engagement_rank
FROM r
"""

AVG_ENGAGEMENT_PER_POST_SQL = f"""
SELECT user_id, username,
       CASE WHEN posts = 0 THEN 0.0
            ELSE CAST((2 * 100 * total_engagement + posts) // (2 * posts) AS DOUBLE) / 100 END
       AS avg_engagement
FROM ({ENGAGEMENT_RECEIVED_SQL})
"""

USER_ENGAGEMENT_RANK_SQL = f"""
SELECT user_id, username, total_engagement,
       CAST(dense_rank() OVER (ORDER BY total_engagement DESC) AS BIGINT) AS engagement_rank
FROM ({ENGAGEMENT_RECEIVED_SQL})
"""

MONTHLY_ENGAGEMENT_RANK_SQL = f"""
WITH m AS (
  SELECT user_id, username, CAST(year(created_at) AS BIGINT) AS year,
         CAST(month(created_at) AS BIGINT) AS month, CAST(sum(engagement) AS BIGINT) AS total_engagement
  FROM ({_OWNED_SQL}) WHERE created_at IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT user_id, username, year, month, total_engagement,
       CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY total_engagement DESC) AS BIGINT)
       AS engagement_rank
FROM m
"""

UPLOAD_SUMMARY_SQL = f"""
WITH o AS (SELECT user_id, count(*) AS n, sum(likers) AS l, sum(comment_rows) AS c
           FROM ({POST_STATS_SQL}) GROUP BY user_id)
SELECT a.id AS user_id, a.username, CAST(coalesce(o.n, 0) AS BIGINT) AS photo_uploads,
       CAST(coalesce(o.l, 0) AS BIGINT) AS total_likes, CAST(coalesce(o.c, 0) AS BIGINT) AS total_comments
FROM ({ACCOUNTS_SQL}) a LEFT JOIN o ON o.user_id = a.id
"""

ENGAGEMENT_BY_UPLOAD_COUNT_SQL = f"""
SELECT photo_uploads,
       CAST((2 * sum(total_likes + total_comments) + count(*)) // (2 * count(*)) AS BIGINT)
       AS average_engagement
FROM ({UPLOAD_SUMMARY_SQL}) GROUP BY photo_uploads
"""

RECEIVED_TOTALS_SQL = f"""
SELECT user_id, username, CAST(sum(likers) AS BIGINT) AS likes,
       CAST(sum(comment_rows) AS BIGINT) AS comments, CAST(sum(tags) AS BIGINT) AS tags
FROM ({_OWNED_SQL}) WHERE likers > 0 AND comment_rows > 0 AND tags > 0
GROUP BY user_id, username
"""

RECEIVED_TOTALS_ALL_POSTS_SQL = f"""
WITH o AS (SELECT user_id, sum(likers) AS l, sum(comment_rows) AS c, sum(tags) AS t
           FROM ({POST_STATS_SQL}) GROUP BY user_id)
SELECT a.id AS user_id, a.username, CAST(coalesce(o.l, 0) AS BIGINT) AS likes,
       CAST(coalesce(o.c, 0) AS BIGINT) AS comments, CAST(coalesce(o.t, 0) AS BIGINT) AS tags
FROM ({ACCOUNTS_SQL}) a LEFT JOIN o ON o.user_id = a.id
"""

ENGAGEMENT_BY_POST_HOUR_SQL = f"""
SELECT CAST(isodow(created_at) - 1 AS BIGINT) AS weekday, CAST(hour(created_at) AS BIGINT) AS hour,
       CAST(count(*) AS BIGINT) AS posts,
       CAST((2 * 100 * sum(engagement) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_engagement
FROM ({POST_STATS_SQL}) WHERE created_at IS NOT NULL GROUP BY 1, 2
"""
