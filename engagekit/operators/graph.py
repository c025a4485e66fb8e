"""Follow-graph analyses: degree leaders and follow-backs.

The follow table is an edge list. Reciprocity is found with one aggregation
keyed by the unordered pair (least, greatest): each pair's two directions
land in the same group, so no self-join of the edge list is needed and a
celebrity followed by everyone spreads over as many groups as it has edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.ranking import ties_at_max
from engagekit.network import Network
from engagekit.operators.measures import FOLLOW_COUNTS_SQL, follow_counts


def most_followed(net: Network) -> DataFrame:
    """Accounts tied for the most distinct followers (all accounts tie at 0 with no edges)."""
    return ties_at_max(follow_counts(net).select("user_id", "username", "follower_count"),
                       "follower_count")


def most_following(net: Network) -> DataFrame:
    """Accounts tied for following the most distinct accounts."""
    return ties_at_max(follow_counts(net).select("user_id", "username", "following_count"),
                       "following_count")


def reciprocal_pairs(follows: DataFrame) -> DataFrame:
    """One row per unordered pair (lo < hi) with each direction's earliest time.

    Columns: lo, hi, lo_to_hi, hi_to_lo (earliest non-null follow time in that
    direction, NULL when the direction is absent or has only null times) and
    has_lo_to_hi / has_hi_to_lo (the direction exists at all).
    """
    edges = follows.where(F.col("follower_id") != F.col("followee_id"))
    up = F.col("follower_id") < F.col("followee_id")
    return (edges.groupBy(F.least("follower_id", "followee_id").alias("lo"),
                          F.greatest("follower_id", "followee_id").alias("hi"))
            .agg(F.min(F.when(up, F.col("created_at"))).alias("lo_to_hi"),
                 F.min(F.when(~up, F.col("created_at"))).alias("hi_to_lo"),
                 F.max(up).alias("has_lo_to_hi"),
                 F.max(~up).alias("has_hi_to_lo")))


def follow_backs(net: Network) -> DataFrame:
    """Pairs where ``user_id`` followed ``other_user_id`` back strictly after being followed.

    Each direction takes its earliest non-null time; equal times, missing
    times and self-follows give no row.
    """
    pairs = reciprocal_pairs(net.follows).where(
        F.col("lo_to_hi").isNotNull() & F.col("hi_to_lo").isNotNull()
        & (F.col("lo_to_hi") != F.col("hi_to_lo")))
    hi_back = F.col("hi_to_lo") > F.col("lo_to_hi")
    return pairs.select(
        F.when(hi_back, F.col("hi")).otherwise(F.col("lo")).alias("user_id"),
        F.when(hi_back, F.col("lo")).otherwise(F.col("hi")).alias("other_user_id"),
        F.least("lo_to_hi", "hi_to_lo").alias("followed_at"),
        F.greatest("lo_to_hi", "hi_to_lo").alias("followed_back_at"))


def follower_growth(net: Network) -> DataFrame:
    """Per followed account and month: new distinct followers and the running total.

    A follower counts in the month of its earliest non-null follow time
    towards the account (re-follows and repeats do not count again; edges
    with only null times and self-follows are left out). The running total
    is a window per account over its months, so even an account followed by
    everyone holds one row per month.
    """
    first = (net.follows.where(F.col("follower_id") != F.col("followee_id"))
             .groupBy("followee_id", "follower_id").agg(F.min("created_at").alias("t"))
             .where(F.col("t").isNotNull()))
    monthly = (first.groupBy(F.col("followee_id").alias("user_id"),
                             F.year("t").cast("bigint").alias("year"),
                             F.month("t").cast("bigint").alias("month"))
               .agg(F.count("*").alias("new_followers")))
    running = Window.partitionBy("user_id").orderBy("year", "month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.select("user_id", "year", "month", F.col("new_followers").cast("bigint"),
                          F.sum("new_followers").over(running).cast("bigint").alias("total_followers"))


MOST_FOLLOWED_SQL = f"""
WITH f AS ({FOLLOW_COUNTS_SQL})
SELECT user_id, username, follower_count FROM f WHERE follower_count = (SELECT max(follower_count) FROM f)
"""

MOST_FOLLOWING_SQL = f"""
WITH f AS ({FOLLOW_COUNTS_SQL})
SELECT user_id, username, following_count FROM f
WHERE following_count = (SELECT max(following_count) FROM f)
"""

FOLLOW_BACKS_SQL = """
WITH e AS (SELECT follower_id, followee_id, min(created_at) AS t FROM follows
           WHERE follower_id <> followee_id GROUP BY 1, 2)
SELECT a.followee_id AS user_id, a.follower_id AS other_user_id, a.t AS followed_at, b.t AS followed_back_at
FROM e a JOIN e b ON b.follower_id = a.followee_id AND b.followee_id = a.follower_id
WHERE a.t IS NOT NULL AND b.t IS NOT NULL AND b.t > a.t
"""

FOLLOWER_GROWTH_SQL = """
WITH e AS (SELECT followee_id, follower_id, min(created_at) AS t FROM follows
           WHERE follower_id <> followee_id GROUP BY 1, 2),
m AS (SELECT followee_id AS user_id, CAST(year(t) AS BIGINT) AS year, CAST(month(t) AS BIGINT) AS month,
             count(*) AS n FROM e WHERE t IS NOT NULL GROUP BY 1, 2, 3)
SELECT user_id, year, month, CAST(n AS BIGINT) AS new_followers,
       CAST(sum(n) OVER (PARTITION BY user_id ORDER BY year, month
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_followers
FROM m
"""
