"""Signup-cohort analyses: engagement by (joining year, follower count),
monthly retention of signup cohorts, and the most used tags per joining
year of the posting account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.numeric import rounded_ratio, rounded_whole
from engagekit.network import Network
from engagekit.operators.measures import ACCOUNTS_SQL, FOLLOW_COUNTS_SQL, accounts, follow_counts, posts
from engagekit.operators.tags import cohort_tag_ranking


def _joining_years(net: Network) -> DataFrame:
    return accounts(net).select(F.col("id").alias("user_id"),
                                F.year("created_at").cast("bigint").alias("joining_year"))


def audience_per_owner(net: Network) -> DataFrame:
    """Per post owner: posts, distinct commenters and distinct likers across all its posts.

    Likes and comments meet the photos table itself, whose ids never repeat:
    Spark can split the join for a viral post, which it can't beside a
    grouped table.
    """
    def build() -> DataFrame:
        owned = net.photos.select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner"))
        post_count = posts(net).groupBy(F.col("user_id").alias("owner")).agg(F.count("*").alias("post_count"))

        def distinct_actors(facts: DataFrame, name: str) -> DataFrame:
            pairs = facts.select("photo_id", F.col("user_id").alias("actor")).distinct()
            return (pairs.join(owned, "photo_id", "inner")
                    .groupBy("owner").agg(F.count_distinct("actor").alias(name)))

        return (post_count.join(distinct_actors(net.comments, "commenters"), "owner", "left")
                .join(distinct_actors(net.likes, "likers"), "owner", "left")
                .select(F.col("owner").alias("user_id"), "post_count",
                        (F.coalesce("commenters", F.lit(0)) + F.coalesce("likers", F.lit(0)))
                        .alias("audience")))
    return net.shared("audience_per_owner", build)


def cohort_engagement(net: Network, require_follower: bool = True) -> DataFrame:
    """Accounts grouped by signup year and exact follower count.

    Reports user_count, avg_post (mean posts, whole number) and avg_engagement
    (mean audience = distinct commenters + distinct likers over all the
    account's posts, 2 places). With ``require_follower`` an account without
    followers counts 0 posts and 0 audience.
    """
    per_account = (_joining_years(net)
                   .join(follow_counts(net).select("user_id", "follower_count"), "user_id", "inner")
                   .join(audience_per_owner(net), "user_id", "left"))
    keep = F.col("follower_count") > 0 if require_follower else F.lit(True)
    per_account = per_account.select(
        "joining_year", "follower_count",
        F.when(keep, F.coalesce("post_count", F.lit(0))).otherwise(F.lit(0)).alias("post_count"),
        F.when(keep, F.coalesce("audience", F.lit(0))).otherwise(F.lit(0)).alias("audience"))
    return (per_account.groupBy("joining_year", "follower_count")
            .agg(F.count("*").alias("user_count"), F.sum("post_count").alias("__posts"),
                 F.sum("audience").alias("__audience"))
            .select("joining_year", "follower_count", F.col("user_count").cast("bigint"),
                    rounded_whole("__posts", "user_count").alias("avg_post"),
                    rounded_ratio("__audience", "user_count", 2).alias("avg_engagement")))


def cohort_engagement_all_users(net: Network) -> DataFrame:
    return cohort_engagement(net, require_follower=False)


def _month_index(ts: str) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def signup_retention(net: Network) -> DataFrame:
    """Share of each signup-month cohort active in each later month.

    An account belongs to the cohort of the month of its earliest signup
    time; it is active in a month when it liked, commented or posted then.
    One row per (cohort month, months since signup >= 0) with any active
    account: cohort_size, active_accounts and retention (4 places). Activity
    is reduced to distinct (account, month) pairs before the join, so a very
    active account is one row per month.
    """
    cohort = (accounts(net).where(F.col("created_at").isNotNull())
              .select(F.col("id").alias("user_id"), _month_index("created_at").alias("__signup")))
    sizes = cohort.groupBy("__signup").agg(F.count("*").alias("cohort_size"))
    acts = (net.likes.select("user_id", "created_at")
            .unionByName(net.comments.select("user_id", "created_at"))
            .unionByName(net.photos.select("user_id", "created_at"))
            .where(F.col("created_at").isNotNull())
            .select("user_id", _month_index("created_at").alias("__month")).distinct())
    active = (acts.join(cohort, "user_id", "inner")
              .where(F.col("__month") >= F.col("__signup"))
              .groupBy("__signup", (F.col("__month") - F.col("__signup")).alias("months_since_signup"))
              .agg(F.count("*").alias("active_accounts")))
    return (active.join(sizes, "__signup", "inner")
            .select((F.floor(F.col("__signup") / 12)).cast("bigint").alias("cohort_year"),
                    (F.pmod(F.col("__signup"), F.lit(12)) + 1).cast("bigint").alias("cohort_month"),
                    F.col("months_since_signup").cast("bigint"),
                    F.col("cohort_size").cast("bigint"), F.col("active_accounts").cast("bigint"),
                    rounded_ratio("active_accounts", "cohort_size", 4).alias("retention")))


def cohort_top_tags(net: Network, k: int = 5) -> DataFrame:
    """Per joining year of the posting account, tags in the top ``k`` dense ranks of use."""
    owned = posts(net).select(F.col("id").alias("photo_id"), "user_id")
    tags = net.tags.select(F.col("id").alias("tag_id"), "tag_name")
    uses = (net.photo_tags.select("photo_id", "tag_id").distinct()
            .join(owned, "photo_id", "inner")
            .join(_joining_years(net), "user_id", "inner")
            .join(tags, "tag_id", "inner")
            .groupBy("joining_year", "tag_name").agg(F.count("*").cast("bigint").alias("tag_uses")))
    return cohort_tag_ranking(uses, k).select("joining_year", "tag_name", "tag_uses")


def cohort_engagement_sql(require_follower: bool = True) -> str:
    """Reference SQL for ``cohort_engagement``."""
    keep = "f.follower_count > 0" if require_follower else "TRUE"
    return f"""
WITH a AS ({ACCOUNTS_SQL}), f AS ({FOLLOW_COUNTS_SQL}),
p AS (SELECT id, min(user_id) AS owner FROM photos GROUP BY id),
pc AS (SELECT owner, count(*) AS n FROM p GROUP BY owner),
cm AS (SELECT p.owner, count(DISTINCT c.user_id) AS n FROM comments c JOIN p ON p.id = c.photo_id GROUP BY 1),
lk AS (SELECT p.owner, count(DISTINCT l.user_id) AS n FROM likes l JOIN p ON p.id = l.photo_id GROUP BY 1),
u AS (SELECT CAST(year(a.created_at) AS BIGINT) AS joining_year, f.follower_count,
             CASE WHEN {keep} THEN coalesce(pc.n, 0) ELSE 0 END AS post_count,
             CASE WHEN {keep} THEN coalesce(cm.n, 0) + coalesce(lk.n, 0) ELSE 0 END AS audience
      FROM a JOIN f ON f.user_id = a.id LEFT JOIN pc ON pc.owner = a.id
      LEFT JOIN cm ON cm.owner = a.id LEFT JOIN lk ON lk.owner = a.id)
SELECT joining_year, follower_count, CAST(count(*) AS BIGINT) AS user_count,
       CAST((2 * sum(post_count) + count(*)) // (2 * count(*)) AS BIGINT) AS avg_post,
       CAST((2 * 100 * sum(audience) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_engagement
FROM u GROUP BY joining_year, follower_count
"""


COHORT_ENGAGEMENT_SQL = cohort_engagement_sql(True)
COHORT_ENGAGEMENT_ALL_USERS_SQL = cohort_engagement_sql(False)

COHORT_TOP_TAGS_SQL = f"""
WITH a AS ({ACCOUNTS_SQL}),
p AS (SELECT id, min(user_id) AS owner FROM photos GROUP BY id),
u AS (SELECT CAST(year(a.created_at) AS BIGINT) AS joining_year, t.tag_name, count(*) AS tag_uses
      FROM (SELECT DISTINCT photo_id, tag_id FROM photo_tags) pt
      JOIN p ON p.id = pt.photo_id JOIN a ON a.id = p.owner JOIN tags t ON t.id = pt.tag_id
      GROUP BY 1, 2),
r AS (SELECT *, dense_rank() OVER (PARTITION BY joining_year ORDER BY tag_uses DESC) AS rk FROM u)
SELECT joining_year, tag_name, CAST(tag_uses AS BIGINT) AS tag_uses FROM r WHERE rk <= 5
"""

SIGNUP_RETENTION_SQL = f"""
WITH c AS (SELECT id AS user_id, year(created_at) * 12 + month(created_at) - 1 AS s
           FROM ({ACCOUNTS_SQL}) WHERE created_at IS NOT NULL),
n AS (SELECT s, count(*) AS size FROM c GROUP BY s),
a AS (SELECT DISTINCT user_id, year(created_at) * 12 + month(created_at) - 1 AS m FROM (
        SELECT user_id, created_at FROM likes UNION ALL SELECT user_id, created_at FROM comments
        UNION ALL SELECT user_id, created_dat FROM photos) WHERE created_at IS NOT NULL),
r AS (SELECT c.s, a.m - c.s AS k, count(*) AS active FROM a JOIN c ON c.user_id = a.user_id
      WHERE a.m >= c.s GROUP BY 1, 2)
SELECT CAST(r.s // 12 AS BIGINT) AS cohort_year, CAST(r.s % 12 + 1 AS BIGINT) AS cohort_month,
       CAST(r.k AS BIGINT) AS months_since_signup, CAST(n.size AS BIGINT) AS cohort_size,
       CAST(r.active AS BIGINT) AS active_accounts,
       CAST((2 * 10000 * r.active + n.size) // (2 * n.size) AS DOUBLE) / 10000 AS retention
FROM r JOIN n ON n.s = r.s
"""
