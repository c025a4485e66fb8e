"""Account behaviour and targeting: activity, inactivity, bots, loyalty,
influencers, segments and ambassadors."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.bands import band_sql, segment_label
from engagekit.functions.numeric import rounded_ratio
from engagekit.functions.ranking import rank_distinct_desc, ties_at_max
from engagekit.functions.texts import plain
from engagekit.network import Network
from engagekit.operators.measures import (
    ACCOUNTS_SQL, ACTIVITY_GIVEN_SQL, ENGAGEMENT_RECEIVED_SQL, FOLLOW_COUNTS_SQL, accounts,
    activity_given, engagement_received, follow_counts, post_ids, posts, posts_commented_per_user,
    posts_liked_per_user)
from engagekit.session import fresh_location
from engagekit.sources.store import materialize

DEFAULT_ACTIVITY_BANDS = (150, 250)
DEFAULT_ENGAGEMENT_BANDS = (200, 300)


def _account_rows(net: Network) -> DataFrame:
    return accounts(net).select(F.col("id").alias("user_id"), "username")


def activity_profile(net: Network) -> DataFrame:
    """Per account: posts, distinct tags on its posts, distinct posts commented on and liked."""
    owned = posts(net).select(F.col("id").alias("photo_id"), "user_id")
    photos_posted = owned.groupBy("user_id").agg(F.count("*").alias("photos_posted"))
    tagging = net.photo_tags.select("photo_id", "tag_id").distinct()
    tags_used = (tagging.join(owned, "photo_id", "inner")
                 .groupBy("user_id").agg(F.count_distinct("tag_id").alias("tags_used")))
    commented = posts_commented_per_user(net).withColumnRenamed("posts_commented", "comments_made")
    liked = posts_liked_per_user(net).withColumnRenamed("posts_liked", "likes_done")
    joined = (_account_rows(net).join(photos_posted, "user_id", "left")
              .join(tags_used, "user_id", "left").join(commented, "user_id", "left")
              .join(liked, "user_id", "left"))
    return joined.select("user_id", "username", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
        for c in ("photos_posted", "tags_used", "comments_made", "likes_done")])


def never_liked(net: Network) -> DataFrame:
    """Accounts with no likes row at all."""
    likers = net.likes.select("user_id").distinct()
    return _account_rows(net).join(likers, "user_id", "left_anti")


def inactive_users(net: Network) -> DataFrame:
    """Accounts that never posted, however much they like or comment."""
    posters = net.photos.select("user_id").distinct()
    return _account_rows(net).join(posters, "user_id", "left_anti")


def activity_status(net: Network) -> DataFrame:
    """Every account with its post count and 'Active' (posted) or 'Inactive'."""
    counts = posts(net).groupBy("user_id").agg(F.count("*").alias("photos_posted"))
    joined = _account_rows(net).join(counts, "user_id", "left").select(
        "user_id", "username", F.coalesce("photos_posted", F.lit(0)).cast("bigint").alias("photos_posted"))
    return joined.withColumn(
        "status", F.when(F.col("photos_posted") > 0, F.lit("Active")).otherwise(F.lit("Inactive")))


def _covers_all_posts(net: Network, facts: DataFrame, raw: DataFrame, n_posts,
                      flag: str) -> DataFrame:
    """Per account id: whether ``facts`` holds a row for every existing post.

    A raw distinct count (no join) first keeps only accounts that touched at
    least as many post ids as exist, and one at least. There are no more of them than a
    post has such accounts on average, so they are broadcast. Only
    their rows, reduced to distinct (account, post) pairs so repeated rows
    cannot pile onto one post, are matched against the post list.
    """
    touched = F.col(raw.columns[1])
    candidates = raw.where((touched >= n_posts) & (touched > 0) & (n_posts > 0)).select("user_id")
    exact = (facts.select("user_id", "photo_id").join(F.broadcast(candidates), "user_id", "left_semi")
             .distinct()
             .join(post_ids(net), "photo_id", "left_semi")
             .groupBy("user_id").agg(F.count_distinct("photo_id").alias("__covered")))
    return (_account_rows(net).select("user_id").join(exact, "user_id", "left")
            .select("user_id", (F.coalesce("__covered", F.lit(0)) == n_posts).alias(flag)))


def bot_flags(net: Network) -> DataFrame:
    """Per account: is_bot = liked every post or commented on every post (all when no posts)."""
    def build() -> DataFrame:
        n_posts = post_ids(net).agg(F.count("*")).scalar()
        liked_all = _covers_all_posts(net, net.likes, posts_liked_per_user(net), n_posts, "liked_all")
        commented_all = _covers_all_posts(net, net.comments, posts_commented_per_user(net), n_posts,
                                          "commented_all")
        return (_account_rows(net).join(liked_all, "user_id", "inner")
                .join(commented_all, "user_id", "inner")
                .select("user_id", "username",
                        (F.col("liked_all") | F.col("commented_all")).alias("is_bot")))
    return net.shared("bot_flags", build)


def bot_users(net: Network) -> DataFrame:
    """Accounts that liked every post or commented on every post, their own included."""
    return bot_flags(net).where("is_bot").select("user_id", "username")


def engagement_and_activity(net: Network) -> DataFrame:
    return net.shared("engagement_and_activity", lambda: engagement_received(net).select(
        "user_id", "username", "posts", "total_engagement").join(
        activity_given(net).select("user_id", "total_activity"), "user_id", "inner"))


def loyal_users(net: Network, top_fraction: float = 0.15) -> DataFrame:
    """Non-bots in the top dense ranks of engagement received + activity given.

    Kept: rank <= top_fraction x (number of non-bots), compared in exact
    decimals; ties share ranks, so more than that share may be kept. The
    candidates are stored once; the head count and the ranks both come from
    one numbered score table (distinct scores with their account counts),
    and the accounts are then filtered by a semi-join on the admitted scores.
    """
    humans = bot_flags(net).where(~F.col("is_bot")).select("user_id")
    candidates = materialize(
        engagement_and_activity(net).join(humans, "user_id", "left_semi")
        .withColumn("__score", F.col("total_engagement") + F.col("total_activity")),
        fresh_location(net.spark, "loyal-candidates"))
    scores = candidates.groupBy("__score").agg(F.count("*").alias("__n"))
    ranked = rank_distinct_desc(scores, "__score", "__rank")
    head = ranked.agg(F.sum("__n")).scalar()
    # both sides in one explicit decimal type: a wider implicit type could round the cut-off
    limit = (head.cast("decimal(20,0)") * F.lit(Decimal(str(top_fraction)))).cast("decimal(30,10)")
    admitted = ranked.where(F.col("__rank").cast("decimal(30,10)") <= limit).select("__score")
    return (candidates.join(admitted, "__score", "left_semi")
            .select("user_id", "username", "total_engagement", "total_activity"))


def influencer_candidates(net: Network, k: int = 5) -> DataFrame:
    """Top ``k`` accounts by followers, then by engagement per follower (4 places, NULL for 0)."""
    rows = (follow_counts(net).select("user_id", "username", "follower_count")
            .join(engagement_received(net).select("user_id", "total_engagement"), "user_id", "inner")
            .select("user_id", "username", "follower_count",
                    rounded_ratio("total_engagement", "follower_count", 4).alias("avg_engagement_rate")))
    return rows.orderBy(F.col("follower_count").desc(), F.col("avg_engagement_rate").desc_nulls_last(),
                        F.col("user_id")).limit(k)


def user_segments(net: Network, activity: tuple[int, int] = DEFAULT_ACTIVITY_BANDS,
                  engagement: tuple[int, int] = DEFAULT_ENGAGEMENT_BANDS) -> DataFrame:
    """Every account (bots included) labelled by its activity and engagement bands."""
    return engagement_and_activity(net).select(
        "user_id", "username", "total_engagement", "total_activity",
        segment_label(F.col("total_activity"), F.col("total_engagement"), activity, engagement)
        .alias("user_category"))


def pasted_comments(net: Network) -> DataFrame:
    """Comment texts that one account put on more than one post, whatever their case and white space.

    One row per account and text: posts, and comments by distinct id. Texts
    that are NULL or blank are left out.
    """
    return (net.comments.select("user_id", plain(F.col("comment_text")).alias("comment_text"), "photo_id", "id")
            .where(F.col("comment_text") != "").groupBy("user_id", "comment_text")
            .agg(F.count_distinct("photo_id").alias("posts"), F.count_distinct("id").alias("comments"))
            .where(F.col("posts") > 1))


def brand_ambassadors(net: Network, k: int = 4) -> DataFrame:
    """Among accounts tied for most followers, the ``k`` with most engagement received."""
    leaders = ties_at_max(follow_counts(net).select("user_id", "username", "follower_count"),
                          "follower_count")
    rows = leaders.join(engagement_received(net).select("user_id", "total_engagement"), "user_id", "inner")
    return rows.orderBy(F.col("total_engagement").desc(), F.col("user_id")).limit(k)


def user_scorecard(net: Network) -> DataFrame:
    """One wide row per account: posting, engagement, activity, follow and bot measures."""
    measures = (engagement_and_activity(net)
                .join(follow_counts(net).select("user_id", "follower_count", "following_count"),
                      "user_id", "inner")
                .join(bot_flags(net).select("user_id", "is_bot"), "user_id", "inner"))
    return measures.select(
        "user_id", "username", "posts", "total_engagement", "total_activity",
        "follower_count", "following_count", "is_bot",
        (F.col("posts") == 0).alias("is_inactive"),
        segment_label(F.col("total_activity"), F.col("total_engagement"),
                      DEFAULT_ACTIVITY_BANDS, DEFAULT_ENGAGEMENT_BANDS).alias("user_category"))


ACTIVITY_PROFILE_SQL = f"""
WITH a AS ({ACCOUNTS_SQL}),
p AS (SELECT user_id, count(DISTINCT id) AS n FROM photos GROUP BY 1),
t AS (SELECT p.user_id, count(DISTINCT pt.tag_id) AS n FROM photo_tags pt
      JOIN (SELECT id, min(user_id) AS user_id FROM photos GROUP BY id) p ON p.id = pt.photo_id GROUP BY 1),
c AS (SELECT user_id, count(DISTINCT photo_id) AS n FROM comments GROUP BY 1),
l AS (SELECT user_id, count(DISTINCT photo_id) AS n FROM likes GROUP BY 1)
SELECT a.id AS user_id, a.username, CAST(coalesce(p.n, 0) AS BIGINT) AS photos_posted,
       CAST(coalesce(t.n, 0) AS BIGINT) AS tags_used, CAST(coalesce(c.n, 0) AS BIGINT) AS comments_made,
       CAST(coalesce(l.n, 0) AS BIGINT) AS likes_done
FROM a LEFT JOIN p ON p.user_id = a.id LEFT JOIN t ON t.user_id = a.id
LEFT JOIN c ON c.user_id = a.id LEFT JOIN l ON l.user_id = a.id
"""

NEVER_LIKED_SQL = f"""
SELECT a.id AS user_id, a.username FROM ({ACCOUNTS_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM likes l WHERE l.user_id = a.id)
"""

INACTIVE_USERS_SQL = f"""
SELECT a.id AS user_id, a.username FROM ({ACCOUNTS_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM photos p WHERE p.user_id = a.id)
"""

ACTIVITY_STATUS_SQL = f"""
WITH p AS (SELECT user_id, count(DISTINCT id) AS n FROM photos GROUP BY 1)
SELECT a.id AS user_id, a.username, CAST(coalesce(p.n, 0) AS BIGINT) AS photos_posted,
       CASE WHEN coalesce(p.n, 0) > 0 THEN 'Active' ELSE 'Inactive' END AS status
FROM ({ACCOUNTS_SQL}) a LEFT JOIN p ON p.user_id = a.id
"""

_BOT_FLAGS_SQL = f"""
WITH a AS ({ACCOUNTS_SQL}), p AS (SELECT DISTINCT id FROM photos),
n AS (SELECT count(*) AS n FROM p),
l AS (SELECT user_id, count(DISTINCT photo_id) AS k FROM likes WHERE photo_id IN (SELECT id FROM p) GROUP BY 1),
c AS (SELECT user_id, count(DISTINCT photo_id) AS k FROM comments WHERE photo_id IN (SELECT id FROM p) GROUP BY 1)
SELECT a.id AS user_id, a.username,
       (coalesce(l.k, 0) = n.n OR coalesce(c.k, 0) = n.n) AS is_bot
FROM a CROSS JOIN n LEFT JOIN l ON l.user_id = a.id LEFT JOIN c ON c.user_id = a.id
"""

BOT_USERS_SQL = f"SELECT user_id, username FROM ({_BOT_FLAGS_SQL}) WHERE is_bot"

_MEASURES_SQL = f"""
SELECT e.user_id, e.username, e.posts, e.total_engagement, g.total_activity
FROM ({ENGAGEMENT_RECEIVED_SQL}) e JOIN ({ACTIVITY_GIVEN_SQL}) g ON g.user_id = e.user_id
"""


def loyal_users_sql(top_fraction: float = 0.15) -> str:
    """Reference SQL for ``loyal_users`` at a given fraction."""
    return f"""
WITH m AS ({_MEASURES_SQL}),
c AS (SELECT m.* FROM m JOIN ({_BOT_FLAGS_SQL}) b ON b.user_id = m.user_id WHERE NOT b.is_bot),
r AS (SELECT c.*, dense_rank() OVER (ORDER BY total_engagement + total_activity DESC) AS rk,
             count(*) OVER () AS n FROM c)
SELECT user_id, username, total_engagement, total_activity FROM r
WHERE CAST(rk AS DECIMAL(38, 6)) <= CAST(n AS DECIMAL(38, 6)) * CAST('{top_fraction}' AS DECIMAL(38, 6))
"""


LOYAL_USERS_SQL = loyal_users_sql()

INFLUENCER_CANDIDATES_SQL = f"""
WITH f AS ({FOLLOW_COUNTS_SQL}), e AS ({ENGAGEMENT_RECEIVED_SQL}),
r AS (SELECT f.user_id, f.username, f.follower_count,
             CASE WHEN f.follower_count = 0 THEN NULL ELSE
               CAST((2 * 10000 * e.total_engagement + f.follower_count) // (2 * f.follower_count) AS DOUBLE)
               / 10000 END AS avg_engagement_rate
      FROM f JOIN e ON e.user_id = f.user_id)
SELECT * FROM r ORDER BY follower_count DESC, avg_engagement_rate DESC NULLS LAST, user_id LIMIT 5
"""


def user_segments_sql(activity: tuple[int, int] = DEFAULT_ACTIVITY_BANDS,
                      engagement: tuple[int, int] = DEFAULT_ENGAGEMENT_BANDS) -> str:
    """Reference SQL for ``user_segments`` at given bands."""
    return f"""
SELECT user_id, username, total_engagement, total_activity,
       {band_sql('total_activity', *activity)} || ' Activity ' ||
       {band_sql('total_engagement', *engagement)} || ' Engagement' AS user_category
FROM ({_MEASURES_SQL})
"""


USER_SEGMENTS_SQL = user_segments_sql()

BRAND_AMBASSADORS_SQL = f"""
WITH f AS ({FOLLOW_COUNTS_SQL}), e AS ({ENGAGEMENT_RECEIVED_SQL})
SELECT f.user_id, f.username, f.follower_count, e.total_engagement
FROM f JOIN e ON e.user_id = f.user_id
WHERE f.follower_count = (SELECT max(follower_count) FROM f)
ORDER BY e.total_engagement DESC, f.user_id LIMIT 4
"""

USER_SCORECARD_SQL = f"""
WITH m AS ({_MEASURES_SQL}), f AS ({FOLLOW_COUNTS_SQL}), b AS ({_BOT_FLAGS_SQL})
SELECT m.user_id, m.username, m.posts, m.total_engagement, m.total_activity, f.follower_count,
       f.following_count, b.is_bot, m.posts = 0 AS is_inactive,
       {band_sql('m.total_activity', *DEFAULT_ACTIVITY_BANDS)} || ' Activity ' ||
       {band_sql('m.total_engagement', *DEFAULT_ENGAGEMENT_BANDS)} || ' Engagement' AS user_category
FROM m JOIN f ON f.user_id = m.user_id JOIN b ON b.user_id = m.user_id
"""

PASTED_COMMENTS_SQL = r"""
WITH c AS (SELECT user_id, photo_id, id, trim(regexp_replace(lower(comment_text),
    '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS t FROM comments)
SELECT user_id, t AS comment_text, count(DISTINCT photo_id) AS posts, count(DISTINCT id) AS comments
FROM c WHERE t <> '' GROUP BY 1, 2 HAVING count(DISTINCT photo_id) > 1
"""
