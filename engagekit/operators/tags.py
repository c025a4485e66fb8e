"""Hashtag analyses: tag density, categories, interests and tag rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.numeric import ratio_key, rounded_ratio
from engagekit.functions.ranking import dense_rank_desc
from engagekit.functions.texts import lower_each
from engagekit.network import Network
from engagekit.operators.measures import (
    POST_STATS_SQL, likers_per_post, post_ids, post_stats, posts, tags_per_post)


def avg_tags_per_post(net: Network, include_untagged: bool = False) -> DataFrame:
    """Mean distinct tags per post, half-up to 2 places; one row, NULL on empty input.

    By default only posts that carry a tag are averaged (any post id present
    in photo_tags); ``include_untagged`` averages over every post instead,
    untagged ones counting 0 and tag rows of unknown posts ignored.
    """
    counts = tags_per_post(net)
    if include_untagged:
        counts = post_ids(net).join(counts, "photo_id", "left").select(
            F.coalesce("tags", F.lit(0)).alias("tags"))
    return counts.agg(rounded_ratio(F.sum("tags"), F.count("*"), 2).alias("avg_tag_per_post"))


def avg_tags_per_post_all_posts(net: Network) -> DataFrame:
    return avg_tags_per_post(net, include_untagged=True)


def _distinct_tagging(net: Network) -> DataFrame:
    return net.shared("tagging", lambda: net.photo_tags.select("photo_id", "tag_id").distinct())


def categorize_tags(net: Network, categories: DataFrame | None = None) -> DataFrame:
    """Each tags row with its category, matched on lower-cased names; NULL when unmapped."""
    categories = categories if categories is not None else net.tag_categories
    lookup = categories.groupBy(lower_each(F.col("tag_name")).alias("__name")).agg(
        F.min("tag_category").alias("tag_category"))
    return (net.tags.join(lookup, lower_each(F.col("tag_name")) == lookup["__name"], "left")
            .select(F.col("id").alias("tag_id"), "tag_name", "tag_category"))


def post_categories(net: Network, categories: DataFrame | None = None) -> DataFrame:
    """(photo_id, tag_category, n): how many tags of each category a post carries; unmapped tags form a NULL category."""
    known = categorize_tags(net, categories).select("tag_id", "tag_category")
    return (_distinct_tagging(net).join(known, "tag_id", "inner")
            .groupBy("photo_id", "tag_category").agg(F.count("*").alias("n")))


def interest_counts(net: Network, categories: DataFrame | None = None) -> DataFrame:
    """Per account and category, ``likes_done``: each distinct like pair counts once per tag of the post in it.

    Tag counts are reduced to one row per (post, category) before meeting the
    likes, so the big join emits one row per like and category.
    """
    likes = net.likes.select("user_id", "photo_id").distinct()
    return (likes.join(post_categories(net, categories), "photo_id", "inner")
            .groupBy("user_id", "tag_category").agg(F.sum("n").cast("bigint").alias("likes_done")))


def user_interests(net: Network, categories: DataFrame | None = None, k: int = 3) -> DataFrame:
    """Per account, the categories of the posts it liked, keeping dense ranks up to ``k``."""
    window = Window.partitionBy("user_id").orderBy(F.col("likes_done").desc())
    return (interest_counts(net, categories).withColumn("__r", F.dense_rank().over(window))
            .where(F.col("__r") <= k).select("user_id", "tag_category", "likes_done"))


def best_tags_by_avg_likes(net: Network) -> DataFrame:
    """Tags tied for the highest mean distinct likers over their liked posts.

    Means are compared as exact fractions; the winning key is a scalar
    subquery over the per-tag rows.
    """
    liked = likers_per_post(net).where(F.col("likers") > 0)
    tags = net.tags.select(F.col("id").alias("tag_id"), "tag_name")
    per_tag = (_distinct_tagging(net).join(liked, "photo_id", "inner")
               .join(tags.select("tag_id"), "tag_id", "left_semi")
               .groupBy("tag_id").agg(F.sum("likers").alias("s"), F.count("*").alias("n"))
               .withColumn("__key", ratio_key("s", "n")))
    best = per_tag.agg(F.max("__key")).scalar()
    winners = per_tag.where(F.col("__key") == best)
    return tags.join(winners.select("tag_id"), "tag_id", "left_semi")


def tag_use(net: Network) -> DataFrame:
    """Per tag id present in photo_tags: distinct (post, tag) pairs."""
    return _distinct_tagging(net).groupBy("tag_id").agg(F.count("*").alias("total_used"))


def top_tags(net: Network, k: int = 5) -> DataFrame:
    """The ``k`` most used tags (ties to the smaller id); unused and unknown tags excluded."""
    tags = net.tags.select(F.col("id").alias("tag_id"), "tag_name")
    used = tags.join(tag_use(net), "tag_id", "inner")
    return (used.orderBy(F.col("total_used").desc(), F.col("tag_id")).limit(k)
            .select("tag_name", F.col("total_used").cast("bigint")))


def underused_tags(net: Network, k: int = 5) -> DataFrame:
    """The ``k`` least used tags, unused ones counting 0 (ties to the smaller id)."""
    tags = net.tags.select(F.col("id").alias("tag_id"), "tag_name")
    counted = tags.join(tag_use(net), "tag_id", "left").select(
        "tag_id", "tag_name", F.coalesce("total_used", F.lit(0)).cast("bigint").alias("total_used"))
    return (counted.orderBy(F.col("total_used"), F.col("tag_id")).limit(k)
            .select("tag_name", "total_used"))


def tag_engagement(net: Network) -> DataFrame:
    """Per tag: posts carrying it, their summed engagement and mean engagement per post.

    Answers which topics draw engagement (distinct likers + distinct
    commenters per post), where ``top_tags`` only counts use. Every tag
    appears; a tag on no existing post has 0 posts and a NULL mean.
    """
    tags = net.tags.select(F.col("id").alias("tag_id"), "tag_name")
    per_tag = (_distinct_tagging(net)
               .join(post_stats(net).select("photo_id", "engagement"), "photo_id", "inner")
               .groupBy("tag_id").agg(F.count("*").alias("posts"),
                                      F.sum("engagement").alias("total_engagement")))
    return (tags.join(per_tag, "tag_id", "left")
            .select("tag_id", "tag_name",
                    F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
                    F.coalesce("total_engagement", F.lit(0)).cast("bigint").alias("total_engagement"),
                    rounded_ratio("total_engagement", "posts", 2).alias("avg_engagement")))


def related_tags(net: Network, k: int = 5) -> DataFrame:
    """Per tag, the ``k`` others that share most of their posts with it.

    similarity is posts_together / posts with at least one of the two; it is
    compared as an exact fraction, ties going to the smaller id. Each pair is
    counted once, by the smaller tag, and turned round afterwards.
    """
    tagging = _distinct_tagging(net).join(net.tags.select(F.col("id").alias("tag_id")), "tag_id", "left_semi")
    posts = tagging.groupBy("tag_id").agg(F.count("*").alias("posts"))
    one, two = (tagging.select("photo_id", F.col("tag_id").alias(c)) for c in "ab")
    pairs = one.join(two, (one["photo_id"] == two["photo_id"]) & (F.col("a") < F.col("b"))).groupBy("a", "b").agg(
        F.count("*").alias("posts_together"))
    compared = (pairs.join(posts.select(F.col("tag_id").alias("a"), F.col("posts").alias("posts_a")), "a")
                .join(posts.select(F.col("tag_id").alias("b"), F.col("posts").alias("posts_b")), "b")
                .withColumn("either", F.col("posts_a") + F.col("posts_b") - F.col("posts_together"))
                .select("posts_together", "either", F.explode(F.array(
                    F.struct(F.col("a").alias("tag_id"), F.col("b").alias("related_tag_id")),
                    F.struct(F.col("b").alias("tag_id"), F.col("a").alias("related_tag_id")))).alias("pair"))
                .select("pair.*", "posts_together", "either"))
    closest = Window.partitionBy("tag_id").orderBy(ratio_key("posts_together", "either").desc(), "related_tag_id")
    return compared.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= k).select(
        "tag_id", "related_tag_id", "posts_together", (F.col("posts_together") / F.col("either")).alias("similarity"))


def trending_tags(net: Network, k: int = 10) -> DataFrame:
    """Per month, the ``k`` tags whose use grew most over the calendar month before.

    Every month's uses are also counted as the previous uses of the next one,
    so one aggregation compares months, and a month without uses counts 0.
    """
    dated = posts(net).where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("photo_id"), (F.year("created_at") * 12 + F.month("created_at") - 1).alias("at"))
    counted = _distinct_tagging(net).join(dated, "photo_id").groupBy("at", "tag_id").agg(F.count("*").alias("n"))
    both = counted.select("tag_id", F.explode(F.array(
        F.struct(F.col("at"), F.col("n").alias("uses"), F.lit(0).cast("bigint").alias("previous")),
        F.struct((F.col("at") + 1).alias("at"), F.lit(0).cast("bigint").alias("uses"), F.col("n").alias("previous"))
    )).alias("month")).select("tag_id", "month.*").groupBy("at", "tag_id").agg(
        F.sum("uses").alias("uses"), F.sum("previous").alias("previous_uses"))
    growth = F.col("uses") - F.col("previous_uses")
    most = Window.partitionBy("at").orderBy(growth.desc(), "tag_id")
    return (both.where(growth > 0).join(net.tags.select(F.col("id").alias("tag_id"), "tag_name"), "tag_id")
            .withColumn("place", F.row_number().over(most)).where(F.col("place") <= k)
            .select(F.floor(F.col("at") / 12).alias("year"), (F.col("at") % 12 + 1).cast("bigint").alias("month"),
                    "tag_id", "tag_name", "uses", "previous_uses"))


def cohort_tag_ranking(uses: DataFrame, k: int) -> DataFrame:
    """Keep (joining_year, tag_name) rows in the top ``k`` dense ranks of tag_uses per year."""
    ranked = dense_rank_desc(uses, "tag_uses", "__r", within=("joining_year",))
    return ranked.where(F.col("__r") <= k).drop("__r")


AVG_TAGS_PER_POST_SQL = """
WITH c AS (SELECT photo_id, count(DISTINCT tag_id) AS n FROM photo_tags GROUP BY photo_id)
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST((2 * 100 * sum(n) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END
       AS avg_tag_per_post
FROM c
"""

AVG_TAGS_PER_POST_ALL_POSTS_SQL = """
WITH p AS (SELECT DISTINCT id FROM photos),
c AS (SELECT photo_id, count(DISTINCT tag_id) AS n FROM photo_tags GROUP BY photo_id),
j AS (SELECT coalesce(c.n, 0) AS n FROM p LEFT JOIN c ON c.photo_id = p.id)
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST((2 * 100 * sum(n) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END
       AS avg_tag_per_post
FROM j
"""

CATEGORIZE_TAGS_SQL = """
SELECT t.id AS tag_id, t.tag_name, c.tag_category
FROM tags t LEFT JOIN (SELECT lower(tag_name) AS k, min(tag_category) AS tag_category
                       FROM tag_categories GROUP BY 1) c ON c.k = lower(t.tag_name)
"""

USER_INTERESTS_SQL = f"""
WITH cat AS ({CATEGORIZE_TAGS_SQL}),
l AS (SELECT DISTINCT user_id, photo_id FROM likes),
pt AS (SELECT DISTINCT photo_id, tag_id FROM photo_tags),
m AS (SELECT l.user_id, cat.tag_category, count(*) AS likes_done
      FROM l JOIN pt ON pt.photo_id = l.photo_id JOIN cat ON cat.tag_id = pt.tag_id
      GROUP BY 1, 2),
r AS (SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY likes_done DESC) AS rk FROM m)
SELECT user_id, tag_category, CAST(likes_done AS BIGINT) AS likes_done FROM r WHERE rk <= 3
"""

BEST_TAGS_BY_AVG_LIKES_SQL = """
WITH l AS (SELECT photo_id, count(DISTINCT user_id) AS likers FROM likes GROUP BY photo_id),
pt AS (SELECT DISTINCT photo_id, tag_id FROM photo_tags),
s AS (SELECT pt.tag_id, sum(l.likers) AS s, count(*) AS n FROM pt JOIN l ON l.photo_id = pt.photo_id
      WHERE pt.tag_id IN (SELECT id FROM tags) GROUP BY pt.tag_id),
w AS (SELECT a.tag_id FROM s a WHERE NOT EXISTS (
        SELECT 1 FROM s b WHERE CAST(b.s AS HUGEINT) * a.n > CAST(a.s AS HUGEINT) * b.n))
SELECT t.id AS tag_id, t.tag_name FROM tags t WHERE t.id IN (SELECT tag_id FROM w)
"""

TOP_TAGS_SQL = """
WITH u AS (SELECT tag_id, count(*) AS total_used FROM (SELECT DISTINCT photo_id, tag_id FROM photo_tags)
           GROUP BY tag_id)
SELECT t.tag_name, CAST(u.total_used AS BIGINT) AS total_used
FROM tags t JOIN u ON u.tag_id = t.id ORDER BY u.total_used DESC, t.id LIMIT 5
"""

UNDERUSED_TAGS_SQL = """
WITH u AS (SELECT tag_id, count(*) AS total_used FROM (SELECT DISTINCT photo_id, tag_id FROM photo_tags)
           GROUP BY tag_id)
SELECT t.tag_name, CAST(coalesce(u.total_used, 0) AS BIGINT) AS total_used
FROM tags t LEFT JOIN u ON u.tag_id = t.id ORDER BY coalesce(u.total_used, 0), t.id LIMIT 5
"""

TAG_ENGAGEMENT_SQL = f"""
WITH s AS ({POST_STATS_SQL}),
u AS (SELECT pt.tag_id, count(*) AS posts, sum(s.engagement) AS e
      FROM (SELECT DISTINCT photo_id, tag_id FROM photo_tags) pt JOIN s ON s.photo_id = pt.photo_id
      GROUP BY pt.tag_id)
SELECT t.id AS tag_id, t.tag_name, CAST(coalesce(u.posts, 0) AS BIGINT) AS posts,
       CAST(coalesce(u.e, 0) AS BIGINT) AS total_engagement,
       CASE WHEN coalesce(u.posts, 0) = 0 THEN NULL
            ELSE CAST((2 * 100 * u.e + u.posts) // (2 * u.posts) AS DOUBLE) / 100 END AS avg_engagement
FROM tags t LEFT JOIN u ON u.tag_id = t.id
"""

RELATED_TAGS_SQL = """
WITH pt AS (SELECT DISTINCT photo_id, tag_id FROM photo_tags WHERE tag_id IN (SELECT id FROM tags)),
n AS (SELECT tag_id, count(*) AS n FROM pt GROUP BY 1),
m AS (SELECT a.tag_id, b.tag_id AS related_tag_id, count(*) AS c FROM pt a JOIN pt b ON b.photo_id = a.photo_id
      WHERE a.tag_id <> b.tag_id GROUP BY 1, 2),
s AS (SELECT m.*, x.n + y.n - m.c AS u FROM m JOIN n x ON x.tag_id = m.tag_id JOIN n y ON y.tag_id = m.related_tag_id),
r AS (SELECT s.tag_id, s.related_tag_id, s.c, s.u, count(t.tag_id) AS better FROM s LEFT JOIN s t ON t.tag_id = s.tag_id
      AND (t.c * s.u > s.c * t.u OR t.c * s.u = s.c * t.u AND t.related_tag_id < s.related_tag_id) GROUP BY 1, 2, 3, 4)
SELECT tag_id, related_tag_id, CAST(c AS BIGINT) AS posts_together, c / u AS similarity FROM r WHERE better < 5
"""

TRENDING_TAGS_SQL = """
WITH u AS (SELECT date_trunc('month', p.created_dat) AS m, pt.tag_id, count(*) AS n
           FROM (SELECT DISTINCT photo_id, tag_id FROM photo_tags) pt JOIN photos p ON p.id = pt.photo_id
           WHERE p.created_dat IS NOT NULL AND pt.tag_id IN (SELECT id FROM tags) GROUP BY 1, 2),
c AS (SELECT u.m, u.tag_id, u.n, coalesce(v.n, 0) AS before FROM u
      LEFT JOIN u v ON v.tag_id = u.tag_id AND v.m = u.m - INTERVAL 1 MONTH),
r AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY n - before DESC, tag_id) AS place FROM c WHERE n > before)
SELECT CAST(year(r.m) AS BIGINT) AS year, CAST(month(r.m) AS BIGINT) AS month, r.tag_id, t.tag_name,
       CAST(r.n AS BIGINT) AS uses, CAST(r.before AS BIGINT) AS previous_uses
FROM r JOIN tags t ON t.id = r.tag_id WHERE place <= 10
"""
