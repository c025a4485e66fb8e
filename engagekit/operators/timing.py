"""Who acts when: visits, accounts that like in step, and likes that follow another's."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.network import Network
from engagekit.session import fresh_location
from engagekit.sources.store import materialize


def dated_likes(likes: DataFrame) -> DataFrame:
    """(user_id, photo_id, at): each pair once, at its earliest known time; pairs without one are left out."""
    return likes.groupBy("user_id", "photo_id").agg(F.min("created_at").alias("at")).where(F.col("at").isNotNull())


def _seconds(n: int) -> Column:
    return F.make_dt_interval(secs=F.lit(n))


def activity_sessions(net: Network, gap_minutes: int = 30) -> DataFrame:
    """Visits of every account: posts, likes and comments at most ``gap_minutes`` apart, with start, end and counts.

    Exact copies of a row count once. Actions within one slice of
    ``gap_minutes`` always belong together, so they are added up before
    anything is put in order: even an account that never rests has no more
    rows to order than there are slices. The number of tasks follows that of
    the rows, so that none needs more memory as the tables grow.
    """
    kinds = {"posts": net.photos, "likes": net.likes, "comments": net.comments}
    tasks = 1 + sum(rows.count() for rows in kinds.values()) // 250_000
    actions = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        rows.where(F.col("created_at").isNotNull()).select("*", *[F.lit(int(k == kind)).alias(k) for k in kinds])
        for kind, rows in kinds.items()])
    slices = (actions.withColumn("slice", F.window("created_at", f"{gap_minutes} minutes")["start"])
              .repartition(tasks, "user_id", "slice").distinct().groupBy("user_id", "slice")
              .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"), *[F.sum(k).alias(k) for k in kinds])
              .drop("slice").repartition(tasks, "user_id"))
    begins = F.expr(f"""coalesce(first > lag(last) OVER (PARTITION BY user_id ORDER BY first)
                                         + make_dt_interval(0, 0, {gap_minutes}), true)""")
    numbered = slices.withColumn("begins", begins.cast("int")).withColumn(
        "session", F.expr("sum(begins) OVER (PARTITION BY user_id ORDER BY first)"))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        *[F.sum(k).cast("bigint").alias(k) for k in kinds]).drop("session")


def coordinated_likers(net: Network, seconds: int = 60, min_posts: int = 3) -> DataFrame:
    """Pairs of accounts that liked at least ``min_posts`` of the same posts at most ``seconds`` apart.

    Likes meet by post and slice of time, so a post's likes are compared
    with those of about the same moment only. Accounts with fewer likes than
    ``min_posts`` take no part.
    """
    where = fresh_location(net.spark, "coordinated-likers")
    likes = materialize(dated_likes(net.likes), f"{where}/likes")
    busy = likes.groupBy("user_id").count().where(F.col("count") >= min_posts).select("user_id")
    placed = likes.join(busy, "user_id", "left_semi").withColumn("slice", F.window("at", f"{seconds} seconds")["start"])
    earlier = placed.select(F.col("user_id").alias("a"), "photo_id", F.col("at").alias("at_a"),
                            F.explode(F.array("slice", F.col("slice") + _seconds(seconds))).alias("slice"))
    later = placed.select(F.col("user_id").alias("b"), "photo_id", F.col("at").alias("at_b"), "slice")
    in_order = (F.col("at_a") < F.col("at_b")) | ((F.col("at_a") == F.col("at_b")) & (F.col("a") < F.col("b")))
    pairs = materialize(
        earlier.join(later, ["photo_id", "slice"]).where(in_order & (F.col("at_b") <= F.col("at_a") + _seconds(seconds)))
        .groupBy(F.least("a", "b").alias("user_id"), F.greatest("a", "b").alias("other_user_id"))
        .agg(F.count("*").alias("posts_together")).where(F.col("posts_together") >= min_posts), f"{where}/pairs")
    return (pairs.join(likes.select("user_id", "photo_id"), "user_id")
            .join(likes.select(F.col("user_id").alias("other_user_id"), "photo_id"), ["other_user_id", "photo_id"])
            .groupBy("user_id", "other_user_id", "posts_together").agg(F.count("*").alias("posts_both")))


def influence_on_likes(net: Network) -> DataFrame:
    """Per account, the likes that it led and how many followers gave them.

    A like is led by an account that the liker already followed and that had
    liked the post before; of several, by the one that liked it last, then by
    the smaller id. To find what a follower and the followed account both
    liked, the shorter of their two lists is looked up in the longer one, so
    that an account that likes nearly everything costs no more than others.
    """
    where = fresh_location(net.spark, "led-likes")
    likes = materialize(dated_likes(net.likes), f"{where}/likes")
    lists = likes.groupBy("user_id").agg(F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    follows = (net.follows.where(F.col("follower_id") != F.col("followee_id"))
               .groupBy(F.col("follower_id").alias("user_id"), F.col("followee_id").alias("leader"))
               .agg(F.min("created_at").alias("since")).where(F.col("since").isNotNull()))
    leaders = lists.select(F.col("user_id").alias("leader"), F.col("n").alias("leader_n"), F.col("first").alias("led_from"))
    pairs = materialize(
        follows.join(lists, "user_id").join(leaders, "leader").where(F.greatest("since", "led_from") < F.col("last"))
        .select("user_id", "leader", "since", "last", (F.col("leader_n") < F.col("n")).alias("leader_likes_less")),
        f"{where}/pairs")
    led = likes.select(F.col("user_id").alias("leader"), "photo_id", F.col("at").alias("led_at"))
    of_leaders = pairs.where("leader_likes_less").join(led, "leader").where(F.col("led_at") < F.col("last"))
    of_followers = pairs.where("NOT leader_likes_less").join(likes, "user_id").where(F.col("since") < F.col("at"))
    columns = ["user_id", "photo_id", "leader", "since", "at", "led_at"]
    both = of_leaders.join(likes, ["user_id", "photo_id"]).select(columns).unionByName(
        of_followers.join(led, ["leader", "photo_id"]).select(columns))
    last = (both.where((F.col("since") < F.col("at")) & (F.col("led_at") < F.col("at"))).groupBy("user_id", "photo_id")
            .agg(F.max(F.struct("led_at", (-F.col("leader")).alias("minus"))).alias("last")))
    return last.groupBy((-F.col("last.minus")).alias("leader"), "user_id").agg(F.count("*").alias("n")).groupBy(
        F.col("leader").alias("user_id")).agg(F.sum("n").alias("likes_led"), F.count("*").alias("followers_led"))


def viral_posts(likes: DataFrame, min_likes: int = 10, tasks: int | None = None) -> DataFrame:
    """Posts with a like that was at least the ``min_likes``-th within an hour: photo_id, viral_at and peak_likes.

    ``likes`` is made by ``dated_likes``. An hour's likes are put in order
    together with those of the hour before, never all likes of a post, and
    in ``tasks`` tasks, if given.
    """
    hour = F.window("at", "1 hour")["start"]
    placed = likes.select("photo_id", "at", hour.alias("own")).select(
        "*", F.explode(F.array("own", F.col("own") + _seconds(3600))).alias("hour"))
    if tasks:
        placed = placed.repartition(tasks, "photo_id", "hour")
    recent = placed.withColumn("recent", F.expr("""count(*) OVER (PARTITION BY photo_id, hour ORDER BY at
        RANGE BETWEEN INTERVAL '59:59.999999' MINUTE TO SECOND PRECEDING AND CURRENT ROW)"""))
    return (recent.where(F.col("own") == F.col("hour")).groupBy("photo_id")
            .agg(F.min(F.when(F.col("recent") >= min_likes, F.col("at"))).alias("viral_at"), F.max("recent").alias("peak_likes"))
            .where(F.col("peak_likes") >= min_likes))


_DATED_LIKES_SQL = """l AS (SELECT user_id, photo_id, min(created_at) AS t FROM likes GROUP BY 1, 2 HAVING min(created_at) IS NOT NULL)"""

ACTIVITY_SESSIONS_SQL = """
WITH a AS (SELECT user_id, created_dat AS t, 'p' AS k FROM (SELECT DISTINCT * FROM photos)
           UNION ALL SELECT user_id, created_at, 'l' FROM (SELECT DISTINCT * FROM likes)
           UNION ALL SELECT user_id, created_at, 'c' FROM (SELECT DISTINCT * FROM comments)),
b AS (SELECT *, coalesce(t > lag(t) OVER (PARTITION BY user_id ORDER BY t) + INTERVAL 30 MINUTE, true) AS new FROM a WHERE t IS NOT NULL),
s AS (SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS session FROM b)
SELECT user_id, min(t) AS started_at, max(t) AS ended_at, count(*) FILTER (k = 'p') AS posts,
       count(*) FILTER (k = 'l') AS likes, count(*) FILTER (k = 'c') AS comments
FROM s GROUP BY user_id, session
"""

COORDINATED_LIKERS_SQL = f"""
WITH {_DATED_LIKES_SQL}
SELECT a.user_id, b.user_id AS other_user_id,
       count(*) FILTER (a.t <= b.t + INTERVAL 60 SECOND AND b.t <= a.t + INTERVAL 60 SECOND) AS posts_together, count(*) AS posts_both
FROM l a JOIN l b ON a.photo_id = b.photo_id AND a.user_id < b.user_id GROUP BY 1, 2 HAVING posts_together >= 3
"""

INFLUENCE_ON_LIKES_SQL = f"""
WITH {_DATED_LIKES_SQL},
f AS (SELECT follower_id AS u, followee_id AS w, min(created_at) AS t FROM follows WHERE follower_id <> followee_id
      GROUP BY 1, 2 HAVING min(created_at) IS NOT NULL),
c AS (SELECT l.user_id AS u, f.w, row_number() OVER (PARTITION BY l.user_id, l.photo_id ORDER BY x.t DESC, f.w) AS r
      FROM l JOIN f ON f.u = l.user_id AND f.t < l.t JOIN l x ON x.user_id = f.w AND x.photo_id = l.photo_id AND x.t < l.t)
SELECT w AS user_id, count(*) AS likes_led, count(DISTINCT u) AS followers_led FROM c WHERE r = 1 GROUP BY 1
"""

VIRAL_POSTS_SQL = f"""
WITH {_DATED_LIKES_SQL},
n AS (SELECT photo_id, t, count(*) OVER (PARTITION BY photo_id ORDER BY t RANGE BETWEEN
      INTERVAL '59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW) AS recent FROM l)
SELECT photo_id, min(t) FILTER (recent >= 10) AS viral_at, max(recent) AS peak_likes FROM n GROUP BY 1 HAVING max(recent) >= 10
"""
