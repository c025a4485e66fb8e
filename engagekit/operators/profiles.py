"""How accounts differ by what is known about them and about their posts:
age, location, gender, activity level and kinds of media."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.bands import band
from engagekit.functions.numeric import rounded_ratio
from engagekit.network import Network
from engagekit.operators.audience import DEFAULT_ACTIVITY_BANDS, engagement_and_activity
from engagekit.operators.measures import accounts, activity_given, posts
from engagekit.operators.posts import UPLOAD_SUMMARY_SQL, upload_summary
from engagekit.session import fresh_location
from engagekit.sources.store import materialize

LEVELS = ("No", "Low", "Moderate", "High")
MEDIA_TYPES = ("photo", "video", "reel")


def demographic_engagement(net: Network, profiles: DataFrame) -> DataFrame:
    """Mean activity and engagement by decade of age, by location and by gender.

    ``profiles`` has user_id, age, location and gender, one row per account;
    accounts without a profile, or without a value, are in the NULL group of
    a dimension. Each account takes part once in each of the three dimensions,
    all in one aggregation.
    """
    decade = (F.floor(F.col("age") / 10) * 10).cast("string")
    groups = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in (
        ("age", decade), ("location", F.col("location")), ("gender", F.col("gender")))])
    return (engagement_and_activity(net).select("user_id", "total_activity", "total_engagement")
            .join(profiles, "user_id", "left")
            .select("total_activity", "total_engagement", F.explode(groups).alias("group"))
            .groupBy("group.dimension", "group.value")
            .agg(F.count("*").alias("accounts"), F.sum("total_activity").alias("activity"),
                 F.sum("total_engagement").alias("engagement"))
            .select("dimension", "value", "accounts", rounded_ratio("activity", "accounts").alias("avg_activity"),
                    rounded_ratio("engagement", "accounts").alias("avg_engagement")))


def upload_engagement_correlation(net: Network) -> DataFrame:
    """Pearson's correlation, over all accounts, of posts made and likes and comments received.

    Made of exact whole sums, so that repeated runs agree; NULL if there are
    fewer than two accounts or one of the two measures is the same for all.
    """
    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value.cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")

    x, y = F.col("photo_uploads").cast("decimal(18,0)"), (F.col("total_likes") + F.col("total_comments")).cast("decimal(18,0)")
    sums = upload_summary(net).agg(F.count("*").alias("n"), total(x).alias("x"), total(y).alias("y"),
                                   total(x * x).alias("xx"), total(y * y).alias("yy"), total(x * y).alias("xy"))
    n = F.col("n").cast("decimal(38,0)")
    spread_x, spread_y = n * F.col("xx") - F.col("x") * F.col("x"), n * F.col("yy") - F.col("y") * F.col("y")
    together = n * F.col("xy") - F.col("x") * F.col("y")
    return sums.select(F.col("n").alias("accounts"), F.when(
        (spread_x > 0) & (spread_y > 0),
        together.cast("double") / F.sqrt(spread_x.cast("double")) / F.sqrt(spread_y.cast("double"))).alias("correlation"))


def content_type_by_activity(net: Network, media: DataFrame, types: Sequence[str] = MEDIA_TYPES,
                             bounds: tuple[int, int] = DEFAULT_ACTIVITY_BANDS) -> DataFrame:
    """What accounts of each activity level post, like and comment on, by type of media.

    ``media`` has photo_id and media_type, one row per post. Every level and
    type has a row. Actions are counted per post and level before they meet
    the posts, so that a viral post is four rows by then; levels are stored
    first, so that the join can split an account that likes very much.
    """
    levels = materialize(activity_given(net).select("user_id", band(F.col("total_activity"), *bounds).alias("activity_level")),
                         fresh_location(net.spark, "activity-levels"))
    typed = posts(net).select(F.col("id").alias("photo_id"), "user_id").join(media, "photo_id")

    def acted(facts: DataFrame, name: str) -> DataFrame:
        per_post = (facts.select("user_id", "photo_id").distinct().join(levels, "user_id")
                    .groupBy("photo_id", "activity_level").agg(F.count("*").alias("n")))
        return per_post.join(typed.select("photo_id", "media_type"), "photo_id").select(
            "activity_level", "media_type", F.lit(name).alias("measure"), "n")

    counted = (typed.join(levels, "user_id").select("activity_level", "media_type", F.lit("posts_made").alias("measure"),
                                                    F.lit(1).cast("bigint").alias("n"))
               .unionAll(acted(net.likes, "posts_liked")).unionAll(acted(net.comments, "posts_commented")))
    grid = net.spark.createDataFrame([(a, b) for a in LEVELS for b in types], "activity_level string, media_type string")
    measures = ("posts_made", "posts_liked", "posts_commented")
    totals = counted.groupBy("activity_level", "media_type").agg(
        *[F.sum(F.when(F.col("measure") == m, F.col("n"))).alias(m) for m in measures])
    return grid.join(totals, ["activity_level", "media_type"], "left").select(
        "activity_level", "media_type", *[F.coalesce(m, F.lit(0).cast("bigint")).alias(m) for m in measures])


def account_recency(net: Network) -> DataFrame:
    """Per account: first and last post, like or comment, days with one, and days silent since the latest of anyone."""
    acts = (net.photos.select("user_id", "created_at").unionAll(net.likes.select("user_id", "created_at"))
            .unionAll(net.comments.select("user_id", "created_at")).where(F.col("created_at").isNotNull()))
    # by day first, so that a very active account is one row per day
    days = acts.groupBy("user_id", F.to_date("created_at").alias("day")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    seen = days.groupBy("user_id").agg(F.min("first").alias("first_active_at"), F.max("last").alias("last_active_at"),
                                       F.count("*").alias("active_days"))
    latest = acts.agg(F.max(F.to_date("created_at"))).scalar()
    return accounts(net).select(F.col("id").alias("user_id")).join(seen, "user_id", "left").select(
        "user_id", "first_active_at", "last_active_at", F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        F.date_diff(latest, F.to_date("last_active_at")).cast("bigint").alias("silent_days"))


UPLOAD_ENGAGEMENT_CORRELATION_SQL = f"""
WITH s AS ({UPLOAD_SUMMARY_SQL})
SELECT count(*) AS accounts, CASE WHEN count(DISTINCT photo_uploads) > 1 AND count(DISTINCT total_likes + total_comments) > 1
       THEN corr(photo_uploads, total_likes + total_comments) END AS correlation FROM s
"""

ACCOUNT_RECENCY_SQL = """
WITH a AS (SELECT user_id, created_dat AS t FROM photos UNION ALL SELECT user_id, created_at FROM likes
           UNION ALL SELECT user_id, created_at FROM comments)
SELECT u.id AS user_id, min(a.t) AS first_active_at, max(a.t) AS last_active_at,
       count(DISTINCT CAST(a.t AS DATE)) AS active_days,
       date_diff('day', CAST(max(a.t) AS DATE), (SELECT CAST(max(t) AS DATE) FROM a)) AS silent_days
FROM (SELECT DISTINCT id FROM users) u LEFT JOIN a ON a.user_id = u.id AND a.t IS NOT NULL GROUP BY u.id
"""
