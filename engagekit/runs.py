"""Ready-to-run analyses over a folder of raw exports.

Each function takes a session and the folder holding the network's tables
(``users.parquet``, ``photos.parquet``, ...), loads them under their declared
schemas and returns the analysis as a lazy DataFrame with default
parameters. They are thin: the work lives in ``engagekit.operators``,
``engagekit.plans`` and ``engagekit.streaming``, which take loaded frames.
Jobs that store tables write to a new folder under the session's
checkpoint root (``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.network import Network, load_network
from engagekit.operators import (
    approx, audience, campaigns, clusters, cohorts, graph, ingest, iterative, measures, posts, profiles, quality,
    recommend, tags, timing)
from engagekit.plans import audit, publish, refresh, upserts, valid
from engagekit.plans import ingest as plan_ingest
from engagekit.session import fresh_location
from engagekit.sources import contracts, loader
from engagekit.streaming import jobs as stream_jobs


def _over_tables(analysis: Callable[[Network], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The analysis with its default parameters, over a folder of exports."""
    @wraps(analysis)
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return analysis(load_network(spark, base_dir))
    return run


post_stats = _over_tables(measures.post_stats)
engagement_received = _over_tables(measures.engagement_received)
activity_given = _over_tables(measures.activity_given)
follow_counts = _over_tables(measures.follow_counts)
post_engagement_rank = _over_tables(posts.post_engagement_rank)
avg_engagement_per_post = _over_tables(posts.avg_engagement_per_post)
user_engagement_rank = _over_tables(posts.user_engagement_rank)
monthly_engagement_rank = _over_tables(posts.monthly_engagement_rank)
upload_summary = _over_tables(posts.upload_summary)
engagement_by_upload_count = _over_tables(posts.engagement_by_upload_count)
received_totals = _over_tables(posts.received_totals)
received_totals_all_posts = _over_tables(posts.received_totals_all_posts)
engagement_by_post_hour = _over_tables(posts.engagement_by_post_hour)
signup_retention = _over_tables(cohorts.signup_retention)
avg_tags_per_post = _over_tables(tags.avg_tags_per_post)
avg_tags_per_post_all_posts = _over_tables(tags.avg_tags_per_post_all_posts)
categorize_tags = _over_tables(tags.categorize_tags)
user_interests = _over_tables(tags.user_interests)
best_tags_by_avg_likes = _over_tables(tags.best_tags_by_avg_likes)
top_tags = _over_tables(tags.top_tags)
underused_tags = _over_tables(tags.underused_tags)
tag_engagement = _over_tables(tags.tag_engagement)
most_followed = _over_tables(graph.most_followed)
most_following = _over_tables(graph.most_following)
follow_backs = _over_tables(graph.follow_backs)
follower_growth = _over_tables(graph.follower_growth)
activity_profile = _over_tables(audience.activity_profile)
never_liked = _over_tables(audience.never_liked)
inactive_users = _over_tables(audience.inactive_users)
activity_status = _over_tables(audience.activity_status)
bot_users = _over_tables(audience.bot_users)
loyal_users = _over_tables(audience.loyal_users)
influencer_candidates = _over_tables(audience.influencer_candidates)
user_segments = _over_tables(audience.user_segments)
brand_ambassadors = _over_tables(audience.brand_ambassadors)
user_scorecard = _over_tables(audience.user_scorecard)
cohort_engagement = _over_tables(cohorts.cohort_engagement)
cohort_engagement_all_users = _over_tables(cohorts.cohort_engagement_all_users)
cohort_top_tags = _over_tables(cohorts.cohort_top_tags)
repeated_like_pairs = _over_tables(quality.repeated_like_pairs)
constraint_violations = _over_tables(quality.constraint_violations)
orphan_keys = _over_tables(quality.orphan_keys)
follower_pagerank = _over_tables(iterative.follower_pagerank)
mutual_follow_components = _over_tables(iterative.mutual_follow_components)
approx_post_likers = _over_tables(approx.approx_post_likers)
approx_engagement_quantiles = _over_tables(approx.approx_engagement_quantiles)
approx_monthly_active_accounts = _over_tables(approx.approx_monthly_active_accounts)
user_segment_clusters = _over_tables(clusters.user_segment_clusters)
follow_suggestions = _over_tables(recommend.follow_suggestions)
personal_post_picks = _over_tables(recommend.personal_post_picks)
campaign_reach_plan = _over_tables(campaigns.campaign_reach_plan)
related_tags = _over_tables(tags.related_tags)
trending_tags = _over_tables(tags.trending_tags)
upload_engagement_correlation = _over_tables(profiles.upload_engagement_correlation)
account_recency = _over_tables(profiles.account_recency)
pasted_comments = _over_tables(audience.pasted_comments)
activity_sessions = _over_tables(timing.activity_sessions)
coordinated_likers = _over_tables(timing.coordinated_likers)
influence_on_likes = _over_tables(timing.influence_on_likes)


def null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments rows with a null in any column."""
    return quality.null_rows(load_network(spark, base_dir).comments)


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fully repeated likes rows with their number of copies."""
    return quality.duplicate_rows(load_network(spark, base_dir).likes)


def clean_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The users table cleaned: required values present, one row per id."""
    return quality.clean_table(load_network(spark, base_dir).users, "users")


def load_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The photos export under its declared schema (created_dat read as created_at)."""
    return loader.load_table(spark, loader.table_path(base_dir, "photos"), "photos")


def assign_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments numbered 1..n by time (nulls last), then id."""
    comments = load_network(spark, base_dir).comments
    return ingest.assign_ids(comments, [F.col("created_at").asc_nulls_last(), F.col("id").asc()])


def ingest_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the eight exports as typed tables in a new folder under the checkpoint root."""
    return plan_ingest.ingest_raw_tables(spark, base_dir, fresh_location(spark, "ingest"))


def quality_audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.quality_audit_report(load_network(spark, base_dir), fresh_location(spark, "audit"))


def clean_tables_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish.clean_tables_publish(load_network(spark, base_dir), fresh_location(spark, "curated"))


def load_valid_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the valid and the rejected rows of the source tables; returns how many rows broke each rule."""
    return valid.load_valid_tables(load_network(spark, base_dir), fresh_location(spark, "valid"))


def engagement_report_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.engagement_report_refresh(load_network(spark, base_dir),
                                             fresh_location(spark, "reports"))


def _run_twice(start) -> None:
    """Run a stream to the end of its input, then restart it from its checkpoint."""
    for _ in range(2):
        start().awaitTermination()


def stream_ingest_likes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the likes export into a keyed likes table; returns the table after the stream."""
    where = fresh_location(spark, "stream-likes")
    source = loader.table_path(base_dir, "likes")
    _run_twice(lambda: stream_jobs.ingest_likes_stream(spark, source, f"{where}/table", f"{where}/state"))
    return upserts.likes_target(spark, f"{where}/table").table("likes")


def stream_ingest_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the comments export into a one-row-per-id table."""
    where = fresh_location(spark, "stream-comments")
    source = loader.table_path(base_dir, "comments")
    _run_twice(lambda: stream_jobs.ingest_comments_stream(spark, source, f"{where}/table",
                                                          f"{where}/state"))
    return spark.read.schema(contracts.COMMENTS.schema).parquet(f"{where}/table")


def stream_follow_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    where = fresh_location(spark, "stream-follows")
    source = loader.table_path(base_dir, "follows")
    _run_twice(lambda: stream_jobs.follow_counts_stream(spark, source, f"{where}/table",
                                                        f"{where}/state"))
    return stream_jobs.follow_counts_result(spark, f"{where}/table")


def stream_post_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    where = fresh_location(spark, "stream-engagement")
    photos = load_network(spark, base_dir).photos
    likes, comments = loader.table_path(base_dir, "likes"), loader.table_path(base_dir, "comments")
    _run_twice(lambda: stream_jobs.post_engagement_stream(
        spark, likes, comments, photos, f"{where}/table", f"{where}/state"))
    return stream_jobs.post_engagement_result(spark, photos, f"{where}/table")


def stream_viral_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the likes export and keep an alert for every post that draws ten likes within an hour."""
    where = fresh_location(spark, "stream-viral")
    source = loader.table_path(base_dir, "likes")
    _run_twice(lambda: stream_jobs.viral_posts_stream(spark, source, f"{where}/table", f"{where}/state"))
    return stream_jobs.viral_posts_result(spark, f"{where}/table")
