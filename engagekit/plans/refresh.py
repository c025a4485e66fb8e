"""Refresh every engagement report from one snapshot of the tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from engagekit.network import Network
from engagekit.operators import audience, cohorts, graph, measures, posts, tags
from engagekit.sources.store import VersionedStore

# The analyses a refresh stores, each with its default parameters.
REPORTS: dict[str, Callable[[Network], DataFrame]] = {
    "post_stats": measures.post_stats,
    "engagement_received": measures.engagement_received,
    "activity_given": measures.activity_given,
    "follow_counts": measures.follow_counts,
    "post_engagement_rank": posts.post_engagement_rank,
    "avg_engagement_per_post": posts.avg_engagement_per_post,
    "user_engagement_rank": posts.user_engagement_rank,
    "monthly_engagement_rank": posts.monthly_engagement_rank,
    "upload_summary": posts.upload_summary,
    "engagement_by_upload_count": posts.engagement_by_upload_count,
    "received_totals": posts.received_totals,
    "avg_tags_per_post": tags.avg_tags_per_post,
    "categorize_tags": tags.categorize_tags,
    "user_interests": tags.user_interests,
    "best_tags_by_avg_likes": tags.best_tags_by_avg_likes,
    "top_tags": tags.top_tags,
    "underused_tags": tags.underused_tags,
    "most_followed": graph.most_followed,
    "most_following": graph.most_following,
    "follow_backs": graph.follow_backs,
    "activity_profile": audience.activity_profile,
    "never_liked": audience.never_liked,
    "inactive_users": audience.inactive_users,
    "bot_users": audience.bot_users,
    "loyal_users": audience.loyal_users,
    "influencer_candidates": audience.influencer_candidates,
    "user_segments": audience.user_segments,
    "brand_ambassadors": audience.brand_ambassadors,
    "cohort_engagement": cohorts.cohort_engagement,
    "cohort_top_tags": cohorts.cohort_top_tags,
}

# Shared frames stored once per refresh, in dependency order; the analyses
# then read these rows instead of recomputing the joins behind them.
PINNED: tuple[tuple[str, Callable[[Network], DataFrame]], ...] = (
    ("accounts", measures.accounts),
    ("posts", measures.posts),
    ("post_stats", measures.post_stats),
    ("posts_per_owner", measures.posts_per_owner),
    ("engagement_received", measures.engagement_received),
    ("activity_given", measures.activity_given),
    ("follow_counts", measures.follow_counts),
    ("bot_flags", audience.bot_flags),
)


def engagement_report_refresh(net: Network, out_root: str,
                              reports: dict[str, Callable[[Network], DataFrame]] | None = None,
                              parallel: int = 4) -> DataFrame:
    """Compute every report from one read of the tables and commit them together.

    All reports come from the same ``Network`` (one file listing per table,
    so one snapshot), with the shared per-post and per-account frames
    checkpointed once. The results become visible as one new version only
    after every report was written, so a failed run leaves the previous
    results current. Reports are written by ``parallel`` concurrent jobs.
    Returns (result_name, row_count).
    """
    reports = reports or REPORTS
    net.open_all()
    for key, build in PINNED:
        build(net)
        net.materialize_shared([key])
    observed = {}
    frames = {}
    for name, build in reports.items():
        seen = Observation(f"refresh_{name}")
        frames[name] = build(net).observe(seen, F.count(F.lit(1)).alias("rows"))
        observed[name] = seen
    VersionedStore(net.spark, out_root).commit(frames, parallel=parallel)
    counts = [(name, int(seen.get["rows"])) for name, seen in observed.items()]
    return net.spark.createDataFrame(counts, "result_name string, row_count bigint")


def stored_report(net: Network, out_root: str, name: str) -> DataFrame:
    """The latest committed result ``name`` of a refresh stored at ``out_root``."""
    return VersionedStore(net.spark, out_root).table(name)


def _report_sql() -> dict[str, str]:
    from engagekit.operators.audience import (
        ACTIVITY_PROFILE_SQL, BOT_USERS_SQL, BRAND_AMBASSADORS_SQL, INACTIVE_USERS_SQL,
        INFLUENCER_CANDIDATES_SQL, LOYAL_USERS_SQL, NEVER_LIKED_SQL, USER_SEGMENTS_SQL)
    from engagekit.operators.cohorts import COHORT_ENGAGEMENT_SQL, COHORT_TOP_TAGS_SQL
    from engagekit.operators.graph import FOLLOW_BACKS_SQL, MOST_FOLLOWED_SQL, MOST_FOLLOWING_SQL
    from engagekit.operators.measures import (
        ACTIVITY_GIVEN_SQL, ENGAGEMENT_RECEIVED_SQL, FOLLOW_COUNTS_SQL, POST_STATS_SQL)
    from engagekit.operators.posts import (
        AVG_ENGAGEMENT_PER_POST_SQL, ENGAGEMENT_BY_UPLOAD_COUNT_SQL, MONTHLY_ENGAGEMENT_RANK_SQL,
        POST_ENGAGEMENT_RANK_SQL, RECEIVED_TOTALS_SQL, UPLOAD_SUMMARY_SQL, USER_ENGAGEMENT_RANK_SQL)
    from engagekit.operators.tags import (
        AVG_TAGS_PER_POST_SQL, BEST_TAGS_BY_AVG_LIKES_SQL, CATEGORIZE_TAGS_SQL, TOP_TAGS_SQL,
        UNDERUSED_TAGS_SQL, USER_INTERESTS_SQL)
    return {
        "post_stats": POST_STATS_SQL, "engagement_received": ENGAGEMENT_RECEIVED_SQL,
        "activity_given": ACTIVITY_GIVEN_SQL, "follow_counts": FOLLOW_COUNTS_SQL,
        "post_engagement_rank": POST_ENGAGEMENT_RANK_SQL,
        "avg_engagement_per_post": AVG_ENGAGEMENT_PER_POST_SQL,
        "user_engagement_rank": USER_ENGAGEMENT_RANK_SQL,
        "monthly_engagement_rank": MONTHLY_ENGAGEMENT_RANK_SQL, "upload_summary": UPLOAD_SUMMARY_SQL,
        "engagement_by_upload_count": ENGAGEMENT_BY_UPLOAD_COUNT_SQL,
        "received_totals": RECEIVED_TOTALS_SQL, "avg_tags_per_post": AVG_TAGS_PER_POST_SQL,
        "categorize_tags": CATEGORIZE_TAGS_SQL, "user_interests": USER_INTERESTS_SQL,
        "best_tags_by_avg_likes": BEST_TAGS_BY_AVG_LIKES_SQL, "top_tags": TOP_TAGS_SQL,
        "underused_tags": UNDERUSED_TAGS_SQL, "most_followed": MOST_FOLLOWED_SQL,
        "most_following": MOST_FOLLOWING_SQL, "follow_backs": FOLLOW_BACKS_SQL,
        "activity_profile": ACTIVITY_PROFILE_SQL, "never_liked": NEVER_LIKED_SQL,
        "inactive_users": INACTIVE_USERS_SQL, "bot_users": BOT_USERS_SQL,
        "loyal_users": LOYAL_USERS_SQL, "influencer_candidates": INFLUENCER_CANDIDATES_SQL,
        "user_segments": USER_SEGMENTS_SQL, "brand_ambassadors": BRAND_AMBASSADORS_SQL,
        "cohort_engagement": COHORT_ENGAGEMENT_SQL, "cohort_top_tags": COHORT_TOP_TAGS_SQL,
    }


# Row counts of every stored report, stated with each report's reference SQL.
ENGAGEMENT_REPORT_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS result_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in _report_sql().items())
