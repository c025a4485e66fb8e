"""Every analysis with a reference SQL statement gives the same rows as
DuckDB running that statement over the raw tables (clean and odd data)."""

from __future__ import annotations

import pytest

from engagekit.network import load_network
from engagekit.operators import audience, cohorts, graph, measures, posts, profiles, recommend, tags, timing
from tests.support import assert_same_rows, data_dir, duck, rows_of, sql_rows

CASES = {
    "post_stats": (measures.post_stats, measures.POST_STATS_SQL),
    "engagement_received": (measures.engagement_received, measures.ENGAGEMENT_RECEIVED_SQL),
    "activity_given": (measures.activity_given, measures.ACTIVITY_GIVEN_SQL),
    "follow_counts": (measures.follow_counts, measures.FOLLOW_COUNTS_SQL),
    "post_engagement_rank": (posts.post_engagement_rank, posts.POST_ENGAGEMENT_RANK_SQL),
    "avg_engagement_per_post": (posts.avg_engagement_per_post, posts.AVG_ENGAGEMENT_PER_POST_SQL),
    "user_engagement_rank": (posts.user_engagement_rank, posts.USER_ENGAGEMENT_RANK_SQL),
    "monthly_engagement_rank": (posts.monthly_engagement_rank, posts.MONTHLY_ENGAGEMENT_RANK_SQL),
    "upload_summary": (posts.upload_summary, posts.UPLOAD_SUMMARY_SQL),
    "engagement_by_upload_count": (posts.engagement_by_upload_count,
                                   posts.ENGAGEMENT_BY_UPLOAD_COUNT_SQL),
    "received_totals": (posts.received_totals, posts.RECEIVED_TOTALS_SQL),
    "received_totals_all_posts": (posts.received_totals_all_posts,
                                  posts.RECEIVED_TOTALS_ALL_POSTS_SQL),
    "avg_tags_per_post": (tags.avg_tags_per_post, tags.AVG_TAGS_PER_POST_SQL),
    "avg_tags_per_post_all_posts": (tags.avg_tags_per_post_all_posts,
                                    tags.AVG_TAGS_PER_POST_ALL_POSTS_SQL),
    "categorize_tags": (tags.categorize_tags, tags.CATEGORIZE_TAGS_SQL),
    "user_interests": (tags.user_interests, tags.USER_INTERESTS_SQL),
    "best_tags_by_avg_likes": (tags.best_tags_by_avg_likes, tags.BEST_TAGS_BY_AVG_LIKES_SQL),
    "top_tags": (tags.top_tags, tags.TOP_TAGS_SQL),
    "underused_tags": (tags.underused_tags, tags.UNDERUSED_TAGS_SQL),
    "tag_engagement": (tags.tag_engagement, tags.TAG_ENGAGEMENT_SQL),
    "engagement_by_post_hour": (posts.engagement_by_post_hour, posts.ENGAGEMENT_BY_POST_HOUR_SQL),
    "signup_retention": (cohorts.signup_retention, cohorts.SIGNUP_RETENTION_SQL),
    "most_followed": (graph.most_followed, graph.MOST_FOLLOWED_SQL),
    "most_following": (graph.most_following, graph.MOST_FOLLOWING_SQL),
    "follow_backs": (graph.follow_backs, graph.FOLLOW_BACKS_SQL),
    "follower_growth": (graph.follower_growth, graph.FOLLOWER_GROWTH_SQL),
    "activity_profile": (audience.activity_profile, audience.ACTIVITY_PROFILE_SQL),
    "never_liked": (audience.never_liked, audience.NEVER_LIKED_SQL),
    "inactive_users": (audience.inactive_users, audience.INACTIVE_USERS_SQL),
    "activity_status": (audience.activity_status, audience.ACTIVITY_STATUS_SQL),
    "bot_users": (audience.bot_users, audience.BOT_USERS_SQL),
    "loyal_users": (audience.loyal_users, audience.LOYAL_USERS_SQL),
    "influencer_candidates": (audience.influencer_candidates, audience.INFLUENCER_CANDIDATES_SQL),
    "user_segments": (audience.user_segments, audience.USER_SEGMENTS_SQL),
    "brand_ambassadors": (audience.brand_ambassadors, audience.BRAND_AMBASSADORS_SQL),
    "user_scorecard": (audience.user_scorecard, audience.USER_SCORECARD_SQL),
    "cohort_engagement": (cohorts.cohort_engagement, cohorts.COHORT_ENGAGEMENT_SQL),
    "cohort_engagement_all_users": (cohorts.cohort_engagement_all_users,
                                    cohorts.COHORT_ENGAGEMENT_ALL_USERS_SQL),
    "cohort_top_tags": (cohorts.cohort_top_tags, cohorts.COHORT_TOP_TAGS_SQL),
    "follow_suggestions": (recommend.follow_suggestions, recommend.FOLLOW_SUGGESTIONS_SQL),
    "personal_post_picks": (recommend.personal_post_picks, recommend.PERSONAL_POST_PICKS_SQL),
    "related_tags": (tags.related_tags, tags.RELATED_TAGS_SQL),
    "trending_tags": (tags.trending_tags, tags.TRENDING_TAGS_SQL),
    "upload_engagement_correlation": (profiles.upload_engagement_correlation,
                                      profiles.UPLOAD_ENGAGEMENT_CORRELATION_SQL),
    "account_recency": (profiles.account_recency, profiles.ACCOUNT_RECENCY_SQL),
    "pasted_comments": (audience.pasted_comments, audience.PASTED_COMMENTS_SQL),
    "activity_sessions": (timing.activity_sessions, timing.ACTIVITY_SESSIONS_SQL),
    "coordinated_likers": (timing.coordinated_likers, timing.COORDINATED_LIKERS_SQL),
    "influence_on_likes": (timing.influence_on_likes, timing.INFLUENCE_ON_LIKES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, spark):
    base = data_dir(request.param)
    return request.param, load_network(spark, base), duck(base)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(dataset, name):
    label, net, con = dataset
    operator, sql = CASES[name]
    df = operator(net)
    expected = sql_rows(con, sql)
    assert_same_rows(rows_of(df), expected, f"{name}@{label}")
    assert len(df.columns) == len(con.execute(sql).description)
