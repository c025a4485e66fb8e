"""Hand-worked answers on the six-account network, and every analysis on empty tables."""

from __future__ import annotations

import pytest

from engagekit.operators import (
    audience, cohorts, graph, iterative, measures, posts, tags)
from tests.fixtures import LIKES, day, six_user_network


@pytest.fixture(scope="module")
def net(spark):
    return six_user_network(spark)


def _order(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def rows(df, drop=("username",)):
    keep = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*keep).collect()), key=_order)


def test_engagement_received_counts_a_repeated_comment_once(net):
    assert rows(measures.engagement_received(net)) == [
        (1, 2, 6), (2, 2, 3), (3, 1, 2), (4, 0, 0), (5, 0, 0), (6, 0, 0)]


def test_activity_and_follow_counts(net):
    assert rows(measures.activity_given(net)) == [(1, 2), (2, 3), (3, 2), (4, 3), (5, 0), (6, 1)]
    assert rows(measures.follow_counts(net)) == [
        (1, 2, 2), (2, 2, 1), (3, 0, 1), (4, 1, 1), (5, 0, 0), (6, 0, 0)]


def test_post_and_user_ranks(net):
    assert rows(posts.post_engagement_rank(net)) == [(1, 10, 5, 1), (2, 12, 3, 2), (3, 13, 2, 3)]
    assert rows(posts.user_engagement_rank(net)) == [
        (1, 6, 1), (2, 3, 2), (3, 2, 3), (4, 0, 4), (5, 0, 4), (6, 0, 4)]
    assert rows(posts.monthly_engagement_rank(net)) == sorted([
        (1, 2020, 1, 5, 1), (2, 2020, 1, 3, 2), (3, 2020, 2, 2, 1), (1, 2020, 2, 1, 2),
        (2, 2020, 2, 0, 3)])


def test_averages_keep_unengaged_posts_in_the_denominator(net):
    assert rows(posts.avg_engagement_per_post(net)) == [
        (1, 3.0), (2, 1.5), (3, 2.0), (4, 0.0), (5, 0.0), (6, 0.0)]
    assert rows(posts.engagement_by_upload_count(net)) == [(0, 0), (1, 2), (2, 5)]


def test_upload_summary_and_received_totals(net):
    assert rows(posts.upload_summary(net)) == [
        (1, 2, 4, 3), (2, 2, 2, 1), (3, 1, 1, 1), (4, 0, 0, 0), (5, 0, 0, 0), (6, 0, 0, 0)]
    assert rows(posts.received_totals(net)) == [(1, 3, 3, 2), (3, 1, 1, 1)]


def test_tag_analyses(net):
    assert rows(tags.avg_tags_per_post(net)) == [(1.25,)]
    assert rows(tags.avg_tags_per_post_all_posts(net)) == [(1.0,)]
    assert rows(tags.user_interests(net)) == [
        (2, "Cafe", 2), (2, "Outdoors", 1), (3, "Cafe", 2), (4, "Cafe", 2), (4, None, 1)]
    assert rows(tags.best_tags_by_avg_likes(net)) == [(1, "tea"), (2, "cake")]
    assert sorted(rows(tags.top_tags(net))) == [("cake", 1), ("hike", 1), ("misc", 1), ("tea", 2)]
    assert rows(tags.underused_tags(net)) == sorted(
        [("idle", 0), ("cake", 1), ("hike", 1), ("misc", 1), ("tea", 2)])


def test_follow_graph(net):
    assert rows(graph.most_followed(net)) == [(1, 2), (2, 2)]
    assert rows(graph.most_following(net)) == [(1, 2)]
    assert rows(graph.follow_backs(net)) == [(1, 2, day(2020, 4, 1), day(2020, 4, 2))]
    comps = rows(iterative.mutual_follow_components(net))
    assert comps == [(1, 1, 3), (2, 1, 3), (4, 1, 3)]


def test_account_behaviour(net):
    assert rows(audience.activity_profile(net)) == [
        (1, 2, 3, 1, 1), (2, 2, 1, 1, 2), (3, 1, 1, 1, 1), (4, 0, 0, 0, 3), (5, 0, 0, 0, 0),
        (6, 0, 0, 1, 0)]
    assert rows(audience.never_liked(net)) == [(5,), (6,)]
    assert rows(audience.inactive_users(net)) == [(4,), (5,), (6,)]
    assert rows(audience.bot_users(net)) == []
    assert rows(audience.loyal_users(net)) == []
    assert [r[0] for r in rows(audience.loyal_users(net, top_fraction=0.5))] == [1, 2, 3]
    assert rows(audience.brand_ambassadors(net)) == [(1, 2, 6), (2, 2, 3)]


def test_influencers_order_followers_then_rate(net):
    got = [tuple(r) for r in audience.influencer_candidates(net).drop("username").collect()]
    assert got == [(1, 2, 3.0), (2, 2, 1.5), (4, 1, 0.0), (3, 0, None), (5, 0, None)]


def test_liking_every_post_makes_a_bot(spark):
    more = six_user_network(spark, likes=LIKES + [(4, 11), (4, 14)])
    assert rows(audience.bot_users(more)) == [(4,)]


def test_with_no_posts_every_account_is_a_bot(spark):
    bare = six_user_network(spark, likes=[], comments=[], photos=[])
    assert len(rows(audience.bot_users(bare))) == 6


def test_cohorts(net):
    assert rows(cohorts.cohort_engagement(net)) == [
        (2016, 0, 1, 0, 0.0), (2016, 2, 2, 2, 4.0), (2017, 0, 2, 0, 0.0), (2017, 1, 1, 0, 0.0)]
    assert rows(cohorts.cohort_top_tags(net)) == sorted(
        [(2016, "tea", 2), (2016, "cake", 1), (2016, "hike", 1), (2017, "misc", 1)])


@pytest.mark.parametrize("activity,expected", [
    (0, "No"), (1, "Low"), (149, "Low"), (150, "Moderate"), (249, "Moderate"), (250, "High")])
def test_activity_bands(spark, activity, expected):
    from pyspark.sql import functions as F
    from engagekit.functions.bands import band
    got = spark.range(1).select(band(F.lit(activity), 150, 250).alias("b")).first().b
    assert got == expected


@pytest.mark.parametrize("engagement,expected", [
    (0, "No"), (1, "Low"), (199, "Low"), (200, "Moderate"), (299, "Moderate"), (300, "High")])
def test_engagement_bands(spark, engagement, expected):
    from pyspark.sql import functions as F
    from engagekit.functions.bands import band
    got = spark.range(1).select(band(F.lit(engagement), 200, 300).alias("b")).first().b
    assert got == expected


def test_rounding_is_half_up_on_exact_quotients(spark):
    from engagekit.functions.numeric import rounded_ratio, rounded_whole
    row = spark.range(1).select(
        rounded_ratio(F_lit(23), F_lit(40), 2).alias("a"),
        rounded_ratio(F_lit(1), F_lit(8), 2).alias("b"),
        rounded_whole(F_lit(5), F_lit(2)).alias("c"),
        rounded_ratio(F_lit(1), F_lit(0), 2).alias("d")).first()
    assert (row.a, row.b, row.c, row.d) == (0.58, 0.13, 3, None)


def F_lit(v):
    from pyspark.sql import functions as F
    return F.lit(v)
