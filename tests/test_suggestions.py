"""Suggestions, campaign plans, tag relations, profiles and erasure, on answers worked out by hand."""

import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from engagekit.network import load_network
from engagekit.operators import audience, campaigns, profiles, recommend, tags
from engagekit.plans.erasure import ACCOUNTS_IN, _remaining, erase_accounts
from engagekit.sources import contracts, store
from tests.fixtures import day, empty_network, six_user_network
from tests.support import data_dir, rows_of


@pytest.fixture(scope="module")
def six(spark):
    return six_user_network(spark)


def test_follow_suggestions(six):
    assert sorted(rows_of(recommend.follow_suggestions(six))) == [(2, 1, 4, 1), (3, 1, 1, 1), (4, 1, 2, 1)]


def test_followers_of_a_hub_are_dealt_into_slices(spark):
    net = load_network(spark, data_dir("sf0.001"))
    whole = rows_of(recommend.follow_suggestions(net))
    assert sorted(rows_of(recommend.follow_suggestions(net, followers_per_slice=7))) == sorted(whole)


def test_long_lists_are_counted_whole(spark, monkeypatch):
    """Lists cut into rows, and accounts spread over batches, count as if they were whole; no path becomes a shuffled row."""
    net = load_network(spark, data_dir("sf0.001"))
    whole = recommend.follow_suggestions(net)
    assert "hashpartitioning(user_id#" in (plan := whole._jdf.queryExecution().executedPlan().toString())
    assert not [line for line in plan.splitlines() if "hashpartitioning(user_id#" in line and ", suggested_id#" in line]
    want = sorted(rows_of(whole))
    monkeypatch.setattr(recommend, "IDS_PER_ROW", 2)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert sorted(rows_of(recommend.follow_suggestions(net))) == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)


def test_post_picks_leave_out_own_and_liked_posts(six):
    assert sorted(rows_of(recommend.personal_post_picks(six))) == [(3, 1, 14, 0), (4, 1, 14, 0)]


def test_post_picks_far_down_the_lists(spark):
    """With hardly any place broadcast, accounts that liked much find the same posts by shuffling."""
    net = load_network(spark, data_dir("sf0.001"))
    assert sorted(rows_of(recommend.personal_post_picks(net, shared_picks=1))) == sorted(rows_of(recommend.personal_post_picks(net)))


def test_campaign_reaches_most_new_followers_at_each_place(six):
    assert rows_of(campaigns.campaign_reach_plan(six)) == [(1, 1, 2, 2), (2, 2, 2, 4)]


@pytest.mark.parametrize("shortlist", [1, 5, 1000])
def test_campaign_matches_a_full_recount(spark, shortlist):
    net = load_network(spark, data_dir("sf0.001"))
    known = {r.id for r in net.users.collect()}
    fans = defaultdict(set)
    for r in net.follows.collect():
        if r.followee_id in known and r.followee_id != r.follower_id:
            fans[r.followee_id].add(r.follower_id)
    reached, want = set(), []
    for place in range(1, 9):
        added, user = min((-len(f - reached), u) for u, f in fans.items())
        reached |= fans.pop(user)
        want.append((place, user, -added, len(reached)))
    assert rows_of(campaigns.campaign_reach_plan(net, k=8, shortlist=shortlist)) == want


def test_related_tags_and_a_post_with_very_many(spark, six):
    assert sorted(rows_of(tags.related_tags(six))) == [(1, 2, 1, 0.5), (2, 1, 1, 0.5)]
    many = 1500
    net = six.with_tables(tags=spark.range(many).select("id", F.lit("t").alias("tag_name"), F.lit(None).cast("timestamp_ntz").alias("created_at")),
                          photo_tags=spark.range(many).select(F.lit(1).alias("photo_id"), F.col("id").alias("tag_id")))
    found = rows_of(tags.related_tags(net, k=2))
    assert len(found) == 2 * many and (7, 0, 1, 1.0) in found and (0, 1, 1, 1.0) in found and (0, 2, 1, 1.0) in found


def test_trends_compare_with_the_calendar_month_before(spark, six):
    assert sorted(rows_of(tags.trending_tags(six))) == [
        (2020, 1, 1, "tea", 1, 0), (2020, 1, 2, "cake", 1, 0), (2020, 2, 3, "hike", 1, 0), (2020, 2, 4, "misc", 1, 0)]
    dates = [day(2019, 12), day(2019, 12), day(2020, 1), day(2020, 3), None]  # January falls, February has no use
    photos = spark.createDataFrame([(i, "u", 1, d) for i, d in enumerate(dates)], contracts.PHOTOS.schema)
    uses = spark.createDataFrame([(i, 1) for i in range(len(dates))], contracts.PHOTO_TAGS.schema)
    assert sorted(rows_of(tags.trending_tags(six.with_tables(photos=photos, photo_tags=uses)))) == [
        (2019, 12, 1, "tea", 2, 0), (2020, 3, 1, "tea", 1, 0)]


def test_demographics_keep_unknown_values(spark, six):
    people = spark.createDataFrame([(1, 18, "north", "female"), (2, 29, "north", None), (3, 20, "south", "female")],
                                   "user_id bigint, age int, location string, gender string")
    # activity given: 1 + 1, 2 + 1, 1 + 1, 3, 0 and 1; engagement received: 6, 3 and 2
    assert set(rows_of(profiles.demographic_engagement(six, people))) == {
        ("age", "10", 1, 2.0, 6.0), ("age", "20", 2, 2.5, 2.5), ("age", None, 3, 1.33, 0.0),
        ("location", "north", 2, 2.5, 4.5), ("location", "south", 1, 2.0, 2.0), ("location", None, 3, 1.33, 0.0),
        ("gender", "female", 2, 2.0, 4.0), ("gender", None, 4, 1.75, 0.75)}


def test_correlation(spark, six):
    want = statistics.correlation([2, 2, 1, 0, 0, 0], [7, 3, 2, 0, 0, 0])
    (accounts, found), = rows_of(profiles.upload_engagement_correlation(six))
    assert accounts == 6 and found == pytest.approx(want)
    silent = six_user_network(spark, likes=[], comments=[(1, 1, 99)])
    assert rows_of(profiles.upload_engagement_correlation(silent)) == [(6, None)]
    assert rows_of(profiles.upload_engagement_correlation(empty_network(spark))) == [(0, None)]


def test_pasted_comments_ignore_case_and_white_space(spark, six):
    # made-up comments: (text, account, post)
    typed = [("Buy  NOW", 1, 10), ("　buy now ", 1, 11), ("buy\tnow", 1, 11), ("buy now", 2, 10), ("buynow", 1, 12),
             (" ", 1, 10), (None, 1, 11), ("ΟΔΟΣ", 3, 10), ("οδοσ", 3, 11), ("Ça va", 4, 10), ("ca va", 4, 11)]
    rows = [(i, t, u, p, day(2020, 1)) for i, (t, u, p) in enumerate(typed)]
    comments = spark.createDataFrame(rows + rows[:3], contracts.COMMENTS.schema)
    assert sorted(rows_of(audience.pasted_comments(six.with_tables(comments=comments)))) == [
        (1, "buy now", 2, 3), (3, "οδοσ", 2, 2)]


def test_recency(six):
    found = {r[0]: r[1:] for r in rows_of(profiles.account_recency(six))}
    assert found[5] == (None, None, 0, None)
    assert found[3] == (day(2020, 2, 7), day(2020, 3), 2, 0)
    assert found[6] == (day(2020, 3), day(2020, 3), 1, 0)


def test_media_types_by_activity(spark, six):
    media = spark.createDataFrame([(10, "photo"), (11, "reel"), (12, "photo"), (13, "photo"), (14, "photo")],
                                  "photo_id bigint, media_type string")
    # accounts 2 and 4 act on three posts, 1 and 3 on two, 6 on one, 5 on none
    found = {r[:2]: r[2:] for r in rows_of(profiles.content_type_by_activity(six, media, bounds=(2, 3)))}
    assert len(found) == 12
    assert found["High", "photo"] == (2, 4, 1) and found["High", "reel"] == (0, 1, 0)
    assert found["Moderate", "photo"] == (2, 2, 2) and found["Moderate", "reel"] == (1, 0, 0)
    assert found["Low", "photo"] == (0, 0, 1) and found["No", "video"] == (0, 0, 0)


def test_erasure_survives_failures_and_leaves_no_old_rows(spark, six, scratch, monkeypatch):
    kept = store.VersionedStore(spark, f"{scratch}/network")
    kept.commit({name: six.table(name) for name in ACCOUNTS_IN})
    requested = spark.createDataFrame([(1,), (1,), (99,), (None,)], "id bigint")
    want = {"users": (6, 1), "photos": (5, 2), "comments": (5, 4), "likes": (7, 5), "follows": (5, 4), "photo_tags": (5, 3)}

    def fail(*_):
        raise OSError("no space left")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(store, "run_all", fail)
        erase_accounts(kept, requested)
    assert {n: kept.table(n).count() for n in ACCOUNTS_IN} == {n: rows for n, (rows, _) in want.items()}
    assert {n: (a, b) for n, a, b in rows_of(erase_accounts(kept, requested))} == want
    assert all(b == 0 for _, _, b in rows_of(erase_accounts(kept, requested)))
    assert sorted(r.photo_id for r in kept.table("likes").collect()) == [12, 13]
    assert [folder.split("-")[0] for folder in os.listdir(f"{scratch}/network/data")] == [f"version={kept.head()}"]

    other = store.VersionedStore(spark, f"{scratch}/network")  # as a later run would open it
    with pytest.raises(RuntimeError, match="written by other runs"):
        erase_accounts(other, spark.createDataFrame([(2,)], "id bigint"))
    assert other.table("users").where("id = 2").count() == 0


def test_erasing_a_few_accounts_does_not_move_the_tables(spark, six, scratch):
    """With a limit for broadcasts between the sizes of the account table and of the requests."""
    users = store.materialize(spark.range(20_000).selectExpr("id", "uuid() AS username", "CAST(null AS timestamp_ntz) AS created_at"), f"{scratch}/users")
    tables = {name: store.materialize(six.table(name), f"{scratch}/{name}") for name in ACCOUNTS_IN if name != "users"} | {"users": users}
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        for name, rows in _remaining(tables, users.where("id % 1000 = 2").select("id"), f"{scratch}/requests").items():
            assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString(), name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
