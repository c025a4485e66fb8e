"""Visits, likes in step, led likes, viral posts and valid loads, on answers worked out by hand.

All rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from engagekit.network import load_network
from engagekit.operators import timing
from engagekit.plans import valid
from engagekit.sources import contracts
from engagekit.streaming import jobs
from tests.fixtures import empty_network, six_user_network
from tests.support import assert_same_rows, data_dir, duck, rows_of, sql_rows, within


def at(minute, second=0):
    return dt.datetime(2024, 5, 1, 9) + dt.timedelta(minutes=minute, seconds=second)


def liked(spark, rows):
    return empty_network(spark).with_tables(likes=spark.createDataFrame(rows, contracts.LIKES.schema))


def test_a_pause_of_just_half_an_hour_stays_in_the_visit(spark):
    net = liked(spark, [(1, 5, at(0)), (1, 5, at(0)), (1, 6, at(30)), (1, 7, at(60)), (1, 8, at(90, 1)), (2, 5, None), (3, 5, at(7))])
    net = net.with_tables(photos=spark.createDataFrame([(5, "u", 1, at(20))], contracts.PHOTOS.schema))
    assert sorted(rows_of(timing.activity_sessions(net))) == [
        (1, at(0), at(60), 1, 3, 0), (1, at(90, 1), at(90, 1), 0, 1, 0), (3, at(7), at(7), 0, 1, 0)]


def test_likes_in_step(spark):
    together = [(u, p, at(10 * p, 60 * (u == 2))) for p in range(3) for u in (1, 2)]
    apart = [(3, p, at(10 * p, 61)) for p in range(3)] + [(u, 9, at(50 * u)) for u in (1, 2)]
    assert sorted(rows_of(timing.coordinated_likers(liked(spark, together + apart + together)))) == [(1, 2, 3, 4), (2, 3, 3, 3)]


def test_the_latest_liker_that_was_followed_leads(spark):
    net = liked(spark, [(1, 5, at(1)), (2, 5, at(2)), (3, 5, at(2)), (4, 5, at(3)), (4, 6, at(3)), (1, 6, at(3)), (5, 5, at(9))])
    follows = [(1, 4, at(0)), (2, 4, at(0)), (3, 4, at(0)), (4, 5, at(9)), (1, 5, at(4)), (4, 4, at(0))]  # followed, follower
    net = net.with_tables(follows=spark.createDataFrame(
        [(fan, user, t) for user, fan, t in follows], "follower_id bigint, followee_id bigint, created_at timestamp_ntz"))
    assert sorted(rows_of(timing.influence_on_likes(net))) == [(1, 1, 1), (2, 1, 1)]


def test_an_account_that_likes_and_follows_nearly_everything(spark):
    """Account 0 likes 100,000 posts and follows as many accounts, each of which likes one post."""
    many = spark.range(1, 100_001)
    likes = many.selectExpr("0L AS user_id", "id AS photo_id", "timestamp_ntz'2024-05-02' AS created_at").unionAll(
        many.selectExpr("id", "id", "timestamp_ntz'2024-05-01'"))
    follows = many.selectExpr("0L AS follower_id", "id AS followee_id", "timestamp_ntz'2024-05-01' AS created_at")
    with within(spark, 60):
        led = timing.influence_on_likes(empty_network(spark).with_tables(likes=likes, follows=follows))
        assert led.where("likes_led = 1 AND followers_led = 1").count() == 100_000


def test_alerts_are_corrected_by_late_likes(spark, scratch):
    """Post 7 loses its tenth like within the hour to an earlier date, post 8 gains one."""
    steps = [([(u, 7, at(6 * u)) for u in range(10)] + [(u, 8, at(u)) for u in range(9)], [(7, at(54), 10)]),
             ([(0, 7, at(-30)), (20, 8, at(3))], [(8, at(8), 10)])]
    for rows, want in steps:
        spark.createDataFrame(rows, contracts.LIKES.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        jobs.viral_posts_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state").awaitTermination()
        assert rows_of(jobs.viral_posts_result(spark, f"{scratch}/out")) == want


def test_viral_posts_match_reference_sql(spark):
    for name in ("sf0.01", "odd"):
        got = timing.viral_posts(timing.dated_likes(load_network(spark, data_dir(name)).likes))
        assert_same_rows(rows_of(got), sql_rows(duck(data_dir(name)), timing.VIRAL_POSTS_SQL), name)


def test_rejected_rows_take_their_children_along(spark, scratch):
    net = six_user_network(spark)
    users = net.users.withColumn("username", F.when(F.col("id") != 1, F.col("username")))  # account 1 has posts 10 and 11
    tags = net.tags.withColumn("tag_name", F.when(F.col("id") == 3, F.lit("tea")).otherwise(F.col("tag_name")))
    likes = net.likes.unionAll(net.likes.where("photo_id = 13"))
    got = {r[0]: r[1:] for r in rows_of(valid.load_valid_tables(net.with_tables(users=users, tags=tags, likes=likes), scratch))}
    assert got == {"users": (6, 5, 1, 0, 0, 0, 0), "photos": (5, 3, 0, 0, 0, 0, 2), "tags": (5, 4, 0, 0, 0, 1, 0),
                   "comments": (5, 1, 0, 0, 0, 0, 4), "likes": (8, 2, 0, 0, 1, 0, 5), "follows": (5, 1, 0, 0, 0, 0, 4),
                   "photo_tags": (5, 2, 0, 0, 0, 0, 3)}


def many_likes(spark):
    return spark.range(600_000).select(
        F.col("id").alias("user_id"), F.lit(1).cast("bigint").alias("photo_id"), F.lit(at(0)).alias("created_at"))


def test_visits_are_found_in_as_many_tasks_as_the_rows_need(spark, capsys):
    timing.activity_sessions(empty_network(spark).with_tables(likes=many_likes(spark))).explain()
    assert capsys.readouterr().out.count("3), REPARTITION_BY_NUM") == 2


def test_viral_posts_are_found_in_as_many_tasks_as_asked_for(spark, capsys):
    timing.viral_posts(timing.dated_likes(many_likes(spark)), tasks=7).explain()
    assert "7), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_only_rows_with_a_repeated_key_are_compared(spark, scratch):
    rows = [(1, 10, at(5)), (1, 10, at(3)), (1, 10, at(3)), (2, 10, at(1)), (9, 10, at(1))]
    net = six_user_network(spark).with_tables(likes=spark.createDataFrame(rows, contracts.LIKES.schema))
    report = {r.table_name: r for r in valid.load_valid_tables(net, scratch).collect()}
    assert tuple(report["likes"])[1:] == (5, 2, 0, 0, 2, 0, 1)
    assert rows_of(spark.read.parquet(f"{scratch}/repeated/likes")) == [(1, 10, at(3))]
    rejected = rows_of(spark.read.parquet(f"{scratch}/rejected/likes"))
    assert sorted(rejected) == [(1, 10, at(3), "repeated_key"), (1, 10, at(5), "repeated_key"), (9, 10, at(1), "missing_parent")]
