"""Laws that hold whatever the data: degree sums, engagement totals,
repeated comments, partitioning, and typed CSV loading."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from engagekit.network import load_network
from engagekit.operators import measures, posts
from engagekit.sources import contracts
from engagekit.sources.loader import load_table
from tests.fixtures import COMMENTS, six_user_network
from tests.support import data_dir, rows_of

ODD = data_dir("odd")


def test_degree_sums_match_the_edges(spark):
    net = load_network(spark, ODD)
    counts = measures.follow_counts(net).agg(F.sum("follower_count"), F.sum("following_count")).first()
    ids = measures.accounts(net).select(F.col("id"))
    edges = net.follows.select("follower_id", "followee_id").distinct()
    into = edges.join(ids, edges.followee_id == ids.id, "left_semi").count()
    out_of = edges.join(ids, edges.follower_id == ids.id, "left_semi").count()
    assert (counts[0], counts[1]) == (into, out_of)


def test_post_and_account_engagement_totals_agree(spark):
    net = load_network(spark, ODD)
    owned = measures.post_stats(net).join(
        measures.accounts(net).select(F.col("id").alias("user_id")), "user_id", "left_semi")
    assert (owned.agg(F.sum("engagement")).first()[0]
            == measures.engagement_received(net).agg(F.sum("total_engagement")).first()[0])


def test_a_repeated_comment_changes_comment_totals_not_engagement(spark):
    base = six_user_network(spark)
    again = six_user_network(spark, comments=COMMENTS + [(6, 3, 10)])
    assert sorted(rows_of(measures.engagement_received(base))) == sorted(
        rows_of(measures.engagement_received(again)))
    before = {r.user_id: r.total_comments for r in posts.upload_summary(base).collect()}
    after = {r.user_id: r.total_comments for r in posts.upload_summary(again).collect()}
    assert after[1] == before[1] + 1


def test_partitioning_changes_nothing(spark):
    net = load_network(spark, ODD)
    expected = sorted(rows_of(measures.post_stats(net)))
    for n in (3, 17):
        shuffled = net.with_tables(**{name: net.table(name).repartition(n) for name in
                                      ("photos", "likes", "comments", "photo_tags")})
        assert sorted(rows_of(measures.post_stats(shuffled))) == expected


def test_csv_exports_load_under_the_declared_schema(spark, scratch):
    photos = spark.read.parquet(os.path.join(data_dir("sf0.001"), "photos.parquet"))
    photos.write.option("header", True).csv(f"{scratch}/photos_csv")
    typed = load_table(spark, f"{scratch}/photos_csv", "photos", fmt="csv")
    assert typed.schema == contracts.PHOTOS.schema
    assert typed.count() == photos.count()
    assert typed.where(F.col("created_at").isNull()).count() == photos.where(
        F.col("created_dat").isNull()).count()
