"""Streams fed in steps, with a restart between steps, end equal to the
batch answer: nothing lost, nothing counted twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from engagekit.network import load_network
from engagekit.plans import upserts
from engagekit.sources import contracts
from engagekit.streaming import jobs
from tests.support import assert_same_rows, data_dir, duck, rows_of, sql_rows

ODD = data_dir("odd")


@pytest.fixture(scope="module")
def net(spark):
    return load_network(spark, ODD)


def feed_in_steps(df, folder, parts, run):
    """Append the rows as ``parts`` files, running (and so restarting) the stream after each."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("append").parquet(folder)
        run().awaitTermination()
    run().awaitTermination()


def test_likes_stream_equals_the_batch_merge(spark, net, scratch):
    feed_in_steps(net.likes, f"{scratch}/in", 3, lambda: jobs.ingest_likes_stream(
        spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state"))
    got = upserts.likes_target(spark, f"{scratch}/out").table("likes")
    assert_same_rows(rows_of(got), sql_rows(duck(ODD), jobs.STREAM_INGEST_LIKES_SQL), "likes stream")


def test_comments_stream_keeps_one_row_per_id(spark, net, scratch):
    feed_in_steps(net.comments, f"{scratch}/in", 3, lambda: jobs.ingest_comments_stream(
        spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state"))
    got = spark.read.schema(contracts.COMMENTS.schema).parquet(f"{scratch}/out")
    assert_same_rows(rows_of(got), sql_rows(duck(ODD), jobs.STREAM_INGEST_COMMENTS_SQL),
                     "comments stream")


def test_follow_counts_stream(spark, net, scratch):
    feed_in_steps(net.follows, f"{scratch}/in", 3, lambda: jobs.follow_counts_stream(
        spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state"))
    got = jobs.follow_counts_result(spark, f"{scratch}/out")
    assert_same_rows(rows_of(got), sql_rows(duck(ODD), jobs.STREAM_FOLLOW_COUNTS_SQL),
                     "follow stream")


def test_post_engagement_stream(spark, net, scratch):
    likes_in, comments_in = f"{scratch}/likes", f"{scratch}/comments"
    bucket_l = F.pmod(F.xxhash64(*net.likes.columns), F.lit(2))
    bucket_c = F.pmod(F.xxhash64(*net.comments.columns), F.lit(2))

    def run():
        return jobs.post_engagement_stream(spark, likes_in, comments_in, net.photos,
                                           f"{scratch}/out", f"{scratch}/state")

    for i in range(2):
        net.likes.where(bucket_l == i).coalesce(1).write.mode("append").parquet(likes_in)
        net.comments.where(bucket_c == i).coalesce(1).write.mode("append").parquet(comments_in)
        run().awaitTermination()
    run().awaitTermination()
    got = jobs.post_engagement_result(spark, net.photos, f"{scratch}/out")
    assert_same_rows(rows_of(got), sql_rows(duck(ODD), jobs.STREAM_POST_ENGAGEMENT_SQL),
                     "engagement stream")
    assert not os.path.exists(f"{scratch}/state/state")  # no task has to hold all that was counted
