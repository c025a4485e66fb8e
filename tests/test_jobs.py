"""Stored-table jobs: ingest, append, defaults, ids, upserts, incremental
counts, audit, publish and report refresh, with their all-or-nothing and
idempotence laws."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from engagekit.network import Network, load_network
from engagekit.operators import ingest, measures
from engagekit.plans import incremental, publish, refresh, upserts
from engagekit.plans.ingest import append_table, ingest_raw_tables
from engagekit.sources import contracts
from engagekit.sources.loader import SchemaMismatch, load_table
from tests.support import assert_same_rows, data_dir, duck, rows_of, sql_rows

ODD = data_dir("odd")
SMALL = data_dir("sf0.001")


def split(df, parts):
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return [df.where(bucket == i) for i in range(parts)]


def test_ingest_keeps_every_row_and_refuses_bad_sources(spark, scratch):
    out = ingest_raw_tables(spark, ODD, f"{scratch}/typed")
    counts = {r.table_name: r.row_count for r in out.collect()}
    con = duck(ODD)
    for name, n in counts.items():
        assert n == con.execute(f"SELECT count(*) FROM {name}").fetchall()[0][0]
        stored = spark.read.parquet(f"{scratch}/typed/{name}")
        source = load_table(spark, os.path.join(ODD, f"{name}.parquet"), name)
        assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0
    assert "created_at" in spark.read.parquet(f"{scratch}/typed/photos").columns

    broken = f"{scratch}/broken"
    os.makedirs(broken)
    for name in counts:
        if name != "likes":
            shutil.copy(os.path.join(SMALL, f"{name}.parquet"), broken)
    # a made-up export whose user ids arrive as text
    spark.read.parquet(os.path.join(SMALL, "likes.parquet")).withColumn(
        "user_id", F.col("user_id").cast("string")).write.parquet(f"{broken}/likes.parquet")
    with pytest.raises(SchemaMismatch):
        ingest_raw_tables(spark, broken, f"{scratch}/typed2")
    assert not os.path.exists(f"{scratch}/typed2")


def test_load_table_rejects_missing_column(spark, scratch):
    photos = spark.read.parquet(os.path.join(SMALL, "photos.parquet")).drop("image_url")
    photos.write.parquet(f"{scratch}/photos")
    with pytest.raises(SchemaMismatch):
        load_table(spark, f"{scratch}/photos", "photos")


def test_append_refuses_a_mistyped_batch(spark, scratch):
    likes = load_network(spark, ODD).likes
    target = f"{scratch}/likes"
    likes.where(F.col("photo_id") % 2 == 0).write.parquet(target)
    with pytest.raises(SchemaMismatch):
        append_table(likes.drop("created_at"), target, "likes")
    assert spark.read.parquet(target).count() == likes.where(F.col("photo_id") % 2 == 0).count()
    append_table(likes.where(F.col("photo_id") % 2 == 1), target, "likes")
    assert spark.read.parquet(target).exceptAll(likes).count() == 0
    assert likes.exceptAll(spark.read.parquet(target)).count() == 0


def test_apply_defaults(spark):
    likes = load_network(spark, ODD).likes
    when = dt.datetime(2026, 11, 1)
    filled = ingest.apply_defaults(likes.drop("created_at"), "likes", when)
    assert filled.where(F.col("created_at") != F.lit(when)).count() == 0
    assert filled.count() == likes.count()
    assert ingest.apply_defaults(likes, "likes", when).exceptAll(likes).count() == 0


def test_assign_ids_matches_row_number(spark):
    comments = load_network(spark, ODD).comments
    numbered = ingest.assign_ids(comments, [F.col("created_at").asc_nulls_last(), F.col("id")],
                                 partitions=7)
    assert_same_rows(rows_of(numbered), sql_rows(duck(ODD), ingest.ASSIGN_IDS_SQL), "assign_ids")


def test_upsert_likes_is_split_and_replay_invariant(spark, scratch):
    likes = load_network(spark, ODD).likes
    expected = likes.groupBy("user_id", "photo_id").agg(F.min("created_at").alias("created_at"))
    for parts in (1, 3):
        target = upserts.likes_target(spark, f"{scratch}/likes{parts}")
        batches = split(likes, parts)
        for i, batch in enumerate(reversed(batches)):
            upserts.upsert_likes(target, batch, f"b{i}")
        upserts.upsert_likes(target, batches[0], "replay")
        got = target.table("likes")
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_upsert_users_keeps_earliest_time_and_a_known_name(spark, scratch):
    users = load_network(spark, ODD).users
    target = upserts.users_target(spark, f"{scratch}/users")
    batches = split(users, 3)
    for i, batch in enumerate(batches):
        upserts.upsert_users(target, batch, f"b{i}")
    before = target.table("users").collect()
    upserts.upsert_users(target, batches[1], "b1")
    upserts.upsert_users(target, batches[2], "b2-again")
    after = target.table("users").collect()
    assert sorted(before, key=lambda r: r.id) == sorted(after, key=lambda r: r.id)
    got = {r.id: r for r in after}
    earliest = {r.id: r.t for r in users.groupBy("id").agg(F.min("created_at").alias("t")).collect()}
    names = {}
    for r in users.collect():
        names.setdefault(r.id, set()).add(r.username)
    assert set(got) == set(earliest)
    for i, row in got.items():
        assert row.created_at == earliest[i]
        assert row.username in names[i]
        assert row.username is not None or names[i] == {None}


def test_incremental_post_stats_equal_a_full_recount(spark, scratch):
    net = load_network(spark, ODD)
    store = incremental.PostStatsStore(spark, f"{scratch}/stats")
    likes, comments, tags = split(net.likes, 3), split(net.comments, 2), split(net.photo_tags, 2)
    store.apply_batch(net.photos, likes=likes[0], batch_id="1")
    store.apply_batch(net.photos, likes=likes[1], comments=comments[0], batch_id="2")
    store.apply_batch(net.photos, likes=likes[2], comments=comments[1], photo_tags=tags[0], batch_id="3")
    store.apply_batch(net.photos, photo_tags=tags[1], batch_id="4")
    first = store.current()
    store.apply_batch(net.photos, likes=likes[1], comments=comments[0], batch_id="2-again")
    got = store.current()
    assert got.exceptAll(first).count() == 0
    assert_same_rows(rows_of(got), sql_rows(duck(ODD), measures.POST_STATS_SQL), "incremental")


def test_publish_is_idempotent_with_unique_keys(spark, scratch):
    net = load_network(spark, ODD)
    first = {r.table_name: (r.rows_in, r.rows_out)
             for r in publish.clean_tables_publish(net, f"{scratch}/curated").collect()}
    curated = Network(spark, **{c.name: publish.published_table(net, f"{scratch}/curated", c.name)
                                for c in contracts.SOURCE_TABLES})
    for contract in contracts.SOURCE_TABLES:
        table = curated.table(contract.name)
        assert table.count() == table.select(*contract.key).distinct().count()
    again = {r.table_name: (r.rows_in, r.rows_out)
             for r in publish.clean_tables_publish(curated, f"{scratch}/curated2").collect()}
    assert all(again[t] == (first[t][1], first[t][1]) for t in first)
    assert_same_rows(sorted(first.items()) and [(t, a, b) for t, (a, b) in first.items()],
                     sql_rows(duck(ODD), publish.CLEAN_TABLES_PUBLISH_SQL), "publish")


def test_refresh_commits_all_reports_or_none(spark, scratch):
    net = load_network(spark, SMALL)
    root = f"{scratch}/reports"
    counts = {r.result_name: r.row_count for r in refresh.engagement_report_refresh(net, root).collect()}
    assert set(counts) == set(refresh.REPORTS)
    expected = dict(duck(SMALL).execute(refresh.ENGAGEMENT_REPORT_REFRESH_SQL).fetchall())
    assert counts == expected
    kept = refresh.stored_report(net, root, "top_tags").collect()

    def broken(_):
        raise RuntimeError("made-up failure in the middle of a refresh")

    failing = dict(refresh.REPORTS, cohort_top_tags=broken)
    with pytest.raises(RuntimeError):
        refresh.engagement_report_refresh(load_network(spark, SMALL), root, failing)
    assert refresh.stored_report(net, root, "top_tags").collect() == kept


def test_assign_ids_with_a_hot_group_of_copies(spark):
    import datetime as dt2
    same = [(7, "same text", 1, 1, dt2.datetime(2020, 1, 1))] * 3000  # made-up repeated comment
    other = [(i, f"note {i}", 2, 2, dt2.datetime(2020, 1, 2)) for i in range(100)]
    df = spark.createDataFrame(same + other, contracts.COMMENTS.schema)
    out = ingest.assign_ids(df, [F.col("created_at").asc_nulls_last(), F.col("id")], partitions=4)
    ids = sorted(r.new_id for r in out.collect())
    assert ids == list(range(1, 3101))
    first = out.where(F.col("new_id") <= 3000).select("id").distinct().collect()
    assert [r.id for r in first] == [7]
