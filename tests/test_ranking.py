"""Distributed dense ranks and numbering agree with a plain window over all rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from engagekit.functions.ranking import dense_rank_desc, number_rows


def _scores(spark):
    # many repeated scores, a long tail of distinct ones and NULL scores
    rows = [(i, None if i % 97 == 0 else (i * 7919) % 613 // (1 + i % 5)) for i in range(5000)]
    return spark.createDataFrame(rows, "id bigint, score bigint").repartition(7)


def test_global_dense_rank_matches_a_window(spark):
    df = _scores(spark)
    got = {r.id: r.rank for r in dense_rank_desc(df, "score", "rank").collect()}
    window = Window.orderBy(F.col("score").desc_nulls_last())
    want = {r.id: r.rank for r in df.withColumn("rank", F.dense_rank().over(window)).collect()}
    assert got == want


def test_grouped_dense_rank_matches_a_window(spark):
    df = _scores(spark).withColumn("g", F.col("id") % 3)
    got = {r.id: r.rank for r in dense_rank_desc(df, "score", "rank", within=("g",)).collect()}
    window = Window.partitionBy("g").orderBy(F.col("score").desc())
    want = {r.id: r.rank for r in df.withColumn("rank", F.dense_rank().over(window)).collect()}
    assert got == want


def test_numbering_is_consecutive_over_many_partitions(spark):
    df = _scores(spark)
    numbered = number_rows(df, [F.col("score").asc_nulls_last(), F.col("id")], "n", start=10,
                           partitions=11)
    rows = numbered.orderBy("n").collect()
    assert [r.n for r in rows] == list(range(10, 10 + 5000))
    want = sorted(df.collect(), key=lambda r: (r.score is None, r.score or 0, r.id))
    assert [r.id for r in rows] == [r.id for r in want]
