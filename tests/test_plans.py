"""Physical plans stay JVM-side and pairwise-free: no Python UDF evaluation,
no cartesian product or nested-loop join, and filters reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from engagekit.network import load_network
from tests.support import data_dir
from tests.test_against_sql import CASES

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def net(spark):
    return load_network(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_has_no_pairwise_or_python_steps(net, name):
    text = plan_text(CASES[name][0](net))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_scans_read_only_needed_columns(net):
    from engagekit.operators import posts
    text = plan_text(posts.avg_engagement_per_post(net))
    assert "image_url" not in text and "comment_text" not in text


def test_cohorts_split_a_viral_post(spark):
    """With limits lowered to the size of the test data, the join by post runs in parts."""
    from engagekit.operators import cohorts

    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1"}
    previous = {k: spark.conf.get(k, None) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        likes = spark.range(60_000).selectExpr("id AS user_id", "IF(id % 3 = 0, id % 50, 7) AS photo_id", "CAST(null AS timestamp_ntz) AS created_at")
        audience = cohorts.audience_per_owner(load_network(spark, data_dir("sf0.001")).with_tables(likes=likes))
        audience.collect()
        assert "skew=true" in audience._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_pagerank_iteration_moves_only_partial_sums(spark, scratch):
    """With edges and ranks bucketed alike, one iteration shuffles only the per-destination sums."""
    from pyspark.sql import functions as F
    from engagekit.operators.iterative import _bucketed

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        edges = _bucketed(spark.range(100).select(F.col("id").alias("src"), (F.col("id") % 7).alias("dst"),
                                                  F.lit(1.0).alias("w")),
                          "src", buckets, f"{scratch}/edges", "plan_test_edges")
        ranks = _bucketed(spark.range(100).select(F.col("id").alias("node"), F.lit(1).alias("out"),
                                                  F.lit(0.01).alias("rank")),
                          "node", buckets, f"{scratch}/ranks", "plan_test_ranks")
        incoming = (edges.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                    .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("flow")))
        step = ranks.join(incoming.withColumnRenamed("dst", "node"), "node", "left")
        assert plan_text(step).count("Arguments: hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.sql("DROP TABLE IF EXISTS plan_test_edges")
        spark.sql("DROP TABLE IF EXISTS plan_test_ranks")


def test_a_small_batch_does_not_move_the_stored_table(spark, scratch):
    from engagekit.sources.store import materialize, merge_rows

    stored = materialize(spark.range(2000).selectExpr("id", "id AS value"), f"{scratch}/stored")
    batch = materialize(spark.range(1990, 2010).selectExpr("id", "-id AS value"), f"{scratch}/batch")
    merged = merge_rows(stored, batch, ["id"])
    assert "hashpartitioning" not in plan_text(merged)
    assert sorted(tuple(r) for r in merged.collect()) == [(i, i if i < 1990 else -i) for i in range(2010)]
