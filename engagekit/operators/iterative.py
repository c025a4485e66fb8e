"""Iterative graph analyses on the follow graph: PageRank influence and
connected components of mutual follows.

Both are loops of DataFrame joins and aggregations that end only when the
result has settled. Results between steps are written under the shared
checkpoint folder and read back, which cuts the lineage (plans stay small
however many steps run, and a lost executor re-reads the last step instead
of replaying all of them). Convergence is measured with an ``Observation``
collected by that same write.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from engagekit.network import Network
from engagekit.operators.graph import reciprocal_pairs
from engagekit.operators.measures import accounts
from engagekit.session import fresh_location
from engagekit.sources.store import materialize


def _bucketed(df: DataFrame, key: str, buckets: int, path: str, name: str) -> DataFrame:
    """Store ``df`` bucketed by ``key`` as an external table at ``path`` and open it.

    Joins between tables bucketed the same way on the join key read each
    bucket where it lies, so the edge list is shuffled once, not once per
    iteration.
    """
    (df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)


class NotConverged(RuntimeError):
    """An iteration limit was reached before the result settled."""


def follower_pagerank(net: Network, damping: float = 0.85, tol: float = 1e-10,
                      max_iter: int = 1000, steps_per_write: int = 6) -> DataFrame:
    """Stationary PageRank of every account on the follow graph (follower -> followee).

    Nodes are all account ids plus every id in follows; edges are distinct
    pairs without self-follows. Rank mass of accounts that follow nobody is
    spread evenly over all nodes; ranks sum to 1. Iterates until the L1
    change of one step, relative to the total rank, drops below ``tol`` and
    raises ``NotConverged`` if ``max_iter`` steps don't get there.

    Spreading mass evenly only scales the solution, so the loop solves
    ``y = 1 + damping * (flow of y along the edges)`` and divides by the sum
    of ``y`` at the end. No value has to come back to the driver between
    steps, so ``steps_per_write`` of them run in each stored job. After each
    job ``y`` is scaled to the sum that fits this equation, which otherwise
    settles last.

    The weighted edges are stored once bucketed by source and every rank
    vector is stored bucketed by node with the same bucket count, so the
    edge list never moves again, whatever its size; a step shuffles only the
    per-destination partial sums. The constant 1 is one more summand of every
    node, so that a step reads the one before it once: a plan of several steps
    grows with their number, not with a power of it.
    """
    spark = net.spark
    where = fresh_location(spark, "pagerank")
    tag = where.rstrip("/").rsplit("/", 1)[-1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = [f"engagekit_pagerank_{tag}_{part}" for part in ("edges", "nodes", "ranks0", "ranks1")]
    ids = (accounts(net).select(F.col("id").alias("node"))
           .unionByName(net.follows.select(F.col("follower_id").alias("node")))
           .unionByName(net.follows.select(F.col("followee_id").alias("node")))
           .where(F.col("node").isNotNull()).distinct())
    if ids.isEmpty():
        return spark.createDataFrame([], "user_id bigint, rank double")
    edges = (net.follows.where(F.col("follower_id") != F.col("followee_id"))
             .select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst")).distinct())
    out_degree = edges.groupBy("src").agg(F.count("*").alias("out"))
    try:
        weighted = _bucketed(edges.join(out_degree, "src", "inner")
                             .select("src", "dst", (F.lit(damping) / F.col("out")).alias("w")),
                             "src", buckets, f"{where}/edges", tables[0])
        nodes = _bucketed(ids.join(out_degree, F.col("node") == F.col("src"), "left")
                          .select("node", F.col("out").isNull().alias("sink"), F.lit(1.0).alias("rank")),
                          "node", buckets, f"{where}/nodes", tables[1])
        start = nodes.select("node", "rank")
        ranks, done, scale = start, 0, 1.0
        while True:
            step = ranks.withColumn("rank", F.col("rank") * F.lit(scale))
            for _ in range(steps_per_write):
                previous = step
                step = (weighted.join(previous, F.col("src") == F.col("node"))
                        .select(F.col("dst").alias("node"), (F.col("rank") * F.col("w")).alias("rank"))
                        .unionByName(start).groupBy("node").agg(F.sum("rank").alias("rank")))
            change = Observation("pagerank_change")
            step = (step.join(previous.withColumnRenamed("rank", "previous"), "node").join(nodes.drop("rank"), "node")
                    .observe(change, F.sum(F.abs(F.col("rank") - F.col("previous"))).alias("l1"), F.sum("rank").alias("total"),
                             F.sum(F.when(F.col("sink"), F.col("rank")).otherwise(0.0)).alias("sinks"),
                             F.count("*").alias("nodes")))
            final = f"{where}/ranks{done // steps_per_write % 2}"
            ranks = _bucketed(step.select("node", "rank"), "node", buckets, final,
                              tables[2 + done // steps_per_write % 2])
            done += steps_per_write
            total = change.get["total"]
            if change.get["l1"] < tol * total:
                break
            # flow along edges carries the rank of all nodes but the sinks
            scale = change.get["nodes"] / (total - damping * (total - change.get["sinks"]))
            if done >= max_iter:
                raise NotConverged(f"PageRank still changes by {change.get['l1'] / total:g} after {done} steps")
    finally:
        for name in tables:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.read.parquet(final).select(F.col("node").alias("user_id"),
                                            (F.col("rank") / F.lit(total)).alias("rank"))


def connected_components(links: DataFrame, where: str) -> DataFrame:
    """Connected components of an undirected graph given as links (a, b).

    Returns (id, component_id) for every linked node, component_id being the
    smallest id reachable; null ends and self-links are ignored. Stored steps
    go under ``where``, an unused folder on shared storage.

    Randomised contraction: each round every node points to the smallest node
    of its closed neighbourhood under a fresh ordering of the ids (``id XOR
    mask``), and links are redrawn between the nodes pointed to. The graph
    shrinks by a constant factor a round on average and by at least one node
    always, so the loop needs no round limit and ends with no link left. A
    clique or star, of any size, is gone after one round. The pointers
    are then followed back to the first round. Both inputs of every join are
    stored tables, so Spark can split the join partition of a hub.
    """
    random_masks = random.Random(20240229)
    edges = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{where}/links0")
    pointers: list[DataFrame] = []
    while not edges.isEmpty():
        mask = F.lit(random_masks.getrandbits(62))
        ends = edges.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("id"), F.col("a").alias("other")))
        to = F.least(F.min(F.col("other").bitwiseXOR(mask)), F.col("id").bitwiseXOR(mask)).bitwiseXOR(mask)
        step = materialize(ends.groupBy("id").agg(to.alias("to")), f"{where}/pointers{len(pointers)}")
        half = materialize(edges.join(step, edges["a"] == step["id"]).select(F.col("to").alias("a"), "b")
                           .distinct(), f"{where}/half{len(pointers)}")
        pointers.append(step)
        edges = materialize(
            half.join(step, half["b"] == step["id"])
            .select(F.greatest("a", "to").alias("a"), F.least("a", "to").alias("b"))
            .where(F.col("a") != F.col("b")).distinct(), f"{where}/links{len(pointers)}")
    if not pointers:
        return links.sparkSession.createDataFrame([], "id bigint, component_id bigint")
    root = pointers.pop()
    while pointers:
        later = root.select(F.col("id").alias("to"), F.col("to").alias("root"))
        root = materialize(pointers[-1].join(later, "to", "left")
                           .select("id", F.coalesce("root", "to").alias("to")), f"{where}/roots{len(pointers)}")
        pointers.pop()
    smallest = materialize(root.groupBy("to").agg(F.min("id").alias("component_id")), f"{where}/smallest")
    return root.join(smallest, "to").select("id", "component_id")


def mutual_follow_components(net: Network) -> DataFrame:
    """Connected components of mutual-follow links (both directions present).

    Returns user_id, component_id (smallest id in the component) and
    component_size.
    """
    where = fresh_location(net.spark, "components")
    pairs = reciprocal_pairs(net.follows).where(F.col("has_lo_to_hi") & F.col("has_hi_to_lo"))
    labels = materialize(connected_components(pairs.select(F.col("hi").alias("a"), F.col("lo").alias("b")), where),
                         f"{where}/labels")
    sizes = materialize(labels.groupBy("component_id").agg(F.count("*").alias("component_size")), f"{where}/sizes")
    return labels.join(sizes, "component_id", "inner").select(
        F.col("id").alias("user_id"), "component_id", F.col("component_size").cast("bigint"))
