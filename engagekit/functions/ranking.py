"""Dense ranks, consecutive numbering and ties at the top, without
funnelling every row through one task.

A dense rank depends only on the set of distinct scores. ``dense_rank_desc``
ranks that set (a score table) and joins the rank back by score, instead of
running a window over all rows. Within groups the score table is ranked by a
window partitioned on the group keys. With no grouping the rows are stored
once and their distinct scores numbered in descending order by
``number_rows``, which range-partitions them and adds per-partition
offsets, so no task holds the whole score set.
The join back is left to adaptive execution, which broadcasts the score
table when it is small and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.session import fresh_location
from engagekit.sources.store import materialize


def number_rows(df: DataFrame, order_by: Sequence[Column], id_col: str,
                start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add consecutive numbers start, start+1, ... to the rows in the given order.

    The rows are range-partitioned and sorted on the order, then each row's
    partition and position inside it are recorded and the rows are stored
    under the checkpoint folder: range boundaries come from sampling, so they
    must be fixed once before the per-partition counts are taken. Partition
    offsets are a running sum over one row per partition (a table bounded by
    the partition count, safe to broadcast). Rows equal in every order column
    take consecutive numbers. No step gathers the rows into one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # copies equal in every order column may be many; a last key taken from
    # the input position lets the range split them over several partitions
    keys = [*order_by, F.col("__tie")]
    placed = materialize(
        df.withColumn("__tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id()),
        fresh_location(spark, "numbered"))
    sizes = placed.groupBy("__part").agg(F.count("*").alias("__n"), F.min("__pos").alias("__first"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", "__first",
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    numbered = placed.join(F.broadcast(offsets), "__part", "inner").withColumn(
        id_col, (F.lit(start) + F.col("__offset") + F.col("__pos") - F.col("__first")).cast("bigint"))
    return numbered.select(id_col, *df.columns)


def rank_distinct_desc(scores: DataFrame, score: str, rank_col: str) -> DataFrame:
    """Add the dense rank (1 = largest, NULL last) to a table whose ``score`` values are distinct.

    With distinct scores the dense rank is the position in descending order,
    so the table is numbered by ``number_rows`` rather than by one window task.
    """
    return number_rows(scores, [F.col(score).desc_nulls_last()], rank_col)


def dense_rank_desc(df: DataFrame, score: str, rank_col: str = "rank",
                    within: Sequence[str] = ()) -> DataFrame:
    """Add ``rank_col`` = 1 + number of distinct larger scores (within each group)."""
    keys = list(within)
    if keys:
        scores = df.select(*keys, score).distinct()
        order = Window.partitionBy(*keys).orderBy(F.col(score).desc())
        ranked = scores.withColumn(rank_col, F.dense_rank().over(order).cast("bigint"))
    else:
        # numbering runs as its own job; storing the rows first lets the
        # score table and the join back read them instead of each rerunning
        # the aggregations that produced them
        df = materialize(df, fresh_location(df.sparkSession, "ranked-rows"))
        ranked = rank_distinct_desc(df.select(score).distinct(), score, rank_col)
    ranked = ranked.select(*[F.col(k).alias(f"__k_{k}") for k in keys + [score]], rank_col)
    cond = [df[k].eqNullSafe(ranked[f"__k_{k}"]) for k in keys + [score]]
    return df.join(ranked, cond, "inner").drop(*[f"__k_{k}" for k in keys + [score]])


def ties_at_max(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals the column's maximum (all ties kept).

    The maximum is a scalar subquery: computed once from partial aggregates
    and compared as a value, with no join.
    """
    top = df.agg(F.max(value)).scalar()
    return df.where(F.col(value) == top)
