"""Approximate dashboard measures: sketches instead of exact distinct sets.

HyperLogLog sketches and quantile summaries
(``percentile_approx``) are aggregation buffers that merge map-side, so a
post liked by half the network or a month holding a third of all activity
is summarised on every task before anything is shuffled, and the shuffle
carries sketches rather than (key, account) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.network import Network
from engagekit.operators.measures import post_stats


def approx_post_likers(net: Network, log_registers: int = 12) -> DataFrame:
    """Estimated distinct likers per liked post id (repeated rows never raise an estimate).

    Most posts have few likers, so the sketches are of the kind that starts
    as a short list and grows to ``2 ** log_registers`` registers (1.6%
    standard error at 12) only for posts with many.
    """
    return net.likes.groupBy("photo_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_registers)).cast("bigint").alias("approx_likers"))


def approx_engagement_quantiles(net: Network, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                                accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of per-post engagement over all posts (zeros included).

    Each value returned is an actual engagement value whose rank is within
    n / ``accuracy`` of the requested rank.
    """
    qs = [float(q) for q in quantiles]
    summary = post_stats(net).agg(
        F.percentile_approx("engagement", qs, accuracy).alias("__p"))
    rows = F.array(*[F.struct(F.lit(q).alias("quantile"),
                              F.col("__p")[i].cast("bigint").alias("engagement"))
                     for i, q in enumerate(qs)])
    return summary.select(F.inline(rows))


def approx_monthly_active_accounts(net: Network, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts with a like or comment in each calendar month.

    The default precision (16384 registers, about 0.8% standard error) keeps
    every month within 3% with high probability while each task ships one
    12 KB sketch per month; small months are counted almost exactly.
    """
    acts = (net.likes.select("user_id", "created_at")
            .unionByName(net.comments.select("user_id", "created_at"))
            .where(F.col("created_at").isNotNull()))
    return (acts.groupBy(F.year("created_at").cast("bigint").alias("year"),
                         F.month("created_at").cast("bigint").alias("month"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_accounts")))


EXACT_POST_LIKERS_SQL = """
SELECT photo_id, count(DISTINCT user_id) AS likers FROM likes GROUP BY photo_id
"""

EXACT_MONTHLY_ACTIVE_ACCOUNTS_SQL = """
SELECT CAST(year(created_at) AS BIGINT) AS year, CAST(month(created_at) AS BIGINT) AS month,
       count(DISTINCT user_id) AS accounts
FROM (SELECT user_id, created_at FROM likes UNION ALL SELECT user_id, created_at FROM comments)
WHERE created_at IS NOT NULL GROUP BY 1, 2
"""
