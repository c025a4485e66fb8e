"""Choosing accounts for a campaign by the different followers they reach together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.network import Network
from engagekit.operators.measures import accounts
from engagekit.session import fresh_location
from engagekit.sources.store import materialize

SHORTLIST = 1000  # most followed accounts whose latest counts are remembered
_AT_ONCE = 50


class _Reach:
    """Counts followers that the accounts chosen so far don't reach."""

    def __init__(self, edges: DataFrame):
        self.edges = edges
        self.chosen: list[int] = []

    def added_by(self, edges: DataFrame) -> DataFrame:
        """(user_id, n) of the accounts in ``edges`` that would add a follower."""
        reached = self.edges.where(F.col("user_id").isin(self.chosen)).select("follower_id")
        return edges.join(reached, "follower_id", "left_anti").groupBy("user_id").agg(F.count("*").alias("n"))


def _first(counts: DataFrame, k: int) -> list[tuple[int, int]]:
    return [(n, user) for user, n in counts.orderBy(F.col("n").desc(), "user_id").limit(k).collect()]


def _order(candidate: tuple[int, int]) -> tuple[int, int]:
    """Most followers first, then the smaller id."""
    return -candidate[0], candidate[1]


def campaign_reach_plan(net: Network, k: int = 20, shortlist: int = SHORTLIST) -> DataFrame:
    """Choose up to ``k`` accounts, each the one that adds most followers to those before.

    An account never adds more than it did before, so its last count is a
    bound, and only accounts whose bound could still win are counted again:
    first those of the shortlist, best bounds first, then, if the best of them
    doesn't beat all others' follower counts, the others that it doesn't beat,
    in one distributed count. Returns place, user_id, new_followers and
    total_reach; fewer rows when no account adds a follower.
    """
    where = fresh_location(net.spark, "campaign")
    # sorted by account, so that reading some accounts skips most of the files
    edges = materialize(
        net.follows.where(F.col("follower_id") != F.col("followee_id"))
        .select(F.col("followee_id").alias("user_id"), "follower_id").distinct()
        .join(accounts(net).select(F.col("id").alias("user_id")), "user_id", "left_semi")
        .repartitionByRange("user_id", "follower_id").sortWithinPartitions("user_id"), f"{where}/followers")
    followers = materialize(edges.groupBy("user_id").agg(F.count("*").alias("n")), f"{where}/counts")
    top = _first(followers, shortlist + 1)
    bounds = {user: n for n, user in top[:shortlist]}
    listed, others = list(bounds), top[shortlist:]  # the best of the others stands for all of them
    reach, rows, total = _Reach(edges), [], 0
    while len(rows) < k:
        best = None if reach.chosen else min(top, key=_order, default=None)
        pending = sorted(((n, user) for user, n in bounds.items()), key=_order) if reach.chosen else []
        while pending and (best is None or _order(pending[0]) < _order(best)):
            ids, pending = [user for _, user in pending[:_AT_ONCE]], pending[_AT_ONCE:]
            counted = dict(reach.added_by(edges.where(F.col("user_id").isin(ids))).collect())
            bounds.update({user: counted.get(user, 0) for user in ids})
            best = min([(bounds[user], user) for user in ids] + ([best] if best else []), key=_order)
        if reach.chosen and others and (best is None or others[0][0] >= best[0]):
            rivals = followers.where((F.col("n") >= (best[0] if best else 1)) & ~F.col("user_id").isin(listed + reach.chosen))
            found = _first(reach.added_by(edges.join(rivals.select("user_id"), "user_id", "left_semi")), 1)
            best = min(found + ([best] if best else []), key=_order, default=None)
        if best is None or best[0] == 0:
            break
        total += best[0]
        rows.append((len(rows) + 1, best[1], best[0], total))
        reach.chosen.append(best[1])
        bounds.pop(best[1], None)
    return net.spark.createDataFrame(rows, "place bigint, user_id bigint, new_followers bigint, total_reach bigint")
