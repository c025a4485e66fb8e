"""Personal suggestions: accounts to follow and posts to show."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.ranking import number_rows
from engagekit.network import Network
from engagekit.operators.measures import POST_STATS_SQL, accounts, post_stats
from engagekit.operators.tags import CATEGORIZE_TAGS_SQL, interest_counts, post_categories
from engagekit.session import fresh_location
from engagekit.sources.store import materialize

FOLLOWERS_PER_SLICE = 100_000
IDS_PER_ROW = 1000  # longer lists of followed accounts take several rows
SHARED_PICKS = 100_000  # rows of the ranked lists' tops that every executor gets


def _best_per_account(rows: DataFrame, k: int, value: str, item: str) -> DataFrame:
    """The ``k`` rows of each account with the largest value, numbered by ``place``; ties to the smaller item."""
    best = Window.partitionBy("user_id").orderBy(F.col(value).desc(), F.col(item))
    return rows.withColumn("place", F.row_number().over(best).cast("bigint")).where(F.col("place") <= k).select(
        "user_id", "place", item, F.col(value).cast("bigint"))


def _best_of_lists(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From rows (user_id, listed, followed) sorted by account, the ``k`` ids that most lists of an account hold.

    The account itself and ids in a list marked ``followed`` are left out.
    Only one batch and the counts of one account are in memory at a time.
    """
    def count(ids: np.ndarray, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different ``ids`` in ascending order, each with the sum of its ``paths``."""
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        return ids[starts], np.add.reduceat(paths[order], starts)

    def best(account: int, ids: np.ndarray, paths: np.ndarray) -> np.ndarray:
        new = (paths > 0) & (ids != account)
        ids, paths = ids[new], paths[new]
        if len(ids) > k:
            enough = paths >= np.partition(paths, -k)[-k]
            ids, paths = ids[enough], paths[enough]
        order = np.argsort(-paths, kind="stable")[:k]
        return np.stack([np.full(len(order), account), np.arange(1, len(order) + 1), ids[order], paths[order]])

    def rows(found: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)],
                                          ["user_id", "place", "suggested_id", "common_follows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        account, counted = None, ()
        for batch in batches:
            users, lists, found = batch["user_id"].to_numpy(), batch["listed"], []
            offsets, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
            each = np.where(batch["followed"].to_numpy(zero_copy_only=False), -(1 << 60), 1)
            ends = [*(np.flatnonzero(users[1:] != users[:-1]) + 1), len(users)] if len(users) else []
            for start, end in zip([0, *ends], ends):
                more = ids[offsets[start]:offsets[end]], each[start:end].repeat(np.diff(offsets[start:end + 1]))
                if users[start] == account:
                    more = tuple(np.concatenate(both) for both in zip(counted, more))
                elif account is not None:
                    found.append(best(account, *counted))
                account, counted = users[start], count(*more)
            if found:
                yield rows(found)
        if account is not None:
            yield rows([best(account, *counted)])

    return run


def follow_suggestions(net: Network, k: int = 10, followers_per_slice: int = FOLLOWERS_PER_SLICE) -> DataFrame:
    """The ``k`` accounts that most of the accounts an account follows also follow.

    Every account gets the lists of those that it follows, and its own to
    leave out, and counts how many lists hold each id. Lists stay whole on
    their way, as one row for each id in them would be many times as large.
    An account with very many followers would put all copies of its list into
    one task, so its followers are dealt into slices and the list is repeated
    for each slice. Slices grow with the follow table such that at most
    10,000 accounts have several, which are broadcast.
    """
    where = fresh_location(net.spark, "follow-suggestions")
    edges = materialize(net.follows.where(F.col("follower_id") != F.col("followee_id"))
                        .select("follower_id", "followee_id").distinct(), f"{where}/pairs")
    known = accounts(net).select("id")
    size = edges.agg(F.greatest(F.lit(followers_per_slice), F.count("*") / 10_000)).scalar()
    hubs = (edges.groupBy(F.col("followee_id").alias("hub")).agg(F.ceil(F.count("*") / size).alias("slices"))
            .where(F.col("slices") > 1))
    followed = (edges.join(known, F.col("follower_id") == F.col("id"), "left_semi")
                .join(F.broadcast(hubs), F.col("followee_id") == F.col("hub"), "left")
                .select(F.col("follower_id").alias("user_id"), F.col("followee_id").alias("via"),
                        F.pmod(F.xxhash64("follower_id"), F.coalesce("slices", F.lit(1))).alias("slice")))
    pieces = F.transform(F.sequence(F.lit(1), F.size("all"), F.lit(IDS_PER_ROW)), lambda i: F.slice("all", i, IDS_PER_ROW))
    lists = materialize(edges.join(known, F.col("followee_id") == F.col("id"), "left_semi").groupBy("follower_id")
                        .agg(F.sort_array(F.collect_list("followee_id")).alias("all"))
                        .select("follower_id", F.explode(pieces).alias("listed")), f"{where}/lists")
    onward = (lists.join(F.broadcast(hubs), F.col("follower_id") == F.col("hub"), "left")
              .select(F.col("follower_id").alias("via"), "listed",
                      F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("slices", F.lit(1)) - 1)).alias("slice")))
    own = lists.join(known, F.col("follower_id") == F.col("id"), "left_semi").select(
        F.col("follower_id").alias("user_id"), "listed", F.lit(True).alias("followed"))
    gathered = followed.join(onward.hint("merge"), ["via", "slice"]).select("user_id", "listed", F.lit(False).alias("followed"))
    return gathered.unionAll(own).repartition("user_id").sortWithinPartitions("user_id").mapInArrow(
        _best_of_lists(k), "user_id bigint, place bigint, suggested_id bigint, common_follows bigint")


def personal_post_picks(net: Network, k: int = 10, shared_picks: int = SHARED_PICKS) -> DataFrame:
    """The ``k`` most engaging posts from an account's favourite categories that it neither owns nor liked.

    Favourites are the categories tied for the most likes. Posts are ranked
    once per category. An account needs no more of such a list than ``k``
    posts plus as many as it owns or liked there, so it asks for these places
    only. The tops of the lists, which everyone asks for, are broadcast;
    places further down are joined by shuffling.
    """
    most = Window.partitionBy("user_id")
    favourites = (interest_counts(net).where(F.col("tag_category").isNotNull())
                  .withColumn("most", F.max("likes_done").over(most)).where(F.col("likes_done") == F.col("most"))
                  .join(accounts(net).select(F.col("id").alias("user_id")), "user_id", "left_semi"))
    posts = post_stats(net).select("photo_id", F.col("user_id").alias("owner"), "engagement")
    listed = post_categories(net).where(F.col("tag_category").isNotNull()).select("photo_id", "tag_category").join(
        posts, "photo_id")
    ranked = number_rows(listed, [F.col("tag_category"), F.col("engagement").desc(), F.col("photo_id")], "number")
    ranked = materialize(ranked, fresh_location(net.spark, "ranked-posts"))
    starts = ranked.groupBy("tag_category").agg(F.min("number").alias("start"))
    lists = ranked.join(starts, "tag_category").withColumn("at", F.col("number") - F.col("start"))

    own = listed.groupBy(F.col("owner").alias("user_id"), "tag_category").agg(F.count("*").alias("own"))
    needed = favourites.join(own, ["user_id", "tag_category"], "left").select(
        "user_id", "tag_category", (F.lit(k) + F.col("likes_done") + F.coalesce("own", F.lit(0))).alias("needed"))
    stride = 1000  # places are listed in runs, as some accounts like nearly everything
    asked = (needed.select("*", F.explode(F.sequence(F.lit(0), F.col("needed") - 1, F.lit(stride))).alias("first"))
             .select("user_id", "tag_category", F.explode(F.sequence(
                 "first", F.least(F.col("first") + stride, F.col("needed")) - 1)).alias("at")))
    shared = shared_picks // max(1, starts.count())
    tops = asked.where(F.col("at") < shared).join(F.broadcast(lists.where(F.col("at") < shared)), ["tag_category", "at"])
    rest = asked.where(F.col("at") >= shared).join(lists.where(F.col("at") >= shared), ["tag_category", "at"])
    candidates = (tops.unionByName(rest).where(F.col("owner") != F.col("user_id"))
                  .select("user_id", "photo_id", "engagement").distinct()
                  .join(net.likes.select("user_id", "photo_id"), ["user_id", "photo_id"], "left_anti"))
    return _best_per_account(candidates, k, "engagement", "photo_id")


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS a, followee_id AS b FROM follows WHERE follower_id <> followee_id),
p AS (SELECT x.a AS user_id, y.b AS suggested_id, count(*) AS n FROM e x JOIN e y ON y.a = x.b
      WHERE x.a <> y.b AND x.a IN (SELECT id FROM users) AND y.b IN (SELECT id FROM users) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, suggested_id) AS place
      FROM p ANTI JOIN e ON e.a = p.user_id AND e.b = p.suggested_id)
SELECT user_id, CAST(place AS BIGINT) AS place, suggested_id, CAST(n AS BIGINT) AS common_follows
FROM r WHERE place <= 10
"""

PERSONAL_POST_PICKS_SQL = f"""
WITH cat AS ({CATEGORIZE_TAGS_SQL}), s AS ({POST_STATS_SQL}),
l AS (SELECT DISTINCT user_id, photo_id FROM likes),
pt AS (SELECT DISTINCT photo_id, tag_id FROM photo_tags),
m AS (SELECT l.user_id, cat.tag_category, count(*) AS n
      FROM l JOIN pt ON pt.photo_id = l.photo_id JOIN cat ON cat.tag_id = pt.tag_id
      WHERE cat.tag_category IS NOT NULL AND l.user_id IN (SELECT id FROM users) GROUP BY 1, 2),
f AS (SELECT user_id, tag_category FROM m QUALIFY n = max(n) OVER (PARTITION BY user_id)),
pc AS (SELECT DISTINCT pt.photo_id, cat.tag_category FROM pt JOIN cat ON cat.tag_id = pt.tag_id),
c AS (SELECT DISTINCT f.user_id, s.photo_id, s.engagement FROM f JOIN pc ON pc.tag_category = f.tag_category
      JOIN s ON s.photo_id = pc.photo_id WHERE s.user_id <> f.user_id),
r AS (SELECT c.*, row_number() OVER (PARTITION BY c.user_id ORDER BY c.engagement DESC, c.photo_id) AS place
      FROM c ANTI JOIN l ON l.user_id = c.user_id AND l.photo_id = c.photo_id)
SELECT user_id, CAST(place AS BIGINT) AS place, photo_id, engagement FROM r WHERE place <= 10
"""
