"""A six-account network small enough to work out every answer by hand.

All names, texts and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from engagekit.network import Network
from engagekit.sources import contracts


def day(y: int, m: int, d: int = 1) -> dt.datetime:
    return dt.datetime(y, m, d, 12, 0, 0)


USERS = [(1, "ann", day(2016, 3)), (2, "bob", day(2016, 5)), (3, "cyd", day(2017, 2)),
         (4, "dee", day(2017, 6)), (5, "eve", day(2017, 9)), (6, "fay", day(2016, 11))]
PHOTOS = [(10, "u/10", 1, day(2020, 1, 5)), (11, "u/11", 1, day(2020, 2, 5)),
          (12, "u/12", 2, day(2020, 1, 9)), (13, "u/13", 3, day(2020, 2, 7)),
          (14, "u/14", 2, day(2020, 2, 9))]
LIKES = [(2, 10), (3, 10), (4, 10), (2, 11), (1, 12), (4, 12), (4, 13)]
COMMENTS = [(1, 2, 10), (2, 2, 10), (3, 3, 10), (4, 1, 12), (5, 6, 13)]
FOLLOWS = [(2, 1, 1), (1, 2, 2), (4, 1, 3), (1, 4, 3), (3, 2, 4)]
TAGS = [(1, "tea"), (2, "cake"), (3, "hike"), (4, "misc"), (5, "idle")]
CATEGORIES = [("tea", "Cafe"), ("cake", "Cafe"), ("hike", "Outdoors")]
PHOTO_TAGS = [(10, 1), (10, 2), (11, 3), (13, 4), (14, 1)]


def six_user_network(spark, likes=LIKES, comments=COMMENTS, photos=PHOTOS) -> Network:
    def frame(rows, contract):
        return spark.createDataFrame(rows, contract.schema)
    return Network(
        spark,
        users=frame(USERS, contracts.USERS),
        photos=frame(photos, contracts.PHOTOS),
        likes=frame([(u, p, day(2020, 3)) for u, p in likes], contracts.LIKES),
        comments=frame([(i, f"note {i}", u, p, day(2020, 3)) for i, u, p in comments],
                       contracts.COMMENTS),
        follows=frame([(a, b, day(2020, 4, d)) for a, b, d in FOLLOWS], contracts.FOLLOWS),
        tags=frame([(i, n, day(2019, 1)) for i, n in TAGS], contracts.TAGS),
        photo_tags=frame(PHOTO_TAGS, contracts.PHOTO_TAGS),
        tag_categories=frame(CATEGORIES, contracts.TAG_CATEGORIES),
    )


def empty_network(spark) -> Network:
    return Network(spark, **{c.name: spark.createDataFrame([], c.schema) for c in contracts.ALL_TABLES})
