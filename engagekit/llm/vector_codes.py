"""Compressed vectors: each is cut into parts, and each part is stored as the
number of the nearest entry of its codebook.

The nearest entry is searched by equal averages. The squared difference of
two sums over n components is at most n times their squared distance, so
entries are sorted by the sum of their components and searched outward from
the sum of the part; once the squared gap, divided by n, exceeds the best
distance, no entry beyond can be nearer or as near.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import whole_means
from engagekit.llm.text import read
from engagekit.session import fresh_location
from engagekit.sources.store import materialize

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
_STRIDE = 32  # neighbouring entries that are compared at once


def nearest_by_average(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the entry nearest to each vector; the smaller number if several are."""
    width, peak = vectors.shape[1], max(np.abs(vectors).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * width * int(peak) ** 2 < 1 << 53 else np.int64  # doubles multiply faster, while exact
    x, y = vectors.astype(kind), entries.astype(kind)
    squares_x, squares_y = (x * x).sum(axis=1), (y * y).sum(axis=1)
    sums, means = vectors.sum(axis=1), entries.sum(axis=1)
    order = np.argsort(means, kind="stable")
    strides = [np.sort(order[i:i + _STRIDE]) for i in range(0, len(order), _STRIDE)]  # smaller numbers first
    low, high = (np.array([f(means[s]) for s in strides]) for f in (np.min, np.max))
    home = np.searchsorted(low[1:], sums, side="right")
    best = np.full(len(vectors), np.iinfo(np.int64).max // width)
    number = np.full(len(vectors), len(entries))
    for step in range(len(strides)):
        for k, stride in enumerate(strides):
            near = np.zeros(len(vectors), dtype=bool)
            for towards in {k - step, k + step}:
                near |= home == towards
            gap = np.maximum(np.maximum(low[k] - sums, sums - high[k]), 0)
            rows = np.flatnonzero(near & (gap * gap <= best * width))
            if not len(rows):
                continue
            apart = (squares_x[rows, None] - 2 * (x[rows] @ y[stride].T) + squares_y[stride]).astype(np.int64)
            at = apart.argmin(axis=1)
            apart, at = apart[np.arange(len(rows)), at], stride[at]
            better = (apart < best[rows]) | (apart == best[rows]) & (at < number[rows])
            best[rows[better]], number[rows[better]] = apart[better], at[better]
    return number, best


def compress(vectors: DataFrame, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors and encode them: (rows, codebooks).

    ``vectors`` has vec_id, label and embedding; other columns are ignored.
    Components become floor(``scale`` * x). The codebooks start as the
    vectors with the smallest vec_id, and are refined ``rounds`` times. Rows
    are vec_id, label, codes (one entry number per part) and distance, the
    squared distance between the whole vector and its entries. Codebooks are
    whole numbers by part, entry and component.

    Left out are vectors that are NULL or have NULL, non-finite or huge
    components (16,384 and more at the default scale), and vectors of another
    size than most that can be cut into ``parts``. Repeated rows count as often
    as they come; a NULL vec_id sorts last. With fewer vectors than
    ``entries`` there are fewer entries. An empty table gives an empty result.
    """
    good = vectors.where(whole_means.usable(F.col("embedding"), scale) & (F.size("embedding") > 0)
                         & (F.size("embedding") % parts == 0))
    sizes = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    rows = materialize(good.where(F.size("embedding") == (sizes[0]["size"] if sizes else 0)).select(
        "vec_id", "label", whole_means.whole(F.col("embedding"), scale).alias("whole")),
        fresh_location(vectors.sparkSession, "whole-vectors"))
    books = whole_means.starting_books(rows, [F.col("vec_id").asc_nulls_last()], entries, parts)
    books = whole_means.refine(rows, books, nearest_by_average, rounds)
    return whole_means.assign(rows, books, nearest_by_average), books


def embeddings_compressed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table, with the error of each vector and of each label."""
    coded, books = compress(read(spark, base_dir, "embeddings"))
    coded = materialize(coded, fresh_location(spark, "vector-codes"))
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("distance").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), F.col("distance").alias("error"), "label_error",
        F.lit(whole_means.digest(books)).alias("codebooks_sha256"))
