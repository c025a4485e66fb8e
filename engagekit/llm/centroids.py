"""Clusters of vectors around centroids, with distances from lookup tables.

Components are whole numbers of few different values. For each component the
squared differences between its values and the centroids are tabulated once
per batch, so that the distances of a vector are sums of table rows instead
of products.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import whole_means
from engagekit.llm.text import read
from engagekit.session import fresh_location
from engagekit.sources.store import materialize

SCALE = 64
DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1


def nearest_by_tables(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the centroid nearest to each vector; the smaller number if several are."""
    distances = np.zeros((len(vectors), len(centroids)), np.int64)
    for component, centres in zip(vectors.T, centroids.T):
        values, at = np.unique(component, return_inverse=True)
        distances += (np.subtract.outer(values, centres) ** 2)[at]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(vectors)), nearest]


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
            scale: int = SCALE, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Group vectors around ``clusters`` centroids: (rows, centroids).

    ``vectors`` has vec_id and embedding; other columns are ignored.
    Components become floor(``scale`` * x). The centroids start as vectors
    drawn by a hash of ``seed`` and vec_id, and move ``rounds`` times to the
    mean of their vectors, rounded down; one without vectors stays. Rows are
    vec_id, cluster (from 0) and distance, squared.

    Left out are vectors that are NULL, have another number of components
    than ``dimensions``, or have NULL, non-finite or huge components (262,144
    and more at the default scale). Repeated rows count as often as they
    come; a NULL vec_id is drawn last. With fewer vectors than ``clusters``
    there are fewer centroids. An empty table gives an empty result.
    """
    vector = F.col("embedding")
    rows = materialize(vectors.where((F.size(vector) == dimensions) & whole_means.usable(vector, scale)).select(
        "vec_id", whole_means.whole(vector, scale).alias("whole")), fresh_location(vectors.sparkSession, "whole-vectors"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    books = whole_means.starting_books(rows, [drawn.asc_nulls_last()], clusters, 1)
    books = whole_means.refine(rows, books, nearest_by_tables, rounds)
    return whole_means.assign(rows, books, nearest_by_tables).select(
        "vec_id", F.col("codes")[0].alias("cluster"), "distance"), books[0]


def embeddings_clustered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of the whole ``embeddings`` table, with the summed distances of each cluster and of all."""
    found, centroids = cluster(read(spark, base_dir, "embeddings"))
    found = materialize(found, fresh_location(spark, "clusters"))
    sums = found.groupBy("cluster").agg(F.sum("distance")).collect()  # one row per centroid
    about = spark.createDataFrame([(c, s, sum(t for _, t in sums), whole_means.digest(centroids[c])) for c, s in sums],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
