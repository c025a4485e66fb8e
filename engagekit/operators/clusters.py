"""Learned account segments: k-means on activity given and engagement received.

A data-driven alternative to the fixed bands of ``user_segments``. Features
are log1p of the two measures, standardised, clustered with Spark ML's
distributed k-means (k-means|| initialisation, fixed seed). Cluster ids are
renumbered by the mean engagement of their members, so 0 is always the
least engaged segment and labels are stable between runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.network import Network
from engagekit.operators.audience import engagement_and_activity
from engagekit.session import fresh_location
from engagekit.sources.store import materialize


def user_segment_clusters(net: Network, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Every account with its learned segment (0 = least engaged ... k-1 = most)."""
    # stored once: fitting the scaler and k-means and assigning clusters each
    # read the features, which would otherwise rerun every join behind them
    measures = materialize(engagement_and_activity(net).select(
        "user_id", "username", "total_engagement", "total_activity",
        F.log1p("total_activity").alias("__fa"), F.log1p("total_engagement").alias("__fe")),
        fresh_location(net.spark, "segment-features"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["__fa", "__fe"], outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
        KMeans(featuresCol="__features", predictionCol="__cluster", k=k, seed=seed, maxIter=max_iter),
    ]).fit(measures)
    assigned = model.transform(measures)
    order = (assigned.groupBy("__cluster")
             .agg(F.avg("total_engagement").alias("__mean_e"), F.avg("total_activity").alias("__mean_a"))
             .withColumn("segment", (F.row_number().over(
                 Window.orderBy("__mean_e", "__mean_a", "__cluster")) - 1).cast("bigint")))
    return (assigned.join(F.broadcast(order.select("__cluster", "segment")), "__cluster", "inner")
            .select("user_id", "username", "total_engagement", "total_activity", "segment"))
