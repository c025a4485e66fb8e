"""Labels for banded measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(x: Column, lo: int, hi: int) -> Column:
    """'No' for 0, 'High' from ``hi`` up, 'Low' below ``lo``, else 'Moderate' (first match wins)."""
    return (F.when(x == 0, F.lit("No"))
            .when(x >= hi, F.lit("High"))
            .when(x < lo, F.lit("Low"))
            .otherwise(F.lit("Moderate")))


def segment_label(activity: Column, engagement: Column,
                  activity_bounds: tuple[int, int], engagement_bounds: tuple[int, int]) -> Column:
    """E.g. 'Low Activity High Engagement'."""
    return F.concat(band(activity, *activity_bounds), F.lit(" Activity "),
                    band(engagement, *engagement_bounds), F.lit(" Engagement"))


def band_sql(x: str, lo: int, hi: int) -> str:
    """The same rule as ``band`` in SQL."""
    return (f"CASE WHEN {x} = 0 THEN 'No' WHEN {x} >= {hi} THEN 'High' "
            f"WHEN {x} < {lo} THEN 'Low' ELSE 'Moderate' END")
