"""Engagement analytics for photo-sharing networks on Apache Spark.

Load the network's tables with ``engagekit.network.load_network`` and run
the analyses in ``engagekit.operators`` (measures, posts, tags, graph,
audience, cohorts, quality, approx, clusters); multi-step jobs that store
tables live in ``engagekit.plans`` and streaming ingestion in
``engagekit.streaming``.
"""

__version__ = "0.1.0"
