"""Hybrid recommendation and offline evaluation on Spark DataFrames.

The package turns raw crawl tables of titles, members and reviews into a
catalogue, a ratings table and a member table; clusters titles by their genre
tags; finds similar titles by TF-IDF cosine of their synopses; predicts ratings
with a biased factor model; combines those stages into three top-N
recommenders; and scores the recommenders by precision, recall and F1.

Sub-packages:

* ``sources``   -- declared schemas, Parquet/CSV scans and sinks.
* ``functions`` -- reusable column expressions (list literals, tokens, hashes).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- whole jobs that read the raw tables from a folder.
* ``streaming`` -- Structured Streaming versions of the maintenance jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
