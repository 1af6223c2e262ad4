"""Whole jobs: each public function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the raw crawl tables ``animes.parquet``,
``profiles.parquet`` and ``reviews.parquet``.
"""
