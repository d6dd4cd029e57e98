"""Runnable jobs. Each takes ``(spark, data_dir)`` (plus optional parameters),
reads the crawl's tables from ``data_dir`` and returns a lazy DataFrame."""
