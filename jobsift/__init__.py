"""jobsift: job-posting analytics as composable Spark DataFrame jobs.

The library turns a crawl of job-board pages and an append-only log of
"sightings" (one record per search hit) into deduplicated postings, TF-IDF
features, similarity scores against hand-picked exemplar postings, ranked
per-region lists and smoothed daily trends.

Layout:

* ``functions``  -- Column -> Column expressions (dates, locations, titles,
  text cleaning, HTML to text).
* ``operators``  -- DataFrame -> DataFrame transformations (dedup, features,
  scoring, ranking, trends, page extraction, data-quality checks).
* ``sources``    -- readers and writers (tables, JSON delivery lines, sinks).
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
* ``plans``      -- the runnable jobs: each takes ``(spark, data_dir)`` and
  returns a DataFrame built from the operators.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
