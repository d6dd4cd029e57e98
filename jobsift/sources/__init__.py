"""Readers and writers: the crawl's Parquet tables, JSON delivery lines and
the sinks the jobs write to."""
