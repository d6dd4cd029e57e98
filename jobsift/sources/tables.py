"""Reading the crawl's tables.

Each table is a Parquet dataset named ``<name>.parquet`` under one data
directory. Readers declare the columns a job needs so that only those reach the
scan (``ReadSchema`` in the plan), and never infer schemas.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the crawl's tables, as stored.
SEARCHES_SCHEMA = (
    "search_id bigint, role string, location string, radius_miles int, "
    "max_age_days int, result_limit int, active boolean"
)
EXEMPLARS_SCHEMA = "exemplar_id bigint, title string, company string, state string, active boolean"
SIGHTINGS_SCHEMA = (
    "record_id bigint, delivered_at timestamp, title string, company string, "
    "location string, link string, date string, text string"
)
SIGHTING_LINES_SCHEMA = "line_id bigint, path string, body string"
RAW_PAGES_SCHEMA = (
    "page_id bigint, kind string, search_id bigint, url string, fetched_at timestamp, "
    "http_status int, html string"
)

SCHEMAS = {
    "searches": SEARCHES_SCHEMA,
    "exemplars": EXEMPLARS_SCHEMA,
    "sightings": SIGHTINGS_SCHEMA,
    "sighting_lines": SIGHTING_LINES_SCHEMA,
    "raw_pages": RAW_PAGES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sightings")


def exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exemplars")


def searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "searches")


def raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_pages")


def sighting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sighting_lines")
