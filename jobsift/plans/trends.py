"""Trend jobs: daily new and open relevant postings by region and title class, and how long they stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.functions.titles import REGIONS, TITLE_CLASSES
from jobsift.operators import lifetimes as L
from jobsift.operators import postings as P
from jobsift.operators import trends as T
from jobsift.plans.common import date_param
from jobsift.sources import tables


def _population(spark: SparkSession, data_dir: str) -> DataFrame:
    postings = P.postings_without_ids(tables.sightings(spark, data_dir))
    return T.population(postings.select("title", "state", "date"))


def region_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.ewma(T.daily_counts_long(_population(spark, data_dir), "region", REGIONS))


def title_class_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.ewma(T.daily_counts_long(_population(spark, data_dir), "title_class", TITLE_CLASSES))


def daily_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.daily_counts_wide(_population(spark, data_dir), "region", REGIONS)


def daily_title_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.daily_counts_wide(_population(spark, data_dir), "title_class", TITLE_CLASSES)


def posting_lifetimes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Days from first to last sighting per region and title class, to estimate how long roles stay open."""
    s = tables.sightings(spark, data_dir)
    return L.lifetimes(L.open_spans(s), date_param(as_of, P.latest_valid_date(s)))


def open_postings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevant postings open on each crawl day: the stock behind the flow of new ones."""
    s = tables.sightings(spark, data_dir)
    days = P.valid_sightings(s, distinct_records=False).select("date").distinct()
    return L.open_by_day(L.open_spans(s), days)
