"""Jobs over the delivery side of the sighting log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators import quality as Q
from jobsift.sources import sighting_log as L
from jobsift.sources import tables


def load_sighting_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw delivery line parsed into a typed record, with a reason when not usable."""
    return L.parse_lines(tables.sighting_lines(spark, data_dir))


def sighting_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.sighting_json_lines(tables.sightings(spark, data_dir))


def combine_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.combine_feeds(tables.sightings(spark, data_dir), tables.sighting_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.duplicate_lines(tables.sighting_lines(spark, data_dir))


def validate_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validate(tables.sightings(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_deliveries(tables.sightings(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_deliveries(tables.sightings(spark, data_dir))


def approx_distinct_postings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.approx_distinct_postings_per_day(tables.sightings(spark, data_dir))


def write_quarantine(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write records failing a rule, with the rule, to a quarantine table."""
    from jobsift.sources.sinks import append_new

    checked = Q.validate(tables.sightings(spark, data_dir)).where("reason IS NOT NULL")
    append_new(checked, path, "record_id")
