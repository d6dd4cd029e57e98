"""Jobs over the sighting log: postings, their identity and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.location import normalize_location
from jobsift.operators import dimensions as D
from jobsift.operators import postings as P
from jobsift.operators import versions as V
from jobsift.plans.common import date_param
from jobsift.sources import tables
from jobsift.sources.runs import Run


def dedup_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per posting: first-seen date, latest link and text, job_id."""
    return P.dedup_postings(tables.sightings(spark, data_dir))


def normalize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw location with its city, state and sighting count."""
    s = tables.sightings(spark, data_dir).select("location")
    counts = s.groupBy("location").agg(F.count(F.lit(1)).alias("sightings"))
    loc = normalize_location(F.col("location"))
    return counts.select(
        "location",
        loc["city"].alias("city"),
        loc["state"].alias("state"),
        F.concat_ws(",", loc["city"], loc["state"]).alias("normalized"),
        "sightings",
    )


def assign_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records numbered 1..N in (date, delivered_at, record_id) order."""
    valid = P.valid_sightings(tables.sightings(spark, data_dir), distinct_records=False)
    return P.number_sightings(valid).select("record_id", "date", "job_number")


def first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.first_sightings(tables.sightings(spark, data_dir))


def latest_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.latest_sightings(tables.sightings(spark, data_dir))


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.posting_history(tables.sightings(spark, data_dir))


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.link_changes(tables.sightings(spark, data_dir))


def posting_text_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.text_changes(tables.sightings(spark, data_dir))


def posting_versions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every link and text that each posting has had, with the days each was current.

    ``jobsift.operators.versions.versions_on`` reads the postings of any past day from the
    table, which is under ``output_dir`` (by default in the warehouse).
    """
    run = Run(spark, output_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/jobsift/versions", settings=data_dir)
    written = run.write("posting_versions", lambda: V.posting_versions(tables.sightings(spark, data_dir)))
    run.finish()
    return written


def stale_postings(spark: SparkSession, data_dir: str, as_of=None, idle_days: int = 7) -> DataFrame:
    """Postings idle for more than ``idle_days`` before ``as_of`` (default: newest crawl date)."""
    s = tables.sightings(spark, data_dir)
    return P.stale_postings(s, date_param(as_of, P.latest_valid_date(s)), idle_days)


def daily_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.daily_new_postings(tables.sightings(spark, data_dir))


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.location_dimension(P.postings_without_ids(tables.sightings(spark, data_dir)))


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.company_dimension(P.postings_without_ids(tables.sightings(spark, data_dir)))


def normalize_postings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split the postings into linked tables for ad hoc queries, and return the central one.

    Writes titles, companies, locations and postings under ``output_dir`` (by default in
    the warehouse). They change together: ``jobsift.sources.runs.read_current`` gives the
    tables of the last run in which every key was found in its own table.
    """
    run = Run(spark, output_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/jobsift/normalized", settings=data_dir)
    whole = run.write("wide_postings", lambda: dedup_postings(spark, data_dir))
    titles = run.write("titles", lambda: D.title_dimension(whole))
    companies = run.write("companies", lambda: D.company_dimension(whole))
    locations = run.write("locations", lambda: D.location_dimension(whole))
    linked = run.write("postings", lambda: D.link_dimensions(whole, titles, companies, locations))
    lost = D.unresolved_keys(linked, {"title_id": titles, "company_id": companies, "location_id": locations})
    if lost:
        raise ValueError(f"postings with a key that is missing or repeated in its table: {lost}")
    run.finish()
    return linked
