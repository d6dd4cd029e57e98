"""Data-quality checks on the sighting log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.dates import strict_date, utc_date
from jobsift.functions.html import trim_unicode
from jobsift.operators.postings import POSTING_KEY, valid_sightings, with_posting_key

MAX_LINK_CHARS = 250
REASONS = ("bad_date", "no_title", "no_company", "no_link", "no_text", "long_link")


def _blank(name: str):
    c = F.col(name)
    return c.isNull() | (trim_unicode(c) == "")


def validate(sightings: DataFrame) -> DataFrame:
    """``(record_id, reason, valid)``: the first rule each record breaks.

    Only a bad date makes a record unusable for the jobs that read valid
    sightings; the other reasons are reported but the record stays valid.
    """
    records = sightings.dropDuplicates(["record_id"])
    reason = (
        F.when(strict_date(F.col("date")).isNull(), F.lit("bad_date"))
        .when(_blank("title"), F.lit("no_title"))
        .when(_blank("company"), F.lit("no_company"))
        .when(_blank("link"), F.lit("no_link"))
        .when(_blank("text"), F.lit("no_text"))
        .when(F.char_length("link") > MAX_LINK_CHARS, F.lit("long_link"))
    )
    return records.select(
        "record_id",
        reason.alias("reason"),
        F.coalesce(reason != "bad_date", F.lit(True)).alias("valid"),
    )


def late_deliveries(sightings: DataFrame, min_lag_days: int = 1) -> DataFrame:
    """Valid records delivered ``min_lag_days`` or more UTC days after their crawl date."""
    valid = valid_sightings(sightings)
    lag = F.datediff(utc_date(F.col("delivered_at")), F.col("date")).cast("int")
    return valid.select("record_id", "date", "delivered_at", lag.alias("lag_days")).where(
        F.col("lag_days") >= min_lag_days
    )


def duplicate_deliveries(sightings: DataFrame) -> DataFrame:
    """Records delivered more than once, with the number of copies."""
    agg = sightings.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("delivered_at").alias("delivered_at")
    )
    return agg.where(F.col("copies") > 1)


def approx_distinct_postings_per_day(sightings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct postings sighted per crawl date (HyperLogLog++).

    The sketch merges map-side, so each day costs a fixed-size register array
    however many sightings it has. Repeated deliveries need no removal: they
    hash to the same posting.
    """
    valid = with_posting_key(valid_sightings(sightings, distinct_records=False))
    key = F.struct(*[F.col(k) for k in POSTING_KEY])
    return valid.groupBy("date").agg(F.approx_count_distinct(key, rsd).alias("postings"))
