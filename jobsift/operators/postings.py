"""From sightings to postings.

A *sighting* is one search hit in one crawl; the same posting is seen again on
later days, sometimes several times a day and often under a new link. A
*posting* is one (title, company, city, state) -- compared exactly, null equal
to null -- with:

* ``date``: the earliest crawl date it was seen;
* ``link`` and ``text``: those of its latest sighting;
* ``job_id``: the number of its latest sighting when all valid sightings are
  numbered 1..N in (date, delivered_at, record_id) order.

Only *valid* sightings take part: those whose date is a real day written
exactly ``yyyy-MM-dd``, with repeated deliveries of one record (same
record_id) counted once.

Plan shape: the numbering reads only (record_id, date, delivered_at); the
posting aggregate reads the wide columns once and keeps, per posting and per
task, a single candidate for the latest sighting (``max_by`` with map-side
partial aggregation), so a posting seen millions of times never gathers its
rows in one place. The two meet in one join on record_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.dates import strict_date
from jobsift.functions.location import normalize_location
from jobsift.operators.numbering import add_quantile_slices, number_by_segments

POSTING_KEY = ("title", "company", "city", "state")
POSTING_COLUMNS = ("job_id", "title", "company", "state", "city", "date", "link", "text")
SIGHTING_ORDER = ("date", "delivered_at", "record_id")


def with_crawl_date(sightings: DataFrame) -> DataFrame:
    """Replace the raw ``date`` text with the parsed crawl date (null if invalid)."""
    return sightings.withColumn("date", strict_date(F.col("date")))


def valid_sightings(sightings: DataFrame, distinct_records: bool = True) -> DataFrame:
    """Sightings with a valid crawl date, typed as a date; one row per record_id.

    With ``distinct_records=False`` repeated deliveries are kept, for
    aggregates that copies cannot change (min, max, max_by).
    """
    valid = with_crawl_date(sightings.where(F.col("date").isNotNull())).where(F.col("date").isNotNull())
    return valid.dropDuplicates(["record_id"]) if distinct_records else valid


def with_posting_key(sightings: DataFrame) -> DataFrame:
    """Add ``city`` and ``state`` from the normalised location."""
    loc = normalize_location(F.col("location"))
    return sightings.withColumn("city", loc["city"]).withColumn("state", loc["state"])


def latest_valid_date(sightings: DataFrame) -> Column:
    """Scalar subquery: the newest valid crawl date in the log."""
    return with_crawl_date(sightings.select("date")).select(F.max("date")).scalar()


def number_sightings(valid: DataFrame, slices: int = 32) -> DataFrame:
    """``(record_id, date, delivered_at, job_number)``, with job_number = 1..N over
    valid records in (date, delivered_at, record_id) order.

    Segments are crawl days cut into ``slices`` quantile slices of delivery
    time, so no task holds more than a slice of a day.
    """
    records = valid.select("record_id", "date", "delivered_at").distinct()
    sliced = add_quantile_slices(records, "date", F.unix_micros("delivered_at"), slices)
    numbered = number_by_segments(
        sliced,
        "job_number",
        segment_cols=["date", "_slice"],
        segment_order=[F.col("date"), F.col("_slice")],
        row_order=[F.col("delivered_at"), F.col("record_id")],
    )
    return numbered.drop("_slice")


def posting_aggregate(valid_keyed: DataFrame) -> DataFrame:
    """One row per posting key: first date and the latest sighting's id, link, text.

    Input may hold repeated deliveries; they cannot change min or max_by. Each
    field is its own aggregate (the order key is unique, so all pick the same
    sighting), so a job that needs no link or text never reads them.
    """
    order = F.struct(*[F.col(c) for c in SIGHTING_ORDER])
    return valid_keyed.groupBy(*POSTING_KEY).agg(
        F.min("date").alias("date"),
        F.max_by("record_id", order).alias("_last_id"),
        F.max_by("link", order).alias("_last_link"),
        F.max_by("text", order).alias("_last_text"),
    )


def dedup_postings(sightings: DataFrame, slices: int = 32) -> DataFrame:
    """Postings table: ``job_id, title, company, state, city, date, link, text``."""
    valid = valid_sightings(sightings, distinct_records=False)
    numbers = number_sightings(valid, slices).select("record_id", "job_number")
    agg = posting_aggregate(with_posting_key(valid))
    return agg.join(numbers, agg["_last_id"] == numbers["record_id"]).select(
        F.col("job_number").alias("job_id"),
        "title",
        "company",
        "state",
        "city",
        "date",
        F.col("_last_link").alias("link"),
        F.col("_last_text").alias("text"),
    )


def postings_without_ids(sightings: DataFrame) -> DataFrame:
    """Posting key and first-seen date, for jobs that need no job_id.

    Skips the numbering of sightings entirely.
    """
    valid = with_posting_key(valid_sightings(sightings, distinct_records=False))
    return valid.groupBy(*POSTING_KEY).agg(F.min("date").alias("date"))


def first_sightings(sightings: DataFrame) -> DataFrame:
    """Each posting's earliest valid sighting: date and record_id."""
    valid = with_posting_key(valid_sightings(sightings, distinct_records=False))
    order = F.struct(*[F.col(c) for c in SIGHTING_ORDER])
    agg = valid.groupBy(*POSTING_KEY).agg(F.min(order).alias("_first"))
    return agg.select(
        *POSTING_KEY,
        F.col("_first.date").alias("first_date"),
        F.col("_first.record_id").alias("first_record_id"),
    )


def latest_sightings(sightings: DataFrame) -> DataFrame:
    """Each posting's latest valid sighting: date, record_id, link and text."""
    valid = with_posting_key(valid_sightings(sightings, distinct_records=False))
    order = F.struct(*[F.col(c) for c in SIGHTING_ORDER])
    agg = valid.groupBy(*POSTING_KEY).agg(
        F.max_by(F.struct("date", "record_id"), order).alias("_last"),
        F.max_by("link", order).alias("link"),
        F.max_by("text", order).alias("text"),
    )
    return agg.select(
        *POSTING_KEY,
        F.col("_last.date").alias("last_date"),
        F.col("_last.record_id").alias("last_record_id"),
        "link",
        "text",
    )


def posting_ids(sightings: DataFrame, slices: int = 32) -> DataFrame:
    """``(title, company, city, state, job_id)``: the id of each posting."""
    valid = valid_sightings(sightings, distinct_records=False)
    numbers = number_sightings(valid, slices).select("record_id", "job_number")
    order = F.struct(*[F.col(c) for c in SIGHTING_ORDER])
    agg = with_posting_key(valid).groupBy(*POSTING_KEY).agg(F.max_by("record_id", order).alias("_last_id"))
    return agg.join(numbers, agg["_last_id"] == numbers["record_id"]).select(
        *POSTING_KEY, F.col("job_number").alias("job_id")
    )


def key_match(left: DataFrame, right: DataFrame, prefix: str = "_k_") -> Column:
    """Null-safe equality of the posting key; ``right`` holds the key as ``prefix + name``."""
    cond = None
    for k in POSTING_KEY:
        c = left[k].eqNullSafe(right[prefix + k])
        cond = c if cond is None else cond & c
    return cond


def _prefixed_key(prefix: str = "_k_") -> list[Column]:
    return [F.col(k).alias(prefix + k) for k in POSTING_KEY]


def posting_history(sightings: DataFrame, slices: int = 32) -> DataFrame:
    """How long and how often each posting was seen, and how its link and text varied."""
    valid = valid_sightings(sightings)
    numbers = number_sightings(valid, slices).select("record_id", "job_number")
    order = F.struct(*[F.col(c) for c in SIGHTING_ORDER])
    stats = with_posting_key(valid).groupBy(*POSTING_KEY).agg(
        F.max_by("record_id", order).alias("_last_id"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("date").alias("days_seen"),
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct(F.md5("link")).alias("links"),
        F.countDistinct(F.md5("text")).alias("texts"),
    )
    return stats.join(numbers, stats["_last_id"] == numbers["record_id"]).select(
        F.col("job_number").alias("job_id"), "first_date", "last_date", "days_seen", "sightings", "links", "texts"
    )


def value_changes(keyed: DataFrame, value: str) -> DataFrame:
    """Sightings whose ``value`` differs from the posting's previous sighting.

    Null differs from a value and two nulls are equal. Input: valid sightings,
    one per record, with the posting key. Output adds ``_prev``, the previous
    value.

    The comparison runs per posting, date and hour of delivery: inside an hour a
    window gives the previous value; the first sighting of an hour compares with
    the last value of the posting's previous hour, taken from a table of one row
    per posting and hour. A posting seen all the time never lands in one task.
    """
    keyed = keyed.withColumn("_hour", F.floor(F.unix_seconds("delivered_at") / 3600))
    hour_key = [*POSTING_KEY, "date", "_hour"]
    within = Window.partitionBy(*hour_key).orderBy("delivered_at", "record_id")
    rows = keyed.withColumn("_prev_same_hour", F.lag(value).over(within)).withColumn(
        "_pos", F.row_number().over(within)
    )
    last_of_hour = keyed.groupBy(*hour_key).agg(
        F.max_by(F.struct(F.col(value).alias("v")), F.struct("delivered_at", "record_id")).alias("_last")
    )
    by_hour = Window.partitionBy(*POSTING_KEY).orderBy("date", "_hour")
    prev_hour = last_of_hour.select(
        *hour_key,
        F.lag(F.col("_last.v")).over(by_hour).alias("_prev_hour_value"),
        F.lag(F.lit(1)).over(by_hour).isNotNull().alias("_has_prev_hour"),
    )
    prev_hour = prev_hour.select(*[F.col(k).alias("_h_" + k) for k in hour_key], "_prev_hour_value", "_has_prev_hour")
    cond = None
    for k in hour_key:
        c = rows[k].eqNullSafe(prev_hour["_h_" + k])
        cond = c if cond is None else cond & c
    joined = rows.join(prev_hour, cond)
    has_prev = (F.col("_pos") > 1) | F.col("_has_prev_hour")
    prev = F.when(F.col("_pos") > 1, F.col("_prev_same_hour")).otherwise(F.col("_prev_hour_value"))
    return (
        joined.withColumn("_prev", prev)
        .where(has_prev & ~F.col("_prev").eqNullSafe(F.col(value)))
        .drop("_hour", "_prev_same_hour", "_pos", "_prev_hour_value", "_has_prev_hour", *["_h_" + k for k in hour_key])
    )


def _changes_with_ids(sightings: DataFrame, value: Column, slices: int) -> DataFrame:
    keyed = with_posting_key(valid_sightings(sightings)).select(
        *POSTING_KEY, "record_id", "date", "delivered_at", value.alias("_value")
    )
    changes = value_changes(keyed, "_value")
    ids = posting_ids(sightings, slices).select(*_prefixed_key(), "job_id")
    return changes.join(ids, key_match(changes, ids)).drop(*["_k_" + k for k in POSTING_KEY])


def link_changes(sightings: DataFrame, slices: int = 32) -> DataFrame:
    """Each sighting whose link differs from the posting's previous sighting."""
    changes = _changes_with_ids(sightings, F.col("link"), slices)
    return changes.select("job_id", "record_id", "date", F.col("_prev").alias("old_link"), F.col("_value").alias("new_link"))


def text_changes(sightings: DataFrame, slices: int = 32) -> DataFrame:
    """Each sighting whose text differs from the posting's previous sighting, with lengths."""
    # A digest and a length stand for the text, which is too wide to shuffle and sort.
    digest = F.when(F.col("text").isNotNull(), F.struct(F.md5("text").alias("digest"), F.char_length("text").alias("length")))
    changes = _changes_with_ids(sightings, digest, slices)
    return changes.select(
        "job_id",
        "record_id",
        "date",
        F.col("_prev.length").cast("int").alias("old_length"),
        F.col("_value.length").cast("int").alias("new_length"),
    )


def stale_postings(sightings: DataFrame, as_of: Column, idle_days: int = 7, slices: int = 32) -> DataFrame:
    """Postings not seen since before ``as_of - idle_days``; their links have likely expired."""
    valid = with_posting_key(valid_sightings(sightings, distinct_records=False))
    numbers = number_sightings(valid, slices).select("record_id", "job_number")
    order = F.struct(*[F.col(c) for c in SIGHTING_ORDER])
    agg = valid.groupBy(*POSTING_KEY).agg(F.max_by(F.struct("record_id", "date"), order).alias("_last"))
    stale = agg.where(F.col("_last.date") < F.date_sub(as_of, idle_days))
    return stale.join(numbers, F.col("_last.record_id") == numbers["record_id"]).select(
        F.col("job_number").alias("job_id"),
        "title",
        "company",
        "city",
        "state",
        F.col("_last.date").alias("last_date"),
        F.datediff(as_of, F.col("_last.date")).cast("int").alias("idle_days"),
    )


def daily_new_postings(sightings: DataFrame) -> DataFrame:
    """Per crawl date: valid records and postings first seen that date."""
    valid = valid_sightings(sightings, distinct_records=False)
    per_day = valid.groupBy("date").agg(F.countDistinct("record_id").alias("sightings"))
    firsts = with_posting_key(valid).groupBy(*POSTING_KEY).agg(F.min("date").alias("date"))
    new = firsts.groupBy("date").agg(F.count(F.lit(1)).alias("new_postings"))
    return per_day.join(new, "date", "left").select(
        "date", "sightings", F.coalesce("new_postings", F.lit(0)).cast("bigint").alias("new_postings")
    )
