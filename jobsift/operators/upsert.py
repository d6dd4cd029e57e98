"""Merging new sightings into an existing postings table.

A full rebuild numbers every valid sighting in (date, delivered_at, record_id)
order. New sightings normally sort after every merged sighting of their own
date (they reached the log later) and before those of later dates, so the
merge can be exact without renumbering history:

* a new sighting's number is its rank within the batch plus T(d), the number
  of merged sightings dated on or before its date d;
* an existing job_id j moves up by the number of new sightings with
  T(d) < j, because exactly those now come before it;
* per posting, the first-seen date is the earlier of the two and the latest
  sighting is the one with the larger number.

The per-date shifts form a short array (one entry per date in the batch) used
as a scalar subquery, so no join over the postings is needed to shift them.
The merge state is the set of merged records, which makes a rerun a no-op and
counts repeated deliveries once. If a new sighting would sort before an
already merged one of its date, the incremental rule does not hold and the
postings are rebuilt from the merged records instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.operators.postings import (
    POSTING_COLUMNS,
    POSTING_KEY,
    dedup_postings,
    number_sightings,
    valid_sightings,
    with_posting_key,
)

STATE_COLUMNS = ("record_id", "date", "delivered_at")


def new_sightings(sightings: DataFrame, state: DataFrame, through) -> DataFrame:
    """Valid sightings dated on or before ``through`` that are not merged yet."""
    valid = valid_sightings(sightings).where(F.col("date") <= through)
    return valid.join(state.select("record_id"), "record_id", "left_anti")


def ordering_holds(state: DataFrame, batch: DataFrame) -> bool:
    """True when every new sighting sorts after all merged sightings of its date."""
    order = F.struct("delivered_at", "record_id")
    last_merged = state.groupBy("date").agg(F.max(order).alias("_m"))
    first_new = batch.groupBy("date").agg(F.min(order).alias("_n"))
    broken = last_merged.join(first_new, "date").where(F.col("_n") < F.col("_m")).limit(1)
    return broken.count() == 0


def merge(postings: DataFrame, state: DataFrame, batch: DataFrame) -> DataFrame:
    """The postings table after merging ``batch`` (valid, one per record, not yet
    merged) into ``postings`` whose merged records are ``state``."""
    old_counts = state.groupBy("date").agg(F.count(F.lit(1)).alias("_old"))
    batch_counts = batch.groupBy("date").agg(F.count(F.lit(1)).alias("_b"))
    # One row per crawl date: bounded by the calendar.
    dates = old_counts.join(batch_counts, "date", "full_outer").na.fill(0, ["_old", "_b"])
    cumulative = dates.withColumn(
        "_t", F.sum("_old").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    )
    offsets = cumulative.where(F.col("_b") > 0).select("date", "_t", "_b")
    shifts = offsets.select(F.array_sort(F.collect_list(F.struct("_t", "_b")))).scalar()

    numbered = number_sightings(batch).select("record_id", F.col("job_number").alias("_rank"))
    keyed = (
        with_posting_key(batch)
        .join(numbered, "record_id")
        .join(F.broadcast(offsets.select("date", "_t")), "date")
        .withColumn("_num", F.col("_rank") + F.col("_t"))
    )
    fresh = keyed.groupBy(*POSTING_KEY).agg(
        F.min("date").alias("_b_date"),
        F.max_by(F.struct(F.col("_num").alias("num"), "link", "text"), F.col("_num")).alias("_b_last"),
    )
    shifted = (
        postings.withColumn("_shifts", shifts)
        .withColumn(
            "job_id",
            F.col("job_id")
            + F.aggregate(
                F.filter("_shifts", lambda s: s["_t"] < F.col("job_id")),
                F.lit(0).cast("bigint"),
                lambda acc, s: acc + s["_b"],
            ),
        )
        .drop("_shifts")
    )
    renamed = fresh.select(*[F.col(k).alias(f"_f_{k}") for k in POSTING_KEY], "_b_date", "_b_last")
    cond = None
    for k in POSTING_KEY:
        c = shifted[k].eqNullSafe(renamed[f"_f_{k}"])
        cond = c if cond is None else cond & c
    both = shifted.join(renamed, cond, "full_outer")
    take_new = F.col("job_id").isNull() | (F.col("_b_last.num") > F.col("job_id"))
    # Key values come from whichever side holds the posting (null is a value).
    key_cols = [F.when(F.col("job_id").isNull(), F.col(f"_f_{k}")).otherwise(F.col(k)).alias(k) for k in POSTING_KEY]
    merged = both.select(
        F.when(take_new, F.col("_b_last.num")).otherwise(F.col("job_id")).alias("job_id"),
        *key_cols,
        F.least(F.col("date"), F.col("_b_date")).alias("date"),
        F.when(take_new, F.col("_b_last.link")).otherwise(F.col("link")).alias("link"),
        F.when(take_new, F.col("_b_last.text")).otherwise(F.col("text")).alias("text"),
    )
    return merged.select(*POSTING_COLUMNS)


def merged_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    return state.select(*STATE_COLUMNS).unionByName(batch.select(*STATE_COLUMNS))


def rebuild(sightings: DataFrame, state: DataFrame) -> DataFrame:
    """Postings from scratch over the sightings whose records are in ``state``."""
    chosen = sightings.join(state.select("record_id").distinct(), "record_id", "left_semi")
    return dedup_postings(chosen)
