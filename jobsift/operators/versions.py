"""Every link and text that a posting has had, with the days on which each was current.

A posting's version on a day is the link and text of its last sighting of that day. Days
in a row with the same version are one row; a return to an earlier link and text starts a
new one. So the table grows with the changes, not with the sightings, and any past day's
postings can be read back from it.

Sightings are first reduced to one row for each posting and day, partly before they are
shuffled. The windows after that hold one posting's days, whose number the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.operators.postings import POSTING_KEY, valid_sightings, with_posting_key


def posting_versions(sightings: DataFrame) -> DataFrame:
    """``title, company, city, state, valid_from, valid_to, link, text``; ``valid_to`` is null for the current version.

    Versions are compared exactly, with null equal to null. Days without a sighting belong
    to the version before them.
    """
    keyed = with_posting_key(valid_sightings(sightings, distinct_records=False))
    order = F.struct("delivered_at", "record_id")
    days = keyed.groupBy(*POSTING_KEY, "date").agg(F.max_by("link", order).alias("link"), F.max_by("text", order).alias("text"))
    by_day = Window.partitionBy(*POSTING_KEY).orderBy("date")
    before = F.lag(F.struct("link", "text")).over(by_day)
    # The first day has no day before it; a version of two nulls is still a struct.
    changed = days.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct("link", "text")))
    return changed.select(
        *POSTING_KEY, F.col("date").alias("valid_from"), F.date_sub(F.lead("date").over(by_day), 1).alias("valid_to"), "link", "text"
    )


def versions_on(versions: DataFrame, day: Column) -> DataFrame:
    """The postings known on ``day``, each with the link and text it had then."""
    current = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day))
    return versions.where(current).select(*POSTING_KEY, "link", "text")
