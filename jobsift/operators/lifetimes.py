"""How long postings stay open, and how many are open on each day.

A posting is open from the first to the last day on which it was sighted, days without a
sighting included. The open postings of a day are a running sum of those that opened less
those that were seen for the last time before, so no posting is repeated for each of its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.titles import REGIONS, TITLE_CLASSES
from jobsift.operators.postings import POSTING_KEY, valid_sightings, with_posting_key
from jobsift.operators.trends import population

IDLE_DAYS = 7  # a posting seen within so many days may still be open


def open_spans(sightings: DataFrame) -> DataFrame:
    """``region, title_class, first_date, last_date`` of each relevant posting in a covered state."""
    keyed = with_posting_key(valid_sightings(sightings.select("record_id", "date", "title", "company", "location"), distinct_records=False))
    spans = keyed.groupBy(*POSTING_KEY).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return population(spans).select("region", "title_class", "first_date", "last_date")


def lifetimes(spans: DataFrame, as_of: Column, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Per region and title class: ``postings``, ``mean_days``, ``median_days`` and ``still_open``.

    Lifetimes are counted first: there are at most as many as the log has days, so the
    exact median needs no sorting of postings.
    """
    days = F.datediff("last_date", "first_date")
    may_grow = F.col("last_date") >= F.date_sub(as_of, idle_days)
    counted = spans.groupBy("region", "title_class", days.alias("_days")).agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(may_grow, 1)).alias("_open"))
    return counted.groupBy("region", "title_class").agg(
        F.sum("_n").alias("postings"),
        (F.sum(F.col("_days") * F.col("_n")) / F.sum("_n")).alias("mean_days"),
        F.percentile("_days", F.lit(0.5), F.col("_n")).alias("median_days"),
        F.sum("_open").alias("still_open"),
    )


def open_by_day(spans: DataFrame, days: DataFrame) -> DataFrame:
    """``date, region, title_class, open, opened, last_seen`` for each of ``days`` (column ``date``), zeros included.

    ``days`` must hold every first and last date.
    """
    ends = F.explode(F.array(F.struct(F.col("first_date").alias("date"), F.lit(1).alias("o")), F.struct(F.col("last_date").alias("date"), F.lit(0).alias("o"))))
    counts = (
        spans.select("region", "title_class", ends.alias("_e"))
        .groupBy("region", "title_class", F.col("_e.date").alias("date"))
        .agg(F.sum("_e.o").alias("opened"), F.sum(1 - F.col("_e.o")).alias("last_seen"))
    )
    regions, classes = (F.explode(F.array(*map(F.lit, names))) for names in (REGIONS, TITLE_CLASSES))
    series = days.select("date", regions.alias("region")).select("date", "region", classes.alias("title_class"))
    whole = series.join(counts, ["date", "region", "title_class"], "left").fillna(0, ["opened", "last_seen"])
    so_far = Window.partitionBy("region", "title_class").orderBy("date")
    still_open = F.sum(F.col("opened") - F.col("last_seen")).over(so_far) + F.col("last_seen")
    return whole.select("date", "region", "title_class", still_open.alias("open"), "opened", "last_seen")
