"""Daily counts of newly seen relevant postings and their smoothed trend.

Population: relevant postings in the covered states, over all history (no
recency filter). A posting counts on its first-seen date, in its region (NJ
as NY) and in its title class. Only *observed* dates -- first-seen dates of
some population posting -- are rows; a series with no posting on an observed
date gets 0 there, and dates with no posting at all are skipped, not filled.

Smoothing is the exponentially weighted mean with span s (decay
``d = 1 - 2 / (s + 1)``, 0.75 for s = 7) over a series' rows in date order:
``y_t = sum_i d^i x_(t-i) / sum_i d^i``. It is computed by folding all rows up to
each day (Horner's rule), which can't overflow. A series has one row per day.

The heavy step is the per-(date, series) count, a partial aggregate; the
series tables hold (series x observed dates) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.titles import REGIONS, TITLE_CLASSES, classify_title
from jobsift.operators.ranking import in_regions, relevant

SPAN = 7


def population(postings: DataFrame) -> DataFrame:
    """Relevant postings in covered states with ``region`` and ``title_class``."""
    return in_regions(relevant(postings)).withColumn("title_class", classify_title(F.col("title")))


def daily_counts_wide(pop: DataFrame, by: str, series) -> DataFrame:
    """One row per observed date, one count column per series value (0 when none)."""
    wide = pop.groupBy("date").pivot(by, list(series)).agg(F.count(F.lit(1)))
    return wide.select("date", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in series])


def daily_counts_long(pop: DataFrame, by: str, series) -> DataFrame:
    """``(series, date, n)`` for every series value and observed date."""
    wide = daily_counts_wide(pop, by, series)
    return wide.unpivot("date", list(series), "series", "n").select("series", "date", "n")


def ewma(df: DataFrame, value: str = "n", by: str = "series", order: str = "date", span: int = SPAN) -> DataFrame:
    """Add ``ewma``: exponentially weighted mean of ``value`` per ``by`` in ``order``.

    Every row counts from the first on. A series has one row per day, so its history
    is bounded by the calendar.
    """
    decay = 1.0 - 2.0 / (span + 1.0)
    frame = Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    history = F.collect_list(F.col(value).cast("double")).over(frame)
    start = F.struct(F.lit(0.0).alias("num"), F.lit(0.0).alias("den"))
    folded = F.aggregate(
        history,
        start,
        lambda acc, x: F.struct(
            (acc["num"] * F.lit(decay) + x).alias("num"),
            (acc["den"] * F.lit(decay) + F.lit(1.0)).alias("den"),
        ),
        lambda acc: acc["num"] / acc["den"],
    )
    return df.withColumn("ewma", folded)
