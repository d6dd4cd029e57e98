"""Filters, regions and ranked per-region lists.

The ranked list of a region holds its recent relevant postings, newest first:
rank 1..n by first-seen date descending, then score descending, then job_id.
Ranks are computed per (region, date) segment plus the running size of the
newer segments, so a large region is spread over one task per day instead of
one task for the whole region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.titles import COVERED_STATES, classify_title, is_relevant_title, region_of_state
from jobsift.operators.numbering import number_by_segments

RANKED_COLUMNS = ("region", "rank", "job_id", "title", "company", "date", "city", "state", "link", "score")
HORIZON_DAYS = 14


def relevant(postings: DataFrame) -> DataFrame:
    """Postings whose title names a data role."""
    return postings.where(is_relevant_title(F.col("title")))


def in_regions(postings: DataFrame) -> DataFrame:
    """Postings in a covered state, with their report ``region`` (NJ reports as NY)."""
    return postings.where(F.col("state").isin(*COVERED_STATES)).withColumn("region", region_of_state(F.col("state")))


def recent(postings: DataFrame, as_of: Column, days: int = HORIZON_DAYS) -> DataFrame:
    """Postings first seen on or after ``as_of - days`` (later dates kept)."""
    return postings.where(F.col("date") >= F.date_sub(as_of, days))


def ranking_candidates(postings: DataFrame, as_of: Column, days: int = HORIZON_DAYS) -> DataFrame:
    """Recent relevant postings in the covered states, with ``region``."""
    return in_regions(recent(relevant(postings), as_of, days))


def rank_within_regions(scored: DataFrame) -> DataFrame:
    """Add ``rank`` per region: date desc, score desc, job_id asc."""
    ranked = number_by_segments(
        scored,
        "rank",
        segment_cols=["date"],
        segment_order=[F.col("date").desc()],
        row_order=[F.col("score").desc(), F.col("job_id").asc()],
        group_cols=["region"],
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_n(ranked: DataFrame, n: int | None = 20) -> DataFrame:
    """First ``n`` rows of each region's list; ``None`` keeps all."""
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def report_rows(ranked: DataFrame, base_url: str) -> DataFrame:
    """Display rows: the title becomes a Markdown link to the posting."""
    link = F.concat(F.lit("["), F.col("title"), F.lit("]("), F.lit(base_url), F.col("link"), F.lit(")"))
    return ranked.select(
        "region", "rank", link.alias("title_link"), "company", "date", "city", "state", "score"
    )


def region_counts(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy("region").agg(F.count(F.lit(1)).alias("n"))


def class_region_matrix(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy(classify_title(F.col("title")).alias("title_class"), "region").agg(
        F.count(F.lit(1)).alias("n")
    )


def score_quantiles(ranked: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate score percentiles per region (``percentile_approx``).

    The result is always a score present in the region; its rank error is at
    most ``1 / accuracy`` of the region's row count.
    """
    q = list(quantiles)
    agg = ranked.groupBy("region").agg(F.percentile_approx("score", q, accuracy).alias("_s"))
    return agg.select(
        "region",
        F.posexplode("_s").alias("_i", "score"),
    ).select("region", F.element_at(F.array(*[F.lit(float(x)) for x in q]), F.col("_i") + 1).alias("q"), "score")


def list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per region and job_id in either list: new, dropped or kept, with both ranks."""
    o = old.select("region", "job_id", F.col("rank").alias("old_rank"))
    n = new.select("region", "job_id", F.col("rank").alias("new_rank"))
    both = o.join(n, ["region", "job_id"], "full_outer")
    change = (
        F.when(F.col("old_rank").isNull(), F.lit("new"))
        .when(F.col("new_rank").isNull(), F.lit("dropped"))
        .otherwise(F.lit("kept"))
    )
    return both.select("region", "job_id", change.alias("change"), "old_rank", "new_rank")


def rank_window_check() -> Window:
    """Window that numbers a region's rows in display order (for small inputs and tests)."""
    return Window.partitionBy("region").orderBy(F.col("date").desc(), F.col("score").desc(), F.col("job_id"))
