"""Dimension tables with surrogate ids, for ad hoc querying of postings.

Ids number the members in ascending UTF-8 byte order (Spark compares strings
by their UTF-8 bytes). Numbering uses segments -- the state for locations,
the first two bytes for companies -- so no single task orders the whole
dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.titles import classify_title
from jobsift.operators.numbering import number_by_segments


def location_dimension(postings: DataFrame) -> DataFrame:
    """``(location_id, city, state, postings)``, ids by state then city."""
    counts = postings.groupBy("city", "state").agg(F.count(F.lit(1)).alias("postings"))
    return number_by_segments(
        counts,
        "location_id",
        segment_cols=["state"],
        segment_order=[F.col("state")],
        row_order=[F.col("city")],
    ).select("location_id", "city", "state", "postings")


def _number_by_bytes(df: DataFrame, column: str, id_col: str) -> DataFrame:
    """Number distinct texts from 1 in byte order, in segments of equal first two bytes."""
    led = df.withColumn("_lead", F.substring(F.hex(F.col(column)), 1, 4))
    return number_by_segments(led, id_col, ["_lead"], [F.col("_lead")], [F.col(column)]).drop("_lead")


def title_dimension(postings: DataFrame) -> DataFrame:
    """``(title_id, title, title_class)`` for each distinct non-null title, compared exactly."""
    titles = postings.where(F.col("title").isNotNull()).select("title").distinct()
    return _number_by_bytes(titles, "title", "title_id").select("title_id", "title", classify_title(F.col("title")).alias("title_class"))


def company_dimension(postings: DataFrame) -> DataFrame:
    """``(company_id, company, postings, first_date)`` for non-null companies."""
    counts = (
        postings.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("postings"), F.min("date").alias("first_date"))
    )
    return _number_by_bytes(counts, "company", "company_id").select("company_id", "company", "postings", "first_date")


def link_dimensions(postings: DataFrame, titles: DataFrame, companies: DataFrame, locations: DataFrame) -> DataFrame:
    """Postings with the ids of their title, company and location instead of the texts.

    A null title or company has a null id; a location always has one.
    """
    place = locations.select("location_id", F.col("city").alias("_city"), F.col("state").alias("_state"))
    same_place = F.col("city").eqNullSafe(F.col("_city")) & F.col("state").eqNullSafe(F.col("_state"))
    linked = (
        postings.join(titles.select("title", "title_id"), "title", "left")
        .join(companies.select("company", "company_id"), "company", "left")
        .join(place, same_place, "left")
    )
    return linked.select("job_id", "title_id", "company_id", "location_id", "date", "link", "text")


def unresolved_keys(linked: DataFrame, dimensions: dict[str, DataFrame]) -> dict[str, int]:
    """How many postings hold an id that doesn't occur exactly once in its dimension, by id column."""
    found = {}
    for key, table in dimensions.items():
        once = table.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1)
        found[key] = linked.where(F.col(key).isNotNull()).join(once, key, "left_anti").count()
    return {key: n for key, n in found.items() if n}
