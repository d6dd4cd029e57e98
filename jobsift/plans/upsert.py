"""Incremental maintenance of the postings table, one crawl day at a time.

The postings table and its merge state (the merged records) are kept as
``as_of=<day>`` versions under two folders. Merging day D reads the newest
version before D, adds every valid sighting dated on or before D that is not
merged yet (late deliveries included), and writes version D. The result equals
a full rebuild over the same sightings, job_ids included. A rerun for a day
that is already merged changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import upsert as U
from jobsift.plans.common import date_param
from jobsift.sources.sinks import read_if_exists, replace_partitions


def merge_day(postings: DataFrame, state: DataFrame, sightings: DataFrame, day) -> tuple[DataFrame, DataFrame]:
    """``(postings, state)`` after merging the not yet merged sightings dated <= ``day``."""
    through = date_param(day, None)
    batch = U.new_sightings(sightings, state, through)
    new_state = U.merged_state(state, batch)
    if U.ordering_holds(state, batch):
        return U.merge(postings, state, batch), new_state
    return U.rebuild(sightings, new_state), new_state


def upsert_postings_table(spark: SparkSession, sightings: DataFrame, table_path: str, state_path: str, day) -> DataFrame:
    """Merge ``day`` into the versioned postings table and return version ``day``."""
    day_text = str(day)
    table = read_if_exists(spark, table_path)
    state = read_if_exists(spark, state_path)
    if table is not None and table.where(F.col("as_of") == F.lit(day_text).cast("date")).limit(1).count() > 0:
        return table.where(F.col("as_of") == F.lit(day_text).cast("date")).drop("as_of")
    if table is None:
        postings = spark.createDataFrame([], U.dedup_postings(sightings).schema)
        merged_records = spark.createDataFrame([], "record_id bigint, date date, delivered_at timestamp")
    else:
        last = table.where(F.col("as_of") < F.lit(day_text).cast("date")).agg(F.max("as_of")).scalar()
        postings = table.where(F.col("as_of") == last).drop("as_of")
        merged_records = state.where(F.col("as_of") == last).drop("as_of")
    new_postings, new_state = merge_day(postings, merged_records, sightings, day_text)
    as_of = F.lit(day_text).cast("date").alias("as_of")
    replace_partitions(new_state.select("*", as_of), state_path, ["as_of"])
    replace_partitions(new_postings.select("*", as_of), table_path, ["as_of"])
    return read_if_exists(spark, table_path).where(F.col("as_of") == F.lit(day_text).cast("date")).drop("as_of")
