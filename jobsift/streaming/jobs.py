"""Structured Streaming jobs.

Every job reads a file source with a declared schema and keeps its progress in
a checkpoint folder, so it can be stopped and restarted at any time. Outputs
are either Spark's exactly-once file sink or ``foreachBatch`` writers that are
safe to repeat for the same batch: rows are appended only when their key is not
there yet, and versions are written under the batch id, so a batch replayed
after a failure leaves the same state as one clean run.

* ``sighting_log_stream``: delivery lines -> typed sighting records, by
  delivery hour; lines that are not good records go to a quarantine.
* ``daily_counts_stream``: running per-date counts of distinct records and of
  distinct (title, company) pairs; late records update their date's counts.
* ``postings_stream``: the postings table kept equal to a full rebuild, one
  batch at a time.
* ``page_ingest_stream``: stored pages -> sighting records, each when its day has ended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators.postings import valid_sightings
from jobsift.session import intermediates
from jobsift.sources import tables
from jobsift.sources.sighting_log import parse_lines
from jobsift.sources.sinks import read_if_exists, replace_partitions
from jobsift.streaming.pages import SETTLED, late_cards, settled_cards
from jobsift.streaming.postings import add_batch, read_postings


def _source(spark: SparkSession, path: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def sighting_log_stream(
    spark: SparkSession,
    source: str,
    records_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start the delivery-line stream; returns the two running queries."""
    parsed = parse_lines(_source(spark, source, tables.SIGHTING_LINES_SCHEMA, max_files))
    good = parsed.where(F.col("reason").isNull()).drop("reason", "path")
    bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "path", "reason")
    q1 = _trigger(
        good.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(checkpoint, "records"))
        .partitionBy("delivered_hour"),
        available_now,
    ).start(records_path)
    q2 = _trigger(
        bad.writeStream.format("parquet").option("checkpointLocation", os.path.join(checkpoint, "quarantine")),
        available_now,
    ).start(quarantine_path)
    return [q1, q2]


def daily_counts_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start the running per-date counts; returns the running query.

    The distinct valid records are kept as a state table partitioned by crawl
    date. Repeated deliveries share their date, so each batch reads only the
    partitions of the dates it touches, appends the records not seen yet and
    rewrites those dates' counts. Late records update their date's counts;
    work per batch is bounded by the dates it touches, not by the whole log.
    """
    records_path = os.path.join(out, "records")
    counts_path = os.path.join(out, "counts")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with intermediates() as kept:
            add_days(kept.keep(batch.dropDuplicates(["record_id"])))

    def add_days(valid: DataFrame) -> None:
        session = valid.sparkSession
        days = sorted({r[0] for r in valid.select("date").distinct().collect()})
        if not days:
            return
        day_filter = F.col("date").isin(*days)
        existing = read_if_exists(session, records_path)
        seen = None if existing is None else existing.where(day_filter)
        fresh = valid if seen is None else valid.join(seen.select("record_id"), "record_id", "left_anti")
        # A file for each day, or a few for a large one, and not one for each day and task.
        fresh.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(records_path)
        day_records = session.read.parquet(records_path).where(day_filter)
        per_pair = day_records.groupBy("date", "title", "company").agg(F.count(F.lit(1)).alias("_n"))
        counts = per_pair.groupBy("date").agg(F.sum("_n").alias("records"), F.count(F.lit(1)).alias("postings"))
        replace_partitions(counts.withColumn("day", F.col("date").cast("string")), counts_path, ["day"])

    # A batch is read with all columns of its stream, so texts and links are left out before.
    stream = valid_sightings(_source(spark, source, tables.SIGHTINGS_SCHEMA, max_files), distinct_records=False)
    counted = stream.select("record_id", "date", "title", "company")
    return [
        _trigger(
            counted.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint), available_now
        ).start()
    ]


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "counts")).select("date", "records", "postings")


def postings_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start the stream that merges sightings into the postings under ``out``; returns the running query.

    ``read_postings`` reads the table; see ``jobsift.streaming.postings``.
    """
    stream = _source(spark, source, tables.SIGHTINGS_SCHEMA, max_files)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: add_batch(batch, out, batch_id + 1))
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def page_ingest_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
    lateness: str = "10 minutes",
):
    """Start the page stream; see ``jobsift.streaming.pages``. Returns the running query.

    Records and rejected cards go to one table under ``out``, partitioned by ``outcome``.
    """
    pages = _source(spark, source, tables.RAW_PAGES_SCHEMA, max_files).withWatermark("fetched_at", lateness)
    outcome = F.when(F.col("reason").isNull(), F.lit("record")).otherwise(F.lit("reject"))
    settled = settled_cards(pages).withColumn("outcome", outcome)
    cards = settled.unionByName(late_cards(pages).withColumn("outcome", F.lit("late")))
    writer = cards.writeStream.format("parquet").partitionBy("outcome")
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start(out)


def _read_settled(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(f"{SETTLED}, outcome string").parquet(out)  # nothing may be written yet


def read_page_records(spark: SparkSession, out: str) -> DataFrame:
    cards = _read_settled(spark, out).where(F.col("outcome") == "record")
    return cards.select("page_id", "pos", "title", "company", "location", "link", "date", "text")


def read_page_rejects(spark: SparkSession, out: str) -> DataFrame:
    cards = _read_settled(spark, out).select("page_id", "pos", "reason", "outcome")
    # A page that arrived while its day closed can have been taken in after all.
    late = cards.where(F.col("outcome") == "late").join(cards.where(F.col("outcome") != "late"), ["page_id", "pos"], "left_anti")
    return cards.where(F.col("outcome") == "reject").unionByName(late).select("page_id", "pos", "reason")


__all__ = [
    "sighting_log_stream",
    "daily_counts_stream",
    "read_daily_counts",
    "postings_stream",
    "read_postings",
    "page_ingest_stream",
    "read_page_records",
    "read_page_rejects",
]
