"""The postings table kept current while sightings stream in.

A batch is first reduced to its own postings: first date, and link and text of the latest
sighting. Two such tables merge by taking the earlier date and the later sighting, in any
order and as often as one likes, so redelivered records and repeated batches do no harm.

Merging every batch into one table would write that table again each time. Instead batch n
(from 1) leaves a *segment* that covers as many batches as the lowest set bit of n: batch 5
only itself, batch 6 batches 5 and 6, batch 8 all eight. Half of the batches thus write no
more than their own postings, each posting is written again about log2(n) times in all, and
log2(n) segments together hold the whole table. Which ones follows from n alone, so there
is no list of them to keep.

A posting's ``job_id`` is the number of its latest sighting among all sightings, and a late
one moves all numbers after it. Numbers are therefore given when the table is read, from
the identifiers and times of the records, which each batch keeps beside its segment.

Segments that later ones cover are no longer read and can be removed at any time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators.postings import (
    POSTING_COLUMNS,
    POSTING_KEY,
    SIGHTING_ORDER,
    number_sightings,
    valid_sightings,
    with_posting_key,
)
from jobsift.sources.sinks import read_if_exists, replace_dataset


def current_segments(n: int) -> list[int]:
    """The batches whose segments together cover batches 1 to ``n``, newest first."""
    found = []
    while n:
        found.append(n)
        n &= n - 1
    return found


def batch_postings(valid: DataFrame) -> DataFrame:
    """Postings of some valid sightings: key, first ``date``, and ``last``, the latest sighting."""
    last = F.struct(*SIGHTING_ORDER, "link", "text")
    order = F.struct(*SIGHTING_ORDER)
    return with_posting_key(valid).groupBy(*POSTING_KEY).agg(F.min("date").alias("date"), F.max_by(last, order).alias("last"))


def merge_postings(tables: list[DataFrame]) -> DataFrame:
    """One table of ``batch_postings`` from several."""
    order = F.struct(*(F.col(f"last.{c}") for c in SIGHTING_ORDER))
    together = reduce(DataFrame.unionByName, tables)
    return together.groupBy(*POSTING_KEY).agg(F.min("date").alias("date"), F.max_by("last", order).alias("last"))


def _path(out: str, table: str, n: int) -> str:
    return f"{out}/{table}/batch={n}"


def add_batch(sightings: DataFrame, out: str, n: int) -> None:
    """Merge batch ``n`` (from 1, without gaps) into the table under ``out``; a repeat changes nothing."""
    spark = sightings.sparkSession
    valid = valid_sightings(sightings, distinct_records=False)
    replace_dataset(valid.select(*SIGHTING_ORDER).distinct(), _path(out, "records", n))
    start = n & (n - 1)
    covered = [spark.read.parquet(_path(out, "segments", m)) for m in current_segments(n - 1) if m > start]
    own = batch_postings(valid)
    replace_dataset(merge_postings([own, *covered]) if covered else own, _path(out, "segments", n))
    # Written last: what is read are always complete batches.
    spark.createDataFrame([(n,)], "n long").coalesce(1).write.mode("append").json(f"{out}/batches")


def read_postings(spark: SparkSession, out: str) -> DataFrame:
    """The postings of all batches so far, as ``dedup_postings`` gives them."""
    done = read_if_exists(spark, f"{out}/batches", "json", schema="n long")
    last = None if done is None else done.agg(F.max("n")).first()[0]
    if last is None:
        raise ValueError(f"no batch has been written to {out} yet")
    postings = merge_postings([spark.read.parquet(_path(out, "segments", m)) for m in current_segments(last)])
    records = spark.read.parquet(f"{out}/records").where(F.col("batch") <= last)
    numbers = number_sightings(records).select("record_id", F.col("job_number").alias("job_id"))
    numbered = postings.join(numbers, F.col("last.record_id") == F.col("record_id"))
    return numbered.withColumns({"link": F.col("last.link"), "text": F.col("last.text")}).select(*POSTING_COLUMNS)
