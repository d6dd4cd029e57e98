"""Deduplication, numbering and history on sightings built by the test."""

import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from jobsift.operators import postings as P
from jobsift.operators import upsert as U
from jobsift.operators.numbering import add_quantile_slices, number_by_segments

SCHEMA = (
    "record_id bigint, delivered_at timestamp, title string, company string, "
    "location string, link string, date string, text string"
)


def ts(day, hour=12):
    return datetime.datetime(2024, 1, day, hour, 0, 0)


def test_golden_dedup(spark):
    rows = [
        (1, ts(2), "Data Scientist", "Acme", "Seattle, WA", "/a", "2024-01-02", "old"),
        (2, ts(20), "Data Scientist", "Acme", "Seattle, WA 98101", "/b", "2024-01-20", "new"),
    ]
    out = P.dedup_postings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["job_id"], r["date"], r["link"], r["text"]) == (2, datetime.date(2024, 1, 2), "/b", "new")


def odd_sightings(spark):
    rows = [
        # repeated delivery of one record
        (10, ts(3), "AI Lead", "B", "Remote", "/x", "2024-01-03", "t1"),
        (10, ts(3), "AI Lead", "B", "Remote", "/x", "2024-01-03", "t1"),
        # null title and company are ordinary key values
        (11, ts(4), None, None, None, None, "2024-01-04", None),
        (12, ts(5), None, None, "Remote", "/n", "2024-01-05", "n2"),
        # same day, later delivery wins as the latest
        (13, ts(6, 9), "AI Lead", "B", "Brooklyn, New York, NY", "/y", "2024-01-06", "t2"),
        (14, ts(6, 18), "AI Lead", "B", "Remote", None, "2024-01-06", "t3"),
        # invalid dates are ignored
        (15, ts(7), "AI Lead", "B", "Remote", "/z", "2024-02-30", "bad"),
        (16, ts(7), "AI Lead", "B", "Remote", "/z", "2024/01/07", "bad"),
        # a late delivery of an early date
        (17, ts(9), "AI Lead", "B", "Remote", "/w", "2024-01-02", "t0"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_odd_dedup(spark):
    out = {(r["title"], r["city"]): r for r in P.dedup_postings(odd_sightings(spark)).collect()}
    assert set(out) == {("AI Lead", "NA"), (None, "NA")}
    lead = out[("AI Lead", "NA")]
    # numbering: 17 (01-02), 10 (01-03), 11, 12, 13, 14 -> record 14 is number 6
    assert (lead["job_id"], lead["date"], lead["link"], lead["text"]) == (6, datetime.date(2024, 1, 2), None, "t3")
    none = out[(None, "NA")]
    assert (none["job_id"], none["link"], none["text"]) == (4, "/n", "n2")


def test_link_changes_against_window(spark):
    s = odd_sightings(spark)
    got = sorted((r["record_id"], r["old_link"], r["new_link"]) for r in P.link_changes(s).collect())
    assert got == [(10, "/w", "/x"), (12, None, "/n"), (13, "/x", "/y"), (14, "/y", None)]


def test_segmented_numbering_equals_global_window(spark):
    rows = [(i, datetime.date(2024, 1, 1 + (i * 7) % 5), (i * 37) % 11, i) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, d date, t long, tie long")
    sliced = add_quantile_slices(df, "d", F.col("t"), slices=4)
    ours = number_by_segments(sliced, "n", ["d", "_slice"], [F.col("d"), F.col("_slice")], [F.col("t"), F.col("tie")])
    ref = df.withColumn("n2", F.row_number().over(Window.orderBy("d", "t", "tie")))
    joined = ours.join(ref, "id").where(F.col("n") != F.col("n2"))
    assert joined.count() == 0
    assert ours.select(F.max("n")).first()[0] == 500


def test_upsert_with_late_sightings_equals_rebuild(spark):
    s = odd_sightings(spark)
    valid = P.valid_sightings(s)
    before = valid.where(F.col("record_id").isin(10, 11, 12, 13))
    postings = P.dedup_postings(s.join(before.select("record_id"), "record_id", "left_semi"))
    state = before.select("record_id", "date", "delivered_at")
    batch = U.new_sightings(s, state, F.lit("2024-01-31").cast("date"))
    assert U.ordering_holds(state, batch)
    merged = U.merge(postings, state, batch)
    expected = P.dedup_postings(s)
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0
