"""Rewriting part of the ingest sink, and pages of regions that have emptied."""

import glob

from pyspark.sql import functions as F

from jobsift.operators import reports
from jobsift.plans.pages import write_replayed_window


def test_replay_keeps_the_rest_of_an_hour(spark, tmp_path):
    path = str(tmp_path / "log")
    times = [(1, "2024-03-01 10:05:00"), (2, "2024-03-01 10:40:00"), (3, "2024-03-01 11:05:00"), (4, "2024-03-01 12:00:00")]
    pages = spark.createDataFrame([(i, "listing", 200, t) for i, t in times], "page_id long, kind string, http_status int, t string").withColumn("fetched_at", F.to_timestamp("t"))
    first = spark.createDataFrame([(i, 0, "old") for i, _ in times], "page_id long, pos int, title string")
    write_replayed_window(first, pages, path, "2024-03-01 00:00:00", "2024-03-02 00:00:00")
    again = spark.createDataFrame([(2, 0, "new")], first.schema)
    for _ in range(2):
        write_replayed_window(again, pages, path, "2024-03-01 10:30:00", "2024-03-01 11:30:00")
        rows = spark.read.schema("page_id long, pos int, title string").json(path).collect()
        assert sorted((r.page_id, r.title) for r in rows) == [(1, "old"), (2, "new"), (4, "old")]


def test_a_region_without_postings_gets_an_empty_page(spark, tmp_path):
    schema = "region string, rank int, title string, company string, date date, city string, state string, score double, link string"
    stamp = F.lit("2024-03-31 08:00:00").cast("timestamp")
    ranked = spark.createDataFrame([("OR", 1, "Data Scientist", "Acme", None, "Salem", "OR", 50.0, "/a")], schema)
    for rows, expected in ((ranked, True), (ranked.limit(0), False)):
        reports.write_reports(reports.report_lines(rows, "https://jobs.example.test", stamp), str(tmp_path))
        page = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{tmp_path}/region=OR/part-*"))
        assert ("Acme" in page) == expected and "2024-03-31" in page
