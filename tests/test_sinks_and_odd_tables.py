"""Writers round-trip and are safe to rerun; every job runs on the odd tables."""

import inspect
import json
import os

import pytest
from pyspark.sql import functions as F

from jobsift.operators import reports as RP
from jobsift.plans import features, log, pages, postings, ranking, refresh, trends
from jobsift.sources import sighting_log as L
from jobsift.sources import sinks, tables

JOBS = [
    (m, name)
    for m in (postings, pages, log, features, ranking, trends)
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__
    and not name.startswith(("_", "write_"))
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
]


def test_json_lines_round_trip(spark, sf001, tmp_path):
    s = tables.sightings(spark, sf001)
    lines = L.sighting_json_lines(s).collect()
    stored = {r["record_id"]: r for r in s.dropDuplicates(["record_id"]).collect()}
    for r in lines:
        obj = json.loads(r["line"])
        assert list(obj) == list(L.FIELDS)
        assert "\n" not in r["line"]
        assert all(obj[f] == stored[r["record_id"]][f] for f in L.FIELDS)
    out = str(tmp_path / "log")
    L.write_json_lines(s, out)
    L.write_json_lines(s, out)
    assert spark.read.text(out).count() == len(lines)
    assert os.path.isdir(os.path.join(out, "crawl_date=invalid"))


def test_append_new_is_idempotent(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    out = str(tmp_path / "t")
    sinks.append_new(df, out, "k")
    sinks.append_new(df, out, "k")
    assert spark.read.parquet(out).count() == 2


def test_reports_escape_and_keep_order(spark, tmp_path):
    # Made-up ranked rows, including markup in the scraped text.
    ranked = spark.createDataFrame(
        [("CA", 2, 7, "<b>Lead</b>", "A & B", None, "SF", "CA", "/j?a=1&b=2", 50.0),
         ("CA", 1, 9, "Data Scientist", "C", None, "LA", "CA", "/k", 75.5)],
        "region string, rank int, job_id long, title string, company string, date date, city string, "
        "state string, link string, score double",
    )
    lines = RP.report_lines(ranked, "https://jobs.example.test", F.lit("2024-03-31 08:00:00").cast("timestamp"))
    out = str(tmp_path / "reports")
    RP.write_reports(lines, out)
    text = "".join(r["value"] + "\n" for r in spark.read.text(os.path.join(out, "region=CA")).collect())
    assert text.index("Data Scientist") < text.index("&lt;b&gt;Lead&lt;/b&gt;")
    assert "A &amp; B" in text and "a=1&amp;b=2" in text and "<b>" not in text
    assert "postings last updated 2024-03-31 08:00" in text


def test_daily_refresh_rerun_gives_same_state(spark, sf0001, tmp_path):
    out = str(tmp_path / "refresh")
    first = sorted(map(tuple, refresh.daily_refresh(spark, sf0001, output_dir=out).collect()))
    second = sorted(map(tuple, refresh.daily_refresh(spark, sf0001, output_dir=out).collect()))
    assert first == second
    assert spark.read.parquet(os.path.join(out, "postings")).count() == postings.dedup_postings(spark, sf0001).count()
    assert sorted(os.listdir(os.path.join(out, "reports")))[:1] == ["region=CA"]


@pytest.mark.parametrize("module, name", JOBS, ids=[n for _, n in JOBS])
def test_job_runs_on_odd_tables(spark, data_root, module, name):
    df = getattr(module, name)(spark, os.path.join(data_root, "odd"))
    assert df.count() >= 0


def test_json_log_reader_round_trip(spark, sf0001, tmp_path):
    s = tables.sightings(spark, sf0001)
    out = str(tmp_path / "log")
    L.write_json_lines(s, out)
    back = L.read_json_log(spark, out)
    assert not back.select("title", "_corrupt_record").where("_corrupt_record IS NOT NULL").collect()
    stored = s.dropDuplicates(["record_id"]).select(*L.FIELDS)
    assert sorted(map(repr, back.select(*L.FIELDS).collect())) == sorted(map(repr, stored.collect()))


def test_ml_vectors_hold_the_weights(spark):
    from jobsift.operators.features import to_ml_vectors

    feats = spark.createDataFrame([(1, 3, 2.0), (1, 349, 0.5), (2, 0, 1.0)], "job_id long, bucket int, weight double")
    vecs = {r["job_id"]: r["features"] for r in to_ml_vectors(feats).collect()}
    assert vecs[1][3] == 2.0 and vecs[1][349] == 0.5 and vecs[1].size == 350 and vecs[2][0] == 1.0
