"""The page stream: the day's last fetch counts, each card comes out once, old pages are not read again.

The pages are made up for the test.
"""

import datetime

from jobsift.operators import extract as X
from jobsift.sources import tables
from jobsift.streaming import jobs as S
from jobsift.streaming.pages import end_of_pages

HOST = "https://jobs.example.test"


def at(day, hour, minute=0):
    return datetime.datetime(2024, 3, day, hour, minute, tzinfo=datetime.timezone.utc)


def card(link, title="Data Scientist"):
    return f'<a href="{link}" data-tn-element="jobTitle" title="{title}">x</a><span class="company">A</span><span class="location">Salem, OR</span>'


def listing(page_id, when, *cards):
    return (page_id, "listing", 1, f"{HOST}/jobs?q=data", when, 200, "".join(cards))


def posting(page_id, when, link, text, status=200):
    return (page_id, "posting", 1, HOST + link, when, status, f"<p>{text}\n</p>")


def test_cards_wait_for_the_end_of_their_day(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))
    schema = spark.createDataFrame([], tables.RAW_PAGES_SCHEMA).schema
    batches = [
        [listing(1, at(5, 10), card("/a"), card("/b"), card("/c", ""), '<a href="/x">no card</a>'), posting(2, at(5, 10, 1), "/a", "first")],
        [posting(3, at(5, 15), "/a", "five hours &amp; later"), posting(4, at(5, 16), "/a", "refused", 429), listing(5, at(5, 23, 59), card("/a"))],
        # An earlier page of the same day that arrives after later ones.
        [posting(6, at(5, 9), "/b", "before its listing"), posting(7, at(6, 0, 1), "/a", "next day"), listing(8, at(6, 0, 2), card("/a"))],
        [listing(9, at(6, 1), card("/never"), card(""))],
        [posting(10, at(7, 12), "/a", "a day with no listing")],
    ]
    seen = []
    for rows in batches:
        rows = [dict(zip(("page_id", "kind", "search_id", "url", "fetched_at", "http_status", "html"), r, strict=True)) for r in rows]
        spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema).coalesce(1).write.mode("append").parquet(source)
        query = S.page_ingest_stream(spark, source, out, checkpoint)
        query.awaitTermination()
        seen.append(S.read_page_records(spark, out).count())
    assert seen == [0, 0, 0, 3, 4]
    end_of_pages(spark, source, "2024-03-07")
    query = S.page_ingest_stream(spark, source, out, checkpoint)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 0

    found = S.read_page_records(spark, out).collect()
    texts = {(r.page_id, r.pos): (r.link, r.text) for r in found}
    assert texts == {
        (1, 0): ("/a", "five hours & later "),
        (1, 1): ("/b", "before its listing "),
        (5, 0): ("/a", "five hours & later "),
        (8, 0): ("/a", "next day "),
    }
    pages = spark.read.schema(schema).parquet(source)
    records, rejects = X.ingest(pages)
    assert sorted(map(repr, found)) == sorted(map(repr, records.select(*found[0].__fields__).collect()))
    assert sorted(S.read_page_rejects(spark, out).collect()) == sorted(rejects.collect())


def test_pages_of_closed_days_are_rejected_as_late(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))
    schema = spark.createDataFrame([], tables.RAW_PAGES_SCHEMA).schema
    batches = [
        [listing(1, at(5, 10), card("/a")), posting(2, at(5, 11), "/a", "in time"), posting(3, at(9, 12), "/a", "days later")],
        [listing(4, at(5, 12), card("/a"), card("/b", "")), posting(5, at(5, 13), "/a", "too late"), listing(6, at(9, 13), card("/a"))],
    ]
    for rows in batches:
        spark.createDataFrame(rows, "page_id long, kind string, search_id long, url string, fetched_at timestamp, http_status int, html string").select(
            *schema.names
        ).coalesce(1).write.mode("append").parquet(source)
        S.page_ingest_stream(spark, source, out, checkpoint).awaitTermination()
    assert [(r.page_id, r.text) for r in S.read_page_records(spark, out).collect()] == [(1, "in time ")]
    rejects = sorted((r.page_id, r.pos, r.reason) for r in S.read_page_rejects(spark, out).collect())
    assert rejects == [(4, 0, "late"), (4, 1, "empty_title")]


def test_no_python_call_for_each_posting_url(spark, tmp_path):
    """Only the check for late pages runs in Python; it looks at a day's pages in a few groups."""
    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))
    schema = spark.createDataFrame([], tables.RAW_PAGES_SCHEMA).schema
    spark.createDataFrame([listing(1, at(5, 10), *(card(f"/{i}") for i in range(50)))], schema).write.parquet(source)
    query = S.page_ingest_stream(spark, source, out, checkpoint)
    query.awaitTermination()
    states = {o["operatorName"]: o["numRowsTotal"] for o in query.lastProgress["stateOperators"]}
    assert states == {"stateStoreSave": 50, "applyInPandasWithState": 0}
