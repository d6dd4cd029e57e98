"""Past days read back from posting versions, keyword search in a stored index, and crawl yields."""

import math
from collections import Counter

from pyspark.sql import functions as F

from jobsift.operators import extract, keywords, postings
from jobsift.operators.crawl_yield import markup_drift, search_yield
from jobsift.operators.versions import posting_versions, versions_on
from jobsift.plans import features
from jobsift.sources import runs, tables


def test_any_past_day_can_be_read_back(spark, data_root, sf0001):
    for folder in (sf0001, f"{data_root}/odd"):
        log = tables.sightings(spark, folder)
        versions = posting_versions(log).cache()
        days = sorted(r.valid_from for r in versions.select("valid_from").distinct().collect())
        for day in (days[0], days[len(days) // 2], days[-1]):
            then = postings.dedup_postings(log.where(F.col("date") <= str(day))).select("title", "company", "city", "state", "link", "text")
            assert Counter(versions_on(versions, F.lit(day)).collect()) == Counter(then.collect())


def test_return_to_an_earlier_version(spark):
    """Made-up sightings of one posting: null link and text, a change, a gap and a return."""
    seen = [("03-01", 1, None, None), ("03-02", 2, None, None), ("03-03", 3, "a", None), ("03-03", 4, "b", None), ("03-07", 5, None, None)]
    rows = [(i, f"2024-{d} 00:00:0{i}", "T", None, "X, CA", link, f"2024-{d}", text) for d, i, link, text in seen]
    log = spark.createDataFrame(rows, "record_id long, delivered_at string, title string, company string, location string, link string, date string, text string")
    found = posting_versions(log.withColumn("delivered_at", F.col("delivered_at").cast("timestamp"))).orderBy("valid_from").collect()
    assert [(str(r.valid_from)[5:], str(r.valid_to)[5:], r.link) for r in found] == [("03-01", "03-02", None), ("03-03", "03-06", "b"), ("03-07", "", None)]


def test_further_queries_use_the_stored_index(spark, sf0001, tmp_path):
    features.keyword_search(spark, sf0001, str(tmp_path)).count()
    index, totals = (runs.read_current(spark, str(tmp_path), t) for t in ("words", "totals"))
    queries = ["Data  data, PYTHON", "python", "", "...", "no such zzzz", None, "the"]
    found = keywords.search(index, totals, spark.createDataFrame([(q,) for q in queries + queries], "query string")).collect()
    texts = {}
    for r in postings.dedup_postings(tables.sightings(spark, sf0001)).collect():
        whole = f"{r.title or ''} {r.text or ''}"
        texts[r.job_id] = Counter("".join(c if c.isascii() and c.isalpha() else " " for c in whole).lower().split())
    mean = sum(sum(t.values()) for t in texts.values()) / len(texts)
    for query, asked in (("Data  data, PYTHON", ("data", "python")), ("python", ("python",)), ("the", ("the",))):
        df = {w: sum(w in t for t in texts.values()) for w in asked}
        rare = {w: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for w, n in df.items()}
        scores = {
            j: sum(rare[w] * 2.2 * t[w] / (t[w] + 1.2 * (0.25 + 0.75 * sum(t.values()) / mean)) for w in asked)
            for j, t in texts.items()
            if all(w in t for w in asked)
        }
        order = sorted(scores, key=lambda j: (-round(scores[j], 6), j))
        mine = sorted((r.rank, r.job_id, r.score) for r in found if r.query == query)
        assert [(k, j) for k, j, _ in mine] == list(enumerate(order, 1)) and mine
        assert all(math.isclose(s, scores[j]) for _, j, s in mine)
    assert {r.query for r in found} == {"Data  data, PYTHON", "python", "the"}


def test_yields_agree_with_cards_and_rejects(spark, data_root, sf0001):
    for folder in (sf0001, f"{data_root}/odd"):
        pages = tables.raw_pages(spark, folder).dropDuplicates(["page_id"]).cache()
        listings = {r.page_id: (r.search_id, r.day) for r in extract.listing_pages(pages).select("page_id", "search_id", extract.utc_date("fetched_at").alias("day")).collect()}
        cards = Counter(r.page_id for r in extract.listing_cards(pages).collect())
        rejects = extract.ingest(pages)[1].collect()
        by_search, by_day = {}, {}
        for page, (search, day) in listings.items():
            bad = [r.reason for r in rejects if r.page_id == page]
            for table, key, lost in ((by_search, (search, day), len(bad)), (by_day, day, sum(b != "no_posting_page" for b in bad))):
                n, c, b = table.get(key, (0, 0, 0))
                table[key] = n + 1, c + cards[page], b + lost
        found = search_yield(pages, tables.searches(spark, folder).dropDuplicates(["search_id"])).collect()
        assert {(r.search_id, r.day): (r.listings, r.cards, r.cards - r.accepted) for r in found} == by_search and len(found) == len(by_search)
        assert all(r.accepted_per_listing == r.accepted / r.listings and (r.rejected_share is None) == (r.cards == 0) for r in found)
        days = sorted(by_day, key=str)
        drift = sorted(markup_drift(pages).collect(), key=lambda r: str(r.day))
        assert [(r.day, r.listings, r.cards) for r in drift] == [(d, *by_day[d][:2]) for d in days]
        for i, r in enumerate(drift):
            n, c, b = (sum(x) for x in zip(*[by_day[d] for d in days[max(0, i - 7) : i]], strict=True)) if i else (0, 0, 0)
            assert r.unreadable_share == (by_day[r.day][2] / r.cards if r.cards else None)
            assert (r.prior_cards_per_listing, r.prior_unreadable_share) == (c / n if n else None, b / c if c else None)
