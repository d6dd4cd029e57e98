"""Page extraction on listing and posting pages built by the test.

The pages below are made up for the test; they follow the two card layouts a
search-result page uses, plus the odd cases a crawl meets.
"""

import datetime

from jobsift.operators import extract as X

HOST = "https://jobs.example.test"
T0 = datetime.datetime(2024, 3, 5, 10, 0, 0)

CARD_A = (
    '<a href="/job/1" title="Data Scientist" data-tn-element="jobTitle"><b>Data</b> Scientist</a>\n'
    '<span class="company" itemprop="hiringOrganization">\nAcme</span>\n'
    '<span itemprop="addressLocality">Seattle, WA 98101</span>\n'
)
CARD_B = (
    '<a href="/job/2" data-tn-element="jobTitle" title="Data Scientist">Data Scientist</a>\n'
    '<span class="company">\n<a class="c" href="/cmp/acme" target="_blank">\n<b>Acme</b></a></span>\n'
    '<span class="location">Seattle, WA 98101</span>\n'
)
LONG_A = "Senior Principal Staff Machine Learning Engineer, Platform A"
LONG_B = "Senior Principal Staff Machine Learning Engineer, Platform B"
LONG_LINK = "/job/long?" + "x" * 300
ODD_CARDS = [
    # no company span
    '<a href="/job/3" data-tn-element="jobTitle" title="Data Engineer">Data Engineer</a>'
    '<span class="location">Remote</span>',
    # empty title
    '<a href="/job/4" data-tn-element="jobTitle" title="">x</a><span class="company">B</span>'
    '<span class="location">Remote</span>',
    # adjacent equal titles, each with its own link
    '<a href="/job/5" data-tn-element="jobTitle" title="Analyst">Analyst</a><span class="company">C</span>'
    '<span class="location">Austin, TX</span>',
    '<a href="/job/6" data-tn-element="jobTitle" title="Analyst">Analyst</a><span class="company">C</span>'
    '<span class="location">Austin, TX</span>',
    # titles equal in their first 50 characters
    f'<a href="/job/7" data-tn-element="jobTitle" title="{LONG_A}">x</a><span class="company">D</span>'
    '<span class="location">Portland, OR</span>',
    f'<a href="/job/8" data-tn-element="jobTitle" title="{LONG_B}">x</a><span class="company">D</span>'
    '<span class="location">Portland, OR</span>',
    # a reference in the title, a link over 250 characters
    f'<a href="{LONG_LINK}" data-tn-element="jobTitle" title="R&amp;D Data Scientist">R&amp;D</a>'
    '<span class="company">E &amp; F</span><span class="location">Newark, NJ</span>',
    # posting page never stored
    '<a href="/job/9" data-tn-element="jobTitle" title="AI Lead">AI Lead</a><span class="company">G</span>'
    '<span class="location">Salem, OR</span>',
]
LISTING = (
    "<html><head><script>var s = '<span class=\"location\">fake</span>';</script></head><body>"
    '<a href="/advanced_search">Advanced</a>' + CARD_A + CARD_B + "".join(ODD_CARDS) + "</body></html>"
)


def posting(page_id, link, text, minutes):
    html = f"<html><head><style>p{{x:1}}</style><script>var a='<p>no</p>';</script></head><body><p>{text}</p></body></html>"
    return (page_id, "posting", 1, HOST + link, T0 + datetime.timedelta(minutes=minutes), 200, html)


def build_pages(spark):
    rows = [(100, "listing", 1, HOST + "/jobs?q=data", T0, 200, LISTING)]
    for i, link in enumerate(["/job/1", "/job/2", "/job/3", "/job/5", "/job/6", "/job/7", "/job/8", LONG_LINK]):
        rows.append(posting(200 + i, link, f"Text\tof {link[:10]} &amp; more", i + 1))
    # Same page fetched twice: the later fetch wins; a refused fetch is ignored.
    rows.append(posting(300, "/job/1", "Newer text", 30))
    rows.append((301, "posting", 1, HOST + "/job/2", T0 + datetime.timedelta(minutes=40), 429, "Too many"))
    schema = "page_id long, kind string, search_id long, url string, fetched_at timestamp, http_status int, html string"
    return spark.createDataFrame(rows, schema)


def test_cards_of_both_layouts_and_odd_cards(spark):
    cards = {r["pos"]: r for r in X.listing_cards(build_pages(spark)).collect()}
    assert len(cards) == 10
    for pos in (0, 1):
        assert (cards[pos]["title"], cards[pos]["company"], cards[pos]["location"]) == (
            "Data Scientist",
            "Acme",
            "Seattle, WA 98101",
        )
    assert cards[2]["company"] is None
    assert cards[3]["title"] == ""
    assert cards[8]["title"] == "R&D Data Scientist" and cards[8]["company"] == "E & F"


def test_links_and_matching(spark):
    pages = build_pages(spark)
    links = X.listing_links(pages).orderBy("pos").collect()
    assert [r["href"] for r in links][:2] == ["/job/1", "/job/2"]
    assert len(links) == 10
    matched = {r["pos"]: r["link"] for r in X.match_cards_to_links(X.listing_cards(pages), links_df(spark, pages)).collect()}
    assert matched[4] == "/job/5" and matched[5] == "/job/6"
    assert matched[6] == "/job/7" and matched[7] == "/job/8"
    assert matched[3] is None


def links_df(spark, pages):
    return X.listing_links(pages)


def test_ingest_accepts_and_rejects_every_card_once(spark):
    pages = build_pages(spark)
    records, rejects = X.ingest(pages)
    rec = {r["pos"]: r for r in records.collect()}
    rej = {r["pos"]: r["reason"] for r in rejects.collect()}
    assert set(rec) | set(rej) == set(range(10)) and not set(rec) & set(rej)
    assert rej == {2: "no_company", 3: "empty_title", 9: "no_posting_page"}
    assert rec[0]["text"] == "Newer text"
    assert rec[1]["text"] == "Text of /job/2 & more"
    assert rec[0]["date"] == datetime.date(2024, 3, 5)
    assert len(rec[8]["link"]) == 250
