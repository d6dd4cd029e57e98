"""Stored pages to sighting records.

A search-result (listing) page holds job *cards*. A card starts at an anchor
marked ``data-tn-element="jobTitle"`` and ends with the next location span
(``itemprop="addressLocality"`` or ``class="location"``). From a card:

* title: the anchor's ``title`` attribute, or its text when there is none;
* company: the text of the ``class="company"`` span (null without one);
* location: the text of the location span;

each with tags removed, character references decoded and Unicode whitespace
trimmed. Separately, the page's job *anchors* (``<a>`` elements with an href
and the marker) are listed in order. The k-th card with a given 50-character
title prefix takes the link of the k-th anchor with that prefix -- the
crawler's cross-check between its two views of the page. The card's posting
page is the stored status-200 page whose URL is the listing's scheme and host
followed by the full link, fetched the same UTC day (latest fetch wins).

Every step is a per-row regular expression or an equi-join, so a crawl of any
size is processed in parallel; the page HTML never leaves the executors.
Script, style and comment sections are removed before cards are cut, so markup
inside them never becomes a card.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.dates import utc_date
from jobsift.functions.html import (
    decode_each,
    decode_references,
    flatten_whitespace,
    fragment_text,
    remove_hidden,
    strip_tags,
    trim_unicode,
)

MARKER = 'data-tn-element="jobTitle"'
PREFIX_CHARS = 50
MAX_LINK_CHARS = 250

# What a tag holds up to its end; a quoted value may hold '>'.
_ATTRIBUTES = r"[^'\">]*+(?:(?:\"[^\"]*+\"|'[^']*+')[^'\">]*+)*+"
_MARKED = r"(?=(?:[^'\">]|\"[^\"]*+\"|'[^']*+')*?\sdata-tn-element\s*=\s*\"jobTitle\")"
# A card: the marked anchor's opening tag up to the end of the next location span.
_CARD = (
    rf"(?s)<a\b{_MARKED}{_ATTRIBUTES}>"
    r".*?<span\b[^>]*?\s(?:itemprop\s*=\s*\"addressLocality\"|class\s*=\s*\"location\")[^>]*>.*?</span\s*>"
)
_ANCHOR_OPEN = rf"(?s)^<a\b({_ATTRIBUTES})>"
_ANCHOR_TEXT = rf"(?s)^<a\b{_ATTRIBUTES}>(.*?)</a\s*>"
_TITLE_ATTR = r"(?s)(?:^|\s)title\s*=\s*\"([^\"]*)\""
_HREF_ATTR = r"(?s)(?:^|\s)href\s*=\s*\"([^\"]*)\""
_HAS_TITLE_ATTR = r"(?s)(?:^|\s)title\s*=\s*\""
_HAS_HREF_ATTR = r"(?s)(?:^|\s)href\s*=\s*\""
_HAS_MARKER = r"(?s)(?:^|\s)data-tn-element\s*=\s*\"jobTitle\""
_COMPANY = r"(?s)<span\b[^>]*?\sclass\s*=\s*\"company\"[^>]*>(.*?)</span\s*>"
_HAS_COMPANY = r"(?s)<span\b[^>]*?\sclass\s*=\s*\"company\""
_LOCATION = (
    r"(?s)<span\b[^>]*?\s(?:itemprop\s*=\s*\"addressLocality\"|class\s*=\s*\"location\")[^>]*>(.*?)</span\s*>"
)
_ANCHOR_TAGS = rf"(?s)<a\b{_ATTRIBUTES}>"
# What a page is cut into: cards, and marked anchors that no location span follows.
_PIECE = rf"{_CARD}|<a\b{_MARKED}{_ATTRIBUTES}>"
_SCHEME_HOST = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)"

REJECT_REASONS = ("empty_title", "no_company", "no_link", "no_posting_page")


def _x(c: Column, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract(c, pattern, group)


def listing_pages(pages: DataFrame) -> DataFrame:
    """Search-result pages fetched successfully."""
    return pages.where((F.col("kind") == "listing") & (F.col("http_status") == 200))


def posting_pages(pages: DataFrame) -> DataFrame:
    """Posting pages fetched successfully."""
    return pages.where((F.col("kind") == "posting") & (F.col("http_status") == 200))


def scheme_host(url: Column) -> Column:
    return _x(url, _SCHEME_HOST)


def _card_fields(card: Column) -> list[Column]:
    attrs = _x(card, _ANCHOR_OPEN)
    raw_title = F.when(attrs.rlike(_HAS_TITLE_ATTR), _x(attrs, _TITLE_ATTR)).otherwise(_x(card, _ANCHOR_TEXT))
    return [strip_tags(raw_title), F.when(card.rlike(_HAS_COMPANY), strip_tags(_x(card, _COMPANY))), strip_tags(_x(card, _LOCATION))]


def _anchor_fields(tag: Column) -> list[Column]:
    return [F.when(tag.rlike(_HAS_TITLE_ATTR), _x(tag, _TITLE_ATTR)), _x(tag, _HREF_ATTR)]


def with_cards(pages: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Add ``cards``: each page's cards in order, with the link that the cross-check gives them.

    An element has pos, title, company, location and link (see ``match_cards_to_links``).
    Each page is read once and stays one row, so there is nothing to shuffle and the same
    code runs on a stream. Pages that are no successful listing have null.
    """
    is_listing = (F.col("kind") == "listing") & (F.col("http_status") == 200)
    visible = remove_hidden(F.when(is_listing, F.col("html")))
    cut = pages.withColumn("_pieces", F.regexp_extract_all(visible, F.lit(_PIECE), F.lit(0)))
    # A piece that is longer than its first tag is a card; further anchors can stand inside one.
    cards = F.filter("_pieces", lambda p: F.char_length(p) > F.char_length(_x(p, _ANCHOR_TAGS, 0)))
    tags = F.flatten(F.transform("_pieces", lambda p: F.regexp_extract_all(p, F.lit(_ANCHOR_TAGS), F.lit(0))))
    anchors = F.filter(tags, lambda t: t.rlike(_HAS_MARKER) & t.rlike(_HAS_HREF_ATTR))
    cut = cut.withColumn("_cards", cards).withColumn("_anchors", anchors)
    # All strings of a page are decoded together: three of each card, then two of each anchor.
    strings = F.concat(
        F.flatten(F.transform("_cards", lambda c: F.array(*_card_fields(c)))),
        F.flatten(F.transform("_anchors", lambda t: F.array(*_anchor_fields(t)))),
    )
    texts = cut.withColumn("_raw", strings).withColumn("_decoded", decode_each("_raw")).withColumn("_texts", F.transform("_decoded", trim_unicode))
    first = 3 * F.size("_cards")
    at = F.col("_texts")
    hrefs = F.transform("_anchors", lambda _, i: F.struct(F.substring(at[first + 2 * i], 1, prefix_chars).alias("prefix"), at[first + 2 * i + 1].alias("href")))
    prefixes = F.transform("_cards", lambda _, i: F.substring(at[3 * i], 1, prefix_chars))
    split = texts.withColumn("_hrefs", hrefs).withColumn("_prefixes", prefixes)

    def card(_, i: Column) -> Column:
        mine = F.get("_prefixes", i)
        earlier = F.size(F.filter(F.slice("_prefixes", 1, i), lambda p: p == mine))
        same = F.filter("_hrefs", lambda a: a["prefix"] == mine)
        return F.struct(
            i.alias("pos"),
            at[3 * i].alias("title"),
            at[3 * i + 1].alias("company"),
            at[3 * i + 2].alias("location"),
            F.when(mine != "", F.get(same, earlier)["href"]).alias("link"),
        )

    return split.select(*pages.columns, F.transform("_cards", card).alias("cards"))


def linked_cards(pages: DataFrame) -> DataFrame:
    """``(page_id, pos, title, link, company, location)`` and the listing's search_id, date and host, per card."""
    read = with_cards(listing_pages(pages).select("page_id", "kind", "http_status", "search_id", "url", "fetched_at", "html"))
    # With inline(), Spark would first cut every page once more, to leave out those without cards.
    return read.select(
        "page_id", "search_id", utc_date("fetched_at").alias("date"), scheme_host(F.col("url")).alias("_host"), F.inline_outer("cards")
    ).where(F.col("pos").isNotNull())


def listing_cards(pages: DataFrame) -> DataFrame:
    """``(page_id, pos, title, company, location)`` per card of each listing page."""
    listings = listing_pages(pages).select("page_id", remove_hidden(F.col("html")).alias("_html"))
    cards = listings.select(
        "page_id", F.posexplode(F.regexp_extract_all("_html", F.lit(_CARD), 0)).alias("pos", "_card")
    )
    card = F.col("_card")
    attrs = _x(card, _ANCHOR_OPEN)
    raw_title = F.when(attrs.rlike(_HAS_TITLE_ATTR), _x(attrs, _TITLE_ATTR)).otherwise(_x(card, _ANCHOR_TEXT))
    company = F.when(card.rlike(_HAS_COMPANY), fragment_text(_x(card, _COMPANY)))
    return cards.select(
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        fragment_text(raw_title).alias("title"),
        company.alias("company"),
        fragment_text(_x(card, _LOCATION)).alias("location"),
    )


def listing_links(pages: DataFrame) -> DataFrame:
    """``(page_id, pos, title, href)`` per marked job anchor with an href, in page order."""
    listings = listing_pages(pages).select("page_id", remove_hidden(F.col("html")).alias("_html"))
    anchors = listings.select(
        "page_id",
        F.posexplode(
            F.filter(
                F.regexp_extract_all("_html", F.lit(_ANCHOR_TAGS), 0),
                lambda t: t.rlike(_HAS_MARKER) & t.rlike(_HAS_HREF_ATTR),
            )
        ).alias("pos", "_tag"),
    )
    tag = F.col("_tag")
    title = F.when(tag.rlike(_HAS_TITLE_ATTR), trim_unicode(decode_references(_x(tag, _TITLE_ATTR))))
    return anchors.select(
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        title.alias("title"),
        trim_unicode(decode_references(_x(tag, _HREF_ATTR))).alias("href"),
    )


def match_cards_to_links(cards: DataFrame, links: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """``(page_id, pos, title, link)``: the k-th card with a title prefix gets the
    k-th anchor with that prefix on the same page; otherwise null."""
    c = cards.withColumn("_prefix", F.substring("title", 1, prefix_chars)).withColumn(
        "_k", F.row_number().over(Window.partitionBy("page_id", "_prefix").orderBy("pos"))
    )
    ln = (
        links.where(F.col("title").isNotNull())
        .select("page_id", F.col("pos").alias("_lpos"), "href", F.substring("title", 1, prefix_chars).alias("_prefix"))
        .withColumn("_k", F.row_number().over(Window.partitionBy("page_id", "_prefix").orderBy("_lpos")))
        .drop("_lpos")
    )
    matchable = F.col("title") != ""
    joined = c.join(ln, ["page_id", "_prefix", "_k"], "left")
    return joined.select(
        "page_id", "pos", "title", F.when(matchable, F.col("href")).alias("link"), *[x for x in cards.columns if x not in ("page_id", "pos", "title")]
    )


def _latest_posting_pages(pages: DataFrame) -> DataFrame:
    """One posting page per (url, UTC day): the latest fetch, then the highest page_id."""
    return (
        posting_pages(pages)
        .select("url", utc_date("fetched_at").alias("_day"), "page_id", "fetched_at")
        .groupBy("url", "_day")
        .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("posting_page_id"))
    )


def attach_posting_pages(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Add each card's ``posting_page_id`` to the rows of ``linked_cards``.

    The lookup URL is the listing's scheme and host followed by the full link;
    cards without a link get a null page.
    """
    with_url = cards.withColumn("_url", F.concat("_host", "link"))
    candidates = _latest_posting_pages(pages)
    return with_url.join(
        candidates,
        (with_url["_url"] == candidates["url"]) & (with_url["date"] == candidates["_day"]),
        "left",
    ).drop("url", "_day", "_url", "_host")


def reject_reason(found: Column) -> Column:
    """Why a card makes no record: the first check that it fails, or null. ``found``: it has a posting page."""
    return (
        F.when(F.col("title") == "", F.lit("empty_title"))
        .when(F.col("company").isNull(), F.lit("no_company"))
        .when(F.col("link").isNull(), F.lit("no_link"))
        .when(~found, F.lit("no_posting_page"))
    )


def card_outcomes(pages: DataFrame, listings: DataFrame | None = None) -> DataFrame:
    """Every card with its link, posting page and ``reason`` (null when accepted).

    The reason is the first failing check: empty_title, no_company, no_link,
    no_posting_page. Cards come from ``listings`` (default: all pages);
    posting pages are always looked up in ``pages``.
    """
    listings = pages if listings is None else listings
    looked_up = attach_posting_pages(pages, linked_cards(listings))
    return looked_up.withColumn("reason", reject_reason(F.col("posting_page_id").isNotNull()))


def page_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of each successfully fetched posting page."""
    stripped = posting_pages(pages).select("page_id", "url", strip_tags(remove_hidden("html")).alias("_stripped"))
    return stripped.select("page_id", "url", decode_references("_stripped").alias("text"))


def sightings_from_outcomes(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Accepted cards as sighting records: the ingest output columns."""
    accepted = outcomes.where(F.col("reason").isNull())
    texts = page_text(pages).select(F.col("page_id").alias("posting_page_id"), "text")
    return accepted.join(texts, "posting_page_id").select(
        "page_id",
        "pos",
        "title",
        "company",
        "location",
        F.substring("link", 1, MAX_LINK_CHARS).alias("link"),
        "date",
        flatten_whitespace(F.col("text")).alias("text"),
    )


def ingest(pages: DataFrame, listings: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)`` from stored pages.

    Rejected plus accepted cards equal all cards of the status-200 listing pages.
    """
    outcomes = card_outcomes(pages, listings)
    records = sightings_from_outcomes(pages, outcomes)
    rejects = outcomes.where(F.col("reason").isNotNull()).select("page_id", "pos", "reason")
    return records, rejects


def utc_timestamp(text) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` parameter read as UTC, whatever the session zone."""
    t = _dt.datetime.fromisoformat(str(text))
    parts = (t.year, t.month, t.day, t.hour, t.minute, t.second)
    return F.make_timestamp(*[F.lit(v) for v in parts], F.lit("UTC"))


def ingest_window(pages: DataFrame, start, end) -> tuple[DataFrame, DataFrame]:
    """Ingestion of the listing pages fetched in ``[start, end)``; posting pages
    are looked up in the whole table under the same-day rule."""
    start_ts = start if isinstance(start, Column) else utc_timestamp(start)
    end_ts = end if isinstance(end, Column) else utc_timestamp(end)
    window = pages.where((F.col("kind") == "listing") & (F.col("fetched_at") >= start_ts) & (F.col("fetched_at") < end_ts))
    return ingest(pages, window)


def reject_counts(pages: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """Rejected cards per listing page and reason."""
    outcomes = card_outcomes(pages) if outcomes is None else outcomes
    return (
        outcomes.where(F.col("reason").isNotNull())
        .groupBy("page_id", "search_id", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
