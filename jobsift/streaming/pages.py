"""Ingesting stored pages as a stream.

A job card becomes a record with the text of its posting page, of which the latest fetch
of the card's UTC day counts. That fetch can come hours after the listing, so nothing is
final before the day is over. A windowed aggregate keeps, for each posting URL and day:

* the cards that wait for the posting page, and
* the latest posting page so far, reduced to its text.

Once pages of a later day have arrived, the day's window closes: its cards go out, as
records or as rejects, and their state is dropped. The state thus holds one or two days of
pages however long the stream has run, no batch reads earlier pages again, and a restart
goes on from the checkpoint.

The watermark stays ``lateness`` behind the newest page, so a day closes when pages of the
next one have been arriving for that long. A closed window takes no more rows. Listing
pages that come too late for theirs are therefore picked out beside the aggregate, and
their cards are rejected as ``late``.

The last day stays open until a later page comes. ``end_of_pages`` writes a row that holds
only a time, for a crawl that has ended or pauses.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from jobsift.functions.dates import utc_date
from jobsift.functions.html import decode_references, flatten_whitespace, remove_hidden, strip_tags
from jobsift.operators import extract as X
from jobsift.sources import tables

CLOCK = "clock"  # kind of the rows that only tell the time
_CARD = ("page_id", "pos", "title", "company", "location", "link", "reason")
SETTLED = "page_id long, pos int, title string, company string, location string, link string, reason string, date date, text string"
_LATE_GROUPS = 4  # for each day, so that a day's pages are looked at in parallel


def _arrivals(pages: DataFrame) -> DataFrame:
    """A row for each card of a listing page and each posting page.

    ``url`` is the posting page that a card waits for. A card without a link waits under
    its own page, so such cards don't meet in one group.
    """
    ok = F.col("http_status") == 200
    html = F.when(ok & (F.col("kind") == "posting"), F.col("html"))
    read = X.with_cards(pages).withColumn("_stripped", strip_tags(remove_hidden(html)))
    rows = read.select(
        "fetched_at",
        "url",
        "page_id",
        flatten_whitespace(decode_references("_stripped")).alias("text"),
        F.inline_outer("cards"),
    )
    waits_for = F.concat(X.scheme_host(F.col("url")), F.coalesce("link", F.concat(F.lit("#"), F.col("page_id").cast("string"))))
    return rows.where(F.col("text").isNotNull() | F.col("pos").isNotNull()).select(
        F.when(F.col("pos").isNotNull(), waits_for).otherwise(F.col("url")).alias("url"),
        "fetched_at",
        "text",
        *_CARD[:-2],
        F.substring("link", 1, X.MAX_LINK_CHARS).alias("link"),
        X.reject_reason(F.lit(True)).alias("reason"),
    )


def settled_cards(pages: DataFrame) -> DataFrame:
    """Every card of a stream of stored pages with a watermark, once its UTC day has ended.

    Returns the columns of an ingested record and ``reason``, which is null for records and
    else tells why the card makes none (see ``extract.reject_reason``). Pages may arrive in
    any order until their day closes.
    """
    is_card = F.col("pos").isNotNull()
    posting = F.when(~is_card, F.struct("fetched_at", "page_id"))
    days = (
        _arrivals(pages)
        .groupBy("url", F.window("fetched_at", "1 day"))  # windows start at midnight UTC
        .agg(
            F.max_by("text", posting).alias("text"),
            F.max(~is_card).alias("found"),
            F.collect_list(F.when(is_card, F.struct(*_CARD))).alias("cards"),
        )
    )
    cards = days.select(utc_date("window.start").alias("date"), "text", "found", F.inline("cards"))
    reason = F.coalesce("reason", F.when(~F.col("found"), F.lit("no_posting_page")))
    return cards.select(*_CARD[:-1], reason.alias("reason"), "date", "text")


def _only_late(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The listing pages of one day if that day has closed; nothing is kept."""
    end = _dt.datetime.combine(key[0], _dt.time(), _dt.timezone.utc) + _dt.timedelta(days=1)
    if state.getCurrentWatermarkMs() >= end.timestamp() * 1000:
        for rows in arrived:
            yield rows.loc[rows["kind"] == "listing", list(_PAGE)]


_PAGE = ("page_id", "kind", "url", "day", "http_status", "html")


def late_cards(pages: DataFrame) -> DataFrame:
    """The cards of listing pages that arrive after their day has closed, with the columns of ``settled_cards``.

    Cards without a reason of their own get ``late``; replaying their window brings them in.
    A page that arrives in the very batch that closes its day can come out here and there.
    """
    # Rows aren't filtered here: Spark would do so before it reads their times for the watermark.
    html = F.when(F.col("kind") == "listing", F.col("html"))
    part = F.pmod("page_id", F.lit(_LATE_GROUPS)).alias("part")
    dated = pages.select("page_id", "kind", "url", utc_date("fetched_at").alias("day"), "http_status", html.alias("html"), "fetched_at", part)
    schema = "page_id long, kind string, url string, day date, http_status int, html string"
    late = dated.groupBy("day", "part").applyInPandasWithState(
        _only_late, schema, "seen boolean", "append", GroupStateTimeout.NoTimeout
    )
    cards = X.with_cards(late).select("page_id", "day", F.inline("cards"))
    return cards.select(
        *_CARD[:-2],
        F.substring("link", 1, X.MAX_LINK_CHARS).alias("link"),
        F.coalesce(X.reject_reason(F.lit(True)), F.lit("late")).alias("reason"),
        F.col("day").alias("date"),
        F.lit(None).cast("string").alias("text"),
    )


def end_of_pages(spark: SparkSession, source: str, day: str) -> None:
    """Tell a page stream that all pages up to the end of ``day`` (UTC) have been stored."""
    after = _dt.datetime.fromisoformat(day).replace(tzinfo=_dt.timezone.utc) + _dt.timedelta(days=2)
    row = {"kind": CLOCK, "url": "", "html": "", "http_status": 0, "fetched_at": after}
    schema = spark.createDataFrame([], tables.RAW_PAGES_SCHEMA).schema
    spark.createDataFrame([tuple(row.get(f) for f in schema.names)], schema).write.mode("append").parquet(source)
